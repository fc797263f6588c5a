"""Connected components of a large graph held as a table of edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrolens.session import materialize


def join_roots(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``parent`` (each node's smallest known companion) after linking nodes ``a`` and ``b``."""
    while len(a):
        high, low = np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
        apart = high != low
        a, b, high, low = a[apart], b[apart], high[apart], low[apart]
        np.minimum.at(parent, high, low)
        while not np.array_equal(up := parent[parent], parent):
            parent = up
    return parent


def components(edges: DataFrame) -> DataFrame:
    """``node`` and the smallest node it is connected with, for all nodes of ``edges`` (a, b: bigint) but the smallest ones.

    Each round points all neighbours of a node to the smallest of them, first the larger
    neighbours and then the smaller ones, until every component is a star.  Rounds grow with
    the logarithm of the longest path; each is written out, so a lost executor costs one round.
    """
    spark = edges.sparkSession
    clean = lambda df: df.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    now, before = materialize(clean(edges), spark, "edges"), None
    while True:
        mark = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == before or not mark[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = mark
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = clean(both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        now = materialize(clean(small), spark, "edges")
