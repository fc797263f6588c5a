"""Tell the rows of a document table apart, also where ids are null or repeated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_key() -> Column:
    """A hash of a row's id and text; only repeated rows share it."""
    return F.xxhash64("doc_id", "text")


def keyed(documents: DataFrame) -> DataFrame:
    """``documents`` with the key of each row in place of its id."""
    return documents.withColumn("doc_id", row_key())


def select_rows(documents: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of ``documents`` whose key is (or, with ``left_anti``, is not) a doc_id of ``keys``."""
    found = keys.select(F.col("doc_id").alias("found_key"))
    return documents.join(found, row_key() == found["found_key"], how)
