"""Keep documents whose word statistics fit their language and source.

Each text becomes a vector of four transformed statistics.  For every language and
source the minimum covariance determinant (MCD) finds the half of the documents that lie
closest together, and their mean and covariance describe what is usual there.  Documents
at too large a Mahalanobis distance from it are rejected.  Every group has a centre of its
own; the fewer documents it has, the more its covariance is that of its language, and that of
a language the one of all documents.

Estimates use every document that passes the base rules.  One concentration step is one
aggregation: distances are counted in fine logarithmic bins together with the sums that
mean and covariance need, so no group is ever gathered in one task.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macrolens.llm.identity import keyed, select_rows
from macrolens.llm.wordstats import FIELDS, word_statistics
from macrolens.session import materialize, read_table

#: The least spread of each statistic: variation within it is usual everywhere.
LEAST_SPREAD = {"word_length": 0.08, "symbols": 0.1, "repeated_words": 0.12, "repeated_lines": 0.1}
STATISTICS = tuple(LEAST_SPREAD)
SIZE = len(STATISTICS)
PAIRS = [(i, j) for i in range(SIZE) for j in range(i, SIZE)]
#: The covariance of the group above counts as much as that of so many documents.
PRIOR = 50
#: Bins for each doubling of the squared distance.
FINENESS = 32


def chi_square(x: float, half_freedom: int) -> float:
    """P(chi-square <= x) for an even number of degrees of freedom."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(half_freedom))


def chi_square_quantile(p: float, half_freedom: int) -> float:
    low, high = 0.0, 1e4
    for _ in range(100):
        mid = (low + high) / 2
        low, high = (mid, high) if chi_square(mid, half_freedom) < p else (low, mid)
    return low


def document_vector(stats: Column) -> dict[str, Column]:
    """The transformed statistics of a text: near to normal where writing is ordinary."""
    words = F.greatest(stats["n_words"], F.lit(1))
    return {"word_length": F.log(F.greatest(stats["word_chars"], F.lit(1)) / words), "symbols": F.sqrt(stats["n_symbols"] / words),
            "repeated_words": stats["n_repeat_words"] / words, "repeated_lines": F.sqrt(stats["n_dup_lines"] / words)}


def _distance() -> Column:
    """Squared Mahalanobis distance of a row's statistics from its estimate (m0.., a00..)."""
    off = [F.col(s) - F.col(f"m{i}") for i, s in enumerate(STATISTICS)]
    return sum((off[i] * off[j] * F.col(f"a{i}{j}") * (1 if i == j else 2) for i, j in PAIRS), F.lit(0.0))


def _estimates(sums: DataFrame, enlarge: float) -> DataFrame:
    """Mean, inverse covariance and log determinant of each (unit, start) from its sums."""
    def solve(batches):
        for b in batches:
            n = b["n"].to_numpy(float)
            mean = np.stack([b[f"s{i}"] for i in range(SIZE)], 1) / n[:, None]
            cov = np.empty((len(b), SIZE, SIZE))
            for i, j in PAIRS:
                cov[:, i, j] = cov[:, j, i] = b[f"q{i}{j}"] / n - mean[:, i] * mean[:, j]
            cov = cov * enlarge + np.diag([x * x for x in LEAST_SPREAD.values()])
            inverse = np.linalg.inv(cov)
            yield pd.DataFrame({"unit": b["unit"], "start": b["start"], "log_det": np.linalg.slogdet(cov)[1],
                                **{f"m{i}": mean[:, i] for i in range(SIZE)}, **{f"a{i}{j}": inverse[:, i, j] for i, j in PAIRS}})
    columns = ["unit string", "start int", "log_det double", *(f"m{i} double" for i in range(SIZE)), *(f"a{i}{j} double" for i, j in PAIRS)]
    return sums.mapInPandas(solve, ", ".join(columns))


def spread_join(rows: DataFrame, estimates: DataFrame, key: str, how: str = "inner", parts: int = 64) -> DataFrame:
    """``rows`` joined with the few ``estimates`` of their ``key``; those of one key go to up to ``parts`` tasks."""
    dealt = rows.withColumn("part", F.pmod(F.monotonically_increasing_id(), F.lit(parts)))
    copies = estimates.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint"))))
    return dealt.join(copies, [key, "part"], how).drop("part")


def covariance_estimates(rows: DataFrame, share: float = 0.5) -> DataFrame:
    """MCD estimate for each ``unit`` of ``rows``, which also holds the ``STATISTICS``.

    Concentration steps start from the medians and from all rows, and go on until no
    determinant falls by a hundredth of its logarithm's unit; of both, the smaller determinant wins.
    """
    spark = rows.sparkSession
    totals = [F.count(F.lit(1)).alias("n"), *(F.sum(s).alias(f"s{i}") for i, s in enumerate(STATISTICS)),
              *(F.sum(F.col(STATISTICS[i]) * F.col(STATISTICS[j])).alias(f"q{i}{j}") for i, j in PAIRS)]
    names = ["n", *(f"s{i}" for i in range(SIZE)), *(f"q{i}{j}" for i, j in PAIRS)]
    everything = rows.groupBy("unit").agg(*totals)
    medians = rows.groupBy("unit").agg(*(F.percentile_approx(s, 0.5, 1000).alias(f"s{i}") for i, s in enumerate(STATISTICS)))
    medians = medians.select("unit", F.lit(1).alias("start"), F.lit(1).alias("n"), *(f"s{i}" for i in range(SIZE)),
                             *((F.col(f"s{i}") * F.col(f"s{j}")).alias(f"q{i}{j}") for i, j in PAIRS))
    # The closest rows vary less than all do; enlarge their covariance to that of normal data.
    enlarge = share / chi_square(chi_square_quantile(share, SIZE // 2), SIZE // 2 + 1)
    now = materialize(_estimates(everything.select("unit", F.lit(0).alias("start"), *names).unionByName(medians), enlarge), spark, "covariance")
    whole = Window.partitionBy("unit", "start")
    while True:  # determinants fall and have a lower bound, so this ends
        near = spread_join(rows, now, "unit").withColumn("bin", F.floor(FINENESS * F.log2(_distance() + 1e-6)))
        binned = near.groupBy("unit", "start", "bin").agg(*totals)
        kept = (binned.withColumn("before", F.coalesce(F.sum("n").over(whole.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                .withColumn("all", F.sum("n").over(whole)).where(F.col("before") < share * F.col("all"))
                .groupBy("unit", "start").agg(*(F.sum(c).alias(c) for c in names)))
        # Whole bins can overshoot a little, so a step counts only if it lowers the determinant.
        both = now.withColumn("step", F.lit(0)).unionByName(_estimates(kept, enlarge).withColumn("step", F.lit(1)))
        first = F.row_number().over(whole.orderBy("log_det", "step"))
        fall = F.max("log_det").over(whole) - F.min("log_det").over(whole)
        now = materialize(both.withColumns({"first": first, "fall": fall}).where("first = 1").drop("first"), spark, "covariance")
        going_on = now.where((F.col("step") == 1) & (F.col("fall") > 0.01)).limit(1).count()
        now = now.drop("step", "fall")
        if not going_on:
            break
    best = Window.partitionBy("unit").orderBy("log_det", "start")
    return now.withColumn("rank", F.row_number().over(best)).where("rank = 1").drop("rank", "start")


def with_parents(estimates: DataFrame, levels: DataFrame) -> DataFrame:
    """``estimates`` with each covariance drawn towards that of the unit above, which is drawn to the one above it first.

    ``levels`` has unit, parent, depth (0 for the unit that has no parent) and n, the number of documents.
    The centre of few documents is uncertain itself, which widens their covariance.
    """
    inverse = [f"a{i}{j}" for i, j in PAIRS]

    def combine(batches):
        def covariance(b, prefix):
            full = np.empty((len(b), SIZE, SIZE))
            for i, j in PAIRS:
                full[:, i, j] = full[:, j, i] = b[f"{prefix}a{i}{j}"]
            return np.linalg.inv(full)
        for b in batches:
            n = b["n"].to_numpy(float)[:, None, None]
            both = np.linalg.inv((n * covariance(b, "") + PRIOR * covariance(b, "above_")) / (n + PRIOR) * (1 + 2 / n))
            yield b[["unit", *(f"m{i}" for i in range(SIZE))]].assign(**{f"a{i}{j}": both[:, i, j] for i, j in PAIRS})

    found = estimates.drop("log_det").join(levels, "unit")
    columns = ["unit", *(f"m{i}" for i in range(SIZE)), *inverse]
    above = found.where("depth = 0").select(columns)
    for depth in (1, 2):
        parents = above.select(F.col("unit").alias("parent"), *(F.col(c).alias(f"above_{c}") for c in inverse))
        above = found.where(F.col("depth") == depth).join(parents, "parent").select(*columns, "n", *(f"above_{c}" for c in inverse)) \
            .mapInPandas(combine, ", ".join(["unit string", *(f"{c} double" for c in columns[1:])]))
    return above


def judge_documents(documents: DataFrame, least_words: int = 50, most_repeated: float = 0.5, rejected_by_chance: float = 1e-4) -> DataFrame:
    """``doc_id``, the word statistics, base_failed, kept and distance of each row of ``documents``.

    ``documents`` has doc_id, text, lang and source; other columns are ignored.  A null or
    empty text has no words and fails the base rules.  Null languages and sources are groups
    like others.
    """
    spark = documents.sparkSession
    s = F.col("stats")
    failed = (s["n_words"] < least_words) | (s["n_repeat_words"] > most_repeated * s["n_words"])
    key = lambda *c: F.to_json(F.struct(*c))
    stats = materialize(
        documents.select("doc_id", "lang", "source", word_statistics(F.col("text")).alias("stats"))
        .select("doc_id", key(F.lit(2).alias("level"), "lang", "source").alias("k2"), key(F.lit(1).alias("level"), "lang").alias("k1"),
                F.lit("all").alias("k0"), "stats.*", failed.alias("base_failed"), *(c.alias(n) for n, c in document_vector(s).items())),
        spark, "word-statistics")
    passed = stats.where("not base_failed")
    counted = passed.groupBy("k2", "k1", "k0").agg(F.count("*").alias("n"))
    levels = materialize(
        counted.select(F.col("k2").alias("unit"), F.col("k1").alias("parent"), F.lit(2).alias("depth"), "n")
        .unionByName(counted.groupBy(F.col("k1").alias("unit"), F.col("k0").alias("parent")).agg(F.lit(1).alias("depth"), F.sum("n").alias("n")))
        .unionByName(counted.groupBy(F.col("k0").alias("unit")).agg(F.lit(None).cast("string").alias("parent"), F.lit(0).alias("depth"), F.sum("n").alias("n"))),
        spark, "groups")
    estimates = covariance_estimates(passed.select(F.explode(F.array("k2", "k1", "k0")).alias("unit"), *STATISTICS))
    estimates = materialize(with_parents(estimates, levels), spark, "group-estimates").withColumnRenamed("unit", "k2")
    limit = chi_square_quantile(1 - rejected_by_chance, SIZE // 2)
    judged = spread_join(stats, estimates, "k2", "left").withColumn("distance", _distance())
    return judged.select("doc_id", *FIELDS, "base_failed",
                         (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= limit)).alias("kept"), "distance")


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that pass, each judged by its own text even if its id is null or repeated."""
    return select_rows(documents, judge_documents(keyed(documents)).where("kept"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge every document by its word statistics."""
    return judge_documents(read_table(spark, sf_dir, "documents"))
