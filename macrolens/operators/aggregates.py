"""Grouped aggregates: latest readings, history percentiles, frequency
inference, quarterly last values and column standardisation.

Each is a map-side combined ``groupBy`` on the entity-series keys, so a hot
key costs one pre-aggregated row per task rather than a skewed shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

E, S = "entity_id", "series_id"


def latest_values(daily: DataFrame, keys: Sequence[str], order: str,
                  value: str = "value") -> DataFrame:
    """Latest non-NULL ``value`` per key and the ``order`` value it came from.

    ``daily`` must hold one row per key and ``order`` (for example date means).
    """
    return (daily.where(F.col(value).isNotNull())
            .groupBy(*keys)
            .agg(F.max(order).alias("as_of"),
                 F.max_by(F.col(value), F.col(order)).alias(value)))


def percentile_of_latest(df: DataFrame, keys: Sequence[str], order: str,
                         value: str = "value") -> DataFrame:
    """Rank of each key's latest value in its history, as a whole percent.

    ``floor((lt + le + (le > lt)) * 50 / n)`` where ``lt`` and ``le`` count the
    values below and at most the latest one.  Returns ``keys, latest, n,
    percentile``.
    """
    vals = df.where(F.col(value).isNotNull())
    w = Window.partitionBy(*keys)
    with_latest = vals.withColumn("_latest", F.max_by(F.col(value), F.col(order)).over(w))
    agg = with_latest.groupBy(*keys).agg(
        F.first("_latest").alias("latest"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(value) < F.col("_latest")).alias("_lt"),
        F.count_if(F.col(value) <= F.col("_latest")).alias("_le"),
    )
    pct = F.floor((F.col("_lt") + F.col("_le") + F.when(F.col("_le") > F.col("_lt"), 1)
                   .otherwise(0)) * 50 / F.col("n")).cast("int")
    return agg.select(*keys, "latest", "n", pct.alias("percentile"))


def infer_frequency(clean: DataFrame, keys: Sequence[str] = (E, S),
                    date: str = "observation_date") -> DataFrame:
    """Median day gap between consecutive dates (repeats kept, gap 0).

    The gaps are weighted per distinct date, so the ordering window only sees
    distinct dates: a date seen ``c`` times contributes ``c - 1`` zero gaps and
    one gap to the previous distinct date.  ``median_gap <= 2`` is daily,
    ``<= 35`` monthly, otherwise quarterly; one row gives NULL.
    """
    counts = clean.groupBy(*keys, date).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy(date)
    prev = F.lag(F.col(date)).over(w)
    gaps = counts.withColumn("_prev", prev).select(
        *keys,
        F.explode(F.array(
            F.struct(F.datediff(F.col(date), F.col("_prev")).cast("double").alias("g"),
                     F.when(F.col("_prev").isNotNull(), F.lit(1)).otherwise(F.lit(0))
                     .cast("long").alias("f"),
                     F.col("_c").cast("long").alias("rows")),
            F.struct(F.lit(0.0).alias("g"), (F.col("_c") - 1).cast("long").alias("f"),
                     F.lit(0).cast("long").alias("rows")),
        )).alias("_gap"),
    )
    positive = F.col("_gap.f") > 0
    out = gaps.groupBy(*keys).agg(
        F.sum("_gap.rows").alias("n_rows"),
        F.percentile(F.when(positive, F.col("_gap.g")), F.lit(0.5),
                     F.when(positive, F.col("_gap.f")).otherwise(F.lit(1).cast("long")))
        .alias("median_gap"),
    )
    freq = (F.when(F.col("median_gap").isNull(), F.lit(None).cast("string"))
            .when(F.col("median_gap") <= 2, "daily")
            .when(F.col("median_gap") <= 35, "monthly")
            .otherwise("quarterly"))
    return out.withColumn("frequency", freq)


def quarterly_last(monthly: DataFrame, keys: Sequence[str] = (E, S), month: str = "month",
                   value: str = "value") -> DataFrame:
    """Latest non-NULL monthly value per key and calendar quarter."""
    return (monthly.where(F.col(value).isNotNull())
            .groupBy(*keys, F.trunc(month, "quarter").alias("quarter"))
            .agg(F.max(month).alias("last_month"),
                 F.max_by(F.col(value), F.col(month)).alias(value)))


def fit_scaler(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per-feature population mean and deviation (scale 1 when it is 0).

    One small row per feature: ``feature, mean, scale``.
    """
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}")]
    row = df.agg(*aggs)
    parts = [F.struct(F.lit(f).alias("feature"), F.col(f"m_{f}").alias("mean"),
                      F.when(F.col(f"s_{f}") == 0, F.lit(1.0)).otherwise(F.col(f"s_{f}"))
                      .alias("scale"))
             for f in features]
    return row.select(F.explode(F.array(*parts)).alias("p")).select("p.*")


def scaler_values(scaler: DataFrame) -> dict[str, tuple[float, float]]:
    """The fitted scaler as ``{feature: (mean, scale)}``.

    It has one row per feature, so it is model-sized and safe to collect.
    """
    return {r["feature"]: (float(r["mean"]), float(r["scale"])) for r in scaler.collect()}


def standardize(df: DataFrame, scaler: DataFrame | dict, features: Sequence[str],
                suffix: str = "") -> DataFrame:
    """Replace (or add with ``suffix``) each feature by ``(x - mean) / scale``.

    The per-feature constants become literals, so the projection stays in
    whole-stage code generation and no join is needed.
    """
    vals = scaler if isinstance(scaler, dict) else scaler_values(scaler)
    out = df
    for f in features:
        m, sc = vals[f]
        out = out.withColumn(f + suffix, (F.col(f) - F.lit(m)) / F.lit(sc))
    return out
