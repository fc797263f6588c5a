"""Window operators over ordered series: rolling statistics, changes, streaks,
crossings and run-length segments.

All windows are partitioned by the entity (and series) keys and ordered by
time, so each task sees whole, calendar-bounded series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macrolens.functions.columns import ratio_pct


def _w(keys: Sequence[str], order: str):
    return Window.partitionBy(*keys).orderBy(order)


def rolling(c: str, n: int, keys: Sequence[str], order: str, fn: str = "avg",
            min_periods: int | None = None) -> Column:
    """Trailing statistic over this and ``n - 1`` earlier rows.

    NULL when fewer than ``min_periods`` (default ``n``) non-NULL values lie in
    the frame; ``stddev`` is the sample deviation and is NULL below two.
    """
    m = n if min_periods is None else min_periods
    frame = _w(keys, order).rowsBetween(1 - n, 0)
    agg = {"avg": F.avg, "stddev": F.stddev_samp, "min": F.min, "max": F.max,
           "sum": F.sum}[fn](F.col(c)).over(frame)
    cnt = F.count(F.col(c)).over(frame)
    need = max(m, 2) if fn == "stddev" else m
    return F.when(cnt >= need, agg)


def rolling_stats(df: DataFrame, keys: Sequence[str], order: str, value: str = "value",
                  n: int = 12, min_periods: int | None = None) -> DataFrame:
    """Add trailing ``mean, std, min, max`` of ``value`` over ``n`` rows."""
    return df.select(
        "*",
        rolling(value, n, keys, order, "avg", min_periods).alias("mean"),
        rolling(value, n, keys, order, "stddev", min_periods).alias("std"),
        rolling(value, n, keys, order, "min", min_periods).alias("min"),
        rolling(value, n, keys, order, "max", min_periods).alias("max"),
    )


def period_change(df: DataFrame, keys: Sequence[str], order: str, value: str = "value",
                  n: int = 12) -> DataFrame:
    """Add ``diff = value - value n rows earlier`` and ``pct`` change in percent."""
    earlier = F.lag(F.col(value), n).over(_w(keys, order))
    return df.select("*", (F.col(value) - earlier).alias("diff"),
                     ratio_pct(F.col(value), earlier).alias("pct"))


def _streak_parts(cond: Column, keys: Sequence[str], order: str) -> tuple[Column, Column]:
    """``cond`` with NULL as false, and a run id that grows at every false row.

    Rows of one run of true values share a run id, so a running count of
    true rows within (keys, run id) is the streak.
    """
    truth = F.coalesce(cond, F.lit(False))
    w = _w(keys, order)
    run_id = F.sum(F.when(truth, 0).otherwise(1)).over(w.rowsBetween(Window.unboundedPreceding, 0))
    return truth, run_id


def with_streak(df: DataFrame, cond: Column, keys: Sequence[str], order: str,
                name: str = "streak") -> DataFrame:
    """Add ``name``: consecutive rows so far with ``cond`` true; 0 when false or NULL."""
    truth, run_id = _streak_parts(cond, keys, order)
    out = df.withColumn("_t", truth).withColumn("_run", run_id)
    w = Window.partitionBy(*keys, "_run").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return (out.withColumn(name, F.sum(F.col("_t").cast("int")).over(w).cast("int"))
            .drop("_t", "_run"))


def crossings(df: DataFrame, keys: Sequence[str], order: str, value: str,
              threshold: float) -> DataFrame:
    """Rows where ``value >= threshold`` and the previous row was below it.

    The first row never counts.  Adds ``previous_value``.
    """
    prev = F.lag(F.col(value)).over(_w(keys, order))
    out = df.withColumn("previous_value", prev)
    return out.where((F.col(value) >= F.lit(float(threshold)))
                     & (F.col("previous_value") < F.lit(float(threshold))))


def runs(df: DataFrame, keys: Sequence[str], order: str, label: str) -> DataFrame:
    """Run-length segments of ``label`` along ``order`` (gaps and islands).

    Returns ``keys, label, start, last, n, next_start`` per run, where
    ``next_start`` is the first row of the following run (NULL for the last).
    """
    w = _w(keys, order)
    changed = F.coalesce(F.col(label) != F.lag(F.col(label)).over(w), F.lit(True))
    seg = df.withColumn("_seg", F.sum(changed.cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    grouped = seg.groupBy(*keys, "_seg").agg(
        F.first(F.col(label)).alias(label),
        F.min(order).alias("start"),
        F.max(order).alias("last"),
        F.count(F.lit(1)).alias("n"),
    )
    wk = Window.partitionBy(*keys).orderBy("_seg")
    return grouped.withColumn("next_start", F.lead("start").over(wk)).drop("_seg")


def window_max(c: str, keys: Sequence[str], order: str, lo: int, hi: int,
               need: int | None = None) -> Column:
    """Maximum of ``c`` over rows ``lo..hi`` relative to the current one.

    NULL unless all ``hi - lo + 1`` rows exist and are non-NULL (or at least
    ``need`` non-NULL values when given).
    """
    frame = _w(keys, order).rowsBetween(lo, hi)
    size = hi - lo + 1 if need is None else need
    return F.when(F.count(F.col(c)).over(frame) >= size, F.max(F.col(c)).over(frame))


def ranged_row_windows(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                       value: str, lags: Sequence[int], mean_rows: int,
                       partitions: int | None = None) -> DataFrame:
    """Row lags of ``value`` and its trailing ``mean_rows``-row mean per key.

    Rows are range-partitioned on ``keys + order``, so one key holding a
    large share of all rows is split across tasks instead of landing in one.
    Each range partition gets, per key, the ``depth`` rows that precede its
    first row in earlier partitions (taken from the earlier partitions' last
    ``depth`` rows per key), and the windows then run per (partition, key)
    over those carried rows plus the partition's own.  Adds ``lag_<k>`` for
    each lag and ``mean_<mean_rows>``.
    """
    spark = df.sparkSession
    keys, order = list(keys), list(order)
    depth = max(max(lags), mean_rows - 1)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *keys, *order)
              .withColumn("_pid", F.spark_partition_id()).persist())
    cols = [c for c in df.columns]
    rows_desc = Window.partitionBy("_pid", *keys).orderBy(*[F.col(c).desc() for c in order])
    tails = (ranged.withColumn("_r", F.row_number().over(rows_desc))
             .where(F.col("_r") <= depth).drop("_r").withColumn("_marker", F.lit(0)))
    markers = ranged.select("_pid", *keys).distinct().withColumn("_marker", F.lit(1))
    seq = tails.unionByName(markers, allowMissingColumns=True)
    # Markers sort before their partition's rows; every partition holding the
    # key adds one marker and at least one tail row, so the 2 * depth
    # preceding rows always hold the depth nearest earlier rows.
    w = (Window.partitionBy(*keys).orderBy("_pid", F.col("_marker").desc(), *order)
         .rowsBetween(-2 * depth, -1))
    payload = F.struct(*[F.col(c) for c in cols])
    before = F.collect_list(F.when(F.col("_marker") == 0, payload)).over(w)
    carried = (seq.select("_pid", "_marker", before.alias("_before")).where(F.col("_marker") == 1)
               .select("_pid", F.expr(f"slice(_before, greatest(size(_before) - {depth} + 1, 1), "
                                      f"{depth})").alias("_before")))
    carry_rows = (carried.select("_pid", F.explode("_before").alias("_c"))
                  .select("_pid", "_c.*").withColumn("_carry", F.lit(True)))
    both = ranged.withColumn("_carry", F.lit(False)).unionByName(carry_rows)
    wk = Window.partitionBy("_pid", *keys).orderBy(*order)
    out = both.select("*", *[F.lag(value, k).over(wk).alias(f"lag_{k}") for k in lags],
                      F.avg(value).over(wk.rowsBetween(1 - mean_rows, 0)).alias(f"mean_{mean_rows}"))
    return out.where(~F.col("_carry")).drop("_carry", "_pid")
