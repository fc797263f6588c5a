"""Join operators that Spark has no single built-in for."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macrolens.session import materialize


def asof_join(left: DataFrame, right: DataFrame, keys: Sequence[str], on: str,
              columns: Sequence[str]) -> DataFrame:
    """Backward as-of join: each left row gets the latest right ``columns`` at or before ``on``.

    Both sides are unioned per key and one ordered window carries each right
    column forward (a right row dated the same day sorts first, so it counts).
    Every column is carried on its own, so a NULL in one right column does not
    hide an earlier value of it.  There is no limit on how far back a value
    may come from.  The union shares one shuffle on ``keys``.
    """
    keys, columns = list(keys), list(columns)
    lcols = [c for c in left.columns]
    l_side = left.withColumn("_side", F.lit(1))
    r_side = right.select(*keys, on, *columns).withColumn("_side", F.lit(0))
    both = l_side.unionByName(r_side, allowMissingColumns=True)
    w = (Window.partitionBy(*keys).orderBy(on, "_side")
         .rowsBetween(Window.unboundedPreceding, 0))
    carried = both.select(*[c for c in both.columns if c not in columns],
                          *[F.last(c, ignorenulls=True).over(w).alias(c) for c in columns])
    return carried.where(F.col("_side") == 1).select(*lcols, *[c for c in columns
                                                              if c not in lcols])


def _matched(df: DataFrame, other: DataFrame, names: Sequence[str]) -> DataFrame:
    """``df`` left-joined with the other columns of ``other``; NULLs in ``names`` are equal."""
    renamed = other.withColumnsRenamed({n: f"_of_{n}" for n in names})
    same = [F.col(n).eqNullSafe(F.col(f"_of_{n}")) for n in names]
    return df.join(renamed, same, "left").drop(*(f"_of_{n}" for n in names))


def ranged_asof_join(left: DataFrame, right: DataFrame, keys: Sequence[str], on: str, columns: Sequence[str],
                     latest_by: Sequence[str] = (), rows_per_range: int = 1 << 20) -> DataFrame:
    """The result of :func:`asof_join` for raw rows, whatever share of them one key has.

    Both sides are first reduced to their distinct times.  Keys with more than
    ``rows_per_range`` of those are cut into ranges of about that size.  Each range finds
    its last value of every column, a scan over the ranges of a key carries these forward,
    and a row with nothing before it in its own range takes what was carried there.

    Of several right rows at one time the one with the highest ``latest_by`` counts, and of
    these the highest value.
    """
    keys, columns, spark = list(keys), list(columns), left.sparkSession
    best = lambda c: F.max(F.when(F.col(c).isNotNull(), F.struct(*latest_by, F.col(c).alias("_value")))).getField("_value")
    known = right.groupBy(*keys, on).agg(*[best(c).alias(c) for c in columns]).withColumn("_asked", F.lit(False))
    asked = left.select(*keys, on).distinct().withColumn("_asked", F.lit(True))
    times = materialize(known.unionByName(asked, allowMissingColumns=True), spark, "asof-times")

    sizes = times.groupBy(*keys).agg(F.count("*").alias("_n")).where(F.col("_n") > rows_per_range)
    largest = sizes.agg(F.max("_n")).first()[0]
    if largest:
        ranges = -(-largest // rows_per_range)
        hot = _matched(times, sizes, keys).where("_n is not null")
        cuts = hot.groupBy(*keys).agg(F.percentile_approx(_number(times, on), [k / ranges for k in range(1, ranges)], 100 * ranges).alias("_cuts"))
        number = F.size(F.filter("_cuts", lambda c: c < _number(times, on)))
        times = _matched(times, cuts, keys).withColumn("_range", F.when(F.col("_cuts").isNotNull(), number).otherwise(0)).drop("_cuts")
    else:
        times = times.withColumn("_range", F.lit(0))

    upto = Window.partitionBy(*keys, "_range").orderBy(on, "_asked").rowsBetween(Window.unboundedPreceding, 0)
    found = times.select(*keys, on, "_asked", "_range", *[F.last(c, ignorenulls=True).over(upto).alias(c) for c in columns]).where("_asked")
    if largest:
        ends = times.groupBy(*keys, "_range").agg(*[F.max(F.when(F.col(c).isNotNull(), F.struct(on, F.col(c).alias("_value")))).getField("_value").alias(c)
                                                   for c in columns])
        earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
        carried = ends.select(*keys, "_range", *[F.last(c, ignorenulls=True).over(earlier).alias(f"_carried_{c}") for c in columns])
        found = _matched(found, carried, [*keys, "_range"]).withColumns({c: F.coalesce(c, f"_carried_{c}") for c in columns})
    return _matched(left.drop(*columns), found.select(*keys, on, *columns), [*keys, on])


def _number(df: DataFrame, on: str) -> Column:
    """``on`` as a number in the same order; dates and times in microseconds."""
    timed = df.schema[on].dataType.typeName() in ("date", "timestamp")
    return F.unix_micros(F.col(on).cast("timestamp")) if timed else F.col(on)
