"""Monthly alignment: resampling, the dense month spine, forward fill and
stationary transforms.

The long observation table is reduced in two steps: the mean per (entity,
series, date), so repeated loads and vintages of one date count once, then the
mean of those date means per calendar month.  For the wide panel both steps
share one shuffle by entity and month, so an entity with very many rows is
spread over its months.  The panel then stands on a dense month spine that is
generated from the data itself (a ``sequence`` from each month to the next one
present), so no join against a calendar is needed, and the spine and fill share
one hash partitioning on ``entity_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macrolens import catalog
from macrolens.functions.columns import is_missing, ratio_pct

E, S, D, M, V = "entity_id", "series_id", "observation_date", "month", "value"

def _one_month():
    return F.expr("INTERVAL 1 MONTH")


def clean_values(obs: DataFrame, series: Sequence[str] | None = None,
                 start: str | None = None) -> DataFrame:
    """Rows with a usable value: ``(entity_id, series_id, observation_date, value)``.

    ``series`` filters ids exactly (case and spaces matter); ``start`` keeps
    dates on or after it.  Both filters reach the Parquet scan.
    """
    df = obs.select(E, S, D, V)
    if series is not None:
        df = df.where(F.col(S).isin(list(series)))
    if start is not None:
        df = df.where(F.col(D) >= F.to_date(F.lit(start)))
    return df.where(~is_missing(F.col(V)))


def daily_means(clean: DataFrame) -> DataFrame:
    """Mean value per (entity, series, date): repeats and vintages count once."""
    return clean.groupBy(E, S, D).agg(F.avg(V).alias(V))


def _month_gaps(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the months between each row and the next one of the same keys.

    Each row keeps its month and gains the empty months up to the next
    present month, so the keys' span becomes a dense monthly spine.
    """
    w = Window.partitionBy(*keys).orderBy(M)
    stop = F.coalesce(F.add_months(F.col("_next"), -1), F.col(M))
    return (df.withColumn("_next", F.lead(M).over(w))
            .withColumn("_m", F.explode(F.sequence(F.col(M), stop, _one_month())))
            .drop("_next"))


def monthly_resample(obs: DataFrame, series: Sequence[str] | None = None) -> DataFrame:
    """Each entity-series on its own to calendar months, NULL in empty months.

    One row per month from the series' own first to last month with data.
    Columns: ``entity_id, series_id, month, value``.
    """
    daily = daily_means(clean_values(obs, series))
    monthly = (daily.repartition(E, S)
               .groupBy(E, S, F.trunc(D, "month").alias(M))
               .agg(F.avg(V).alias(V)))
    spined = _month_gaps(monthly, [E, S])
    return spined.select(
        E, S, F.col("_m").alias(M),
        F.when(F.col("_m") == F.col(M), F.col(V)).alias(V),
    )


def monthly_means_wide(obs: DataFrame, series: Sequence[str],
                       span_series: Sequence[str] | None | str = "same") -> DataFrame:
    """Mean of date means per (entity, month), one column per series, no spine.

    ``span_series`` names the ids whose months define the rows: ``"same"``
    (default) uses ``series``; ``None`` uses every stored id.
    """
    read = list(series) if span_series == "same" else span_series
    if read is not None:
        read = sorted(set(read) | set(series))
    number = F.lit(0)  # of the series, 0 for those without a column
    for i, s in enumerate(series, start=1):
        number = F.when(F.col(S) == s, i).otherwise(number)
    # Rows move once, as numbers only: a month's day and series fit in one.
    n = len(series) + 1
    rows = clean_values(obs, read).select(E, F.trunc(D, "month").alias(M), (F.day(D) * n + number).alias("_slot"), V)
    daily = rows.repartition(E, M).groupBy(E, M, "_slot").agg(F.avg(V).alias(V))
    return daily.groupBy(E, M).agg(
        *[F.avg(F.when(F.col("_slot") % n == i, F.col(V))).alias(s) for i, s in enumerate(series, start=1)])


def forward_fill(df: DataFrame, cols: Sequence[str], keys: Sequence[str],
                 order: str = M, limit: int | None = 3) -> DataFrame:
    """Carry each column's last value into at most ``limit`` following NULL rows.

    ``limit=None`` fills without limit.  Rows are counted, so the input should
    be dense in ``order`` (a month spine) for a limit in months.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    if limit is None:
        frame = w.rowsBetween(Window.unboundedPreceding, 0)
        return df.withColumns({c: F.last(F.col(c), ignorenulls=True).over(frame) for c in cols})
    # Whole earlier rows are looked up, which costs less than a sliding frame for each column.
    earlier = {f"_back{k}": F.lag(F.struct(*cols), k).over(w) for k in range(1, limit + 1)}
    return df.withColumns(earlier).withColumns(
        {c: F.coalesce(c, *[F.col(back)[c] for back in earlier]) for c in cols}).drop(*earlier)


def monthly_panel(obs: DataFrame, series: Sequence[str] = tuple(catalog.PANEL_SERIES),
                  fill_limit: int | None = 3,
                  span_series: Sequence[str] | None | str = "same") -> DataFrame:
    """Wide monthly panel: ``entity_id, month`` and one double column per series.

    The spine spans each entity's first to last month over the series read, so
    a series that ends early is carried up to ``fill_limit`` months past its
    end.  A series the entity lacks is a NULL column.  ``span_series=None``
    spans the months of every stored id, as a whole-table load does.
    """
    return dense_panel(monthly_means_wide(obs, list(series), span_series), series, fill_limit)


def dense_panel(wide: DataFrame, series: Sequence[str], fill_limit: int | None = 3) -> DataFrame:
    """The panel of :func:`monthly_panel` from the months of :func:`monthly_means_wide`."""
    series = list(series)
    spined = _month_gaps(wide, [E]).select(
        E, F.col("_m").alias(M),
        *[F.when(F.col("_m") == F.col(M), F.col(s)).alias(s) for s in series],
    )
    if fill_limit == 0:
        return spined
    return forward_fill(spined, series, [E], M, fill_limit)


def panel_long(wide: DataFrame, series: Sequence[str], value: str = V,
               keys: Sequence[str] = (E, M)) -> DataFrame:
    """Unpivot a wide panel to ``(keys..., series_id, value)``; NULLs are kept."""
    return wide.unpivot(list(keys), list(series), S, value)


def lag_months(c: str, n: int, keys: Sequence[str] = (E,)) -> Column:
    """Value ``n`` rows (months, on a dense spine) earlier within the keys."""
    return F.lag(F.col(c), n).over(Window.partitionBy(*keys).orderBy(M))


def yoy(c: str, n: int = 12, keys: Sequence[str] = (E,)) -> Column:
    """``(x / x n months earlier - 1) * 100`` on a dense spine; NULL on 0 base."""
    return ratio_pct(F.col(c), lag_months(c, n, keys))


def stationary_wide(panel: DataFrame, yoy_series: Sequence[str] = tuple(catalog.YOY_SERIES),
                    level_series: Sequence[str] = tuple(catalog.LEVEL_SERIES)) -> DataFrame:
    """Year-on-year percent for trending series, level for rates, wide."""
    cols = [E, M]
    cols += [yoy(s).alias(s) for s in yoy_series if s in panel.columns]
    cols += [F.col(s) for s in level_series if s in panel.columns]
    return panel.select(*cols)


def stationary_series(obs: DataFrame) -> DataFrame:
    """Long stationary form of the eight indicators on the nine-series panel.

    Columns: ``entity_id, month, series_id, transform, value``.
    """
    panel = monthly_panel(obs, catalog.PANEL_SERIES)
    wide = stationary_wide(panel)
    order = [s for s in catalog.INDICATOR_SERIES]
    long = panel_long(wide.select(E, M, *order), order)
    transform = F.when(F.col(S).isin(catalog.YOY_SERIES), F.lit("yoy")).otherwise(F.lit("level"))
    return long.select(E, M, S, transform.alias("transform"), V)
