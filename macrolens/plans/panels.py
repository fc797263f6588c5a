"""Observation scans, the monthly panel and per-series window jobs.

These jobs turn the stored long table into aligned monthly series and the
generic statistics built on them: resampling, latest readings, history
percentiles, frequency inference, as-of alignment, changes, rolling
statistics, streaks, crossings and flag intervals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macrolens import catalog
from macrolens.functions.columns import is_missing, ratio_pct, rnd
from macrolens.operators import aggregates, joins, panel, windows
from macrolens.plans import sqltext as q
from macrolens.session import new_run_dir, read_table

E, S, D, M, V = "entity_id", "series_id", "observation_date", "month", "value"
NINE = catalog.PANEL_SERIES


def observations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "observations")


def long_structs(wide: DataFrame, keys: Sequence[str], series: Sequence[str],
                 fields: dict[str, str]) -> DataFrame:
    """Explode per-series column groups into long rows.

    ``fields`` maps an output name to a column pattern with ``{s}`` for the
    series id, e.g. ``{"value": "{s}", "diff": "{s}__diff"}``.
    """
    parts = [F.struct(F.lit(s).alias(S), *[F.col(p.format(s=s)).alias(n)
                                           for n, p in fields.items()]) for s in series]
    return wide.select(*keys, F.explode(F.array(*parts)).alias("_r")).select(*keys, "_r.*")


# ---------------------------------------------------------------- scans

def scan_observations(spark: SparkSession, root: str, series: Sequence[str] = tuple(NINE),
                      start: str | None = None) -> DataFrame:
    """Stored rows of the chosen series with a value, optionally from ``start``."""
    return panel.clean_values(observations(spark, root), series, start)


SCAN_OBSERVATIONS_SQL = f"""
SELECT entity_id, series_id, observation_date, value FROM observations
WHERE series_id IN ({q.quoted(NINE)}) AND value IS NOT NULL AND NOT isnan(value)"""


def stage_observations(spark: SparkSession, root: str) -> DataFrame:
    """Typed staging view: stored rows whose value is a number."""
    obs = observations(spark, root)
    return obs.select(E, S, D, V, "realtime_start", "realtime_end", "loaded_at").where(
        ~is_missing(F.col(V)))


STAGE_OBSERVATIONS_SQL = """
SELECT entity_id, series_id, observation_date, value, realtime_start, realtime_end, loaded_at
FROM observations WHERE value IS NOT NULL AND NOT isnan(value)"""


def list_series(spark: SparkSession, root: str) -> DataFrame:
    """Row count and date range per entity-series, plus one whole-table row."""
    obs = observations(spark, root).select(E, S, D)
    return obs.groupingSets([[E, S], []], E, S).agg(
        F.count(F.lit(1)).alias("n_rows"), F.min(D).alias("first_date"),
        F.max(D).alias("last_date"))


LIST_SERIES_SQL = """
SELECT entity_id, series_id, count(*) AS n_rows, min(observation_date) AS first_date,
       max(observation_date) AS last_date
FROM observations GROUP BY GROUPING SETS ((entity_id, series_id), ())"""


def latest_readings(spark: SparkSession, root: str) -> DataFrame:
    """Latest date with a value per entity-series and the mean value on it."""
    daily = panel.daily_means(panel.clean_values(observations(spark, root)))
    return aggregates.latest_values(daily, [E, S], D).select(E, S, "as_of", V)


LATEST_READINGS_SQL = """
WITH d AS (SELECT entity_id, series_id, observation_date, avg(value) AS value FROM observations
           WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY ALL)
SELECT entity_id, series_id, max(observation_date) AS as_of,
       arg_max(value, observation_date) AS value FROM d GROUP BY ALL"""


def series_tail(spark: SparkSession, root: str, n: int = 120) -> DataFrame:
    """The latest ``n`` readings of every entity-series (rank 1 is the latest).

    The rank filter becomes a per-partition group limit before the shuffle,
    so only ``n`` rows per series and task cross the network.
    """
    rows = panel.clean_values(observations(spark, root))
    w = Window.partitionBy(E, S).orderBy(F.col(D).desc(), F.col(V).desc())
    return (rows.withColumn("rank_from_end", F.row_number().over(w))
            .where(F.col("rank_from_end") <= n))


SERIES_TAIL_SQL = """
SELECT * FROM (
  SELECT entity_id, series_id, observation_date, value,
         CAST(row_number() OVER (PARTITION BY entity_id, series_id
                                 ORDER BY observation_date DESC, value DESC) AS INTEGER)
           AS rank_from_end
  FROM observations WHERE value IS NOT NULL AND NOT isnan(value))
WHERE rank_from_end <= 120"""


def forecast_frame(spark: SparkSession, root: str) -> DataFrame:
    """Forecast input: non-NULL ``(ds, y)`` rows of the eight indicators."""
    rows = panel.clean_values(observations(spark, root), catalog.INDICATOR_SERIES)
    return rows.select(E, S, F.col(D).alias("ds"), F.col(V).alias("y"))


FORECAST_FRAME_SQL = f"""
SELECT entity_id, series_id, observation_date AS ds, value AS y FROM observations
WHERE series_id IN ({q.quoted(catalog.INDICATOR_SERIES)})
  AND value IS NOT NULL AND NOT isnan(value)"""


def series_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Sampling frequency of each entity-series from its median date gap."""
    rows = panel.clean_values(observations(spark, root))
    return aggregates.infer_frequency(rows).select(E, S, "n_rows", "median_gap", "frequency")


SERIES_FREQUENCY_SQL = """
WITH g AS (
  SELECT entity_id, series_id,
         observation_date - lag(observation_date) OVER (
           PARTITION BY entity_id, series_id ORDER BY observation_date) AS gap
  FROM observations WHERE value IS NOT NULL AND NOT isnan(value)),
a AS (SELECT entity_id, series_id, count(*) AS n_rows,
             CAST(median(gap) AS DOUBLE) AS median_gap FROM g GROUP BY ALL)
SELECT *, CASE WHEN median_gap IS NULL THEN NULL WHEN median_gap <= 2 THEN 'daily'
               WHEN median_gap <= 35 THEN 'monthly' ELSE 'quarterly' END AS frequency
FROM a"""


# ---------------------------------------------------------------- monthly alignment

def monthly_resample(spark: SparkSession, root: str) -> DataFrame:
    """Every stored entity-series resampled to calendar months, no fill."""
    return panel.monthly_resample(observations(spark, root))


MONTHLY_RESAMPLE_SQL = "WITH " + q.resample_ctes("r") + " SELECT * FROM r"


def monthly_panel(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The nine-series wide panel, written once as a table for reuse."""
    wide = panel.monthly_panel(observations(spark, root), NINE)
    path = out or new_run_dir(spark, "monthly_panel")
    wide.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


MONTHLY_PANEL_SQL = "WITH " + q.panel_ctes("p", NINE) + " SELECT * FROM p"


def stationary_series(spark: SparkSession, root: str) -> DataFrame:
    """Year-on-year percent for trending series and levels for rates."""
    return panel.stationary_series(observations(spark, root))


def _stationary_sql() -> str:
    parts = []
    for s in catalog.INDICATOR_SERIES:
        if s in catalog.YOY_SERIES:
            val = q.pct(f'"{s}"', q.lag(f'"{s}"', 12))
            parts.append(f"SELECT entity_id, month, '{s}' AS series_id, 'yoy' AS transform, "
                         f"{val} AS value FROM p")
        else:
            parts.append(f"SELECT entity_id, month, '{s}' AS series_id, 'level' AS transform, "
                         f"\"{s}\" AS value FROM p")
    return "WITH " + q.panel_ctes("p", NINE) + "\n" + "\nUNION ALL\n".join(parts)


STATIONARY_SERIES_SQL = _stationary_sql()


def quarterly_last(spark: SparkSession, root: str) -> DataFrame:
    """Last non-NULL monthly reading per entity, series and calendar quarter."""
    monthly = panel.monthly_resample(observations(spark, root))
    return aggregates.quarterly_last(monthly).select(E, S, "quarter", "last_month", V)


QUARTERLY_LAST_SQL = "WITH " + q.resample_ctes("r") + """
SELECT entity_id, series_id, CAST(date_trunc('quarter', month) AS DATE) AS quarter,
       max(month) AS last_month, arg_max(value, month) AS value
FROM r WHERE value IS NOT NULL GROUP BY ALL"""


def history_percentile(spark: SparkSession, root: str, since: str = "1990-01-01") -> DataFrame:
    """Percentile rank of each entity-series' latest month in its history."""
    monthly = panel.monthly_resample(observations(spark, root))
    hist = monthly.where(F.col(M) >= F.to_date(F.lit(since)))
    return aggregates.percentile_of_latest(hist, [E, S], M)


HISTORY_PERCENTILE_SQL = "WITH " + q.resample_ctes("r") + """,
h AS (SELECT * FROM r WHERE value IS NOT NULL AND month >= DATE '1990-01-01'),
l AS (SELECT entity_id, series_id, arg_max(value, month) AS latest FROM h GROUP BY ALL),
c AS (SELECT h.entity_id, h.series_id, any_value(l.latest) AS latest, count(*) AS n,
             count(*) FILTER (WHERE h.value < l.latest) AS lt,
             count(*) FILTER (WHERE h.value <= l.latest) AS le
      FROM h JOIN l USING (entity_id, series_id) GROUP BY ALL)
SELECT entity_id, series_id, latest, n,
       CAST(floor((lt + le + CASE WHEN le > lt THEN 1 ELSE 0 END) * 50.0 / n) AS INTEGER)
         AS percentile
FROM c"""


def approx_history_percentile(spark: SparkSession, root: str, since: str = "1990-01-01",
                              grid: int = 1000, accuracy: int = 10000) -> DataFrame:
    """Approximate mid-rank percentile of each series' latest reading.

    Every stored row since ``since`` counts.  A mergeable quantile sketch per
    entity-series (``percentile_approx`` at ``grid`` mid-points) is built with
    partial aggregation, so a series holding a large share of all rows never
    lands whole in one task.  The rank of the latest value is read off the
    sketch: grid quantiles below it count fully, equal ones by half.
    """
    rows = panel.clean_values(observations(spark, root), start=since)
    probs = [(i + 0.5) / grid for i in range(grid)]
    sketch = rows.groupBy(E, S).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(V, probs, accuracy).alias("_q"))
    daily = panel.daily_means(rows)
    latest = aggregates.latest_values(daily, [E, S], D).select(E, S, F.col(V).alias("latest"))
    joined = sketch.join(latest, [E, S])
    below = F.size(F.filter("_q", lambda x: x < F.col("latest")))
    equal = F.size(F.filter("_q", lambda x: x == F.col("latest")))
    est = (below + equal * 0.5) * 100.0 / grid
    return joined.select(E, S, "latest", "n", est.cast("double").alias("percentile_est"))


def attach_recession_flag(spark: SparkSession, root: str) -> DataFrame:
    """Each monthly series with its entity's recession flag (0 where missing)."""
    monthly = panel.monthly_resample(observations(spark, root))
    left = monthly.where((F.col(S) != "USREC") & F.col(V).isNotNull())
    right = monthly.where(F.col(S) == "USREC").select(E, M, F.col(V).alias("_rec"))
    flag = F.when(F.col("_rec") >= 0.5, 1).otherwise(0).cast("int")
    return left.join(right, [E, M], "left").select(E, S, M, V, flag.alias("recession"))


ATTACH_RECESSION_FLAG_SQL = "WITH " + q.resample_ctes("r") + """
SELECT l.entity_id, l.series_id, l.month, l.value,
       CAST(CASE WHEN f.value >= 0.5 THEN 1 ELSE 0 END AS INTEGER) AS recession
FROM r l LEFT JOIN (SELECT * FROM r WHERE series_id = 'USREC') f
  ON l.entity_id = f.entity_id AND l.month = f.month
WHERE l.series_id <> 'USREC' AND l.value IS NOT NULL"""


ASOF_RIGHT = ["UNRATE", "FEDFUNDS", "CPIAUCSL", "GDP"]


def asof_align(spark: SparkSession, root: str) -> DataFrame:
    """Each daily spread reading with the latest monthly value of four series."""
    obs = observations(spark, root)
    left = panel.daily_means(panel.clean_values(obs, ["T10Y2Y"])).select(
        E, D, F.col(V).alias("t10y2y"))
    right = panel.monthly_resample(obs, ASOF_RIGHT).where(F.col(V).isNotNull())
    right = right.select(E, F.col(M).alias(D),
                         *[F.when(F.col(S) == s, F.col(V)).alias(s.lower()) for s in ASOF_RIGHT])
    return joins.asof_join(left, right, [E], D, [s.lower() for s in ASOF_RIGHT])


ASOF_ALIGN_SQL = "WITH " + q.resample_ctes("r", ASOF_RIGHT) + """,
l AS (SELECT entity_id, observation_date, avg(value) AS t10y2y FROM observations
      WHERE series_id = 'T10Y2Y' AND value IS NOT NULL AND NOT isnan(value) GROUP BY ALL)
SELECT l.entity_id, l.observation_date, l.t10y2y,
  (SELECT arg_max(value, month) FROM r WHERE r.entity_id = l.entity_id AND series_id = 'UNRATE'
     AND value IS NOT NULL AND month <= l.observation_date) AS unrate,
  (SELECT arg_max(value, month) FROM r WHERE r.entity_id = l.entity_id AND series_id = 'FEDFUNDS'
     AND value IS NOT NULL AND month <= l.observation_date) AS fedfunds,
  (SELECT arg_max(value, month) FROM r WHERE r.entity_id = l.entity_id AND series_id = 'CPIAUCSL'
     AND value IS NOT NULL AND month <= l.observation_date) AS cpiaucsl,
  (SELECT arg_max(value, month) FROM r WHERE r.entity_id = l.entity_id AND series_id = 'GDP'
     AND value IS NOT NULL AND month <= l.observation_date) AS gdp
FROM l"""


# ---------------------------------------------------------------- window statistics

def _nine_panel(spark: SparkSession, root: str) -> DataFrame:
    """The nine-series monthly panel, spanning each entity's months over those series."""
    return panel.monthly_panel(observations(spark, root), NINE)


def period_change(spark: SparkSession, root: str, n: int = 12) -> DataFrame:
    """Absolute and percent change over ``n`` panel months, long form."""
    wide = _nine_panel(spark, root)
    w = Window.partitionBy(E).orderBy(M)
    cols = []
    for s in NINE:
        earlier = F.lag(F.col(s), n).over(w)
        cols += [(F.col(s) - earlier).alias(f"{s}__diff"),
                 ratio_pct(F.col(s), earlier).alias(f"{s}__pct")]
    wide = wide.select("*", *cols)
    return long_structs(wide, [E, M], NINE,
                        {"value": "{s}", "diff": "{s}__diff", "pct": "{s}__pct"}
                        ).select(E, S, M, V, "diff", "pct")


def _period_change_sql(n: int = 12) -> str:
    parts = [f"""SELECT entity_id, '{s}' AS series_id, month, "{s}" AS value,
  "{s}" - {q.lag(f'"{s}"', n)} AS diff, {q.pct(f'"{s}"', q.lag(f'"{s}"', n))} AS pct FROM p"""
             for s in NINE]
    return "WITH " + q.panel_ctes("p", NINE) + "\n" + "\nUNION ALL\n".join(parts)


PERIOD_CHANGE_SQL = _period_change_sql()


def rolling_stats(spark: SparkSession, root: str, n: int = 12,
                  min_periods: int | None = None) -> DataFrame:
    """Trailing mean, deviation, minimum and maximum over ``n`` panel months."""
    wide = _nine_panel(spark, root)
    cols = []
    for s in NINE:
        for fn, nm in (("avg", "mean"), ("stddev", "std"), ("min", "min"), ("max", "max")):
            cols.append(windows.rolling(s, n, [E], M, fn, min_periods).alias(f"{s}__{nm}"))
    wide = wide.select("*", *cols)
    return long_structs(wide, [E, M], NINE, {
        "value": "{s}", "mean": "{s}__mean", "std": "{s}__std", "min": "{s}__min",
        "max": "{s}__max"}).select(E, S, M, V, "mean", "std", "min", "max")


def _rolling_stats_sql(n: int = 12) -> str:
    fr = f"OVER (PARTITION BY entity_id ORDER BY month ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    parts = []
    for s in NINE:
        c = f'"{s}"'
        ok = f"count({c}) {fr} >= {n}"
        parts.append(f"""SELECT entity_id, '{s}' AS series_id, month, {c} AS value,
  CASE WHEN {ok} THEN avg({c}) {fr} END AS mean,
  CASE WHEN {ok} AND count({c}) {fr} >= 2 THEN stddev_samp({c}) {fr} END AS std,
  CASE WHEN {ok} THEN min({c}) {fr} END AS min,
  CASE WHEN {ok} THEN max({c}) {fr} END AS max FROM p""")
    return "WITH " + q.panel_ctes("p", NINE) + "\n" + "\nUNION ALL\n".join(parts)


ROLLING_STATS_SQL = _rolling_stats_sql()


def lag_features(spark: SparkSession, root: str) -> DataFrame:
    """Row lags 1, 3, 6, 12 and a 3-row mean and deviation; complete rows only."""
    frame = forecast_frame(spark, root)
    daily = frame.groupBy(E, S, "ds").agg(F.avg("y").alias("y"))
    w = Window.partitionBy(E, S).orderBy("ds")
    out = daily.select(
        E, S, "ds", "y",
        *[F.lag("y", k).over(w).alias(f"lag_{k}") for k in (1, 3, 6, 12)],
        windows.rolling("y", 3, [E, S], "ds", "avg").alias("rolling_mean_3"),
        windows.rolling("y", 3, [E, S], "ds", "stddev").alias("rolling_std_3"),
    )
    return out.na.drop()


LAG_FEATURES_SQL = f"""
WITH d AS (SELECT entity_id, series_id, observation_date AS ds, avg(value) AS y FROM observations
           WHERE series_id IN ({q.quoted(catalog.INDICATOR_SERIES)})
             AND value IS NOT NULL AND NOT isnan(value) GROUP BY ALL),
f AS (SELECT *,
  lag(y, 1) OVER w AS lag_1, lag(y, 3) OVER w AS lag_3, lag(y, 6) OVER w AS lag_6,
  lag(y, 12) OVER w AS lag_12,
  CASE WHEN count(y) OVER w3 = 3 THEN avg(y) OVER w3 END AS rolling_mean_3,
  CASE WHEN count(y) OVER w3 = 3 THEN stddev_samp(y) OVER w3 END AS rolling_std_3
  FROM d
  WINDOW w AS (PARTITION BY entity_id, series_id ORDER BY ds),
         w3 AS (PARTITION BY entity_id, series_id ORDER BY ds
                ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))
SELECT * FROM f WHERE lag_1 IS NOT NULL AND lag_3 IS NOT NULL AND lag_6 IS NOT NULL
  AND lag_12 IS NOT NULL AND rolling_mean_3 IS NOT NULL AND rolling_std_3 IS NOT NULL"""


def streak_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive months so far with an inverted yield spread."""
    wide = _nine_panel(spark, root).select(E, M, F.col("T10Y2Y").alias("t10y2y"))
    return windows.with_streak(wide, F.col("t10y2y") < 0, [E], M)


STREAK_LENGTHS_SQL = "WITH " + q.panel_ctes("p", NINE) + """,
r AS (SELECT entity_id, month, "T10Y2Y" AS t10y2y,
             coalesce("T10Y2Y" < 0, false) AS inv,
             sum(CASE WHEN coalesce("T10Y2Y" < 0, false) THEN 0 ELSE 1 END)
               OVER (PARTITION BY entity_id ORDER BY month) AS run
      FROM p)
SELECT entity_id, month, t10y2y,
       CAST(sum(CAST(inv AS INTEGER)) OVER (PARTITION BY entity_id, run ORDER BY month) AS INTEGER)
         AS streak
FROM r"""


def flag_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Start and end of each run of recession months per entity."""
    wide = _nine_panel(spark, root).select(
        E, M, (F.coalesce(F.col("USREC"), F.lit(0.0)) == 1).alias("_flag"))
    segs = windows.runs(wide, [E], M, "_flag").where(F.col("_flag"))
    return segs.select(
        E, F.col("start").alias("start_month"),
        F.coalesce(F.col("next_start"), F.col("last")).alias("end_month"),
        F.col("n").cast("int").alias("n_months"),
        F.col("next_start").isNull().alias("open"))


FLAG_INTERVALS_SQL = "WITH " + q.panel_ctes("p", NINE) + """,
f AS (SELECT entity_id, month, coalesce("USREC", 0) = 1 AS flag FROM p),
g AS (SELECT *, sum(CASE WHEN flag IS DISTINCT FROM prev THEN 1 ELSE 0 END)
                  OVER (PARTITION BY entity_id ORDER BY month) AS seg
      FROM (SELECT *, lag(flag) OVER (PARTITION BY entity_id ORDER BY month) AS prev FROM f)),
s AS (SELECT entity_id, seg, any_value(flag) AS flag, min(month) AS start_month,
             max(month) AS last_month, count(*) AS n FROM g GROUP BY ALL),
t AS (SELECT *, lead(start_month) OVER (PARTITION BY entity_id ORDER BY seg) AS next_start FROM s)
SELECT entity_id, start_month, coalesce(next_start, last_month) AS end_month,
       CAST(n AS INTEGER) AS n_months, next_start IS NULL AS open
FROM t WHERE flag"""


def threshold_crossings(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Months where a monthly series rises to or above ``threshold``."""
    monthly = panel.monthly_resample(observations(spark, root)).where(F.col(V).isNotNull())
    return windows.crossings(monthly, [E, S], M, V, threshold).select(
        E, S, M, V, "previous_value")


THRESHOLD_CROSSINGS_SQL = "WITH " + q.resample_ctes("r") + """
SELECT entity_id, series_id, month, value, previous_value FROM (
  SELECT *, lag(value) OVER (PARTITION BY entity_id, series_id ORDER BY month) AS previous_value
  FROM r WHERE value IS NOT NULL)
WHERE value >= 0.5 AND previous_value < 0.5"""


def recession_target(spark: SparkSession, root: str, mode: str = "trailing") -> DataFrame:
    """Binary recession label per entity-month from the panel's USREC column.

    ``trailing`` (default) is the maximum flag over months t-10 to t+1;
    ``forward`` is the maximum over t+1 to t+12.  All twelve months must be
    present and non-NULL.
    """
    wide = panel.monthly_panel(observations(spark, root), ["USREC"], span_series=None)
    lo, hi = (-10, 1) if mode == "trailing" else (1, 12)
    label = windows.window_max("USREC", [E], M, lo, hi).cast("int")
    return wide.select(E, M, label.alias("label"))


RECESSION_TARGET_SQL = "WITH " + q.panel_ctes("p", ["USREC"], span=None) + """
SELECT entity_id, month,
  CAST(CASE WHEN count("USREC") OVER w = 12 THEN trunc(max("USREC") OVER w) END AS INTEGER) AS label
FROM p WINDOW w AS (PARTITION BY entity_id ORDER BY month ROWS BETWEEN 10 PRECEDING AND 1 FOLLOWING)"""


# ---------------------------------------------------------------- trend mart

TIE_ORDER = [D, V, "realtime_start", "realtime_end", "loaded_at"]


def trend_mart(staged: DataFrame) -> DataFrame:
    """Row lags 1, 3, 12, a trailing 12-row mean and percent changes per series.

    Lags count rows, not months; rows on one date are ordered by the full row.
    The row windows run on range partitions, so a series holding a large
    share of the raw rows (reloads, vintages) is split across tasks.
    """
    win = windows.ranged_row_windows(staged.select(E, S, *TIE_ORDER), [E, S], TIE_ORDER, V,
                                     (1, 3, 12), 12)
    out = win.select(E, S, D, V, F.col("lag_1").alias("value_lag_1m"),
                     F.col("lag_3").alias("value_lag_3m"), F.col("lag_12").alias("value_lag_12m"),
                     F.col("mean_12").alias("rolling_12m_avg"))
    def change(base: str):
        return rnd(F.try_divide(F.col(V) - F.col(base), F.when(F.col(base) != 0, F.col(base)))
                       * 100, 4)
    return out.select("*", change("value_lag_1m").alias("mom_pct_change"),
                      change("value_lag_12m").alias("yoy_pct_change"))


def build_trend_mart(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the staged table and the trend mart; return the mart."""
    base = out or new_run_dir(spark, "trend_mart")
    stage_observations(spark, root).write.mode("overwrite").parquet(f"{base}/staged")
    staged = spark.read.parquet(f"{base}/staged")
    trend_mart(staged).write.mode("overwrite").parquet(f"{base}/mart")
    return spark.read.parquet(f"{base}/mart")


BUILD_TREND_MART_SQL = """
WITH s AS (SELECT * FROM observations WHERE value IS NOT NULL AND NOT isnan(value)),
l AS (SELECT entity_id, series_id, observation_date, value,
  lag(value, 1) OVER w AS value_lag_1m, lag(value, 3) OVER w AS value_lag_3m,
  lag(value, 12) OVER w AS value_lag_12m,
  avg(value) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS rolling_12m_avg
  FROM s WINDOW w AS (PARTITION BY entity_id, series_id
                      ORDER BY observation_date NULLS FIRST, value NULLS FIRST,
                               realtime_start NULLS FIRST, realtime_end NULLS FIRST,
                               loaded_at NULLS FIRST))
SELECT *,
  round(CASE WHEN value_lag_1m <> 0 THEN (value - value_lag_1m) / value_lag_1m * 100 END, 4)
    AS mom_pct_change,
  round(CASE WHEN value_lag_12m <> 0 THEN (value - value_lag_12m) / value_lag_12m * 100 END, 4)
    AS yoy_pct_change
FROM l"""
