"""Distribution drift of each entity-series: a trailing baseline window
against the most recent window, compared by the population stability index
on baseline-standardised fixed bins.

All statistics are per (entity, series) aggregates; the bin counts of both
windows come out of one conditional aggregation, so no bin grid is joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macrolens import catalog
from macrolens.functions.columns import ratio_pct, rnd
from macrolens.operators import panel
from macrolens.plans import sqltext as q
from macrolens.session import read_table

E, S, M, V = "entity_id", "series_id", "month", "value"
DRIFT_SERIES = catalog.INDICATOR_SERIES
DRIFT_YOY = ["GDP", "CPIAUCSL", "RSXFS", "PAYEMS", "HOUST"]
BINS = 10
CLIP = 4.0


def trailing_drift_windows(spark: SparkSession, root: str, reference_months: int = 60,
                           current_months: int = 12) -> DataFrame:
    """Baseline and current windows of each entity-series' stationary monthly history."""
    obs = read_table(spark, root, "observations")
    monthly = panel.monthly_resample(obs, DRIFT_SERIES)
    filled = panel.forward_fill(monthly, [V], [E, S], M, 3).where(F.col(V).isNotNull())
    w = Window.partitionBy(E, S).orderBy(M)
    val = F.when(F.col(S).isin(DRIFT_YOY), ratio_pct(F.col(V), F.lag(V, 12).over(w))).otherwise(F.col(V))
    st = filled.select(E, S, M, val.alias(V)).where(F.col(V).isNotNull())
    last = F.max(M).over(Window.partitionBy(E, S))
    cutoff = F.add_months(last, -current_months)
    window = (F.when(F.col(M) >= cutoff, "current")
              .when(F.col(M) >= F.add_months(cutoff, -reference_months), "baseline"))
    out = st.withColumn("window", window)
    return out.where(F.col("window").isNotNull())


def _bin(z: Column) -> Column:
    raw = F.floor((z + F.lit(CLIP)) * F.lit(BINS / (2 * CLIP)))
    return F.least(raw, F.lit(BINS - 1))


def psi_table(windows: DataFrame, keys=(E, S), min_base: int = BINS, min_cur: int = 2) -> DataFrame:
    """PSI per key from rows tagged ``window`` = 'baseline' or 'current'."""
    keys = list(keys)
    base = F.col("window") == "baseline"
    g = Window.partitionBy(*keys)
    tagged = windows.select(
        *keys, V, "window",
        F.avg(F.when(base, F.col(V))).over(g).alias("_m"),
        F.stddev_samp(F.when(base, F.col(V))).over(g).alias("_s"))
    z = F.least(F.greatest((F.col(V) - F.col("_m")) / F.col("_s"), F.lit(-CLIP)), F.lit(CLIP))
    tagged = tagged.withColumn("_b", F.when(F.col("_s") >= 1e-10, _bin(z)))
    aggs = [F.count_if(base).alias("_nb"), F.count_if(~base).alias("_nc"),
            F.avg(F.when(~base, F.col(V))).alias("_mc"), F.first("_m").alias("_m"),
            F.first("_s").alias("_s")]
    for i in range(BINS):
        aggs += [F.count_if(base & (F.col("_b") == i)).alias(f"_b{i}"),
                 F.count_if(~base & (F.col("_b") == i)).alias(f"_c{i}")]
    a = tagged.groupBy(*keys).agg(*aggs)
    terms = []
    for i in range(BINS):
        pb = (F.col(f"_b{i}") + 0.5) / (F.col("_nb") + BINS * 0.5)
        pc = (F.col(f"_c{i}") + 0.5) / (F.col("_nc") + BINS * 0.5)
        terms.append((pb - pc) * F.log(pb / pc))
    total = sum(terms[1:], terms[0])
    psi = (F.when((F.col("_nb") < min_base) | (F.col("_nc") < min_cur), F.lit(None).cast("double"))
           .when(F.col("_s") < 1e-10,
                 F.when(F.abs(F.col("_mc") - F.col("_m")) < 1e-10, 0.0).otherwise(1.0))
           .otherwise(rnd(F.greatest(total, F.lit(0.0)), 6)))
    return a.select(*keys, psi.alias("psi"))


def population_stability(spark: SparkSession, root: str) -> DataFrame:
    """PSI between the baseline and current window of each entity-series."""
    return psi_table(trailing_drift_windows(spark, root))


def severity(psi: Column) -> Column:
    return (F.when(psi.isNull(), "insufficient_data").when(psi < 0.10, "stable")
            .when(psi < 0.25, "minor").when(psi < 1, "moderate").otherwise("high"))


def drift_report(spark: SparkSession, root: str, threshold: float = 0.25) -> DataFrame:
    """PSI, severity and window summaries per entity-series with both windows."""
    wins = trailing_drift_windows(spark, root)
    base, cur = F.col("window") == "baseline", F.col("window") == "current"

    def summary(flag: Column, p: str):
        return [F.count_if(flag).alias(f"{p}_n"), F.avg(F.when(flag, F.col(V))).alias(f"{p}_mean"),
                F.stddev_samp(F.when(flag, F.col(V))).alias(f"{p}_std"),
                F.min(F.when(flag, F.col(M))).alias(f"{p}_start"),
                F.max(F.when(flag, F.col(M))).alias(f"{p}_end")]

    stats = wins.groupBy(E, S).agg(*summary(base, "ref"), *summary(cur, "cur"))
    stats = stats.where((F.col("ref_n") > 0) & (F.col("cur_n") > 0))
    out = stats.join(psi_table(wins), [E, S])
    psi = F.col("psi")
    return out.select(
        E, S, "psi", severity(psi).alias("severity"),
        F.coalesce(psi > threshold, F.lit(False)).alias("drifted"),
        F.when(F.col(S).isin(DRIFT_YOY), "yoy_pct").otherwise("level").alias("transform"),
        "ref_n", rnd("ref_mean", 4).alias("ref_mean"), rnd("ref_std", 4).alias("ref_std"),
        "ref_start", "ref_end", "cur_n", rnd("cur_mean", 4).alias("cur_mean"),
        rnd("cur_std", 4).alias("cur_std"), "cur_start", "cur_end")


# ---------------------------------------------------------------- result SQL

_WINDOW_CTES = "WITH " + q.resample_ctes("r", DRIFT_SERIES) + f""",
f AS (SELECT entity_id, series_id, month,
        last_value(value IGNORE NULLS) OVER (PARTITION BY entity_id, series_id ORDER BY month
                                             ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS value
      FROM r),
g AS (SELECT entity_id, series_id, month,
        CASE WHEN series_id IN ({q.quoted(DRIFT_YOY)})
             THEN {q.pct('value', 'lag(value, 12) OVER (PARTITION BY entity_id, series_id ORDER BY month)')}
             ELSE value END AS value
      FROM f WHERE value IS NOT NULL),
h AS (SELECT *, max(month) OVER (PARTITION BY entity_id, series_id) AS last FROM g
      WHERE value IS NOT NULL),
wn AS (SELECT entity_id, series_id, month, value,
         CASE WHEN month >= CAST(last - INTERVAL 12 MONTH AS DATE) THEN 'current'
              WHEN month >= CAST(last - INTERVAL 72 MONTH AS DATE) THEN 'baseline' END AS "window"
       FROM h)"""

TRAILING_DRIFT_WINDOWS_SQL = _WINDOW_CTES + '\nSELECT * FROM wn WHERE "window" IS NOT NULL'

_PSI_CTES = _WINDOW_CTES + """,
w2 AS (SELECT * FROM wn WHERE "window" IS NOT NULL),
st AS (SELECT entity_id, series_id, avg(value) FILTER (WHERE "window" = 'baseline') AS m,
         stddev_samp(value) FILTER (WHERE "window" = 'baseline') AS s,
         avg(value) FILTER (WHERE "window" = 'current') AS mc,
         count(*) FILTER (WHERE "window" = 'baseline') AS nb,
         count(*) FILTER (WHERE "window" = 'current') AS nc FROM w2 GROUP BY ALL),
bz AS (SELECT w2.*, st.s, least(floor((greatest(least((value - m) / s, 4.0), -4.0) + 4.0) * 1.25), 9)
         AS b FROM w2 JOIN st USING (entity_id, series_id) WHERE st.s >= 1e-10),
bc AS (SELECT entity_id, series_id, b, count(*) FILTER (WHERE "window" = 'baseline') AS cb,
         count(*) FILTER (WHERE "window" = 'current') AS cc FROM bz GROUP BY ALL),
grid AS (SELECT st.*, g.b FROM st CROSS JOIN range(10) g(b)),
pr AS (SELECT grid.entity_id, grid.series_id,
         (coalesce(cb, 0) + 0.5) / (nb + 5.0) AS pb, (coalesce(cc, 0) + 0.5) / (nc + 5.0) AS pc
       FROM grid LEFT JOIN bc USING (entity_id, series_id, b)),
ps AS (SELECT entity_id, series_id, sum((pb - pc) * ln(pb / pc)) AS t FROM pr GROUP BY ALL),
psi AS (SELECT st.entity_id, st.series_id,
          CASE WHEN nb < 10 OR nc < 2 THEN NULL
               WHEN s < 1e-10 THEN CASE WHEN abs(mc - m) < 1e-10 THEN 0.0 ELSE 1.0 END
               ELSE round(greatest(t, 0.0), 6) END AS psi
        FROM st LEFT JOIN ps USING (entity_id, series_id))"""

POPULATION_STABILITY_SQL = _PSI_CTES + "\nSELECT * FROM psi"

DRIFT_REPORT_SQL = _PSI_CTES + f""",
sm AS (SELECT entity_id, series_id,
  count(*) FILTER (WHERE "window" = 'baseline') AS ref_n,
  round(avg(value) FILTER (WHERE "window" = 'baseline'), 4) AS ref_mean,
  round(stddev_samp(value) FILTER (WHERE "window" = 'baseline'), 4) AS ref_std,
  min(month) FILTER (WHERE "window" = 'baseline') AS ref_start,
  max(month) FILTER (WHERE "window" = 'baseline') AS ref_end,
  count(*) FILTER (WHERE "window" = 'current') AS cur_n,
  round(avg(value) FILTER (WHERE "window" = 'current'), 4) AS cur_mean,
  round(stddev_samp(value) FILTER (WHERE "window" = 'current'), 4) AS cur_std,
  min(month) FILTER (WHERE "window" = 'current') AS cur_start,
  max(month) FILTER (WHERE "window" = 'current') AS cur_end FROM w2 GROUP BY ALL)
SELECT sm.entity_id, sm.series_id, psi,
  CASE WHEN psi IS NULL THEN 'insufficient_data' WHEN psi < 0.10 THEN 'stable'
       WHEN psi < 0.25 THEN 'minor' WHEN psi < 1 THEN 'moderate' ELSE 'high' END AS severity,
  coalesce(psi > 0.25, false) AS drifted,
  CASE WHEN sm.series_id IN ({q.quoted(DRIFT_YOY)}) THEN 'yoy_pct' ELSE 'level' END AS transform,
  ref_n, ref_mean, ref_std, ref_start, ref_end, cur_n, cur_mean, cur_std, cur_start, cur_end
FROM sm JOIN psi USING (entity_id, series_id) WHERE ref_n > 0 AND cur_n > 0"""
