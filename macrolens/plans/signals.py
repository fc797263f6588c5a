"""Rule-based signals: the unemployment (Sahm) recession signal, payroll
momentum, signal accuracy against recession months, the output gap from a
Hodrick-Prescott trend and the Taylor policy rule.

Monthly work runs on the wide panel partitioned by entity; the trend fit
runs per entity (or entity-series) on at most a few hundred quarters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macrolens.functions.columns import band, clip, is_missing, ratio_pct, rnd
from macrolens.operators import aggregates, fits, panel, windows
from macrolens.plans import sqltext as q
from macrolens.session import read_table

E, S, M, V = "entity_id", "series_id", "month", "value"
SAHM_SERIES = ["UNRATE", "PAYEMS", "USREC"]
TAYLOR_SERIES = ["FEDFUNDS", "CPIAUCSL", "GDP"]


def _obs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "observations")


def _w():
    return Window.partitionBy(E).orderBy(M)


def sahm_panel(spark: SparkSession, root: str) -> DataFrame:
    """Panel over UNRATE, PAYEMS and USREC with the unrounded signal columns.

    ``sahm`` is the 3-month mean of unemployment minus its 12-month minimum,
    each over full windows; payroll change, its 3-month mean and YoY % ride
    along.
    """
    return sahm_columns(_obs(spark, root))


def sahm_columns(obs: DataFrame) -> DataFrame:
    """The signal panel of :func:`sahm_panel` from any observation rows."""
    return sahm_from_means(panel.monthly_means_wide(obs, SAHM_SERIES))


def sahm_from_means(months: DataFrame) -> DataFrame:
    """The signal panel from the monthly means of its series."""
    wide = panel.dense_panel(months, SAHM_SERIES)
    avg3 = windows.rolling("UNRATE", 3, [E], M, "avg")
    min12 = windows.rolling("UNRATE", 12, [E], M, "min")
    mom = F.col("PAYEMS") - F.lag("PAYEMS", 1).over(_w())
    out = wide.select("*", (avg3 - min12).alias("sahm"), mom.alias("mom"),
                      ratio_pct(F.col("PAYEMS"), F.lag("PAYEMS", 12).over(_w())).alias("yoy"))
    return out.withColumn("mom_3m", windows.rolling("mom", 3, [E], M, "avg"))


def sahm_signal(c):
    return band(rnd(c, 4), [(0.3, "clear"), (0.5, "warning")], "recession")


def sahm_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Monthly unemployment signal with payroll momentum, flag and band."""
    p = sahm_panel(spark, root).where(F.col("sahm").isNotNull())
    return p.select(
        E, M, rnd("sahm", 4).alias("sahm"), rnd("UNRATE", 4).alias("unrate"),
        rnd("mom", 1).alias("payems_mom"), rnd("mom_3m", 1).alias("payems_3m"),
        rnd("yoy", 2).alias("payems_yoy"),
        F.coalesce(F.col("USREC").cast("int"), F.lit(0)).alias("recession"),
        sahm_signal(F.col("sahm")).alias("signal"))


def realtime_sahm_signal(spark: SparkSession, root: str) -> DataFrame:
    """The unemployment signal at each month's end from the data published by then, beside today's.

    Each release of a reading holds from its day until the next release, so the readings
    known at a month's end are a small table of their own.  Its signal looks back over
    twelve months, plus three that a gap may be filled from; older readings are left out.
    """
    date, start, known = "observation_date", "realtime_start", [E, "as_of"]
    releases = (read_table(spark, root, "release_vintages").where((F.col(S) == "UNRATE") & ~is_missing(F.col(V)))
                .select(E, date, start, V).distinct().groupBy(E, date, start).agg(F.avg(V).alias(V)))
    until = F.lead(start).over(Window.partitionBy(E, date).orderBy(start))
    last = F.max(start).over(Window.partitionBy(E))
    held = releases.repartition(E).select(
        "*", until.isNull().alias("final"), F.trunc(start, "month").alias("_from"),
        F.coalesce(F.add_months(F.trunc(until, "month"), -1), F.trunc(last, "month")).alias("_to"))
    seen = held.where("_to >= _from").select(E, date, V, F.explode(F.expr("sequence(_from, _to, INTERVAL 1 MONTH)")).alias("as_of"))
    newest = F.max(F.trunc(date, "month")).over(Window.partitionBy(*known))
    seen = seen.withColumn("_newest", newest).where(F.trunc(date, "month") >= F.add_months("_newest", -14))
    # A month's end of an entity takes the place of the entity: each has a panel of its own.
    then = (sahm_columns(seen.select(F.struct(*known).alias(E), F.lit("UNRATE").alias(S), date, V))
            .groupBy(E).agg(F.max(M).alias(M), F.max_by("sahm", M).alias("sahm"))
            .select(f"{E}.*", M, rnd("sahm", 4).alias("realtime_sahm")).where("realtime_sahm is not null"))
    now = sahm_columns(held.where("final").select(E, F.lit("UNRATE").alias(S), date, V)).select(E, M, rnd("sahm", 4).alias("final_sahm"))
    return then.join(now, [E, M], "left").select(
        E, F.last_day("as_of").alias("as_of"), M, "realtime_sahm", sahm_signal(F.col("realtime_sahm")).alias("realtime_signal"),
        "final_sahm", sahm_signal(F.col("final_sahm")).alias("final_signal"))


def payroll_momentum(spark: SparkSession, root: str) -> DataFrame:
    """Monthly payroll change, its 3-month mean and YoY percent, unrounded."""
    p = sahm_panel(spark, root)
    return p.select(E, M, F.col("PAYEMS").alias("payems"), "mom", "mom_3m", "yoy")


def _month_index(c):
    return F.year(c) * 12 + F.month(c)


def signal_episodes(spark: SparkSession, root: str, since: str = "1970-01-01",
                    threshold: float = 0.5, before: int = 3, after: int = 9) -> DataFrame:
    """Signal months since ``since`` with crossing, onset and nearby-recession flags.

    The month list is the non-NULL signal months; "previous" means the
    previous listed month.  The window ``[month - before, month + after]`` is
    a range frame on a month number, so no interval join is needed.
    """
    p = (sahm_panel(spark, root)
         .where(F.col("sahm").isNotNull() & (F.col(M) >= F.to_date(F.lit(since))))
         .select(E, M, "sahm", F.coalesce(F.col("USREC"), F.lit(0.0)).alias("usrec")))
    w = _w()
    near = Window.partitionBy(E).orderBy(_month_index(F.col(M))).rangeBetween(-before, after)
    prev_sahm = F.lag("sahm").over(w)
    prev_rec = F.lag("usrec").over(w)
    return p.select(
        E, M, "sahm", "usrec",
        ((F.col("sahm") >= threshold) & (prev_sahm < threshold)).alias("crossing"),
        ((F.col("usrec") == 1) & (prev_rec == 0)).alias("onset"),
        F.min(F.when(F.col("usrec") >= 1, F.col(M))).over(near).alias("first_recession_month"))


def sahm_signal_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Per entity since 1970: crossings, correct signals, false positives, onsets."""
    ep = signal_episodes(spark, root)
    cross = F.coalesce(F.col("crossing"), F.lit(False))
    hit = F.col("first_recession_month").isNotNull()
    return ep.groupBy(E).agg(
        F.count_if(cross).alias("n_threshold_crossings"),
        F.count_if(cross & hit).alias("n_correct_signals"),
        F.count_if(cross & ~hit).alias("n_false_positives"),
        F.count_if(F.coalesce(F.col("onset"), F.lit(False))).alias("n_recession_onsets"))


def match_signal_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Each signal crossing since 1970 with whether a recession month was near."""
    ep = signal_episodes(spark, root).where(F.col("crossing"))
    return ep.select(E, M, "sahm", F.col("first_recession_month").isNotNull().alias("correct"),
                     "first_recession_month")


# ---------------------------------------------------------------- trend and policy rule

def hp_filter_trend(spark: SparkSession, root: str, lamb: float = 1600.0) -> DataFrame:
    """Hodrick-Prescott trend and cycle of every quarterly entity-series."""
    monthly = panel.monthly_resample(_obs(spark, root))
    quarters = aggregates.quarterly_last(monthly).select(E, S, "quarter", V)
    return fits.hp_filter(quarters, [E, S], "quarter", V, lamb).select(
        E, S, "quarter", V, "trend", "cycle")


def output_gap_panel(spark: SparkSession, root: str, lamb: float = 1600.0,
                     min_quarters: int = 16, limit: float = 6.0) -> DataFrame:
    """Panel over FEDFUNDS, CPIAUCSL and GDP with ``gdp``, ``trend``, ``output_gap``.

    GDP is carried forward without limit; its last value per quarter is
    smoothed per entity and joined back on the quarter start.  Entities with
    fewer than ``min_quarters`` quarters get a gap of 0.
    """
    wide = panel.monthly_panel(_obs(spark, root), TAYLOR_SERIES)
    wide = wide.withColumn("gdp", F.last("GDP", ignorenulls=True).over(
        _w().rowsBetween(Window.unboundedPreceding, 0)))
    qcol = F.trunc(M, "quarter")
    quarters = (wide.where(F.col("gdp").isNotNull())
                .groupBy(E, qcol.alias("quarter"))
                .agg(F.max_by("gdp", M).alias("qgdp")))
    trend = fits.hp_filter(quarters, [E], "quarter", "qgdp", lamb, min_points=min_quarters)
    joined = wide.join(trend.select(E, "quarter", "trend"),
                       [wide[E] == trend[E], qcol == trend["quarter"]], "left").drop(trend[E])
    # An entity has at most a few hundred quarters, so the set stays small.
    nq = F.size(F.collect_set(F.when(F.col("gdp").isNotNull(), qcol)).over(Window.partitionBy(E)))
    gap = clip(F.try_divide(F.col("gdp") - F.col("trend"), F.col("trend")) * 100, -limit, limit)
    return joined.withColumn("_nq", nq).withColumn(
        "output_gap", F.when(F.col("_nq") < min_quarters, F.lit(0.0)).otherwise(gap)
    ).drop("_nq", "quarter")


def output_gap(spark: SparkSession, root: str) -> DataFrame:
    """Monthly output gap: percent deviation of GDP from its smoothed trend."""
    return output_gap_panel(spark, root).select(E, M, "gdp", "trend", "output_gap")


def taylor_rule_monitor(spark: SparkSession, root: str, neutral: float = 2.0,
                        target: float = 2.0) -> DataFrame:
    """Policy-rule rate, backward and forward looking, against the actual rate."""
    p = output_gap_panel(spark, root)
    cpi = F.last("CPIAUCSL", ignorenulls=True).over(_w().rowsBetween(Window.unboundedPreceding, 0))
    p = p.withColumn("_cpi", cpi)
    p = p.withColumn("cpi_yoy", ratio_pct(F.col("_cpi"), F.lag("_cpi", 12).over(_w())))
    fwd = windows.rolling("cpi_yoy", 60, [E], M, "avg", 24)
    p = p.withColumn("pi_adjusted", F.col("cpi_yoy") - 0.5).withColumn("pi_forward", fwd - 0.5)

    def rule(pi):
        raw = F.lit(neutral) + pi + 0.5 * (pi - target) + 0.5 * F.col("output_gap")
        return clip(raw, -5.0, 25.0)

    p = p.select("*", rule(F.col("pi_adjusted")).alias("taylor"),
                 rule(F.col("pi_forward")).alias("taylor_forward"))
    p = p.where(F.col("FEDFUNDS").isNotNull() & F.col("taylor").isNotNull())
    gap = rnd(F.col("FEDFUNDS") - F.col("taylor"), 4)
    return p.select(
        E, M, rnd("FEDFUNDS", 4).alias("actual"), rnd("taylor", 4).alias("taylor"),
        rnd("taylor_forward", 4).alias("taylor_forward"), gap.alias("gap"),
        rnd("cpi_yoy", 4).alias("cpi_yoy"), rnd("pi_adjusted", 4).alias("pi_adjusted"),
        rnd("output_gap", 4).alias("output_gap"),
        F.when(gap < -0.75, "behind_curve").when(gap > 0.75, "ahead_curve")
        .otherwise("neutral").alias("band"))


# ---------------------------------------------------------------- result SQL

_SAHM_CTES = "WITH " + q.panel_ctes("p", SAHM_SERIES) + """,
s1 AS (SELECT *,
  CASE WHEN count("UNRATE") OVER w3 = 3 THEN avg("UNRATE") OVER w3 END
  - CASE WHEN count("UNRATE") OVER w12 = 12 THEN min("UNRATE") OVER w12 END AS sahm,
  "PAYEMS" - lag("PAYEMS") OVER w AS mom,
  (CASE WHEN lag("PAYEMS", 12) OVER w <> 0 THEN "PAYEMS" / lag("PAYEMS", 12) OVER w - 1 END) * 100
    AS yoy
  FROM p WINDOW w AS (PARTITION BY entity_id ORDER BY month),
    w3 AS (PARTITION BY entity_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
    w12 AS (PARTITION BY entity_id ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)),
s AS (SELECT *, CASE WHEN count(mom) OVER w3 = 3 THEN avg(mom) OVER w3 END AS mom_3m FROM s1
  WINDOW w3 AS (PARTITION BY entity_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))"""

SAHM_MONITOR_SQL = _SAHM_CTES + """
SELECT entity_id, month, round(sahm, 4) AS sahm, round("UNRATE", 4) AS unrate,
  round(mom, 1) AS payems_mom, round(mom_3m, 1) AS payems_3m, round(yoy, 2) AS payems_yoy,
  CAST(coalesce(CAST("USREC" AS INTEGER), 0) AS INTEGER) AS recession,
  CASE WHEN round(sahm, 4) >= 0.5 THEN 'recession' WHEN round(sahm, 4) >= 0.3 THEN 'warning'
       ELSE 'clear' END AS signal
FROM s WHERE sahm IS NOT NULL"""

PAYROLL_MOMENTUM_SQL = _SAHM_CTES + """
SELECT entity_id, month, "PAYEMS" AS payems, mom, mom_3m, yoy FROM s"""

_EPISODE_CTES = _SAHM_CTES + """,
l AS (SELECT entity_id, month, sahm, coalesce("USREC", 0) AS usrec,
        year(month) * 12 + month(month) AS mi FROM s
      WHERE sahm IS NOT NULL AND month >= DATE '1970-01-01'),
e AS (SELECT *, sahm >= 0.5 AND lag(sahm) OVER w < 0.5 AS crossing,
        usrec = 1 AND lag(usrec) OVER w = 0 AS onset
      FROM l WINDOW w AS (PARTITION BY entity_id ORDER BY month)),
c AS (SELECT e.entity_id, e.month, e.sahm,
        (SELECT min(l2.month) FROM l l2 WHERE l2.entity_id = e.entity_id AND l2.usrec >= 1
           AND l2.mi BETWEEN e.mi - 3 AND e.mi + 9) AS first_recession_month
      FROM e WHERE crossing)"""

MATCH_SIGNAL_EPISODES_SQL = _EPISODE_CTES + """
SELECT entity_id, month, sahm, first_recession_month IS NOT NULL AS correct,
       first_recession_month FROM c"""

SAHM_SIGNAL_ACCURACY_SQL = _EPISODE_CTES + """
SELECT e.entity_id,
  count(*) FILTER (WHERE coalesce(crossing, false)) AS n_threshold_crossings,
  count(c.month) FILTER (WHERE c.first_recession_month IS NOT NULL) AS n_correct_signals,
  count(c.month) FILTER (WHERE c.first_recession_month IS NULL) AS n_false_positives,
  count(*) FILTER (WHERE coalesce(onset, false)) AS n_recession_onsets
FROM e LEFT JOIN c USING (entity_id, month) GROUP BY e.entity_id"""

REALTIME_SAHM_SIGNAL_SQL = """
WITH r AS (SELECT entity_id, observation_date AS d, realtime_start AS rs, avg(DISTINCT value) AS v FROM release_vintages
           WHERE series_id = 'UNRATE' AND value IS NOT NULL AND NOT isnan(value) GROUP BY ALL),
a AS (SELECT entity_id, last_day(CAST(unnest(generate_series(date_trunc('month', min(rs)), date_trunc('month', max(rs)),
        INTERVAL 1 MONTH)) AS DATE)) AS as_of FROM r GROUP BY entity_id),
k AS (SELECT a.entity_id, as_of, d, arg_max(v, rs) AS v FROM a JOIN r ON r.entity_id = a.entity_id AND rs <= as_of GROUP BY ALL),
m AS (SELECT entity_id, as_of, CAST(date_trunc('month', d) AS DATE) AS month, avg(v) AS v FROM k GROUP BY ALL),
l AS (SELECT entity_id, as_of, max(month) AS month, max(as_of) OVER (PARTITION BY entity_id) AS latest FROM m GROUP BY entity_id, as_of),
p AS (SELECT entity_id, as_of, month, as_of AS source, true AS realtime FROM l
      UNION ALL SELECT entity_id, as_of, month, latest, false FROM l),
g AS (SELECT p.entity_id, p.as_of, p.month, p.realtime, i, arg_max(m.v, m.month) AS v FROM p CROSS JOIN range(12) AS t(i)
      LEFT JOIN m ON m.entity_id = p.entity_id AND m.as_of = p.source
        AND m.month BETWEEN p.month - to_months(CAST(i + 3 AS INTEGER)) AND p.month - to_months(CAST(i AS INTEGER)) GROUP BY ALL),
s AS (SELECT entity_id, as_of, month, realtime,
        CASE WHEN count(v) = 12 THEN round(avg(v) FILTER (WHERE i < 3) - min(v), 4) END AS sahm FROM g GROUP BY ALL),
b AS (SELECT *, CASE WHEN sahm >= 0.5 THEN 'recession' WHEN sahm >= 0.3 THEN 'warning' WHEN sahm IS NOT NULL THEN 'clear' END AS signal FROM s)
SELECT x.entity_id, x.as_of, x.month, x.sahm AS realtime_sahm, x.signal AS realtime_signal, y.sahm AS final_sahm, y.signal AS final_signal
FROM b x JOIN b y ON y.entity_id = x.entity_id AND y.as_of = x.as_of AND NOT y.realtime WHERE x.realtime AND x.sahm IS NOT NULL"""
