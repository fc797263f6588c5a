"""Reports for people who run the tables: data quality, revisions, and readings in words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macrolens import catalog
from macrolens.functions.columns import edge_index, rnd
from macrolens.plans import conditions, signals
from macrolens.operators.joins import ranged_asof_join
from macrolens.session import read_table

E, S, D, M, V = "entity_id", "series_id", "observation_date", "month", "value"

#: Each category's label from its weakest to its strongest score.
CATEGORY_LABELS = {
    "Growth": ("Contracting", "Slowing", "Moderate", "Solid", "Robust"),
    "Labor Market": ("Deteriorating", "Weakening", "Balanced", "Healthy", "Strong"),
    "Inflation": ("Elevated", "Above Target", "Near Target", "Below Target", "Very Low"),
    "Financial Conditions": ("Very Tight", "Restrictive", "Neutral", "Accommodative", "Very Loose"),
    "Housing": ("Depressed", "Weak", "Moderate", "Solid", "Boom"),
}


def _number(value):
    """``value`` with NaN as NULL."""
    return F.when(~F.isnan(value), value)


def conditions_indicator_readings(spark: SparkSession, root: str) -> DataFrame:
    """Latest reading and z-score of every indicator behind the index, with its category in words."""
    series = conditions.EIGHT
    latest = lambda c: F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(M)))
    columns = [catalog.category_column(c) for c in catalog.CATEGORIES]
    now = conditions.index_panel(spark, root).groupBy(E).agg(
        *(latest(f"z_{s}").alias(f"z_{s}") for s in series), *(latest(s).alias(s) for s in series), *(latest(c).alias(c) for c in columns),
        *(F.max(f"has_{s}").alias(f"has_{s}") for s in series))
    rows = [F.struct(F.lit(s).alias(S), F.lit(conditions.CATEGORY[s]).alias("category"), F.col(f"z_{s}").alias("z"), F.col(s).alias("reading"),
                     F.col(catalog.category_column(conditions.CATEGORY[s])).alias("score"), F.col(f"has_{s}").alias("seen")) for s in series]
    label = edge_index(F.col("score"), catalog.CATEGORY_EDGES)
    text = F.lit(None).cast("string")
    for category, labels in CATEGORY_LABELS.items():
        text = F.when(F.col("category") == category, F.get(F.array(*map(F.lit, labels)), label)).otherwise(text)
    status = F.when(label <= 1, "red").when(label == 2, "yellow").otherwise("green")
    return (now.select(E, F.inline(F.array(*rows))).where("seen and score is not null")
            .select(E, S, "category", rnd("z", 3).alias("z_score"), rnd("reading", 2).alias("reading"),
                    text.alias("category_label"), status.alias("status")))


def regional_signal_breadth(spark: SparkSession, root: str) -> DataFrame:
    """Per region group and month, the share of entities whose unemployment signal reads recession."""
    groups = read_table(spark, root, "entities").select(E, "region_group")
    monthly = signals.sahm_monitor(spark, root).join(groups, E).groupBy("region_group", M).agg(
        F.count("*").alias("n_entities"), F.count_if(F.col("signal") == "recession").alias("n_signal"),
        F.count_if(F.col("recession") == 1).alias("n_recession"))
    return monthly.withColumn("signal_share", F.col("n_signal") / F.col("n_entities"))


def observation_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Repeated rows, missing and conflicting values, gaps and staleness of each entity-series."""
    stored = read_table(spark, root, "observations").withColumn(V, _number(F.col(V)))
    distinct = stored.groupBy(*stored.columns).agg(F.count("*").alias("times"))
    quarterly = read_table(spark, root, "series_catalog").where(F.lower(F.trim("frequency")) == "quarterly").select(S, F.lit(3).alias("step"))
    month = F.when(F.col("some"), F.year(D) * 12 + F.month(D) - 1)
    dates = (distinct.groupBy(E, S, D).agg(
        F.sum("times").alias("rows"), F.sum(F.col("times") - 1).alias("repeats"), F.sum(F.when(F.col(V).isNull(), F.col("times")).otherwise(0)).alias("nulls"),
        (F.min(V) != F.max(V)).alias("conflict"), (F.count(V) > 0).alias("some"))
        .join(quarterly, S, "left").withColumn("month", month))
    period = F.floor(F.col("month") / F.coalesce("step", F.lit(1)))
    series = dates.groupBy(E, S).agg(
        F.sum("rows").alias("n_rows"), F.sum("repeats").alias("n_repeats"), F.sum("nulls").alias("n_null"), F.count_if("conflict").alias("n_conflicts"),
        (F.max(period) - F.min(period) + 1 - F.count_distinct(period)).alias("n_gaps"), F.max("month").alias("last"))
    behind = F.max("last").over(Window.partitionBy(E)) - F.col("last")
    return series.select(E, S, "n_rows", "n_repeats", "n_null", "n_conflicts", "n_gaps", behind.cast("int").alias("months_behind"))


def revision_report(spark: SparkSession, root: str) -> DataFrame:
    """How far first releases of each entity-series are later revised, and in which direction."""
    key = [E, S, D]
    releases = (read_table(spark, root, "release_vintages").withColumn(V, _number(F.col(V))).where(F.col(V).isNotNull())
                .select(*key, "realtime_start", V).distinct().groupBy(*key, "realtime_start").agg(F.avg(V).alias(V)))
    dates = releases.groupBy(*key).agg(F.min_by(V, "realtime_start").alias("first"), F.max_by(V, "realtime_start").alias("last"))
    moved = F.col("last") - F.col("first")
    return dates.groupBy(E, S).agg(
        F.count("*").alias("n_dates"), F.count_if(F.col("last") != F.col("first")).alias("n_revised"), F.avg(moved).alias("mean_revision"),
        F.avg(F.abs(moved)).alias("mean_abs_revision"),
        F.avg(F.when(F.col("first") != 0, 100 * F.abs(moved) / F.abs("first"))).alias("mean_abs_pct"))


MARKET_SERIES = ["FEDFUNDS", "T10Y2Y"]


def releases_with_market_rates(spark: SparkSession, root: str) -> DataFrame:
    """Every published release with the entity's policy rate and yield spread as they stood on its day.

    The rates are the latest stored readings at or before the release, taken from raw rows;
    of several readings for one date the last vintage and load counts.
    """
    rates = read_table(spark, root, "observations").where(F.col(S).isin(MARKET_SERIES)).withColumn(V, _number(F.col(V))).where(F.col(V).isNotNull())
    rates = rates.select(E, F.col(D).alias("released"), F.col("realtime_start").alias("vintage"), "loaded_at",
                         *[F.when(F.col(S) == s, F.col(V)).alias(s.lower()) for s in MARKET_SERIES])
    releases = read_table(spark, root, "release_vintages").select(E, S, D, F.col("realtime_start").alias("released"), V)
    return ranged_asof_join(releases, rates, [E], "released", [s.lower() for s in MARKET_SERIES], ["vintage", "loaded_at"])


RELEASES_WITH_MARKET_RATES_SQL = """
WITH o AS (SELECT entity_id, series_id, observation_date AS d, last(value ORDER BY realtime_start NULLS FIRST, loaded_at NULLS FIRST, value) AS v
           FROM observations WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY ALL),
r AS (SELECT entity_id, series_id, observation_date, realtime_start AS released, value FROM release_vintages)
SELECT r.*, f.v AS fedfunds, t.v AS t10y2y
FROM r ASOF LEFT JOIN (SELECT * FROM o WHERE series_id = 'FEDFUNDS') f ON r.entity_id = f.entity_id AND r.released >= f.d
  ASOF LEFT JOIN (SELECT * FROM o WHERE series_id = 'T10Y2Y') t ON r.entity_id = t.entity_id AND r.released >= t.d"""

REVISION_REPORT_SQL = """
WITH r AS (SELECT DISTINCT entity_id, series_id, observation_date, realtime_start, value FROM release_vintages
           WHERE value IS NOT NULL AND NOT isnan(value)),
a AS (SELECT entity_id, series_id, observation_date, realtime_start, avg(value) AS value FROM r GROUP BY ALL),
d AS (SELECT entity_id, series_id, observation_date, arg_min(value, realtime_start) AS f, arg_max(value, realtime_start) AS l FROM a GROUP BY ALL)
SELECT entity_id, series_id, count(*) AS n_dates, count(*) FILTER (WHERE l <> f) AS n_revised, avg(l - f) AS mean_revision,
  avg(abs(l - f)) AS mean_abs_revision, avg(100 * abs(l - f) / abs(f)) FILTER (WHERE f <> 0) AS mean_abs_pct
FROM d GROUP BY ALL"""

OBSERVATION_QUALITY_REPORT_SQL = """
WITH o AS (SELECT * REPLACE (CASE WHEN isnan(value) THEN NULL ELSE value END AS value) FROM observations),
t AS (SELECT entity_id, series_id, count(*) AS n_rows, count(*) FILTER (WHERE value IS NULL) AS n_null FROM o GROUP BY ALL),
u AS (SELECT entity_id, series_id, count(*) AS n FROM (SELECT DISTINCT * FROM o) GROUP BY ALL),
c AS (SELECT entity_id, series_id, count(*) AS n FROM (SELECT entity_id, series_id, observation_date FROM o
        GROUP BY ALL HAVING count(DISTINCT value) > 1) GROUP BY ALL),
p AS (SELECT o.entity_id, o.series_id, year(observation_date) * 12 + month(observation_date) - 1 AS m,
        CASE WHEN lower(trim(frequency)) = 'quarterly' THEN 3 ELSE 1 END AS step
      FROM o LEFT JOIN series_catalog USING (series_id) WHERE value IS NOT NULL),
g AS (SELECT entity_id, series_id, max(m) AS last, max(m // step) - min(m // step) + 1 - count(DISTINCT m // step) AS n_gaps FROM p GROUP BY ALL)
SELECT t.entity_id, t.series_id, n_rows, n_rows - u.n AS n_repeats, n_null, coalesce(c.n, 0) AS n_conflicts, n_gaps,
  max(last) OVER (PARTITION BY t.entity_id) - last AS months_behind
FROM t JOIN u USING (entity_id, series_id) LEFT JOIN c USING (entity_id, series_id) LEFT JOIN g USING (entity_id, series_id)"""
