"""Coverage of the series catalog by the stored observations, per entity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrolens.operators import aggregates
from macrolens.operators.panel import clean_values
from macrolens.session import read_table

E, S, D = "entity_id", "series_id", "observation_date"


def series_catalog_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per registered entity and catalog series: stored rows, dates and frequency check."""
    ents = read_table(spark, root, "entities").select(E, "entity_code")
    cat = read_table(spark, root, "series_catalog").select(
        S, F.lower(F.trim("frequency")).alias("declared"))
    grid = ents.crossJoin(cat)
    obs = read_table(spark, root, "observations")
    stats = obs.groupBy(E, S).agg(F.count(F.lit(1)).alias("n_rows"), F.min(D).alias("first_date"),
                                  F.max(D).alias("last_date"))
    freq = aggregates.infer_frequency(clean_values(obs)).select(E, S, F.col("frequency")
                                                               .alias("inferred"))
    j = grid.join(stats, [E, S], "left").join(freq, [E, S], "left")
    n = F.coalesce(F.col("n_rows"), F.lit(0)).cast("long")
    status = (F.when(n == 0, "missing")
              .when(F.col("inferred").isNotNull() & (F.col("inferred") != F.col("declared")), "mismatch")
              .otherwise("ok"))
    return j.select(E, "entity_code", S, n.alias("n_rows"), "first_date", "last_date", "declared",
                    "inferred", status.alias("status"))


SERIES_CATALOG_COVERAGE_SQL = """
WITH g AS (SELECT e.entity_id, e.entity_code, c.series_id, lower(trim(c.frequency)) AS declared
           FROM entities e CROSS JOIN series_catalog c),
s AS (SELECT entity_id, series_id, count(*) AS n_rows, min(observation_date) AS first_date,
             max(observation_date) AS last_date FROM observations GROUP BY ALL),
gp AS (SELECT entity_id, series_id, observation_date - lag(observation_date) OVER (
         PARTITION BY entity_id, series_id ORDER BY observation_date) AS gap
       FROM observations WHERE value IS NOT NULL AND NOT isnan(value)),
f AS (SELECT entity_id, series_id, CASE WHEN median(gap) IS NULL THEN NULL
        WHEN median(gap) <= 2 THEN 'daily' WHEN median(gap) <= 35 THEN 'monthly'
        ELSE 'quarterly' END AS inferred FROM gp GROUP BY ALL)
SELECT g.entity_id, g.entity_code, g.series_id, coalesce(s.n_rows, 0) AS n_rows, s.first_date,
  s.last_date, g.declared, f.inferred,
  CASE WHEN coalesce(s.n_rows, 0) = 0 THEN 'missing'
       WHEN f.inferred IS NOT NULL AND f.inferred <> g.declared THEN 'mismatch' ELSE 'ok' END AS status
FROM g LEFT JOIN s USING (entity_id, series_id) LEFT JOIN f USING (entity_id, series_id)"""
