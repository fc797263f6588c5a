"""Unemployment-signal alerts kept current as observation files arrive.

Each micro-batch appends its rows for the three series the signal reads to a
store bucketed by entity, recomputes the signal only for the entities the
batch touched (reading just their buckets), and replaces those entities'
crossings in the versioned alert table.  Late rows that change earlier
months therefore revise the alerts.  Crossings that are new in a version are
also appended to an alert log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macrolens.functions.columns import rnd
from macrolens.operators import panel
from macrolens.plans import signals
from macrolens.streaming import tables

E, S, M = "entity_id", "series_id", "month"
BUCKETS = 64
ALERT_SCHEMA = "entity_id long, month date, sahm double"


def _bucket(c):
    return F.pmod(F.xxhash64(c), F.lit(BUCKETS)).cast("int")


def crossings(obs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Months where the rounded signal reaches ``threshold`` after a month below it."""
    return month_crossings(panel.monthly_means_wide(obs, signals.SAHM_SERIES), threshold)


def month_crossings(months: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The :func:`crossings` from the monthly means of the series."""
    p = (signals.sahm_from_means(months).where(F.col("sahm").isNotNull())
         .select(E, M, rnd("sahm", 4).alias("sahm")))
    prev = F.lag("sahm").over(Window.partitionBy(E).orderBy(M))
    out = p.withColumn("_prev", prev)
    return (out.where((F.col("sahm") >= threshold) & (F.col("_prev") < threshold))
            .select(E, M, "sahm"))


def update_alerts(spark: SparkSession, batch: DataFrame, batch_id: int, base: str) -> None:
    rows = batch.where(F.col(S).isin(signals.SAHM_SERIES)).withColumn("bucket", _bucket(F.col(E)))
    store = f"{base}/store"
    (rows.withColumn("batch_id", F.lit(int(batch_id))).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "batch_id").parquet(store))
    touched = rows.select(E, "bucket").distinct()
    buckets = [r[0] for r in touched.select("bucket").distinct().collect()]
    prev = tables.latest_version(spark, f"{base}/alerts", before=batch_id)
    if prev is None:
        prev = spark.createDataFrame([], ALERT_SCHEMA)
    if not buckets:
        tables.write_version(prev, f"{base}/alerts", batch_id)
        return
    history = (spark.read.parquet(store)
               .where(F.col("bucket").isin(buckets) & (F.col("batch_id") <= batch_id)))
    # An entity's rows never meet in one task: they are months before the touched entities are picked.
    months = panel.monthly_means_wide(history, signals.SAHM_SERIES).join(touched.select(E), E, "left_semi")
    fresh = month_crossings(months)
    new = prev.join(touched.select(E), E, "left_anti").unionByName(fresh)
    tables.write_version(new, f"{base}/alerts", batch_id)
    added = tables.latest_version(spark, f"{base}/alerts", before=batch_id + 1).join(prev, [E, M], "left_anti")
    (added.withColumn("batch_id", F.lit(int(batch_id))).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{base}/log"))


def run_sahm_alerts(spark: SparkSession, source: str, schema, base: str, checkpoint: str,
                    max_files: int = 1) -> None:
    """Process every observation file in ``source`` available now into the alert tables."""
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
              .parquet(source))
    tables.run_available(stream, lambda df, k: update_alerts(spark, df, k, base), checkpoint)


def read_alerts(spark: SparkSession, base: str) -> DataFrame:
    cur = tables.latest_version(spark, f"{base}/alerts")
    return cur if cur is not None else spark.createDataFrame([], ALERT_SCHEMA)
