"""Lineage graph tables and transitive ancestors.

Nodes may be registered many times (the latest registration wins); edges are
kept as recorded.  Ancestors are found for all nodes at once: each round joins
the longest known paths to all known ones and so doubles their length, and
pairs already reached are left out, so cycles end the loop.  Each round's
result is written to the shared folder to cut the growing lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrolens.session import materialize, new_run_dir, read_table


def current_nodes(nodes: DataFrame) -> DataFrame:
    """One row per node id: the latest registration (ties: greatest label)."""
    best = nodes.groupBy("node_id").agg(F.max_by(
        F.struct("label", "node_type", "metadata", "created_at"),
        F.struct("created_at", "label")).alias("_n"))
    return best.select("node_id", "_n.*")


def lineage_graph_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Deduplicated nodes with in- and out-degree; writes the node and edge tables."""
    nodes = current_nodes(read_table(spark, root, "lineage_nodes"))
    edges = read_table(spark, root, "lineage_edges")
    base = out or new_run_dir(spark, "lineage")
    n_in = edges.groupBy(F.col("target_id").alias("node_id")).agg(F.count(F.lit(1)).alias("n_in"))
    n_out = edges.groupBy(F.col("source_id").alias("node_id")).agg(F.count(F.lit(1)).alias("n_out"))
    table = (nodes.join(n_in, "node_id", "left").join(n_out, "node_id", "left")
             .withColumn("n_in", F.coalesce("n_in", F.lit(0)).cast("long"))
             .withColumn("n_out", F.coalesce("n_out", F.lit(0)).cast("long")))
    table.write.mode("errorifexists").parquet(f"{base}/nodes")
    edges.write.mode("errorifexists").parquet(f"{base}/edges")
    return spark.read.parquet(f"{base}/nodes")


def ancestors(edges: DataFrame) -> DataFrame:
    """All (node, ancestor, fewest steps) pairs reachable backwards along edges."""
    spark = edges.sparkSession
    keys = ["node_id", "ancestor_id"]
    reached = materialize(edges.select(F.col("target_id").alias("node_id"), F.col("source_id").alias("ancestor_id"), F.lit(1).alias("depth")).distinct(),
                          spark, "ancestors")
    known = 1  # pairs up to this many steps apart are complete
    while not (ends := reached.where(F.col("depth") == known)).isEmpty():
        # A shortest path of up to twice the length passes a node exactly ``known`` steps back.
        rest = reached.select(F.col("node_id").alias("ancestor_id"), F.col("ancestor_id").alias("further"), F.col("depth").alias("more"))
        longer = (ends.join(rest, "ancestor_id").groupBy("node_id", F.col("further").alias("ancestor_id"))
                  .agg((F.min("more") + known).alias("depth")).join(reached.select(*keys), keys, "left_anti"))
        reached = materialize(reached.unionByName(longer), spark, "ancestors")
        known *= 2
    return reached


def lineage_ancestors(spark: SparkSession, root: str) -> DataFrame:
    """Every node's distinct upstream nodes with the fewest steps to each."""
    return ancestors(read_table(spark, root, "lineage_edges")).select(
        "node_id", "ancestor_id", F.col("depth").cast("int").alias("depth"))


LINEAGE_ANCESTORS_SQL = """
WITH RECURSIVE r(node_id, ancestor_id, depth) AS (
  SELECT DISTINCT target_id, source_id, 1 FROM lineage_edges
  UNION
  SELECT r.node_id, e.source_id, r.depth + 1 FROM r JOIN lineage_edges e ON e.target_id = r.ancestor_id
  WHERE r.depth < (SELECT count(*) FROM (SELECT source_id FROM lineage_edges UNION
                                         SELECT target_id FROM lineage_edges)))
SELECT node_id, ancestor_id, CAST(min(depth) AS INTEGER) AS depth FROM r GROUP BY ALL"""

LINEAGE_GRAPH_TABLES_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY node_id
                                        ORDER BY created_at DESC, label DESC) AS k
           FROM lineage_nodes),
n AS (SELECT node_id, label, node_type, metadata, created_at FROM r WHERE k = 1),
i AS (SELECT target_id AS node_id, count(*) AS n_in FROM lineage_edges GROUP BY ALL),
o AS (SELECT source_id AS node_id, count(*) AS n_out FROM lineage_edges GROUP BY ALL)
SELECT n.*, coalesce(i.n_in, 0) AS n_in, coalesce(o.n_out, 0) AS n_out
FROM n LEFT JOIN i USING (node_id) LEFT JOIN o USING (node_id)"""
