"""Table access and the shared work folder.

Tables live as ``<root>/<name>.parquet``.  Jobs that persist intermediate or
final tables write under the cluster's shared ``spark.checkpoint.dir``.  Only a
local master, where one machine is the cluster, gets a fresh folder if it has none.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``name`` from the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises a clear error when the session has none, since writing to a
    machine-local folder would lose data when executors are replaced.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:
            path = None
    if not path and spark.sparkContext.master.startswith("local"):
        # A local master runs every task on this machine, so a fresh folder
        # here is shared by all of them; it is recorded so later jobs reuse it.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="macrolens-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder "
            "(for example on HDFS or object storage) before running jobs that write tables"
        )
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/macrolens/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, spark: SparkSession, job: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back, cutting lineage."""
    path = new_run_dir(spark, job)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
