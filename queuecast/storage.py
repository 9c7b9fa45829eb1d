"""Where jobs write their tables, and how they are read back.

Tables go to a fresh folder per run under the cluster's shared checkpoint
folder, read from the session (``spark.checkpoint.dir``).  Only a local
session without one gets a private temporary folder; on a cluster an unset
folder is an error, because executors cannot share a machine-local path.
Nothing here deletes anything: every run writes into a folder it creates.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="queuecast-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A path that does not exist yet, for one run of job ``name``."""
    return f"{shared_dir(spark)}/queuecast/{name}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` and return the table read back (lineage cut)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
