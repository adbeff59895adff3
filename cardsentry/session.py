"""Where jobs keep state and intermediate tables.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``, never a machine-local temporary folder.  Each run
gets a fresh sub-folder, so nothing a run reads is overwritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Without a setting it is a folder on Hadoop's default file system, which all
    machines of a cluster share, and which is the local disk on one machine.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        context = spark.sparkContext
        files = context._jvm.org.apache.hadoop.fs.FileSystem.get(context._jsc.hadoopConfiguration())
        base = files.makeQualified(context._jvm.org.apache.hadoop.fs.Path("/tmp/checkpoints")).toString()
        if base.startswith("file:") and not context.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/cardsentry/{job}/{uuid.uuid4().hex}"


def table(tables_dir: str, name: str) -> str:
    """Path of one Parquet table in a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def materialize(df, job: str):
    """Write ``df`` as Parquet under a fresh shared folder and read it back.

    Cuts the lineage (a lost executor re-reads the table instead of
    recomputing it) with one computation and a columnar, prunable copy.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
