"""Micro-batch sinks that keep every batch once, and their readers.

A batch is written to a hidden folder and then moved, whole, to the folder of
its query and number.  A replayed batch that is already there is skipped, so
neither a crash between two sinks nor one inside a write repeats or loses rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _query_id(spark: SparkSession) -> str:
    """Id of the running streaming query, which its checkpoint keeps over restarts."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "none"


def batch_dir(spark: SparkSession, path: str, batch_id: int) -> str:
    """Where the running query keeps what it wrote of a micro-batch to ``path``."""
    return f"{path}/query={_query_id(spark)}/batch={batch_id}"


def folders(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern, none if the folder above is missing."""
    top = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = top.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(top)
    return [status.getPath().toString() for status in found or []]


def written_batches(spark: SparkSession, path: str) -> list[tuple[str, str, int]]:
    """Folder, query and number of every micro-batch written to ``path``."""
    found = []
    for done in folders(spark, f"{path}/query=*/batch=*"):
        query, batch = done.rsplit("/query=", 1)[1].split("/batch=")
        found.append((done, query, int(batch)))
    return found


def last_batch_dirs(spark: SparkSession, path: str) -> list[str]:
    """What each query wrote to ``path`` in its last micro-batch."""
    last: dict[str, tuple[int, str]] = {}
    for done, query, batch in written_batches(spark, path):
        last[query] = max(last.get(query, (-1, "")), (batch, done))
    return [done for _, done in last.values()]


def move_into_place(spark: SparkSession, part: str, done: str) -> None:
    """Move a finished folder to its final name in one step."""
    to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = to_path(part).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(to_path(done).getParent())
    if not files.rename(to_path(part), to_path(done)):
        raise OSError(f"could not move {part} to {done}")


def append(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch's rows, unless this query has written that batch before."""
    spark = df.sparkSession
    done = batch_dir(spark, path, batch_id)
    if path_exists(spark, done):
        return
    part = f"{path}/_writing/{uuid.uuid4().hex}"
    df.write.parquet(part)
    move_into_place(spark, part, done)


def is_other_batch(spark: SparkSession, batch_id: int) -> Column:
    """Whether a row read back was written by another batch than this one of the running query."""
    return (F.col("query") != _query_id(spark)) | (F.col("batch") != batch_id)


def read_appended(spark: SparkSession, path: str, schema: T.StructType, batches: list[str] | None = None) -> DataFrame:
    """Every row written, or those of some batches' folders, with the ``query`` and ``batch`` that wrote it."""
    return spark.read.schema(with_batch(schema)).option("basePath", path).parquet(*(batches or [path]))


def with_batch(schema: T.StructType) -> T.StructType:
    """The schema of written rows: the rows' own, then ``query`` and ``batch``."""
    return T.StructType([*schema.fields, T.StructField("query", T.StringType()), T.StructField("batch", T.LongType())])


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)
