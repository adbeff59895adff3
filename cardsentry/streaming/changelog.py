"""The profile changelog read as a continuously maintained table.

A streaming aggregation keeps, per account, the record with the largest
``seq`` (Spark's checkpointed state store); each micro-batch appends the
accounts it changed.  Readers take the largest ``seq`` per account and drop
accounts whose latest record is a tombstone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardsentry.operators.profiles import latest_profiles
from cardsentry.schemas import PROFILE, PROFILE_COLUMNS
from cardsentry.streaming.sinks import append, read_appended


def start_latest_profiles(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """``source`` holds changelog files of either schema version, in ``seq`` order."""
    reader = spark.readStream.schema(PROFILE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    records = reader.parquet(source)
    latest = records.groupBy("account_id").agg(
        F.max_by(F.struct(*[c for c in PROFILE_COLUMNS if c != "account_id"]), "seq").alias("_r")
    ).select("account_id", "_r.*")

    def sink(batch: DataFrame, batch_id: int) -> None:
        append(batch.select(*PROFILE_COLUMNS), out_dir, batch_id)

    writer = latest.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_latest_profiles(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_profiles(read_appended(spark, out_dir, PROFILE).drop("query", "batch"))
