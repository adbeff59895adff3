"""Continuous ingestion: validate landed transactions, keep each arrival once.

Rows that landed twice share ``seq``.  A micro-batch is compared with the rows
already written in its range of ``seq``, which the files' statistics narrow
down, so no state grows with the number of arrivals.  Valid rows and the
quarantine go to folders that hold every batch once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardsentry.schemas import TRANSACTION, TRANSACTION_COLUMNS
from cardsentry.sources.transactions import failing_field, is_valid, read_transaction_stream
from cardsentry.streaming.sinks import append, is_other_batch, path_exists, read_appended


def _new_arrivals(batch: DataFrame, out_dir: str, batch_id: int) -> DataFrame:
    """One row per ``seq`` of the batch that no other batch has written."""
    spark = batch.sparkSession
    new = batch.dropDuplicates(["seq"])
    low, high = batch.agg(F.min("seq"), F.max("seq")).first()
    for name in ("valid", "quarantine"):
        if path_exists(spark, f"{out_dir}/{name}"):
            rows = read_appended(spark, f"{out_dir}/{name}", TRANSACTION).where(is_other_batch(spark, batch_id))
            near = rows.where(F.col("seq").between(low, high) | F.col("seq").isNull()).select(F.col("seq").alias("_seen"))
            new = new.join(near, F.col("seq").eqNullSafe(F.col("_seen")), "left_anti")
    return new


def start_ingest(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    stream = read_transaction_stream(spark, source, max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        new = _new_arrivals(batch, out_dir, batch_id).persist()
        append(new.where(is_valid()).select(*TRANSACTION_COLUMNS), f"{out_dir}/valid", batch_id)
        bad = new.where(~is_valid()).select(*TRANSACTION_COLUMNS, failing_field().alias("failing_field"))
        append(bad, f"{out_dir}/quarantine", batch_id)
        new.unpersist()

    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """The valid table: one row per distinct valid arrival."""
    return read_appended(spark, f"{out_dir}/valid", TRANSACTION).select(*TRANSACTION_COLUMNS)
