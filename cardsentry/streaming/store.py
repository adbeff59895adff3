"""Continuous alert storage from the alert message stream.

A consumer group is a checkpoint folder: each group keeps its own progress,
and a new group starts again from the earliest message.  Each micro-batch

- quarantines invalid messages,
- appends the batch's upserts (largest ``seq`` per alert id) to the store's
  update log, which is folded into the stored table from time to time (see
  :mod:`cardsentry.streaming.alert_table`), and
- with ``with_counts``, appends reason-count deltas: +1 for the reason of each row that
  an upsert puts into the store, -1 for that of the row it replaces.  Replaced rows are
  looked up by id, so no batch re-aggregates the whole store; counts at any point are
  the first table's counts plus the deltas so far.

Per alert id the message with the largest ``seq`` wins over all others and over
the row that was there before.  A replayed batch is written once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cardsentry.operators.alert_queries import reason_counts
from cardsentry.operators.store import latest_per_alert
from cardsentry.schemas import ALERT_COLUMNS, ALERT_MESSAGE, ALERT_WITH_SEQ
from cardsentry.sources.alerts import (
    quarantined_messages,
    read_alert_message_stream,
    read_alert_store,
    valid_messages,
)
from cardsentry.streaming.alert_table import fold_updates, read_alert_table
from cardsentry.streaming.sinks import append, path_exists, read_appended, with_batch

DELTAS = T.StructType([
    T.StructField("alert_id", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("delta", T.LongType()),
])


def group_checkpoint(root: str, group: str) -> str:
    return f"{root}/groups/{group}/checkpoint"


def store_view(spark: SparkSession, base_path: str, store_dir: str) -> DataFrame:
    """The alert store: the table it began with and all upserts so far (largest ``seq`` wins)."""
    return read_alert_table(spark, base_path, store_dir).select(*ALERT_COLUMNS)


def _count_deltas(spark: SparkSession, base_path: str, store_dir: str, ups: DataFrame) -> DataFrame:
    """+1 per reason put into the store, -1 per reason replaced; messages older than what is stored change nothing."""
    stored = read_alert_table(spark, base_path, store_dir, ids=ups).select(
        "alert_id", F.struct("reason", "seq").alias("_old")
    )
    wins = F.col("_old.seq").isNull() | (F.col("seq") > F.col("_old.seq"))
    changed = ups.join(stored, "alert_id", "left").where(wins)
    new = F.struct("reason", F.lit(1).cast("long").alias("delta"))
    old = F.struct(F.col("_old.reason").alias("reason"), F.lit(-1).cast("long").alias("delta"))
    return changed.select("alert_id", F.inline(F.when(F.col("_old").isNull(), F.array(new)).otherwise(F.array(new, old))))


def start_store(
    spark: SparkSession, base_path: str, messages: str, root: str, group: str = "alert-store",
    max_files_per_trigger: int | None = None, available_now: bool = True, with_counts: bool = False,
    fold_every: int = 100,
) -> StreamingQuery:
    """Store the alerts of a message stream; after every ``fold_every`` micro-batches the table is written anew."""
    store_dir = f"{root}/store"
    stream = read_alert_message_stream(spark, messages, max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        append(quarantined_messages(batch), f"{store_dir}/quarantine", batch_id)
        ups = latest_per_alert(valid_messages(batch), "seq").persist()
        if with_counts:
            append(_count_deltas(spark, base_path, store_dir, ups), f"{store_dir}/count_deltas", batch_id)
        append(ups, f"{store_dir}/updates", batch_id)
        fold_updates(spark, base_path, store_dir, fold_every)
        ups.unpersist()
        batch.unpersist()

    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", group_checkpoint(root, group))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_counts(spark: SparkSession, base_path: str, root: str) -> DataFrame:
    """Reason counts of the store after the last micro-batch.

    The base store's counts plus every batch's deltas.
    """
    base = reason_counts(read_alert_store(spark, base_path)).select("reason", F.col("count").alias("delta"))
    deltas = read_appended(spark, f"{root}/store/count_deltas", DELTAS).select("reason", "delta")
    total = base.unionByName(deltas).groupBy("reason").agg(F.sum("delta").alias("count"))
    return total.where(F.col("count") > 0).select("reason", F.col("count").cast("long").alias("count"))


def start_feed(
    spark: SparkSession, messages: str, root: str, n: int = 50,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """The live feed: the ``n`` valid messages with the largest ``seq``.

    Each micro-batch merges the previous top ``n`` (at most ``n`` rows) with
    the batch's valid messages and appends the new top ``n``.
    """
    feed_dir = f"{root}/feed"
    stream = read_alert_message_stream(spark, messages, max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        new = valid_messages(batch)
        if path_exists(spark, feed_dir):
            snaps = read_appended(spark, feed_dir, ALERT_MESSAGE).where(F.col("batch") < batch_id)
            last = snaps.agg(F.max("batch").alias("batch"))
            prev = snaps.join(last, "batch").drop("query", "batch")
            new = new.unionByName(prev)
        top = new.distinct().orderBy(F.col("seq").desc()).limit(n)
        append(top, feed_dir, batch_id)

    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", f"{root}/feed-checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_feed(spark: SparkSession, root: str) -> DataFrame:
    from pyspark.sql import Window

    snaps = read_appended(spark, f"{root}/feed", ALERT_MESSAGE)
    last = snaps.agg(F.max("batch").alias("batch"))
    rows = snaps.join(last, "batch").drop("query", "batch")
    # At most ``n`` rows, so numbering them in one window is bounded.
    return rows.withColumn("position", F.row_number().over(Window.orderBy(F.col("seq").desc())).cast("int"))


def start_subscriber(
    spark: SparkSession, root: str, subscriber: str, deliver=None, available_now: bool = True,
) -> StreamingQuery:
    """Deliver stored alerts to one subscriber, after they are in the store.

    The subscriber reads the store's update log as a file stream, so it only
    sees rows whose write has committed.  It has its own checkpoint; if its
    ``deliver`` callable fails, only this query stops, and a restart resumes
    from its last committed batch (delivery is at least once).
    """
    updates = spark.readStream.schema(with_batch(ALERT_WITH_SEQ)).parquet(f"{root}/store/updates")
    out = f"{root}/subscribers/{subscriber}"

    def sink(batch: DataFrame, batch_id: int) -> None:
        if deliver is not None:
            deliver(subscriber, batch, batch_id)
        append(batch.drop("query", "batch"), out, batch_id)

    writer = updates.writeStream.foreachBatch(sink).option(
        "checkpointLocation", f"{root}/subscribers-checkpoint/{subscriber}"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def delivered(spark: SparkSession, base_path: str, root: str, subscribers: list[str]) -> DataFrame:
    """What each subscriber holds after removing repeats, with current store values."""
    store = store_view(spark, base_path, f"{root}/store")
    frames = []
    for s in subscribers:
        ids = read_appended(spark, f"{root}/subscribers/{s}", ALERT_WITH_SEQ).select("alert_id").distinct()
        frames.append(ids.withColumn("subscriber", F.lit(s)))
    got = frames[0]
    for f in frames[1:]:
        got = got.unionByName(f)
    return got.join(store, "alert_id").select("subscriber", *ALERT_COLUMNS)
