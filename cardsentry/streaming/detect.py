"""Continuous detection: batch enrichment of every micro-batch, going on from the accounts' state.

Each micro-batch is enriched like a table (:func:`cardsentry.operators.enrich.enrich`),
with the state its accounts had before it, so hot accounts are cut into blocks
here too.  It writes the outputs asked for:

- ``alerts``: alert rows with ``seq`` (key: ``seq`` and reason),
- ``profiles``: the profile update of every transaction (key: ``seq``),
- ``velocity``: the count and last transaction of every window it touched
  (key: account, window start and count),
- ``velocity_alerts``: those with window start and position,
- ``merged_velocity_alerts``: the same with a window's updates merged per
  commit interval, see :func:`merge_updates`,
- ``late``: transactions left out of window counts,

each batch once; readers resolve updates by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cardsentry.config import DetectionConfig
from cardsentry.operators.enrich import enrich, state_after
from cardsentry.operators.profiles import running_profiles
from cardsentry.operators.rules import detect, velocity_alerts
from cardsentry.operators.store import latest_per_alert
from cardsentry.operators.velocity import late_transactions, window_updates
from cardsentry.schemas import ALERT, ALERT_WITH_SEQ, PROFILE, VELOCITY_COUNT
from cardsentry.sources.transactions import is_valid, one_per_arrival, read_landed, read_landed_files
from cardsentry.streaming.account_state import read_state, write_state
from cardsentry.streaming.sinks import append, batch_dir, last_batch_dirs, path_exists, read_appended, written_batches

VELOCITY_ALERT = T.StructType(ALERT_WITH_SEQ.fields + [
    T.StructField("window_start", T.TimestampType()),
    T.StructField("position", T.LongType()),
])
LATE = T.StructType([
    T.StructField("transaction_id", T.StringType()), T.StructField("account_id", T.StringType()), T.StructField("seq", T.LongType()),
    *[T.StructField(c, T.TimestampType()) for c in ("ts", "window_end", "stream_time")],
])
UPDATE = T.StructType([
    T.StructField("account_id", T.StringType()), T.StructField("window_start", T.TimestampType()), T.StructField("interval", T.LongType()),
    T.StructField("transaction_id", T.StringType()), T.StructField("ts", T.TimestampType()),
    T.StructField("seq", T.LongType()), T.StructField("position", T.LongType()),
])
OUTPUTS = ("alerts", "profiles", "velocity", "velocity_alerts", "late")
# Enriched columns that the accounts' state is made from, and those that an output reads besides.
# Only these are worked out and kept of a micro-batch.
FOR_STATE = (
    "account_id", "city", "country", "ts", "seq", "txn_count", "total_amount", "avg_amount", "sum_squared_diff",
    "stream_time", "window_start", "late", "position",
)
FOR_OUTPUT = {
    "alerts": ("transaction_id", "amount", "prior_count", "prior_mean", "prior_stddev", "prev_city", "prev_country", "prev_ts"),
    "profiles": ("stddev",),
    "velocity": ("transaction_id", "window_end"),
    "velocity_alerts": ("transaction_id",),
    "merged_velocity_alerts": ("transaction_id",),
    "late": ("transaction_id", "window_end"),
}
# Arrivals this far apart in ``seq`` belong to different commit intervals: about half a minute.
COMMIT_INTERVAL = 3_840_000_000


def _since(batch: DataFrame, state: DataFrame) -> DataFrame:
    """Rows that came after their account's last one: copies of those already counted land again at times."""
    seen = state.select("account_id", "last_seq")
    fresh = F.col("last_seq").isNull() | (F.col("seq") > F.col("last_seq"))
    return batch.join(seen, "account_id", "left").where(fresh).select(*batch.columns)


def merge_updates(enriched: DataFrame, held: DataFrame | None, interval: int = COMMIT_INTERVAL) -> DataFrame:
    """The last counted row of every window in every commit interval, of a micro-batch and the rows held back before it."""
    updates = enriched.where(~F.col("late")).withColumn("interval", F.floor(F.col("seq") / interval)).select(*UPDATE.fieldNames())
    updates = updates if held is None else updates.unionByName(held)
    key = ["account_id", "window_start", "interval"]
    rest = F.struct("transaction_id", "ts", "seq", "position")
    return updates.groupBy(*key).agg(F.max_by(rest, "seq").alias("u")).select(*key, "u.*")


def _fired(updates: DataFrame, config: DetectionConfig) -> DataFrame:
    return velocity_alerts(updates.withColumn("late", F.lit(False)), config)


def _write_merged(enriched: DataFrame, out_dir: str, batch_id: int, config: DetectionConfig, interval: int) -> None:
    """Release the intervals that are over; the one the stream is in waits for the next micro-batch.

    How far the stream is shows in any account's rows, late ones included.
    """
    spark, held = enriched.sparkSession, f"{out_dir}/held"
    before = batch_dir(spark, held, batch_id - 1)
    updates = merge_updates(enriched, spark.read.schema(UPDATE).parquet(before) if path_exists(spark, before) else None, interval).persist()
    last = enriched.agg(F.max("seq")).first()[0]
    over = F.col("interval") < (last // interval if last is not None else -1)
    append(_fired(updates.where(over), config), f"{out_dir}/merged_velocity_alerts", batch_id)
    append(updates.where(~over), held, batch_id)
    updates.unpersist()


def start_detection(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str,
    config: DetectionConfig = DetectionConfig(), max_files_per_trigger: int | None = None,
    available_now: bool = True, store_dir: str | None = None, outputs: tuple = OUTPUTS,
    commit_interval: int = COMMIT_INTERVAL, **enrich_options,
) -> StreamingQuery:
    """Run detection over the landing folder ``source``, in which accounts' rows arrive in ``seq`` order.

    With ``store_dir`` the alerts are also upserted into an alert store there
    (the latest ``seq`` wins per alert id), as the detection service does; they
    are read back from the ``alerts`` output, which is then written in any case.
    ``enrich_options`` are those of the batch enrichment.
    """
    outputs = tuple(outputs) if store_dir is None or "alerts" in outputs else ("alerts", *outputs)
    columns = dict.fromkeys([*FOR_STATE, *(c for name in outputs for c in FOR_OUTPUT[name])])

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Read by the caller's own session, which plans adaptively; a stream's does not.
        rows = read_landed(spark, source, [r.file for r in batch.distinct().collect()])
        state = read_state(spark, f"{out_dir}/state", batch_id)
        if state is not None:
            state = state.join(rows.select("account_id"), "account_id", "left_semi").persist()
        valid = rows.where(is_valid())
        fresh = one_per_arrival(valid if state is None else _since(valid, state))
        enriched = enrich(fresh, config, sizing=rows, state=state, **enrich_options).select(*columns).persist()
        write = {
            "alerts": lambda: detect(enriched, config),
            "profiles": lambda: running_profiles(enriched),
            "velocity": lambda: window_updates(enriched),
            "velocity_alerts": lambda: velocity_alerts(enriched, config),
            "late": lambda: late_transactions(enriched),
        }
        for name in outputs:
            if name == "merged_velocity_alerts":
                _write_merged(enriched, out_dir, batch_id, config, commit_interval)
            else:
                append(write[name](), f"{out_dir}/{name}", batch_id)
        if store_dir is not None:
            alerts = spark.read.schema(ALERT_WITH_SEQ).parquet(batch_dir(spark, f"{out_dir}/alerts", batch_id))
            append(latest_per_alert(alerts, "seq"), f"{store_dir}/updates", batch_id)
        write_state(state_after(enriched, state), f"{out_dir}/state", batch_id)
        for kept in (enriched, state):
            if kept is not None:
                kept.unpersist()

    stream = read_landed_files(spark, source, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_appended(spark, f"{out_dir}/alerts", ALERT_WITH_SEQ).drop("query", "batch").distinct()


def read_profiles(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every profile update once.

    A query publishes an update once, so only those of several queries over the same stream are compared.
    """
    updates = read_appended(spark, f"{out_dir}/profiles", PROFILE).drop("query", "batch")
    queries = {query for _, query, _ in written_batches(spark, f"{out_dir}/profiles")}
    return updates.distinct() if len(queries) > 1 else updates


def read_velocity_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_appended(spark, f"{out_dir}/velocity_alerts", VELOCITY_ALERT).drop("query", "batch").distinct()


def read_merged_velocity_alerts(spark: SparkSession, out_dir: str, config: DetectionConfig = DetectionConfig()) -> DataFrame:
    """Merged velocity alerts of a stream that has ended: those released, and those of its last interval."""
    released = read_appended(spark, f"{out_dir}/merged_velocity_alerts", VELOCITY_ALERT).drop("query", "batch")
    for last in last_batch_dirs(spark, f"{out_dir}/held"):
        rest = _fired(spark.read.schema(UPDATE).parquet(last), config)
        released = released.unionByName(rest)
    return released


def read_late(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_appended(spark, f"{out_dir}/late", LATE).drop("query", "batch")


def read_velocity_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Final count per account and window: counts only grow, so the largest wins."""
    updates = read_appended(spark, f"{out_dir}/velocity", VELOCITY_COUNT)
    latest = updates.groupBy("account_id", "window_start").agg(
        F.max_by(F.struct("window_end", "count", "last_transaction_id"), "count").alias("_v")
    )
    return latest.select("account_id", "window_start", "_v.window_end", "_v.count", "_v.last_transaction_id")


def read_store_updates(spark: SparkSession, store_dir: str) -> DataFrame:
    """The store built from upserted alerts: the largest ``seq`` per alert id."""
    updates = read_appended(spark, f"{store_dir}/updates", ALERT_WITH_SEQ)
    return latest_per_alert(updates, "seq").select(*ALERT.fieldNames())
