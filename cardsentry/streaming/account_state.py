"""Account state of a detection stream: a table with one version per micro-batch.

A micro-batch writes the new state of the accounts it touched, and every tenth
one the state of all accounts.  Reading a version takes the last such full
table and the few changes since, so its cost does not grow with the stream.
A replayed batch reads the version before it, whatever was written after.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry.operators.enrich import STATE_COLUMNS
from cardsentry.streaming.sinks import append, batch_dir, path_exists

FULL_EVERY = 10

_KINDS = {
    "account_id": T.StringType(), "last_city": T.StringType(), "last_country": T.StringType(),
    "txn_count": T.LongType(), "window_count": T.LongType(), "last_seq": T.LongType(),
    "total_amount": T.DoubleType(), "avg_amount": T.DoubleType(), "sum_squared_diff": T.DoubleType(),
}
STATE = T.StructType([T.StructField(c, _KINDS.get(c, T.TimestampType())) for c in STATE_COLUMNS])


def read_state(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """The state of all accounts before micro-batch ``batch_id`` of the running query; None before the first."""
    parts = []
    for earlier in range(batch_id - 1, -1, -1):
        full = batch_dir(spark, f"{path}/full", earlier)
        if path_exists(spark, full):
            parts.append(full)
            break
        changes = batch_dir(spark, f"{path}/changes", earlier)
        if path_exists(spark, changes):
            parts.append(changes)
    return _latest(spark.read.schema(STATE).parquet(*parts)) if parts else None


def _latest(states: DataFrame) -> DataFrame:
    rest = F.struct(*[c for c in STATE_COLUMNS if c != "account_id"])
    return states.groupBy("account_id").agg(F.max_by(rest, "last_seq").alias("s")).select("account_id", "s.*")


def write_state(changes: DataFrame, path: str, batch_id: int) -> None:
    """Write the new state of a micro-batch's accounts."""
    spark = changes.sparkSession
    append(changes, f"{path}/changes", batch_id)
    if (batch_id + 1) % FULL_EVERY == 0:
        append(read_state(spark, path, batch_id + 1), f"{path}/full", batch_id)
