"""The stored alert table and the alert message stream.

A message is *valid* when its five identifying fields are present, its reason
is exactly one of the three rule names and its risk is a finite number in
[0, 1].  Messages that landed twice share ``seq`` and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.functions import is_finite, valid_reason
from cardsentry.schemas import ALERT, ALERT_COLUMNS, ALERT_MESSAGE

_REQUIRED = ["alert_id", "transaction_id", "account_id", "reason", "detected_at"]


def read_alert_store(spark: SparkSession, path: str) -> DataFrame:
    """The stored alert table with its fixed schema."""
    return spark.read.schema(ALERT).parquet(path).select(*ALERT_COLUMNS)


def read_alert_messages(spark: SparkSession, path: str) -> DataFrame:
    """Alert messages with their arrival offset ``seq``."""
    return spark.read.schema(ALERT_MESSAGE).parquet(path)


def read_alert_message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(ALERT_MESSAGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def message_problem() -> Column:
    """First problem of a message, checked in order, or null when valid."""
    null_field = F.lit(False)
    for c in _REQUIRED:
        null_field = null_field | F.col(c).isNull()
    risk_ok = is_finite("risk_score") & (F.col("risk_score") >= 0.0) & (F.col("risk_score") <= 1.0)
    return (
        F.when(null_field, F.lit("null_field"))
        .when(~valid_reason("reason"), F.lit("bad_reason"))
        .when(~risk_ok, F.lit("bad_risk"))
    )


def distinct_messages(msgs: DataFrame) -> DataFrame:
    """Collapse messages that landed twice (identical rows, same ``seq``)."""
    return msgs.distinct()


def quarantined_messages(msgs: DataFrame) -> DataFrame:
    """Invalid messages, whole, with their first ``problem``, so that they can be mended and sent again."""
    return distinct_messages(msgs).withColumn("problem", message_problem()).where(F.col("problem").isNotNull())


def invalid_messages(msgs: DataFrame) -> DataFrame:
    """One row per invalid message: ``seq``, ``alert_id`` and its first problem."""
    return quarantined_messages(msgs).select("seq", "alert_id", "problem")


def valid_messages(msgs: DataFrame) -> DataFrame:
    """Valid messages, one row per arrival."""
    return distinct_messages(msgs).where(message_problem().isNull())
