"""Alerts as the JSON payload the feed and API send.

Keys are camelCase and ``detectedAt`` is an ISO-8601 UTC string with
milliseconds.  Import parses with a fixed schema (no inference) and sends
payloads that do not parse to a reject output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry.functions import utc_iso_millis
from cardsentry.schemas import ALERT_COLUMNS

PAYLOAD = T.StructType([
    T.StructField("alertId", T.StringType()),
    T.StructField("transactionId", T.StringType()),
    T.StructField("accountId", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("riskScore", T.DoubleType()),
    T.StructField("detectedAt", T.StringType()),
    T.StructField("_corrupt", T.StringType()),
])

_ISO = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"


def alerts_to_json(alerts: DataFrame) -> DataFrame:
    """``alert_id`` and its JSON payload; null fields are written as null."""
    payload = F.struct(
        F.col("alert_id").alias("alertId"),
        F.col("transaction_id").alias("transactionId"),
        F.col("account_id").alias("accountId"),
        F.col("reason").alias("reason"),
        F.col("risk_score").alias("riskScore"),
        utc_iso_millis("detected_at").alias("detectedAt"),
    )
    return alerts.select("alert_id", F.to_json(payload, {"ignoreNullFields": "false"}).alias("payload"))


def _parsed(payloads: DataFrame, column: str) -> DataFrame:
    opts = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}
    parsed = payloads.select(F.col(column).alias("_payload"), F.from_json(column, PAYLOAD, opts).alias("_j"))
    return parsed.withColumn("_at", F.try_to_timestamp(F.col("_j.detectedAt"), F.lit(_ISO)))


def _rejected_condition():
    bad_time = F.col("_j.detectedAt").isNotNull() & F.col("_at").isNull()
    return F.col("_j").isNull() | F.col("_j._corrupt").isNotNull() | bad_time


def alerts_from_json(payloads: DataFrame, column: str = "payload") -> DataFrame:
    """Typed alerts from JSON payloads; unknown keys are ignored."""
    parsed = _parsed(payloads, column).where(~_rejected_condition())
    return parsed.select(
        F.col("_j.alertId").alias("alert_id"),
        F.col("_j.transactionId").alias("transaction_id"),
        F.col("_j.accountId").alias("account_id"),
        F.col("_j.reason").alias("reason"),
        F.col("_j.riskScore").alias("risk_score"),
        F.col("_at").alias("detected_at"),
    ).select(*ALERT_COLUMNS)


def rejected_payloads(payloads: DataFrame, column: str = "payload") -> DataFrame:
    """Payloads that are not a JSON object of the alert shape, or whose time does not parse."""
    return _parsed(payloads, column).where(_rejected_condition()).select(F.col("_payload").alias(column))


def import_alerts(payloads: DataFrame, rejects: str, column: str = "payload") -> DataFrame:
    """Typed alerts from JSON payloads, after writing those that do not parse to a new folder ``rejects``."""
    rejected_payloads(payloads, column).write.mode("errorifexists").parquet(rejects)
    return alerts_from_json(payloads, column)
