"""Bulk Avro files in the published record schemas.

Transactions and alerts are exchanged as Avro records with camelCase field
names, required fields and ``timestamp-millis`` times; alert reasons are an
enum.  Spark's built-in Avro file format does the encoding, driven by the
schemas below, so records are checked against them on write and read back
with them.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.functions import valid_reason

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"
NAMESPACE = "cardsentry.avro"

# The transaction record: field names, order and types of the published schema.
TRANSACTION_AVRO = json.dumps({
    "type": "record", "name": "Transaction", "namespace": NAMESPACE,
    "fields": [
        {"name": "transactionId", "type": "string"},
        {"name": "accountId", "type": "string"},
        {"name": "amount", "type": "double"},
        {"name": "currency", "type": "string"},
        {"name": "merchant", "type": "string"},
        {"name": "city", "type": "string"},
        {"name": "country", "type": "string"},
        {"name": "timestamp", "type": {"type": "long", "logicalType": "timestamp-millis"}},
    ],
})

# The alert record; reason symbols in the published order.
ALERT_AVRO = json.dumps({
    "type": "record", "name": "FraudAlert", "namespace": NAMESPACE,
    "fields": [
        {"name": "alertId", "type": "string"},
        {"name": "transactionId", "type": "string"},
        {"name": "accountId", "type": "string"},
        {"name": "reason", "type": {"type": "enum", "name": "AlertReason",
                                    "symbols": ["VELOCITY", "IMPOSSIBLE_GEO", "AMOUNT_ANOMALY"]}},
        {"name": "riskScore", "type": "double"},
        {"name": "detectedAt", "type": {"type": "long", "logicalType": "timestamp-millis"}},
    ],
})

# The score record written by the fraud model.
FRAUD_SCORE_AVRO = json.dumps({
    "type": "record", "name": "FraudScore", "namespace": NAMESPACE,
    "fields": [
        {"name": "transactionId", "type": "string"},
        {"name": "score", "type": "double"},
        {"name": "modelVersion", "type": "string"},
        {"name": "scoredAt", "type": {"type": "long", "logicalType": "timestamp-millis"}},
    ],
})

_TXN_FIELDS = [
    ("transaction_id", "transactionId"), ("account_id", "accountId"), ("amount", "amount"),
    ("currency", "currency"), ("merchant", "merchant"), ("city", "city"),
    ("country", "country"), ("ts", "timestamp"),
]
_ALERT_FIELDS = [
    ("alert_id", "alertId"), ("transaction_id", "transactionId"), ("account_id", "accountId"),
    ("reason", "reason"), ("risk_score", "riskScore"), ("detected_at", "detectedAt"),
]


def write_avro(df: DataFrame, path: str, schema_json: str) -> None:
    df.write.mode("errorifexists").format(AVRO_FORMAT).option("avroSchema", schema_json).save(path)


def read_avro(spark: SparkSession, path: str, schema_json: str) -> DataFrame:
    return spark.read.format(AVRO_FORMAT).option("avroSchema", schema_json).load(path)


def encode_transactions(txns: DataFrame) -> DataFrame:
    """Valid transactions as transaction records (no ``seq``)."""
    return txns.select(*[F.col(s).alias(a) for s, a in _TXN_FIELDS])


def decode_transactions(records: DataFrame) -> DataFrame:
    return records.select(*[F.col(a).alias(s) for s, a in _TXN_FIELDS])


def alert_encodable():
    """An alert can be encoded when no field is null and its reason is a symbol."""
    cond = valid_reason("reason")
    for s, _ in _ALERT_FIELDS:
        cond = cond & F.col(s).isNotNull()
    return cond


def encode_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.select(*[F.col(s).alias(a) for s, a in _ALERT_FIELDS])


def roundtrip_transactions(spark: SparkSession, txns: DataFrame, out_dir: str) -> DataFrame:
    """Write ``txns`` as transaction records and read them back, snake_case."""
    path = f"{out_dir}/transactions.avro"
    write_avro(encode_transactions(txns), path, TRANSACTION_AVRO)
    return decode_transactions(read_avro(spark, path, TRANSACTION_AVRO))


def export_alerts(spark: SparkSession, alerts: DataFrame, out_dir: str) -> DataFrame:
    """Write encodable alerts as alert records, the rest to a reject folder,
    and return the records read back (camelCase columns)."""
    ok = alert_encodable()
    alerts.where(~ok).write.mode("errorifexists").parquet(f"{out_dir}/rejected")
    path = f"{out_dir}/alerts.avro"
    write_avro(encode_alerts(alerts.where(ok)), path, ALERT_AVRO)
    return read_avro(spark, path, ALERT_AVRO)
