"""Fixed record schemas. Readers apply these; nothing is inferred."""

from pyspark.sql import types as T

TRANSACTION_COLUMNS = [
    "transaction_id", "account_id", "amount", "currency", "merchant",
    "city", "country", "ts", "seq",
]

TRANSACTION = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("merchant", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("seq", T.LongType()),
])

PROFILE_COLUMNS = [
    "account_id", "txn_count", "total_amount", "avg_amount", "stddev",
    "last_updated", "last_city", "last_country", "last_transaction_timestamp",
    "sum_squared_diff", "seq",
]

PROFILE = T.StructType([
    T.StructField("account_id", T.StringType()),
    T.StructField("txn_count", T.LongType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("avg_amount", T.DoubleType()),
    T.StructField("stddev", T.DoubleType()),
    T.StructField("last_updated", T.TimestampType()),
    T.StructField("last_city", T.StringType()),
    T.StructField("last_country", T.StringType()),
    T.StructField("last_transaction_timestamp", T.TimestampType()),
    T.StructField("sum_squared_diff", T.DoubleType()),
    T.StructField("seq", T.LongType()),
])

# The older profile schema, before the optional location fields were added.
PROFILE_V1 = T.StructType([
    f for f in PROFILE.fields
    if f.name not in ("last_city", "last_country", "last_transaction_timestamp")
])

ALERT_COLUMNS = [
    "alert_id", "transaction_id", "account_id", "reason", "risk_score", "detected_at",
]

ALERT = T.StructType([
    T.StructField("alert_id", T.StringType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("risk_score", T.DoubleType()),
    T.StructField("detected_at", T.TimestampType()),
])

ALERT_MESSAGE = T.StructType(ALERT.fields + [T.StructField("seq", T.LongType())])

# An alert plus the arrival position of the transaction that raised it.
ALERT_WITH_SEQ = ALERT_MESSAGE

# Where and when a transaction landed in the stream.
STREAM_RECORD = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("partition_id", T.LongType()),
    T.StructField("record_ts", T.TimestampType()),
])

VELOCITY_COUNT = T.StructType([
    T.StructField("account_id", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("count", T.LongType()),
    T.StructField("last_transaction_id", T.StringType()),
])

INJECTION_LOG = T.StructType([
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("level", T.StringType()),
    T.StructField("logger", T.StringType()),
    T.StructField("thread", T.StringType()),
    T.StructField("message", T.StringType()),
])

FRAUD_SCORE = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("scored_at", T.TimestampType()),
])
