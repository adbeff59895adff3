"""DuckDB SQL stating what the source-level jobs return, for checking them.

Each constant reads the raw tables as views named after them.
"""

# Valid landed transactions, each distinct row once.
VALID_TRANSACTIONS = """
SELECT DISTINCT transaction_id, account_id, amount, currency, merchant, city, country, ts, seq
FROM card_txns
WHERE transaction_id IS NOT NULL AND account_id IS NOT NULL
  AND amount IS NOT NULL AND isfinite(amount)
  AND currency IS NOT NULL AND merchant IS NOT NULL AND city IS NOT NULL
  AND country IS NOT NULL AND ts IS NOT NULL
"""

INGEST_TRANSACTIONS = VALID_TRANSACTIONS

# Alert messages that break the alert schema, with the first problem.
INVALID_ALERT_MESSAGES = """
WITH m AS (SELECT DISTINCT * FROM alert_msgs)
SELECT seq, alert_id,
  CASE
    WHEN alert_id IS NULL OR transaction_id IS NULL OR account_id IS NULL
         OR reason IS NULL OR detected_at IS NULL THEN 'null_field'
    WHEN reason NOT IN ('VELOCITY', 'AMOUNT_ANOMALY', 'IMPOSSIBLE_GEO') THEN 'bad_reason'
    WHEN risk_score IS NULL OR NOT isfinite(risk_score) OR risk_score < 0 OR risk_score > 1 THEN 'bad_risk'
  END AS problem
FROM m
WHERE problem IS NOT NULL
"""

# Valid alert messages, one per arrival.
VALID_ALERT_MESSAGES = """
SELECT DISTINCT * FROM alert_msgs
WHERE alert_id IS NOT NULL AND transaction_id IS NOT NULL AND account_id IS NOT NULL
  AND reason IN ('VELOCITY', 'AMOUNT_ANOMALY', 'IMPOSSIBLE_GEO') AND detected_at IS NOT NULL
  AND risk_score IS NOT NULL AND isfinite(risk_score) AND risk_score >= 0 AND risk_score <= 1
"""

# Both profile changelog versions in the current schema.
CONFORMED_PROFILES = """
SELECT account_id, txn_count, total_amount, avg_amount, stddev, last_updated,
       NULL::VARCHAR AS last_city, NULL::VARCHAR AS last_country,
       NULL::TIMESTAMPTZ AS last_transaction_timestamp, sum_squared_diff, seq, 1 AS schema_version
FROM profile_log_v1
UNION ALL
SELECT account_id, txn_count, total_amount, avg_amount, stddev, last_updated,
       last_city, last_country, last_transaction_timestamp, sum_squared_diff, seq, 2 AS schema_version
FROM profile_log
"""
