"""DuckDB SQL stating what the operator-level jobs return, for checking them.

Constants are composed from the shared valid-transaction query; every one
reads the raw tables as views named after them.
"""

from cardsentry.sources.expected_sql import (
    CONFORMED_PROFILES,
    VALID_ALERT_MESSAGES,
    VALID_TRANSACTIONS,
)

# Moments of each row's earlier arrivals, previous arrival and stream time.
_ENRICHED = f"""
WITH v AS ({VALID_TRANSACTIONS}),
e AS (
  SELECT *,
    count(*) OVER before AS prior_count,
    avg(amount) OVER before AS prior_mean,
    sqrt(var_pop(amount) OVER before) AS prior_stddev,
    lag(city) OVER w AS prev_city,
    lag(country) OVER w AS prev_country,
    lag(ts) OVER w AS prev_ts,
    max(ts) OVER before AS stream_time,
    to_timestamp((epoch_us(ts) - (epoch_us(ts) % 120000000)) / 1000000) AS window_start,
    to_timestamp((epoch_us(ts) - (epoch_us(ts) % 120000000) + 120000000) / 1000000) AS window_end
  FROM v
  WINDOW w AS (PARTITION BY account_id ORDER BY seq),
         before AS (PARTITION BY account_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
c AS (
  SELECT *, row_number() OVER (PARTITION BY account_id, window_start ORDER BY seq) AS position
  FROM e WHERE stream_time IS NULL OR stream_time < window_end
)
"""

PRIOR_STATS = _ENRICHED + """
SELECT transaction_id, account_id, seq, amount, prior_count, prior_mean, prior_stddev,
  CASE WHEN prior_stddev > 0 THEN (amount - prior_mean) / prior_stddev ELSE 0 END AS z
FROM e WHERE prior_count >= 1
"""

PRIOR_LOCATIONS = _ENRICHED + """
SELECT transaction_id, account_id, seq, prev_city, prev_country, prev_ts,
  trunc(floor((epoch_us(ts) - epoch_us(prev_ts)) / 1000000) / 60)::BIGINT AS gap_minutes
FROM e WHERE prev_ts IS NOT NULL
"""

AMOUNT_ALERTS = _ENRICHED + """
SELECT md5('AMOUNT_ANOMALY:' || transaction_id) AS alert_id, transaction_id, account_id,
  'AMOUNT_ANOMALY' AS reason,
  least(1.0, abs((amount - prior_mean) / prior_stddev) / 10) AS risk_score,
  ts AS detected_at, seq
FROM e
WHERE prior_count >= 1 AND prior_stddev > 0 AND abs((amount - prior_mean) / prior_stddev) > 3
"""

GEO_ALERTS = _ENRICHED + """
SELECT md5('IMPOSSIBLE_GEO:' || transaction_id) AS alert_id, transaction_id, account_id,
  'IMPOSSIBLE_GEO' AS reason, 1.0 AS risk_score, ts AS detected_at, seq
FROM e
WHERE prev_ts IS NOT NULL AND prev_country <> country
  AND epoch_us(ts) - epoch_us(prev_ts) < 3600000000
"""

VELOCITY_ALERTS = _ENRICHED + """
SELECT md5('VELOCITY:' || transaction_id) AS alert_id, transaction_id, account_id,
  'VELOCITY' AS reason, least(1.0, position / 5.0) AS risk_score, ts AS detected_at, seq,
  window_start, position
FROM c WHERE position >= 5
"""

DETECT_ALERTS = _ENRICHED + """
SELECT md5('AMOUNT_ANOMALY:' || transaction_id) AS alert_id, transaction_id, account_id,
  'AMOUNT_ANOMALY' AS reason,
  least(1.0, abs((amount - prior_mean) / prior_stddev) / 10) AS risk_score, ts AS detected_at, seq
FROM e
WHERE prior_count >= 1 AND prior_stddev > 0 AND abs((amount - prior_mean) / prior_stddev) > 3
UNION ALL
SELECT md5('IMPOSSIBLE_GEO:' || transaction_id), transaction_id, account_id,
  'IMPOSSIBLE_GEO', 1.0, ts, seq
FROM e
WHERE prev_ts IS NOT NULL AND prev_country <> country
  AND epoch_us(ts) - epoch_us(prev_ts) < 3600000000
UNION ALL
SELECT md5('VELOCITY:' || transaction_id), transaction_id, account_id,
  'VELOCITY', least(1.0, position / 5.0), ts, seq
FROM c WHERE position >= 5
"""

VELOCITY_COUNTS = _ENRICHED + """
SELECT account_id, window_start, any_value(window_end) AS window_end, count(*) AS count,
  arg_max(transaction_id, seq) AS last_transaction_id
FROM c GROUP BY account_id, window_start
"""

BUSY_WINDOWS = _ENRICHED + """
SELECT account_id, window_start, any_value(window_end) AS window_end, count(*) AS count,
  arg_max(transaction_id, seq) AS last_transaction_id, count(*) - 5 + 1 AS alerts
FROM c GROUP BY account_id, window_start HAVING count(*) >= 5
"""

VELOCITY_WINDOW_POSITIONS = _ENRICHED + """
SELECT transaction_id, account_id, seq, window_start, position FROM c
"""

LATE_TRANSACTIONS = _ENRICHED + """
SELECT transaction_id, account_id, seq, ts, window_end, stream_time
FROM e WHERE stream_time >= window_end
"""

ACCOUNT_VELOCITY_PEAKS = _ENRICHED + """
, vc AS (SELECT account_id, window_start, count(*) AS cnt FROM c GROUP BY 1, 2)
SELECT account_id, count(*) AS windows, max(cnt) AS peak_count,
  arg_min(window_start, (-cnt, window_start)) AS peak_window_start,
  count(*) FILTER (WHERE cnt >= 5) AS over_threshold
FROM vc GROUP BY account_id
"""

MULTI_REASON_TRANSACTIONS = f"""
WITH a AS ({DETECT_ALERTS})
SELECT seq, any_value(transaction_id) AS transaction_id, any_value(account_id) AS account_id,
  list_sort(list(DISTINCT reason)) AS reasons, count(DISTINCT reason)::INTEGER AS n_reasons,
  max(risk_score) AS max_risk
FROM a GROUP BY seq HAVING count(DISTINCT reason) >= 2
"""

_RUNNING = f"""
WITH v AS ({VALID_TRANSACTIONS})
SELECT account_id,
  count(*) OVER upto AS txn_count,
  sum(amount) OVER upto AS total_amount,
  avg(amount) OVER upto AS avg_amount,
  sqrt(var_pop(amount) OVER upto) AS stddev,
  ts AS last_updated, city AS last_city, country AS last_country, ts AS last_transaction_timestamp,
  var_pop(amount) OVER upto * count(*) OVER upto AS sum_squared_diff,
  seq
FROM v
WINDOW upto AS (PARTITION BY account_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

RUNNING_PROFILES = _RUNNING

ACCOUNT_PROFILES = f"""
WITH r AS ({_RUNNING})
SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY seq DESC) = 1
"""

LAST_SEEN_LOCATIONS = f"""
WITH v AS ({VALID_TRANSACTIONS})
SELECT account_id, arg_max(city, seq) AS last_city, arg_max(country, seq) AS last_country,
  arg_max(ts, seq) AS last_transaction_timestamp, max(seq) AS seq
FROM v GROUP BY account_id
"""

HOT_ACCOUNTS = f"""
WITH v AS ({VALID_TRANSACTIONS}),
c AS (SELECT account_id, count(*) AS rows FROM v GROUP BY account_id)
SELECT account_id, rows, rows / (SELECT count(*) FROM v) AS share
FROM c WHERE rows >= 0.01 * (SELECT count(*) FROM v)
"""

_LATEST_PROFILES = f"""
WITH r AS ({CONFORMED_PROFILES}),
l AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY seq DESC) = 1)
SELECT account_id, txn_count, total_amount, avg_amount, stddev, last_updated, last_city,
  last_country, last_transaction_timestamp, sum_squared_diff, seq
FROM l
WHERE NOT (txn_count IS NULL AND total_amount IS NULL AND avg_amount IS NULL AND stddev IS NULL
  AND last_updated IS NULL AND last_city IS NULL AND last_country IS NULL
  AND last_transaction_timestamp IS NULL AND sum_squared_diff IS NULL)
"""

LATEST_PROFILES = _LATEST_PROFILES

CONFORM_PROFILE_VERSIONS = CONFORMED_PROFILES

PROFILE_RECONCILIATION = f"""
WITH lg AS ({_LATEST_PROFILES}),
v AS ({VALID_TRANSACTIONS}),
cp AS (SELECT account_id, count(*) AS txn_count, avg(amount) AS avg_amount FROM v GROUP BY account_id)
SELECT coalesce(lg.account_id, cp.account_id) AS account_id,
  CASE WHEN lg.account_id IS NOT NULL AND cp.account_id IS NOT NULL THEN 'both'
       WHEN lg.account_id IS NOT NULL THEN 'log_only' ELSE 'computed_only' END AS status,
  lg.txn_count AS logged_count, cp.txn_count AS computed_count,
  lg.avg_amount AS logged_mean, cp.avg_amount AS computed_mean,
  CASE WHEN lg.account_id IS NOT NULL AND cp.account_id IS NOT NULL
       THEN lg.txn_count = cp.txn_count END AS count_match
FROM lg FULL OUTER JOIN cp ON lg.account_id = cp.account_id
"""

_SNAPSHOT_RULES = """
SELECT md5('AMOUNT_ANOMALY:' || t.transaction_id) AS alert_id, t.transaction_id, t.account_id,
  'AMOUNT_ANOMALY' AS reason, least(1.0, abs((t.amount - p.avg_amount) / p.stddev) / 10) AS risk_score,
  t.ts AS detected_at, t.seq
FROM v t JOIN p ON t.account_id = p.account_id
WHERE p.stddev > 0 AND abs((t.amount - p.avg_amount) / p.stddev) > 3
UNION ALL
SELECT md5('IMPOSSIBLE_GEO:' || t.transaction_id), t.transaction_id, t.account_id,
  'IMPOSSIBLE_GEO', 1.0, t.ts, t.seq
FROM v t JOIN p ON t.account_id = p.account_id
WHERE p.last_city IS NOT NULL AND p.last_country IS NOT NULL AND p.last_transaction_timestamp IS NOT NULL
  AND p.last_country <> t.country
  AND epoch_us(t.ts) - epoch_us(p.last_transaction_timestamp) < 3600000000
"""

SNAPSHOT_PROFILE_ALERTS = f"""
WITH v AS ({VALID_TRANSACTIONS}), p AS ({_LATEST_PROFILES})
{_SNAPSHOT_RULES}
"""

ASOF_PROFILE_ALERTS = f"""
WITH v AS ({VALID_TRANSACTIONS}),
r AS (
  SELECT * FROM ({CONFORMED_PROFILES}) x
  WHERE NOT (txn_count IS NULL AND total_amount IS NULL AND avg_amount IS NULL AND stddev IS NULL
    AND last_updated IS NULL AND last_city IS NULL AND last_country IS NULL
    AND last_transaction_timestamp IS NULL AND sum_squared_diff IS NULL)
),
pick AS (
  SELECT v.seq AS tseq, max(r.seq) AS pseq
  FROM v JOIN r ON v.account_id = r.account_id AND r.last_updated < v.ts
  GROUP BY v.seq
),
p AS (
  SELECT DISTINCT pick.tseq, r.account_id, r.avg_amount, r.stddev, r.last_city, r.last_country,
    r.last_transaction_timestamp
  FROM pick JOIN r ON r.seq = pick.pseq
)
SELECT md5('AMOUNT_ANOMALY:' || t.transaction_id) AS alert_id, t.transaction_id, t.account_id,
  'AMOUNT_ANOMALY' AS reason, least(1.0, abs((t.amount - p.avg_amount) / p.stddev) / 10) AS risk_score,
  t.ts AS detected_at, t.seq
FROM v t JOIN p ON t.seq = p.tseq
WHERE p.stddev > 0 AND abs((t.amount - p.avg_amount) / p.stddev) > 3
UNION ALL
SELECT md5('IMPOSSIBLE_GEO:' || t.transaction_id), t.transaction_id, t.account_id,
  'IMPOSSIBLE_GEO', 1.0, t.ts, t.seq
FROM v t JOIN p ON t.seq = p.tseq
WHERE p.last_city IS NOT NULL AND p.last_country IS NOT NULL AND p.last_transaction_timestamp IS NOT NULL
  AND p.last_country <> t.country
  AND epoch_us(t.ts) - epoch_us(p.last_transaction_timestamp) < 3600000000
"""

BACKFILL_ALERTS = f"""
WITH a AS ({DETECT_ALERTS}),
l AS (SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY seq DESC) = 1)
SELECT alert_id, transaction_id, account_id, reason, risk_score, detected_at FROM alert_store
WHERE alert_id NOT IN (SELECT alert_id FROM l)
UNION ALL
SELECT alert_id, transaction_id, account_id, reason, risk_score, detected_at FROM l
"""

STORE_ALERTS = f"""
WITH m AS ({VALID_ALERT_MESSAGES}),
l AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY seq DESC) = 1)
SELECT alert_id, transaction_id, account_id, reason, risk_score, detected_at FROM alert_store
WHERE alert_id NOT IN (SELECT alert_id FROM l)
UNION ALL
SELECT alert_id, transaction_id, account_id, reason, risk_score, detected_at FROM l
"""

TRANSACTION_QUALITY_REPORT = f"""
WITH d AS (SELECT transaction_id, account_id, amount, currency, merchant, city, country, ts, seq,
                  count(*) AS copies
           FROM card_txns GROUP BY ALL),
v AS ({VALID_TRANSACTIONS})
SELECT 'null_transaction_id' AS "check", count(*) FILTER (WHERE transaction_id IS NULL) AS rows FROM card_txns
UNION ALL SELECT 'null_account_id', count(*) FILTER (WHERE account_id IS NULL) FROM card_txns
UNION ALL SELECT 'null_amount', count(*) FILTER (WHERE amount IS NULL) FROM card_txns
UNION ALL SELECT 'null_currency', count(*) FILTER (WHERE currency IS NULL) FROM card_txns
UNION ALL SELECT 'null_merchant', count(*) FILTER (WHERE merchant IS NULL) FROM card_txns
UNION ALL SELECT 'null_city', count(*) FILTER (WHERE city IS NULL) FROM card_txns
UNION ALL SELECT 'null_country', count(*) FILTER (WHERE country IS NULL) FROM card_txns
UNION ALL SELECT 'null_ts', count(*) FILTER (WHERE ts IS NULL) FROM card_txns
UNION ALL SELECT 'null_seq', count(*) FILTER (WHERE seq IS NULL) FROM card_txns
UNION ALL SELECT 'nonfinite_amount', count(*) FILTER (WHERE amount IS NOT NULL AND NOT isfinite(amount)) FROM card_txns
UNION ALL SELECT 'negative_amount', count(*) FILTER (WHERE isfinite(amount) AND amount < 0) FROM card_txns
UNION ALL SELECT 'bad_country', count(*) FILTER (WHERE country IS NOT NULL AND NOT regexp_full_match(country, '[A-Z]{{2}}')) FROM card_txns
UNION ALL SELECT 'bad_currency', count(*) FILTER (WHERE currency IS NOT NULL AND NOT regexp_full_match(currency, '[A-Z]{{3}}')) FROM card_txns
UNION ALL SELECT 'repeated_row', coalesce(sum(copies - 1), 0) FROM d
UNION ALL SELECT 'resent', (SELECT count(*) FROM (SELECT DISTINCT transaction_id, seq FROM card_txns))
                         - (SELECT count(DISTINCT transaction_id) FROM card_txns)
UNION ALL SELECT 'invalid', (SELECT count(*) FROM d) - (SELECT count(*) FROM v)
"""

DUPLICATE_TRANSACTIONS = """
WITH d AS (SELECT DISTINCT * FROM card_txns)
SELECT transaction_id, count(DISTINCT seq) AS arrivals, min(seq) AS first_seq, max(seq) AS last_seq,
  count(DISTINCT (account_id, amount, currency, merchant, city, country, ts)) = 1 AS same_payload
FROM d GROUP BY transaction_id HAVING count(DISTINCT seq) >= 2
"""

ORPHAN_ALERTS = """
SELECT * FROM alert_store a
WHERE a.transaction_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM card_txns t WHERE t.transaction_id = a.transaction_id)
"""

ACCOUNT_ALERT_TOTALS = "SELECT account_id, count(*) AS alerts FROM alert_store GROUP BY account_id"

PAGE_INFO = """
SELECT 20::INTEGER AS size, count(*) AS total_rows, ceil(count(*) / 20)::BIGINT AS total_pages FROM alert_store
"""

ALERT_PAGE = """
SELECT *, row_number() OVER (ORDER BY alert_id) AS position FROM alert_store
QUALIFY position BETWEEN 61 AND 80
"""

SORTED_ALERTS = """
SELECT *, row_number() OVER (ORDER BY detected_at DESC NULLS LAST, alert_id) AS position FROM alert_store
"""

LATEST_ALERTS = """
SELECT *, (row_number() OVER (ORDER BY detected_at DESC NULLS LAST, alert_id DESC))::INTEGER AS position
FROM alert_store QUALIFY position <= 50
"""

ACCOUNT_DRILLDOWN = """
SELECT *, row_number() OVER (ORDER BY risk_score DESC NULLS LAST, alert_id) AS position,
  (SELECT count(*) FROM alert_store WHERE account_id = 'account_1') AS account_total
FROM alert_store
WHERE account_id = 'account_1' AND reason = 'AMOUNT_ANOMALY' AND NOT isnan(risk_score)
  AND risk_score * 100 >= 50
"""

SEVERITY_COUNTS = """
SELECT CASE WHEN NOT isnan(risk_score) AND risk_score >= 0.9 THEN 'risk-critical'
            WHEN NOT isnan(risk_score) AND risk_score >= 0.7 THEN 'risk-warning'
            ELSE 'risk-caution' END AS severity, count(*) AS count
FROM alert_store GROUP BY 1
"""

ACCOUNT_ALERTS = "SELECT * FROM alert_store WHERE account_id = 'account_1'"

REASON_ALERTS = "SELECT * FROM alert_store WHERE reason = 'IMPOSSIBLE_GEO'"

MIN_RISK_ALERTS = "SELECT * FROM alert_store WHERE NOT isnan(risk_score) AND risk_score * 100 >= 70"

ALERT_REPORT = """
WITH a AS (SELECT *, floor((epoch_us(TIMESTAMPTZ '2026-04-01 00:00:00+00') - epoch_us(detected_at)) / 1000000)::BIGINT AS s
           FROM alert_store)
SELECT alert_id, reason, account_id, risk_score,
  CASE WHEN NOT isnan(risk_score) AND risk_score >= 0.9 THEN 'risk-critical'
       WHEN NOT isnan(risk_score) AND risk_score >= 0.7 THEN 'risk-warning'
       ELSE 'risk-caution' END AS severity,
  CASE WHEN isfinite(risk_score) THEN floor(risk_score * 100 + 0.5)::BIGINT || '%' END AS risk_label,
  CASE WHEN s IS NULL THEN NULL
       WHEN s < 60 THEN s || 's ago'
       WHEN floor(s / 60) < 60 THEN floor(s / 60)::BIGINT || 'm ago'
       ELSE floor(s / 3600)::BIGINT || 'h ago' END AS age
FROM a
"""

REASON_COUNTS = "SELECT reason, count(*) AS count FROM alert_store GROUP BY reason"

ALERT_TOTAL = """
SELECT count(*) AS total, format('{:,}', count(*)) AS total_label FROM alert_store
"""

REASON_SHARES = """
WITH c AS (SELECT reason, count(*) AS count FROM alert_store GROUP BY reason)
SELECT reason, count, count / sum(count) OVER () AS share,
  floor(count / sum(count) OVER () * 100 + 0.5)::BIGINT || '%' AS percent_label,
  format('{:,}', count) AS count_label
FROM c
"""

REPLAYED_ALERTS = """
SELECT transaction_id, reason, count(*) AS n_alerts, list_sort(list(alert_id)) AS alert_ids,
  min(detected_at) AS first_detected_at, max(detected_at) AS last_detected_at
FROM alert_store WHERE transaction_id IS NOT NULL AND reason IS NOT NULL
GROUP BY transaction_id, reason HAVING count(*) >= 2
"""

ACCOUNT_RISK_SUMMARY = """
SELECT account_id, count(*) AS alerts,
  count(*) FILTER (WHERE reason = 'VELOCITY') AS velocity,
  count(*) FILTER (WHERE reason = 'AMOUNT_ANOMALY') AS amount,
  count(*) FILTER (WHERE reason = 'IMPOSSIBLE_GEO') AS geo,
  max(risk_score) FILTER (WHERE NOT isnan(risk_score)) AS max_risk,
  min(detected_at) AS first_detected_at, max(detected_at) AS last_detected_at
FROM alert_store WHERE account_id IS NOT NULL GROUP BY account_id
"""

DAILY_REASON_COUNTS = """
SELECT DATE '1970-01-01' + (epoch_us(detected_at) // 86400000000)::INTEGER AS day,
  reason, count(*) AS count
FROM alert_store WHERE detected_at IS NOT NULL GROUP BY 1, 2
"""

TOP_ALERTED_ACCOUNTS = """
WITH c AS (SELECT account_id, count(*) AS alerts FROM alert_store WHERE account_id IS NOT NULL GROUP BY 1)
SELECT (row_number() OVER (ORDER BY alerts DESC, account_id))::INTEGER AS rank, account_id, alerts
FROM c QUALIFY rank <= 10
"""

ACCOUNT_ALERT_RATES = f"""
WITH a AS ({DETECT_ALERTS}),
v AS ({VALID_TRANSACTIONS}),
t AS (SELECT account_id, count(*) AS transactions FROM v GROUP BY account_id),
p AS (SELECT account_id,
        count(*) FILTER (WHERE reason = 'VELOCITY') AS velocity,
        count(*) FILTER (WHERE reason = 'AMOUNT_ANOMALY') AS amount,
        count(*) FILTER (WHERE reason = 'IMPOSSIBLE_GEO') AS geo
      FROM a GROUP BY account_id)
SELECT t.account_id, transactions, coalesce(velocity, 0) AS velocity, coalesce(amount, 0) AS amount,
  coalesce(geo, 0) AS geo, coalesce(velocity, 0) + coalesce(amount, 0) + coalesce(geo, 0) AS alerts,
  (coalesce(velocity, 0) + coalesce(amount, 0) + coalesce(geo, 0)) * 1000.0 / transactions AS alerts_per_1000
FROM t LEFT JOIN p ON t.account_id = p.account_id
"""

GEO_ALERT_CORRIDORS = _ENRICHED + """
SELECT prev_country AS from_country, country AS to_country, count(*) AS alerts,
  count(DISTINCT account_id) AS accounts
FROM e
WHERE prev_ts IS NOT NULL AND prev_country <> country
  AND epoch_us(ts) - epoch_us(prev_ts) < 3600000000
GROUP BY 1, 2
"""

# Valid transactions with their stream record, and the stream time of each clock.
_CLOCKED = f"""
WITH v AS ({VALID_TRANSACTIONS}),
r AS (
  SELECT v.*, partition_id, record_ts,
    max(ts) OVER (PARTITION BY account_id ORDER BY v.seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS account_now,
    max(ts) OVER p AS partition_now, max(record_ts) OVER p AS record_now
  FROM v JOIN txn_records t ON v.seq = t.seq
  WINDOW p AS (PARTITION BY partition_id ORDER BY v.seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
k AS (
  SELECT 'account' AS clock, *, ts AS shown, account_now AS stream_time FROM r
  UNION ALL SELECT 'partition', *, ts, partition_now FROM r
  UNION ALL SELECT 'record', *, record_ts, record_now FROM r
),
w AS (
  SELECT *, epoch_us(shown) - epoch_us(shown) % 120000000 AS start_us,
    coalesce(epoch_us(stream_time) >= epoch_us(shown) - epoch_us(shown) % 120000000 + 120000000, false) AS late
  FROM k
),
n AS (
  SELECT *, CASE WHEN NOT late THEN row_number() OVER (PARTITION BY clock, late, account_id, start_us ORDER BY seq) END AS position
  FROM w
)
"""

VELOCITY_ALERTS_BY_PARTITION_CLOCK = _CLOCKED + """
SELECT md5('VELOCITY:' || transaction_id) AS alert_id, transaction_id, account_id, 'VELOCITY' AS reason,
  1.0 AS risk_score, ts AS detected_at, seq, to_timestamp(start_us / 1000000) AS window_start, position,
  partition_id, stream_time
FROM n WHERE clock = 'partition' AND position >= 5
"""

VELOCITY_CLOCK_COMPARISON = _CLOCKED + """
SELECT clock, count(*) FILTER (WHERE late) AS late, count(*) FILTER (WHERE position = 5) AS windows,
  count(*) FILTER (WHERE position >= 5) AS alerts,
  count(*) FILTER (WHERE position >= 5 AND seq IN (SELECT seq FROM n WHERE clock = 'account' AND position >= 5)) AS shared
FROM n GROUP BY clock
"""

ALERT_INCIDENTS = """
WITH a AS (SELECT *, epoch_us(detected_at) AS us FROM alert_store WHERE account_id IS NOT NULL AND detected_at IS NOT NULL),
b AS (SELECT *, coalesce(us - lag(us) OVER (PARTITION BY account_id ORDER BY us) >= 1800000000, true) AS begins FROM a),
c AS (SELECT *, sum(begins::INTEGER) OVER (PARTITION BY account_id ORDER BY us RANGE UNBOUNDED PRECEDING) AS incident FROM b)
SELECT account_id, min(detected_at) AS started_at, max(detected_at) AS ended_at, count(*) AS alerts,
  count(DISTINCT transaction_id) AS transactions,
  count(*) FILTER (WHERE reason = 'VELOCITY') AS velocity,
  count(*) FILTER (WHERE reason = 'AMOUNT_ANOMALY') AS amount,
  count(*) FILTER (WHERE reason = 'IMPOSSIBLE_GEO') AS geo,
  max(risk_score) FILTER (WHERE NOT isnan(risk_score)) AS max_risk
FROM c GROUP BY account_id, incident
"""

ACCOUNT_ALERT_RATE = f"""
WITH a AS ({DETECT_ALERTS}),
v AS ({VALID_TRANSACTIONS}),
t AS (SELECT account_id, count(*) AS transactions FROM v GROUP BY account_id),
r AS (SELECT unnest(['VELOCITY', 'AMOUNT_ANOMALY', 'IMPOSSIBLE_GEO']) AS reason),
n AS (SELECT account_id, reason, count(*) AS n FROM a GROUP BY ALL),
f AS (SELECT account_id, reason, transactions, coalesce(n, 0) AS alerts FROM t CROSS JOIN r LEFT JOIN n USING (account_id, reason))
SELECT *, 1000.0 * alerts / transactions AS per_thousand,
  rank() OVER (PARTITION BY reason ORDER BY alerts / transactions DESC) AS noise_rank
FROM f
"""

REKEY_ALERT_STORE = """
WITH k AS (
  SELECT *, CASE WHEN transaction_id IS NOT NULL AND reason IN ('VELOCITY', 'AMOUNT_ANOMALY', 'IMPOSSIBLE_GEO')
    THEN md5(reason || ':' || transaction_id) ELSE alert_id END AS new_id FROM alert_store)
SELECT new_id AS alert_id, transaction_id, account_id, reason, risk_score, detected_at FROM k
QUALIFY row_number() OVER (PARTITION BY new_id ORDER BY detected_at NULLS LAST, alert_id) = 1
"""

ALERT_RECONCILIATION = f"""
WITH a AS ({DETECT_ALERTS}),
d AS (SELECT transaction_id, reason, count(*) AS detected FROM a GROUP BY ALL),
s AS (SELECT transaction_id, reason, count(*) AS stored FROM alert_store
      WHERE transaction_id IS NOT NULL AND reason IS NOT NULL GROUP BY ALL)
SELECT transaction_id, reason,
  CASE WHEN stored > 0 AND detected > 0 THEN 'confirmed' WHEN detected > 0 THEN 'missing'
    WHEN transaction_id IN (SELECT transaction_id FROM card_txns) THEN 'stale' ELSE 'unlanded' END AS status,
  coalesce(stored, 0) AS stored, coalesce(detected, 0) AS detected
FROM s FULL JOIN d USING (transaction_id, reason)
"""

# Only thresholds just past a transaction's own can change the result, so they stand for all.
TUNE_RULE_THRESHOLDS = f"""
{_ENRICHED.rstrip()},
ids AS (
  SELECT transaction_id,
    max(CASE WHEN prior_count >= 1 AND prior_stddev > 0 THEN abs((amount - prior_mean) / prior_stddev) END) AS z,
    min(CASE WHEN prev_country <> country THEN (epoch_us(ts) - epoch_us(prev_ts)) / 60000000 END) AS gap
  FROM e GROUP BY transaction_id),
known AS (
  SELECT DISTINCT regexp_extract(message, 'txn=([0-9a-f-]{{36}}) ', 1) AS transaction_id,
    regexp_extract(message, 'kind=([A-Z]+)', 1) AS kind
  FROM injection_log WHERE level = 'WARN'
    AND regexp_full_match(message, 'anomaly injected kind=(AMOUNT|GEO) txn=[0-9a-f]{{8}}(-[0-9a-f]{{4}}){{3}}-[0-9a-f]{{12}} account=\\S+ [^\\r\\n]+')),
both_ AS (
  SELECT 'AMOUNT_ANOMALY' AS reason, z AS x, transaction_id IN (SELECT transaction_id FROM known WHERE kind = 'AMOUNT') AS labelled FROM ids
  UNION ALL
  SELECT 'IMPOSSIBLE_GEO', gap, transaction_id IN (SELECT transaction_id FROM known WHERE kind = 'GEO') FROM ids),
candidates AS (
  SELECT 'AMOUNT_ANOMALY' AS reason, unnest([1, 30]) / 10 AS t
  UNION SELECT 'AMOUNT_ANOMALY', greatest(1, ceil(z * 10)) / 10 FROM ids WHERE z IS NOT NULL
  UNION SELECT 'IMPOSSIBLE_GEO', unnest([1, 60])
  UNION SELECT 'IMPOSSIBLE_GEO', greatest(1, floor(gap) + 1) FROM ids WHERE gap IS NOT NULL),
results AS (
  SELECT reason, t,
    count(*) FILTER (WHERE labelled AND flagged) AS tp, count(*) FILTER (WHERE NOT labelled AND flagged) AS fp,
    count(*) FILTER (WHERE labelled AND NOT flagged) AS fn
  FROM (SELECT c.reason, t, labelled, coalesce(CASE c.reason WHEN 'AMOUNT_ANOMALY' THEN x > t ELSE x < t END, false) AS flagged
        FROM candidates c JOIN both_ b ON c.reason = b.reason)
  GROUP BY reason, t),
scored AS (SELECT *, CASE WHEN tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1 FROM results)
SELECT reason, t AS threshold, tp, fp, fn, f1,
  (SELECT f1 FROM scored d WHERE d.reason = s.reason AND d.t = CASE s.reason WHEN 'AMOUNT_ANOMALY' THEN 3 ELSE 60 END) AS default_f1
FROM scored s QUALIFY row_number() OVER (PARTITION BY reason ORDER BY f1 DESC, t) = 1
"""

ALERT_EVIDENCE = _ENRICHED + """,
t AS (SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY seq) = 1)
SELECT a.*, t.seq, t.amount, t.merchant, t.city, t.country, t.ts,
  nullif(t.prior_count, 0) AS prior_count, t.prior_mean, t.prior_stddev,
  CASE WHEN t.prior_stddev > 0 THEN (t.amount - t.prior_mean) / t.prior_stddev WHEN t.prior_count > 0 THEN 0 END AS z,
  t.prev_city, t.prev_country,
  trunc(floor((epoch_us(t.ts) - epoch_us(t.prev_ts)) / 1000000) / 60)::BIGINT AS gap_minutes,
  c.window_start, c.position
FROM alert_store a LEFT JOIN t ON a.transaction_id = t.transaction_id LEFT JOIN c ON t.seq = c.seq
"""

# Pairs every first visit with all alerts of its account.
COMPROMISED_MERCHANTS = f"""
WITH a AS ({DETECT_ALERTS}),
v AS ({VALID_TRANSACTIONS}),
f AS (SELECT account_id, merchant, min(seq) AS seq, arg_min(ts, seq) AS ts FROM v GROUP BY ALL),
w AS (
  SELECT f.account_id, merchant, coalesce(bool_or(a.seq > f.seq AND epoch_us(detected_at) < epoch_us(f.ts) + 604800000000), false) AS followed
  FROM f LEFT JOIN a ON a.account_id = f.account_id GROUP BY ALL),
m AS (SELECT merchant, count(*) AS accounts, count(*) FILTER (WHERE followed) AS followed FROM w GROUP BY merchant)
SELECT *, followed / accounts AS rate,
  followed / accounts / nullif(sum(followed) OVER () / sum(accounts) OVER (), 0) AS lift
FROM m
"""

FRAUD_FEATURES = _ENRICHED + r""",
known AS (
  SELECT DISTINCT regexp_extract(message, 'txn=([0-9a-f-]{36}) ', 1) AS transaction_id,
    regexp_extract(message, 'kind=([A-Z]+)', 1) AS kind
  FROM injection_log WHERE level = 'WARN'
    AND regexp_full_match(message, 'anomaly injected kind=(AMOUNT|GEO) txn=[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12} account=\S+ [^\r\n]+'))
SELECT e.seq, e.transaction_id, e.account_id, e.ts, e.amount, e.prior_count, e.prior_mean, e.prior_stddev,
  avg(e.amount) OVER (PARTITION BY e.account_id ORDER BY e.seq ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS recent_mean,
  row_number() OVER (PARTITION BY e.account_id, e.merchant ORDER BY e.seq) - 1 AS merchant_count,
  row_number() OVER (PARTITION BY e.account_id, e.country ORDER BY e.seq) - 1 AS country_count,
  floor((epoch_us(e.ts) - epoch_us(e.prev_ts)) / 1000)::BIGINT AS gap_ms, c.position,
  e.transaction_id IN (SELECT transaction_id FROM known WHERE kind = 'AMOUNT') AS label_amount,
  e.transaction_id IN (SELECT transaction_id FROM known WHERE kind = 'GEO') AS label_geo
FROM e LEFT JOIN c ON e.seq = c.seq
"""

PARTITION_HEALTH = """
WITH t AS (SELECT DISTINCT seq, ts, account_id FROM card_txns),
r AS (
  SELECT partition_id, epoch_us(record_ts) // 3600000000 AS h, account_id,
    floor((epoch_us(record_ts) - epoch_us(ts)) / 1000)::BIGINT AS delay,
    floor((epoch_us(record_ts) - lag(epoch_us(record_ts)) OVER (PARTITION BY partition_id ORDER BY record_ts)) / 1000)::BIGINT AS gap
  FROM txn_records LEFT JOIN t USING (seq))
SELECT partition_id, to_timestamp(h * 3600) AS hour, count(*) AS records, count(DISTINCT account_id) AS accounts,
  list_sort(list(delay) FILTER (WHERE delay IS NOT NULL))[(count(delay) + 1) // 2] AS median_delay_ms,
  list_sort(list(delay) FILTER (WHERE delay IS NOT NULL))[(count(delay) * 99 + 99) // 100] AS p99_delay_ms,
  max(gap) AS longest_silence_ms
FROM r GROUP BY partition_id, h
"""
