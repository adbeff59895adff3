"""Round trips (Avro, JSON), producer-log labels, injection and sketches."""

import datetime as dt

from pyspark.sql import functions as F

from cardsentry.operators.labels import injection_labels
from cardsentry.operators.sketches import amount_quantiles
from cardsentry.operators.synthetic import DISTANT_PLACES, inject_anomalies
from cardsentry.schemas import INJECTION_LOG, TRANSACTION_COLUMNS
from cardsentry.session import new_run_dir
from cardsentry.sources.avro import export_alerts, roundtrip_transactions
from cardsentry.sources.jsonio import alerts_from_json, alerts_to_json, rejected_payloads
from cardsentry.sources.transactions import load_valid_transactions
from tests.helpers import alerts


def test_transactions_avro_round_trip(spark, odd):
    valid = load_valid_transactions(spark, f"{odd}/card_txns.parquet")
    back = roundtrip_transactions(spark, valid, new_run_dir(spark, "test-avro"))
    expect = valid.select(*[c for c in TRANSACTION_COLUMNS if c != "seq"]).withColumn(
        "ts", F.timestamp_millis(F.unix_millis("ts"))
    )
    assert back.exceptAll(expect).count() == 0 and expect.exceptAll(back).count() == 0


def test_alert_export_rejects_unencodable(spark):
    t = dt.datetime(2026, 3, 1, 12, 0, 0, 123456, tzinfo=dt.timezone.utc)
    a = alerts(spark, [
        ("a1", "t1", "x", "VELOCITY", 1.0, t),
        ("a2", "t2", "x", "velocity", 1.0, t),
        ("a3", None, "x", "VELOCITY", 1.0, t),
    ])
    back = export_alerts(spark, a, new_run_dir(spark, "test-avro-alerts")).collect()
    assert [r.alertId for r in back] == ["a1"]
    assert back[0].detectedAt.microsecond == 123000


def test_json_round_trip_and_rejects(spark):
    t = dt.datetime(2026, 3, 1, 12, 0, 0, 123000, tzinfo=dt.timezone.utc)
    a = alerts(spark, [("a1", "t1", "x", "VELOCITY", 0.25, t), ("a2", None, "y", None, None, None)])
    payloads = alerts_to_json(a)
    p = {r.alert_id: r.payload for r in payloads.collect()}
    assert '"detectedAt":"2026-03-01T12:00:00.123Z"' in p["a1"]
    assert '"transactionId":null' in p["a2"]
    back = alerts_from_json(payloads)
    assert back.exceptAll(a).count() == 0 and a.exceptAll(back).count() == 0
    # Payloads that are not JSON, made up for the test.
    junk = spark.createDataFrame([("{not json",), ('{"alertId": "z", "extra": 1}',)], "payload string")
    assert rejected_payloads(junk).count() == 1
    assert [r.alert_id for r in alerts_from_json(junk).collect()] == ["z"]


def test_injection_labels_parse_only_well_formed_lines(spark):
    t = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    u = "6eb50b8d-8674-4684-812c-515166e27670"
    # Log lines made up for the test.
    log = spark.createDataFrame([
        (t, "WARN", "l", "th", f"anomaly injected kind=AMOUNT txn={u} account=acc_1 amount=4162.40"),
        (t + dt.timedelta(seconds=5), "WARN", "l", "th", f"anomaly injected kind=AMOUNT txn={u} account=acc_2 amount=1"),
        (t, "WARN", "l", "th", f"anomaly injected kind=GEO txn={u} account=acc_1 place=São Paulo/BR"),
        (t, "WARN", "l", "th", "anomaly injected kind=AMOUNT txn=<unassigned> account= amount="),
        (t, "INFO", "l", "th", f"anomaly injected kind=GEO txn={u} account=acc_1 place=Paris/FR"),
        (t, "WARN", "l", "th", f"anomaly injected kind=GEO txn={u.upper()} account=acc_1 place=Paris/FR"),
        (t, "WARN", "l", "th", f"anomaly injected kind=GEO txn={u} account=acc_1 place=Paris/FR\n  at x"),
    ], INJECTION_LOG)
    got = sorted((r.transaction_id, r.kind, r.account_id) for r in injection_labels(log).collect())
    assert got == [(u, "AMOUNT", "acc_1"), (u, "GEO", "acc_1")]


def test_injection_is_repeatable_and_within_rates(spark, sf001):
    valid = load_valid_transactions(spark, f"{sf001}/card_txns.parquet")
    a = inject_anomalies(valid, 0.02, 0.01, 7)
    b = inject_anomalies(valid.repartition(3), 0.02, 0.01, 7)
    assert a.exceptAll(b).count() == 0
    n = a.count()
    stats = a.agg(F.avg(F.col("injected_amount").cast("double")).alias("ra"),
                  F.avg(F.col("injected_geo").cast("double")).alias("rg")).first()
    for rate, got in ((0.02, stats.ra), (0.01, stats.rg)):
        assert abs(got - rate) <= 3 * (rate * (1 - rate) / n) ** 0.5 + 0.001
    flagged = a.where("injected_amount").select(F.min("amount"), F.max("amount")).first()
    assert 3000 <= flagged[0] and flagged[1] < 5000
    places = {(r.city, r.country) for r in a.where("injected_geo").select("city", "country").distinct().collect()}
    assert places <= set(DISTANT_PLACES)
    same = a.where("not injected_amount and not injected_geo").select(*TRANSACTION_COLUMNS)
    assert same.exceptAll(valid).count() == 0



def test_quantiles_meet_rank_bounds(spark, sf001):
    valid = load_valid_transactions(spark, f"{sf001}/card_txns.parquet")
    q = amount_quantiles(valid)
    j = valid.join(q, "account_id")
    checks = j.groupBy("account_id", "rows", "p50", "p99").agg(
        F.sum(F.when(F.col("amount") < F.col("p50"), 1).otherwise(0)).alias("b50"),
        F.sum(F.when(F.col("amount") <= F.col("p50"), 1).otherwise(0)).alias("e50"),
        F.sum(F.when(F.col("amount") < F.col("p99"), 1).otherwise(0)).alias("b99"),
        F.sum(F.when(F.col("amount") <= F.col("p99"), 1).otherwise(0)).alias("e99"),
    ).collect()
    for r in checks:
        for qq, below, at in ((0.5, r.b50, r.e50), (0.99, r.b99, r.e99)):
            assert below <= qq * r.rows + 0.01 * r.rows
            assert at >= qq * r.rows - 0.01 * r.rows
