"""Alert-store queries on small hand-built alert tables."""

import datetime as dt

from pyspark.sql import functions as F

from cardsentry.operators import alert_queries as aq
from cardsentry.operators.store import store_messages
from cardsentry.schemas import ALERT_MESSAGE
from tests.helpers import alerts


def day(d):
    return dt.datetime(2026, 1, d, tzinfo=dt.timezone.utc)


def drill(spark):
    return alerts(spark, [
        ("1", "t1", "acct", "VELOCITY", 0.5, day(1)),
        ("2", "t2", "acct", "AMOUNT_ANOMALY", 0.95, day(2)),
        ("3", "t3", "acct", "IMPOSSIBLE_GEO", 0.2, day(3)),
    ])


def ids(df):
    return [r.alert_id for r in df.orderBy("position").collect()] if "position" in df.columns else sorted(
        r.alert_id for r in df.collect()
    )


def test_account_and_reason_filters(spark):
    a = alerts(spark, [("a1", "t", "acct1", "VELOCITY", 0.9, day(1)), ("a2", "t", "acct2", "AMOUNT_ANOMALY", 0.5, day(1))])
    assert ids(aq.alerts_for_account(a, "acct1")) == ["a1"]
    assert ids(aq.alerts_for_account(a, "ACCT1")) == []
    b = alerts(spark, [("a1", "t", "x", "IMPOSSIBLE_GEO", 0.9, day(1)), ("a2", "t", "x", "AMOUNT_ANOMALY", 0.5, day(1))])
    assert ids(aq.alerts_for_reason(b, "IMPOSSIBLE_GEO")) == ["a1"]
    assert ids(aq.alerts_for_reason(b, "ALL")) == ["a1", "a2"]
    assert ids(aq.alerts_for_reason(b, "")) == ["a1", "a2"]


def test_counts_by_reason_and_total(spark):
    a = alerts(spark, [("a", "t", "x", "VELOCITY", 1.0, day(1)), ("b", "t", "x", "VELOCITY", 1.0, day(1)),
                       ("c", "t", "x", "AMOUNT_ANOMALY", 0.4, day(1))])
    counts = aq.reason_counts(a)
    assert sorted((r.reason, r["count"]) for r in counts.collect()) == [("AMOUNT_ANOMALY", 1), ("VELOCITY", 2)]
    assert aq.alert_total(counts).first().total == 3
    empty = aq.reason_counts(a.where("false"))
    row = aq.alert_total(empty).first()
    assert (row.total, row.total_label) == (0, "0")
    assert aq.reason_shares(empty).count() == 0


def test_drilldown_filters_sort_and_total(spark):
    d = drill(spark)
    assert ids(aq.account_drilldown(d, "acct", min_risk=70)) == ["2"]
    assert ids(aq.account_drilldown(d, "acct", reason="VELOCITY")) == ["1"]
    out = aq.account_drilldown(d, "acct", by="risk_score", descending=True)
    assert ids(out) == ["2", "1", "3"]
    assert {r.account_total for r in out.collect()} == {3}
    assert aq.account_drilldown(d, "nobody").count() == 0


def test_min_risk_uses_double_product(spark):
    a = alerts(spark, [("x", "t", "a", "VELOCITY", 0.57, day(1))])
    assert aq.alerts_min_risk(a, 57).count() == 0
    assert aq.alerts_min_risk(a, 56).count() == 1


def test_feed_keeps_newest_fifty(spark):
    base = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(f"a{i}", "t", "x", "VELOCITY", 1.0, base + dt.timedelta(seconds=i)) for i in range(55)]
    out = aq.latest_alerts(alerts(spark, rows), 50)
    got = ids(out)
    assert len(got) == 50 and got[0] == "a54" and "a0" not in got


def test_default_page_and_page_info(spark):
    a = alerts(spark, [("a1", "t", "x", "VELOCITY", 1.0, day(1))])
    assert ids(aq.page_alerts(a, 0, 20)) == ["a1"]
    info = aq.page_info(a, 20).first()
    assert (info.total_rows, info.total_pages) == (1, 1)
    assert aq.page_info(a.where("false"), 20).first().total_pages == 0


def test_sorted_positions_are_global(spark):
    base = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(f"a{i:03d}", "t", "x", "VELOCITY", 1.0, base + dt.timedelta(minutes=i % 7)) for i in range(200)]
    rows.append(("znull", "t", "x", "VELOCITY", 1.0, None))
    out = aq.sort_alerts(alerts(spark, rows).repartition(5)).collect()
    positions = sorted(r.position for r in out)
    assert positions == list(range(1, 202))
    ordered = sorted(out, key=lambda r: r.position)
    assert ordered[-1].alert_id == "znull"
    keys = [(-(r.detected_at.timestamp()), r.alert_id) for r in ordered[:-1]]
    assert keys == sorted(keys)


def test_severity_and_labels(spark):
    from tests.helpers import T0

    rows = [(str(i), "t", "x", "VELOCITY", r, T0) for i, r in enumerate([0.9, 0.95, 0.7, 0.89, 0.69, 0.0])]
    rep = {r.alert_id: r for r in aq.alert_report(alerts(spark, rows), T0 + dt.timedelta(seconds=30)).collect()}
    assert [rep[str(i)].severity for i in range(6)] == [
        "risk-critical", "risk-critical", "risk-warning", "risk-warning", "risk-caution", "risk-caution",
    ]
    assert rep["0"].age == "30s ago"
    ages = aq.alert_report(alerts(spark, [("a", "t", "x", "VELOCITY", 0.125, T0)]), T0 + dt.timedelta(hours=3))
    r = ages.first()
    assert (r.risk_label, r.age) == ("13%", "3h ago")
    m = aq.alert_report(alerts(spark, [("a", "t", "x", "VELOCITY", 0.8, T0)]), T0 + dt.timedelta(minutes=10)).first()
    assert (m.risk_label, m.age) == ("80%", "10m ago")


def test_store_round_trip_and_idempotent_upsert(spark):
    when = dt.datetime(2026, 7, 24, 10, tzinfo=dt.timezone.utc)
    store = alerts(spark, [("alert-0", "txn-0", "acct-0", "VELOCITY", 0.5, when)])
    msgs = spark.createDataFrame(
        [("alert-1", "txn-1", "acct-1", "VELOCITY", 0.87, when, 1),
         ("alert-0", "txn-0", "acct-0", "VELOCITY", 0.9, when, 2),
         ("alert-0", "txn-0", "acct-0", "VELOCITY", 0.6, when, 0)],
        ALERT_MESSAGE,
    )
    once = store_messages(store, msgs)
    twice = store_messages(once, msgs)
    got = sorted(tuple(r) for r in twice.collect())
    assert got == sorted(tuple(r) for r in once.collect())
    assert ("alert-1", "txn-1", "acct-1", "VELOCITY", 0.87, when.replace(tzinfo=None)) in [
        (a, b, c, d, e, f.replace(tzinfo=None)) for a, b, c, d, e, f in got
    ]
    assert [r.risk_score for r in twice.where(F.col("alert_id") == "alert-0").collect()] == [0.9]
