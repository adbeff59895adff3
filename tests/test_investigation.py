"""Feature table, suspicious merchants, alert evidence and partition health on small made-up histories."""

import random

import pytest

from cardsentry.operators.enrich import enrich
from cardsentry.operators.evidence import alert_evidence
from cardsentry.operators.feature_table import fraud_features
from cardsentry.operators.merchants import compromised_merchants, followed_visits
from cardsentry.operators.stream_health import partition_health
from cardsentry.schemas import ALERT, STREAM_RECORD, TRANSACTION
from tests.helpers import alerts, at, txns

DAY = 86_400


@pytest.fixture(scope="module")
def history(spark):
    rng = random.Random(5)
    rows = [
        (f"t{i}", rng.choice("AAAB"), float(rng.randint(1, 50)), "USD", rng.choice("xyz"), "c", rng.choice(["US", "FR"]),
         at(40_000 * i - rng.choice([0, 0, 90_000])), i)
        for i in range(60)
    ]
    return rows, spark.createDataFrame(rows, TRANSACTION)


@pytest.fixture(scope="module")
def no_labels(spark):
    return spark.createDataFrame([], "transaction_id string, kind string")


@pytest.mark.parametrize("block_rows", [3, 10, 17, 1000])
def test_features_equal_a_plain_loop_for_any_block_length(history, no_labels, block_rows):
    rows, table = history
    got = {r.seq: r for r in fraud_features(enrich(table), no_labels, max_group_rows=block_rows).collect()}
    assert len(got) == len(rows)
    for i, row in enumerate(rows):
        before = [r for r in rows[:i] if r[1] == row[1]]
        recent = [r[2] for r in before[-10:]]
        found = got[row[8]]
        assert found.prior_count == len(before)
        assert found.merchant_count == sum(r[4] == row[4] for r in before)
        assert found.country_count == sum(r[6] == row[6] for r in before)
        assert found.recent_mean == (pytest.approx(sum(recent) / len(recent)) if recent else None)
        assert (found.gap_ms is None) == (not before) == (found.prior_stddev is None)
        assert not found.label_amount and not found.label_geo


def test_features_are_worked_out_where_the_history_lies(history, no_labels):
    _, table = history
    whole = fraud_features(enrich(table), no_labels)
    assert "Window" not in whole._jdf.queryExecution().executedPlan().toString()

    def rounded(features):
        return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in features.drop("position").collect())

    assert rounded(fraud_features(enrich(table, max_group_rows=4), no_labels, max_group_rows=11)) == rounded(whole)


def test_later_rows_change_no_feature(history, no_labels):
    _, table = history
    whole = fraud_features(enrich(table), no_labels, max_group_rows=7).where("seq < 30")
    early = fraud_features(enrich(table.where("seq < 30")), no_labels, max_group_rows=7)
    assert sorted(map(tuple, whole.collect()), key=str) == sorted(map(tuple, early.collect()), key=str)


@pytest.mark.parametrize("block_rows", [2, 5, 1000])
def test_followed_visits_equal_all_pairs(spark, history, block_rows):
    rows, table = history
    raised = [r for r in rows if r[8] % 7 == 3]
    alerted = spark.createDataFrame([(r[1], r[8], r[7]) for r in raised], "account_id string, seq long, detected_at timestamp")
    first = {}
    for r in rows:
        first.setdefault((r[1], r[4]), r)
    want = {
        k: any(a[1] == k[0] and a[8] > v[8] and (a[7] - v[7]).total_seconds() < 2 * DAY for a in raised) for k, v in first.items()
    }
    got = {(r.account_id, r.merchant): r.followed for r in followed_visits(table, alerted, 2, block_rows).collect()}
    assert got == want and len(set(want.values())) == 2


def test_an_alert_must_arrive_later_and_within_the_week(spark):
    def visit(account, merchant, day, seq):
        return (f"t{seq}", account, 1.0, "USD", merchant, "c", "US", at(day * DAY), seq)

    table = spark.createDataFrame([visit("same", "m", 0, 1), visit("week", "m", 0, 2), visit("less", "n", 0, 3)], TRANSACTION)
    raised = [("same", 1, at(0)), ("week", 9, at(7 * DAY)), ("less", 8, at(7 * DAY - 1))]
    alerted = spark.createDataFrame(raised, "account_id string, seq long, detected_at timestamp")
    got = {r.merchant: (r.accounts, r.followed, r.rate, r.lift) for r in compromised_merchants(table, alerted).collect()}
    assert got == {"m": (2, 0, 0.0, 0.0), "n": (1, 1, 1.0, 3.0)}
    quiet = compromised_merchants(table, alerted.limit(0)).collect()
    assert [r.lift for r in quiet] == [None, None]


def test_evidence_keeps_every_alert_once(spark):
    table = txns(spark, [(10, 0), (20, 60), (500, 200, "Paris", "FR"), (30, 1)])
    again = table.where("seq = 2").selectExpr("transaction_id", "account_id", "amount", "currency", "merchant", "city", "country", "ts", "9L as seq")
    store = alerts(spark, [
        ("a", "t1", "acc", "VELOCITY", 1.0, at(0)), ("b", "t1", "acc", "AMOUNT_ANOMALY", 1.0, at(0)),
        ("c", "gone", "acc", "VELOCITY", 1.0, at(0)), ("d", None, "acc", "VELOCITY", 1.0, at(0)),
        ("e", "t0", "acc", "VELOCITY", 1.0, at(0)), ("f", "t3", "acc", "VELOCITY", 1.0, at(0)),
    ])
    got = {r.alert_id: r for r in alert_evidence(store, enrich(table.union(again))).collect()}
    assert len(got) == 6
    assert got["a"].seq == got["b"].seq == 2 and got["a"].prior_count == 1 and got["a"].gap_minutes == 1
    assert got["c"].seq is None and got["d"].seq is None
    assert got["e"].amount == 10 and got["e"].prior_count is None and got["e"].gap_minutes is None and got["e"].position == 1
    assert got["f"].prev_city == "Paris" and got["f"].window_start is None and got["f"].position is None  # late
    assert alert_evidence(spark.createDataFrame([], ALERT), enrich(table)).count() == 0


def test_partition_health_over_quiet_hours_and_equal_times(spark):
    hour = 3600
    times = [(1, 0, 10), (2, 0, 10), (3, 0, 20), (4, 0, 3 * hour), (5, 1, 5), (6, 1, 2 * hour)]
    records = spark.createDataFrame([(seq, part, at(t)) for seq, part, t in times], STREAM_RECORD)
    landed = spark.createDataFrame(
        [("t", account, 1.0, "USD", "m", "c", "US", None if late is None else at(t - late), seq)
         for (seq, _, t), account, late in zip(times, ["A", "B", None, "A", "A", "A"], [1, 3, None, -2, None, 0.5])], TRANSACTION)
    got = {(r.partition_id, (r.hour - at(0).replace(tzinfo=None)).total_seconds() / hour): tuple(r)[2:]
           for r in partition_health(records, landed.union(landed)).collect()}
    assert got == {
        (0, 0): (3, 2, 1000, 3000, 10_000),
        (0, 3): (1, 1, -2000, -2000, (3 * hour - 20) * 1000),
        (1, 0): (1, 1, None, None, None),
        (1, 2): (1, 1, 500, 500, (2 * hour - 5) * 1000),
    }
