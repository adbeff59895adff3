"""The three rules and the running profile on small hand-built histories."""

import pytest
from pyspark.sql import functions as F

from cardsentry.config import DetectionConfig
from cardsentry.operators.asof import snapshot_alerts
from cardsentry.operators.enrich import enrich
from cardsentry.operators.profiles import running_profiles
from cardsentry.operators.rules import detect
from tests.helpers import seed_profile, txns

EDGE = DetectionConfig(velocity_threshold=3, window_minutes=1, z_threshold=3.0, travel_minutes=60)


def run(spark, rows, config=EDGE, **kw):
    e = enrich(txns(spark, rows), config, **kw)
    return sorted((r.seq, r.reason, r.risk_score) for r in detect(e, config).collect())


def by_reason(spark, rows, reason, config=EDGE):
    return [(s, r) for s, rs, r in run(spark, rows, config) if rs == reason]


def test_running_profile_is_population_welford(spark):
    cfg = DetectionConfig(1000, 1, 1000.0, 0)
    out = running_profiles(enrich(txns(spark, [(100, 0), (200, 1)]), cfg)).orderBy("seq").collect()
    assert [(r.txn_count, r.avg_amount, r.stddev) for r in out] == [(1, 100.0, 0.0), (2, 150.0, 50.0)]
    assert out[1].total_amount == 300.0 and out[1].sum_squared_diff == pytest.approx(5000.0)


def test_velocity_three_in_window_fires_once(spark):
    cfg = DetectionConfig(3, 1, 1000.0, 0)
    assert [r for _, r, _ in run(spark, [(50, 0), (50, 1), (50, 2)], cfg)] == ["VELOCITY"]
    assert run(spark, [(50, 0), (50, 1)], cfg) == []


def test_amount_rule_edges(spark):
    assert by_reason(spark, [(100, 0), (200, 100), (400, 200)], "AMOUNT_ANOMALY") == [(3, 0.5)]
    assert by_reason(spark, [(100, 0), (200, 100), (300, 200)], "AMOUNT_ANOMALY") == []
    assert by_reason(spark, [(1000, 0), (1100, 100), (850, 200)], "AMOUNT_ANOMALY") == [(3, pytest.approx(0.4))]
    assert by_reason(spark, [(100, 0), (100, 100), (100, 200), (9999, 300)], "AMOUNT_ANOMALY") == []


def test_velocity_rule_edges(spark):
    assert by_reason(spark, [(1, s) for s in (0, 1, 2, 3, 4)], "VELOCITY") == [(3, 1.0), (4, 1.0), (5, 1.0)]
    assert by_reason(spark, [(1, s) for s in (58, 59, 60, 61)], "VELOCITY") == []


def test_late_row_skips_velocity_but_enters_profile(spark):
    rows = [(1, 0), (1, 1), (1, 60), (1, 2)]
    assert by_reason(spark, rows, "VELOCITY") == []
    e = enrich(txns(spark, rows), EDGE).orderBy("seq").collect()
    assert [r.late for r in e] == [False, False, False, True]
    assert e[-1].txn_count == 4


def test_geo_rule_edges(spark):
    geo = "IMPOSSIBLE_GEO"
    assert by_reason(spark, [(1, 0, "NYC", "US"), (1, 3599.999, "Paris", "FR")], geo) == [(2, 1.0)]
    assert by_reason(spark, [(1, 0, "NYC", "US"), (1, 3600, "Paris", "FR")], geo) == []
    three = [(1, 0, "NYC", "US"), (1, 600, "Paris", "FR"), (1, 1200, "NYC", "US")]
    assert by_reason(spark, three, geo) == [(2, 1.0), (3, 1.0)]
    assert by_reason(spark, [(1, 5 * 3600, "NYC", "US"), (1, 0, "Paris", "FR")], geo) == [(2, 1.0)]


def test_one_row_can_raise_all_three(spark):
    rows = [(100, 0, "NYC", "US"), (200, 1, "NYC", "US"), (1000, 2, "Paris", "FR")]
    assert run(spark, rows) == [
        (3, "AMOUNT_ANOMALY", 1.0), (3, "IMPOSSIBLE_GEO", 1.0), (3, "VELOCITY", 1.0),
    ]


@pytest.mark.parametrize(
    "rows, cfg, expected",
    [
        ([(1000, 1)], DetectionConfig(1000, 1, 3.0, 0), ["AMOUNT_ANOMALY"]),
        ([(105, 1)], DetectionConfig(1000, 1, 3.0, 0), []),
        ([(105, 600, "Paris", "FR")], DetectionConfig(1000, 1, 1000.0, 60), ["IMPOSSIBLE_GEO"]),
        ([(105, 7200, "Paris", "FR")], DetectionConfig(1000, 1, 1000.0, 60), []),
        ([(105, 600, "Boston", "US")], DetectionConfig(1000, 1, 1000.0, 60), []),
    ],
)
def test_rules_against_supplied_profile(spark, rows, cfg, expected):
    out = snapshot_alerts(txns(spark, rows), seed_profile(spark), cfg).collect()
    assert sorted(r.reason for r in out) == expected


def test_alert_ids_are_stable_md5(spark):
    out = detect(enrich(txns(spark, [(100, 0), (200, 1), (400, 2)]), EDGE), EDGE)
    row = out.where(F.col("reason") == "AMOUNT_ANOMALY").first()
    import hashlib

    assert row.alert_id == hashlib.md5(b"AMOUNT_ANOMALY:t2").hexdigest()


def test_cut_accounts_match_uncut(spark, sf001):
    """Cutting hot accounts into blocks changes no value (beyond rounding)."""
    from cardsentry.sources.transactions import load_valid_transactions

    valid = load_valid_transactions(spark, f"{sf001}/card_txns.parquet")
    whole = enrich(valid).drop("block").alias("a")
    cut = enrich(valid, max_group_rows=300).drop("block").alias("b")
    j = whole.join(cut, "seq")
    assert j.count() == valid.count()
    for c in ["prior_count", "txn_count", "position", "late", "prev_ts", "stream_time", "prev_country"]:
        assert j.where(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))).count() == 0, c
    for c in ["prior_mean", "prior_stddev", "avg_amount", "stddev", "total_amount", "sum_squared_diff"]:
        rel = F.abs(F.col(f"a.{c}") - F.col(f"b.{c}")) / F.greatest(F.abs(F.col(f"a.{c}")), F.lit(1.0))
        assert j.where(rel > 1e-9).count() == 0, c


def test_cut_accounts_with_global_blocks(spark, odd):
    """With more hot keys than the broadcast limit, every key is cut globally."""
    from cardsentry.sources.transactions import load_valid_transactions

    valid = load_valid_transactions(spark, f"{odd}/card_txns.parquet")
    whole = detect(enrich(valid))
    cut = detect(enrich(valid, max_group_rows=7))
    key = ["seq", "reason"]
    assert whole.select(*key).exceptAll(cut.select(*key)).count() == 0
    assert cut.select(*key).exceptAll(whole.select(*key)).count() == 0


def test_velocity_alerts_can_carry_wall_clock(spark):
    import dataclasses

    cfg = dataclasses.replace(EDGE, velocity_detected_at="wall_clock")
    out = detect(enrich(txns(spark, [(1, s) for s in (0, 1, 2)]), cfg), cfg).collect()
    assert [r.reason for r in out] == ["VELOCITY"]
    assert out[0].detected_at.year >= 2026 and out[0].detected_at != txns(spark, [(1, 2)]).first().ts
    with pytest.raises(ValueError):
        DetectionConfig(velocity_detected_at="later")
