"""Incidents, derived ids, shared ranks and tuned thresholds on small tables."""

import random

from pyspark.sql import functions as F

from cardsentry.config import AMOUNT_ANOMALY, IMPOSSIBLE_GEO
from cardsentry.operators.detection_views import noisiest_accounts, reconcile_alerts
from cardsentry.operators.enrich import enrich
from cardsentry.operators.incidents import alert_incidents
from cardsentry.operators.rules import detect
from cardsentry.operators.store import derived_ids, rekeyed
from cardsentry.operators.tuning import best_thresholds
from cardsentry.plans.detection import backfill
from tests.helpers import alerts, at, txns


def test_incidents_end_after_half_an_hour_of_quiet(spark):
    minute = 60
    times = [0, 0, 29.99, 59.98, 89.98, 200, 5000 * 29]  # the fifth comes exactly thirty minutes after the fourth
    times += [5000 * 29 + 29 * i for i in range(1, 300)]  # and the last incident goes on for six days
    rows = [(f"a{i}", f"t{i // 2}", "acc", "VELOCITY", float("nan") if i else 0.5, at(t * minute)) for i, t in enumerate(times)]
    rows += [("x", None, "acc", "other", None, at(0)), ("y", "t", None, "VELOCITY", 1.0, at(0)), ("z", "t", "acc", "VELOCITY", 1.0, None)]
    got = alert_incidents(alerts(spark, rows)).orderBy("started_at").collect()
    assert [(r.alerts, r.transactions, r.velocity, r.max_risk) for r in got] == [(5, 2, 4, 0.5), (1, 1, 1, None), (1, 1, 1, None), (300, 150, 300, None)]
    assert (got[3].ended_at - got[3].started_at).total_seconds() == 299 * 29 * minute


def test_rekeyed_store_is_stable_and_takes_detection(spark):
    history = txns(spark, [(10, i, "NYC", "US" if i % 2 else "FR") for i in range(8)])
    found = detect(enrich(history))
    rows = [
        ("b", "t5", "acc", "VELOCITY", 0.1, at(5)), ("a", "t5", "acc", "VELOCITY", 0.2, at(5)), ("c", "t5", "acc", "VELOCITY", 0.3, at(9)),
        ("d", "t5", "acc", "VELOCITY", 0.4, None), ("e", "t6", "acc", "velocity", 0.5, at(6)), ("f", None, "acc", "VELOCITY", 0.6, at(6)),
    ]
    store = alerts(spark, rows)
    ids = derived_ids(store)
    assert ids.count() == 6 and ids.select("alert_id").distinct().count() == 6
    once = rekeyed(store, ids)
    assert {r.risk_score for r in once.collect()} == {0.2, 0.5, 0.6}
    twice = rekeyed(once, derived_ids(once))
    assert sorted(twice.collect()) == sorted(once.collect())
    known = backfill(once, found).where("reason = 'VELOCITY' and transaction_id is not null")
    assert known.groupBy("transaction_id").count().where("count > 1").count() == 0


def test_equal_rates_share_a_rank(spark):
    visits = {"a": 3, "b": 6, "c": 1, "d": 7}
    raised = {"a": 1, "b": 2, "c": 1}
    valid = spark.createDataFrame([(a,) for a, n in visits.items() for _ in range(n)], "account_id string")
    fired = spark.createDataFrame([(a, "VELOCITY") for a, n in raised.items() for _ in range(n)], "account_id string, reason string")
    got = {(r.account_id, r.reason): (r.alerts, r.noise_rank) for r in noisiest_accounts(valid, fired).collect()}
    assert {a: got[a, "VELOCITY"] for a in visits} == {"a": (1, 2), "b": (2, 2), "c": (1, 1), "d": (0, 4)}
    assert len(got) == 12 and {got[a, AMOUNT_ANOMALY] for a in visits} == {(0, 1)}


def test_reconciliation_names_every_case(spark):
    key = "transaction_id string, reason string"
    stored = alerts(spark, [(str(i), t, "acc", r, 1.0, at(0)) for i, (t, r) in enumerate([("t1", "V"), ("t1", "V"), ("t2", "V"), ("t9", "V"), (None, "V"), ("t1", None)])])
    found = spark.createDataFrame([("t1", "V"), ("t3", "V")], key)
    landed = spark.createDataFrame([("t1",), ("t2",), ("t3",)], "transaction_id string")
    got = {r.transaction_id: tuple(r)[2:] for r in reconcile_alerts(stored, found, landed).collect()}
    assert got == {"t1": ("confirmed", 2, 1), "t2": ("stale", 1, 0), "t3": ("missing", 0, 1), "t9": ("unlanded", 1, 0)}


def test_tuned_thresholds_equal_trying_every_candidate(spark):
    rng = random.Random(3)
    rows = [(rng.choice([90, 100, 110, 120, 400]), 240 * i + rng.randrange(240), "c", rng.choice(["US", "US", "FR"])) for i in range(60)]
    valid = txns(spark, rows)
    marked = [(f"t{i}", kind) for i in range(60) for kind in ("AMOUNT", "GEO") if rng.random() < (0.5 if rows[i][0] == 400 else 0.1)]
    labels = spark.createDataFrame(marked, "transaction_id string, kind string")
    enriched = enrich(valid)
    history, tried = enriched.collect(), {AMOUNT_ANOMALY: [], IMPOSSIBLE_GEO: []}
    for i in range(1, 300):
        odd = {r.transaction_id for r in history if r.prior_stddev and abs(r.amount - r.prior_mean) / r.prior_stddev > i / 10}
        fast = {r.transaction_id for r in history if r.prev_ts and r.prev_country != r.country and (r.ts - r.prev_ts).total_seconds() < 60 * i}
        for reason, kind, flagged, threshold in ((AMOUNT_ANOMALY, "AMOUNT", odd, i / 10), (IMPOSSIBLE_GEO, "GEO", fast, i)):
            known = {t for t, k in marked if k == kind}
            tp, fp, fn = len(known & flagged), len(flagged - known), len(known - flagged)
            tried[reason].append((-2 * tp / max(1, 2 * tp + fp + fn), threshold, tp, fp, fn))
    for r in best_thresholds(enriched, labels).collect():
        f1, threshold, *counts = min(tried[r.reason])
        assert (r.threshold, [r.tp, r.fp, r.fn]) == (threshold, counts) and abs(r.f1 + f1) < 1e-12 and r.f1 >= r.default_f1


def test_tuning_without_anything_to_find(spark):
    enriched = enrich(txns(spark, [(10, 0), (10, 1, "NYC", "FR")]))
    labels = spark.createDataFrame([], "transaction_id string, kind string")
    got = {r.reason: tuple(r)[1:] for r in best_thresholds(enriched, labels).collect()}
    assert got == {AMOUNT_ANOMALY: (0.1, 0, 0, 0, 0.0, 0.0), IMPOSSIBLE_GEO: (1.0, 0, 1, 0, 0.0, 0.0)}
    empty = best_thresholds(enriched.where(F.lit(False)), labels).collect()
    assert {r.threshold for r in empty} == {0.1, 1.0}
