"""Fraud model quality, rule evaluation, and the as-of profile lookup."""

from pyspark.sql import functions as F

from cardsentry.operators.asof import asof_profiles
from cardsentry.operators.enrich import enrich
from cardsentry.operators.labels import injection_labels, rule_label_evaluation
from cardsentry.operators.rules import detect
from cardsentry.plans.scoring import run_scoring
from cardsentry.schemas import INJECTION_LOG
from cardsentry.session import new_run_dir
from cardsentry.sources.profiles import read_profile_records
from cardsentry.sources.transactions import load_valid_transactions


def _auc(scored, labels):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    pos = labels.select("transaction_id").distinct().withColumn("label", F.lit(1.0))
    data = scored.join(pos, "transaction_id", "left").withColumn("label", F.coalesce("label", F.lit(0.0)))
    return BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(data)


def test_fraud_scores_rank_injected_anomalies(spark, sf001):
    valid = load_valid_transactions(spark, f"{sf001}/card_txns.parquet")
    labels = injection_labels(spark.read.schema(INJECTION_LOG).parquet(f"{sf001}/injection_log.parquet"))
    scores = run_scoring(spark, enrich(valid), labels, new_run_dir(spark, "test-scores"))
    assert scores.count() == valid.select("transaction_id").distinct().count()
    assert scores.select("model_version", "scored_at").distinct().count() == 1
    assert scores.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    assert _auc(scores, labels) >= 0.95


def test_rule_evaluation_counts_partition_the_universe(spark, sf001):
    valid = load_valid_transactions(spark, f"{sf001}/card_txns.parquet")
    labels = injection_labels(spark.read.schema(INJECTION_LOG).parquet(f"{sf001}/injection_log.parquet"))
    ev = {r.reason: r for r in rule_label_evaluation(detect(enrich(valid)), labels, valid).collect()}
    assert set(ev) == {"AMOUNT_ANOMALY", "IMPOSSIBLE_GEO"}
    for r in ev.values():
        assert r.precision is None or 0 <= r.precision <= 1
        assert r.tp + r.fn > 0


def test_asof_with_cut_accounts_matches_uncut(spark, sf001):
    valid = load_valid_transactions(spark, f"{sf001}/card_txns.parquet")
    recs = read_profile_records(spark, sf001)
    whole = asof_profiles(valid, recs).alias("a")
    cut = asof_profiles(valid, recs, max_group_rows=40).alias("b")
    j = whole.join(cut, "seq")
    assert j.count() == valid.count()
    for c in ["p_avg_amount", "p_stddev", "p_last_country", "p_last_transaction_timestamp"]:
        assert j.where(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))).count() == 0, c
