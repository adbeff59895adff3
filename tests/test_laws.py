"""Laws of the jobs: nothing lost or doubled, reruns change nothing,
and the skew fallbacks agree with the plain paths."""

from pyspark.sql import functions as F

from cardsentry.operators.asof import snapshot_alerts
from cardsentry.operators.enrich import enrich
from cardsentry.operators.joins import join_one_per_key
from cardsentry.operators.profiles import latest_profiles
from cardsentry.operators.rules import detect
from cardsentry.plans.detection import backfill
from cardsentry.plans.ingest import run_ingest
from cardsentry.schemas import TRANSACTION, TRANSACTION_COLUMNS
from cardsentry.session import new_run_dir
from cardsentry.sources.alerts import read_alert_store
from cardsentry.sources.profiles import read_profile_records
from cardsentry.sources.transactions import load_valid_transactions, read_transactions


def test_ingest_partitions_distinct_rows(spark, odd):
    landed = read_transactions(spark, f"{odd}/card_txns.parquet")
    out = run_ingest(spark, f"{odd}/card_txns.parquet", new_run_dir(spark, "test-ingest"))
    valid = spark.read.schema(TRANSACTION).parquet(out.valid)
    bad = spark.read.parquet(out.quarantine)
    assert bad.where(F.col("failing_field").isNull()).count() == 0
    both = valid.unionByName(bad.select(*TRANSACTION_COLUMNS))
    distinct = landed.distinct()
    assert both.count() == distinct.count()
    assert both.exceptAll(distinct).count() == 0 and distinct.exceptAll(both).count() == 0
    assert valid.groupBy("seq").count().where("count > 1").count() == 0


def test_backfill_twice_equals_once(spark, sf0001):
    alerts = detect(enrich(load_valid_transactions(spark, f"{sf0001}/card_txns.parquet")))
    store = read_alert_store(spark, f"{sf0001}/alert_store.parquet")
    once = backfill(store, alerts)
    twice = backfill(once, alerts)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    ids = store.select("alert_id").union(alerts.select("alert_id")).distinct().count()
    assert once.count() == ids


def test_salted_join_equals_broadcast_join(spark, sf001):
    valid = load_valid_transactions(spark, f"{sf001}/card_txns.parquet")
    snap = latest_profiles(read_profile_records(spark, sf001))
    plain = snapshot_alerts(valid, snap)
    assert "SinglePartition" not in plain._jdf.queryExecution().toString()
    expected = plain.collect()
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert expected and sorted(expected) == sorted(snapshot_alerts(valid, snap).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_left_join_keeps_unmatched_rows(spark):
    big = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "k string, seq long")
    small = spark.createDataFrame([("a", 10)], "k string, v int")
    out = join_one_per_key(big, small, "k", "left")
    assert sorted((r.seq, r.v) for r in out.collect()) == [(1, 10), (2, 10), (3, None)]
