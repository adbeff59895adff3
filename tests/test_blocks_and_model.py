"""Hot keys cut by row count, and model features that do not depend on the cut."""

import itertools

import pytest
from pyspark.sql import functions as F

from cardsentry.operators.blocks import assign_blocks, plan_blocks
from cardsentry.operators.enrich import enrich
from cardsentry.operators.model import features
from cardsentry.plans.partitioning import read_buckets, write_buckets
from cardsentry.sources.jsonio import import_alerts
from cardsentry.sources.transactions import load_valid_transactions


@pytest.mark.parametrize("orders", [
    [*range(1_000), 10**15],  # one far value
    [*range(100), *(10**6 + i for i in range(900)), 10**9],  # a burst
])
def test_blocks_hold_about_the_wanted_rows(spark, orders):
    rows = [("hot", o) for o in orders] + [("hot", None)] * 3 + [("cold", 5)] + [("nulls", None)] * 300
    df = spark.createDataFrame(rows, "k string, o long")
    plan = plan_blocks(df, "k", F.col("o"), 100)
    cut = assign_blocks(df, plan, F.col("o"))
    sizes = [r["count"] for r in cut.where("k = 'hot' and o is not null").groupBy("block").count().collect()]
    assert sum(sizes) == len(orders) and max(sizes) <= 200
    assert {r.block for r in cut.where("k <> 'hot'").collect()} == {0}
    ordered = [r.block for r in cut.where("k = 'hot' and o is not null").orderBy("o").collect()]
    assert ordered == sorted(ordered)


def test_many_hot_keys_are_each_cut_at_their_own_bounds(spark):
    df = spark.range(60_000).select((F.col("id") % 1500).cast("string").alias("k"), (F.col("id") * F.col("id") % 10_007).alias("o"))
    df = df.distinct().withColumn("o", F.col("o") + F.when(F.col("k") == "7", 10**12).otherwise(0))
    sizes = assign_blocks(df, plan_blocks(df, "k", F.col("o"), 10), F.col("o")).groupBy("k", "block").count()
    assert sizes.agg(F.max("count"), F.sum("count")).first()[:] == (10, df.count())


def test_model_features_do_not_depend_on_blocks(spark, sf0001):
    valid = load_valid_transactions(spark, f"{sf0001}/card_txns.parquet")
    rounded = lambda df: {r.seq: [round(float(x), 6) for x in r[3:]] for r in df.collect()}
    whole = rounded(features(enrich(valid)))
    assert any(row[5] for row in whole.values())
    assert rounded(features(enrich(valid, max_group_rows=20))) == whole
    assert rounded(features(enrich(valid, max_group_rows=7))) == whole


def test_bad_payloads_are_rejected_and_the_rest_imported(spark, tmp_path):
    good = '{"alertId":"a","transactionId":"t","accountId":"c","reason":"VELOCITY","riskScore":1.0,"detectedAt":"2026-03-01T00:00:00.000Z"}'
    # Made-up broken payloads: malformed time, wrong type, cut off, not an object.
    bad = [good.replace("2026-03-01T", "yesterday "), good.replace("1.0", '"high"'), good[:40], "7"]
    payloads = spark.createDataFrame([(p,) for p in [good, good.replace('"2026-03-01T00:00:00.000Z"', "null"), *bad]], "payload string")
    got = import_alerts(payloads, str(tmp_path / "rejects")).collect()
    assert [r.alert_id for r in got] == ["a", "a"] and sum(r.detected_at is None for r in got) == 1
    assert sorted(r.payload for r in spark.read.parquet(str(tmp_path / "rejects")).collect()) == sorted(bad)


def test_buckets_hold_whole_accounts_in_arrival_order(spark, sf0001, tmp_path):
    valid = load_valid_transactions(spark, f"{sf0001}/card_txns.parquet")
    write_buckets(valid, str(tmp_path / "buckets"), buckets=5)
    back = read_buckets(spark, str(tmp_path / "buckets"))
    assert back.groupBy("account_id").agg(F.count_distinct("bucket").alias("n")).where("n > 1").count() == 0
    assert back.count() == valid.count() and 1 < back.select("bucket").distinct().count() <= 5
    rows = back.select("account_id", "seq", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"))
    rows = sorted(rows.collect(), key=lambda r: (r.file, r.at))
    for a, b in itertools.pairwise(rows):
        assert a.file != b.file or (a.account_id, a.seq) < (b.account_id, b.seq)


def test_model_features_enrich_once(spark, sf0001):
    valid = load_valid_transactions(spark, f"{sf0001}/card_txns.parquet")
    assert "Window" not in features(enrich(valid, max_group_rows=20))._jdf.queryExecution().executedPlan().toString()
