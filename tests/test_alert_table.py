"""The continuous store's table gives the same rows however often updates are folded into it."""

import pytest
from pyspark.sql import functions as F

from cardsentry.operators.alert_queries import reason_counts
from cardsentry.schemas import ALERT_MESSAGE
from cardsentry.session import new_run_dir
from cardsentry.streaming import store
from cardsentry.streaming.alert_table import fold_updates, read_alert_table
from cardsentry.streaming.sinks import folders
from tests.helpers import alerts, at

REASONS = ["VELOCITY", "AMOUNT_ANOMALY", "IMPOSSIBLE_GEO"]


def rows_of(df):
    return sorted(tuple(row) for row in df.collect())


def message(i, seq, reason="VELOCITY"):
    return (f"a{i}", f"t{i}", "acc", reason, 0.5, at(seq), seq)


@pytest.fixture
def begun(spark):
    """A store of 20 alerts, and a function that lands messages and runs the stream over them."""
    run = new_run_dir(spark, "test-alert-table")
    start = f"{run}/start.parquet"
    alerts(spark, [(f"a{i}", f"t{i}", "acc", REASONS[i % 3], 0.1, at(i)) for i in range(20)]).write.parquet(start)

    def go(messages, group="g", fold_every=2):
        if messages:
            spark.createDataFrame(messages, ALERT_MESSAGE).coalesce(1).write.mode("append").parquet(f"{run}/landing")
        query = store.start_store(spark, start, f"{run}/landing", run, group, 1, with_counts=True, fold_every=fold_every)
        query.awaitTermination()

    return run, start, go


def expected(messages):
    table = {f"a{i}": (REASONS[i % 3], None) for i in range(20)}
    for m in sorted(messages, key=lambda m: m[6]):
        table[m[0]] = (m[3], m[6])
    return sorted((k, *v) for k, v in table.items())


def held(spark, start, run):
    return sorted(tuple(r) for r in read_alert_table(spark, start, f"{run}/store").select("alert_id", "reason", "seq").collect())


@pytest.mark.parametrize("fold_every", [1, 2, 100])
def test_folding_changes_no_row_and_no_count(spark, begun, fold_every):
    run, start, go = begun
    batches = [[message((7 * b + j) % 25, 10 * b + j, REASONS[(b + j) % 3]) for j in range(6)] for b in range(5)]
    for batch in batches:
        go(batch, fold_every=fold_every)
    assert held(spark, start, run) == expected(sum(batches, []))
    assert len(folders(spark, f"{run}/store/base/version=*")) == 5 // fold_every
    assert rows_of(store.latest_counts(spark, start, run)) == rows_of(reason_counts(store.store_view(spark, start, f"{run}/store")))


def test_a_new_group_replays_old_messages_without_effect(spark, begun):
    run, start, go = begun
    messages = [message(1, 1, "AMOUNT_ANOMALY"), message(30, 2)], [message(1, 3, "IMPOSSIBLE_GEO")]
    for batch in messages:
        go(batch)
    before = held(spark, start, run)
    go([], group="late comer", fold_every=1)
    assert held(spark, start, run) == before == expected(sum(messages, []))
    assert rows_of(store.latest_counts(spark, start, run)) == rows_of(reason_counts(store.store_view(spark, start, f"{run}/store")))


def test_stop_while_folding(spark, begun, monkeypatch):
    run, start, go = begun
    from cardsentry.streaming import alert_table

    def stop(*_):
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(alert_table, "move_into_place", stop)
    with pytest.raises(Exception, match="stopped for the test"):
        go([message(1, 1)], fold_every=1)
    monkeypatch.undo()
    assert held(spark, start, run) == expected([message(1, 1)])
    go([message(2, 2)], fold_every=1)
    assert held(spark, start, run) == expected([message(1, 1), message(2, 2)])


def test_lookups_read_only_their_buckets_and_waiting_batches(spark, begun):
    run, start, go = begun
    go([message(1, 1)], fold_every=1)
    go([message(2, 2)], fold_every=100)
    ids = spark.createDataFrame([("a2",)], "alert_id string")
    found = read_alert_table(spark, start, f"{run}/store", ids)
    assert [(r.alert_id, r.seq) for r in found.collect()] == [("a2", 2)]
    files = [f for f in found.inputFiles() if "/base/" in f]
    assert all("/rows/bucket=" in f for f in files)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan
    assert not any("batch=0" in f for f in found.inputFiles())


def test_nothing_to_fold(spark, begun):
    run, start, _ = begun
    assert not fold_updates(spark, start, f"{run}/store")
    assert read_alert_table(spark, start, f"{run}/store").where(F.col("seq").isNotNull()).count() == 0
