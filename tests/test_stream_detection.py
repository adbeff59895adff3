"""Detection over micro-batches equals detection over the whole history, however it is split and stopped."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardsentry.config import DetectionConfig
from cardsentry.operators.enrich import ENRICHED_COLUMNS, enrich, state_after
from cardsentry.operators.rules import velocity_alerts
from cardsentry.session import materialize, new_run_dir
from cardsentry.sources.transactions import read_landed
from cardsentry.streaming import detect
from tests.helpers import txns

CONFIG = DetectionConfig(velocity_threshold=3, window_minutes=1)
SPEC = [(100, 0, "NYC", "US"), (200, 1), (400, 2, "Paris", "FR"), (100, 65), (100, 66),
        (5, 30), (100, 67), (100, 68), (3000, 200, "Tokyo", "JP"), (7, 1), (8, 2), (100, 201), (100, 202), (90, 203)]


def values(df):
    def plain(v):
        return round(v, 6) if isinstance(v, float) else v.timestamp() if isinstance(v, dt.datetime) else v

    wanted = [c for c in ENRICHED_COLUMNS if c != "block"]
    return {r.seq: [plain(r[c]) for c in wanted] for r in df.collect()}


@pytest.mark.parametrize("splits, rows", [([1], 1000), ([3, 4, 11], 1000), ([5, 10], 2)])
def test_enrichment_goes_on_from_a_state(spark, splits, rows):
    history = txns(spark, SPEC)
    whole, got, state, start = values(enrich(history, CONFIG)), {}, None, 0
    for stop in [*splits, len(SPEC)]:
        part = enrich(history.where((F.col("seq") > start) & (F.col("seq") <= stop)), CONFIG, max_group_rows=rows, state=state)
        part = materialize(part, "test")
        got |= values(part)
        state, start = materialize(state_after(part, state), "test"), stop
    assert got == whole


def land(rows, run, low, high):
    rows.where((F.col("seq") > low) & (F.col("seq") <= high)).coalesce(1).write.mode("append").parquet(f"{run}/landing")


def test_stop_in_a_micro_batch_repeats_and_loses_nothing(spark, monkeypatch):
    run, history = new_run_dir(spark, "test-detection"), txns(spark, SPEC)
    outputs = ("alerts", "velocity_alerts", "merged_velocity_alerts", "late", "velocity")
    start = lambda: detect.start_detection(
        spark, f"{run}/landing", f"{run}/out", f"{run}/checkpoint", CONFIG, outputs=outputs, commit_interval=4, max_group_rows=3
    )
    land(history, run, 0, 6)
    start().awaitTermination()

    def stop(*_):
        raise RuntimeError("stopped for the test")

    land(history, run, 3, 10)  # three rows land a second time
    monkeypatch.setattr(detect, "write_state", stop)
    with pytest.raises(Exception, match="stopped for the test"):
        start().awaitTermination()
    monkeypatch.undo()
    land(history, run, 10, 20)
    start().awaitTermination()

    enriched = enrich(history, CONFIG)
    seqs = lambda df: sorted(r.seq for r in df.select("seq").collect())
    everything = velocity_alerts(enriched, CONFIG)
    assert seqs(detect.read_velocity_alerts(spark, f"{run}/out")) == seqs(everything)
    assert seqs(detect.read_late(spark, f"{run}/out")) == seqs(enriched.where("late"))
    assert seqs(detect.read_alerts(spark, f"{run}/out")) == seqs(detect.detect(enriched, CONFIG))
    counted = enriched.where("not late").groupBy("window_start", F.floor(F.col("seq") / 4)).agg(F.max("seq").alias("seq"))
    assert seqs(detect.read_merged_velocity_alerts(spark, f"{run}/out", CONFIG)) == seqs(everything.join(counted, "seq", "left_semi"))


def test_state_is_written_whole_now_and_then(spark, monkeypatch):
    from cardsentry.streaming import account_state

    run, history = new_run_dir(spark, "test-state"), txns(spark, SPEC)
    monkeypatch.setattr(account_state, "FULL_EVERY", 2)
    for low in range(0, 14, 2):
        land(history, run, low, low + 2)
    query = detect.start_detection(spark, f"{run}/landing", f"{run}/out", f"{run}/checkpoint", CONFIG, max_files_per_trigger=1, outputs=("profiles",))
    query.awaitTermination()
    got = {r.seq: round(r.stddev, 6) for r in detect.read_profiles(spark, f"{run}/out").collect()}
    assert got == {r.seq: round(r.stddev, 6) for r in enrich(history, CONFIG).collect()}


def test_store_holds_the_alerts_that_were_published(spark):
    """Alerts that carry the time of detection are worked out once, so the store has the time that was published."""
    run, config = new_run_dir(spark, "test-store"), DetectionConfig(velocity_threshold=3, window_minutes=1, velocity_detected_at="wall_clock")
    land(txns(spark, SPEC), run, 0, 20)
    query = detect.start_detection(spark, f"{run}/landing", f"{run}/out", f"{run}/checkpoint", config, store_dir=f"{run}/store", outputs=("alerts",))
    query.awaitTermination()
    published = {r.alert_id: r.detected_at for r in detect.read_alerts(spark, f"{run}/out").collect()}
    assert published and {r.alert_id: r.detected_at for r in detect.read_store_updates(spark, f"{run}/store").collect()} == published


def test_profile_updates_of_one_query_are_read_without_a_shuffle(spark):
    run, history = new_run_dir(spark, "test-updates"), txns(spark, SPEC)
    land(history, run, 0, 20)
    start = lambda name: detect.start_detection(spark, f"{run}/landing", f"{run}/out", f"{run}/{name}", CONFIG, outputs=("profiles",))
    start("first").awaitTermination()
    updates = detect.read_profiles(spark, f"{run}/out")
    assert "Exchange" not in updates._jdf.queryExecution().executedPlan().toString()
    assert updates.count() == len(SPEC)
    start("second").awaitTermination()  # publishes the same updates again
    assert detect.read_profiles(spark, f"{run}/out").count() == len(SPEC)


def test_micro_batches_are_read_where_they_landed(spark, tmp_path, monkeypatch):
    """Whatever the files are named, and also if they hold no rows."""
    history, landing = txns(spark, SPEC), tmp_path / "landing"
    read = []
    monkeypatch.setattr(detect, "read_landed", lambda *a: read.append(a[2]) or read_landed(*a))
    start = lambda: detect.start_detection(spark, str(landing), str(tmp_path / "out"), str(tmp_path / "checkpoint"), CONFIG, outputs=("profiles",))
    for name, rows in (("day 1 [50%25].parquet", history), ("none.parquet", history.limit(0))):
        rows.coalesce(1).write.parquet(str(tmp_path / f"{name}-written"))
        landing.mkdir(exist_ok=True)
        next((tmp_path / f"{name}-written").glob("part-*")).rename(landing / name)
        start().awaitTermination()
    assert [len(files) for files in read] == [1, 0]
    assert detect.read_profiles(spark, str(tmp_path / "out")).count() == len(SPEC)
