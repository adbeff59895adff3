"""Velocity under account and partition clocks equals a sequential model, whole and cut into ranges."""

import random

import pytest

from cardsentry.config import DetectionConfig
from cardsentry.operators.clocks import CLOCKS, compare_clocks, mark_late, velocity_alerts_by_clock
from tests.helpers import at

CONFIG = DetectionConfig(velocity_threshold=3, window_minutes=1)
COLUMNS = "transaction_id string, account_id string, seq long, ts timestamp, partition_id long, record_ts timestamp"


def history(seed, n=150):
    """Made-up arrivals of a few accounts in two partitions; times run back now and then."""
    rng, clock, rows = random.Random(seed), 0, []
    for seq in range(n):
        clock += rng.choice([0, 1, 5, 20])
        account = rng.choice("aaaabc")
        partition = 0 if account == "a" else rng.choice([0, 1])
        rows.append((f"t{seq}", account, 10 * seq, clock - rng.choice([0, 0, 0, 70, 300]), partition, clock))
    return rows


def fires(rows, key, time, width=60, least=3):
    """Per firing ``seq`` the stream time before it; and the late ones and windows that reach the threshold."""
    now, counts, alerts, late = {}, {}, {}, set()
    for row in sorted(rows, key=lambda r: r[2]):
        clock, t = row[key], row[time]
        if clock in now and now[clock] >= t - t % width + width:
            late.add(row[2])
        else:
            place = counts[row[1], t // width] = counts.get((row[1], t // width), 0) + 1
            if place >= least:
                alerts[row[2]] = (place, now.get(clock))
        now[clock] = max(now.get(clock, t), t)
    return alerts, late, sum(c >= least for c in counts.values())


@pytest.mark.parametrize("max_group_rows", [1_000_000, 7])
def test_clocks_equal_a_sequential_model(spark, max_group_rows):
    for seed in range(2):
        rows = history(seed)
        df = spark.createDataFrame([(*r[:3], at(r[3]), r[4], at(r[5])) for r in rows], COLUMNS)
        for by, key in (("partition_id", 4), ("account_id", 1)):
            alerts, late, _ = fires(rows, key, 3)
            got = velocity_alerts_by_clock(df, by, CONFIG, max_group_rows).collect() if by == "partition_id" else None
            if got is not None:
                assert {r.seq: (r.position, r.stream_time and r.stream_time.timestamp()) for r in got} == {
                    seq: (place, None if now is None else at(now).timestamp()) for seq, (place, now) in alerts.items()
                }
            assert {r.seq for r in mark_late(df, CONFIG, by, max_group_rows=max_group_rows).where("late").collect()} == late
        account = set(fires(rows, 1, 3)[0])
        want = {}
        for name, (by, time) in CLOCKS.items():
            alerts, late, windows = fires(rows, {"account_id": 1, "partition_id": 4}[by], {"ts": 3, "record_ts": 5}[time])
            want[name] = (len(late), windows, len(alerts), len(account & set(alerts)))
        assert {r.clock: tuple(r)[1:] for r in compare_clocks(df, CONFIG, max_group_rows).collect()} == want
