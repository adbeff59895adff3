"""The velocity rule under other clocks.

Whether a transaction is late depends on stream time: the largest time seen
before it.  By default every account has its own.  A job that reads landing
partitions keeps one per partition instead, so that one account can make
another's transactions late.  Counting stays per account either way.

There are few partitions and each holds a large share of all rows, so a
partition is cut into ranges of ``seq``; its maximum is taken within each and
carried over to the next ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.config import DetectionConfig
from cardsentry.functions import window_start as window_start_of
from cardsentry.operators.blocks import DEFAULT_MAX_GROUP_ROWS, assign_blocks, plan_blocks
from cardsentry.operators.rules import velocity_alerts
from cardsentry.session import materialize

_BEFORE = (Window.unboundedPreceding, -1)


def with_partitions(txns: DataFrame, records: DataFrame) -> DataFrame:
    """Transactions with the ``partition_id`` and ``record_ts`` of their stream record; those without one are left out."""
    return txns.join(records.select("seq", "partition_id", "record_ts"), "seq")


def _cut(rows: DataFrame, key: str, max_group_rows: int) -> DataFrame:
    return assign_blocks(rows, plan_blocks(rows, key, F.col("seq"), max_group_rows), F.col("seq"))


def with_stream_time(cut: DataFrame, by: str, clocks: dict[str, str]) -> DataFrame:
    """Add the largest time among earlier rows of the same ``by``; ``clocks`` names a new column for each time column."""
    within = Window.partitionBy(by, "block").orderBy("seq").rowsBetween(*_BEFORE)
    local = cut.select("*", *[F.max(time).over(within).alias(f"_{new}") for new, time in clocks.items()])
    tops = cut.where("split").groupBy(by, "block").agg(*[F.max(time).alias(new) for new, time in clocks.items()])
    earlier = Window.partitionBy(by).orderBy("block").rowsBetween(*_BEFORE)
    carried = tops.select(by, "block", *[F.max(new).over(earlier).alias(new) for new in clocks])
    joined = local.join(carried, [by, "block"], "left")
    return joined.select(*cut.columns, *[F.greatest(f"_{new}", new).alias(new) for new in clocks])


def with_position(cut: DataFrame, window_start: str, late: str, name: str) -> DataFrame:
    """Add each counted row's place among its account's in the window; null for late rows."""
    counted = F.when(~F.col(late), 1)
    within = Window.partitionBy("account_id", "block", window_start).orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    local = cut.select("*", F.sum(counted).over(within).alias("_local"))
    blocks = cut.where(F.col("split") & ~F.col(late)).groupBy("account_id", window_start, "block").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy("account_id", window_start).orderBy("block").rowsBetween(*_BEFORE)
    # Only windows that go on from an earlier block have something to add.
    carried = blocks.withColumn("_n", F.sum("_n").over(earlier)).where("_n > 0")
    joined = local.join(carried, ["account_id", "block", window_start], "left")
    position = F.when(~F.col(late), F.col("_local") + F.coalesce("_n", F.lit(0))).cast("long")
    return joined.select(*cut.columns, position.alias(name))


def mark_late(
    txns: DataFrame, config: DetectionConfig = DetectionConfig(), clock_by: str = "account_id",
    time: str = "ts", max_group_rows: int = DEFAULT_MAX_GROUP_ROWS,
) -> DataFrame:
    """Add ``stream_time``, ``window_start`` and ``late``, with one clock per value of ``clock_by``.

    The first row of a clock is never late.
    """
    timed = with_stream_time(_cut(txns, clock_by, max_group_rows), clock_by, {"stream_time": time})
    return _with_lateness(timed.drop("block", "split"), config, time, "stream_time", "window_start", "late")


def _with_lateness(rows, config, time, stream_time, window_start, late):
    start = window_start_of(time, config.window_micros)
    over = F.unix_micros(stream_time) >= F.unix_micros(start) + config.window_micros
    return rows.select("*", start.alias(window_start), F.coalesce(over, F.lit(False)).alias(late))


def velocity_alerts_by_clock(
    txns: DataFrame, clock_by: str, config: DetectionConfig = DetectionConfig(), max_group_rows: int = DEFAULT_MAX_GROUP_ROWS
) -> DataFrame:
    """Velocity alerts with lateness judged per value of ``clock_by``, which they carry along with ``stream_time``."""
    wanted = ["transaction_id", "account_id", "seq", "ts", clock_by]
    marked = materialize(mark_late(materialize(txns.select(*wanted), "clock"), config, clock_by, max_group_rows=max_group_rows), "marked")
    placed = with_position(_cut(marked, "account_id", max_group_rows), "window_start", "late", "position")
    return velocity_alerts(placed, config, keep=(clock_by, "stream_time"))


# Clock: what has a clock of its own, and the time it shows.
CLOCKS = {"account": ("account_id", "ts"), "partition": ("partition_id", "ts"), "record": ("partition_id", "record_ts")}


def compare_clocks(txns: DataFrame, config: DetectionConfig = DetectionConfig(), max_group_rows: int = DEFAULT_MAX_GROUP_ROWS) -> DataFrame:
    """Late rows, busy windows and alerts under each of the three clocks, and the alerts it shares with the account clock."""
    rows = materialize(txns.select("account_id", "seq", "ts", "partition_id", "record_ts"), "clocks")
    for by in ("partition_id", "account_id"):
        clocks = {f"{name}_now": time for name, (key, time) in CLOCKS.items() if key == by}
        rows = with_stream_time(_cut(rows, by, max_group_rows).select("*"), by, clocks)
        rows = rows if by == "account_id" else materialize(rows.drop("block", "split"), "clocks")
    for name, (_, time) in CLOCKS.items():
        rows = _with_lateness(rows, config, time, f"{name}_now", f"{name}_start", f"{name}_late")
    rows = materialize(rows, "clocks")
    for name in CLOCKS:
        rows = with_position(rows, f"{name}_start", f"{name}_late", f"{name}_position")

    def count(condition):
        return F.count(F.when(condition, 1))

    least = config.velocity_threshold
    fires = {name: F.col(f"{name}_position") >= least for name in CLOCKS}
    totals = rows.agg(*[
        F.struct(
            F.lit(name).alias("clock"),
            count(F.col(f"{name}_late")).alias("late"),
            count(F.col(f"{name}_position") == least).alias("windows"),  # one row of every busy window is the fifth
            count(fires[name]).alias("alerts"),
            count(fires[name] & fires["account"]).alias("shared"),
        ).alias(name)
        for name in CLOCKS
    ])
    return totals.select(F.inline(F.array(*CLOCKS)))
