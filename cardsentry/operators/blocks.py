"""Cutting hot keys into ordered blocks so no key's rows sit in one task.

Per-key ordered computations (running profiles, previous arrival, stream
time) are naturally a window partitioned by the key.  A single account can
hold a large share of all rows, and a window puts every row of a key into one
task.  Instead, rows are keyed by ``(key, block)`` where ``block`` cuts a hot
key's rows into consecutive ranges of the order column, each holding about
``max_group_rows`` rows.  Callers compute per-block results with windows and
carry state across blocks with small per-block summary tables.

The bounds are quantiles of a sample of about a hundred rows per block, so a
burst or a single far value does not leave most rows in one block.  They stay
a table: with a bound per ``max_group_rows`` rows it is that much smaller than
the data, and Spark broadcasts it or not by its size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.operators.ordering import with_global_position
from cardsentry.session import materialize

DEFAULT_MAX_GROUP_ROWS = 1_000_000
SAMPLED_PER_BLOCK = 100


@dataclass(frozen=True)
class BlockPlan:
    """Which keys are cut, and where.

    ``hot`` holds the key and ``_blk_bounds``, the last order value of every
    block but the last; it is None if no key is cut.  ``most`` is the largest
    number of bounds of a key.
    """

    key: str
    hot: DataFrame | None = None
    most: int = 0

    @property
    def splits(self) -> bool:
        return self.hot is not None


def plan_blocks(
    df: DataFrame, key: str, order: Column, max_group_rows: int = DEFAULT_MAX_GROUP_ROWS
) -> BlockPlan:
    """Find keys with more than ``max_group_rows`` rows and where to cut them."""
    rows = df.select(F.col(key), order.alias("_o"))
    if rows.count() <= max_group_rows:  # no shuffle, and for a stored table no more than reading its footers
        return BlockPlan(key)
    crowded = rows.groupBy(key).agg(F.count("_o").alias("_n")).where(F.col("_n") > max_group_rows).select(key)
    if not crowded.limit(1).collect():
        return BlockPlan(key)
    one_in = max(1, max_group_rows // SAMPLED_PER_BLOCK)
    every = max_group_rows // one_in
    sampled = rows.where(F.col("_o").isNotNull() & (F.pmod(F.xxhash64(key, "_o"), F.lit(one_in)) == 0))
    placed = with_global_position(sampled.join(materialize(crowded, "hot-keys"), key, "left_semi"), [F.col(key), F.col("_o")], "_at")
    first = placed.groupBy(key).agg(F.min("_at").alias("_first"))
    ends = placed.join(first, key).where((F.col("_at") - F.col("_first")) % every == every - 1)
    hot = materialize(ends.groupBy(key).agg(F.array_sort(F.collect_set("_o")).alias("_blk_bounds")), "blocks")
    return BlockPlan(key, hot, hot.agg(F.max(F.size("_blk_bounds"))).first()[0] or 0)


def rows_of_cut_keys(df: DataFrame, plan: BlockPlan) -> DataFrame:
    """Only the rows whose key is cut into blocks; Catalyst moves the filter below de-duplication."""
    return df.join(plan.hot.select(plan.key), plan.key, "left_semi")


def assign_blocks(df: DataFrame, plan: BlockPlan, order: Column) -> DataFrame:
    """Add ``block`` (int) and ``split`` (bool: the key is cut) columns."""
    if not plan.splits:
        return df.select("*", F.lit(0).alias("block"), F.lit(False).alias("split"))
    joined = df.join(plan.hot, plan.key, "left")
    # Binary search for the number of bounds below the row: a power of two at a time.
    steps = F.array(*[F.lit(1 << k) for k in range(plan.most.bit_length(), -1, -1)])
    passed = F.aggregate(
        steps, F.lit(0),
        lambda at, step: F.when(F.get("_blk_bounds", at + step - 1) < order, at + step).otherwise(at),
    )
    return joined.select(
        *df.columns,
        F.when(F.col("_blk_bounds").isNull(), F.lit(0)).otherwise(passed).alias("block"),
        F.col("_blk_bounds").isNotNull().alias("split"),
    )
