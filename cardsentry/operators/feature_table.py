"""The table that fraud models are trained on: a transaction, its account's history and its labels.

No feature looks ahead: all come from rows that arrived before.  Accounts are
worked on in the blocks they were enriched in, which need not be dealt out
again, cut further after every ``max_group_rows`` arrivals.  What a block needs
of earlier ones, counts and the last few amounts, is a small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.operators.blocks import DEFAULT_MAX_GROUP_ROWS
from cardsentry.session import materialize

RECENT = 10
_FROM_ENRICHED = [
    "seq", "transaction_id", "account_id", "ts", "amount", "merchant", "country",
    "prior_count", "prior_mean", "prior_stddev", "prev_ts", "position",
]
_PLACE = ["account_id", "block", "part"]
_BEFORE = (Window.unboundedPreceding, -1)


def _within_blocks(enriched: DataFrame, max_group_rows: int) -> DataFrame:
    """Rows with what their own block tells of the history."""
    rows = enriched.select(*_FROM_ENRICHED, "block", F.expr(f"prior_count div {max_group_rows}").alias("part"))
    recent = Window.partitionBy(*_PLACE).orderBy("seq").rowsBetween(-RECENT, -1)
    counts = [F.count("*").over(Window.partitionBy(*_PLACE, c).orderBy("seq").rowsBetween(*_BEFORE)).alias(f"{c}_count") for c in ("merchant", "country")]
    return rows.select("*", F.count("*").over(recent).alias("recent_count"), F.sum("amount").over(recent).alias("recent_sum"), *counts)


def _earlier_counts(cut: DataFrame, column: str) -> DataFrame:
    """Rows of each value of ``column`` in the blocks before each one."""
    counts = cut.groupBy(*_PLACE, column).agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy("account_id", column).orderBy("block", "part").rowsBetween(*_BEFORE)
    return counts.select(*_PLACE, column, F.sum("_n").over(earlier).alias(f"_{column}")).where(F.col(f"_{column}").isNotNull())


def _earlier_amounts(cut: DataFrame) -> DataFrame:
    """The last amounts before each block, latest first."""
    place = F.row_number().over(Window.partitionBy(*_PLACE).orderBy(F.desc("seq")))
    last = cut.select(*_PLACE, "seq", "amount").withColumn("_place", place).where(F.col("_place") <= RECENT)
    ends = last.groupBy(*_PLACE).agg(F.sort_array(F.collect_list(F.struct("seq", "amount"))).alias("_end"))
    earlier = Window.partitionBy("account_id").orderBy("block", "part").rowsBetween(-RECENT, -1)
    return ends.select(*_PLACE, F.reverse(F.flatten(F.collect_list("_end.amount").over(earlier))).alias("_amounts"))


def fraud_features(enriched: DataFrame, labels: DataFrame, max_group_rows: int = DEFAULT_MAX_GROUP_ROWS) -> DataFrame:
    """One row per transaction.

    Without history, counts are 0 and means, deviation and gap are null;
    ``gap_ms`` is negative where time ran back, and ``position`` is null for
    late rows.
    """
    rows = materialize(_within_blocks(enriched, max_group_rows), "history")
    cut = rows.join(materialize(rows.where("block > 0 or part > 0").select("account_id").distinct(), "cut"), "account_id", "left_semi")
    for column in ("merchant", "country"):
        rows = rows.join(materialize(_earlier_counts(cut, column), "earlier"), [*_PLACE, column], "left")
    rows = rows.join(materialize(_earlier_amounts(cut), "earlier"), _PLACE, "left")
    rows = rows.withColumn("_amounts", F.expr(f"coalesce(slice(_amounts, 1, cast({RECENT} - recent_count as int)), cast(array() as array<double>))"))
    recent_count = F.col("recent_count") + F.size("_amounts")
    recent_sum = F.coalesce("recent_sum", F.lit(0.0)) + F.aggregate("_amounts", F.lit(0.0), lambda x, y: x + y)
    kinds = labels.groupBy("transaction_id").agg(*[F.bool_or(F.col("kind") == k).alias(f"label_{k.lower()}") for k in ("AMOUNT", "GEO")])
    known = F.col("prior_count") > 0
    gap = F.floor((F.unix_micros("ts") - F.unix_micros("prev_ts")) / 1000).cast("long")
    return rows.join(kinds, "transaction_id", "left").select(
        "seq", "transaction_id", "account_id", "ts", "amount", "prior_count",
        F.when(known, F.col("prior_mean")).alias("prior_mean"), F.when(known, F.col("prior_stddev")).alias("prior_stddev"),
        F.when(recent_count > 0, recent_sum / recent_count).alias("recent_mean"),
        *[(F.col(f"{c}_count") + F.coalesce(f"_{c}", F.lit(0))).alias(f"{c}_count") for c in ("merchant", "country")],
        gap.alias("gap_ms"), "position",
        *[F.coalesce(c, F.lit(False)).alias(c) for c in ("label_amount", "label_geo")],
    )
