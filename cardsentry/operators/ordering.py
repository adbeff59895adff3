"""Numbering rows of a globally sorted table without a single-task window.

``row_number()`` over an un-partitioned window moves every row into one task.
Instead the table is range-partitioned and sorted by Spark, each row gets its
partition id and index (``monotonically_increasing_id``), and the table is
written once to the shared folder so those ids are fixed.  A row's position
is its partition's offset plus its index inside the partition.  The offsets
table has one row per partition, so broadcasting it has a proven small size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.session import materialize

_INDEX_BITS = 33  # monotonically_increasing_id: partition id above bit 33


def with_global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` sorted by ``order`` (a total order) with a 1-based position column."""
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    ordered = materialize(ordered, "ordered")
    part = F.shiftright(F.col("_mid"), _INDEX_BITS)
    index = F.col("_mid").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    out = ordered.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return out.withColumn(name, (F.col("_off") + index + F.lit(1)).cast("long")).drop(
        "_part", "_off", "_mid"
    )


def with_running_sums(df: DataFrame, order: list[Column], sums: dict[str, str]) -> DataFrame:
    """``df`` with running totals in a total order: ``sums`` names a new column for each summed one.

    A total covers the row and all before it.  Like positions, totals are
    taken within range partitions, to which the sums of those before are added.
    """
    ordered = materialize(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()), "ordered")
    ordered = ordered.withColumn("_part", F.shiftright("_mid", _INDEX_BITS))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy("_part").agg(*[F.sum(c).alias(f"_{new}") for new, c in sums.items()])
    offsets = parts.select("_part", *[F.coalesce(F.sum(f"_{new}").over(before), F.lit(0)).alias(f"_{new}") for new in sums])
    upto = Window.partitionBy("_part").orderBy("_mid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = ordered.join(F.broadcast(offsets), "_part")
    totals = [(F.sum(c).over(upto) + F.col(f"_{new}")).alias(new) for new, c in sums.items()]
    return out.select(*df.columns, *totals)


def number_small(df: DataFrame, order: list[Column], name: str = "position", typ: str = "long") -> DataFrame:
    """Number a result already bounded to a few rows (a page, a top-k)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast(typ))
