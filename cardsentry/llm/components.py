"""Connected components of a link table, as a distributed union-find."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cardsentry.session import materialize


def _to_minimum(links: DataFrame) -> DataFrame:
    """Link every neighbour of a node, and the node, to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    joined = links.join(least, "a").select("a", "b", F.least("a", "m").alias("m"))
    return joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b")).filter("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``(a, b)``.

    The component is its smallest node.  Each step alternates between linking
    larger neighbours and linking all smaller neighbours to a node's minimum,
    which ends when every node points at its component's minimum.  All steps
    are joins and combined aggregates, so a node with very many links is
    spread over tasks; written tables cut the lineage between steps.
    """
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = materialize(links, "links")
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = materialize(_to_minimum(larger.distinct()), "links")
        unsettled = links.join(links.select(F.col("a").alias("b")), "b", "left_semi").limit(1).count()
        branching = links.groupBy("a").agg(F.count("*").alias("n")).filter("n > 1").limit(1).count()
        if not unsettled and not branching:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
