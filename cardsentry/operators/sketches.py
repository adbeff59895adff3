"""Approximate per-account statistics from mergeable sketches.

``percentile_approx`` keeps a Greenwald-Khanna summary per group that merges
across partitions, so a hot account is summarised map-side in pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def amount_quantiles(txns: DataFrame, quantiles=(0.5, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate quantiles (rank error about 1/accuracy)."""
    q = F.percentile_approx("amount", list(quantiles), accuracy)
    return txns.groupBy("account_id").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "account_id", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99")
    )
