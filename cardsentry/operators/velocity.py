"""Tumbling-window views of the velocity rule.

A row is *late* when its account's stream time (largest ``ts`` among earlier
arrivals) has reached the end of the row's window; late rows are left out of
window counts but still enter profiles and the other rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def velocity_counts(enriched: DataFrame) -> DataFrame:
    """Counted rows and the latest counted transaction per account and window.

    A grouped aggregate (partial then final), so hot accounts combine map-side.
    """
    return (
        enriched.where(~F.col("late"))
        .groupBy("account_id", "window_start")
        .agg(
            F.first("window_end").alias("window_end"),
            F.count(F.lit(1)).alias("count"),
            F.max_by("transaction_id", "seq").alias("last_transaction_id"),
        )
        .select("account_id", "window_start", "window_end", "count", "last_transaction_id")
    )


def window_updates(enriched: DataFrame) -> DataFrame:
    """Windows with a counted row among these, and their count so far, which may go on from earlier rows."""
    return (
        enriched.where(~F.col("late"))
        .groupBy("account_id", "window_start")
        .agg(
            F.first("window_end").alias("window_end"),
            F.max("position").alias("count"),
            F.max_by("transaction_id", "seq").alias("last_transaction_id"),
        )
    )


def busy_windows(counts: DataFrame, threshold: int) -> DataFrame:
    """Windows that reach the threshold, with the number of alerts they raise."""
    return counts.where(F.col("count") >= threshold).withColumn(
        "alerts", F.col("count") - F.lit(threshold) + F.lit(1)
    )


def window_positions(enriched: DataFrame) -> DataFrame:
    """Running position of every counted row within its account's window."""
    return enriched.where(~F.col("late")).select(
        "transaction_id", "account_id", "seq", "window_start", "position"
    )


def late_transactions(enriched: DataFrame) -> DataFrame:
    """Rows whose account's stream time had already passed their window end."""
    return enriched.where(F.col("late")).select(
        "transaction_id", "account_id", "seq", "ts", "window_end", "stream_time"
    )


def velocity_peaks(counts: DataFrame, threshold: int) -> DataFrame:
    """Each account's busiest window (earliest on ties) and its window totals."""
    peak = F.max_by("window_start", F.struct(F.col("count"), -F.unix_micros("window_start")))
    return counts.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("windows"),
        F.max("count").alias("peak_count"),
        peak.alias("peak_window_start"),
        F.sum(F.when(F.col("count") >= threshold, 1).otherwise(0)).cast("long").alias("over_threshold"),
    )
