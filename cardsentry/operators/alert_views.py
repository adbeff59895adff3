"""Views over detection output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def multi_reason(alerts: DataFrame) -> DataFrame:
    """Transactions (by ``seq``) that raised alerts under two or more rules.

    A transaction raises at most one alert per rule, so the collected set
    has at most three entries.
    """
    return (
        alerts.groupBy("seq", "transaction_id", "account_id")
        .agg(
            F.array_sort(F.collect_set("reason")).alias("reasons"),
            F.max("risk_score").alias("max_risk"),
        )
        .withColumn("n_reasons", F.size("reasons").cast("int"))
        .where(F.col("n_reasons") >= 2)
        .select("seq", "transaction_id", "account_id", "reasons", "n_reasons", "max_risk")
    )
