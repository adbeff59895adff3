"""What was known when a stored alert was raised."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.functions import minutes_between, z_score
from cardsentry.schemas import ALERT_COLUMNS


def alert_evidence(store: DataFrame, enriched: DataFrame) -> DataFrame:
    """Every stored alert beside its transaction and what the account had done before.

    A re-sent transaction counts as it first arrived.  Columns are null for
    alerts whose transaction is not there, for an account's first transaction
    (history and previous place), and for late ones (window and position).
    """
    known, moved, counted = F.col("prior_count") >= 1, F.col("prev_ts").isNotNull(), ~F.col("late")
    z = z_score("amount", "prior_mean", "prior_stddev")
    facts = F.struct(
        "seq", "amount", "merchant", "city", "country", "ts",
        *[F.when(known, F.col(c)).alias(c) for c in ("prior_count", "prior_mean", "prior_stddev")],
        F.when(known, z).alias("z"),
        "prev_city", "prev_country",
        F.when(moved, minutes_between("prev_ts", "ts")).alias("gap_minutes"),
        F.when(counted, F.col("window_start")).alias("window_start"),
        "position",
    )
    # Only alerted transactions go on, each once, so that the last join is about as large as the store.
    alerted = enriched.join(store.select("transaction_id"), "transaction_id", "left_semi")
    first = alerted.groupBy("transaction_id").agg(F.min_by(facts, "seq").alias("_facts"))
    return store.join(first, "transaction_id", "left").select(*ALERT_COLUMNS, "_facts.*")
