"""Merchants whose customers go on to raise alerts: likely places of card theft."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.operators.blocks import DEFAULT_MAX_GROUP_ROWS, assign_blocks, plan_blocks
from cardsentry.operators.clocks import with_stream_time
from cardsentry.session import materialize

DAY = 86_400_000_000


def followed_visits(txns: DataFrame, alerts: DataFrame, days: int = 7, max_group_rows: int = DEFAULT_MAX_GROUP_ROWS) -> DataFrame:
    """Each account's first visit to each merchant, and whether an alert of the account followed.

    An alert follows if it arrived later and is dated less than ``days`` after
    the visit.  Visits and alerts are not paired: going back from the newest
    arrival, the earliest alert date so far settles each visit.  That is the
    running maximum of clocks with time turned round, so accounts with many
    rows are cut into blocks like there.
    """
    first = txns.groupBy("account_id", "merchant").agg(F.min("seq").alias("_seq"), F.min_by("ts", "seq").alias("_ts"))
    # Backwards, a visit comes just before alerts of the same arrival, which therefore don't count.
    visits = first.select(
        "account_id", "merchant", (F.unix_micros("_ts") + days * DAY).alias("_until"),
        (-2 * F.col("_seq") - 1).alias("seq"), F.lit(None).cast("long").alias("_alert"),
    )
    raised = alerts.select("account_id", (-2 * F.col("seq")).alias("seq"), (-F.unix_micros("detected_at")).alias("_alert")).distinct()
    rows = materialize(visits.unionByName(raised, allowMissingColumns=True), "visits")
    cut = assign_blocks(rows, plan_blocks(rows, "account_id", F.col("seq"), max_group_rows), F.col("seq"))
    settled = with_stream_time(cut, "account_id", {"_earliest": "_alert"}).where("merchant is not null")
    return settled.select("account_id", "merchant", F.coalesce(-F.col("_earliest") < F.col("_until"), F.lit(False)).alias("followed"))


def compromised_merchants(txns: DataFrame, alerts: DataFrame, days: int = 7, max_group_rows: int = DEFAULT_MAX_GROUP_ROWS) -> DataFrame:
    """Per merchant: its accounts, how many of them raised an alert soon after, and how that compares with all merchants.

    ``lift`` is 1 for a merchant like all others; it is null if no visit anywhere was followed.
    """
    visits = followed_visits(txns, alerts, days, max_group_rows)
    counts = materialize(visits.groupBy("merchant").agg(F.count("*").alias("accounts"), F.count_if("followed").alias("followed")), "merchants")
    total = counts.agg(F.sum("accounts").alias("accounts"), F.sum("followed").alias("followed")).first()
    rate = F.col("followed") / F.col("accounts")
    lift = rate * total.accounts / total.followed if total.followed else F.lit(None).cast("double")
    return counts.select("merchant", "accounts", "followed", rate.alias("rate"), lift.alias("lift"))
