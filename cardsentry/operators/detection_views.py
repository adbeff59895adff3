"""Summaries of detection output used to tune the rules and check the alert store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.config import AMOUNT_ANOMALY, IMPOSSIBLE_GEO, REASONS, VELOCITY, DetectionConfig
from cardsentry.operators.ordering import with_running_sums
from cardsentry.operators.rules import geo_fires
from cardsentry.session import materialize


def account_alert_rates(valid: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per account: valid arrivals, alerts per rule and alerts per 1,000 arrivals.

    Both sides are aggregated per account before the join, so the join sees
    one row per account on each side.
    """
    arrivals = valid.groupBy("account_id").agg(F.count(F.lit(1)).alias("transactions"))

    def n(reason):
        return F.sum(F.when(F.col("reason") == reason, 1).otherwise(0)).cast("long")

    per = alerts.groupBy("account_id").agg(
        n(VELOCITY).alias("velocity"), n(AMOUNT_ANOMALY).alias("amount"), n(IMPOSSIBLE_GEO).alias("geo"),
    )
    j = arrivals.join(per, "account_id", "left").fillna(0, ["velocity", "amount", "geo"])
    total = F.col("velocity") + F.col("amount") + F.col("geo")
    return j.select(
        "account_id", "transactions", "velocity", "amount", "geo",
        total.alias("alerts"),
        (total * F.lit(1000.0) / F.col("transactions")).alias("alerts_per_1000"),
    )


def geo_corridors(enriched: DataFrame, config: DetectionConfig = DetectionConfig()) -> DataFrame:
    """Country changes behind IMPOSSIBLE_GEO alerts: (from, to) with counts.

    Which border pairs keep firing shows where the travel limit is too tight.
    """
    moves = enriched.where(geo_fires(config)).select(
        "account_id", F.col("prev_country").alias("from_country"), F.col("country").alias("to_country")
    )
    return moves.groupBy("from_country", "to_country").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_distinct("account_id").alias("accounts"),
    )


def noisiest_accounts(valid: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per account and rule: alerts per 1,000 transactions, and the account's rank by it among all accounts.

    Rates are compared as exact fractions and equal ones share a rank.  Every
    account has a row for each of the three rules, so ranking accounts
    directly would sort all of them in three tasks; instead accounts are
    counted per distinct rate, and only those counts are put in order.
    """
    arrivals = valid.groupBy("account_id").agg(F.count("*").alias("transactions"))
    raised = alerts.groupBy("account_id").pivot("reason", list(REASONS)).agg(F.count(F.lit(1)))
    per_rule = F.array(*[F.struct(F.lit(r).alias("reason"), F.coalesce(r, F.lit(0)).alias("alerts")) for r in REASONS])
    rates = arrivals.join(raised, "account_id", "left").select("account_id", "transactions", F.inline(per_rule))
    # 27 decimal digits tell any two fractions apart whose denominators are below 10 ** 13.
    digits, left = [], "alerts"
    for _ in range(3):
        digits.append(F.expr(f"{left} * 1000000000L div transactions"))
        left = f"({left} * 1000000000L % transactions)"
    rates = materialize(rates.withColumn("_rate", F.struct(*[d.alias(f"d{i}") for i, d in enumerate(digits)])), "rates")

    counted = rates.groupBy("reason", "_rate").agg(F.count("*").alias("_n"))
    placed = with_running_sums(counted, [F.col("reason"), F.col("_rate").desc()], {"_upto": "_n"})
    before = placed.groupBy("reason").agg(F.min(F.col("_upto") - F.col("_n")).alias("_start"))
    ranks = materialize(placed.join(before, "reason").select(
        "reason", "_rate", (F.col("_upto") - F.col("_n") - F.col("_start") + 1).alias("noise_rank")
    ), "ranks")
    return rates.join(ranks, ["reason", "_rate"]).select(
        "account_id", "reason", "transactions", "alerts",
        (F.lit(1000.0) * F.col("alerts") / F.col("transactions")).alias("per_thousand"), "noise_rank",
    )


def reconcile_alerts(store: DataFrame, alerts: DataFrame, landed: DataFrame) -> DataFrame:
    """Stored alerts beside those that detection raises now, per transaction and reason.

    ``confirmed`` is on both sides and ``missing`` was never stored.  A stored
    alert that is not raised now is ``stale``, or ``unlanded`` if its
    transaction is not among the landed ones.
    """
    key = ["transaction_id", "reason"]
    stored = store.where("transaction_id is not null and reason is not null").groupBy(*key).agg(F.count("*").alias("stored"))
    found = alerts.groupBy(*key).agg(F.count("*").alias("detected"))
    both = stored.join(found, key, "full_outer").fillna(0, ["stored", "detected"])
    ids = landed.select("transaction_id").distinct().withColumn("_landed", F.lit(True))
    status = (
        F.when((F.col("stored") > 0) & (F.col("detected") > 0), "confirmed")
        .when(F.col("detected") > 0, "missing")
        .when(F.col("_landed"), "stale")
        .otherwise("unlanded")
    )
    return both.join(ids, "transaction_id", "left").select(*key, status.alias("status"), "stored", "detected")
