"""Bursts of stored alerts, grouped into incidents.

An incident ends when its account stays quiet for a while.  Two alerts in the
same stretch of that length always belong together, so alerts are first
counted per account and stretch.  What is put in order to find the quiet times
is then bounded by the calendar, not by how many alerts an account has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.config import AMOUNT_ANOMALY, IMPOSSIBLE_GEO, VELOCITY
from cardsentry.functions import window_start


def alert_incidents(store: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per incident: its time, its alerts by reason, its transactions and its highest risk.

    An alert begins an incident if it comes ``gap_minutes`` or more after the
    account's last one.  Alerts without an account or a time are left out.
    """
    gap = gap_minutes * 60_000_000
    alerts = store.where("account_id is not null and detected_at is not null").withColumn("_stretch", window_start("detected_at", gap))
    stretches = alerts.groupBy("account_id", "_stretch").agg(F.min("detected_at").alias("_first"), F.max("detected_at").alias("_last"))
    account = Window.partitionBy("account_id").orderBy("_stretch")
    quiet = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(account))
    begins = stretches.withColumn("_start", F.when(F.coalesce(quiet >= gap, F.lit(True)), F.col("_first")))
    started = begins.select("account_id", "_stretch", F.last("_start", ignorenulls=True).over(account).alias("started_at"))

    def count(reason):
        return F.count(F.when(F.col("reason") == reason, 1))

    risk = F.when(~F.isnan("risk_score"), F.col("risk_score"))
    return alerts.join(started, ["account_id", "_stretch"]).groupBy("account_id", "started_at").agg(
        F.max("detected_at").alias("ended_at"),
        F.count("*").alias("alerts"),
        F.count_distinct("transaction_id").alias("transactions"),
        count(VELOCITY).alias("velocity"), count(AMOUNT_ANOMALY).alias("amount"), count(IMPOSSIBLE_GEO).alias("geo"),
        F.max(risk).alias("max_risk"),
    )
