"""Queries over the stored alert table: lookups, paging, counts and reports.

These are the questions an analyst or the live dashboard asks of the store:
an account's alerts, one page, the newest fifty, counts by reason, severity
and day, and display labels.  Filters and projections are plain DataFrame
operations, so they reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.config import (
    AMOUNT_ANOMALY,
    FEED_LENGTH,
    IMPOSSIBLE_GEO,
    PAGE_SIZE,
    VELOCITY,
)
from cardsentry.functions import (
    count_label,
    is_finite,
    percent_label,
    relative_time,
    severity,
    utc_day,
)
from cardsentry.operators.ordering import number_small, with_global_position
from cardsentry.schemas import ALERT_COLUMNS

SORT_KEYS = ("detected_at", "risk_score", "reason")


def alerts_for_account(alerts: DataFrame, account_id: str) -> DataFrame:
    """Every stored alert of one account (exact match; null never matches)."""
    return alerts.where(F.col("account_id") == F.lit(account_id))


def alerts_for_reason(alerts: DataFrame, reason: str | None) -> DataFrame:
    """Alerts of one reason; an empty reason or ``ALL`` keeps everything."""
    if reason is None or reason == "" or reason == "ALL":
        return alerts
    return alerts.where(F.col("reason") == F.lit(reason))


def alerts_min_risk(alerts: DataFrame, percent: float | None) -> DataFrame:
    """Alerts with ``risk_score * 100 >= percent`` as a double product.

    The product is taken in that order, so 0.57 fails a minimum of 57.
    Null or NaN risk never passes; no minimum keeps everything.
    """
    if percent is None or percent == "":
        return alerts
    return alerts.where(
        ~F.isnan("risk_score") & ((F.col("risk_score") * F.lit(100.0)) >= F.lit(float(percent)))
    )


def sort_order(by: str = "detected_at", descending: bool = True) -> list[Column]:
    """Drill-down sort: time (nulls last), risk or reason name, then alert id."""
    if by not in SORT_KEYS:
        raise ValueError(f"unknown sort key {by!r}; expected one of {SORT_KEYS}")
    key = F.col(by)
    key = key.desc_nulls_last() if descending else key.asc_nulls_last()
    return [key, F.col("alert_id").asc()]


def sort_alerts(alerts: DataFrame, by: str = "detected_at", descending: bool = True) -> DataFrame:
    """All alerts in drill-down order with their 1-based position."""
    return with_global_position(alerts, sort_order(by, descending)).select(*ALERT_COLUMNS, "position")


def page_alerts(alerts: DataFrame, page: int = 0, size: int = PAGE_SIZE, sort: tuple = ()) -> DataFrame:
    """One zero-based page, ordered by ``sort`` columns then alert id.

    Sort, offset and limit plan as a per-partition top-k merge, so only
    ``(page + 1) * size`` rows per partition ever leave the scan.
    """
    order = [F.col(c).asc() for c in sort] + [F.col("alert_id").asc()]
    rows = alerts.orderBy(*order).offset(page * size).limit(size)
    numbered = number_small(rows, order)
    return numbered.withColumn("position", F.col("position") + F.lit(page * size)).select(
        *ALERT_COLUMNS, "position"
    )


def page_info(alerts: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """Total rows and pages of the table for a page size."""
    total = alerts.agg(F.count(F.lit(1)).alias("total_rows"))
    return total.select(
        F.lit(size).cast("int").alias("size"),
        "total_rows",
        F.ceil(F.col("total_rows") / F.lit(size)).cast("long").alias("total_pages"),
    )


def latest_alerts(alerts: DataFrame, n: int = FEED_LENGTH) -> DataFrame:
    """The ``n`` newest alerts by arrival (time, then id), newest first."""
    order = [F.col("detected_at").desc_nulls_last(), F.col("alert_id").desc()]
    top = alerts.orderBy(*order).limit(n)
    return number_small(top, order, typ="int").select(*ALERT_COLUMNS, "position")


def account_alert_totals(alerts: DataFrame) -> DataFrame:
    """Stored alerts per account, before any drill-down filter."""
    return alerts.groupBy("account_id").agg(F.count(F.lit(1)).alias("alerts"))


def account_drilldown(
    alerts: DataFrame,
    account_id: str,
    reason: str | None = None,
    min_risk: float | None = None,
    by: str = "detected_at",
    descending: bool = True,
) -> DataFrame:
    """An account's alerts after the reason and risk filters, sorted, with the
    account's unfiltered total on every row."""
    mine = alerts_for_account(alerts, account_id)
    total = mine.groupBy("account_id").agg(F.count(F.lit(1)).alias("account_total"))
    rows = alerts_min_risk(alerts_for_reason(mine, reason), min_risk)
    ranked = with_global_position(rows, sort_order(by, descending))
    # ``total`` holds one row (the one account), so broadcasting it is bounded.
    return ranked.join(F.broadcast(total), "account_id").select(
        *ALERT_COLUMNS, "position", "account_total"
    )


def severity_counts(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy(severity("risk_score").alias("severity")).agg(F.count(F.lit(1)).alias("count"))


def reason_counts(alerts: DataFrame) -> DataFrame:
    """Stored alerts per reason value; absent reasons have no row."""
    return alerts.groupBy("reason").agg(F.count(F.lit(1)).alias("count"))


def alert_total(counts: DataFrame) -> DataFrame:
    """Sum of the reason counts, 0 when there are none, with a display label."""
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("total"))
    return total.select("total", count_label("total").alias("total_label"))


def reason_shares(counts: DataFrame) -> DataFrame:
    """Each reason's share of all alerts, with percent and count labels.

    ``counts`` has one row per reason, so the un-partitioned window sums a
    handful of rows.
    """
    from pyspark.sql import Window

    total = F.sum("count").over(Window.partitionBy())
    shares = counts.withColumn("share", F.col("count") / total)
    return shares.select(
        "reason", "count", "share",
        percent_label("share").alias("percent_label"),
        count_label("count").alias("count_label"),
    )


def alert_report(alerts: DataFrame, now) -> DataFrame:
    """Every alert as a report row: severity, percent label and age."""
    return alerts.select(
        "alert_id", "reason", "account_id", "risk_score",
        severity("risk_score").alias("severity"),
        F.when(F.col("risk_score").isNotNull(), percent_label("risk_score")).alias("risk_label"),
        F.when(F.col("detected_at").isNotNull(), relative_time("detected_at", now)).alias("age"),
    )


def replayed_alerts(alerts: DataFrame) -> DataFrame:
    """(transaction, reason) pairs stored under two or more alert ids."""
    return (
        alerts.where(F.col("transaction_id").isNotNull() & F.col("reason").isNotNull())
        .groupBy("transaction_id", "reason")
        .agg(
            F.count(F.lit(1)).alias("n_alerts"),
            F.array_sort(F.collect_list("alert_id")).alias("alert_ids"),
            F.min("detected_at").alias("first_detected_at"),
            F.max("detected_at").alias("last_detected_at"),
        )
        .where(F.col("n_alerts") >= 2)
    )


def orphan_alerts(alerts: DataFrame, landed: DataFrame) -> DataFrame:
    """Alerts whose transaction id appears nowhere among landed transactions.

    Transaction ids are de-duplicated map-side before the anti join.
    """
    known = landed.select("transaction_id").where(F.col("transaction_id").isNotNull()).distinct()
    return alerts.join(known, "transaction_id", "left_anti").select(*ALERT_COLUMNS)


def account_risk_summary(alerts: DataFrame) -> DataFrame:
    """Per account: alerts by reason, highest finite risk, first and last time."""

    def n_of(reason: str) -> Column:
        return F.sum(F.when(F.col("reason") == reason, 1).otherwise(0)).cast("long")

    return (
        alerts.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            F.count(F.lit(1)).alias("alerts"),
            n_of(VELOCITY).alias("velocity"),
            n_of(AMOUNT_ANOMALY).alias("amount"),
            n_of(IMPOSSIBLE_GEO).alias("geo"),
            F.max(F.when(~F.isnan("risk_score"), F.col("risk_score"))).alias("max_risk"),
            F.min("detected_at").alias("first_detected_at"),
            F.max("detected_at").alias("last_detected_at"),
        )
    )


def daily_reason_counts(alerts: DataFrame) -> DataFrame:
    """Alerts per UTC day and reason."""
    return (
        alerts.where(F.col("detected_at").isNotNull())
        .groupBy(utc_day("detected_at").alias("day"), "reason")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def top_alerted_accounts(alerts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` accounts with the most alerts, ties by account id."""
    counts = alerts.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("alerts")
    )
    order = [F.col("alerts").desc(), F.col("account_id").asc()]
    top = counts.orderBy(*order).limit(n)
    return number_small(top, order, name="rank", typ="int").select("rank", "account_id", "alerts")


def approx_alerted_accounts(alerts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct accounts per reason."""
    return (
        alerts.where(F.col("account_id").isNotNull() & F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.approx_count_distinct("account_id", rsd).cast("double").alias("accounts"))
    )


def finite_risk(col: str = "risk_score") -> Column:
    return is_finite(col)
