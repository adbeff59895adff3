"""Judging transactions against profiles supplied from the changelog.

- Snapshot: each transaction meets its account's latest changelog profile
  (:func:`cardsentry.operators.profiles.latest_profiles`).
- As of: each transaction meets the record with the largest ``seq`` among its
  account's records stamped strictly before the transaction's time.

The as-of lookup avoids a range join (quadratic per account): transactions
and records are unioned, ordered per account by time (records after
transactions at equal times, so only strictly earlier ones are visible), and
a running ``max_by(record, seq)`` carries the best visible record forward.
Hot accounts are cut into time blocks (see :mod:`cardsentry.operators.blocks`)
and each block starts from the best record of all earlier blocks, taken
from a small per-block summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.config import AMOUNT_ANOMALY, IMPOSSIBLE_GEO, DetectionConfig
from cardsentry.functions import alert_id, amount_risk, z_score
from cardsentry.operators.blocks import (
    DEFAULT_MAX_GROUP_ROWS,
    assign_blocks,
    plan_blocks,
)
from cardsentry.operators.joins import join_one_per_key
from cardsentry.operators.profiles import is_tombstone
from cardsentry.operators.rules import ALERT_SEQ_COLUMNS
from cardsentry.schemas import TRANSACTION_COLUMNS

_PROFILE_FIELDS = ["avg_amount", "stddev", "last_city", "last_country", "last_transaction_timestamp"]


def judge_against_profile(joined: DataFrame, config: DetectionConfig = DetectionConfig()) -> DataFrame:
    """Amount and geo alerts of transactions joined to a profile.

    Expects the transaction columns plus ``p_avg_amount``, ``p_stddev``,
    ``p_last_city``, ``p_last_country`` and ``p_last_transaction_timestamp``.
    """
    z = z_score("amount", "p_avg_amount", "p_stddev")
    amount = (F.col("p_stddev") > 0) & (F.abs(z) > F.lit(config.z_threshold))
    gap = F.unix_micros("ts") - F.unix_micros("p_last_transaction_timestamp")
    geo = (
        F.col("p_last_city").isNotNull()
        & F.col("p_last_country").isNotNull()
        & F.col("p_last_transaction_timestamp").isNotNull()
        & (F.col("p_last_country") != F.col("country"))
        & (gap < F.lit(config.travel_micros))
    )

    def alert(reason, risk):
        return F.struct(
            alert_id(reason, "transaction_id").alias("alert_id"),
            F.col("transaction_id"), F.col("account_id"), F.lit(reason).alias("reason"),
            risk.cast("double").alias("risk_score"), F.col("ts").alias("detected_at"), F.col("seq"),
        )

    cands = F.array(
        F.when(F.coalesce(amount, F.lit(False)), alert(AMOUNT_ANOMALY, amount_risk(z))),
        F.when(F.coalesce(geo, F.lit(False)), alert(IMPOSSIBLE_GEO, F.lit(1.0))),
    )
    return (
        joined.select(F.array_compact(cands).alias("_a"))
        .where(F.size("_a") > 0)
        .select(F.inline("_a"))
        .select(*ALERT_SEQ_COLUMNS)
    )


def _prefixed(profiles: DataFrame) -> DataFrame:
    return profiles.select("account_id", *[F.col(c).alias(f"p_{c}") for c in _PROFILE_FIELDS])


def snapshot_alerts(txns: DataFrame, snapshot: DataFrame, config: DetectionConfig = DetectionConfig()) -> DataFrame:
    """Alerts against a fixed profile snapshot (one row per account)."""
    joined = join_one_per_key(txns, _prefixed(snapshot), "account_id", "inner")
    return judge_against_profile(joined, config)


def asof_profiles(
    txns: DataFrame,
    records: DataFrame,
    max_group_rows: int = DEFAULT_MAX_GROUP_ROWS,
    sizing: DataFrame | None = None,
) -> DataFrame:
    """Each transaction with the profile visible just before its time.

    Returns the transaction columns plus ``p_*`` profile fields (null when no
    record is visible).  ``sizing`` (optional) holds ``account_id`` and
    ``_t`` (event micros) rows to size hot accounts from, such as raw landed
    keys plus record keys; over-counting is safe.
    """
    rec = F.struct(F.col("seq").alias("rseq"), *[F.col(c) for c in _PROFILE_FIELDS])
    tx = txns.select(
        *TRANSACTION_COLUMNS, F.unix_micros("ts").alias("_t"), F.lit(0).alias("_kind"),
    )
    recs = records.where(~is_tombstone() & F.col("last_updated").isNotNull()).select(
        "account_id",
        F.unix_micros("last_updated").alias("_t"),
        F.lit(1).alias("_kind"),
        rec.alias("_rec"),
    )
    # Transactions carry their own columns through the union, so no join back.
    events = tx.unionByName(recs, allowMissingColumns=True)
    sizing = events if sizing is None else sizing
    plan = plan_blocks(sizing, "account_id", F.col("_t"), max_group_rows)
    blocked = assign_blocks(events, plan, F.col("_t"))
    wb = Window.partitionBy("account_id", "block").orderBy("_t", "_kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = blocked.withColumn("_best", F.max_by("_rec", "_rec.rseq").over(wb))
    if plan.splits:
        # Every block needs a summary row, also blocks holding no records,
        # so later blocks can find the prefix; max_by skips null orderings.
        summary = blocked.groupBy("account_id", "block").agg(
            F.max_by("_rec", "_rec.rseq").alias("_bbest")
        )
        prev = Window.partitionBy("account_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        prefix = summary.select(
            "account_id", "block", F.max_by("_bbest", "_bbest.rseq").over(prev).alias("_pbest")
        ).where(F.col("_pbest").isNotNull())
        local = local.join(prefix, ["account_id", "block"], "left")
        best = F.when(
            F.col("_best").isNull()
            | (F.col("_pbest").isNotNull() & (F.col("_pbest.rseq") > F.col("_best.rseq"))),
            F.col("_pbest"),
        ).otherwise(F.col("_best"))
    else:
        best = F.col("_best")
    picked = local.where(F.col("_kind") == 0).select(*TRANSACTION_COLUMNS, best.alias("_p"))
    return picked.select(
        *TRANSACTION_COLUMNS, *[F.col(f"_p.{c}").alias(f"p_{c}") for c in _PROFILE_FIELDS]
    )


def asof_alerts(txns: DataFrame, records: DataFrame, config: DetectionConfig = DetectionConfig(), **kw) -> DataFrame:
    """Alerts against the changelog profile visible just before each transaction."""
    return judge_against_profile(asof_profiles(txns, records, **kw), config)
