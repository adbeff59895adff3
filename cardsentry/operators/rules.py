"""The three fraud rules, as column expressions over enriched transactions.

- AMOUNT_ANOMALY: |z| against the account's earlier arrivals exceeds the
  threshold (strictly); risk min(1, |z| / 10).
- IMPOSSIBLE_GEO: the country differs from the previous arrival's and the
  time since it is under the travel limit (negative gaps always fire);
  risk 1.0.
- VELOCITY: every counted row from the threshold-th on in its account's
  tumbling window; risk min(1, position / threshold).

Every alert carries the ``seq`` of the transaction that raised it and a
stable id, the MD5 of ``reason:transaction_id``; ``detected_at`` is the
transaction time (velocity alerts can carry the wall clock instead, see
:class:`cardsentry.config.DetectionConfig`).  :func:`detect` builds all three
in one pass over one enrichment, instead of a union of three scans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.config import AMOUNT_ANOMALY, IMPOSSIBLE_GEO, VELOCITY, DetectionConfig
from cardsentry.functions import alert_id, amount_risk, velocity_risk, z_score

ALERT_SEQ_COLUMNS = ["alert_id", "transaction_id", "account_id", "reason", "risk_score", "detected_at", "seq"]


def z_column() -> Column:
    return z_score("amount", "prior_mean", "prior_stddev")


def amount_fires(config: DetectionConfig) -> Column:
    return (
        (F.col("prior_count") >= 1)
        & (F.col("prior_stddev") > 0)
        & (F.abs(z_column()) > F.lit(config.z_threshold))
    )


def geo_fires(config: DetectionConfig) -> Column:
    gap_us = F.unix_micros(F.col("ts")) - F.unix_micros(F.col("prev_ts"))
    return (
        F.col("prev_city").isNotNull()
        & F.col("prev_country").isNotNull()
        & F.col("prev_ts").isNotNull()
        & (F.col("prev_country") != F.col("country"))
        & (gap_us < F.lit(config.travel_micros))
    )


def velocity_fires(config: DetectionConfig) -> Column:
    return ~F.col("late") & (F.col("position") >= F.lit(config.velocity_threshold))


def _alert(reason: str, risk: Column, detected_at: Column | None = None) -> Column:
    return F.struct(
        alert_id(reason, "transaction_id").alias("alert_id"),
        F.col("transaction_id"),
        F.col("account_id"),
        F.lit(reason).alias("reason"),
        risk.cast("double").alias("risk_score"),
        (F.col("ts") if detected_at is None else detected_at).alias("detected_at"),
        F.col("seq"),
    )


def _velocity_time(config: DetectionConfig) -> Column:
    return F.current_timestamp() if config.velocity_detected_at == "wall_clock" else F.col("ts")


def _alert_rows(enriched: DataFrame, reason: str, fires: Column, risk: Column) -> DataFrame:
    return enriched.where(fires).select(_alert(reason, risk).alias("a")).select("a.*")


def amount_alerts(enriched: DataFrame, config: DetectionConfig = DetectionConfig()) -> DataFrame:
    return _alert_rows(enriched, AMOUNT_ANOMALY, amount_fires(config), amount_risk(z_column()))


def geo_alerts(enriched: DataFrame, config: DetectionConfig = DetectionConfig()) -> DataFrame:
    return _alert_rows(enriched, IMPOSSIBLE_GEO, geo_fires(config), F.lit(1.0))


def velocity_alerts(enriched: DataFrame, config: DetectionConfig = DetectionConfig(), keep: tuple = ()) -> DataFrame:
    """Velocity alerts with the window start and position that raised them, and the columns of ``keep``."""
    risk = velocity_risk("position", config.velocity_threshold)
    return enriched.where(velocity_fires(config)).select(
        _alert(VELOCITY, risk, _velocity_time(config)).alias("a"), "window_start", "position", *keep
    ).select("a.*", "window_start", "position", *keep)


def detect(enriched: DataFrame, config: DetectionConfig = DetectionConfig()) -> DataFrame:
    """All alerts of the three rules; a transaction can raise up to three.

    Each row yields an array of candidate alerts (null where a rule does not
    fire); nulls are dropped and the rest exploded, so the enrichment runs once.
    """
    candidates = F.array(
        F.when(amount_fires(config), _alert(AMOUNT_ANOMALY, amount_risk(z_column()))),
        F.when(geo_fires(config), _alert(IMPOSSIBLE_GEO, F.lit(1.0))),
        F.when(
            velocity_fires(config),
            _alert(VELOCITY, velocity_risk("position", config.velocity_threshold), _velocity_time(config)),
        ),
    )
    return (
        enriched.select(F.array_compact(candidates).alias("_alerts"))
        .where(F.size("_alerts") > 0)
        .select(F.inline("_alerts"))
        .select(*ALERT_SEQ_COLUMNS)
    )
