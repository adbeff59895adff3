"""Scalar ``Column`` expressions shared by batch and streaming jobs."""

from cardsentry.functions.scoring import (
    alert_id,
    amount_risk,
    count_label,
    is_finite,
    minutes_between,
    percent_label,
    relative_time,
    severity,
    utc_day,
    utc_iso_millis,
    valid_reason,
    velocity_risk,
    window_start,
    z_score,
)

__all__ = [
    "alert_id", "amount_risk", "count_label", "is_finite", "minutes_between",
    "percent_label", "relative_time", "severity", "utc_day", "utc_iso_millis",
    "valid_reason", "velocity_risk", "window_start", "z_score",
]
