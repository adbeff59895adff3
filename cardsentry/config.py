"""Detection parameters and fixed vocabularies."""

from __future__ import annotations

from dataclasses import dataclass

# Alert reasons, stored by name.
VELOCITY = "VELOCITY"
AMOUNT_ANOMALY = "AMOUNT_ANOMALY"
IMPOSSIBLE_GEO = "IMPOSSIBLE_GEO"
REASONS = (VELOCITY, AMOUNT_ANOMALY, IMPOSSIBLE_GEO)

# Severity bands used to colour alerts, with their lower risk bounds.
SEVERITY_CRITICAL = "risk-critical"
SEVERITY_WARNING = "risk-warning"
SEVERITY_CAUTION = "risk-caution"
CRITICAL_FROM = 0.9
WARNING_FROM = 0.7

# Divisor that turns an absolute z-score into a risk in [0, 1].
Z_TO_RISK_DIVISOR = 10.0

# Length of the live alert feed.
FEED_LENGTH = 50

# Default page size of the alert listing.
PAGE_SIZE = 20


@dataclass(frozen=True)
class DetectionConfig:
    """Parameters of the three fraud rules.

    velocity_threshold: transactions per window from which each one alerts.
    window_minutes: length of the epoch-aligned tumbling velocity window.
    z_threshold: absolute z-score above which an amount alerts (strictly).
    travel_minutes: a change of country faster than this alerts.
    velocity_detected_at: ``event`` or ``wall_clock`` time on velocity alerts.
    """

    def __post_init__(self):
        if self.velocity_detected_at not in ("event", "wall_clock"):
            raise ValueError("velocity_detected_at must be 'event' or 'wall_clock'")

    velocity_threshold: int = 5
    window_minutes: int = 2
    z_threshold: float = 3.0
    travel_minutes: int = 60
    # "event": velocity alerts carry the transaction time (repeatable);
    # "wall_clock": the time detection ran, as a live monitor reports it.
    velocity_detected_at: str = "event"

    @property
    def window_micros(self) -> int:
        return self.window_minutes * 60 * 1_000_000

    @property
    def travel_micros(self) -> int:
        return self.travel_minutes * 60 * 1_000_000
