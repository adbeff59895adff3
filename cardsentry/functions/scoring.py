"""Column expressions for scoring, identifiers and display labels.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsentry.config import (
    CRITICAL_FROM,
    REASONS,
    SEVERITY_CAUTION,
    SEVERITY_CRITICAL,
    SEVERITY_WARNING,
    WARNING_FROM,
    Z_TO_RISK_DIVISOR,
)

_INF = float("inf")


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def is_finite(x) -> Column:
    """True for a non-null, non-NaN, non-infinite double."""
    x = _c(x)
    return x.isNotNull() & ~F.isnan(x) & (x != F.lit(_INF)) & (x != F.lit(-_INF))


def z_score(amount, mean, stddev) -> Column:
    """(amount - mean) / stddev, or 0 unless stddev > 0 (no division by zero)."""
    amount, mean, stddev = _c(amount), _c(mean), _c(stddev)
    return F.when(stddev > 0, (amount - mean) / stddev).otherwise(F.lit(0.0))


def amount_risk(z) -> Column:
    """min(1, |z| / 10)."""
    return F.least(F.lit(1.0), F.abs(_c(z)) / F.lit(Z_TO_RISK_DIVISOR))


def velocity_risk(count, threshold: int) -> Column:
    """min(1, count / threshold)."""
    return F.least(F.lit(1.0), _c(count).cast("double") / F.lit(float(threshold)))


def minutes_between(earlier, later) -> Column:
    """Signed whole minutes from ``earlier`` to ``later``.

    The gap is floored to whole seconds, then divided by 60 truncating toward
    zero: 59:59.999 gives 59, -30.5 s gives 0 and -61 s gives -1.
    """
    gap_us = F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))
    secs = F.floor(gap_us / F.lit(1_000_000))
    return _trunc_div(secs, 60)


def _trunc_div(x: Column, d: int) -> Column:
    # Integral division truncating toward zero, like Java's long division.
    return F.when(x >= 0, F.floor(x / F.lit(d))).otherwise(-F.floor(-x / F.lit(d))).cast("long")


def window_start(ts, window_micros: int) -> Column:
    """Start of the epoch-aligned tumbling window holding ``ts``."""
    us = F.unix_micros(_c(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(window_micros)))


def alert_id(reason, transaction_id) -> Column:
    """Stable alert identity: lower-case hex MD5 of ``reason:transaction_id``.

    Replaying the same transactions yields the same ids, so stores stay
    idempotent.
    """
    reason = F.lit(reason) if isinstance(reason, str) and reason in REASONS else _c(reason)
    return F.md5(F.concat(reason, F.lit(":"), _c(transaction_id)))


def severity(score) -> Column:
    """Severity band: critical from 0.9, warning from 0.7, else caution.

    Null and NaN fall to caution (Spark orders NaN above every number, so it
    is excluded explicitly).
    """
    score = _c(score)
    known = ~F.isnan(score)
    return (
        F.when(known & (score >= CRITICAL_FROM), F.lit(SEVERITY_CRITICAL))
        .when(known & (score >= WARNING_FROM), F.lit(SEVERITY_WARNING))
        .otherwise(F.lit(SEVERITY_CAUTION))
    )


def _round_half_up(x: Column) -> Column:
    return F.floor(x + F.lit(0.5)).cast("long")


def percent_label(fraction) -> Column:
    """``fraction * 100`` rounded half up, then ``%``: 0.8 -> 80%, 0.125 -> 13%.

    Null for null and non-finite input.
    """
    x = _c(fraction)
    pct = _round_half_up(x * F.lit(100.0))
    return F.when(is_finite(x), F.concat(pct.cast("string"), F.lit("%")))


def count_label(n) -> Column:
    """Count with comma thousands separators and no decimals."""
    return F.format_number(_c(n).cast("long"), 0)


def relative_time(ts, now) -> Column:
    """Age label: ``Ns ago`` below a minute (negative for future times),
    ``Nm ago`` below an hour, else ``Nh ago``; there are no days."""
    now = F.lit(now) if not isinstance(now, Column) else now
    s = F.floor((F.unix_micros(now.cast("timestamp")) - F.unix_micros(_c(ts))) / F.lit(1_000_000))
    return (
        F.when(s < 60, F.concat(s.cast("string"), F.lit("s ago")))
        .when(F.floor(s / 60) < 60, F.concat(F.floor(s / 60).cast("string"), F.lit("m ago")))
        .otherwise(F.concat(F.floor(s / 3600).cast("string"), F.lit("h ago")))
    )


def valid_reason(reason) -> Column:
    """True when ``reason`` is exactly one of the three rule names."""
    return _c(reason).isin(*REASONS)


def utc_day(ts) -> Column:
    """UTC calendar date of ``ts``, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_iso_millis(ts) -> Column:
    """``YYYY-MM-DDTHH:MM:SS.sssZ`` in UTC, whatever the session time zone."""
    utc_wall = F.to_utc_timestamp(_c(ts), F.current_timezone())
    return F.date_format(utc_wall, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
