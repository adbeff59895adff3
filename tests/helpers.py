"""Small input tables built inside tests."""

from __future__ import annotations

import datetime as dt

from cardsentry.schemas import ALERT, PROFILE, TRANSACTION

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def txns(spark, rows, account="acc"):
    """rows: (amount, seconds, city, country) in arrival order; seq = position."""
    data = []
    for i, r in enumerate(rows):
        amount, secs = r[0], r[1]
        city = r[2] if len(r) > 2 else "NYC"
        country = r[3] if len(r) > 3 else "US"
        data.append((f"t{i}", account, float(amount), "USD", "shop", city, country, at(secs), i + 1))
    return spark.createDataFrame(data, TRANSACTION)


def seed_profile(spark, account="acc"):
    """The externally supplied profile: 10 transactions, mean 100, deviation 10."""
    return spark.createDataFrame(
        [(account, 10, 1000.0, 100.0, 10.0, T0, "NYC", "US", T0, 1000.0, 0)], PROFILE
    )


def alerts(spark, rows):
    """rows: (alert_id, transaction_id, account_id, reason, risk_score, detected_at)."""
    return spark.createDataFrame(rows, ALERT)
