"""Labelled test sets: anomalies injected into real transactions.

Draws come from a 64-bit hash of ``(seed, purpose, seq)``, never from
``rand()``, so the same seed and input give the same rows however the data
is partitioned.  Amount anomalies get an amount in [3000, 5000); location
anomalies move the row to one of five distant cities.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.schemas import TRANSACTION_COLUMNS

# Distant places used for location anomalies: (city, country).
DISTANT_PLACES = [
    ("Tokyo", "JP"), ("Paris", "FR"), ("Sydney", "AU"), ("Dubai", "AE"), ("London", "GB"),
]
AMOUNT_LOW, AMOUNT_HIGH = 3000.0, 5000.0

_UNIT = float(1 << 53)


def uniform(seed: int, purpose: str, key: str = "seq") -> Column:
    """A repeatable draw in [0, 1) from a hash of seed, purpose and ``key``."""
    h = F.xxhash64(F.lit(seed), F.lit(purpose), F.col(key))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_UNIT)


def inject_anomalies(txns: DataFrame, amount_rate: float = 0.02, geo_rate: float = 0.01, seed: int = 7) -> DataFrame:
    """Every row of ``txns`` plus ``injected_amount`` and ``injected_geo`` flags.

    Flags are drawn independently; only flagged fields change.
    """
    amt_flag = uniform(seed, "amount-flag") < F.lit(amount_rate)
    geo_flag = uniform(seed, "geo-flag") < F.lit(geo_rate)
    cents = F.floor(uniform(seed, "amount-value") * F.lit((AMOUNT_HIGH - AMOUNT_LOW) * 100))
    new_amount = F.lit(AMOUNT_LOW) + cents / F.lit(100.0)
    places = F.array(*[F.struct(F.lit(c).alias("city"), F.lit(k).alias("country")) for c, k in DISTANT_PLACES])
    pick = F.element_at(
        places, (F.floor(uniform(seed, "geo-place") * F.lit(len(DISTANT_PLACES))) + 1).cast("int")
    )
    flagged = txns.select(*TRANSACTION_COLUMNS, amt_flag.alias("injected_amount"), geo_flag.alias("injected_geo"))
    return flagged.select(
        "transaction_id", "account_id",
        F.when(F.col("injected_amount"), new_amount).otherwise(F.col("amount")).alias("amount"),
        "currency", "merchant",
        F.when(F.col("injected_geo"), pick.getField("city")).otherwise(F.col("city")).alias("city"),
        F.when(F.col("injected_geo"), pick.getField("country")).otherwise(F.col("country")).alias("country"),
        "ts", "seq", "injected_amount", "injected_geo",
    )
