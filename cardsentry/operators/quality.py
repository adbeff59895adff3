"""Data-quality views of landed transactions: checks, repeats and hot keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.functions import is_finite
from cardsentry.schemas import TRANSACTION_COLUMNS
from cardsentry.sources.transactions import is_valid


def _check_rows(pairs: list[tuple[str, Column]]) -> Column:
    return F.inline(F.array(*[
        F.struct(F.lit(name).alias("check"), value.cast("long").alias("rows")) for name, value in pairs
    ]))


def quality_report(landed: DataFrame) -> DataFrame:
    """Row counts of schema and content problems, one row per check.

    Three aggregates, each combined map-side: over every landed row, over
    distinct rows (copies) and over transaction ids (re-sends).
    """

    def n(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0))

    amount = F.col("amount")
    row_level = landed.agg(
        *[n(F.col(c).isNull()).alias(f"null_{c}") for c in TRANSACTION_COLUMNS],
        n(amount.isNotNull() & ~is_finite(amount)).alias("nonfinite_amount"),
        n(is_finite(amount) & (amount < 0)).alias("negative_amount"),
        n(F.col("country").isNotNull() & ~F.col("country").rlike(r"\A[A-Z]{2}\z")).alias("bad_country"),
        n(F.col("currency").isNotNull() & ~F.col("currency").rlike(r"\A[A-Z]{3}\z")).alias("bad_currency"),
    )
    names = [f"null_{c}" for c in TRANSACTION_COLUMNS] + [
        "nonfinite_amount", "negative_amount", "bad_country", "bad_currency",
    ]
    part1 = row_level.select(_check_rows([(c, F.col(c)) for c in names]))

    copies = landed.groupBy(*TRANSACTION_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    part2 = copies.agg(
        F.sum(F.col("_copies") - 1).alias("repeated_row"),
        n(~is_valid()).alias("invalid"),
    ).select(_check_rows([("repeated_row", F.col("repeated_row")), ("invalid", F.col("invalid"))]))

    resends = copies.groupBy("transaction_id").agg(F.count_distinct("seq").alias("_seqs"))
    part3 = resends.agg(F.sum(F.col("_seqs") - 1).alias("resent")).select(
        _check_rows([("resent", F.col("resent"))])
    )
    out = part1.unionByName(part2).unionByName(part3)
    return out.select("check", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))


def duplicate_transactions(landed: DataFrame) -> DataFrame:
    """Transaction ids that arrived under two or more ``seq`` values.

    ``same_payload`` compares the smallest and largest payload (every column
    but ``seq``) with null-safe equality; NaN equals NaN in Spark's ordering.
    """
    payload = F.struct(*[c for c in TRANSACTION_COLUMNS if c != "seq"])
    arrivals = landed.distinct()
    per_id = arrivals.groupBy("transaction_id").agg(
        F.count_distinct("seq").alias("arrivals"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.min(payload).alias("_lo"),
        F.max(payload).alias("_hi"),
    )
    return per_id.where(F.col("arrivals") >= 2).select(
        "transaction_id", "arrivals", "first_seq", "last_seq",
        F.col("_lo").eqNullSafe(F.col("_hi")).alias("same_payload"),
    )


def hot_accounts(valid: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Accounts holding at least ``min_share`` of all valid rows.

    Per-account counts combine map-side; the total is an uncorrelated scalar
    subquery over those counts, so the job runs as one query and the hot keys
    never gather in one task.
    """
    counts = valid.groupBy("account_id").agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows")).scalar()
    return counts.where(F.col("rows") >= F.lit(min_share) * total).select(
        "account_id", "rows", (F.col("rows") / total).alias("share")
    )
