"""Labels from the transaction producer's log, and how well rules recover them.

The producer logs one WARN line per injected anomaly:
``anomaly injected kind=<AMOUNT|GEO> txn=<uuid> account=<id> <detail>``.
Those lines are the only ground truth; malformed ones are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.config import AMOUNT_ANOMALY, IMPOSSIBLE_GEO

# A well-formed injection line; the last field is one line of free text.
INJECTION_LINE = (
    r"\Aanomaly injected kind=(AMOUNT|GEO) "
    r"txn=([0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}) "
    r"account=(\S+) ([^\r\n]+)\z"
)

# Which alert reason answers which injected kind.
REASON_FOR_KIND = {"AMOUNT": AMOUNT_ANOMALY, "GEO": IMPOSSIBLE_GEO}


def injection_labels(log: DataFrame) -> DataFrame:
    """One row per injected (transaction, kind), from its earliest log line."""
    lines = log.where((F.col("level") == "WARN") & F.col("message").rlike(INJECTION_LINE)).select(
        F.regexp_extract("message", INJECTION_LINE, 2).alias("transaction_id"),
        F.regexp_extract("message", INJECTION_LINE, 1).alias("kind"),
        F.regexp_extract("message", INJECTION_LINE, 3).alias("account_id"),
        "logged_at",
    )
    return lines.groupBy("transaction_id", "kind").agg(
        F.min_by("account_id", "logged_at").alias("account_id"),
        F.min("logged_at").alias("first_logged_at"),
    )


def rule_label_evaluation(alerts: DataFrame, labels: DataFrame, valid: DataFrame) -> DataFrame:
    """Precision and recall of the amount and geo rules against the labels.

    Everything is keyed by distinct transaction id, so the joins are
    balanced; the universe is the ids of valid transactions.
    """
    universe = valid.select("transaction_id").distinct()
    flagged = alerts.groupBy("transaction_id").agg(
        F.max(F.col("reason") == AMOUNT_ANOMALY).alias("f_amount"),
        F.max(F.col("reason") == IMPOSSIBLE_GEO).alias("f_geo"),
    )
    labelled = labels.groupBy("transaction_id").agg(
        F.max(F.col("kind") == "AMOUNT").alias("l_amount"),
        F.max(F.col("kind") == "GEO").alias("l_geo"),
    )
    ids = universe.join(flagged, "transaction_id", "left").join(labelled, "transaction_id", "left")

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    fa, fg = F.coalesce("f_amount", F.lit(False)), F.coalesce("f_geo", F.lit(False))
    la, lg = F.coalesce("l_amount", F.lit(False)), F.coalesce("l_geo", F.lit(False))
    totals = ids.agg(
        n(fa & la).alias("a_tp"), n(fa & ~la).alias("a_fp"), n(~fa & la).alias("a_fn"),
        n(fg & lg).alias("g_tp"), n(fg & ~lg).alias("g_fp"), n(~fg & lg).alias("g_fn"),
    )
    rows = F.array(
        F.struct(F.lit(AMOUNT_ANOMALY).alias("reason"), F.col("a_tp").alias("tp"),
                 F.col("a_fp").alias("fp"), F.col("a_fn").alias("fn")),
        F.struct(F.lit(IMPOSSIBLE_GEO).alias("reason"), F.col("g_tp").alias("tp"),
                 F.col("g_fp").alias("fp"), F.col("g_fn").alias("fn")),
    )
    out = totals.select(F.inline(rows))
    return out.select(
        "reason", "tp", "fp", "fn",
        F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn"))).alias("recall"),
    )
