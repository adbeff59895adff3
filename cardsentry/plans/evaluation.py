"""Recall of the rules on transactions with injected anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.config import AMOUNT_ANOMALY, IMPOSSIBLE_GEO, DetectionConfig
from cardsentry.operators.enrich import enrich
from cardsentry.operators.rules import detect
from cardsentry.operators.synthetic import inject_anomalies
from cardsentry.schemas import TRANSACTION_COLUMNS
from cardsentry.session import materialize


def injected_recall(
    valid: DataFrame, config: DetectionConfig = DetectionConfig(),
    amount_rate: float = 0.02, geo_rate: float = 0.01, seed: int = 7,
) -> DataFrame:
    """Per rule: rows injected, injected rows caught by that rule, recall.

    The injected table is written once, since it feeds both detection and
    the label join.
    """
    injected = materialize(inject_anomalies(valid, amount_rate, geo_rate, seed), "injected")
    alerts = detect(enrich(injected.select(*TRANSACTION_COLUMNS), config), config)
    hit = alerts.groupBy("seq").agg(
        F.max(F.col("reason") == AMOUNT_ANOMALY).alias("hit_amount"),
        F.max(F.col("reason") == IMPOSSIBLE_GEO).alias("hit_geo"),
    )
    joined = injected.select("seq", "injected_amount", "injected_geo").join(hit, "seq", "left")

    def n(c):
        return F.sum(F.when(c, 1).otherwise(0)).cast("long")

    t = joined.agg(
        n(F.col("injected_amount")).alias("a_inj"),
        n(F.col("injected_amount") & F.coalesce("hit_amount", F.lit(False))).alias("a_hit"),
        n(F.col("injected_geo")).alias("g_inj"),
        n(F.col("injected_geo") & F.coalesce("hit_geo", F.lit(False))).alias("g_hit"),
    )
    rows = F.array(
        F.struct(F.lit(AMOUNT_ANOMALY).alias("reason"), F.col("a_inj").alias("injected"), F.col("a_hit").alias("caught")),
        F.struct(F.lit(IMPOSSIBLE_GEO).alias("reason"), F.col("g_inj").alias("injected"), F.col("g_hit").alias("caught")),
    )
    out = t.select(F.inline(rows))
    return out.withColumn(
        "recall", F.when(F.col("injected") > 0, F.col("caught") / F.col("injected"))
    )
