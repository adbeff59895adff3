"""A fraud-probability model trained on the injected-anomaly labels.

Features use only the transaction itself and its account's earlier arrivals
(the enrichment of :mod:`cardsentry.operators.enrich`), so a score never looks
ahead.  Training is Spark MLlib logistic regression (distributed
tree-aggregation); scoring is a projection over the same features.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.session import materialize

FEATURES = [
    "log_amount", "log_z", "has_history", "country_changed", "fast_country_change",
    "new_country", "log_prior_count",
]


def features(enriched: DataFrame) -> DataFrame:
    """Model inputs per transaction; ``new_country`` means no earlier arrival
    of the account came from this country.

    The enriched rows are worked on once, where they are, and written.  A
    country's first row in a block of a cut account may have come up in an
    earlier block; those rows are few and are looked up afterwards."""
    in_block = F.row_number().over(Window.partitionBy("account_id", "block", "country").orderBy("seq"))
    gap_us = F.unix_micros("ts") - F.unix_micros("prev_ts")
    changed = F.coalesce(F.col("prev_country") != F.col("country"), F.lit(False))
    z = F.when(F.col("prior_stddev") > 0, (F.col("amount") - F.col("prior_mean")) / F.col("prior_stddev"))
    rows = materialize(enriched.select(
        "transaction_id", "account_id", "seq", "country", "block", (in_block == 1).alias("_first"),
        F.log1p(F.abs("amount")).alias("log_amount"),
        F.log1p(F.coalesce(F.abs(z), F.lit(0.0))).alias("log_z"),
        (F.col("prior_count") > 0).cast("double").alias("has_history"),
        changed.cast("double").alias("country_changed"),
        (changed & (gap_us < F.lit(3_600_000_000))).cast("double").alias("fast_country_change"),
        F.log1p(F.coalesce(F.col("prior_count"), F.lit(0))).alias("log_prior_count"),
    ), "features")
    firsts = rows.where("_first").select("account_id", "country", "block", "seq")
    cut = firsts.join(firsts.where("block > 0").select("account_id").distinct(), "account_id", "left_semi")
    earliest = F.min("seq").over(Window.partitionBy("account_id", "country"))
    again = materialize(cut.withColumn("_earliest", earliest).where("seq > _earliest").select("seq", F.lit(True).alias("_again")), "seen-countries")
    new = F.col("_first") & F.col("_again").isNull() & (F.col("has_history") > 0)
    return rows.join(again, "seq", "left").select("transaction_id", "account_id", "seq", *[
        new.cast("double").alias(c) if c == "new_country" else F.col(c) for c in FEATURES
    ])


def train(feats: DataFrame, labels: DataFrame):
    """Fit logistic regression; ``labels`` holds the labelled transaction ids."""
    from pyspark import StorageLevel
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    pos = labels.select("transaction_id").distinct().withColumn("label", F.lit(1.0))
    data = feats.join(pos, "transaction_id", "left").withColumn("label", F.coalesce("label", F.lit(0.0)))
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(data)
    # The optimiser passes over the data once per iteration; keep the
    # (narrow) training vectors cached, spilling to disk if needed.
    training = assembled.select("features", "label").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = LogisticRegression(
            maxIter=15, tol=1e-4, regParam=1e-4, featuresCol="features", labelCol="label"
        ).fit(training)
    finally:
        training.unpersist()
    return model


def model_version(model) -> str:
    coef = ",".join(f"{c:.12g}" for c in model.coefficients.toArray()) + f";{model.intercept:.12g}"
    return "logreg-" + hashlib.sha1(coef.encode()).hexdigest()[:12]


def score(model, feats: DataFrame) -> DataFrame:
    """Fraud probability per row of ``feats``."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(feats)
    out = model.transform(assembled)
    return out.select("transaction_id", "seq", vector_to_array("probability")[1].alias("score"))
