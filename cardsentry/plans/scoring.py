"""Train the fraud model on injected-anomaly labels and score every transaction."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.operators.model import features, model_version, score, train
from cardsentry.sources.avro import FRAUD_SCORE_AVRO, write_avro


def run_scoring(spark: SparkSession, enriched: DataFrame, labels: DataFrame, out_dir: str) -> DataFrame:
    """Write the model under its version and the scores in the score schema.

    One score per distinct transaction id: a re-sent transaction keeps the
    score of its first arrival.
    """
    feats = features(enriched)
    model = train(feats, labels)
    version = model_version(model)
    model.write().save(f"{out_dir}/model/{version}")
    scored_at = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    scores = (
        score(model, feats)
        .groupBy("transaction_id")
        .agg(F.min_by("score", "seq").alias("score"))
        .select(
            "transaction_id", "score",
            F.lit(version).alias("model_version"),
            F.lit(scored_at).cast("timestamp").alias("scored_at"),
        )
    )
    path = f"{out_dir}/scores.avro"
    write_avro(
        scores.select(
            F.col("transaction_id").alias("transactionId"), "score",
            F.col("model_version").alias("modelVersion"), F.col("scored_at").alias("scoredAt"),
        ),
        path, FRAUD_SCORE_AVRO,
    )
    from cardsentry.sources.avro import read_avro

    back = read_avro(spark, path, FRAUD_SCORE_AVRO)
    return back.select(
        F.col("transactionId").alias("transaction_id"), "score",
        F.col("modelVersion").alias("model_version"), F.col("scoredAt").alias("scored_at"),
    )
