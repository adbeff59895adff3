"""Finding the rule thresholds that best recover known anomalies.

Trying candidates one by one would run detection once for each.  Instead every
transaction gets the last candidate that still flags it, transactions are
counted per candidate, and running totals give the result of all candidates
at once, however many there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.config import AMOUNT_ANOMALY, IMPOSSIBLE_GEO, DetectionConfig
from cardsentry.operators.ordering import with_running_sums
from cardsentry.operators.rules import amount_fires, geo_fires, z_column
from cardsentry.session import materialize

MINUTE = 60_000_000


def _f1(tp: Column, fp: Column, positives: Column) -> Column:
    """2 tp / (2 tp + fp + fn), where fn is what is left of all positives; 0 when there is nothing to count."""
    below = tp + fp + positives
    return F.when(below > 0, 2 * tp / below).otherwise(F.lit(0.0))


def last_flagging_candidates(enriched: DataFrame, labels: DataFrame, config: DetectionConfig = DetectionConfig()) -> DataFrame:
    """Per transaction id and rule: whether it is labelled, flagged at the default, and ``level``.

    Candidate ``c`` flags it if ``level`` is at most the candidate's own: for
    amounts ``-10 * z threshold``, for places the travel limit in minutes.
    ``level`` is null where no candidate does.  Re-sent transactions count once.
    """
    always = DetectionConfig(z_threshold=0.0, travel_minutes=1 << 36)
    steps = F.ceil(F.abs(z_column()) * 10) - 1  # the last multiple of a tenth that |z| exceeds
    gap = F.unix_micros("ts") - F.unix_micros("prev_ts")
    per_id = enriched.groupBy("transaction_id").agg(
        F.min(F.when(amount_fires(always) & (steps >= 1), -steps)).alias("amount_level"),
        F.min(F.when(geo_fires(always), F.greatest(F.floor(gap / MINUTE) + 1, F.lit(1)))).alias("geo_level"),
        F.coalesce(F.max(amount_fires(config)), F.lit(False)).alias("amount_default"),
        F.coalesce(F.max(geo_fires(config)), F.lit(False)).alias("geo_default"),
    )
    known = labels.groupBy("transaction_id").agg(
        F.max(F.col("kind") == "AMOUNT").alias("amount"), F.max(F.col("kind") == "GEO").alias("geo")
    )
    rules = F.array(*[
        F.struct(
            F.lit(reason).alias("reason"), F.col(f"{rule}_level").cast("long").alias("level"),
            F.coalesce(rule, F.lit(False)).alias("labelled"), F.col(f"{rule}_default").alias("default"),
        )
        for rule, reason in (("amount", AMOUNT_ANOMALY), ("geo", IMPOSSIBLE_GEO))
    ])
    return per_id.join(known, "transaction_id", "left").select("transaction_id", F.inline(rules))


def best_thresholds(enriched: DataFrame, labels: DataFrame, config: DetectionConfig = DetectionConfig()) -> DataFrame:
    """Per rule the threshold with the highest F1 (the smallest on ties), its counts, and the F1 of the default.

    Candidates are all multiples of 0.1 for the z-score and of a minute for
    the travel limit.
    """
    def count(condition):
        return F.count(F.when(condition, 1))

    levels = materialize(
        last_flagging_candidates(enriched, labels, config).groupBy("reason", "level").agg(
            count(F.col("labelled")).alias("hits"), count(~F.col("labelled")).alias("misses"),
            count(F.col("labelled") & F.col("default")).alias("default_hits"),
            count(~F.col("labelled") & F.col("default")).alias("default_misses"),
        ),
        "levels",
    )
    sums = ["hits", "misses", "default_hits", "default_misses"]
    every = levels.sparkSession.createDataFrame([(AMOUNT_ANOMALY,), (IMPOSSIBLE_GEO,)], "reason string")
    totals = every.join(levels.groupBy("reason").agg(
        *[F.sum(c).alias(f"all_{c}") for c in sums], F.max((F.col("level") == 1).cast("int")).alias("from_start")
    ), "reason", "left").fillna(0)
    # One more level before all others, which flags nothing: it stands for the candidates too strict for any transaction.
    strictest = every.select("reason", F.lit(None).cast("long").alias("level"), F.lit(0).alias("hits"), F.lit(0).alias("misses"))
    flagged = levels.where("level is not null").select("reason", "level", "hits", "misses").unionByName(strictest)
    placed = with_running_sums(flagged, [F.col("reason"), F.col("level").asc_nulls_first()], {"upto_hits": "hits", "upto_misses": "misses"})
    start = placed.where("level is null").select("reason", F.col("upto_hits").alias("_h"), F.col("upto_misses").alias("_m"))
    scored = placed.join(start, "reason").join(totals, "reason").select(
        "reason", "level",
        (F.col("upto_hits") - F.col("_h")).alias("tp"), (F.col("upto_misses") - F.col("_m")).alias("fp"),
        F.col("all_hits").alias("positives"), _f1(F.col("all_default_hits"), F.col("all_default_misses"), F.col("all_hits")).alias("default_f1"),
        "from_start",
    ).withColumn("f1", _f1(F.col("tp"), F.col("fp"), F.col("positives")))
    # If a limit of one minute flags something, no limit flags nothing.
    scored = scored.where("level is not null or from_start = 0").drop("from_start")
    return _smallest_best(scored, levels)


def _smallest_best(scored: DataFrame, levels: DataFrame) -> DataFrame:
    """The level with the highest F1, and the smallest candidate with the same result as it.

    Amount levels fall as thresholds rise, so the best one is the last of
    equals, and the smallest threshold with its result comes just after the
    next level; travel limits start at the level itself.
    """
    amount = F.col("reason") == AMOUNT_ANOMALY
    order = F.struct("f1", F.when(amount, F.coalesce("level", F.lit(-(1 << 62)))).otherwise(-F.coalesce("level", F.lit(0))))
    best = scored.groupBy("reason").agg(F.max_by(F.struct(*[c for c in scored.columns if c != "reason"]), order).alias("b")).select("reason", "b.*")
    after = levels.select("reason", F.col("level").alias("_next"))
    nearest = best.join(after, "reason").groupBy("reason").agg(
        F.min(F.when(F.col("level").isNull() | (F.col("_next") > F.col("level")), F.col("_next"))).alias("_next")
    )
    smallest = F.when(amount, (1 - F.coalesce("_next", F.lit(0))) / 10).otherwise(F.coalesce("level", F.lit(1)).cast("double"))
    return best.join(nearest, "reason", "left").select(
        "reason", smallest.alias("threshold"), "tp", "fp", (F.col("positives") - F.col("tp")).alias("fn"), "f1", "default_f1"
    )
