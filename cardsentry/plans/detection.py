"""Batch detection over the transaction history, with its side outputs.

``run_detection`` enriches the valid transactions once, then writes

- the alert stream (one folder per run, range-partitioned on account and
  ``seq`` so each file holds whole runs of accounts in arrival order, and a
  hot account spreads over several files), and
- the profile changelog: one running profile per transaction.

``backfill`` merges detection results into an existing alert store by
``alert_id``; because ids derive from reason and transaction, rerunning the
backfill changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cardsentry.config import DetectionConfig
from cardsentry.operators.enrich import enrich
from cardsentry.operators.profiles import running_profiles
from cardsentry.operators.rules import detect
from cardsentry.operators.store import latest_per_alert, upsert
from cardsentry.schemas import ALERT_WITH_SEQ, PROFILE
from cardsentry.session import materialize


@dataclass(frozen=True)
class DetectionOutput:
    alerts: str
    profiles: str


def run_detection(
    txns: DataFrame, out_dir: str, config: DetectionConfig = DetectionConfig(), **enrich_options
) -> DetectionOutput:
    """Detect over ``txns`` (valid, one row per arrival) and write both outputs.

    The enriched table feeds two writers, so it is written once to the
    shared folder and read back instead of being recomputed.
    """
    needed = [
        "transaction_id", "account_id", "amount", "city", "country", "ts", "seq",
        "prior_count", "prior_mean", "prior_stddev", "prev_city", "prev_country", "prev_ts",
        "late", "position", "window_start",
        "txn_count", "total_amount", "avg_amount", "stddev", "sum_squared_diff",
    ]
    # Only what the two writers read is written (no merchant text, no
    # intermediate window columns).
    enriched = materialize(enrich(txns, config, **enrich_options).select(*needed), "enriched")
    out = DetectionOutput(alerts=f"{out_dir}/alerts", profiles=f"{out_dir}/profiles")
    (
        detect(enriched, config)
        .repartitionByRange("account_id", "seq")
        .sortWithinPartitions("account_id", "seq")
        .write.mode("errorifexists")
        .parquet(out.alerts)
    )
    (
        # The enriched table is already grouped by account and ordered by seq.
        running_profiles(enriched)
        .write.mode("errorifexists")
        .parquet(out.profiles)
    )
    return out


def read_alert_output(spark: SparkSession, out: DetectionOutput) -> DataFrame:
    return spark.read.schema(ALERT_WITH_SEQ).parquet(out.alerts)


def read_profile_output(spark: SparkSession, out: DetectionOutput) -> DataFrame:
    return spark.read.schema(PROFILE).parquet(out.profiles)


def backfill(store: DataFrame, alerts: DataFrame) -> DataFrame:
    """The store after merging detection alerts; the largest ``seq`` wins per id."""
    return upsert(store, latest_per_alert(alerts, "seq"))
