"""Named jobs over a folder of tables.

Each function takes a ``SparkSession`` and the folder holding the Parquet
tables (``card_txns``, ``profile_log``, ``profile_log_v1``, ``alert_store``,
``alert_msgs``, ``injection_log``, ``txn_records``) and returns the job's result as a
DataFrame.  Jobs that must write (ingest, detection, partitioned layouts,
Avro exports, stores) write under a fresh folder of the shared checkpoint
folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.config import DetectionConfig
from cardsentry.operators import alert_queries as aq
from cardsentry.operators import profiles as prof
from cardsentry.operators import rules
from cardsentry.operators import velocity as vel
from cardsentry.operators.enrich import enrich
from cardsentry.plans.detection import backfill, read_alert_output, run_detection
from cardsentry.plans.ingest import read_valid, run_ingest
from cardsentry.schemas import PROFILE
from cardsentry.session import new_run_dir, table
from cardsentry.sources.alerts import invalid_messages, read_alert_messages, read_alert_store
from cardsentry.sources.profiles import conformed_profiles, read_profile_records
from cardsentry.sources.transactions import load_valid_transactions, read_transactions

DEFAULTS = DetectionConfig()
REPORT_TIME = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_valid_transactions(spark, table(tables_dir, "card_txns"))


def _landed_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_transactions(spark, table(tables_dir, "card_txns")).select("account_id", "seq")


def _enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich(_valid(spark, tables_dir), DEFAULTS, sizing=_landed_keys(spark, tables_dir))


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_alert_store(spark, table(tables_dir, "alert_store"))


# ----------------------------------------------------------------- ingestion

def ingest_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid transactions, each arrival once; invalid rows go to a quarantine."""
    out = run_ingest(spark, table(tables_dir, "card_txns"), new_run_dir(spark, "ingest"))
    return read_valid(spark, out)


# ------------------------------------------------------------------ profiles

def prior_stats(spark, tables_dir):
    return prof.prior_stats(_enriched(spark, tables_dir))


def prior_locations(spark, tables_dir):
    return prof.prior_locations(_enriched(spark, tables_dir))


def running_profiles(spark, tables_dir):
    """Profile after every transaction, published to the profile changelog."""
    path = f"{new_run_dir(spark, 'profiles')}/profiles"
    prof.running_profiles(_enriched(spark, tables_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.schema(PROFILE).parquet(path)


def account_profiles(spark, tables_dir):
    return prof.account_profiles(_valid(spark, tables_dir))


def last_seen_locations(spark, tables_dir):
    return prof.last_seen(_valid(spark, tables_dir))


def latest_profiles(spark, tables_dir):
    return prof.latest_profiles(read_profile_records(spark, tables_dir))


def conform_profile_versions(spark, tables_dir):
    return conformed_profiles(spark, tables_dir)


def profile_reconciliation(spark, tables_dir):
    logged = prof.latest_profiles(read_profile_records(spark, tables_dir))
    return prof.reconcile(logged, prof.account_profiles(_valid(spark, tables_dir)))


# --------------------------------------------------------------------- rules

def amount_alerts(spark, tables_dir):
    return rules.amount_alerts(_enriched(spark, tables_dir), DEFAULTS)


def geo_alerts(spark, tables_dir):
    return rules.geo_alerts(_enriched(spark, tables_dir), DEFAULTS)


def velocity_alerts(spark, tables_dir):
    return rules.velocity_alerts(_enriched(spark, tables_dir), DEFAULTS)


def velocity_counts(spark, tables_dir):
    return vel.velocity_counts(_enriched(spark, tables_dir))


def busy_windows(spark, tables_dir):
    return vel.busy_windows(vel.velocity_counts(_enriched(spark, tables_dir)), DEFAULTS.velocity_threshold)


def velocity_window_positions(spark, tables_dir):
    return vel.window_positions(_enriched(spark, tables_dir))


def late_transactions(spark, tables_dir):
    return vel.late_transactions(_enriched(spark, tables_dir))


def account_velocity_peaks(spark, tables_dir):
    counts = vel.velocity_counts(_enriched(spark, tables_dir))
    return vel.velocity_peaks(counts, DEFAULTS.velocity_threshold)


def detect_alerts(spark, tables_dir):
    """All three rules; writes the alert stream and the profile changelog."""
    out = run_detection(_valid(spark, tables_dir), new_run_dir(spark, "detect"), DEFAULTS,
                        sizing=_landed_keys(spark, tables_dir))
    return read_alert_output(spark, out)


def multi_reason_transactions(spark, tables_dir):
    from cardsentry.operators.alert_views import multi_reason

    return multi_reason(rules.detect(_enriched(spark, tables_dir), DEFAULTS))


def backfill_alerts(spark, tables_dir):
    """Re-run detection over the history and merge it into the alert store."""
    alerts = rules.detect(_enriched(spark, tables_dir), DEFAULTS)
    return backfill(_store(spark, tables_dir), alerts)


def hot_accounts(spark, tables_dir):
    from cardsentry.operators.quality import hot_accounts as hot

    return hot(_valid(spark, tables_dir))


# --------------------------------------------------------------- alert store

def account_alert_totals(spark, tables_dir):
    return aq.account_alert_totals(_store(spark, tables_dir))


def page_info(spark, tables_dir):
    return aq.page_info(_store(spark, tables_dir), 20)


def alert_page(spark, tables_dir):
    return aq.page_alerts(_store(spark, tables_dir), page=3, size=20)


def sorted_alerts(spark, tables_dir):
    return aq.sort_alerts(_store(spark, tables_dir), "detected_at", True)


def latest_alerts(spark, tables_dir):
    return aq.latest_alerts(_store(spark, tables_dir), 50)


def account_drilldown(spark, tables_dir):
    return aq.account_drilldown(
        _store(spark, tables_dir), "account_1", reason="AMOUNT_ANOMALY", min_risk=50,
        by="risk_score", descending=True,
    )


def severity_counts(spark, tables_dir):
    return aq.severity_counts(_store(spark, tables_dir))


def account_alerts(spark, tables_dir):
    return aq.alerts_for_account(_store(spark, tables_dir), "account_1")


def reason_alerts(spark, tables_dir):
    return aq.alerts_for_reason(_store(spark, tables_dir), "IMPOSSIBLE_GEO")


def min_risk_alerts(spark, tables_dir):
    return aq.alerts_min_risk(_store(spark, tables_dir), 70)


def alert_report(spark, tables_dir):
    return aq.alert_report(_store(spark, tables_dir), REPORT_TIME)


def reason_counts(spark, tables_dir):
    return aq.reason_counts(_store(spark, tables_dir))


def alert_total(spark, tables_dir):
    return aq.alert_total(aq.reason_counts(_store(spark, tables_dir)))


def reason_shares(spark, tables_dir):
    return aq.reason_shares(aq.reason_counts(_store(spark, tables_dir)))


def replayed_alerts(spark, tables_dir):
    return aq.replayed_alerts(_store(spark, tables_dir))


def orphan_alerts(spark, tables_dir):
    return aq.orphan_alerts(_store(spark, tables_dir), read_transactions(spark, table(tables_dir, "card_txns")))


def account_risk_summary(spark, tables_dir):
    return aq.account_risk_summary(_store(spark, tables_dir))


def daily_reason_counts(spark, tables_dir):
    return aq.daily_reason_counts(_store(spark, tables_dir))


def top_alerted_accounts(spark, tables_dir):
    return aq.top_alerted_accounts(_store(spark, tables_dir), 10)


def approx_distinct_alerted_accounts(spark, tables_dir):
    return aq.approx_alerted_accounts(_store(spark, tables_dir))


# ------------------------------------------------------------ alert messages

def validate_alert_msgs(spark, tables_dir):
    return invalid_messages(read_alert_messages(spark, table(tables_dir, "alert_msgs")))


def store_alerts(spark, tables_dir):
    """Upsert valid alert messages into the store; invalid ones are quarantined."""
    from cardsentry.plans.store import run_store

    return run_store(spark, table(tables_dir, "alert_store"), table(tables_dir, "alert_msgs"),
                     new_run_dir(spark, "store"))


# ------------------------------------------------------------------- quality

def transaction_quality_report(spark, tables_dir):
    from cardsentry.operators.quality import quality_report

    return quality_report(read_transactions(spark, table(tables_dir, "card_txns")))


def duplicate_transactions(spark, tables_dir):
    from cardsentry.operators.quality import duplicate_transactions as dups

    return dups(read_transactions(spark, table(tables_dir, "card_txns")))


# ------------------------------------------------------- changelog profiles

def snapshot_profile_alerts(spark, tables_dir):
    """Amount and geo rules against the latest changelog profile of each account."""
    from cardsentry.operators.asof import snapshot_alerts

    snapshot = prof.latest_profiles(read_profile_records(spark, tables_dir))
    return snapshot_alerts(_valid(spark, tables_dir), snapshot, DEFAULTS)


def asof_profile_alerts(spark, tables_dir):
    """Amount and geo rules against the changelog profile as of each transaction."""
    from cardsentry.operators.asof import asof_alerts

    records = read_profile_records(spark, tables_dir)
    landed = read_transactions(spark, table(tables_dir, "card_txns"))
    sizing = landed.select("account_id", F.unix_micros("ts").alias("_t")).unionByName(
        records.select("account_id", F.unix_micros("last_updated").alias("_t"))
    )
    return asof_alerts(_valid(spark, tables_dir), records, DEFAULTS, sizing=sizing)


# ------------------------------------------------------------ layouts and I/O

def partition_transactions(spark, tables_dir):
    """Valid transactions written into 12 account buckets, read back."""
    from cardsentry.plans.partitioning import read_buckets, write_buckets

    out = new_run_dir(spark, "buckets")
    write_buckets(_valid(spark, tables_dir), out, 12)
    return read_buckets(spark, out).select("transaction_id", "account_id", "seq", "bucket")


def transactions_avro_roundtrip(spark, tables_dir):
    from cardsentry.sources.avro import roundtrip_transactions

    return roundtrip_transactions(spark, _valid(spark, tables_dir), new_run_dir(spark, "avro"))


def export_alerts_avro(spark, tables_dir):
    from cardsentry.sources.avro import export_alerts

    return export_alerts(spark, _store(spark, tables_dir), new_run_dir(spark, "alerts-avro"))


def alerts_to_json(spark, tables_dir):
    from cardsentry.sources.jsonio import alerts_to_json as to_json

    return to_json(_store(spark, tables_dir))


def alerts_from_json(spark, tables_dir):
    """Typed alerts from JSON payloads; payloads that do not parse are written to ``rejects``."""
    from cardsentry.sources.jsonio import alerts_to_json as to_json
    from cardsentry.sources.jsonio import import_alerts

    return import_alerts(to_json(_store(spark, tables_dir)), f"{new_run_dir(spark, 'import')}/rejects")


# ------------------------------------------------------- labels and models

def _labels(spark, tables_dir):
    from cardsentry.operators.labels import injection_labels as parse
    from cardsentry.schemas import INJECTION_LOG

    return parse(spark.read.schema(INJECTION_LOG).parquet(table(tables_dir, "injection_log")))


def injection_labels(spark, tables_dir):
    return _labels(spark, tables_dir)


def rule_label_evaluation(spark, tables_dir):
    from cardsentry.operators.labels import rule_label_evaluation as evaluate

    valid = _valid(spark, tables_dir)
    alerts = rules.detect(enrich(valid, DEFAULTS, sizing=_landed_keys(spark, tables_dir)), DEFAULTS)
    return evaluate(alerts, _labels(spark, tables_dir), valid)


def inject_anomalies(spark, tables_dir):
    from cardsentry.operators.synthetic import inject_anomalies as inject

    return inject(_valid(spark, tables_dir), 0.02, 0.01, 7)


def injected_recall(spark, tables_dir):
    """Inject anomalies into the valid transactions, detect, and report recall."""
    from cardsentry.plans.evaluation import injected_recall as recall

    return recall(_valid(spark, tables_dir), DEFAULTS, amount_rate=0.02, geo_rate=0.01, seed=7)


def approx_amount_quantiles(spark, tables_dir):
    from cardsentry.operators.sketches import amount_quantiles

    return amount_quantiles(_valid(spark, tables_dir))


def fraud_scores(spark, tables_dir):
    from cardsentry.plans.scoring import run_scoring

    enriched = _enriched(spark, tables_dir)
    return run_scoring(spark, enriched, _labels(spark, tables_dir), new_run_dir(spark, "scores"))


# ------------------------------------------------------------- rule tuning

def account_alert_rates(spark, tables_dir):
    """Alerts per rule and per 1,000 valid arrivals, for every account."""
    from cardsentry.operators.detection_views import account_alert_rates as rates

    valid = _valid(spark, tables_dir)
    alerts = rules.detect(enrich(valid, DEFAULTS, sizing=_landed_keys(spark, tables_dir)), DEFAULTS)
    return rates(valid, alerts)


def geo_alert_corridors(spark, tables_dir):
    """Country pairs behind location alerts, with alert and account counts."""
    from cardsentry.operators.detection_views import geo_corridors

    enriched = _enriched(spark, tables_dir)
    return geo_corridors(enriched, DEFAULTS)


def account_alert_rate(spark, tables_dir):
    """Alerts per 1,000 transactions of every account under every rule, ranked."""
    from cardsentry.operators.detection_views import noisiest_accounts

    return noisiest_accounts(_valid(spark, tables_dir), rules.detect(_enriched(spark, tables_dir), DEFAULTS))


def tune_rule_thresholds(spark, tables_dir):
    """The z-score threshold and travel limit that best recover the injected anomalies."""
    from cardsentry.operators.tuning import best_thresholds

    return best_thresholds(_enriched(spark, tables_dir), _labels(spark, tables_dir), DEFAULTS)


# ------------------------------------------------------------ other clocks

def _in_partitions(spark, tables_dir):
    from cardsentry.operators.clocks import with_partitions
    from cardsentry.schemas import STREAM_RECORD

    records = spark.read.schema(STREAM_RECORD).parquet(table(tables_dir, "txn_records"))
    return with_partitions(_valid(spark, tables_dir), records)


def velocity_alerts_by_partition_clock(spark, tables_dir):
    """Velocity alerts when an account's transactions can be made late by others of its partition."""
    from cardsentry.operators.clocks import velocity_alerts_by_clock

    return velocity_alerts_by_clock(_in_partitions(spark, tables_dir), "partition_id", DEFAULTS)


def velocity_clock_comparison(spark, tables_dir):
    """Late rows and velocity alerts under payload time per account, per partition, and record time."""
    from cardsentry.operators.clocks import compare_clocks

    return compare_clocks(_in_partitions(spark, tables_dir), DEFAULTS)


# ---------------------------------------------------- care of the alert store

def alert_incidents(spark, tables_dir):
    """Stored alerts of an account less than half an hour apart, as one case each."""
    from cardsentry.operators.incidents import alert_incidents as incidents

    return incidents(_store(spark, tables_dir), gap_minutes=30)


def rekey_alert_store(spark, tables_dir):
    """The alert store under derived ids, replays merged; the id map is written beside it."""
    from cardsentry.plans.store import run_rekey

    return run_rekey(spark, table(tables_dir, "alert_store"), new_run_dir(spark, "rekey"))


def alert_reconciliation(spark, tables_dir):
    """Stored alerts against those that the rules raise over the history now."""
    from cardsentry.operators.detection_views import reconcile_alerts

    landed = read_transactions(spark, table(tables_dir, "card_txns"))
    return reconcile_alerts(_store(spark, tables_dir), rules.detect(_enriched(spark, tables_dir), DEFAULTS), landed)


def alert_evidence(spark, tables_dir):
    """Every stored alert with its transaction and the account's history at that moment."""
    from cardsentry.operators.evidence import alert_evidence as evidence

    return evidence(_store(spark, tables_dir), _enriched(spark, tables_dir))


# ------------------------------------------------------ looking into fraud

def compromised_merchants(spark, tables_dir):
    """Merchants by how often their customers raise an alert within a week of the first visit."""
    from cardsentry.operators.merchants import compromised_merchants as merchants

    return merchants(_valid(spark, tables_dir), rules.detect(_enriched(spark, tables_dir), DEFAULTS))


def fraud_features(spark, tables_dir):
    """The feature table for fraud models, written and read back."""
    from cardsentry.operators.feature_table import fraud_features as features
    from cardsentry.session import materialize

    return materialize(features(_enriched(spark, tables_dir), _labels(spark, tables_dir)), "fraud-features")


def partition_health(spark, tables_dir):
    """Records, delays and the longest silence of every landing partition, hour by hour."""
    from cardsentry.operators.stream_health import partition_health as health
    from cardsentry.schemas import STREAM_RECORD

    records = spark.read.schema(STREAM_RECORD).parquet(table(tables_dir, "txn_records"))
    return health(records, read_transactions(spark, table(tables_dir, "card_txns")))
