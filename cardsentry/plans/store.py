"""Batch consumption of alert messages into the alert store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsentry.operators.store import derived_ids, rekeyed, store_messages
from cardsentry.schemas import ALERT
from cardsentry.sources.alerts import (
    quarantined_messages,
    read_alert_messages,
    read_alert_store,
    valid_messages,
)


def run_store(spark: SparkSession, store_path: str, msgs_path: str, out_dir: str) -> DataFrame:
    """Quarantine invalid messages, upsert valid ones, write the new store.

    The new store goes to a new folder (Spark never overwrites a table it is
    reading); rerunning with the same messages yields the same rows.
    """
    msgs = read_alert_messages(spark, msgs_path)
    quarantined_messages(msgs).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    merged = store_messages(read_alert_store(spark, store_path), valid_messages(msgs))
    merged.write.mode("errorifexists").parquet(f"{out_dir}/store")
    return spark.read.schema(ALERT).parquet(f"{out_dir}/store")


def run_rekey(spark: SparkSession, store_path: str, out_dir: str) -> DataFrame:
    """Migrate an alert store with random ids to derived ones, so that detection replaces its alerts.

    Writes the map from old to new ids (``id_map``), for whoever refers to
    alerts by id, and the migrated ``store``, which is returned.  Migrating a
    migrated store changes nothing.
    """
    old = read_alert_store(spark, store_path)
    derived_ids(old).write.mode("errorifexists").parquet(f"{out_dir}/id_map")
    ids = spark.read.schema("alert_id string, new_id string").parquet(f"{out_dir}/id_map")
    rekeyed(old, ids).write.mode("errorifexists").parquet(f"{out_dir}/store")
    return spark.read.schema(ALERT).parquet(f"{out_dir}/store")
