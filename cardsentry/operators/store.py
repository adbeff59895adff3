"""Idempotent upserts into the alert store, keyed by ``alert_id``.

The merge keeps every stored row whose id has no incoming alert and adds the
incoming rows: a left-anti join on ``alert_id`` plus a union.  Both sides are
shuffled on ``alert_id``, which is unique in the store, so no key is hot.
Applying the same batch twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.functions import alert_id, valid_reason
from cardsentry.schemas import ALERT_COLUMNS


def latest_per_alert(rows: DataFrame, order: str = "seq") -> DataFrame:
    """One row per ``alert_id``: the one with the largest ``order`` value.

    A grouped ``max_by`` aggregates map-side first, so a repeated id does not
    pile up in one task.
    """
    payload = F.struct(*[c for c in ALERT_COLUMNS if c != "alert_id"], order)
    return rows.groupBy("alert_id").agg(F.max_by(payload, order).alias("_r")).select("alert_id", "_r.*")


def upsert(store: DataFrame, incoming: DataFrame) -> DataFrame:
    """The store after inserting or replacing each incoming row by ``alert_id``.

    ``incoming`` must hold at most one row per ``alert_id``.
    """
    kept = store.join(incoming.select("alert_id"), "alert_id", "left_anti")
    return kept.select(*ALERT_COLUMNS).unionByName(incoming.select(*ALERT_COLUMNS))


def store_messages(store: DataFrame, valid: DataFrame) -> DataFrame:
    """Upsert valid alert messages: the largest ``seq`` per alert id wins."""
    return upsert(store, latest_per_alert(valid, "seq"))


def derived_ids(store: DataFrame) -> DataFrame:
    """The map ``alert_id, new_id`` from every stored id to the one detection would give.

    Alerts without a transaction or a known reason keep theirs.
    """
    converts = F.col("transaction_id").isNotNull() & F.coalesce(valid_reason("reason"), F.lit(False))
    new = F.when(converts, alert_id(F.col("reason"), "transaction_id")).otherwise(F.col("alert_id"))
    return store.select("alert_id", new.alias("new_id"))


def rekeyed(store: DataFrame, ids: DataFrame) -> DataFrame:
    """The store under new ids, given their map; of alerts that come to share one, the earliest stays.

    Without a time counts as latest, and the smaller old id decides ties.  The
    survivor is picked by a grouped minimum, so many replays of one alert are
    combined before the shuffle.
    """
    first = F.struct(F.col("detected_at").isNull(), "detected_at", "alert_id")
    payload = F.struct(*[c for c in ALERT_COLUMNS if c != "alert_id"])
    merged = store.join(ids, "alert_id").groupBy("new_id").agg(F.min_by(payload, first).alias("_r"))
    return merged.select(F.col("new_id").alias("alert_id"), "_r.*").select(*ALERT_COLUMNS)
