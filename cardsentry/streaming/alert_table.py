"""The alert table behind the continuous store: a bucketed base and the updates since.

Every micro-batch adds its upserts to an update log.  Once ``fold_every``
batches are waiting there, they are folded into a new version of the base, so
a reader never has more than that many batches to resolve, however long the
stream has run.  Rows are kept in buckets of their id, and a lookup by id reads
only the buckets it needs.

A version is written to a hidden folder and then moved into place whole, along
with the last batch of each query that it holds.  A stop in between leaves the
table as it was.  Older versions stay for those still reading them; they and
the batches of the log that every subscriber has read may be deleted by hand.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry.schemas import ALERT_COLUMNS, ALERT_WITH_SEQ
from cardsentry.sources.alerts import read_alert_store
from cardsentry.streaming.sinks import folders, move_into_place, read_appended, written_batches

# Part of the stored layout: another number needs a table written anew.
BUCKETS = 64
STORED = T.StructType([*ALERT_WITH_SEQ.fields, T.StructField("bucket", T.IntegerType())])
HOLDS = "query string, last_batch long"


def _bucket() -> Column:
    return F.pmod(F.hash("alert_id"), F.lit(BUCKETS)).alias("bucket")


def _newest_version(spark: SparkSession, store_dir: str) -> tuple[int, str | None]:
    """Number and folder of the newest version; (0, None) before the first."""
    found = [(int(path.rsplit("/version=", 1)[1].split("-")[0]), path) for path in folders(spark, f"{store_dir}/base/version=*")]
    return max(found, default=(0, None))


def _waiting(spark: SparkSession, store_dir: str, version: str | None) -> tuple[list[str], dict[str, int]]:
    """Folders of the batches that a version does not hold, and the last batch of each query."""
    # One row per query that ever wrote here.
    held = dict(spark.read.schema(HOLDS).parquet(f"{version}/holds").collect()) if version else {}
    paths, last = [], dict(held)
    for path, query, batch in written_batches(spark, f"{store_dir}/updates"):
        if batch > held.get(query, -1):
            paths.append(path)
        last[query] = max(batch, last.get(query, -1))
    return paths, last


def _resolved(rows: DataFrame) -> DataFrame:
    """One row per id: the one with the largest ``seq``; rows without one were there before the stream."""
    payload = F.struct(*[c for c in ALERT_WITH_SEQ.names if c != "alert_id"])
    best = rows.groupBy("bucket", "alert_id").agg(F.max_by(payload, F.coalesce("seq", F.lit(-(2**63)))).alias("_r"))
    return best.select("alert_id", "_r.*", "bucket")


def _table(spark: SparkSession, start: str, store_dir: str, version: str | None, waiting: list[str], ids: DataFrame | None = None) -> DataFrame:
    if version:
        base = spark.read.schema(STORED).parquet(f"{version}/rows")
        if ids is not None:
            wanted = [row.bucket for row in ids.select(_bucket()).distinct().collect()]  # at most BUCKETS numbers
            base = base.where(F.col("bucket").isin(wanted))
    else:
        base = read_alert_store(spark, start).select(*ALERT_COLUMNS, F.lit(None).cast("long").alias("seq"), _bucket())
    parts = [base]
    if waiting:
        parts.append(read_appended(spark, f"{store_dir}/updates", ALERT_WITH_SEQ, waiting).select(*ALERT_WITH_SEQ.names, _bucket()))
    if ids is not None:
        parts = [part.join(ids.select("alert_id"), "alert_id", "left_semi").select(*STORED.names) for part in parts]
    return _resolved(parts[0].unionByName(parts[1])) if waiting else parts[0]


def read_alert_table(spark: SparkSession, start: str, store_dir: str, ids: DataFrame | None = None) -> DataFrame:
    """The table now, with the ``seq`` of the message each row came from (null for rows of ``start``).

    ``start`` is the table that the stream began with; it is not read any more
    once a version exists.  With ``ids``, only rows with one of their ``alert_id``.
    """
    _, version = _newest_version(spark, store_dir)
    waiting, _ = _waiting(spark, store_dir, version)
    return _table(spark, start, store_dir, version, waiting, ids).select(*ALERT_WITH_SEQ.names)


def fold_updates(spark: SparkSession, start: str, store_dir: str, fold_every: int = 1) -> bool:
    """Write a new version of the base if at least ``fold_every`` batches wait; whether it did."""
    number, version = _newest_version(spark, store_dir)
    waiting, last = _waiting(spark, store_dir, version)
    if len(waiting) < max(fold_every, 1):
        return False
    part = f"{store_dir}/base/_writing/{uuid.uuid4().hex}"
    rows = _table(spark, start, store_dir, version, waiting)
    # Dealt by bucket, so that each is one file; ids are unique, so buckets are even.
    rows.repartition(BUCKETS, "bucket").sortWithinPartitions("bucket", "alert_id").write.partitionBy("bucket").parquet(f"{part}/rows")
    spark.createDataFrame(list(last.items()), HOLDS).coalesce(1).write.parquet(f"{part}/holds")
    # Two queries may fold at the same time; both versions are whole, and either will do.
    move_into_place(spark, part, f"{store_dir}/base/version={number + 1}-{uuid.uuid4().hex}")
    return True
