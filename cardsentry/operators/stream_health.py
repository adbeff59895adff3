"""Load, delay and silence of landing partitions, hour by hour.

There are few partitions and each holds a large share of all records.  Nothing
here puts a partition's records in order: they are first counted per distinct
time and per distinct delay.  What one task sorts is then bounded by how finely
the clock ticks within an hour, not by the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.functions import window_start
from cardsentry.session import materialize

HOUR = 3_600_000_000
KEY = ["partition_id", "hour"]


def _whole_ms(micros):
    return F.floor(micros / 1000).cast("long")


def _silences(rows: DataFrame) -> DataFrame:
    """Records per hour, and the longest wait for one of them since the partition's last."""
    time = F.unix_micros("record_ts")
    times = rows.groupBy(*KEY, time.alias("_t")).agg(F.count("*").alias("_n"))
    waited = F.col("_t") - F.lag("_t").over(Window.partitionBy(*KEY).orderBy("_t"))
    together = F.when(F.col("_n") > 1, 0)
    hours = times.select("*", F.greatest(waited, together).alias("_wait")).groupBy(*KEY).agg(
        F.sum("_n").alias("records"), F.min("_t").alias("_first"), F.max("_t").alias("_last"), F.max("_wait").alias("_within")
    )
    before = F.col("_first") - F.lag("_last").over(Window.partitionBy("partition_id").orderBy("hour"))
    return hours.select(*KEY, "records", _whole_ms(F.greatest("_within", before)).alias("longest_silence_ms"))


def _delays(rows: DataFrame, percents: dict[str, int]) -> DataFrame:
    """Exact percentiles of each hour's delays: the smallest that at least so many percent do not exceed."""
    counted = rows.where("delay_ms is not null").groupBy(*KEY, "delay_ms").agg(F.count("*").alias("_n"))
    hour = Window.partitionBy(*KEY)
    upto = hour.orderBy("delay_ms").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = counted.select("*", F.sum("_n").over(upto).alias("_upto"), F.sum("_n").over(hour).alias("_all"))
    return placed.groupBy(*KEY).agg(*[
        F.min(F.when(F.col("_upto") * 100 >= F.col("_all") * percent, F.col("delay_ms"))).alias(name) for name, percent in percents.items()
    ])


def partition_health(records: DataFrame, landed: DataFrame) -> DataFrame:
    """One row per partition and hour of record time that holds a record.

    ``landed`` gives each record's transaction time and account, valid or not.
    Delays are null in hours where no record has a transaction time, and the
    silence is null for a partition's very first record.
    """
    sent = landed.select("seq", "ts", "account_id").distinct()
    delay = _whole_ms(F.unix_micros("record_ts") - F.unix_micros("ts"))
    rows = materialize(
        records.join(sent, "seq", "left").select(
            "partition_id", window_start("record_ts", HOUR).alias("hour"), "record_ts", "account_id", delay.alias("delay_ms")
        ), "stream-health",
    )
    accounts = rows.groupBy(*KEY).agg(F.count_distinct("account_id").alias("accounts"))
    delays = _delays(rows, {"median_delay_ms": 50, "p99_delay_ms": 99})
    return _silences(rows).join(accounts, KEY).join(delays, KEY, "left").select(
        *KEY, "records", "accounts", "median_delay_ms", "p99_delay_ms", "longest_silence_ms"
    )
