"""Account spending profiles: running, current, last-seen and changelog views.

A profile holds count, total, mean, population deviation and the squared
deviation sum (Welford's M2) of an account's amounts, plus where and when the
account was last seen.  "Last" always means the largest ``seq`` (arrival
order), never the latest event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.functions import minutes_between, z_score
from cardsentry.schemas import PROFILE_COLUMNS

_VALUE_COLUMNS = [c for c in PROFILE_COLUMNS if c not in ("account_id", "seq")]


def running_profiles(enriched: DataFrame) -> DataFrame:
    """One profile per transaction, covering the account's rows up to it.

    This is the profile changelog the detector publishes: both timestamps are
    the transaction's ``ts`` and the location is the transaction's own.
    """
    return enriched.select(
        "account_id", "txn_count", "total_amount", "avg_amount", "stddev",
        F.col("ts").alias("last_updated"),
        F.col("city").alias("last_city"),
        F.col("country").alias("last_country"),
        F.col("ts").alias("last_transaction_timestamp"),
        "sum_squared_diff", "seq",
    )


def account_profiles(txns: DataFrame) -> DataFrame:
    """Current profile of every account: the running profile at its last arrival.

    A grouped aggregate with map-side partial aggregation: count, sum, mean
    and M2 merge pairwise, so a hot account is not a single task.
    """
    last = F.max_by(F.struct("city", "country", "ts", "seq"), "seq")
    agg = txns.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount").alias("total_amount"),
        F.avg("amount").alias("avg_amount"),
        F.var_pop("amount").alias("_var"),
        last.alias("_last"),
    )
    m2 = F.col("_var") * F.col("txn_count")
    return agg.select(
        "account_id", "txn_count", "total_amount", "avg_amount",
        F.sqrt(F.greatest(F.col("_var"), F.lit(0.0))).alias("stddev"),
        F.col("_last.ts").alias("last_updated"),
        F.col("_last.city").alias("last_city"),
        F.col("_last.country").alias("last_country"),
        F.col("_last.ts").alias("last_transaction_timestamp"),
        m2.alias("sum_squared_diff"),
        F.col("_last.seq").alias("seq"),
    )


def last_seen(txns: DataFrame) -> DataFrame:
    """City, country and time of each account's last arrival."""
    last = F.max_by(F.struct("city", "country", "ts", "seq"), "seq")
    return txns.groupBy("account_id").agg(last.alias("_l")).select(
        "account_id",
        F.col("_l.city").alias("last_city"),
        F.col("_l.country").alias("last_country"),
        F.col("_l.ts").alias("last_transaction_timestamp"),
        F.col("_l.seq").alias("seq"),
    )


def prior_stats(enriched: DataFrame) -> DataFrame:
    """Moments of each transaction's earlier arrivals and its z-score."""
    return enriched.where(F.col("prior_count") >= 1).select(
        "transaction_id", "account_id", "seq", "amount",
        "prior_count", "prior_mean", "prior_stddev",
        z_score("amount", "prior_mean", "prior_stddev").alias("z"),
    )


def prior_locations(enriched: DataFrame) -> DataFrame:
    """Location and time of each transaction's previous arrival, with the gap."""
    return enriched.where(F.col("prev_ts").isNotNull()).select(
        "transaction_id", "account_id", "seq", "prev_city", "prev_country", "prev_ts",
        minutes_between("prev_ts", "ts").alias("gap_minutes"),
    )


def is_tombstone():
    """A changelog record whose every value column is null deletes its key."""
    cond = F.lit(True)
    for c in _VALUE_COLUMNS:
        cond = cond & F.col(c).isNull()
    return cond


def latest_profiles(records: DataFrame) -> DataFrame:
    """The changelog read as a table: the largest-``seq`` record per account,
    dropped when that record is a tombstone.  Order is ``seq`` only."""
    latest = records.groupBy("account_id").agg(
        F.max_by(F.struct(*[c for c in PROFILE_COLUMNS if c != "account_id"]), "seq").alias("_r")
    )
    flat = latest.select("account_id", "_r.*")
    return flat.where(~is_tombstone()).select(*PROFILE_COLUMNS)


def reconcile(logged: DataFrame, computed: DataFrame) -> DataFrame:
    """Compare changelog profiles with profiles recomputed from transactions."""
    lg = logged.select("account_id", F.col("txn_count").alias("logged_count"),
                       F.col("avg_amount").alias("logged_mean"), F.lit(True).alias("_l"))
    cp = computed.select("account_id", F.col("txn_count").alias("computed_count"),
                         F.col("avg_amount").alias("computed_mean"), F.lit(True).alias("_c"))
    j = lg.join(cp, "account_id", "full_outer")
    status = (
        F.when(F.col("_l").isNotNull() & F.col("_c").isNotNull(), F.lit("both"))
        .when(F.col("_l").isNotNull(), F.lit("log_only"))
        .otherwise(F.lit("computed_only"))
    )
    return j.select(
        "account_id", status.alias("status"), "logged_count", "computed_count",
        "logged_mean", "computed_mean",
        F.when(status == "both", F.col("logged_count") == F.col("computed_count")).alias("count_match"),
    )
