"""A fixed number of account buckets, each account wholly in one bucket.

The bucket is a hash of the account id modulo the bucket count, so it never
depends on the run.  Files are range-partitioned on (bucket, account, seq):
each file holds runs of whole accounts in arrival order, and a hot account
spans several consecutive files of its bucket instead of one huge task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def bucket_of(account: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(account), F.lit(buckets)).cast("int")


def write_buckets(txns: DataFrame, out: str, buckets: int = 12) -> None:
    """One folder per bucket; inside it, rows sorted by account then ``seq``."""
    (
        txns.withColumn("bucket", bucket_of(F.col("account_id"), buckets))
        .repartitionByRange("bucket", "account_id", "seq")
        .sortWithinPartitions("bucket", "account_id", "seq")
        .write.mode("errorifexists")
        .partitionBy("bucket")
        .parquet(out)
    )


def read_buckets(spark: SparkSession, out: str) -> DataFrame:
    from cardsentry.schemas import TRANSACTION

    schema = T.StructType(TRANSACTION.fields + [T.StructField("bucket", T.IntegerType())])
    return spark.read.schema(schema).parquet(out)
