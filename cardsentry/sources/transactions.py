"""Landed card transactions: fixed-schema reads, validation and quarantine.

A landed row is *valid* when every required field is present and the amount
is a finite number.  Strings are kept exactly as stored (no trimming or case
folding) and negative amounts (refunds) are valid.  Rows that landed twice are
identical in every column and share ``seq``; they are one arrival.  Re-sent
transactions carry the same ``transaction_id`` under a new ``seq`` and are
separate arrivals.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.functions import is_finite
from cardsentry.schemas import TRANSACTION, TRANSACTION_COLUMNS

# Required fields in schema order; the first one that fails names the problem.
_REQUIRED = ["transaction_id", "account_id", "amount", "currency", "merchant", "city", "country", "ts"]


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Landed transactions with the fixed transaction schema (no inference)."""
    return spark.read.schema(TRANSACTION).parquet(path).select(*TRANSACTION_COLUMNS)


def read_transaction_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of transactions, with the fixed schema."""
    return _landing_stream(spark, path, max_files_per_trigger).select(*TRANSACTION_COLUMNS)


def _landing_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(TRANSACTION)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_landed_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of the ``file`` every transaction is in, which reads none of their columns."""
    return _landing_stream(spark, path, max_files_per_trigger).select(F.col("_metadata.file_path").alias("file"))


def read_landed(spark: SparkSession, path: str, files: list[str]) -> DataFrame:
    """Transactions of some ``files`` of the landing folder ``path``, named as :func:`read_landed_files` does."""
    if not files:
        return spark.createDataFrame([], TRANSACTION)
    names = [re.sub(r"([\\{}\[\]*?])", r"\\\1", unquote(file)) for file in files]  # readers take names for patterns
    return spark.read.schema(TRANSACTION).option("basePath", path).parquet(*names).select(*TRANSACTION_COLUMNS)


def is_valid() -> Column:
    """Row-level validity of a landed transaction."""
    cond = is_finite("amount")
    for name in _REQUIRED:
        if name != "amount":
            cond = cond & F.col(name).isNotNull()
    return cond


def failing_field() -> Column:
    """Name of the first required field that fails, or null for a valid row."""
    expr = None
    for name in _REQUIRED:
        if name == "amount":
            check = F.col("amount").isNull()
            label = F.lit("amount")
            nonfinite = ~is_finite("amount")
            expr = (expr.when(check, label) if expr is not None else F.when(check, label))
            expr = expr.when(nonfinite, F.lit("amount_nonfinite"))
        else:
            check = F.col(name).isNull()
            expr = expr.when(check, F.lit(name)) if expr is not None else F.when(check, F.lit(name))
    return expr


def one_per_arrival(df: DataFrame) -> DataFrame:
    """Collapse rows that landed twice (identical in every column).

    ``distinct`` plans as a keys-only hash aggregate with a map-side partial
    step, so even a huge group of copies is combined before the shuffle.
    Grouping on every column (rather than ``seq`` alone, which would need
    ``first()`` over strings and a sort-based aggregate) also lets filters on
    any column, such as an account list, pass below it to the scan.
    """
    return df.distinct()


def valid_transactions(landed: DataFrame) -> DataFrame:
    """One row per distinct valid landed row, all nine columns unchanged."""
    return one_per_arrival(landed.where(is_valid())).select(*TRANSACTION_COLUMNS)


def quarantined_transactions(landed: DataFrame) -> DataFrame:
    """One row per distinct invalid landed row, with the failing field."""
    bad = landed.where(~is_valid())
    return one_per_arrival(bad).select(*TRANSACTION_COLUMNS, failing_field().alias("failing_field"))


def load_valid_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Read landed transactions and keep each valid arrival once."""
    return valid_transactions(read_transactions(spark, path))
