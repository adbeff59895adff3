"""Ingest landed transactions: a valid table and a quarantine, both written."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cardsentry.sources.transactions import (
    quarantined_transactions,
    read_transactions,
    valid_transactions,
)


@dataclass(frozen=True)
class IngestOutput:
    valid: str
    quarantine: str


def run_ingest(spark: SparkSession, source: str, out_dir: str) -> IngestOutput:
    """Validate ``source`` and write ``valid`` and ``quarantine`` under ``out_dir``.

    Re-running into a new folder gives the same tables: both are functions of
    the distinct landed rows only.
    """
    landed = read_transactions(spark, source)
    out = IngestOutput(valid=f"{out_dir}/valid", quarantine=f"{out_dir}/quarantine")
    valid_transactions(landed).write.mode("errorifexists").parquet(out.valid)
    quarantined_transactions(landed).write.mode("errorifexists").parquet(out.quarantine)
    return out


def read_valid(spark: SparkSession, out: IngestOutput) -> DataFrame:
    from cardsentry.schemas import TRANSACTION

    return spark.read.schema(TRANSACTION).parquet(out.valid)
