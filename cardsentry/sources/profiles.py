"""The account-profile changelog, in its old and current record schemas.

Old (version 1) records lack the optional location fields; reading both
together fills those with null, the way a schema registry resolves an older
writer schema against the current reader schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.schemas import PROFILE, PROFILE_COLUMNS, PROFILE_V1
from cardsentry.session import table


def read_profile_log(spark: SparkSession, path: str, schema=PROFILE) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def conform(df: DataFrame, schema=PROFILE) -> DataFrame:
    """``df`` in ``schema``'s columns and types; absent fields become null."""
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def conformed_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both changelog versions in the current schema, tagged with their version."""
    v1 = conform(read_profile_log(spark, table(tables_dir, "profile_log_v1"), PROFILE_V1))
    v2 = conform(read_profile_log(spark, table(tables_dir, "profile_log")))
    return v1.withColumn("schema_version", F.lit(1)).unionByName(
        v2.withColumn("schema_version", F.lit(2))
    )


def read_profile_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every changelog record, both versions, in the current schema."""
    return conformed_profiles(spark, tables_dir).select(*PROFILE_COLUMNS)
