"""Readers for the datasets in a data directory, each stored as `<name>.parquet`.

Datasets with a fixed schema are read with it explicitly, which avoids inferring it from the Parquet footers.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardline.schema import (
    CLEANED_SCHEMA,
    DECLARED_SCHEMA,
    FILE_SCHEMA,
    RESPONSE_SCHEMA,
    SNAPSHOT_RECORD_SCHEMA,
)
from wardline.session import configure_session
from wardline.sources import paths


def _read_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    schema: StructType | None = None,
) -> DataFrame:
    reader = configure_session(spark).read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(paths.join(str(data_dir), f"{table_name}.parquet"))


def raw_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw records of all snapshots, with values as strings."""
    return _read_table(spark, data_dir, "raw_admissions", SNAPSHOT_RECORD_SCHEMA)


def early_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read records in the feed's legacy format, inferring the schema."""
    return _read_table(spark, data_dir, "early_admissions")


def raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the contents of a raw folder, stored as one row per file."""
    return _read_table(spark, data_dir, "raw_files", FILE_SCHEMA)


def feed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed responses, one row per request."""
    return _read_table(spark, data_dir, "feed_responses", RESPONSE_SCHEMA)


def served_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the serving table with the declared schema."""
    return _read_table(spark, data_dir, "served_admissions", DECLARED_SCHEMA)


def processed_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the processed dataset with the cleaned schema."""
    return _read_table(spark, data_dir, "processed_admissions", CLEANED_SCHEMA)
