"""Reports that clean raw records, conform them to the declared schema and check their quality."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators import cleaning, estimates, quality, records
from wardline.plans import loading
from wardline.sources import catalog, paths, scratch, tables


def clean_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all raw records as a refresh does: trim strings, cast numbers to float and parse timestamps."""
    return cleaning.clean(tables.raw_admissions(spark, data_dir))


def clean_early_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean legacy-schema records with the same rules, without adding missing columns or dropping extra ones."""
    return cleaning.clean(tables.early_admissions(spark, data_dir))


def conform_early_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform legacy-schema records to the serving table's declared schema."""
    return cleaning.conform_to_schema(
        tables.early_admissions(spark, data_dir), keep=["record_id"]
    )


def union_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union current and legacy raw records by name, keeping all columns. `layout` identifies each row's source."""
    current_df = tables.raw_admissions(spark, data_dir).select(
        F.lit("current").alias("layout"), "*"
    )
    legacy_df = tables.early_admissions(spark, data_dir).select(
        F.lit("early").alias("layout"), "*"
    )
    return cleaning.union_layouts(current_df, legacy_df)


def current_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each county and week, cast to the declared schema."""
    return records.current_records(tables.raw_admissions(spark, data_dir))


def load_declared_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a strict load into a scratch table, and return every record with its rejection reason, if any."""
    temp_folder = scratch.new_folder(spark, "load")
    namespace = f"load_{uuid.uuid4().hex}"
    catalog.ensure_namespace(spark, namespace, paths.join(temp_folder, "warehouse"))
    raw = tables.raw_admissions(spark, data_dir)
    return loading.load_with_quarantine(
        raw, f"{namespace}.admissions", paths.join(temp_folder, "quarantine")
    )


def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each field's declared and cleaned types, cast failures and precision loss."""
    return quality.type_report(tables.raw_admissions(spark, data_dir))


def check_value_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that cast successfully but violate value constraints, with one row per violation."""
    conformed_df = cleaning.conform_to_schema(
        tables.raw_admissions(spark, data_dir), keep=["record_id"]
    )
    return quality.broken_rules(conformed_df, ["record_id"])


def spot_check_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 50 raw records per state for manual review."""
    raw = tables.raw_admissions(spark, data_dir)
    return estimates.sample_by_state(
        raw.select("state", "record_id", "fips_code", "week_end_date")
    )
