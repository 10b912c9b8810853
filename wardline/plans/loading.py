"""Load operations other than a full refresh: table provisioning, strict load, upsert and backfill."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from wardline.functions import values
from wardline.operators import cleaning, records
from wardline.schema import ADMISSIONS, CLEANED_SCHEMA, DECLARED_SCHEMA, FIELDS
from wardline.session import small_tasks
from wardline.sources import catalog, datasets, scratch

WEEKLY_SCHEMA = StructType([*CLEANED_SCHEMA, StructField("week", DateType())])
_MERGED_SCHEMA = StructType([*DECLARED_SCHEMA, StructField("week", DateType())])


def provision_table(spark: SparkSession, table: str) -> DataFrame:
    """Recreate the serving table as an empty table with the declared schema, and describe its columns."""
    return catalog.describe_columns(
        catalog.recreate_table(spark, table, DECLARED_SCHEMA)
    )


def load_with_quarantine(
    raw: DataFrame, table: str, quarantine_folder: str
) -> DataFrame:
    """Overwrite the table with the raw records that pass validation, and quarantine the rest.

    The quarantine stores each rejected record's ID, rejection reason and raw text. Returns all records
    cast to the declared schema, with `rejected_for` null for those that were loaded.
    """
    validated_df = scratch.materialize(
        cleaning.validate_records(raw, keep=["record_id"]), "screened"
    )
    rejected_df = validated_df.filter("rejected_for IS NOT NULL")
    datasets.replace(
        rejected_df.select("record_id", "rejected_for", "raw.*"), quarantine_folder
    )
    catalog.publish(validated_df.filter("rejected_for IS NULL").select(*FIELDS), table)
    return validated_df.drop("raw")


def _materialize_merge(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    with small_tasks(existing_df, incoming_df):
        return scratch.materialize(
            records.merge_records(existing_df, incoming_df), "merged"
        )


def upsert(incoming_df: DataFrame, table: str) -> DataFrame:
    """Upsert raw snapshots into the serving table, and return its rows with `week` and `outcome`.

    Reads only the new snapshots, not the raw history. The first upsert rewrites the table, whatever its
    schema, with one row per county and week, partitioned by an added `week` column. Later upserts merge
    only the incoming weeks and overwrite only the changed partitions. An interrupted upsert is safe to rerun.
    """
    spark = incoming_df.sparkSession
    weekly_dataset, is_partitioned = catalog.get_weekly_dataset(
        spark, table, _MERGED_SCHEMA
    )
    if not is_partitioned:
        existing_df = spark.table(table)
        if existing_df.dtypes != [
            (field.name, field.dataType.simpleString()) for field in DECLARED_SCHEMA
        ]:
            existing_df = cleaning.conform_to_schema(existing_df)
        merged_df = _materialize_merge(existing_df, incoming_df)
        datasets.replace(merged_df.to(_MERGED_SCHEMA), weekly_dataset.folder, ["week"])
        catalog.serve_weekly_store(weekly_dataset, table)
        return merged_df

    weekly_dataset.recover()
    is_incoming_week = datasets.week_filter(
        datasets.collect_distinct_weeks(records.with_record_key(incoming_df))
    )
    merged_df = _materialize_merge(
        weekly_dataset.read().filter(is_incoming_week).drop("week"), incoming_df
    )
    if changed_weeks := datasets.collect_distinct_weeks(
        merged_df.filter("outcome <> 'kept'")
    ):
        weekly_dataset.replace_weeks(
            merged_df.filter(datasets.week_filter(changed_weeks))
        )
    catalog.register_week_partitions(spark, table)
    return merged_df.unionByName(
        weekly_dataset.read()
        .filter(~is_incoming_week)
        .withColumn("outcome", F.lit("kept"))
    )


def write_partitioned_by_week(cleaned_df: DataFrame, folder: str) -> None:
    """Overwrite `folder` with cleaned rows partitioned by week. Rows without a week go to the null partition."""
    datasets.replace(
        cleaned_df.withColumn("week", records.parse_week(cleaned_df)).to(WEEKLY_SCHEMA),
        folder,
        ["week"],
    )


def backfill(raw: DataFrame, folder: str) -> DataFrame:
    """Overwrite only the week partitions that are present in the raw records.

    Reads the dataset back and returns one row per week with its counts and a `replaced` flag.
    """
    dated_df = raw.withColumn("week", records.parse_week(raw)).filter(
        "week IS NOT NULL"
    )
    datasets.replace_partitions(
        cleaning.clean(dated_df).select(*WEEKLY_SCHEMA.names), folder, "week"
    )
    stored_df = datasets.read(raw.sparkSession, folder, WEEKLY_SCHEMA)
    weekly_counts_df = stored_df.groupBy("week").agg(
        F.count("*").alias("total_rows"),
        F.count_distinct(values.trimmed("fips_code")).alias("counties"),
        F.count_if(F.isnull(ADMISSIONS)).alias("null_admissions"),
    )
    return weekly_counts_df.withColumn(
        "replaced", datasets.week_filter(datasets.collect_distinct_weeks(dated_df))
    )
