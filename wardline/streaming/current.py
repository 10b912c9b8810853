"""Maintain the latest record per county and week, and the state totals and alerts derived from those records.

Revisions can arrive months late, so this state can never be evicted. It is therefore stored in a dataset
partitioned by week rather than in executor memory, and each batch rewrites only the affected partitions.
Selecting the latest record is order-independent and idempotent,
so late data and replayed batches are handled safely.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import BooleanType, DateType, LongType, StringType, TimestampType

from wardline.operators import records, trends
from wardline.operators.cleaning import conform_to_schema
from wardline.operators.ranking import first_per_group
from wardline.schema import ADMISSIONS, BEDS, DECLARED_TYPES, LEVEL, build_schema
from wardline.sources import datasets, paths
from wardline.sources.datasets import WeeklyDataset

_PAYLOAD_SCHEMA = build_schema(
    {
        name: DECLARED_TYPES[name]
        for name in ("fips_code", "state", "county", ADMISSIONS, BEDS, LEVEL)
    }
)
_VERSION_COLUMN_TYPES = {
    "week": DateType(),
    "record_id": LongType(),
    "snapshot_at": TimestampType(),
}

RECORD_SCHEMA = build_schema(
    {
        **_VERSION_COLUMN_TYPES,
        **{field.name: field.dataType for field in _PAYLOAD_SCHEMA},
    }
)
TOTALS_SCHEMA = build_schema(
    {
        "state": StringType(),
        "week": DateType(),
        "counties": LongType(),
        "admissions": LongType(),
        "updated_at": TimestampType(),
    }
)
ALERT_SCHEMA = build_schema(
    {
        "fips_code": StringType(),
        "week": DateType(),
        "state": StringType(),
        "previous_level": StringType(),
        "record_id": LongType(),
        "standing": BooleanType(),
    }
)

# Called after each upsert with the job's folder, the updated weeks and all current records for those weeks.
PostUpsertHook = Callable[[str, set[int], DataFrame], None]


def _get_records_dataset(spark: SparkSession, folder: str) -> WeeklyDataset:
    return WeeklyDataset(spark, paths.join(folder, "records"), RECORD_SCHEMA)


def _get_alerts_dataset(spark: SparkSession, folder: str) -> WeeklyDataset:
    return WeeklyDataset(spark, paths.join(folder, "alerts"), ALERT_SCHEMA)


def _build_upsert_writer(
    raw_df: DataFrame,
    folder: str,
    checkpoint_dir: str,
    post_upsert_hook: PostUpsertHook | None = None,
) -> DataStreamWriter:
    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        records_dataset = _get_records_dataset(batch_df.sparkSession, folder)
        records_dataset.recover()
        updates_df = conform_to_schema(
            records.get_latest_records(batch_df),
            _PAYLOAD_SCHEMA,
            keep=_VERSION_COLUMN_TYPES,
        ).persist()
        try:
            weeks = datasets.collect_distinct_weeks(updates_df)
            if not weeks:
                return
            existing_df = records_dataset.read().filter(datasets.week_filter(weeks))
            merged_df = records_dataset.replace_weeks(
                records.get_latest_records(existing_df.unionByName(updates_df))
            )
        finally:
            updates_df.unpersist()
        if post_upsert_hook:
            post_upsert_hook(folder, weeks, merged_df)

    keyed_df = records.with_record_key(raw_df).select(*RECORD_SCHEMA.names)
    return keyed_df.writeStream.foreachBatch(upsert_batch).option(
        "checkpointLocation", checkpoint_dir
    )


def maintain_current_records(
    raw_df: DataFrame, folder: str, checkpoint_dir: str
) -> DataStreamWriter:
    """Upsert a stream of raw records into a table with one record per county and week."""
    return _build_upsert_writer(raw_df, folder, checkpoint_dir)


def read_current_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current records with their admission count and inpatient bed utilization."""
    records_df = (
        _get_records_dataset(spark, folder)
        .read()
        .withColumnsRenamed({ADMISSIONS: "admissions", BEDS: "beds"})
    )
    return records_df.select(
        *records.RECORD_KEY,
        "record_id",
        "snapshot_at",
        "state",
        "county",
        "admissions",
        "beds"
    )


def _update_totals(folder: str, _weeks: set[int], current: DataFrame) -> None:
    totals_df = current.groupBy("state", "week").agg(
        F.count("*").alias("counties"),
        F.sum(ADMISSIONS).alias("admissions"),
        F.max("snapshot_at").alias("updated_at"),
    )
    datasets.replace_partitions(totals_df, paths.join(folder, "totals"), "week")


def maintain_state_totals(
    raw_df: DataFrame, folder: str, checkpoint_dir: str
) -> DataStreamWriter:
    """Maintain weekly totals per state. A revision replaces the previous count instead of adding to it."""
    return _build_upsert_writer(raw_df, folder, checkpoint_dir, _update_totals)


def read_state_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Read the state totals, each with the timestamp of its latest contributing snapshot."""
    return datasets.read(spark, paths.join(folder, "totals"), TOTALS_SCHEMA)


def _update_alerts(folder: str, weeks: set[int], current: DataFrame) -> None:
    # An update can affect alerts in its own week and the next, and each of those depends on its previous week.
    affected_weeks = weeks | {week + 7 for week in weeks}
    required_weeks = affected_weeks | {week - 7 for week in weeks}
    spark = current.sparkSession
    alerts_dataset = _get_alerts_dataset(spark, folder)
    alerts_dataset.recover()
    records_df = (
        _get_records_dataset(spark, folder)
        .read()
        .filter(datasets.week_filter(required_weeks))
    )
    active_alerts_df = trends.find_rises_to_high(records_df).withColumn(
        "standing", F.lit(True)
    )
    previous_alerts_df = alerts_dataset.read().withColumn("standing", F.lit(False))
    candidates_df = active_alerts_df.unionByName(previous_alerts_df).filter(
        datasets.week_filter(affected_weeks)
    )
    alerts_dataset.replace_weeks(
        first_per_group(candidates_df, records.RECORD_KEY, [F.desc("standing")])
    )


def maintain_level_alerts(
    raw_df: DataFrame, folder: str, checkpoint_dir: str
) -> DataStreamWriter:
    """Maintain an alert for each rise to the high level, and retract it if a revision reverses the rise."""
    return _build_upsert_writer(raw_df, folder, checkpoint_dir, _update_alerts)


def read_alerts(spark: SparkSession, folder: str, active: bool = True) -> DataFrame:
    """Read the active alerts, or the retracted ones if `active` is False."""
    return (
        _get_alerts_dataset(spark, folder)
        .read()
        .filter(F.col("standing") == active)
        .drop("standing")
    )
