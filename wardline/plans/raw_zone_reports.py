"""Reports on feed responses and the raw files ingested from them."""

from pyspark.sql import DataFrame, SparkSession

from wardline.operators import layouts, raw_files, responses
from wardline.plans import ingestion
from wardline.sources import folders, scratch, tables


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count runs, retries and failures per 12-hour schedule slot, including slots with no runs."""
    return responses.health_by_slot(tables.feed_responses(spark, data_dir))


def decode_feed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse successful responses into raw records, each with its source response and position."""
    return responses.decode(tables.feed_responses(spark, data_dir))


def ingest_feed_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the response log into a new raw folder, and report each run's status and record count."""
    return ingestion.ingest(
        tables.feed_responses(spark, data_dir), scratch.new_folder(spark, "raw")
    )


def export_snapshot_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export raw records as timestamped JSON files in a new folder, and return the manifest with each file's `body`."""
    export_folder = scratch.new_folder(spark, "export")
    manifest_df = ingestion.export_snapshots(
        tables.raw_admissions(spark, data_dir), export_folder
    )
    contents_df = folders.read_folder(spark, export_folder).selectExpr(
        "file_name", "content AS body"
    )
    return manifest_df.join(contents_df, "file_name")


def raw_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every raw file with its size, snapshot and latency from fetch to landing."""
    return raw_files.build_inventory(
        raw_files.list_with_sizes(tables.raw_files(spark, data_dir))
    )


def raw_file_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file count, snapshot count and time range, to check that ingestion is still running."""
    return raw_files.count_files(
        raw_files.list_with_sizes(tables.raw_files(spark, data_dir))
    )


def check_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each raw file is corrupt and how many of its records are missing a field."""
    return raw_files.validate_files(tables.raw_files(spark, data_dir)).drop("sound")


def copied_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw files that are byte-identical to an earlier file and only add duplicate rows to each refresh."""
    return raw_files.find_duplicate_files(tables.raw_files(spark, data_dir))


def superseded_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw file's records not superseded by a later snapshot, and flag files a refresh no longer needs."""
    files_df = tables.raw_files(spark, data_dir).select("file_name", "content")
    counts_df = files_df.select("file_name").join(
        raw_files.count_live_records(files_df), "file_name", "left"
    )
    return counts_df.selectExpr("*", "live_records <=> 0 AS superseded")


def salvage_truncated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the complete records from truncated files, which a refresh drops."""
    return raw_files.salvage(tables.raw_files(spark, data_dir))


def raw_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the merged schema of all raw files, to reveal new fields and type changes."""
    return layouts.schema_report(tables.raw_files(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, sparse and unexpected fields per snapshot, to catch schema drift before it breaks a load."""
    return layouts.drift(tables.raw_files(spark, data_dir))
