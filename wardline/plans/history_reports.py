"""Reports on the feed's snapshot history and county coverage."""

from pyspark.sql import DataFrame, SparkSession

from wardline.operators import counties, estimates, history
from wardline.sources import datasets, scratch, tables


def snapshot_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's record count and change from the previous snapshot, to detect truncated fetches."""
    return history.count_by_snapshot(tables.raw_admissions(spark, data_dir))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the county-weeks that each snapshot added, removed, changed and left unchanged."""
    return history.diff_snapshots(tables.raw_admissions(spark, data_dir))


def repeat_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each county-week was fetched and whether its duplicates are consistent."""
    return history.audit_duplicates(tables.raw_admissions(spark, data_dir))


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every revision of each county-week's admission count with its validity period."""
    return history.build_revision_history(tables.raw_admissions(spark, data_dir))


def weekly_totals_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's overall total as of every snapshot, showing the effect of late-arriving data."""
    return history.compute_totals_as_of(tables.raw_admissions(spark, data_dir))


def reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delay in days between a week's end and its first appearance in the feed, per state."""
    return history.compute_reporting_delays(tables.raw_admissions(spark, data_dir))


def missing_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing weeks for each county."""
    return history.find_missing_weeks(tables.raw_admissions(spark, data_dir))


def state_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which states lag the latest week and how many of their counties are up to date."""
    return history.compute_state_freshness(tables.raw_admissions(spark, data_dir))


def approx_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counties and county-weeks per month and overall from persisted monthly sketches."""
    sketches_df = estimates.build_monthly_sketches(
        tables.raw_admissions(spark, data_dir)
    )
    return estimates.estimate_coverage(
        datasets.replace(sketches_df, scratch.new_folder(spark, "sketches"))
    )


def approx_repeated_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 20 most frequently repeated county codes, which inflate the raw zone."""
    return estimates.most_repeated_counties(tables.raw_admissions(spark, data_dir))


def county_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county code's latest name, population and service area, with name changes and shared names."""
    return counties.directory(tables.raw_admissions(spark, data_dir))


def repair_missing_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the likely county code for each record that is missing one."""
    return counties.repair_codes(tables.raw_admissions(spark, data_dir))


def shortened_county_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find county codes missing their leading zeros, with the zero-padded code and the affected records."""
    return counties.find_truncated_codes(tables.raw_admissions(spark, data_dir))


def linked_service_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group counties into regions that stay comparable over time despite service area changes."""
    return counties.linked_regions(tables.raw_admissions(spark, data_dir))


def withdrawn_level_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-level alerts withdrawn by later revisions, with the period each was active."""
    return history.find_withdrawn_alerts(tables.raw_admissions(spark, data_dir))
