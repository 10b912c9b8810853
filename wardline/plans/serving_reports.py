"""Dashboard queries and post-load data quality checks on the serving table."""

from pyspark.sql import DataFrame, SparkSession

from wardline.operators import dashboard, estimates, quality
from wardline.sources import catalog, tables

DEFAULT_STATE = "Aldervane"

SERVING_VIEW = "admissions"
STATE_HISTORY_SQL = f"SELECT {', '.join(dashboard.FRAME_COLUMNS)} FROM {SERVING_VIEW} WHERE state = :state"


def coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving table's record count, state count and report date range."""
    return quality.coverage(tables.served_admissions(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the serving table's rows, states, county names and null admission counts."""
    return quality.summary(tables.served_admissions(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the serving table."""
    return quality.null_profile(tables.served_admissions(spark, data_dir))


def reconcile_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that differ between the processed dataset and the serving table, counting duplicates."""
    return quality.reconcile(
        tables.processed_admissions(spark, data_dir),
        tables.served_admissions(spark, data_dir),
    )


def served_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate records in the serving table inflate each state's total admissions."""
    return quality.overcount(tables.served_admissions(spark, data_dir))


def validate_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the release checks on the raw files and both stores, and return a pass/fail result for each check."""
    return quality.release_checklist(
        tables.raw_files(spark, data_dir),
        tables.processed_admissions(spark, data_dir),
        tables.served_admissions(spark, data_dir),
    )


def latest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recently reported rows as a post-load spot check."""
    return dashboard.latest_reports(tables.served_admissions(spark, data_dir))


def recent_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 1,000 rows across all states, which are the dashboard's source data."""
    return dashboard.recent_weeks(tables.served_admissions(spark, data_dir))


def dashboard_page(
    spark: SparkSession, data_dir: str, state: str = DEFAULT_STATE
) -> DataFrame:
    """Return all dashboard data: the state list and one state's trend, bed utilization and admission levels."""
    return dashboard.page(tables.served_admissions(spark, data_dir), state)


def view_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the states available in the dashboard's state selector."""
    return dashboard.list_states(recent_weeks(spark, data_dir))


def view_admission_trend(
    spark: SparkSession, data_dir: str, state: str = DEFAULT_STATE
) -> DataFrame:
    """Return the data points of the dashboard's admission trend line chart for one state."""
    return dashboard.admission_trend(recent_weeks(spark, data_dir), state)


def view_bed_utilization(
    spark: SparkSession, data_dir: str, state: str = DEFAULT_STATE
) -> DataFrame:
    """Return the segments of the dashboard's bed utilization bar chart for one state."""
    return dashboard.bed_use(recent_weeks(spark, data_dir), state)


def view_bed_by_county(
    spark: SparkSession, data_dir: str, state: str = DEFAULT_STATE
) -> DataFrame:
    """Return the stacked total and mean of the bed utilization chart's segments for each county in one state."""
    return dashboard.beds_by_county(
        dashboard.filter_by_state(recent_weeks(spark, data_dir), state)
    ).drop("state")


def view_admission_levels(
    spark: SparkSession, data_dir: str, state: str = DEFAULT_STATE
) -> DataFrame:
    """Return the dashboard's admission level table for one state."""
    return dashboard.admission_levels(recent_weeks(spark, data_dir), state)


def state_records(
    spark: SparkSession,
    data_dir: str,
    state: str = DEFAULT_STATE,
    sql: str = STATE_HISTORY_SQL,
) -> DataFrame:
    """Run `sql` on the `admissions` view with `:state` bound. The default query returns the state's full history."""
    tables.served_admissions(spark, data_dir).createOrReplaceTempView(SERVING_VIEW)
    return catalog.query(spark, sql, state=state)


def beds_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stacked total and mean bed utilization for every county over the full history."""
    return dashboard.beds_by_county(tables.served_admissions(spark, data_dir))


def county_latest_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest admission level for each county across all states."""
    return dashboard.get_latest_levels(tables.served_admissions(spark, data_dir))


def approx_bed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of inpatient bed utilization per state."""
    return estimates.estimate_bed_quantiles(tables.served_admissions(spark, data_dir))
