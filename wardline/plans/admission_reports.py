"""Admission reports, computed on records deduplicated by county and week."""

from pyspark.sql import DataFrame, SparkSession

from wardline.operators import totals, trends, waves
from wardline.plans.record_reports import current_records


def weekly_state_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's weekly admissions and rate per 100,000 residents."""
    return totals.aggregate_by_state_and_week(current_records(spark, data_dir))


def admissions_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up admissions by state and epidemiological year, with subtotals and a grand total."""
    return totals.rollup_by_state_and_year(current_records(spark, data_dir))


def service_area_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly admissions and bed and ICU utilization for each health service area."""
    return totals.aggregate_by_service_area_and_week(current_records(spark, data_dir))


def level_mix_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly county counts by admission level and the population share at the high level."""
    return totals.compute_level_distribution(current_records(spark, data_dir))


def top_counties_by_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five counties with the highest admission rate in each state and week."""
    return totals.top_counties(current_records(spark, data_dir))


def county_rolling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's week-over-week change and four-week rolling mean."""
    return trends.add_rolling_trend(current_records(spark, data_dir))


def high_level_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each county's streaks of consecutive weeks at the high admission level."""
    return trends.find_level_streaks(current_records(spark, data_dir))


def admission_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect counts far above the county's surrounding weeks, which suggest data entry errors or outbreaks."""
    return trends.detect_spikes(current_records(spark, data_dir))


def filled_weekly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-free weekly series per county for charts and models, with forward-filled counts flagged."""
    return trends.forward_fill_panel(current_records(spark, data_dir))


def smoothed_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's exponential moving average of admissions, which reduces noise in small counties."""
    return trends.add_exponential_moving_average(current_records(spark, data_dir))


def detect_admission_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each county's admission waves, with their onset, peak and end."""
    return waves.find_waves(current_records(spark, data_dir))


def bed_use_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate admissions with bed and ICU utilization per state, at lags of up to four weeks."""
    return trends.compute_bed_use_lag_correlations(current_records(spark, data_dir))
