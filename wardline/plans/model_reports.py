"""Reports that train a model on historical data and then apply it."""

from pyspark.sql import DataFrame, SparkSession

from wardline.models import clusters, imputation, next_week, nowcast
from wardline.plans.record_reports import current_records
from wardline.sources import tables


def forecast_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each county's admissions one week ahead, backtested on the latest eight weeks."""
    return next_week.forecast_admissions(current_records(spark, data_dir))


def next_week_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each county's admissions for the next unreported week."""
    return next_week.forecast_next_week(current_records(spark, data_dir))


def predict_high_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a high admission level one week ahead, backtested on the latest eight weeks."""
    return next_week.predict_high_level(current_records(spark, data_dir))


def nowcast_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the final revised counts for the last twelve weeks from their initial reports."""
    return nowcast.nowcast_admissions(tables.raw_admissions(spark, data_dir))


def impute_icu_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ICU bed utilization, evaluated on the latest eight weeks."""
    return imputation.impute_icu_share(current_records(spark, data_dir))


def county_curve_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster counties into five groups with similar admission curves."""
    return clusters.cluster_county_curves(current_records(spark, data_dir))
