"""Estimate the final values of recent admission counts that are still subject to revision."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions import values
from wardline.models import fitting
from wardline.operators.records import RECORD_KEY, with_record_key
from wardline.schema import ADMISSIONS
from wardline.sources import scratch

# Counts at least this many days old are treated as final.
SETTLED_DAYS = 84

# Shrinkage prior: a county's mean shortfall gets half weight once it has this many settled weeks.
_PRIOR_WEEKS = 10

_FEATURES = ("first_log", "size", "shortfall", "sized_shortfall")


def nowcast_admissions(
    raw_df: DataFrame, settled_days: int = SETTLED_DAYS
) -> DataFrame:
    """Return `first_count`, `latest_count` and the `predicted` final count for each unsettled county-week.

    Counties differ persistently in how complete their first reports are, so the main feature is each
    county's mean shortfall over its settled weeks. The mean is leave-one-out for training weeks.
    Predictions use only the first report of an unsettled week.
    """
    sort_key = F.struct("snapshot_at", "record_id")
    raw_counts_df = (
        with_record_key(raw_df)
        .groupBy(*RECORD_KEY)
        .agg(
            F.min_by(ADMISSIONS, sort_key).alias("first_count"),
            F.max_by(ADMISSIONS, sort_key).alias("latest_count"),
        )
    )
    counts_df = raw_counts_df.withColumns(
        {name: values.whole_number(name) for name in ("first_count", "latest_count")}
    )
    valid_counts_df = scratch.checkpoint(
        counts_df.filter("first_count >= 0 AND latest_count >= 0")
    )

    county_window = Window.partitionBy("fips_code")
    base_features_df = valid_counts_df.withColumn(
        "settled", fitting.days_before_latest_week(valid_counts_df) >= settled_days
    ).withColumns(
        {
            "first_log": F.log1p("first_count"),
            "size": F.expr("first_count / (first_count + 2D)"),
            "growth": F.expr(
                "IF(settled, log1p(latest_count) - log1p(first_count), 0)"
            ),
        }
    )
    other_settled_weeks = F.count_if("settled").over(county_window) - F.col(
        "settled"
    ).cast("int")
    shortfall = (F.sum("growth").over(county_window) - F.col("growth")) / (
        other_settled_weeks + _PRIOR_WEEKS
    )
    features_df = base_features_df.withColumn("shortfall", shortfall).withColumn(
        "sized_shortfall", F.expr("shortfall * size")
    )
    features_df = scratch.checkpoint(features_df)

    log_prediction = fitting.fit_linear_regression(
        features_df.filter("settled"),
        _FEATURES,
        F.log1p("latest_count"),
        F.col("first_log"),
    )
    return features_df.filter("NOT settled").select(
        *RECORD_KEY,
        "first_count",
        "latest_count",
        fitting.count_from_log(log_prediction).alias("predicted")
    )
