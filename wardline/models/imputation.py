"""Impute ICU bed occupancy where it is missing from the feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.models import fitting
from wardline.models.next_week import TEST_DAYS
from wardline.operators.records import RECORD_KEY
from wardline.operators.trends import days
from wardline.schema import BEDS, ICU, RATE
from wardline.sources import scratch

_FEATURES = ("beds", "beds_around", "no_beds", "load")


def impute_icu_share(current_df: DataFrame, test_days: int = TEST_DAYS) -> DataFrame:
    """Return the `predicted` ICU share for records with no `observed` value and for all records in the test weeks.

    The model uses only inpatient bed occupancy and the admission rate. Where those are also missing, they
    are filled with the county's average over the surrounding weeks.
    """
    metrics_df = current_df.select(
        *RECORD_KEY,
        fitting.valid_percentage(ICU).alias("observed"),
        fitting.valid_percentage(BEDS).alias("beds"),
        F.expr(f"IF({RATE} BETWEEN 0 AND 100000, log1p({RATE}), NULL) AS load"),
    )
    centred_window, zero = days(-14, 14), F.lit(0.0)
    features_df = metrics_df.withColumns(
        {
            "beds": F.coalesce("beds", F.avg("beds").over(centred_window), zero),
            "beds_around": F.coalesce(F.avg("beds").over(centred_window), zero),
            "no_beds": (F.count("beds").over(centred_window) == 0).cast("double"),
            "load": F.coalesce("load", F.avg("load").over(centred_window), zero),
        }
    )
    records_df = scratch.checkpoint(features_df)
    is_training = (
        fitting.days_before_latest_week(records_df) >= test_days
    ) & F.isnotnull("observed")
    prediction = fitting.fit_linear_regression(
        records_df.filter(is_training),
        _FEATURES,
        F.col("observed"),
        fallback=F.col("beds"),
    )
    return records_df.filter(~is_training).select(
        *RECORD_KEY,
        "observed",
        F.least(F.greatest(prediction, zero), F.lit(100.0)).alias("predicted"),
    )
