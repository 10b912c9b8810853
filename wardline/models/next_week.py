"""Forecast each county's admissions and its probability of the high level one week ahead.

Features use only what was known at the end of each record's week, and the label comes from the county's
record seven days later. The latest weeks are held out, so the results double as a backtest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions import calendar
from wardline.models import fitting
from wardline.operators.ranking import first_per_group
from wardline.operators.records import RECORD_KEY
from wardline.operators.totals import LEVELS
from wardline.operators.trends import days, county_week_window, lag_weeks
from wardline.schema import ADMISSIONS, BEDS, LEVEL, RATE
from wardline.sources import scratch

TEST_DAYS = 56

_HISTORY_FEATURES = (
    "now",
    "week_before",
    "two_before",
    "middle",
    "recent",
    "usual",
    "beds_change",
    "beds_excess",
)


def _add_history_features(
    records_df: DataFrame, load: Column, default_log_load: Column
) -> DataFrame:
    """Add log-scale lag and rolling features for each county's `load` and bed occupancy up to each week.

    Bed occupancy is far less noisy than a small county's count, so it shows trend changes earlier.
    `middle` is the three-week median, which is robust to a single outlier.
    """
    log_scaled_df = records_df.withColumns(
        {"load": F.log1p(load), "beds": F.log1p(fitting.valid_percentage(BEDS))}
    )
    lagged_df = log_scaled_df.withColumns(
        {
            "week_before": lag_weeks("load", 1),
            "two_before": lag_weeks("load", 2),
            "recent": F.avg("load").over(days(-56, 0)),
            "usual": F.avg("load").over(county_week_window()),
            "beds_change": F.coalesce(F.col("beds") - lag_weeks("beds", 1), F.lit(0.0)),
            "beds_excess": F.coalesce(
                F.col("beds") - F.avg("beds").over(county_week_window()), F.lit(0.0)
            ),
        }
    )
    filled_df = lagged_df.withColumn(
        "now", F.coalesce("load", "recent", default_log_load)
    ).withColumns(
        {
            "week_before": F.coalesce("week_before", "now"),
            "two_before": F.coalesce("two_before", "week_before", "now"),
            "recent": F.coalesce("recent", "now"),
            "usual": F.coalesce("usual", "now"),
        }
    )
    return filled_df.withColumn(
        "middle", F.expr("sort_array(array(now, week_before, two_before))[1]")
    )


def _add_next_week_label(features_df: DataFrame, target_col: str) -> DataFrame:
    """Add the county's next-week `target_col` as `next`, and checkpoint because fitting takes several passes."""
    return scratch.checkpoint(features_df.withColumn("next", lag_weeks(target_col, -1)))


def _train_test_split(
    records_df: DataFrame, test_days: int
) -> tuple[DataFrame, DataFrame]:
    """Split records with a `next` label into training and test sets, shifting `week` to the label's week."""
    age_days = fitting.days_before_latest_week(records_df)
    examples_df = records_df.filter("next IS NOT NULL").withColumn(
        "week", F.date_add("week", 7)
    )
    return examples_df.filter(age_days >= test_days), examples_df.filter(
        age_days < test_days
    )


def _build_count_examples(current_df: DataFrame) -> DataFrame:
    counts_df = current_df.select(
        *RECORD_KEY, F.col(ADMISSIONS).alias("previous"), BEDS
    ).filter("previous >= 0")
    features_df = _add_history_features(counts_df, F.col("previous"), F.lit(0.0))
    return _add_next_week_label(
        features_df.select(*RECORD_KEY, "previous", *_HISTORY_FEATURES), "previous"
    )


def _predict_next_count(train_df: DataFrame) -> Column:
    log_prediction = fitting.fit_linear_regression(
        train_df, _HISTORY_FEATURES, F.log1p("next"), fallback=F.col("now")
    )
    return fitting.count_from_log(log_prediction).alias("predicted")


def forecast_admissions(current_df: DataFrame, test_days: int = TEST_DAYS) -> DataFrame:
    """Return the `actual`, prior-week (`previous`) and `predicted` admission counts for each test record."""
    train_df, test_df = _train_test_split(_build_count_examples(current_df), test_days)
    return test_df.select(
        *RECORD_KEY,
        F.col("next").alias("actual"),
        "previous",
        _predict_next_count(train_df),
    )


def forecast_next_week(current_df: DataFrame) -> DataFrame:
    """Return each county's `predicted` count for the Saturday after the feed's latest, trained on the full history.

    Only weeks that had ended by their snapshot time are used, so a mistyped future date has no effect. A
    county with stale data is forecast from its latest count (`previous`), which is `weeks_behind` weeks old.
    """
    completed_weeks_df = current_df.filter(
        calendar.is_saturday("week") & (F.col("week") <= F.to_date("snapshot_at"))
    )
    records_df = _build_count_examples(completed_weeks_df)
    days_behind = fitting.days_before_latest_week(records_df)
    latest_df = first_per_group(records_df, ["fips_code"], [F.desc("week")]).withColumn(
        "days_behind", days_behind
    )
    return latest_df.select(
        "fips_code",
        F.date_add("week", F.col("days_behind") + 7).alias("week"),
        "previous",
        F.expr("CAST(days_behind div 7 AS INT) AS weeks_behind"),
        _predict_next_count(records_df.filter("next IS NOT NULL")),
    )


def predict_high_level(current_df: DataFrame, test_days: int = TEST_DAYS) -> DataFrame:
    """Return `is_high`, the prior week's `was_high` and the predicted `probability` for each test record."""
    encoded_df = current_df.filter(F.col(LEVEL).isin(*LEVELS)).withColumns(
        {
            "high": (F.col(LEVEL) == "High").cast("double"),
            "medium": (F.col(LEVEL) == "Medium").cast("double"),
        }
    )
    rate = F.expr(f"IF({RATE} BETWEEN 0 AND 100000, {RATE}, NULL)")
    # If no rate is available, impute it from the level: about 4 per 100,000 if low, 12 if medium, 30 if high.
    features_df = _add_history_features(
        encoded_df, rate, F.expr("1.5D + medium + 2 * high")
    ).withColumns(
        {
            "often_high": F.avg("high").over(days(-21, 0)),
            "beds": F.coalesce("beds", F.lit(0.0)),
            "no_beds": F.isnull("beds").cast("double"),
        }
    )
    feature_cols = (
        *_HISTORY_FEATURES,
        "high",
        "medium",
        "often_high",
        "beds",
        "no_beds",
    )
    train_df, test_df = _train_test_split(
        _add_next_week_label(features_df.select(*RECORD_KEY, *feature_cols), "high"),
        test_days,
    )
    probability = fitting.fit_logistic_regression(
        train_df, feature_cols, F.col("next") == 1, fallback=F.col("often_high")
    )
    return test_df.select(
        *RECORD_KEY,
        (F.col("next") == 1).alias("is_high"),
        (F.col("high") == 1).alias("was_high"),
        probability.alias("probability"),
    )
