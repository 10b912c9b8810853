"""Time series analysis of county admissions. Inputs are current records, one per county and week.

A county's series is bounded by the date range, so per-county window partitions stay small at any data
size. Window frames are defined in days rather than rows, so a missing week is treated as a gap.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardline.functions import calendar
from wardline.operators.records import RECORD_KEY
from wardline.schema import ADMISSIONS, BEDS, ICU, LEVEL, RATE


def county_week_window(*extra_partition_cols: str) -> WindowSpec:
    """Return a window partitioned by county and any extra columns, ordered by week."""
    return Window.partitionBy("fips_code", *extra_partition_cols).orderBy(
        F.unix_date("week")
    )


def days(start: int, end: int) -> WindowSpec:
    """Return a per-county range window from `start` to `end` days relative to the current row, inclusive."""
    return county_week_window().rangeBetween(start, end)


def lag_weeks(column: Column | str, num_weeks: int) -> Column:
    """Return the county's value exactly `num_weeks` weeks earlier, or null if it has no record for that week."""
    return F.max(column).over(days(-7 * num_weeks, -7 * num_weeks))


def select_admission_series(current_df: DataFrame) -> DataFrame:
    """Select the columns (fips_code, week, admissions)."""
    return current_df.select(*RECORD_KEY, F.col(ADMISSIONS).alias("admissions"))


def sorted_array_median(array_col: str) -> Column:
    """Return the median of a sorted array column, or null if the array is empty."""
    middle_element_sql = (
        f"CAST(get({array_col}, (size({array_col}) - {{}}) DIV 2) AS DOUBLE)".format
    )
    return F.expr(f"({middle_element_sql(0)} + {middle_element_sql(1)}) / 2")


def add_rolling_trend(current_df: DataFrame) -> DataFrame:
    """Return each admission count with its week-over-week percentage change and four-week rolling mean."""
    four_week_window = days(-27, 0)
    rolling_df = select_admission_series(current_df).withColumns(
        {
            "previous": lag_weeks("admissions", 1),
            "weeks_used": F.count("admissions").over(four_week_window),
            "mean_4_weeks": F.avg("admissions").over(four_week_window),
        }
    )
    change_pct_sql = "IF(previous > 0, 100 * (CAST(admissions AS DOUBLE) - previous) / previous, NULL) AS change_pct"
    return rolling_df.selectExpr(
        *RECORD_KEY,
        "admissions",
        "previous",
        change_pct_sql,
        "weeks_used",
        "mean_4_weeks",
    )


def find_level_streaks(current_df: DataFrame, level: str = "High") -> DataFrame:
    """Find each county's streaks of consecutive Saturdays at `level`, with their length and total admissions."""
    at_level_df = current_df.filter(
        (F.col(LEVEL) == level) & calendar.is_saturday("week")
    )
    # Gaps and islands: the date minus 7 times the row number is constant within a streak, so it serves as its id.
    streak_id = F.unix_date("week") - 7 * F.row_number().over(county_week_window())
    return (
        at_level_df.withColumn("run", streak_id)
        .groupBy("fips_code", "run")
        .agg(
            F.min("week").alias("first_week"),
            F.max("week").alias("last_week"),
            F.count("*").alias("weeks"),
            F.sum(ADMISSIONS).alias("admissions"),
        )
        .drop("run")
    )


def find_rises_to_high(current_df: DataFrame) -> DataFrame:
    """Find records at level 'High' whose county was at 'Low' or 'Medium' exactly one week earlier."""
    lagged_df = current_df.withColumn("previous_level", lag_weeks(LEVEL, 1))
    rises_df = lagged_df.filter(
        f"{LEVEL} = 'High' AND previous_level IN ('Low', 'Medium')"
    )
    return rises_df.select(*RECORD_KEY, "state", "previous_level", "record_id")


def detect_spikes(
    current_df: DataFrame,
    radius_days: int = 28,
    min_neighbours: int = 4,
    factor: float = 3,
    margin: float = 10,
) -> DataFrame:
    """Find admission counts above `factor` times the median of the county's surrounding weeks, plus `margin`."""
    non_null_df = select_admission_series(current_df).filter("admissions IS NOT NULL")
    neighbour_arrays = [
        F.collect_list("admissions").over(window)
        for window in (days(-radius_days, -1), days(1, radius_days))
    ]
    baseline_df = non_null_df.withColumn(
        "around", F.sort_array(F.concat(*neighbour_arrays))
    ).select(
        *RECORD_KEY,
        "admissions",
        sorted_array_median("around").alias("baseline"),
        F.size("around").cast("long").alias("neighbours"),
    )
    return baseline_df.filter(
        f"neighbours >= {min_neighbours} AND admissions > {factor} * baseline + {margin}"
    )


def forward_fill_panel(current_df: DataFrame) -> DataFrame:
    """Return one row per Saturday in each county's reporting period, forward-filling missing admission counts."""
    saturdays_df = select_admission_series(current_df).filter(
        calendar.is_saturday("week")
    )
    last_known = F.last(
        F.expr("IF(admissions IS NULL, NULL, struct(admissions, week))"),
        ignorenulls=True,
    )
    fill_end = F.coalesce(
        F.date_sub(F.lead("week").over(county_week_window()), 7), F.col("week")
    )
    fill_ranges_df = saturdays_df.withColumns(
        {"known": last_known.over(county_week_window()), "until": fill_end}
    )
    weekly_df = fill_ranges_df.selectExpr(
        "fips_code", "explode(sequence(week, until, INTERVAL 7 DAYS)) AS week", "known"
    )
    return weekly_df.selectExpr(
        *RECORD_KEY,
        "known.admissions",
        "known.week AS source_week",
        "coalesce(known.week < week, false) AS carried",
    )


def add_exponential_moving_average(
    current_df: DataFrame, alpha: float = 0.3
) -> DataFrame:
    """Return each non-negative admission count with its exponential moving average over the county's full history.

    The recurrence s = alpha * x + (1 - alpha) * s_prev unrolls into a running sum of counts scaled
    by increasing powers, which a window computes in one pass. The powers would overflow on a very long
    series, so the exponent resets in each block and the previous block's final value is carried over.
    Blocks are long enough that anything older has decayed by a factor of more than 1e200.
    """
    if not 0 < alpha < 1:
        raise ValueError("alpha must lie strictly between 0 and 1")
    decay = 1 - alpha
    block_size = math.ceil(500 / -math.log(decay))
    position = F.row_number().over(county_week_window()) - 1
    indexed_df = (
        select_admission_series(current_df)
        .filter("admissions >= 0")
        .withColumn("position", position)
    )
    bucketed_df = indexed_df.withColumns(
        {
            "block": F.expr(f"position DIV {block_size}"),
            "step": F.expr(f"position % {block_size}"),
        }
    )
    scaled_count = F.expr(
        f"IF(position = 0, 1D, {alpha}D) * admissions * pow({decay}D, -step)"
    )
    block_ema_df = bucketed_df.withColumn(
        "in_block",
        F.sum(scaled_count).over(county_week_window("block"))
        * F.pow(F.lit(decay), "step"),
    )
    block_end_ema = F.last(
        F.when(F.col("step") == block_size - 1, F.col("in_block")), ignorenulls=True
    )
    carryover = F.coalesce(
        block_end_ema.over(
            county_week_window().rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0.0),
    )
    ema = F.col("in_block") + carryover * F.pow(F.lit(decay), F.col("step") + 1)
    return block_ema_df.select(*RECORD_KEY, "admissions", ema.alias("smoothed"))


def compute_bed_use_lag_correlations(
    current_df: DataFrame, max_lag_weeks: int = 4
) -> DataFrame:
    """Compute, per state and lag, the correlation of county admission rates with later bed and ICU utilization.

    Only rates from 0 to 100,000 and utilization percentages from 0 to 100 are used. Each pair is assigned
    to the state of its rate record. The correlation is null if either variable is constant.
    """
    utilization_cols = {"beds": BEDS, "icu": ICU}
    utilization = F.struct(
        *(
            F.when(F.col(field).between(0, 100), F.col(field)).alias(name)
            for name, field in utilization_cols.items()
        )
    )
    lookahead = F.collect_list(F.struct("week", utilization.alias("use"))).over(
        days(0, 7 * max_lag_weeks)
    )
    rates_df = current_df.select(
        "state", "week", F.col(RATE).alias("rate"), lookahead.alias("ahead")
    )
    exploded_df = rates_df.filter("rate BETWEEN 0 AND 100000").withColumn(
        "later", F.explode("ahead")
    )
    lagged_df = exploded_df.selectExpr(
        "state", "rate", "datediff(later.week, week) AS days", "later.use.*"
    )
    lagged_df = lagged_df.filter("days % 7 = 0")
    pairs_df = lagged_df.unpivot(
        ["state", "rate", "days"], list(utilization_cols), "measure", "share"
    ).filter("share IS NOT NULL")
    correlation_sql = """IF(min(rate) < max(rate) AND min(share) < max(share),
        try_divide(covar_pop(rate, share), stddev_pop(rate) * stddev_pop(share)), NULL)"""
    return pairs_df.groupBy(
        "state", "measure", F.expr("CAST(days DIV 7 AS INT) AS lag_weeks")
    ).agg(F.count("*").alias("pairs"), F.expr(correlation_sql).alias("correlation"))
