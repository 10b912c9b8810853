"""Dashboard queries as lazy DataFrames over the serving table. Rendering is left to the caller."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions import values
from wardline.operators.ranking import first_per_group
from wardline.schema import ADMISSIONS, BEDS, TREND_LEVEL
from wardline.sources import scratch

# Columns and row limits for the dashboard and the spot check.
FRAME_COLUMNS = ("state", "county", "week_end_date", ADMISSIONS, BEDS, TREND_LEVEL)
FRAME_ROWS = 1000
SPOT_CHECK_COLUMNS = ("state", "county", "report_date", ADMISSIONS, BEDS)
SPOT_CHECK_ROWS = 50


def _get_latest_rows(
    serving_df: DataFrame, columns: Sequence[str], sort_col: str, n: int | None
) -> DataFrame:
    """Return the latest `n` rows by `sort_col`, breaking ties on the other columns for determinism."""
    selected_df = serving_df.select(*columns)
    if n is None:
        return selected_df
    return selected_df.orderBy(
        F.desc_nulls_last(sort_col),
        *(F.asc_nulls_last(name) for name in columns if name != sort_col)
    ).limit(n)


def recent_weeks(serving_df: DataFrame, n: int | None = FRAME_ROWS) -> DataFrame:
    """Return the base DataFrame for all views: the latest `n` rows across states, or all rows if `n` is None.

    The limit is applied before any state filter, so it can exclude entire states.
    """
    return _get_latest_rows(serving_df, FRAME_COLUMNS, "week_end_date", n)


def latest_reports(serving_df: DataFrame, n: int = SPOT_CHECK_ROWS) -> DataFrame:
    """Return the `n` most recently reported rows for a post-load spot check."""
    return _get_latest_rows(serving_df, SPOT_CHECK_COLUMNS, "report_date", n)


def list_states(frame: DataFrame) -> DataFrame:
    """Return the distinct states for the state selector."""
    return frame.select("state").distinct()


def filter_by_state(frame: DataFrame, state: str) -> DataFrame:
    """Return the rows whose state exactly matches `state`."""
    return frame.filter(F.col("state") == F.lit(state))


def admission_trend(frame: DataFrame, state: str) -> DataFrame:
    """Return the line chart data for `state`: one point per row, without aggregation."""
    return filter_by_state(frame, state).select("week_end_date", ADMISSIONS)


def bed_use(frame: DataFrame, state: str) -> DataFrame:
    """Return the bar chart data for `state`: one segment per row."""
    return filter_by_state(frame, state).select("county", BEDS)


def admission_levels(frame: DataFrame, state: str) -> DataFrame:
    """Return the admission level table for `state`. It has no date column, and a county appears once per input row."""
    return filter_by_state(frame, state).select("county", TREND_LEVEL, ADMISSIONS)


def page(serving_df: DataFrame, state: str, n: int | None = FRAME_ROWS) -> DataFrame:
    """Union the state list and the three views for `state` into one result, labelled by `view_name`.

    The base DataFrame is checkpointed, so the table is scanned once and all views use the same rows.
    """
    frame = scratch.checkpoint(recent_weeks(serving_df, n))
    view_builders = {
        "trend": admission_trend,
        "beds": bed_use,
        "levels": admission_levels,
    }
    view_dfs = [list_states(frame).withColumn("view_name", F.lit("states"))]
    for name, build_view in view_builders.items():
        view_dfs.append(
            build_view(frame, state).withColumns(
                {"state": F.lit(state), "view_name": F.lit(name)}
            )
        )
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), view_dfs
    )
    return combined_df.select("view_name", *FRAME_COLUMNS).withColumnsRenamed(
        {ADMISSIONS: "admissions", BEDS: "beds", TREND_LEVEL: "admission_level"}
    )


def beds_by_county(frame: DataFrame) -> DataFrame:
    """Return the sum (the stacked bar height) and mean of bed utilization per state and county."""
    return (
        frame.filter("state IS NOT NULL")
        .withColumn("beds", values.finite_or_null(BEDS))
        .groupBy("state", "county")
        .agg(
            F.sum("beds").alias("stacked_pct"),
            F.avg("beds").alias("mean_pct"),
            F.count("*").alias("n_rows"),
            F.count("beds").alias("n_values"),
        )
    )


def get_latest_levels(serving_df: DataFrame) -> DataFrame:
    """Return the admission level table for all states, with the latest dated row per FIPS code."""
    valid_df = serving_df.filter("fips_code <> '' AND week_end_date IS NOT NULL")
    sort_cols = (
        "week_end_date",
        "report_date",
        ADMISSIONS,
        TREND_LEVEL,
        "state",
        "county",
    )
    latest_df = first_per_group(
        valid_df, ["fips_code"], [F.desc_nulls_last(name) for name in sort_cols]
    )
    return latest_df.select(
        "fips_code", "state", "county", "week_end_date", TREND_LEVEL, ADMISSIONS
    )
