"""Totals and rankings across counties. Inputs are current records, one per county and week."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions import values
from wardline.operators.ranking import top_per_group
from wardline.schema import ADMISSIONS, AREA, BEDS, ICU, LEVEL, POPULATION, RATE

# The publisher's admission levels in ascending order. Any other value is treated as missing.
LEVELS = ("Low", "Medium", "High")


def _valid_population() -> Column:
    """Return the county population for use as a weight, or null if it is not positive."""
    return values.positive_or_null(POPULATION).cast("double")


def _sum_where_not_null(value: Column, required_value: Column) -> Column:
    return F.sum(F.when(required_value.isNotNull(), value))


def _population_weighted_mean(col_name: str) -> Column:
    value = values.finite_or_null(col_name)
    return F.sum(value * _valid_population()) / _sum_where_not_null(
        _valid_population(), value
    )


def aggregate_by_state_and_week(current_df: DataFrame) -> DataFrame:
    """Aggregate admissions by state and week. The rate uses only counties with both a count and a population."""
    admissions = F.col(ADMISSIONS)
    rate = (
        100_000.0
        * _sum_where_not_null(admissions, _valid_population())
        / _sum_where_not_null(_valid_population(), admissions)
    )
    return current_df.groupBy("state", "week").agg(
        F.count("*").alias("counties"),
        F.count(admissions).alias("reporting"),
        F.sum(admissions).alias("admissions"),
        rate.alias("per_100k"),
    )


def rollup_by_state_and_year(current_df: DataFrame) -> DataFrame:
    """Aggregate admissions by state and epidemiological year, with subtotals and a grand total labelled in `grain`."""
    # Pre-aggregate the weeks so that the cube expands only one row per county and year.
    county_years_df = current_df.groupBy(
        "state", F.col("mmwr_report_year").alias("report_year"), "fips_code"
    ).agg(F.count("*").alias("county_weeks"), F.sum(ADMISSIONS).alias("admissions"))
    # A cube over empty input has no grand total, so add a placeholder row that does not affect the totals.
    placeholder_df = current_df.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("county_weeks")
    )
    cube_df = (
        county_years_df.unionByName(placeholder_df, allowMissingColumns=True)
        .cube("state", "report_year")
        .agg(
            F.expr(
                "array('state_year', 'state', 'year', 'all')[CAST(grouping_id() AS INT)] AS grain"
            ),
            F.sum("county_weeks").alias("county_weeks"),
            F.count_distinct("fips_code").alias("counties"),
            F.sum("admissions").alias("admissions"),
        )
    )
    return cube_df.filter("county_weeks > 0 OR grain = 'all'").select(
        "grain", "state", "report_year", "county_weeks", "counties", "admissions"
    )


def aggregate_by_service_area_and_week(current_df: DataFrame) -> DataFrame:
    """Aggregate admissions by health service area and week, with population-weighted bed and ICU utilization."""
    return (
        current_df.filter(F.isnotnull(AREA))
        .groupBy(AREA, "week")
        .agg(
            F.count("*").alias("counties"),
            F.sum(ADMISSIONS).alias("admissions"),
            _population_weighted_mean(BEDS).alias("beds_pct"),
            _population_weighted_mean(ICU).alias("icu_pct"),
        )
    )


def compute_level_distribution(current_df: DataFrame) -> DataFrame:
    """Compute weekly county counts per admission level and the share of the population in 'High' counties."""
    level = F.col(LEVEL)
    high_level_population = F.sum(F.when(level == "High", _valid_population()))
    return current_df.groupBy("week").agg(
        *(
            F.count_if(level == name).alias(f"{name.lower()}_counties")
            for name in LEVELS
        ),
        F.count_if(level.isNull() | ~level.isin(*LEVELS)).alias("other_counties"),
        (
            F.coalesce(high_level_population, F.lit(0.0)) / F.sum(_valid_population())
        ).alias("high_population_share"),
    )


def top_counties(current_df: DataFrame, n: int = 5) -> DataFrame:
    """Return the top `n` counties by published rate for each state and week, breaking ties by FIPS code."""
    valid_df = current_df.withColumn("per_100k", values.finite_or_null(RATE)).filter(
        "state <> '' AND per_100k IS NOT NULL"
    )
    ranked_df = top_per_group(
        valid_df,
        ["state", "week"],
        [F.desc("per_100k"), F.asc("fips_code")],
        n,
        "place",
    )
    return ranked_df.select("state", "week", "place", "fips_code", "county", "per_100k")
