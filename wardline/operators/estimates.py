"""Low-cost summaries of a large history: sketches, heavy hitters and samples."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions import values
from wardline.operators.ranking import top_per_group
from wardline.operators.records import RECORD_KEY, with_record_key
from wardline.schema import BEDS

# Theta sketches with 2**14 entries are exact up to that cardinality, with a 0.8% standard error above it.
_SKETCH_SIZE_LOG2 = 14

# The rank error of a quantile is at most the group's row count divided by this value.
_QUANTILE_ACCURACY = 2000


def build_monthly_sketches(raw_df: DataFrame) -> DataFrame:
    """Build a row count and mergeable sketches of counties and county-weeks for each snapshot month.

    A theta sketch depends only on the set of values, so duplicates and row order do not affect it.
    """
    return (
        with_record_key(raw_df)
        .groupBy(F.trunc(F.to_date("snapshot_at"), "month").alias("month"))
        .agg(
            F.count("*").alias("total_rows"),
            F.theta_sketch_agg(F.xxhash64("fips_code"), _SKETCH_SIZE_LOG2).alias(
                "counties"
            ),
            F.theta_sketch_agg(F.xxhash64(*RECORD_KEY), _SKETCH_SIZE_LOG2).alias(
                "county_weeks"
            ),
        )
    )


def estimate_coverage(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct counties and county-weeks per month and overall (period 'all') from sketches alone."""
    agg_exprs = [
        F.coalesce(F.sum("total_rows"), F.lit(0)).alias("total_rows"),
        *(
            F.theta_sketch_estimate(F.theta_union_agg(name, _SKETCH_SIZE_LOG2)).alias(
                name
            )
            for name in ("counties", "county_weeks")
        ),
    ]
    monthly_df = sketches_df.groupBy(
        F.date_format("month", "yyyy-MM").alias("period")
    ).agg(*agg_exprs)
    return monthly_df.union(sketches_df.agg(F.lit("all").alias("period"), *agg_exprs))


def estimate_bed_quantiles(df: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of inpatient bed utilization per state."""
    valid_df = df.select("state", values.finite_or_null(BEDS).alias("beds")).filter(
        "state IS NOT NULL AND beds IS NOT NULL"
    )
    quantiles_df = valid_df.groupBy("state").agg(
        F.count("*").alias("n_values"),
        F.percentile_approx("beds", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias("p"),
    )
    return quantiles_df.selectExpr(
        "state", "n_values", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99"
    )


def most_repeated_counties(raw_df: DataFrame, n: int = 20) -> DataFrame:
    """Return the `n` most frequent FIPS codes, along with the total number of rows that have a code.

    Partial aggregation means each task shuffles only one counter per county. That is about as much
    as a frequent-items sketch would shuffle, and the counts are exact.
    """
    codes_df = raw_df.select(values.trimmed("fips_code").alias("fips_code")).filter(
        "fips_code <> ''"
    )
    counts_df = codes_df.groupBy("fips_code").agg(F.count("*").alias("estimated_rows"))
    sort_order = [F.desc("estimated_rows"), F.asc("fips_code")]
    return (
        counts_df.orderBy(*sort_order)
        .limit(n)
        .select(
            F.row_number().over(Window.orderBy(*sort_order)).alias("place"),
            "fips_code",
            "estimated_rows",
            counts_df.agg(F.sum("estimated_rows")).scalar().alias("total_rows"),
        )
    )


def sample_by_state(raw_df: DataFrame, n: int = 50, seed: int = 0) -> DataFrame:
    """Return a uniform sample of `n` records per state, numbered in `pick`, with the state's row count.

    Records are ordered by a seeded hash of their id, so the same data and seed give the same
    sample regardless of partitioning or row order.
    """
    trimmed_df = raw_df.withColumn("state", values.trimmed("state"))
    hashed_df = trimmed_df.withColumn("draw", F.xxhash64(F.lit(seed), "record_id"))
    sample_df = top_per_group(
        hashed_df, ["state"], [F.asc("draw"), F.asc("record_id")], n, "pick"
    )
    state_counts_df = trimmed_df.groupBy(F.col("state").alias("group")).agg(
        F.count("*").alias("state_rows")
    )
    other_cols = [name for name in raw_df.columns if name != "state"]
    return sample_df.join(
        state_counts_df, F.col("state").eqNullSafe(F.col("group"))
    ).select("state", "pick", "state_rows", *other_cols)
