"""Cluster counties by the shape of their admission curve, independent of scale."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions import values
from wardline.schema import RATE
from wardline.sources import scratch

MIN_WEEKS = 26


def build_monthly_profiles(
    current_df: DataFrame, min_weeks: int = MIN_WEEKS
) -> DataFrame:
    """Build a `profile` for each county with at least `min_weeks` weeks: monthly mean rates divided by its overall mean.

    Every profile has one entry per month in the data, in chronological order. Missing months are filled with 1.
    """
    rates_df = current_df.select(
        "fips_code", "week", values.finite_or_null(RATE).alias("rate")
    ).filter("rate >= 0")
    monthly_df = rates_df.groupBy(
        "fips_code", F.expr("year(week) * 12 + month(week) AS month")
    ).agg(F.count("*").alias("weeks"), F.avg("rate").alias("rate"))
    counties_df = monthly_df.groupBy("fips_code").agg(
        F.sum("weeks").alias("weeks"),
        F.expr("sum(rate * weeks) / sum(weeks) AS mean_rate"),
        F.expr("map_from_entries(collect_list(struct(month, rate))) AS monthly"),
    )
    eligible_df = scratch.checkpoint(
        counties_df.filter(
            f"weeks >= {min_weeks} AND mean_rate > 0"
        ).sortWithinPartitions("fips_code")
    )
    all_months = sorted(
        row[0]
        for row in eligible_df.select(F.explode(F.map_keys("monthly")))
        .distinct()
        .collect()
    )
    profile = F.transform(
        F.lit(all_months).cast("array<int>"),
        lambda month: F.coalesce(
            F.col("monthly")[month] / F.col("mean_rate"), F.lit(1.0)
        ),
    )
    return eligible_df.select("fips_code", "weeks", profile.alias("profile"))


def cluster_county_curves(
    current_df: DataFrame, k: int = 5, num_runs: int = 3, seed: int = 0
) -> DataFrame:
    """Assign each county that has a profile a zero-based `cluster` using k-means.

    K-means can converge to a poor local optimum, so `num_runs` fits run in parallel and the lowest-cost model is used.
    """
    profiles_df = build_monthly_profiles(current_df).withColumn(
        "features", array_to_vector("profile")
    )
    if profiles_df.isEmpty():
        return profiles_df.select("fips_code", "weeks", F.lit(0).alias("cluster"))

    def fit_kmeans(run_index: int) -> KMeansModel:
        return KMeans(
            k=k, seed=seed + run_index, maxIter=100, tol=1e-2, predictionCol="cluster"
        ).fit(profiles_df)

    with ThreadPoolExecutor(num_runs) as pool:
        models = pool.map(
            inheritable_thread_target(current_df.sparkSession)(fit_kmeans),
            range(num_runs),
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(profiles_df).select("fips_code", "weeks", "cluster")
