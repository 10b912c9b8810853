"""Spark session configuration shared by the jobs."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource

_SPLIT_BYTES = 16 * 1024 * 1024


def _default_spark_conf(spark: SparkSession) -> dict[str, str]:
    """Return defaults tuned for this workload. Values set by the deployment take precedence."""
    return {
        # Most raw files are only a few kilobytes. With the default 4 MB open cost, a task would read
        # only 32 of them and then write a tiny Parquet file.
        "spark.sql.files.openCostInBytes": str(256 * 1024),
        # The feed is highly repetitive, so rows expand to about 20x their Parquet size, and each task sorts
        # its whole input before deduplicating. The default 128 MB split would expand to gigabytes of rows.
        "spark.sql.files.maxPartitionBytes": str(_SPLIT_BYTES),
        # Streaming file discovery looks up each new file, by default with one task per file up to 10,000.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            max(spark.sparkContext.defaultParallelism, 16)
        ),
        # Casting 22 columns can generate a method too large to JIT-compile, so cap the method size.
        "spark.sql.codegen.hugeMethodLimit": "8000",
        # One county or area can account for a third of a join's rows, so skew handling is worth an extra shuffle.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    }


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the job configuration to an existing session and return it.

    Feed timestamps without a time zone are UTC, and weeks and snapshot stamps use UTC dates. Spark
    relies on the session time zone for both, so it is always set to UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for key, value in _default_spark_conf(spark).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def _estimate_source_bytes(rows: DataFrame, unknown_size: int) -> int:
    """Estimate the input size of `rows` from plan statistics, skipping sources that report `unknown_size`."""
    leaf_nodes = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(leaf_nodes.apply(index).stats().sizeInBytes())
        for index in range(leaf_nodes.size())
    )
    return sum(size for size in sizes if size != unknown_size)


@contextmanager
def small_tasks(rows: DataFrame, *more_rows: DataFrame) -> Iterator[None]:
    """Temporarily limit partition sizes so that sorts scale by task count rather than task size.

    Input splits are capped at 16 MB, even if the session is tuned for larger ones. Shuffles start with
    at least one partition per 16 MB of the given inputs, and adaptive query execution coalesces the
    small ones. The original session settings are restored on exit.
    """
    spark = rows.sparkSession
    sql_conf = spark._jsparkSession.sessionState().conf()
    input_bytes = sum(
        _estimate_source_bytes(df, sql_conf.defaultSizeInBytes())
        for df in (rows, *more_rows)
    )
    num_partitions = max(
        sql_conf.numShufflePartitions(), math.ceil(input_bytes / _SPLIT_BYTES)
    )
    overrides = {
        "spark.sql.files.maxPartitionBytes": min(
            sql_conf.filesMaxPartitionBytes(), _SPLIT_BYTES
        ),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_partitions,
    }
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def register_source(spark: SparkSession, source: type[DataSource]) -> str:
    """Register a Python data source with the session and return its format name."""
    # Spark resolves data sources through the active session, which is not set in a new thread.
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
    spark.dataSource.register(source)
    return source.name()


def build_session(
    app_name: str = "wardline",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a configured session. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName(app_name)
    builder = builder.config(
        map={
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            **(settings or {}),
        }
    )
    if master:
        builder = builder.master(master)
    return configure_session(builder.getOrCreate())
