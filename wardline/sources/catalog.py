"""Create, overwrite and query catalog tables."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardline.functions.values import quote_identifier
from wardline.session import configure_session
from wardline.sources import datasets, paths


def _quote_identifier(name: str) -> str:
    return ".".join(quote_identifier(part) for part in name.split("."))


def _string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_namespace(
    spark: SparkSession, namespace: str, location: str | None = None
) -> None:
    """Create the namespace if it does not exist, at `location` or in the session's warehouse."""
    location_clause = f" LOCATION {_string_literal(location)}" if location else ""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(namespace)}{location_clause}"
    )


def _describe_metadata(spark: SparkSession, subject: str) -> dict[str, str]:
    return {row[0]: row[1] for row in spark.sql(f"DESCRIBE {subject}").collect()}


def _blue_green_locations(spark: SparkSession, table: str) -> tuple[str, str]:
    """Return the table's blue and green locations under its namespace, creating the namespace if needed."""
    namespace, _, name = table.rpartition(".")
    namespace = namespace or spark.catalog.currentDatabase()
    ensure_namespace(spark, namespace)
    base_path = _describe_metadata(spark, f"SCHEMA {_quote_identifier(namespace)}")[
        "Location"
    ]
    return paths.join(base_path, f"{name.lower()}-blue"), paths.join(
        base_path, f"{name.lower()}-green"
    )


def _stage_table(df: DataFrame, table: str) -> Callable[[], DataFrame]:
    """Write `df` to the table's inactive location and return a callback that switches the table to it."""
    spark = df.sparkSession
    quoted_name = _quote_identifier(table)
    blue, green = _blue_green_locations(spark, table)
    metadata = (
        _describe_metadata(spark, f"TABLE EXTENDED {quoted_name}")
        if spark.catalog.tableExists(quoted_name)
        else {}
    )
    staging_path = (
        green if metadata.get("Location", "").rstrip("/").endswith("-blue") else blue
    )
    datasets.replace(df, staging_path)
    is_unpartitioned_parquet = (
        metadata.get("Provider", "").lower() == "parquet"
        and "# Partition Information" not in metadata
    )

    def commit() -> DataFrame:
        if is_unpartitioned_parquet and spark.table(quoted_name).dtypes == df.dtypes:
            spark.sql(
                f"ALTER TABLE {quoted_name} SET LOCATION {_string_literal(staging_path)}"
            )
        else:
            spark.sql(f"DROP TABLE IF EXISTS {quoted_name}")
            spark.catalog.createTable(
                quoted_name, path=staging_path, source="parquet", schema=df.schema
            )
        spark.catalog.refreshTable(quoted_name)
        return spark.table(quoted_name)

    return commit


def publish(df: DataFrame, table: str) -> DataFrame:
    """Overwrite the table's data and schema with `df` using a blue-green swap, and return the table.

    The data is written to the inactive location before the catalog is updated. As a result, readers
    never see a partial write, `df` may be derived from the table itself, and an interrupted run needs
    no manual cleanup. The table is briefly unavailable only when a schema or format change requires
    dropping and recreating it.
    """
    return _stage_table(df, table)()


def publish_tables(dfs_by_table: Mapping[str, DataFrame]) -> list[DataFrame]:
    """Publish related tables like `publish`, staging all of them before switching any."""
    commit_callbacks = [_stage_table(df, table) for table, df in dfs_by_table.items()]
    return [commit() for commit in commit_callbacks]


def get_weekly_dataset(
    spark: SparkSession, table: str, schema: StructType
) -> tuple[datasets.WeeklyDataset, bool]:
    """Return the week-partitioned dataset at the table's `-weeks` location and whether the table points to it."""
    weekly_path = (
        _blue_green_locations(spark, table)[0].removesuffix("-blue") + "-weeks"
    )
    location = _describe_metadata(spark, f"TABLE EXTENDED {_quote_identifier(table)}")[
        "Location"
    ]
    return datasets.WeeklyDataset(spark, weekly_path, schema), location.rstrip(
        "/"
    ).endswith("-weeks")


def serve_weekly_store(dataset: datasets.WeeklyDataset, table: str) -> None:
    """Recreate the table as an external table over `dataset`, partitioned by `week`.

    Partitions are registered in the catalog, so a query that filters on `week` lists only the matching ones.
    """
    quoted_name = _quote_identifier(table)
    location = _string_literal(dataset.folder)
    dataset.spark.sql(f"DROP TABLE IF EXISTS {quoted_name}")
    dataset.spark.sql(
        f"CREATE TABLE {quoted_name} ({dataset.schema.toDDL()}) USING parquet PARTITIONED BY (week) LOCATION {location}"
    )
    register_week_partitions(dataset.spark, table)


def register_week_partitions(spark: SparkSession, table: str) -> None:
    """Register new week partitions in the catalog and refresh the table to pick up overwritten files."""
    spark.catalog.recoverPartitions(_quote_identifier(table))
    spark.catalog.refreshTable(_quote_identifier(table))


def read_latest_partition(spark: SparkSession, table: str) -> DataFrame:
    """Read the table's latest `week` partition, identified from catalog metadata alone."""
    quoted_name = _quote_identifier(table)
    partitions_df = spark.sql(f"SHOW PARTITIONS {quoted_name}")
    latest_week_df = partitions_df.selectExpr(
        "max(try_cast(substring_index(partition, '=', -1) AS DATE)) AS week"
    )
    return spark.table(quoted_name).filter(
        datasets.week_filter(datasets.collect_distinct_weeks(latest_week_df))
    )


@dataclass(frozen=True)
class Connector:
    """A table outside the catalog, identified by a Spark data source format and its options.

    The options are connector-specific, such as a table name, path or staging location.
    """

    format: str
    options: Mapping[str, str] = field(default_factory=dict)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table's data and schema."""
        df.write.format(self.format).options(**self.options).mode("overwrite").save()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table through its connector."""
        return (
            configure_session(spark)
            .read.format(self.format)
            .options(**self.options)
            .load()
        )


def recreate_table(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """Drop the table and its data, then recreate it empty. The namespace is created if needed."""
    quoted_name = _quote_identifier(table)
    blue, green = _blue_green_locations(spark, table)
    spark.sql(f"DROP TABLE IF EXISTS {quoted_name}")
    datasets.replace(datasets.empty(spark, schema), blue)
    if paths.exists(spark, green):
        datasets.replace(datasets.empty(spark, schema), green)
    return spark.catalog.createTable(
        quoted_name, path=blue, source="parquet", schema=schema
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its name, position, type, nullability and the total row count."""
    column_structs = [
        F.struct(
            F.lit(column.name).alias("column_name"),
            F.lit(ordinal).alias("ordinal"),
            F.lit(column.dataType.simpleString()).alias("data_type"),
            F.lit(column.nullable).alias("nullable"),
        )
        for ordinal, column in enumerate(df.schema, start=1)
    ]
    return df.agg(F.count("*").alias("total_records")).select(
        F.inline(F.array(*column_structs)), "total_records"
    )


def query(spark: SparkSession, sql: str, **parameters: Any) -> DataFrame:
    """Run a parameterized SQL query. `:name` parameters are bound as values and never parsed as SQL."""
    return configure_session(spark).sql(sql, args=parameters)
