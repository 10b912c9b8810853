"""Read and write Parquet datasets, with full overwrites or dynamic partition overwrites by week."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardline.sources import paths


def _rebalance_by_partition(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    # Rebalancing avoids small files while still splitting skewed partitions across tasks.
    return rows.hint("rebalance", *columns) if columns else rows


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimiser can eliminate from joins and unions."""
    return spark.range(0).filter("false").drop("id").to(schema)


def read(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the dataset with `schema`, or return an empty DataFrame if it does not exist yet."""
    if not paths.exists(spark, folder):
        return empty(spark, schema)
    return spark.read.schema(schema).parquet(folder).to(schema)


def replace(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the entire dataset with `rows` and return a DataFrame over the written files."""
    writer = (
        _rebalance_by_partition(rows, partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
    )
    writer.parquet(folder, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def replace_partitions(rows: DataFrame, folder: str, column: str) -> None:
    """Overwrite the partitions present in `rows`, leaving all other partitions untouched."""
    writer = (
        _rebalance_by_partition(rows, [column])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.parquet(folder, partitionBy=column)


def append_partitions(rows: DataFrame, folder: str, column: str) -> None:
    """Append `rows` to their partitions as new files."""
    _rebalance_by_partition(rows, [column]).write.mode("append").parquet(
        folder, partitionBy=column
    )


def collect_distinct_weeks(rows: DataFrame) -> set[int | None]:
    """Collect the distinct `week` values as days since the Unix epoch. Low cardinality makes this safe."""
    return {row[0] for row in rows.select(F.unix_date("week")).distinct().collect()}


def week_filter(weeks: Collection[int | None]) -> Column:
    """Build a `week` predicate from `collect_distinct_weeks` output, enabling partition and row group pruning."""
    dates = ", ".join(
        f"date_from_unix_date({day})" for day in sorted(set(weeks) - {None})
    )
    condition = f"week IS NOT NULL AND week IN ({dates})" if dates else "false"
    return F.expr(f"{condition} OR week IS NULL" if None in weeks else condition)


@dataclass(frozen=True)
class WeeklyDataset:
    """A dataset partitioned by `week` whose partitions are rewritten from their existing rows.

    Dynamic partition overwrite is not atomic: a failure between deleting a partition and moving in its
    replacement would lose data. New rows are therefore written to a write-ahead journal first, and
    `recover` replays a journal that was not fully applied. Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str
    schema: StructType

    @property
    def _journal(self) -> str:
        return paths.join(self.folder, "_journal")

    @property
    def _state(self) -> str:
        return paths.join(self.folder, "_journal_state")

    def read(self) -> DataFrame:
        return read(self.spark, self.folder, self.schema)

    def replace_weeks(self, rows: DataFrame) -> DataFrame:
        """Overwrite the week partitions present in `rows` and return the written rows."""
        rows.to(self.schema).write.mode("overwrite").parquet(
            paths.join(self._journal, "rows")
        )
        paths.write_marker(self.spark, self._state, "pending")
        return self._apply()

    def recover(self) -> None:
        """Complete an interrupted overwrite. Call this before deriving new rows from the existing data."""
        if paths.read_marker(self.spark, self._state) == "pending":
            self._apply()

    def _apply(self) -> DataFrame:
        journal_df = read(self.spark, paths.join(self._journal, "rows"), self.schema)
        replace_partitions(journal_df, self.folder, "week")
        paths.write_marker(self.spark, self._state, "applied")
        return journal_df
