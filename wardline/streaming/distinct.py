"""Deduplicate a stream of records, regardless of how often or how late duplicates arrive.

Spark's streaming `dropDuplicates` sends all duplicates of a record to one task and keeps every record
in executor state indefinitely. Here duplicates are reduced before the shuffle, and the stored dataset
serves as the state. It is partitioned by week, so each batch reads digests only for the weeks it contains.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType, LongType, StructType

from wardline.functions import values
from wardline.operators import records
from wardline.operators.ranking import first_per_group
from wardline.schema import FIELDS, RAW_SCHEMA, build_schema
from wardline.sources import datasets

_INDEX_SCHEMA = build_schema(
    {"high": LongType(), "low": LongType(), "batch": LongType(), "week": DateType()}
)
_STORED_SCHEMA = StructType([*RAW_SCHEMA, *_INDEX_SCHEMA])


def _compact_partitions(dataset: datasets.WeeklyDataset, batch_id: int) -> None:
    """Compact the weekly partitions that contain files from multiple batches."""
    fragmented_df = (
        dataset.read()
        .groupBy("week")
        .agg(F.expr("min(batch) < max(batch) AS scattered"))
        .filter("scattered")
    )
    if weeks := datasets.collect_distinct_weeks(fragmented_df):
        dataset.replace_weeks(
            dataset.read()
            .filter(datasets.week_filter(weeks))
            .withColumn("batch", F.lit(batch_id))
        )


def append_distinct_records(
    raw_df: DataFrame, path: str, checkpoint_path: str, compact_every: int = 16
) -> DataStreamWriter:
    """Return a stream writer that appends only records that are not already stored.

    Records are duplicates if all their fields have the same raw text. Writes are idempotent, so a
    replayed batch adds nothing. Every `compact_every` batches, weekly partitions with files from
    multiple batches are compacted into fewer files.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        dataset = datasets.WeeklyDataset(batch_df.sparkSession, path, _STORED_SCHEMA)
        dataset.recover()
        with_week_df = batch_df.withColumn("week", records.parse_week(batch_df))
        candidates_df = with_week_df.withColumn(
            "digest", values.fingerprint(FIELDS)
        ).select(*FIELDS, "week", "digest.*")
        index_df = (
            dataset.read()
            .select(*_INDEX_SCHEMA.names)
            .filter(datasets.week_filter(datasets.collect_distinct_weeks(with_week_df)))
        )
        # Deduplicate against stored records and within the batch in one shuffle: stored digests sort first.
        combined_df = candidates_df.unionByName(index_df, allowMissingColumns=True)
        new_records_df = first_per_group(
            combined_df, ["high", "low"], [F.asc_nulls_last("batch")]
        ).filter("batch IS NULL")
        datasets.append_partitions(
            new_records_df.withColumn("batch", F.lit(batch_id)).to(_STORED_SCHEMA),
            path,
            "week",
        )
        if batch_id % compact_every == compact_every - 1:
            _compact_partitions(dataset, batch_id)

    return (
        raw_df.select(*FIELDS)
        .writeStream.foreachBatch(append_batch)
        .option("checkpointLocation", checkpoint_path)
    )


def read_distinct_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the deduplicated records, with all fields as raw text."""
    return datasets.read(spark, path, _STORED_SCHEMA).select(*FIELDS)
