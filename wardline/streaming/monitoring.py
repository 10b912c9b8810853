"""Monitor the volume and data quality of incoming records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, TimestampType

from wardline.operators import quality
from wardline.schema import build_schema
from wardline.sources import datasets

WINDOW_SCHEMA = build_schema(
    {
        "window_start": TimestampType(),
        **dict.fromkeys(
            ("total_rows", "null_admissions", "bad_dates", "missing_codes"), LongType()
        ),
    }
)


def maintain_quality_windows(
    raw_df: DataFrame, path: str, checkpoint_path: str
) -> DataStreamWriter:
    """Return a stream writer that maintains total and invalid record counts per 12-hour refresh window.

    The state grows by only two small rows per day, so no watermark is needed and the full result is
    rewritten after each batch.
    """

    def overwrite_windows(windows_df: DataFrame, _batch_id: int) -> None:
        datasets.replace(windows_df, path)

    writer = quality.arrival_quality(raw_df).writeStream.outputMode("complete")
    return writer.foreachBatch(overwrite_windows).option(
        "checkpointLocation", checkpoint_path
    )


def read_quality_windows(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored data quality counts, one row per non-empty window."""
    return datasets.read(spark, path, WINDOW_SCHEMA)
