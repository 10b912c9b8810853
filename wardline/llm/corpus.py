"""Spark-side helpers shared by the operators: reading documents, sizing partitions and spilling to tables."""

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.ranking import first_per_group
from wardline.sources import scratch

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string and invalid UTF-8 with U+FFFD."""
    return documents.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id",
        "coalesce(make_valid_utf8(CAST(text AS string)), '') AS text",
    )


def deduplicate_by_id(
    rows: DataFrame, id_column: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Drop rows with a null id and deduplicate by id, keeping the row with the greatest `content` value.

    Only the ids are shuffled to find duplicates, and only the duplicated rows are ranked.
    """
    non_null_df = rows.filter(F.col(id_column).isNotNull())
    duplicate_ids_df = (
        non_null_df.select(id_column)
        .groupBy(id_column)
        .count()
        .filter("count > 1")
        .select(id_column)
    )
    if duplicate_ids_df.isEmpty():
        return non_null_df
    duplicate_ids_df = spill(duplicate_ids_df, "repeated-ids")
    order_by = [F.desc_nulls_last(content), F.xxhash64(F.to_json(F.struct("*")))]
    deduplicated_df = first_per_group(
        non_null_df.join(duplicate_ids_df, id_column, "left_semi"),
        [id_column],
        order_by,
    )
    return (
        non_null_df.join(duplicate_ids_df, id_column, "left_anti")
        .unionByName(deduplicated_df)
        .select(*map(quoted, rows.columns))
    )


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark treats it literally, including any dots."""
    return "`" + name.replace("`", "``") + "`"


def total(rows: DataFrame, expression: str) -> int:
    """Sum a SQL expression over all rows, returning 0 for an empty DataFrame."""
    return rows.selectExpr(f"coalesce(sum({expression}), 0)").first()[0]


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def bucket_count(total_size: float, bucket_size: float, min_buckets: int = 1) -> int:
    """Return the number of buckets needed to split `total_size` into buckets of about `bucket_size`."""
    return max(math.ceil(total_size / bucket_size), min_buckets)


def spill(rows: DataFrame, label: str, within: str | None = None) -> DataFrame:
    """Materialize `rows` as a table in the shared folder and clean up the upstream shuffle files.

    The table survives executor loss, so the shuffle files are never needed again. They would otherwise
    stay on disk until Spark's next garbage collection.
    """
    conf = rows.sparkSession.conf
    previous_setting = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return scratch.materialize(rows, label, within)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_setting)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
