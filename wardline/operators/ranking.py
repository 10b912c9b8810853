"""Per-group ranking that scales to large or skewed groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.sources import scratch

# Ids are bucketed into blocks of 2**16 ids, and blocks into sections of 2**24 blocks.
_BLOCK_BITS = 16
_SECTION_BITS = 24


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank: str
) -> DataFrame:
    """Return the top `n` rows of each group by `order`, with a 1-based row number in the column `rank`.

    Spark plans this as a window group limit on both sides of the shuffle (for `n` up to 1,000). Each
    task shuffles at most `n` rows per group, so a hot key does not cause a skewed partition.
    """
    ranked_df = rows.withColumn(
        rank, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.filter(f"{rank} <= {n}")


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group by `order`, keeping all its columns."""
    return top_per_group(rows, keys, order, 1, "_rank").drop("_rank")


def _count_preceding_rows(*partition_cols: str, order: str) -> Column:
    return F.sum("rows").over(
        Window.partitionBy(*partition_cols).orderBy(order)
    ) - F.col("rows")


def with_position(
    rows: DataFrame, group_col: str, id_col: str, position: str
) -> DataFrame:
    """Add a 0-based row number within each group, ordered by a unique integer id. Group and id must be non-null.

    A plain window would sort an entire group in one task. Instead, rows are numbered within blocks
    of adjacent ids, and each block's offset comes from running totals of block and section counts.
    Because ids are unique, no window partition exceeds 2**24 rows, regardless of their distribution.
    """
    bucketed_df = rows.withColumn(
        "_block", F.shiftright(F.col(id_col).cast("long"), _BLOCK_BITS)
    )
    block_counts_df = (
        bucketed_df.groupBy(group_col, "_block")
        .agg(F.count("*").alias("rows"))
        .withColumn("section", F.shiftright("_block", _SECTION_BITS))
    )
    section_offsets_df = (
        block_counts_df.groupBy(group_col, "section")
        .agg(F.sum("rows").alias("rows"))
        .select(
            group_col,
            "section",
            _count_preceding_rows(group_col, order="section").alias("section_start"),
        )
    )
    block_offset = F.col("section_start") + _count_preceding_rows(
        group_col, "section", order="_block"
    )
    block_offsets_df = block_counts_df.join(
        section_offsets_df, [group_col, "section"]
    ).select(group_col, "_block", block_offset.alias("_start"))
    index_in_block = (
        F.row_number().over(Window.partitionBy(group_col, "_block").orderBy(id_col)) - 1
    )
    joined_df = bucketed_df.join(
        scratch.materialize(block_offsets_df, "block-starts"), [group_col, "_block"]
    )
    return joined_df.select(
        *rows.columns, (F.col("_start") + index_in_block).alias(position)
    )
