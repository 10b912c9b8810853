"""Build a suffix array over many id sequences by prefix doubling, and use it to find repeats.

A suffix is keyed by (`doc_id`, `pos`) and ends at position `end` (exclusive). Its `path` lists the ranks
of its prefixes of length 1, 2, 4, ... Ranks preserve prefix order, so sorting by `path` gives the suffix
array. A suffix is resolved, and gets no further ranks, once no other can share a longer prefix with it.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm import corpus

_SUFFIX_COLUMNS = ["doc_id", "pos", "end", "before", "path"]
_NEIGHBOURS_ARROW_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in ("doc_id", "pos", "end", "before")),
        ("path", pa.list_(pa.int64())),
        *(
            (name, pa.int64())
            for name in ("source_id", "source_pos", "source_end", "reach")
        ),
    ]
)
_NEIGHBOURS_DDL = (
    "doc_id long, pos long, end long, before long, path array<long>, "
    "source_id long, source_pos long, source_end long, reach long"
)


def add_rank(distinct_df: DataFrame, *key_cols: str) -> DataFrame:
    """Add a `rank` that increases with `key_cols`. Ranks have gaps and are only stable once materialized."""
    sorted_df = distinct_df.repartitionByRange(*key_cols).sortWithinPartitions(
        *key_cols
    )
    return sorted_df.withColumn("rank", F.monotonically_increasing_id())


def sort_suffixes(sequences_df: DataFrame, temp_dir: str) -> DataFrame:
    """Compute the `path` and the preceding id (`before`) for each (`doc_id`, `pos`, `end`, `id`) row.

    Each round pairs every unresolved suffix with the one `prefix_length` ids ahead, ranks the distinct pairs
    with a range sort and joins the ranks back. A frequent prefix is thus a single row in the sort and a skewed
    join key that Spark splits. A sequence is excluded from later rounds once all its suffixes are resolved.
    """
    sequence_window = Window.partitionBy("doc_id", "end")
    ordered_window = sequence_window.orderBy("pos")
    previous_id = F.lag("id").over(ordered_window).alias("before")
    suffixes_df = sequences_df.select(
        "doc_id",
        "pos",
        "end",
        previous_id,
        F.array("id").alias("path"),
        F.lit(True).alias("open"),
    )
    resolved_dfs = []
    for step in count():
        prefix_length = 1 << step
        next_path = F.coalesce(
            F.lead("path", prefix_length).over(ordered_window),
            F.array().cast("array<long>"),
        )
        paired_df = suffixes_df.withColumns(
            {
                "head": F.element_at("path", -1),
                "rest": F.when(F.col("open"), next_path),
                "live": F.max("open").over(sequence_window),
            }
        )
        paired_df = corpus.spill(paired_df, "suffixes", temp_dir)
        unresolved_df = paired_df.filter("open")
        if unresolved_df.isEmpty():
            return reduce(
                DataFrame.union, [*resolved_dfs, paired_df.select(*_SUFFIX_COLUMNS)]
            )
        resolved_dfs.append(paired_df.filter("NOT live").select(*_SUFFIX_COLUMNS))

        distinct_pairs_df = unresolved_df.groupBy("head", "rest").agg(
            F.expr(f"count(*) > 1 AND max(end - pos) > {2 * prefix_length} AS open")
        )
        ranks_df = corpus.spill(
            add_rank(distinct_pairs_df, "head", "rest"), "ranks", temp_dir
        )
        extended_df = unresolved_df.drop("open").join(ranks_df, ["head", "rest"])
        extended_df = extended_df.withColumn(
            "path", F.array_append("path", F.col("rank"))
        )
        suffixes_df = extended_df.select(*_SUFFIX_COLUMNS, "open").union(
            paired_df.filter("live AND NOT open").select(*_SUFFIX_COLUMNS, "open")
        )


def _iter_suffix_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch[name].to_pylist() for name in _SUFFIX_COLUMNS))


def _emit_neighbour_pair(suffix: tuple, source: tuple) -> Iterator[tuple]:
    """Yield the pair unless it has no common prefix or only continues a match that starts one id earlier."""
    num_shared_ranks = next(
        (i for i, (a, b) in enumerate(zip(suffix[4], source[4])) if a != b),
        len(suffix[4]),
    )
    if num_shared_ranks and (suffix[3] is None or suffix[3] != source[3]):
        yield *suffix[:4], None, *source[:3], 1 << num_shared_ranks


def _scan_neighbours(suffixes: Iterator[tuple]) -> Iterator[tuple]:
    """Pair each suffix with the nearest suffix on either side that starts earlier in the corpus.

    These two bound the deepest common-prefix interval in which the suffix is not the first occurrence. A
    suffix whose neighbour may be in another partition is emitted with a null source for the second scan.
    """
    stack, first_id, previous = [], None, None
    for suffix in suffixes:
        if previous and suffix[4] == previous[4]:
            yield from _emit_neighbour_pair(suffix, previous)
            continue
        if not previous:
            first_id = suffix[4][0]
        elif suffix[4][0] != previous[4][0]:
            stack.clear()
        while stack and stack[-1][0][:2] > suffix[:2]:
            yield from _emit_neighbour_pair(stack.pop()[0], suffix)
        is_deferred = not stack and suffix[4][0] == first_id
        if stack:
            yield from _emit_neighbour_pair(suffix, stack[-1][0])
        elif is_deferred:
            yield *suffix, None, None, None, None
        stack.append((previous := suffix, is_deferred))
    yield from (
        (*suffix, None, None, None, None)
        for suffix, is_deferred in stack
        if not is_deferred
    )


def _scan_neighbour_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    neighbours = _scan_neighbours(_iter_suffix_rows(batches))
    while rows := [row for _, row in zip(range(10_000), neighbours)]:
        yield pa.record_batch(list(map(list, zip(*rows))), _NEIGHBOURS_ARROW_SCHEMA)


def find_earlier_neighbours(suffixes_df: DataFrame, temp_dir: str) -> DataFrame:
    """Find candidate starts of maximal repeats: a suffix, an earlier `source_` suffix and a match length bound `reach`.

    Range partitions of the suffix array are scanned in parallel. Only the running minima at each partition's
    boundaries, typically logarithmic in number, are compared across partitions in a second scan.
    """
    sort_cols = ["path", "doc_id", "pos"]
    sorted_df = suffixes_df.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    within_partition_df = corpus.spill(
        sorted_df.mapInArrow(_scan_neighbour_batches, _NEIGHBOURS_DDL),
        "neighbours",
        temp_dir,
    )
    boundary_df = (
        within_partition_df.filter("source_id IS NULL")
        .repartition(F.col("path")[0])
        .sortWithinPartitions(*sort_cols)
    )
    cross_partition_df = boundary_df.mapInArrow(
        _scan_neighbour_batches, _NEIGHBOURS_DDL
    )
    return (
        within_partition_df.union(cross_partition_df)
        .filter("source_id IS NOT NULL")
        .drop("before", "path")
    )


def find_frequent_ids(suffixes_df: DataFrame, min_documents: float) -> DataFrame:
    """Return each `id` that starts a suffix in at least `min_documents` distinct documents."""
    doc_counts_df = suffixes_df.groupBy(F.col("path")[0].alias("id")).agg(
        F.count_distinct("doc_id").alias("documents")
    )
    return doc_counts_df.filter(F.col("documents") >= min_documents).select("id")
