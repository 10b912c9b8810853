"""Approximate nearest neighbour search by inner product, using shifted Hilbert curves (Liao et al., ICDE 2001).

Each curve sorts the vectors by the Hilbert key of a different shifted random projection, biased towards the
directions of highest variance. A query is compared with the vectors in a window around its position on each
curve, and the top candidates from all windows are ranked by exact inner product.

The required window size depends on the data, so it is calibrated: a sample of the queries is searched
by brute force, and the window is made just wide enough to reach the target `recall` on that sample.
Clustered embeddings need only a narrow window, while unstructured vectors need a fraction of the whole table.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm import corpus
from wardline.llm.batches import (
    groups,
    split_build_and_stream,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    run_starts,
    unpack_binary,
)
from wardline.operators.ranking import top_per_group
from wardline.sources import scratch

_log = logging.getLogger(__name__)

_AXES, _BITS = 12, 5
_SHIFT = 0.2
_MIN_WINDOW = 64
# Number of consecutive items on a curve that a task holds in memory at a time.
_BLOCK = 8192
# Nearby probes share one matrix multiplication. Each group spans an eighth of the window, or this minimum if larger.
_MIN_STRIDE = 16
_QUERY_BATCH_SIZE = 256
_RESULTS_DDL = "probe long, ids array<long>, scores array<double>"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert curve index for each row of grid coordinates (Skilling, 2004)."""
    axes = cells.T.astype(np.int64, order="C")
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            high_bit = (axis >> bit) & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - high_bit)
            axis ^= swap_mask
            axes[0] ^= swap_mask | low_mask * high_bit
    axes = np.bitwise_xor.accumulate(axes)
    axes ^= np.bitwise_xor.reduce([axes[-1] >> shift for shift in range(1, bits + 1)])
    keys = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (axis >> bit) & 1
    return keys


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _project_to_unit_sphere(
    vectors: np.ndarray, is_query: np.ndarray, max_norm: float
) -> np.ndarray:
    """Map to unit vectors with one extra dimension, reducing maximum inner product search to nearest neighbour search."""
    norms = np.hypot.reduce(vectors, axis=1, initial=0.0)
    scaled = vectors / np.where(is_query, norms, max_norm)[:, None]
    return np.column_stack(
        [scaled, np.sqrt(np.clip(1 - (scaled**2).sum(axis=1), 0, None))]
    )


@dataclass(frozen=True)
class _Curves:
    """Per-curve projections and offsets that map a vector to approximately standard normal coordinates."""

    greatest_norm: float
    projections: list[np.ndarray]
    offsets: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, max_norm: float, count: int) -> "_Curves":
        points = _project_to_unit_sphere(sample, np.zeros(len(sample), bool), max_norm)
        rng = np.random.default_rng(0)
        centred = points - points.mean(axis=0)
        projections = []
        offsets = []
        for _ in range(count):
            # Run a single power iteration on the covariance. More would make all curves converge on the same few directions.
            axes = np.linalg.qr(
                centred.T @ (centred @ rng.standard_normal((points.shape[1], _AXES)))
            )[0]
            projections.append(axes / np.maximum((points @ axes).std(axis=0), 1e-6))
            offsets.append(
                rng.normal(0, _SHIFT, axes.shape[1])
                - np.median(points @ projections[-1], axis=0)
            )
        return cls(max_norm, projections, offsets)

    def keys(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            is_query = batch["is_query"].to_numpy(zero_copy_only=False)
            points = _project_to_unit_sphere(
                _to_matrix(batch["vector"]), is_query, self.greatest_norm
            )
            for curve, (projection, offset) in enumerate(
                zip(self.projections, self.offsets)
            ):
                uniform = np.nan_to_num(
                    0.5 + 0.5 * np.tanh(0.85 * (points @ projection + offset))
                )
                keys = hilbert_keys(np.minimum(uniform * 2**_BITS, 2**_BITS - 1), _BITS)
                yield pa.record_batch(
                    {
                        "curve": np.full(len(keys), curve),
                        "key": keys,
                        "is_query": is_query,
                        "id": batch["id"],
                    }
                )


def _select_candidates(
    queries: np.ndarray,
    items: np.ndarray,
    max_abs: float,
    k: int,
    in_window: np.ndarray | bool = True,
) -> np.ndarray:
    """Return the (query, item) index pairs that may be in a query's top `k` within its window, allowing for rounding error.

    `max_abs` is an upper bound on the absolute value of any item component.
    """
    approx_scores = np.where(in_window, queries @ items.T, -np.inf)
    kth = min(k, len(items))
    error_bound = 1e-12 * np.abs(queries).sum(axis=1) * max_abs
    return np.argwhere(
        in_window
        & ~(
            approx_scores
            < (np.partition(approx_scores, -kth)[:, -kth] - error_bound)[:, None]
        )
    )


def _exact_scores(
    queries: np.ndarray, items: np.ndarray, query_idx: np.ndarray, item_idx: np.ndarray
) -> np.ndarray:
    """Compute inner products, summing in dimension order so that a pair gets the same score in every batch."""
    scores = np.zeros(len(query_idx))
    for query_column, item_column in zip(queries.T, items.T):
        scores += query_column[query_idx] * item_column[item_idx]
    return scores


def _top_k_per_probe(
    probes: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.RecordBatch:
    """Deduplicate the scored pairs and return the top `k` items for each probe."""
    order = np.lexsort((ids, -scores, probes))
    order = order[run_starts(probes[order], ids[order])]
    starts = run_starts(probes[order])
    counts = np.diff(starts, append=len(order)).clip(max=k)
    top_idx = order[concat_ranges(starts, counts)]
    offsets = lengths_to_offsets(counts).astype(np.int32)
    list_arrays = [
        pa.ListArray.from_arrays(offsets, values[top_idx]) for values in (ids, scores)
    ]
    return pa.record_batch(
        [probes[order[starts]], *list_arrays], ["probe", "ids", "scores"]
    )


def _brute_force_search(
    batches: Iterator[pa.RecordBatch], probes: pa.RecordBatch, k: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        ids = batch["id"].to_numpy()
        items = _to_matrix(batch["vector"])
        for probe_batch in pa.table(probes).to_batches(_QUERY_BATCH_SIZE):
            queries = _to_matrix(probe_batch["vector"])
            query_idx, item_idx = _select_candidates(
                queries, items, np.abs(items).max(), k
            ).T
            yield _top_k_per_probe(
                probe_batch["id"].to_numpy()[query_idx],
                ids[item_idx],
                _exact_scores(queries, items, query_idx, item_idx),
                k,
            )


def _select_window_candidates(
    queries: np.ndarray, places: np.ndarray, items: np.ndarray, window: int, k: int
) -> np.ndarray:
    """Apply `_select_candidates` to the items within `window` of each query's position.

    `places` holds the query positions, sorted ascending and relative to the first item.
    """
    max_abs = np.abs(items).max()
    stride = max(window // 8, _MIN_STRIDE)
    pairs = []
    starts = run_starts(places // stride, np.arange(len(places)) // _QUERY_BATCH_SIZE)
    for start, stop in pairwise([*starts, len(places)]):
        item_start = max(places[start] - window, 0)
        item_stop = min(places[stop - 1] + window + 1, len(items))
        in_window = (
            np.abs(np.arange(item_start, item_stop) - places[start:stop, None])
            <= window
        )
        pairs.append(
            _select_candidates(
                queries[start:stop], items[item_start:item_stop], max_abs, k, in_window
            )
            + (start, item_start)
        )
    return np.concatenate(pairs)


def _search_blocks(
    batches: Iterator[pa.RecordBatch], entry: type, window: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Find the top `k` items for each probe in each block.

    Each block must list its items before its probes, both sorted by position, with vectors packed as dtype `entry`.
    """

    def unpack_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        return (
            unpack_binary(rows["vector"], entry)[0]
            .reshape(len(rows), -1)
            .astype(np.float64)
        )

    for block_batches in groups(batches, "block"):
        item_rows, probe_batches = split_build_and_stream(block_batches, "is_query")
        for probe_batch in probe_batches:
            queries = unpack_matrix(probe_batch)
            items = unpack_matrix(item_rows)
            places = probe_batch["place"].to_numpy() - item_rows["place"][0].as_py()
            query_idx, item_idx = _select_window_candidates(
                queries, places, items, window, k
            ).T
            scores = _exact_scores(queries, items, query_idx, item_idx)
            yield _top_k_per_probe(
                probe_batch["id"].to_numpy()[query_idx],
                item_rows["id"].to_numpy()[item_idx],
                scores,
                k,
            )


def _pack_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = pack_binary(
            batch["vector"].flatten().to_numpy(),
            lengths_to_offsets(batch["vector"].value_lengths().to_numpy()),
        )
        yield batch.select(["is_query", "id"]).append_column("vector", packed)


def _combine_partial_top_k(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Merge each probe's partial top-k lists within a batch, leaving fewer rows for the final ranking."""
    for batch in filter(len, batches):
        probes = np.repeat(
            batch["probe"].to_numpy(), batch["ids"].value_lengths().to_numpy()
        )
        yield _top_k_per_probe(
            probes,
            batch["ids"].flatten().to_numpy(),
            batch["scores"].flatten().to_numpy(),
            k,
        )


def _merge_top_k(partial_results: DataFrame, k: int) -> DataFrame:
    pairs = partial_results.selectExpr(
        "probe", "inline(arrays_zip(ids, scores)) AS (id, score)"
    ).distinct()
    return top_per_group(pairs, ["probe"], [F.desc("score"), F.asc("id")], k, "rank")


def _count_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    running_count = 0
    for batch in batches:
        counts = running_count + lengths_to_offsets(
            ~batch["is_query"].to_numpy(zero_copy_only=False)
        )
        running_count = counts[-1]
        yield batch.append_column("before", pa.array(counts[:-1]))


def _compute_curve_positions(
    points: DataFrame, curves: _Curves, size: int, folder: str
) -> DataFrame:
    """Compute the position of every item and probe on each curve, defined as the number of preceding items."""
    sort_keys = ["curve", "key", "id", "is_query"]
    keyed = points.mapInArrow(
        curves.keys, "curve long, key long, is_query boolean, id long"
    )
    ordered = (
        corpus.spill(keyed, "keys", folder)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    with_partition_id = ordered.select(
        "curve", "is_query", "id", F.spark_partition_id().alias("part")
    )
    counted = with_partition_id.mapInArrow(
        _count_items, "curve long, is_query boolean, id long, part int, before long"
    )
    counted = corpus.spill(counted, "ordered", folder)
    # Collects only one count per partition to the driver.
    partition_sizes = dict(
        counted.filter("NOT is_query").groupBy("part").agg(F.count("*")).collect()
    )
    partition_offsets = lengths_to_offsets(
        [
            partition_sizes.get(part, 0)
            for part in range(counted.agg(F.max("part")).first()[0] + 1)
        ]
    )
    position = (
        F.get(F.lit(partition_offsets), F.col("part"))
        + F.col("before")
        - F.col("curve") * size
    )
    return counted.select("curve", "is_query", "id", position.alias("place"))


def _measure_window(
    items: DataFrame,
    probes: DataFrame,
    places: DataFrame,
    k: int,
    recall: float,
    sample: int,
) -> int:
    """Return the window radius that covers `recall` of the sampled probes' true neighbours on at least one curve."""
    sampled_probes = (
        probes.orderBy(F.xxhash64("id"), "id")
        .limit(sample)
        .toArrow()
        .combine_chunks()
        .to_batches()[0]
    )
    ground_truth = _merge_top_k(
        items.mapInArrow(
            partial(_brute_force_search, probes=sampled_probes, k=k), _RESULTS_DDL
        ),
        k,
    )
    item_positions = places.filter("NOT is_query").join(F.broadcast(ground_truth), "id")
    probe_positions = places.filter("is_query").selectExpr(
        "curve", "id AS probe", "place AS origin"
    )
    grouped_pairs = probe_positions.join(
        F.broadcast(item_positions), ["curve", "probe"]
    ).groupBy("probe", "id")
    min_distances = grouped_pairs.agg(
        F.min(F.abs(F.col("place") - F.col("origin"))).alias("distance")
    )
    return int(min_distances.agg(F.ceil(F.percentile("distance", recall))).first()[0])


def _search_windows(
    points: DataFrame, places: DataFrame, size: int, window: int, k: int
) -> DataFrame:
    """Return each probe's top `k` items within `window` positions of it on any curve. Each curve has `size` items."""
    dtype = (
        np.float32 if dict(points.dtypes)["vector"] == "array<float>" else np.float64
    )
    packed = points.mapInArrow(
        _pack_vectors, "is_query boolean, id long, vector binary"
    )
    radius_sql = f"if(is_query, {window}, 0)"
    block_range_sql = f"sequence(greatest(place - {radius_sql}, 0) div {_BLOCK}, least(place + {radius_sql}, {size - 1}) div {_BLOCK})"
    block_rows = places.join(packed, ["is_query", "id"]).withColumn(
        "block", F.explode(F.expr(block_range_sql))
    )
    block_rows = block_rows.selectExpr(
        f"curve * {size} + block AS block", "is_query", "place", "id", "vector"
    )
    blocks = block_rows.repartition("block").sortWithinPartitions(
        "block", "is_query", "place"
    )
    partial_results = blocks.mapInArrow(
        partial(_search_blocks, entry=dtype, window=window, k=k), _RESULTS_DDL
    )
    results_by_probe = partial_results.repartition("probe").sortWithinPartitions(
        "probe"
    )
    return _merge_top_k(
        results_by_probe.mapInArrow(partial(_combine_partial_top_k, k=k), _RESULTS_DDL),
        k,
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    element_type = (
        "float" if dict(df.dtypes)["embedding"] == "array<float>" else "double"
    )
    vectors = df.selectExpr(
        "CAST(vec_id AS bigint) AS id",
        f"CAST(embedding AS array<{element_type}>) AS vector",
    )
    is_finite_sql = (
        "NOT exists(vector, x -> x IS NULL OR isnan(x) OR abs(x) = double('Infinity'))"
    )
    return corpus.deduplicate_by_id(
        vectors.filter(f"{is_finite_sql} AND exists(vector, x -> x <> 0)"),
        "id",
        "vector",
    )


def _search(
    items: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float,
    curves: int,
    sample_items: int,
    sample_queries: int,
) -> DataFrame:
    """Search vectors of a single dimensionality. Both inputs must be non-empty."""
    with scratch.temporary_folder(items.sparkSession, "hilbert") as folder:
        capped_items = top_per_group(items, ["vector"], [F.asc("id")], k + 1, "copy")
        items = corpus.spill(capped_items.drop("copy"), "items", folder)
        probes = corpus.spill(
            queries.groupBy("vector").agg(F.min("id").alias("id")), "probes", folder
        )
        points = items.withColumn("is_query", F.lit(False)).unionByName(
            probes.withColumn("is_query", F.lit(True))
        )
        norm = F.expr("aggregate(vector, 0D, (sum, x) -> hypot(sum, x))")
        size, max_norm = items.agg(F.count("*"), F.max(norm)).first()
        sample = _to_matrix(
            items.orderBy(F.xxhash64("id"), "id")
            .limit(sample_items)
            .toArrow()["vector"]
        )
        places = _compute_curve_positions(
            points, _Curves.fit(sample, max_norm, curves), size, folder
        )
        window = max(
            _measure_window(items, probes, places, k + 1, recall, sample_queries),
            _MIN_WINDOW,
            k + 1,
        )
        _log.info(
            "A query meets up to %d of %d vectors on each of %d curves.",
            min(2 * window + 1, size),
            size,
            curves,
        )
        top_matches = corpus.spill(
            _search_windows(points, places, size, window, k + 1), "best", folder
        )

        query_to_probe = queries.withColumnRenamed("id", "query_id").join(
            probes.withColumnRenamed("id", "probe"), "vector"
        )
        non_self_matches = (
            query_to_probe.drop("vector")
            .join(top_matches, "probe")
            .filter("id <> query_id")
        )
        ranked = top_per_group(
            non_self_matches.drop("rank"),
            ["query_id"],
            [F.desc("score"), F.asc("id")],
            k,
            "rank",
        )
        return corpus.spill(
            ranked.selectExpr("query_id", "rank", "id AS vec_id", "score"), "neighbours"
        )


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    curves: int = 16,
    sample_items: int = 4096,
    sample_queries: int = 200,
) -> DataFrame:
    """Return each query's approximate top `k` neighbours by inner product, excluding the row with its own id.

    Both inputs have `vec_id` and `embedding`. Returns `query_id`, `rank` (one-based), `vec_id` and `score`,
    which is the exact inner product in double precision. Ties are broken by the smaller id. Every row is indexed;
    the projections are fitted on `sample_items` rows and the window is calibrated on `sample_queries` queries.

    Rows are skipped if the id is null or the vector is null, all zeros, or contains null or non-finite values.
    Any dimensionality is supported, and a query is compared only with vectors of the same dimensionality.
    Duplicate ids are resolved by keeping the maximum vector. Identical queries are searched once. Among identical
    vectors, only the `k` + 1 smallest ids can ever be returned, so duplicates never saturate a window. Empty
    input returns no rows, and other columns are ignored.
    """
    items = _filter_valid_vectors(embeddings)
    valid_queries = _filter_valid_vectors(queries)
    results = [
        embeddings.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double"
        ).limit(0)
    ]
    for (dim,) in (
        valid_queries.select(F.size("vector"))
        .intersect(items.select(F.size("vector")))
        .collect()
    ):
        same_dim_inputs = (
            df.filter(F.size("vector") == dim) for df in (items, valid_queries)
        )
        results.append(
            _search(*same_dim_inputs, k, recall, curves, sample_items, sample_queries)
        )
    return reduce(DataFrame.union, results)
