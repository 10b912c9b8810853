"""Build word shingle sets for documents and prune them to the candidates for a similarity join.

Each shingle is a 64-bit hash. A shingle unique to one document cannot contribute to an intersection,
so it only counts towards the set size. Most documents have too many unique shingles to reach the
similarity threshold with any other document, and are filtered out here.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm import corpus
from wardline.llm.batches import (
    argsort_by_bucket,
    iter_chunks,
    find,
    mix64,
    lengths_to_offsets,
    pack_binary,
    pack_buckets,
    concat_ranges,
    run_starts,
    segment_sums,
    unpack_binary,
)
from wardline.llm.words import hash_words

_SHINGLES_PER_BUCKET = 2_000_000
# Minimum per-chunk document frequency of a common shingle, and how many of the most common to broadcast (1 MB).
_COMMON_IN_CHUNK, _MOST_COMMON = 4, 1 << 17
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PROFILE_SCHEMA = "doc_id long, size long, fingerprint binary, place long, shingle long, documents long"
_POSTINGS_SCHEMA = (
    "bucket long, shingles binary, tiers binary, doc_ids binary, runs binary"
)
_SHINGLE_SETS_SCHEMA = "doc_id long, size long, shared long, shingles binary, prefix array<long>, other_prefixes binary"


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their `words`-word shingle sets is at least `percent` percent.

    `orders` is the number of global shingle orderings used for prefix filtering. A candidate pair must
    share a prefix shingle under each of them.
    """

    words: int = 5
    percent: int = 75
    orders: int = 3


def compute_shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingles and their offsets. A text of 1 to `n` words has one shingle."""
    word_hashes, offsets = hash_words(texts)
    counts = np.diff(offsets)
    counts = np.where(counts >= n, counts - n + 1, counts > 0)
    padded = np.insert(word_hashes, np.repeat(offsets[1:], n - 1), 0)
    hashes = padded[: len(padded) - n + 1].copy()
    for shift in range(1, n):
        hashes *= _HASH_MULTIPLIER
        hashes += padded[shift : shift + len(hashes)]
    shingles = mix64(
        hashes[concat_ranges(offsets[:-1] + (n - 1) * np.arange(len(counts)), counts)]
    )
    offsets = lengths_to_offsets(counts)
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:stop].sort()
    distinct_idx = run_starts(
        shingles, np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    )
    return shingles[distinct_idx], np.searchsorted(distinct_idx, offsets)


def _hash_doc_ids(doc_ids: np.ndarray) -> np.ndarray:
    return (mix64(doc_ids) >> 1).view(np.int64)


def _frequency_tier(doc_freqs: np.ndarray) -> np.ndarray:
    return np.log2(doc_freqs).astype(np.uint8)


def _profile_documents(
    batches: Iterator[pa.RecordBatch], n: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per document with its set size and fingerprint, plus one row per common shingle in each chunk."""
    for chunk in iter_chunks(batches, "text"):
        shingles, offsets = compute_shingle_sets(chunk["text"], n)
        hash_sums = np.column_stack(
            [
                segment_sums(hashes.view(np.int64), offsets)
                for hashes in (shingles, mix64(shingles))
            ]
        )
        doc_ids = chunk["doc_id"].to_numpy()
        fingerprints = pack_binary(hash_sums.ravel(), 2 * np.arange(len(chunk) + 1))
        doc_profiles = pa.table(
            {
                "doc_id": doc_ids,
                "size": np.diff(offsets),
                "fingerprint": fingerprints,
                "place": _hash_doc_ids(doc_ids),
            }
        )
        starts = run_starts(shingles := np.sort(shingles))
        doc_freqs = np.diff(starts, append=len(shingles))
        is_common = doc_freqs >= _COMMON_IN_CHUNK
        common_counts = pa.table(
            {
                "shingle": shingles[starts[is_common]].view(np.int64),
                "documents": doc_freqs[is_common],
            }
        )
        yield from pa.concat_tables(
            [doc_profiles, common_counts], promote_options="default"
        ).to_batches()


def _pack_postings(
    doc_ids: np.ndarray, shingles: np.ndarray, tiers: np.ndarray | None, buckets: int
) -> pa.RecordBatch:
    """Pack postings into buckets, keyed by shingle if `tiers` is None and by document otherwise."""
    keys = (shingles >> 1).view(np.int64) if tiers is None else _hash_doc_ids(doc_ids)
    sort_idx = argsort_by_bucket(bucket_ids := keys % buckets, buckets)
    bucket_ids = bucket_ids[sort_idx]
    doc_ids = doc_ids[sort_idx]
    packed = pack_buckets(
        bucket_ids,
        shingles=shingles[sort_idx],
        **({} if tiers is None else {"tiers": tiers[sort_idx]}),
    )
    packed.setdefault("tiers", pa.nulls(len(packed["bucket"]), pa.binary()))
    run_offsets = run_starts(bucket_ids, doc_ids)
    run_lengths = np.diff(run_offsets, append=len(bucket_ids)).astype(np.uint32)
    return pa.record_batch(
        packed
        | pack_buckets(
            bucket_ids[run_offsets], doc_ids=doc_ids[run_offsets], runs=run_lengths
        )
    )


def _unpack_postings(postings: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    doc_ids = np.repeat(
        unpack_binary(postings["doc_ids"], np.int64)[0],
        unpack_binary(postings["runs"], np.uint32)[0],
    )
    return doc_ids, unpack_binary(postings["shingles"], np.uint64)[0]


def _emit_postings(
    batches: Iterator[pa.RecordBatch], n: int, common: Broadcast, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Emit packed postings. Common shingles get their tier map-side to avoid skew from their long posting lists."""
    common_shingles, common_tiers = common.value
    maybe_common = np.zeros(1 << 22, bool)
    maybe_common[common_shingles >> 42] = True
    for chunk in iter_chunks(batches, "text"):
        shingles, offsets = compute_shingle_sets(chunk["text"], n)
        doc_ids = np.repeat(chunk["doc_id"].to_numpy(), np.diff(offsets))
        is_common = maybe_common[shingles >> 42]
        found, positions = find(common_shingles, shingles[is_common])
        is_common[is_common] = found
        yield _pack_postings(
            doc_ids[is_common], shingles[is_common], common_tiers[positions], buckets
        )
        yield _pack_postings(doc_ids[~is_common], shingles[~is_common], None, buckets)


def _count_shingles(postings: pa.Table, buckets: int) -> pa.Table:
    """Compute document frequencies for a bucket, drop unique shingles and re-bucket the rest by document."""
    doc_ids, shingles = _unpack_postings(postings.filter(pc.is_null(postings["tiers"])))
    sort_idx = np.argsort(shingles)
    doc_freqs = np.diff(run_starts(shingles[sort_idx]), append=len(sort_idx))
    tiers = np.empty(len(sort_idx), np.uint8)
    tiers[sort_idx] = np.repeat(_frequency_tier(doc_freqs), doc_freqs)
    shared_postings = pa.table(
        _pack_postings(
            doc_ids[tiers > 0], shingles[tiers > 0], tiers[tiers > 0], buckets
        )
    )
    common_postings = postings.filter(pc.is_valid(postings["tiers"])).select(
        shared_postings.column_names
    )
    return pa.concat_tables(
        [shared_postings, common_postings.cast(shared_postings.schema)]
    )


def _select_prefix(
    shingles: np.ndarray, tiers: np.ndarray, order: int, length: int
) -> np.ndarray:
    """Return the first `length` shingles under global ordering number `order`.

    Every ordering puts rare shingles first. Higher-numbered orderings use coarser frequency tiers, and
    each breaks ties with its own hash.
    """
    sort_keys = (tiers >> order).astype(np.uint64) << 58 | mix64(
        shingles + np.uint64(order)
    ) >> 6
    return shingles[np.argsort(sort_keys, kind="stable")[:length]]


def _assemble_shingle_sets(
    postings: pa.Table, canonical_docs: pa.Table, similarity: SimilarityConfig
) -> pa.Table:
    """Return shared shingles and prefixes for the canonical documents with enough shared shingles to match."""
    doc_ids, shingles = _unpack_postings(postings)
    sort_idx = np.argsort(doc_ids, kind="stable")
    doc_ids, shingles, tiers = (
        doc_ids[sort_idx],
        shingles[sort_idx],
        unpack_binary(postings["tiers"], np.uint8)[0][sort_idx],
    )
    canonical_ids = canonical_docs["doc_id"].to_numpy()
    sizes = canonical_docs["size"].to_numpy()
    starts, stops = (
        np.searchsorted(doc_ids, canonical_ids, side) for side in ("left", "right")
    )
    # Unique shingles sort first in every ordering, so this is the prefix length left for shared shingles.
    prefix_lengths = stops - starts + (-sizes * similarity.percent) // 100 + 1
    is_candidate = prefix_lengths > 0
    shingle_sets = []
    prefixes = []
    other_prefixes = []
    for start, stop, length in zip(
        starts[is_candidate], stops[is_candidate], prefix_lengths[is_candidate]
    ):
        shingle_idx = start + np.argsort(shingles[start:stop])
        first, *rest = (
            _select_prefix(shingles[shingle_idx], tiers[shingle_idx], order, length)
            for order in range(similarity.orders)
        )
        shingle_sets.append(shingles[shingle_idx].tobytes())
        prefixes.append(first.view(np.int64))
        other_prefixes.append(np.sort(rest).tobytes())
    return pa.table(
        {
            "doc_id": canonical_ids[is_candidate],
            "size": sizes[is_candidate],
            "shared": (stops - starts)[is_candidate],
            "shingles": pa.array(shingle_sets, pa.binary()),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            "other_prefixes": pa.array(other_prefixes, pa.binary()),
        }
    )


def build_candidate_sets(
    texts: DataFrame, similarity: SimilarityConfig, spill_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate identical shingle sets and build the candidate sets for the similarity join.

    Returns two DataFrames. The first has each document's set `size` and its canonical document,
    `original` (the smallest id with the same set). The second has the shingle sets of the canonical
    documents that could reach the similarity threshold.

    The texts are scanned twice and never shuffled. Document frequencies are computed with a single
    shuffle of packed hashes.
    """
    spark = texts.sparkSession
    profile_df = corpus.spill(
        texts.mapInArrow(
            partial(_profile_documents, n=similarity.words), _PROFILE_SCHEMA
        ),
        "profile",
        spill_dir,
    )
    doc_profiles_df = profile_df.filter("doc_id IS NOT NULL")
    canonical_df = (
        doc_profiles_df.filter("size > 0")
        .groupBy("fingerprint", "size")
        .agg(
            F.min("doc_id").alias("original"),
            F.min_by("place", "doc_id").alias("place"),
        )
    )
    canonical_df = corpus.spill(canonical_df, "originals", spill_dir)
    members_df = doc_profiles_df.join(canonical_df, ["fingerprint", "size"], "left")

    common_counts = (
        profile_df.filter("doc_id IS NULL")
        .groupBy("shingle")
        .agg(F.sum("documents").alias("documents"))
    )
    common_counts = (
        common_counts.orderBy(F.desc("documents"), "shingle")
        .limit(_MOST_COMMON)
        .toArrow()
    )
    sort_idx = np.argsort(
        shingles := common_counts["shingle"].to_numpy().view(np.uint64)
    )
    common_broadcast = spark.sparkContext.broadcast(
        (
            shingles[sort_idx],
            _frequency_tier(common_counts["documents"].to_numpy())[sort_idx],
        )
    )
    min_buckets = spark.sparkContext.defaultParallelism
    buckets = corpus.bucket_count(
        corpus.total(doc_profiles_df, "size"), _SHINGLES_PER_BUCKET, min_buckets
    )

    def count_shingles(postings: pa.Table) -> pa.Table:
        return _count_shingles(postings, buckets)

    def assemble_sets(postings: pa.Table, canonical_docs: pa.Table) -> pa.Table:
        return _assemble_shingle_sets(postings, canonical_docs, similarity)

    postings_df = texts.mapInArrow(
        partial(
            _emit_postings, n=similarity.words, common=common_broadcast, buckets=buckets
        ),
        _POSTINGS_SCHEMA,
    )
    shared_df = corpus.spill(
        postings_df.groupBy("bucket").applyInArrow(count_shingles, _POSTINGS_SCHEMA),
        "shared",
        spill_dir,
    )
    common_broadcast.destroy()
    bucketed_docs_df = canonical_df.select(
        F.col("original").alias("doc_id"),
        "size",
        (F.col("place") % buckets).alias("bucket"),
    )
    sets_df = (
        shared_df.groupBy("bucket")
        .cogroup(bucketed_docs_df.groupBy("bucket"))
        .applyInArrow(assemble_sets, _SHINGLE_SETS_SCHEMA)
    )
    members_df = members_df.selectExpr(
        "doc_id", "size", "coalesce(original, doc_id) AS original"
    )
    return members_df, corpus.spill(sets_df, "sets", spill_dir)
