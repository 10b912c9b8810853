"""A log-frequency Bloom filter (Talbot and Osborne, ACL 2007), built in segments with Spark.

Each count is quantised to a level on a geometric scale, and its key is inserted once for every level up
to that one. A lookup probes successive levels until the first miss. The level is therefore never
underestimated, and each level of overestimation requires another false positive. A key's levels are
stored in consecutive words, so a lookup touches only a few cache lines.

The filter is broadcast in shards. Workers memory-map them from the executor's disk, so they share a single
copy that the OS can evict, and worker memory does not grow with the filter. A filter that is too large
for an executor's disk remains a table, and `routed_probes` shuffles the keys to it instead.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from wardline.llm import corpus, mapped
from wardline.llm.batches import argsort_by_bucket, mix64, pack_buckets, unpack_binary

QUANTIZATION_BASE = 1.25
LEVEL_COUNTS = np.concatenate(
    [[0], np.unique(np.round(QUANTIZATION_BASE ** np.arange(190)))]
).astype(np.int64)
SEGMENT_BYTES = 1 << 20
PIECE_SEGMENTS = 64
_BITS_PER_INSERT = 16
_WORD_BITS = 17
_ENTRY_BATCH_SIZE = 1 << 20
_LEVEL_MULTIPLIERS = mix64(np.arange(len(LEVEL_COUNTS), dtype=np.uint64)) | 1

# Maps keys from `make_filter_keys` to their levels.
Probe = Callable[[np.ndarray], np.ndarray]


def _bit_patterns() -> np.ndarray:
    """Build the bitmask table. Each insert sets six bits in a single word, so a probe needs one memory read."""
    seeds = mix64(np.arange(1, (1 << 16) + 1, dtype=np.uint64))
    return np.bitwise_or.reduce(
        [np.uint64(1) << (seeds >> 6 * n & 63) for n in range(6)]
    )


def nearest_level(counts: np.ndarray) -> np.ndarray:
    """Quantise each count to the nearest level."""
    return np.searchsorted((LEVEL_COUNTS[:-1] + LEVEL_COUNTS[1:]) / 2, counts).astype(
        np.uint8
    )


def ceiling_level(counts: np.ndarray) -> np.ndarray:
    """Quantise each count to the lowest level whose count is at least as large."""
    return np.searchsorted(LEVEL_COUNTS, counts).astype(np.uint8)


def make_filter_keys(keys: np.ndarray, kinds: np.ndarray | int) -> np.ndarray:
    """Hash each (key, count kind) pair into a filter key."""
    return mix64(mix64(keys) + np.asarray(kinds).astype(np.uint64))


def read_levels(probe: Probe, keys: np.ndarray, *kinds: int) -> list[np.ndarray]:
    """Look up the levels of `keys` for each count kind (0 if absent). Keys are deduplicated before probing."""
    encoded = pa.array(keys).dictionary_encode()
    distinct_keys = encoded.dictionary.to_numpy()
    indices = encoded.indices.to_numpy().astype(np.intp)
    return [
        probe(make_filter_keys(distinct_keys, kind)).take(indices) for kind in kinds
    ]


def segment_index(keys: np.ndarray, segments: int) -> np.ndarray:
    """Return the segment index of each filter key. The index is non-decreasing in the key."""
    return ((keys >> 32) * np.uint64(segments) >> 32).view(np.int64)


def _base_word_index(keys: np.ndarray) -> np.ndarray:
    """Return each key's base word index within its segment, leaving room for all levels after it."""
    return (
        (keys & 0xFFFFFFFF) * np.uint64((1 << _WORD_BITS) - len(LEVEL_COUNTS)) >> 32
    ).view(np.int64)


def _bit_masks(keys: np.ndarray, level: int, patterns: np.ndarray) -> np.ndarray:
    return patterns.take((keys * _LEVEL_MULTIPLIERS[level] >> 48).view(np.int64))


def _partition_by_segment(
    batches: Iterator[pa.RecordBatch], segments: int
) -> Iterator[pa.RecordBatch]:
    def pack_by_segment(buffered: list[pa.RecordBatch]) -> pa.RecordBatch:
        entries = pa.Table.from_batches(buffered)
        keys = make_filter_keys(entries["key"].to_numpy(), entries["kind"].to_numpy())
        counts = entries["count"].to_numpy()
        levels = np.where(
            entries["round_up"].to_numpy(), ceiling_level(counts), nearest_level(counts)
        )
        order = argsort_by_bucket(
            segment_ids := segment_index(keys, segments), segments
        )
        return pa.record_batch(
            pack_buckets(segment_ids[order], keys=keys[order], levels=levels[order])
        )

    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= _ENTRY_BATCH_SIZE:
            yield pack_by_segment(buffered)
            buffered = []
    if buffered:
        yield pack_by_segment(buffered)


def _build_segment(entries: pa.Table) -> pa.Table:
    keys = unpack_binary(entries["keys"], np.uint64)[0]
    levels = unpack_binary(entries["levels"], np.uint8)[0]
    words = np.zeros(1 << _WORD_BITS, np.uint64)
    patterns = _bit_patterns()
    for level in range(1, int(levels.max()) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(
            words[level:], _base_word_index(keys), _bit_masks(keys, level, patterns)
        )
    return pa.table({"segment": entries["bucket"][:1], "words": [words.tobytes()]})


class Reader:
    """Probes a sharded filter. Each shard holds the bytes of consecutive segments, keyed by its first segment index."""

    def __init__(self, shards: dict[int, np.ndarray], segments: int):
        # Raw 8-byte items can be gathered at any memory-map offset, whereas integers would require alignment.
        self.pieces = {
            first_segment: shard.view("V8") for first_segment, shard in shards.items()
        }
        self.segments = segments
        self.patterns = _bit_patterns()

    @classmethod
    def of_broadcast(cls, shards: dict[int, Broadcast], segments: int) -> "Reader":
        """Create a reader from the shards yielded by `CountFilter.broadcast`."""
        return cls(
            {
                first_segment: mapped.view(shard)
                for first_segment, shard in shards.items()
            },
            segments,
        )

    def probe(self, keys: np.ndarray) -> np.ndarray:
        """Return the level of each filter key. Keys are probed in segment order for page locality."""
        order = argsort_by_bucket(
            segment_ids := segment_index(keys, self.segments), self.segments
        )
        keys = keys.take(order)
        segment_ids = segment_ids.take(order)
        word_indices = (segment_ids << _WORD_BITS) + _base_word_index(keys)
        levels = np.zeros(len(keys), np.uint8)
        for first_segment, words in self.pieces.items():
            in_shard = slice(
                *np.searchsorted(
                    segment_ids,
                    [first_segment, first_segment + (len(words) >> _WORD_BITS)],
                )
            )
            levels[order[in_shard]] = self._climb(
                words,
                keys[in_shard],
                word_indices[in_shard] - (first_segment << _WORD_BITS),
            )
        return levels

    def _climb(
        self, words: np.ndarray, keys: np.ndarray, word_indices: np.ndarray
    ) -> np.ndarray:
        """Probe successive levels until each key misses. Arrays are compacted only once a quarter of their keys are done."""
        levels = np.zeros(len(keys), np.uint8)
        key_indices = np.arange(len(keys))
        level = 0
        active = np.ones(len(keys), bool)
        while level + 1 < len(LEVEL_COUNTS) and len(
            remaining := np.flatnonzero(active)
        ):
            key_indices = key_indices.take(remaining)
            keys = keys.take(remaining)
            word_indices = word_indices.take(remaining)
            active = np.ones(len(key_indices), bool)
            matched_levels = np.full(len(key_indices), level, np.uint8)
            while level + 1 < len(LEVEL_COUNTS) and 4 * np.count_nonzero(
                active
            ) > 3 * len(key_indices):
                masks = _bit_masks(keys, level := level + 1, self.patterns)
                active &= (
                    words[level:].take(word_indices).view(np.uint64) & masks == masks
                )
                matched_levels += active
            levels[key_indices] = matched_levels
        return levels


@dataclass(frozen=True)
class CountFilter:
    """A filter stored as a table with one row per segment. Its size scales with the number of entries."""

    table: DataFrame
    segments: int

    @classmethod
    def build(cls, entries: DataFrame) -> "CountFilter":
        """Build a filter of `count` by (`kind`, `key`), rounding up to a level if `round_up`, else to the nearest one."""
        num_inserts = corpus.total(
            entries, f"least(count, ln(count) / ln({QUANTIZATION_BASE}) + 1)"
        )
        segments = corpus.bucket_count(
            num_inserts * _BITS_PER_INSERT, 8 * SEGMENT_BYTES
        )
        bucketed_df = entries.mapInArrow(
            partial(_partition_by_segment, segments=segments),
            "bucket long, keys binary, levels binary",
        )
        segments_df = bucketed_df.groupBy("bucket").applyInArrow(
            _build_segment, "segment long, words binary"
        )
        return cls(corpus.spill(segments_df, "count-filter"), segments)

    def _piece(self, first: int, stop: int) -> Broadcast:
        words = np.zeros((stop - first, SEGMENT_BYTES), np.uint8)
        for row in self.table.filter(
            f"segment >= {first} AND segment < {stop}"
        ).toLocalIterator(True):
            words[row.segment - first] = np.frombuffer(row.words, np.uint8)
        return mapped.broadcast(self.table.sparkSession, words)

    @property
    def size_bytes(self) -> int:
        """The total size of all segments in bytes."""
        return self.segments * SEGMENT_BYTES

    @contextmanager
    def broadcast(self) -> Iterator[dict[int, Broadcast]]:
        """Broadcast the filter as shards keyed by first segment index, and destroy them when the context exits."""
        starts = range(0, self.segments, PIECE_SEGMENTS)
        shards = {
            start: self._piece(start, min(start + PIECE_SEGMENTS, self.segments))
            for start in starts
        }
        try:
            yield shards
        finally:
            for shard in shards.values():
                shard.destroy()
