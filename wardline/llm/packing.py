"""Pack documents into fixed-length training sequences with balanced compute cost.

Attention is masked across document boundaries, so a piece of n tokens costs about
`linear * n + quadratic * n**2`. Sequences with the same token count can therefore differ widely in
cost, and the slowest one determines the training step time. To balance the load, pieces are assigned
in descending length order, each to the lowest-cost sequence with enough remaining capacity.
"""

import heapq
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm import corpus
from wardline.llm.batches import (
    iter_chunks,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    unpack_binary,
)
from wardline.llm.byte_pairs import Encoder, Vocabulary

_PIECES_DDL = "doc_id long, start long, doc_tokens long, ids binary"
_PLACEMENTS_DDL = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
    "cost double, ids array<int>"
)


@dataclass(frozen=True)
class AttentionCost:
    """Compute cost model for a piece. The defaults match a transformer of width 1,024 with causal attention."""

    linear: float = 1.0
    quadratic: float = 1 / (12 * 1024)

    def of(self, length):
        """Return the cost of a piece of `length` tokens. Also accepts an array of lengths."""
        return self.linear * length + self.quadratic * length * length


def assign_to_sequences(
    lengths: list[int], capacity: int, cost_model: AttentionCost
) -> Iterator[tuple[int, int, int, int, int]]:
    """Assign pieces to the minimum number of sequences. `lengths` must be sorted in descending order.

    Yields (piece index, start in piece, length, sequence index, offset in sequence). A piece that fits
    in no sequence is deferred until all others are placed, then split across the largest gaps.
    """
    cost_heap = [
        (0.0, seq_idx, capacity) for seq_idx in range(-(-sum(lengths) // capacity))
    ]
    space_heap, deferred = [], []
    for piece_idx, length in enumerate(lengths):
        while space_heap and -space_heap[0][0] >= length:
            space, load, seq_idx = heapq.heappop(space_heap)
            heapq.heappush(cost_heap, (load, seq_idx, -space))
        while cost_heap and cost_heap[0][2] < length:
            load, seq_idx, space = heapq.heappop(cost_heap)
            heapq.heappush(space_heap, (-space, load, seq_idx))
        if not cost_heap:
            deferred.append(piece_idx)
            continue
        load, seq_idx, space = cost_heap[0]
        heapq.heapreplace(
            cost_heap, (load + cost_model.of(length), seq_idx, space - length)
        )
        yield piece_idx, 0, length, seq_idx, capacity - space

    gaps = sorted(
        [*space_heap, *((-space, load, seq_idx) for load, seq_idx, space in cost_heap)]
    )
    for piece_idx in deferred:
        start = 0
        while start < lengths[piece_idx]:
            space, load, seq_idx = gaps[0]
            length = min(-space, lengths[piece_idx] - start)
            heapq.heapreplace(
                gaps, (space + length, load + cost_model.of(length), seq_idx)
            )
            yield piece_idx, start, length, seq_idx, capacity + space
            start += length


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    dtype: type,
    capacity: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    """Tokenize each document and split it into pieces of `capacity` tokens plus a remainder."""
    encoder = Encoder(vocabulary, dtype)
    for chunk in iter_chunks(batches, "text"):
        ids, offsets = encoder.encode(chunk["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        token_counts = np.diff(offsets) + 1
        piece_counts = -(-token_counts // capacity)
        doc_idx = np.repeat(np.arange(len(token_counts)), piece_counts)
        starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * capacity
        packed = pack_binary(
            ids, np.append(lengths_to_offsets(token_counts)[doc_idx] + starts, len(ids))
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_idx),
                "start": starts,
                "doc_tokens": token_counts[doc_idx],
                "ids": packed,
            }
        )


def _pack_group(
    group: pa.Table,
    dtype: type,
    capacity: int,
    cost_model: AttentionCost,
    with_ids: bool,
) -> pa.Table:
    ids, offsets = unpack_binary(group["ids"], dtype)
    doc_ids = group["doc_id"].to_numpy()
    starts = group["start"].to_numpy()
    lengths = np.diff(offsets)
    order = np.lexsort((starts, doc_ids, -lengths))
    piece_idx, start, length, seq_idx, offset = np.array(
        list(assign_to_sequences(lengths[order].tolist(), capacity, cost_model))
    ).T
    piece_idx, ids = order[piece_idx], ids.astype("<u4")
    id_slices = [
        ids[begin : begin + n]
        for begin, n in zip((offsets[piece_idx] + start).tolist(), length.tolist())
    ]
    id_lists = pa.nulls(len(id_slices), pa.list_(pa.int32()))
    if with_ids:
        id_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(length).astype(np.int32),
            np.concatenate(id_slices).view("<i4"),
        )
    return pa.table(
        {
            "doc_id": doc_ids[piece_idx],
            "start": starts[piece_idx] + start,
            "length": length,
            "ids_crc32": np.fromiter(
                map(zlib.crc32, id_slices), np.int64, len(id_slices)
            ),
            "doc_tokens": group["doc_tokens"].to_numpy()[piece_idx],
            "sequence_id": (group["group"][0].as_py() << 32) + seq_idx,
            "offset": offset,
            "cost": cost_model.of(length.astype(np.float64)),
            "ids": id_lists,
        }
    )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 1,
    cost_model: AttentionCost = AttentionCost(),
    group_bytes: int = 8 << 20,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize documents, append `end_id` to each, and pack them into sequences of `capacity` tokens.

    Returns one row per piece: `doc_id`, `start` (token offset in the document), `length`,
    `ids_crc32` (checksum of its ids as little-endian 32-bit integers), `doc_tokens`, `sequence_id`,
    `offset` (position in the sequence, contiguous from 0), `cost` and, if `with_ids` is set, `ids`.

    Pieces are hash-partitioned into groups of about `group_bytes` of text. This takes one shuffle,
    spreads very long documents across many groups, and makes the result independent of the input
    partitioning. Total padding per group is less than one sequence.

    Null or empty text produces only `end_id`. Rows with a null `doc_id` are dropped, and duplicate
    ids are deduplicated by keeping the maximum text. Length ties are broken by `doc_id`. Empty input
    returns no rows, and other columns are ignored.
    """
    vocabulary = Vocabulary.load(tokenizer_path)
    dtype = np.uint16 if max(vocabulary.size - 1, end_id) < 1 << 16 else np.uint32
    deduplicated_df = corpus.deduplicate_by_id(corpus.texts(documents))
    num_groups = corpus.bucket_count(
        corpus.total(deduplicated_df, "octet_length(text) + 32"), group_bytes
    )
    tokenize = partial(
        _tokenize_and_split,
        vocabulary=vocabulary,
        dtype=dtype,
        capacity=capacity,
        end_id=end_id,
    )
    pieces_df = deduplicated_df.mapInArrow(tokenize, _PIECES_DDL).withColumn(
        "group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(num_groups))
    )

    def pack_group(group: pa.Table) -> pa.Table:
        return _pack_group(group, dtype, capacity, cost_model, with_ids)

    placements_df = pieces_df.groupBy("group").applyInArrow(pack_group, _PLACEMENTS_DDL)
    return placements_df if with_ids else placements_df.drop("ids")
