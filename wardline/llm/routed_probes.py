"""Distributed lookups against a count filter too large to broadcast, by routing keys to its shards (`piece`).

Each requester (`asker`) sorts its distinct keys, which also groups them by shard, and sends one packed
row per shard. Responses sorted by shard line up with the sorted keys, so key positions are never shuffled.
Each key is shuffled once regardless of the shard count, and the filter is never collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardline.llm import corpus
from wardline.llm.batches import (
    groups,
    lengths_to_offsets,
    pack_binary,
    pack_buckets,
    unpack_binary,
)
from wardline.llm.bloom_counts import (
    PIECE_SEGMENTS,
    SEGMENT_BYTES,
    CountFilter,
    Probe,
    Reader,
    segment_index,
)

# Shards are replicated across tasks when the requested key bytes per shard exceed this limit.
_TASK_BYTES = 256 << 20
# Minimum number of shards to split a filter into, which keeps request rows small.
_MIN_PIECES = 32
_KEY_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class Routes:
    """Sharding scheme that splits a filter's `segments` into shards of `piece_segments` segments each."""

    segments: int
    piece_segments: int

    @classmethod
    def to(cls, counts: CountFilter) -> "Routes":
        """Choose a shard size that fits in one task's memory, regardless of the filter size."""
        return cls(
            counts.segments,
            min(corpus.bucket_count(counts.segments, _MIN_PIECES), PIECE_SEGMENTS),
        )

    def requests(self, requested_keys: np.ndarray) -> dict[str, pa.Array]:
        """Pack sorted, distinct keys from `make_filter_keys` into one (`piece`, `keys`) row per shard."""
        packed = pack_buckets(
            segment_index(requested_keys, self.segments) // self.piece_segments,
            keys=requested_keys,
        )
        return {"piece": packed["bucket"], "keys": packed["keys"]}

    def _probe_pieces(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Load each route's shard and answer its requests. Segment rows must come first; empty segments have no row."""
        for route_batches in groups(batches, "route"):
            words = np.zeros((self.piece_segments, SEGMENT_BYTES), np.uint8)
            for batch in route_batches:
                segment_rows = batch.slice(0, batch["asker"].null_count)
                requests = batch.slice(len(segment_rows))
                first_segment = batch["piece"][0].as_py() * self.piece_segments
                words[segment_rows["segment"].to_numpy() - first_segment] = (
                    unpack_binary(segment_rows["data"], np.uint8)[0].reshape(
                        -1, SEGMENT_BYTES
                    )
                )
                if len(requests):
                    reader = Reader({first_segment: words.ravel()}, self.segments)
                    keys, offsets = unpack_binary(requests["data"], np.uint64)
                    levels = [
                        reader.probe(keys[i : i + _KEY_BATCH_SIZE])
                        for i in range(0, len(keys), _KEY_BATCH_SIZE)
                    ]
                    packed = pack_binary(np.concatenate(levels), offsets)
                    yield requests.select(["asker", "piece"]).append_column(
                        "levels", packed
                    )

    def answers(
        self, counts: CountFilter, requests: DataFrame, request_bytes: int
    ) -> DataFrame:
        """Return (`asker`, `piece`, `levels`) for each (`asker`, `piece`, `keys`) request.

        `request_bytes` is the total size of all requested keys.
        """
        num_shards = corpus.bucket_count(self.segments, self.piece_segments)
        num_replicas = corpus.bucket_count(request_bytes, num_shards * _TASK_BYTES)
        segments_df = counts.table.selectExpr(
            f"segment DIV {self.piece_segments} AS piece",
            f"explode(sequence(0L, {num_replicas - 1})) AS copy",
            "segment",
            "words AS data",
        )
        requests_df = requests.selectExpr(
            "piece",
            f"pmod(xxhash64(asker), {num_replicas}) AS copy",
            "asker",
            "keys AS data",
        )
        combined_df = segments_df.unionByName(
            requests_df, allowMissingColumns=True
        ).selectExpr("*", f"piece * {num_replicas} + copy AS route")
        # Partition by route id: hash partitioning would give some tasks several routes and leave others empty.
        routed_df = combined_df.repartitionById(
            num_shards * num_replicas, combined_df["route"].cast("int")
        ).sortWithinPartitions("route", "asker")
        return routed_df.mapInArrow(
            self._probe_pieces, "asker long, piece long, levels binary"
        )


def make_probe_from_responses(requested_keys: np.ndarray, responses: pa.Table) -> Probe:
    """Build a probe from one requester's responses. It can only look up keys in the sorted `requested_keys`."""
    levels = unpack_binary(responses.sort_by("piece")["levels"], np.uint8)[0]
    # Keys are uniformly distributed, so indexing by their high bits leaves only a short linear scan.
    shift = np.uint64(64 - len(requested_keys).bit_length())
    bucket_starts = lengths_to_offsets(
        np.bincount((requested_keys >> shift).view(np.int64))
    )

    def probe(keys: np.ndarray) -> np.ndarray:
        positions = bucket_starts.take((keys >> shift).view(np.int64))
        pending = np.arange(len(keys))
        while len(
            pending := pending[
                requested_keys.take(positions.take(pending)) != keys.take(pending)
            ]
        ):
            positions[pending] += 1
        return levels.take(positions)

    return probe
