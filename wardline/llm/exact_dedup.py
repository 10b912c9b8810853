"""Exact deduplication by Grace hashing.

Records are hash-partitioned into buckets. Oversized buckets are spilled and repartitioned until each
fits in an in-memory hash table. The table compares full contents, so hash collisions cannot affect
the result.
"""

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm import corpus
from wardline.llm.batches import iter_chunks
from wardline.sources import scratch

_WHITESPACE = b" \t\n\v\f\r"
_COMBINE_BYTES = 32 << 20
_RECORD_OVERHEAD = 256
_BUCKETS_PER_PARTITION = 4

_RECORDS_SCHEMA = pa.schema(
    [
        ("row", pa.int64()),
        ("doc_id", pa.int64()),
        ("n_chars", pa.int64()),
        ("digest", pa.binary()),
        ("leader", pa.int64()),
        ("copies", pa.int64()),
        ("size", pa.int64()),
        ("content", pa.binary()),
    ]
)
_RECORDS_DDL = "row long, doc_id long, n_chars long, digest binary, leader long, copies long, size long, content binary"
_GROUPS_DDL = "leader long, keep_row long, keep_id long, group_size long"


class ContentHashTable:
    """An open-addressing hash table with linear probing that assigns sequential ids, from 0, to distinct contents."""

    def __init__(self):
        self.slots = [-1] * 64
        self.hashes: list[int] = []
        self.contents: list[bytes] = []

    def number(self, digest: bytes, content: bytes) -> int:
        """Return the id of `content`, inserting it if new. `digest` is only used to locate the slot."""
        hash_value = int.from_bytes(digest[:8], "little")
        slot = self._probe(hash_value, content)
        if self.slots[slot] >= 0:
            return self.slots[slot]
        self.slots[slot] = len(self.contents)
        self.hashes.append(hash_value)
        self.contents.append(content)
        if 2 * len(self.contents) > len(self.slots):
            self._grow()
        return len(self.contents) - 1

    def _probe(self, hash_value: int, content: bytes) -> int:
        mask = len(self.slots) - 1
        slot = hash_value & mask
        while (entry := self.slots[slot]) >= 0 and (
            self.hashes[entry],
            self.contents[entry],
        ) != (hash_value, content):
            slot = (slot + 1) & mask
        return slot

    def _grow(self) -> None:
        self.slots = [-1] * (4 * len(self.slots))
        for entry, key in enumerate(zip(self.hashes, self.contents)):
            self.slots[self._probe(*key)] = entry


def _precedence_key(record: dict) -> tuple:
    return (
        -record["n_chars"],
        record["doc_id"] is None,
        record["doc_id"] or 0,
        record["row"],
    )


def _combine_local_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Normalise texts and combine duplicates per chunk. Only each group's top-ranked row (its leader) keeps the content."""
    for chunk in iter_chunks(batches, "text", _COMBINE_BYTES):
        hash_table, groups = ContentHashTable(), {}
        columns = (
            chunk["row"],
            chunk["doc_id"],
            pc.utf8_length(chunk["text"]),
            chunk["text"].cast(pa.binary()),
        )
        for row_id, doc_id, n_chars, text in zip(
            *(column.to_pylist() for column in columns)
        ):
            content = text.translate(None, _WHITESPACE)
            record = {
                "row": row_id,
                "doc_id": doc_id,
                "n_chars": n_chars,
                "digest": hashlib.sha256(content).digest(),
            }
            groups.setdefault(hash_table.number(record["digest"], content), []).append(
                record
            )
        for content, records in zip(hash_table.contents, groups.values()):
            leader = min(records, key=_precedence_key)
            leader.update(
                copies=len(records),
                size=len(content) + _RECORD_OVERHEAD,
                content=content,
            )
            for record in records:
                record["leader"] = leader["row"]
        yield pa.RecordBatch.from_pylist(
            [record for records in groups.values() for record in records],
            _RECORDS_SCHEMA,
        )


def _resolve_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each leader in a bucket to the surviving row and total size of its duplicate group."""
    hash_table, groups = ContentHashTable(), {}
    for batch in batches:
        for record in batch.to_pylist():
            groups.setdefault(
                hash_table.number(record.pop("digest"), record.pop("content")), []
            ).append(record)
    resolved_rows = []
    for records in groups.values():
        survivor, group_size = min(records, key=_precedence_key), sum(
            record["copies"] for record in records
        )
        resolved_rows += [
            (record["row"], survivor["row"], survivor["doc_id"], group_size)
            for record in records
        ]
    columns = [pa.array(column, pa.int64()) for column in zip(*resolved_rows)]
    yield pa.record_batch(columns, ["leader", "keep_row", "keep_id", "group_size"])


def _resolve_duplicates(
    leaders_df: DataFrame, bucket_bytes: int, spill_dir: str
) -> DataFrame:
    """Resolve buckets that fit in `bucket_bytes`, and repartition oversized ones with a new hash salt."""
    spark, level_results = leaders_df.sparkSession, []
    for level in count():
        min_buckets = _BUCKETS_PER_PARTITION * corpus.shuffle_partitions(spark)
        num_buckets = corpus.bucket_count(
            corpus.total(leaders_df, "size"), bucket_bytes / 2, min_buckets
        )
        bucketed_df = leaders_df.withColumn(
            "bucket", F.pmod(F.xxhash64(F.lit(level), "digest"), F.lit(num_buckets))
        )
        # Duplicates of a single text cannot be split across buckets, but they occupy only one hash table entry.
        too_large = (F.sum("size") > bucket_bytes) & (
            F.min(F.xxhash64("digest")) != F.max(F.xxhash64("digest"))
        )
        bucket_status_df = bucketed_df.groupBy("bucket").agg(
            too_large.alias("too_large")
        )
        overflow_df = corpus.spill(
            bucket_status_df.filter("too_large").select("bucket"), "overflow", spill_dir
        )
        within_limit_df = bucketed_df.join(overflow_df, "bucket", "left_anti").drop(
            "leader", "size"
        )
        resolved_df = within_limit_df.groupBy("bucket").applyInArrow(
            _resolve_bucket, _GROUPS_DDL
        )
        level_results.append(corpus.spill(resolved_df, "groups", spill_dir))
        if overflow_df.isEmpty():
            return reduce(DataFrame.unionByName, level_results)
        leaders_df = corpus.spill(
            bucketed_df.join(overflow_df, "bucket", "left_semi").drop("bucket"),
            "records",
            spill_dir,
        )


def find_exact_duplicates(
    documents: DataFrame, bucket_bytes: int = 64 << 20
) -> DataFrame:
    """Group documents whose texts are identical after removing all ASCII whitespace.

    Returns one row per input row: `doc_id`, `keep_id` (the id of the group's surviving row),
    `group_size`, `kept` and `text_sha256` (of the normalised text). The surviving row has the most
    code points in its original text, with ties broken by smallest id. No task holds more than `bucket_bytes`
    of distinct texts, or a single text if that is larger. Duplicates are combined map-side before the shuffle.

    Null text is treated as empty, so it matches any whitespace-only text. Null ids rank last in ties. Duplicate
    rows are all counted, and exactly one row per group is `kept`. Empty input produces no rows, and other
    columns are ignored.
    """
    spark = documents.sparkSession
    indexed_df = corpus.texts(documents).withColumn(
        "row", F.monotonically_increasing_id()
    )
    with scratch.temporary_folder(spark, "grace-hash") as spill_dir:
        records_df = corpus.spill(
            indexed_df.mapInArrow(_combine_local_duplicates, _RECORDS_DDL),
            "records",
            spill_dir,
        )
        groups_df = _resolve_duplicates(
            records_df.filter("copies IS NOT NULL"), bucket_bytes, spill_dir
        )
        result_df = records_df.join(groups_df, "leader").selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "row = keep_row AS kept",
            "lower(hex(digest)) AS text_sha256",
        )
        return corpus.spill(result_df, "exact-duplicates")
