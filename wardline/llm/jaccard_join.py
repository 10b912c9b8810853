"""Exact Jaccard similarity self-join on word shingles, using prefix filtering under multiple global orderings.

Two sets that meet the threshold share a shingle in their prefixes under any ordering of the shingles.
Prefixes under the first ordering are indexed to generate candidates, each remaining ordering filters them further
(Rong et al., TKDE 2013), and only candidates that pass every filter are verified.

The result is the connected components of the similarity graph, so a group of near-duplicates never needs an
all-pairs comparison. The first pass compares each document only with the pivots of its prefix shingles, which
connects most of each group. The second pass compares only documents that are still in a different component
from a pivot with all documents that share that shingle.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm import corpus
from wardline.llm.batches import (
    find,
    groups,
    split_build_and_stream,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    unpack_binary,
)
from wardline.llm.shingle_sets import SimilarityConfig, build_candidate_sets
from wardline.operators.components import connected_components
from wardline.sources import scratch

# Target block size in shingles, and the per-document overhead that counts towards it.
_BLOCK_SHINGLES, _DOCUMENT_SHINGLES = 500_000, 100


def _intersection_sizes(
    values: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    sorted_values: np.ndarray,
) -> np.ndarray:
    """Count how many values in each segment also appear in `sorted_values`."""
    return segment_sums(
        find(sorted_values, values[concat_ranges(starts, lengths)])[0],
        lengths_to_offsets(lengths),
    )


class _BlockIndex:
    """One block's shingle sets, with an inverted index on their first prefixes and the groups found so far."""

    def __init__(self, sets: pa.Table, similarity: SimilarityConfig):
        self.percent = similarity.percent
        self.labels, self.sizes, self.shared = (
            sets[name].to_numpy() for name in ("label", "size", "shared")
        )
        self.shingles, self.offsets = unpack_binary(sets["shingles"], np.uint64)
        self.others, self.other_offsets = unpack_binary(
            sets["other_prefixes"], np.uint64
        )
        prefixes = sets["prefix"].combine_chunks()
        self.lengths = prefixes.value_lengths().to_numpy().astype(np.int64)
        order = np.argsort(prefix_shingles := prefixes.flatten().to_numpy())
        self.indexed, self.owners = (
            prefix_shingles[order],
            np.repeat(np.arange(len(sets)), self.lengths)[order],
        )
        self.remaining = (
            self.shared[self.owners]
            - concat_ranges(np.zeros_like(self.lengths), self.lengths)[order]
        )
        self.groups = self.labels.copy()
        self.group_of_label: dict[int, int] = {}

    def _reaches(
        self, overlap: np.ndarray, size: int, candidates: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= self.percent * (size + self.sizes[candidates] - overlap)

    def link(
        self,
        label: int,
        size: int,
        shingles: np.ndarray,
        prefix: np.ndarray,
        other_prefixes: np.ndarray,
    ) -> np.ndarray:
        """Merge the probe set's group with every other group containing a similar set, and return one label for each."""
        group = self.group_of_label.get(label, label)
        starts = np.searchsorted(self.indexed, prefix)
        counts = np.searchsorted(self.indexed, prefix, "right") - starts
        entries = concat_ranges(starts, counts)
        # Positional filter: the overlap cannot exceed what either set has left from their first common shingle on.
        max_overlap = np.minimum(
            self.remaining[entries],
            np.repeat(len(shingles) - np.arange(len(prefix)), counts),
        )
        candidates = self.owners[entries]
        candidates = np.unique(
            candidates[
                self._reaches(max_overlap, size, candidates)
                & (self.groups[candidates] != group)
            ]
        )
        if not len(candidates):
            return candidates
        for ordering, other_prefix in enumerate(
            other_prefixes.reshape(-1, len(prefix))
        ):
            lengths = self.lengths[candidates]
            candidates = candidates[
                _intersection_sizes(
                    self.others,
                    self.other_offsets[candidates] + ordering * lengths,
                    lengths,
                    other_prefix,
                )
                > 0
            ]
        overlaps = _intersection_sizes(
            self.shingles, self.offsets[candidates], self.shared[candidates], shingles
        )
        matched_groups = np.unique(
            self.groups[candidates[self._reaches(overlaps, size, candidates)]]
        )
        if len(matched_groups):
            self.groups[np.isin(self.groups, [group, *matched_groups])] = (
                self.group_of_label[label]
            ) = matched_groups[0]
        return matched_groups


def _link_blocks(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for block_batches in groups(batches, "block"):
        build_sets, probe_batches = split_build_and_stream(block_batches, "visitor")
        index = build_sets and _BlockIndex(build_sets, similarity)
        for batch in probe_batches:
            sources, targets = [], []
            columns = (
                batch[name].to_pylist()
                for name in ("label", "size", "shingles", "other_prefixes")
            )
            for label, size, shingles, other_prefixes, prefix in zip(
                *columns, batch["prefix"]
            ):
                shingles = np.frombuffer(shingles, np.uint64)
                other_prefixes = np.frombuffer(other_prefixes, np.uint64)
                matched_groups = index.link(
                    label, size, shingles, prefix.values.to_numpy(), other_prefixes
                ).tolist()
                sources += [label] * len(matched_groups)
                targets += matched_groups
            yield pa.record_batch(
                {
                    "source": pa.array(sources, pa.int64()),
                    "target": pa.array(targets, pa.int64()),
                }
            )


def _find_links(
    sets: DataFrame,
    build_postings: DataFrame,
    probe_postings: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Find edges between labels by sending each probe document to the blocks with build postings for its shingle.

    Build-side documents are hash-partitioned by id, so a very frequent shingle causes no block skew and
    replicates a probe document at most once per block.
    """
    min_blocks = sets.sparkSession.sparkContext.defaultParallelism
    n_blocks = corpus.bucket_count(
        corpus.total(sets, f"shared + {_DOCUMENT_SHINGLES}"),
        _BLOCK_SHINGLES,
        min_blocks,
    )
    build_blocks = build_postings.select(
        "shingle",
        "doc_id",
        F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)).alias("block"),
    )
    probe_blocks = probe_postings.select("shingle", "doc_id").join(
        build_blocks.select("shingle", "block").distinct(), "shingle"
    )
    build_rows = build_blocks.select("doc_id", "block", F.lit(False).alias("visitor"))
    assigned = (
        build_rows.union(probe_blocks.select("doc_id", "block", F.lit(True)))
        .distinct()
        .join(sets, "doc_id")
    )
    partitioned = assigned.repartition("block").sortWithinPartitions(
        "block", "visitor", "doc_id"
    )
    return partitioned.mapInArrow(
        partial(_link_blocks, similarity=similarity), "source long, target long"
    )


def _merge_labels(labels: DataFrame, edges: DataFrame, folder: str) -> DataFrame:
    """Relabel the rows so that all labels connected by `edges` share a single label."""
    components = connected_components(corpus.spill(edges, "links", folder))
    joined = labels.join(components.withColumnRenamed("node", "label"), "label", "left")
    merged = joined.withColumn("label", F.coalesce("component", "label")).drop(
        "component"
    )
    return corpus.spill(merged, "labels", folder)


def _label_components(
    sets: DataFrame, similarity: SimilarityConfig, folder: str
) -> DataFrame:
    """Assign each set a `label` that identifies its connected component in the similarity graph."""
    slack = f"{100 + similarity.percent} * (shared - position) - {similarity.percent} * size AS slack"
    postings = sets.selectExpr(
        "doc_id", "size", "shared", "posexplode(prefix) AS (position, shingle)"
    )
    postings = postings.selectExpr("shingle", "doc_id", slack)
    # A shingle's pivot is the document with the most slack under the positional filter.
    pivot = F.max(F.struct("slack", "doc_id"))["doc_id"]
    pivots = postings.groupBy("shingle").agg(
        pivot.alias("doc_id"), F.count("*").alias("n")
    )
    pivots = corpus.spill(pivots.filter("n > 1").drop("n"), "pivots", folder)
    members = corpus.spill(
        postings.drop("slack").join(pivots.toDF("shingle", "pivot"), "shingle"),
        "members",
        folder,
    )

    labels = sets.select("doc_id", F.col("doc_id").alias("label"))
    pivot_edges = _find_links(
        sets.withColumn("label", F.col("doc_id")), members, pivots, similarity
    )
    labels = _merge_labels(labels, pivot_edges, folder)

    pivot_labels = labels.selectExpr("doc_id AS pivot", "label AS pivot_label")
    labelled = members.join(labels, "doc_id").join(pivot_labels, "pivot")
    unmatched = corpus.spill(
        labelled.filter("label <> pivot_label").select("shingle", "doc_id"),
        "strays",
        folder,
    )
    remaining_edges = _find_links(
        sets.join(labels, "doc_id"),
        members.join(unmatched, "shingle", "left_semi"),
        unmatched,
        similarity,
    )
    return _merge_labels(labels, remaining_edges, folder)


def find_near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each `doc_id` with `n_shingles` and `component_id`, the smallest id among transitively similar texts.

    Texts are split on ASCII whitespace, and A-Z is lowercased. A text shorter than the shingle size forms a
    single shingle. A null or blank text has no shingles and matches nothing. The similarity threshold is
    inclusive. Rows with a null id are dropped, and duplicate ids are deduplicated by keeping the maximum
    text. Texts are never truncated, empty input returns no rows, and other columns are ignored.
    """
    with scratch.temporary_folder(documents.sparkSession, "jaccard") as folder:
        members, sets = build_candidate_sets(
            corpus.deduplicate_by_id(corpus.texts(documents)), similarity, folder
        )
        labels = _label_components(sets, similarity, folder)
        min_ids = corpus.spill(
            labels.groupBy("label").agg(F.min("doc_id").alias("least")), "names", folder
        )
        joined = members.join(
            labels.join(min_ids, "label").withColumnRenamed("doc_id", "original"),
            "original",
            "left",
        )
        result = joined.selectExpr(
            "doc_id", "size AS n_shingles", "coalesce(least, original) AS component_id"
        )
        return corpus.spill(result, "similar-groups")
