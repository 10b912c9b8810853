"""An n-gram language model that stores its counts in a log-frequency Bloom filter.

Probabilities use interpolated absolute discounting, with a discount of one:

    P(w | h) = (c(h, w) - 1 + escape(h) * P(w | shorter h)) / (kept(h) + escape(h))

`kept(h)` is the sum of the discounted counts after history h, and `escape(h)` is the remainder of h's count.
Unigrams use add-one smoothing. All three values are read from the filter by membership probes.

The filter is broadcast and texts are scored map-side. If it is too large for an executor, the texts are
tokenised once and their keys are routed to the filter's shards, so the cost stays linear in the corpus size.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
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
    release_memory,
    run_starts,
    segment_sums,
    unpack_binary,
)
from wardline.llm.bloom_counts import (
    LEVEL_COUNTS,
    CountFilter,
    Probe,
    Reader,
    make_filter_keys,
    nearest_level,
    read_levels,
)
from wardline.llm.routed_probes import Routes, make_probe_from_responses
from wardline.llm.words import hash_words
from wardline.sources import scratch

_END_TOKEN = np.uint64(0x9E3779B97F4A7C15)
# An n-gram key uses 40 bits for the history and 24 for the last word.
_WORD_BITS = 24
_BUCKET_BYTES = 12 << 20
# Each bucket is aggregated in key ranges that share this many leading bits.
_RANGE_BITS = 4
# Probing holds about twenty values per token in memory, but looks up each key only once per chunk.
_PROBE_BYTES = 2 << 20
# Words above this fraction of all tokens are broadcast with their exact counts: about 4 million words at most.
_FREQUENT_SHARE = 2**-22
_GRAM, _KEPT, _ESCAPE = range(3)
_COUNTS_DDL = "key long, count long, stored long, history long, as_history long"
_SCORED_DDL = "doc_id long, n_tokens long, n_frequent long, frequent_sum double, rare array<long>, score double"
# `asker` is the id of the requesting chunk. It has one `tokens` row per text and one `keys` row per shard (`piece`).
_REQUEST_COLUMNS = {
    "asker": "long",
    "doc_id": "long",
    "tokens": "binary",
    "piece": "long",
    "keys": "binary",
    "size": "long",
}
_ARROW_TYPES = {"long": pa.int64(), "binary": pa.binary()}


def _count_kind(order: int, statistic: int) -> int:
    return 3 * order + statistic


def _history_hash(keys: np.ndarray) -> np.ndarray:
    return mix64(keys + _END_TOKEN) >> _WORD_BITS


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes of each text followed by an end token, and the per-text offsets."""
    words, offsets = hash_words(texts)
    return np.insert(words, offsets[1:], _END_TOKEN), offsets + np.arange(len(offsets))


def _iter_ngram_keys(
    tokens: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n up to `order`, yield the keys of the n-grams ending at each token, and a validity mask.

    A text's first word is preceded by an end token, and histories never extend back past it.
    """
    positions = concat_ranges(np.zeros(len(offsets) - 1, np.int64), np.diff(offsets))
    keys = tokens
    for n in range(1, order + 1):
        yield keys, positions >= n - 2
        if n < order:
            keys = _history_hash(np.roll(keys, 1)) << _WORD_BITS | tokens >> (
                64 - _WORD_BITS
            )


def _count_chunks(
    batches: Iterator[pa.RecordBatch], n: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text"):
        *_, (keys, valid) = _iter_ngram_keys(*_tokenize(chunk["text"]), n)
        starts = run_starts(keys := np.sort(keys[valid]))
        keys, counts = keys[starts], np.diff(starts, append=len(keys)).astype(np.uint32)
        order = argsort_by_bucket(bucket := mix64(keys) % np.uint64(buckets), buckets)
        yield pa.record_batch(
            pack_buckets(bucket[order], keys=keys[order], counts=counts[order])
        )


def _iter_key_ranges(bucket: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a bucket's keys and counts one key range at a time, copying only the current range."""
    parts = []
    for batch in bucket.to_batches():
        keys, counts = (
            unpack_binary(batch["keys"], np.uint64)[0],
            unpack_binary(batch["counts"], np.uint32)[0],
        )
        parts.append(
            (
                keys,
                counts,
                np.right_shift(
                    keys, 64 - _RANGE_BITS, out=np.empty(len(keys), np.uint8)
                ),
            )
        )
    for range_id in range(1 << _RANGE_BITS):
        selected = [
            (keys[indices := np.flatnonzero(range_ids == range_id)], counts[indices])
            for keys, counts, range_ids in parts
        ]
        yield tuple(map(np.concatenate, zip(*selected)))


def _sum_counts(keys: np.ndarray, counts: np.ndarray, discount: int) -> pa.Table:
    order = np.argsort(keys)
    starts = run_starts(keys := keys[order])
    counts = segment_sums(counts[order], np.append(starts, len(keys)))
    keys = keys[starts[counts > discount]]
    counts = counts[counts > discount]
    columns = {
        "key": keys,
        "count": counts,
        "stored": LEVEL_COUNTS[nearest_level(counts - discount)],
    }
    columns |= {"history": keys >> _WORD_BITS, "as_history": _history_hash(keys)}
    return pa.table({name: values.view(np.int64) for name, values in columns.items()})


def _count_ngrams(texts: DataFrame, n: int, buckets: int) -> DataFrame:
    """Count n-grams, keeping those whose count exceeds the discount. Pre-aggregating each chunk avoids hot keys."""

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        # Sorting needs several times the memory of the keys, and the worker may still hold memory from its last task.
        release_memory()
        return pa.concat_tables(
            [
                _sum_counts(keys, counts, discount=int(n > 1))
                for keys, counts in _iter_key_ranges(bucket)
            ]
        )

    partial_counts = texts.mapInArrow(
        partial(_count_chunks, n=n, buckets=buckets),
        "bucket long, keys binary, counts binary",
    )
    return partial_counts.groupBy("bucket").applyInArrow(aggregate_bucket, _COUNTS_DDL)


def _select_filter_entries(
    df: DataFrame, kind: int, key: str, count: str, round_up: bool = False
) -> DataFrame:
    return df.selectExpr(
        f"{kind} AS kind",
        f"{key} AS key",
        f"{count} AS count",
        f"{round_up} AS round_up",
    )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the count filter, plus a table of exact word counts for the unigram baseline."""

    order: int
    counts: CountFilter
    words: DataFrame
    tokens: int
    distinct_tokens: int
    stored_tokens: int


def train(documents: DataFrame, order: int = 3) -> LanguageModel:
    """Count the n-grams of all `documents`, up to `order` words long, and store them in a filter.

    Texts are split on ASCII whitespace, A-Z is lowercased, and one end token is appended to each text.
    All unigrams are stored, as are longer n-grams that occur more than once. Singletons need no entry, because
    discounting moves their whole count to their history's escape count. Every row is counted, including
    duplicates, and a null text is a single end token. With empty input, all tokens are unknown and have probability 1.
    """
    spark = documents.sparkSession
    texts = corpus.texts(documents).select("text")
    total_bytes = corpus.total(documents, "coalesce(octet_length(text), 0) + 8")
    buckets = corpus.bucket_count(
        total_bytes, _BUCKET_BYTES, spark.sparkContext.defaultParallelism
    )
    lower_order = words = corpus.spill(_count_ngrams(texts, 1, buckets), "words")
    entries = [_select_filter_entries(words, _count_kind(1, _GRAM), "key", "stored")]
    with scratch.temporary_folder(spark, "n-grams") as folder:
        for n in range(2, order + 1):
            ngrams = corpus.spill(_count_ngrams(texts, n, buckets), "grams", folder)
            sums = ngrams.groupBy("history").agg(
                F.sum("stored").alias("kept"), F.sum(F.col("count") - 1).alias("taken")
            )
            histories = sums.join(
                lower_order.selectExpr("as_history AS history", "count"), "history"
            )
            histories = histories.selectExpr(
                "history", "kept", "greatest(count - taken, 1) AS escape"
            )
            histories, lower_order = (
                corpus.spill(histories, "histories", folder),
                ngrams,
            )
            # Round `kept` up so that the probabilities conditioned on a history never sum to more than 1.
            entries += [
                _select_filter_entries(ngrams, _count_kind(n, _GRAM), "key", "stored"),
                _select_filter_entries(
                    histories, _count_kind(n, _KEPT), "history", "kept", round_up=True
                ),
                _select_filter_entries(
                    histories, _count_kind(n, _ESCAPE), "history", "escape"
                ),
            ]
        counts = CountFilter.build(reduce(DataFrame.union, entries))
    totals = words.selectExpr(
        "coalesce(sum(count), 0)", "count(*)", "coalesce(sum(stored), 0)"
    ).first()
    return LanguageModel(order, counts, words.select("key", "count"), *totals)


def _lookup_levels(
    tokens: np.ndarray, offsets: np.ndarray, probe: Probe, order: int
) -> np.ndarray:
    """Return one row of quantised count levels per token.

    An n-gram is stored only if its history and its suffix are, so all other lookups are skipped.
    """
    levels = np.zeros((3 * order - 2, len(tokens)), np.uint8)

    def fill_levels(
        rows: np.ndarray, keys: np.ndarray, mask: np.ndarray, *kinds: int
    ) -> None:
        indices = np.flatnonzero(mask)
        for row, values in zip(rows, read_levels(probe, keys.take(indices), *kinds)):
            row[indices] = values

    for n, (keys, mask) in enumerate(_iter_ngram_keys(tokens, offsets, order), 1):
        ngram_row = max(3 * n - 5, 0)
        if n > 1:
            has_lower_order = levels[max(ngram_row - 3, 0)] > 0
            history_levels = levels[ngram_row + 1 : ngram_row + 3]
            mask = mask & np.roll(has_lower_order, 1)
            fill_levels(
                history_levels,
                keys >> _WORD_BITS,
                mask,
                _count_kind(n, _KEPT),
                _count_kind(n, _ESCAPE),
            )
            mask &= has_lower_order & history_levels.all(axis=0)
        fill_levels(
            levels[ngram_row : ngram_row + 1], keys, mask, _count_kind(n, _GRAM)
        )
    return levels.T


def _collect_lookup_keys(
    tokens: np.ndarray, offsets: np.ndarray, order: int
) -> np.ndarray:
    """Return the sorted, distinct filter keys that `_lookup_levels` may read for these texts."""
    lookup_keys = []
    for n, (keys, valid) in enumerate(_iter_ngram_keys(tokens, offsets, order), 1):
        keys = np.sort(keys[valid])
        lookup_keys.append(
            make_filter_keys(keys := keys[run_starts(keys)], _count_kind(n, _GRAM))
        )
        if n > 1:
            histories = (keys >> _WORD_BITS)[run_starts(keys >> _WORD_BITS)]
            lookup_keys += [
                make_filter_keys(histories, _count_kind(n, statistic))
                for statistic in (_KEPT, _ESCAPE)
            ]
    return np.sort(np.concatenate(lookup_keys))


def _probabilities(levels: np.ndarray, unigram_total: int) -> np.ndarray:
    level_counts = LEVEL_COUNTS.astype(np.float64)
    count = level_counts[levels[:, 0]]
    probability = (count + 1) / unigram_total
    for ngram_level, kept, escape in zip(
        levels.T[1::3], levels.T[2::3], levels.T[3::3]
    ):
        # An n-gram cannot be more frequent than its suffix or history. Capping its count removes most false positives.
        kept = level_counts[kept * (escape > 0)]
        escape = level_counts[np.maximum(escape, 1)]
        count = np.minimum(np.minimum(level_counts[ngram_level], count), kept)
        probability = (count + escape * probability) / (kept + escape)
    return probability


@dataclass(frozen=True)
class _Scorer:
    """Model state that tasks need in addition to the filter. `frequent` holds sorted word hashes and their log counts."""

    order: int
    unigram_total: int
    frequent: Broadcast

    def _scores(
        self, ids: pa.Array, tokens: np.ndarray, offsets: np.ndarray, probe: Probe
    ) -> pa.RecordBatch:
        (frequent_words, frequent_log_counts), levels = (
            self.frequent.value,
            _lookup_levels(tokens, offsets, probe, self.order),
        )
        encoded = pa.array(tokens.view(np.int64)).dictionary_encode()
        is_frequent, positions = find(frequent_words, encoded.dictionary.to_numpy())
        log_counts = np.zeros(len(is_frequent))
        log_counts[is_frequent] = frequent_log_counts[positions]
        is_frequent = is_frequent[encoded.indices.to_numpy()]
        log_counts = log_counts[encoded.indices.to_numpy()]
        rare_offsets = lengths_to_offsets(~is_frequent)[offsets].astype(np.int32)
        return pa.record_batch(
            {
                "doc_id": ids,
                "n_tokens": np.diff(offsets),
                "n_frequent": segment_sums(is_frequent, offsets),
                "frequent_sum": segment_sums(log_counts, offsets),
                "rare": pa.ListArray.from_arrays(
                    rare_offsets, tokens[~is_frequent].view(np.int64)
                ),
                "score": segment_sums(
                    np.log10(_probabilities(levels, self.unigram_total)), offsets
                ),
            }
        )

    def in_place(
        self, texts: DataFrame, shards: dict[int, Broadcast], segments: int
    ) -> DataFrame:
        """Score the texts against a broadcast filter, without a shuffle."""

        def score_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # Free memory first: the worker may still hold buffers from the counting tasks.
            release_memory()
            reader = Reader.of_broadcast(shards, segments)
            for chunk in iter_chunks(batches, "text", _PROBE_BYTES):
                yield self._scores(
                    chunk["doc_id"], *_tokenize(chunk["text"]), reader.probe
                )

        return texts.mapInArrow(score_chunks, _SCORED_DDL)

    def routed(self, texts: DataFrame, counts: CountFilter, folder: str) -> DataFrame:
        """Score the texts against a distributed filter. Each chunk requests a key only once, which avoids hot keys."""
        routes = Routes.to(counts)

        def score_chunk(token_rows: pa.Table, responses: pa.Table) -> pa.Table:
            tokens, offsets = unpack_binary(token_rows["tokens"], np.uint64)
            probe = make_probe_from_responses(
                _collect_lookup_keys(tokens, offsets, self.order), responses
            )
            return pa.table(
                self._scores(
                    token_rows["doc_id"].combine_chunks(), tokens, offsets, probe
                )
            )

        emit_requests = partial(_emit_lookup_requests, routes=routes, order=self.order)
        schema = ", ".join(map(" ".join, _REQUEST_COLUMNS.items()))
        # Materialise the chunks to keep their ids stable, since a re-run task might assign different ones.
        requests = corpus.spill(
            texts.mapInArrow(emit_requests, schema), "asking", folder
        )
        responses = routes.answers(
            counts, requests.filter("piece IS NOT NULL"), corpus.total(requests, "size")
        )
        token_rows = requests.filter("piece IS NULL").selectExpr(
            "asker AS chunk", "doc_id", "tokens"
        )
        return (
            token_rows.groupBy("chunk")
            .cogroup(responses.groupBy("asker"))
            .applyInArrow(score_chunk, _SCORED_DDL)
        )


def _make_request_batch(asker: int, count: int, **columns: pa.Array) -> pa.RecordBatch:
    null_columns = {
        name: pa.nulls(count, _ARROW_TYPES[data_type])
        for name, data_type in _REQUEST_COLUMNS.items()
    }
    return pa.record_batch(null_columns | columns | {"asker": np.full(count, asker)})


def _emit_lookup_requests(
    batches: Iterator[pa.RecordBatch], routes: Routes, order: int
) -> Iterator[pa.RecordBatch]:
    for chunk_id, chunk in enumerate(
        iter_chunks(batches, "text", _PROBE_BYTES),
        TaskContext.get().partitionId() << 32,
    ):
        tokens, offsets = _tokenize(chunk["text"])
        yield _make_request_batch(
            chunk_id,
            len(chunk),
            doc_id=chunk["doc_id"],
            tokens=pack_binary(tokens, offsets),
        )
        requests = routes.requests(_collect_lookup_keys(tokens, offsets, order))
        sizes = pc.binary_length(requests["keys"]).cast(pa.int64())
        yield _make_request_batch(chunk_id, len(sizes), size=sizes, **requests)


def score(
    documents: DataFrame, model: LanguageModel, broadcast_bytes: int = 2 << 30
) -> DataFrame:
    """Compute each text's log10 probability under the model and under an exact add-one unigram baseline.

    Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, `base_score`,
    `score` and `perplexity`. A filter of up to `broadcast_bytes` is broadcast to the executors' disks; for a larger
    one, lookup keys are routed to its shards. Both strategies read the texts once and give the same scores. A null
    or empty text is a single end token, and long texts are never truncated. Null and duplicate ids pass through,
    empty input returns no rows, and other columns are ignored.
    """
    spark = documents.sparkSession
    texts = corpus.texts(documents)
    counts = model.counts
    frequent = (
        model.words.filter(F.col("count") > model.tokens * _FREQUENT_SHARE)
        .toArrow()
        .sort_by("key")
    )
    frequent = spark.sparkContext.broadcast(
        (frequent["key"].to_numpy(), np.log10(frequent["count"].to_numpy() + 1))
    )
    scorer = _Scorer(
        model.order, model.stored_tokens + model.distinct_tokens + 1, frequent
    )
    with scratch.temporary_folder(spark, "scoring") as folder:
        with ExitStack() as broadcasts:
            broadcasts.callback(frequent.destroy)
            if counts.size_bytes <= broadcast_bytes:
                scored = scorer.in_place(
                    texts, broadcasts.enter_context(counts.broadcast()), counts.segments
                )
            else:
                scored = scorer.routed(texts, counts, folder)
            scored_rows = corpus.spill(
                scored.withColumn("row", F.monotonically_increasing_id()),
                "scored",
                folder,
            )

        rare = (
            scored_rows.select("row", F.explode("rare").alias("key"))
            .join(model.words, "key")
            .groupBy("row")
        )
        rare = rare.agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_sum"),
        )
        denominator = model.tokens + model.distinct_tokens + 1
        result = scored_rows.join(rare, "row", "left").selectExpr(
            "doc_id",
            "n_tokens",
            "n_frequent + coalesce(n_rare, 0) AS n_known",
            f"{model.tokens}L AS train_tokens",
            f"frequent_sum + coalesce(rare_sum, 0) - n_tokens * log10({denominator}L) AS base_score",
            "score",
            "pow(10, -score / n_tokens) AS perplexity",
        )
        return corpus.spill(result, "scores")
