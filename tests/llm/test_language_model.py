import math
import random
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import GroupedData

from tests.llm.helpers import EDGE_CASE_TEXTS, index_by_id, documents, split_words
from wardline.llm import batches, bloom_counts, language_model, mapped, routed_probes


def generate_markov_text(rng: random.Random, length: int) -> str:
    """Generate synthetic text from a Markov chain in which each word depends mostly on the previous one."""
    word_id, words = rng.randrange(40), []
    for _ in range(length):
        words.append(
            f"w{(word_id := (7 * word_id + rng.choice([1, 1, 1, 2, rng.randrange(40)])) % 40)}"
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def training():
    rng = random.Random(5)
    return [generate_markov_text(rng, 60) for _ in range(300)] + ["Once only", None]


@pytest.fixture(scope="module")
def model(spark, training):
    return language_model.train(documents(spark, list(enumerate(training))))


def reference_score(training: list, text: str) -> float:
    """Compute the log10 probability of `text` using the model's smoothing and exact in-memory n-gram counts."""
    counts = Counter(
        tuple(tokens[pos - n + 1 : pos + 1])
        for tokens in (
            [None, *split_words(training_text), None] for training_text in training
        )
        for pos in range(1, len(tokens))
        for n in (1, 2, 3)
        if pos >= n - 1
    )
    discounted_totals = Counter()
    for ngram, count in counts.items():
        discounted_totals[ngram[:-1]] += count - 1
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    tokens = [None, *split_words(text), None]
    log_prob = 0
    for pos in range(1, len(tokens)):
        prob = (counts[tokens[pos],] + 1) / (
            sum(unigram_counts) + len(unigram_counts) + 1
        )
        for ngram in (
            tuple(tokens[pos - n + 1 : pos + 1]) for n in (2, 3) if pos >= n - 1
        ):
            if discounted_totals[history := ngram[:-1]]:
                discounted_count = max(counts[ngram] - 1, 0)
                prob = (
                    discounted_count
                    + (counts[history] - discounted_totals[history]) * prob
                ) / counts[history]
        log_prob += math.log10(prob)
    return log_prob


def read_filter_levels(
    count_filter: bloom_counts.CountFilter, pieces: dict, keys: np.ndarray, *kinds: int
) -> list[np.ndarray]:
    return bloom_counts.read_levels(
        bloom_counts.Reader.of_broadcast(pieces, count_filter.segments).probe,
        keys,
        *kinds,
    )


@pytest.mark.parametrize("frequent_share", [2**-22, 0.02])
def test_baseline_score_is_exact_for_edge_case_rows(
    spark, training, model, monkeypatch, frequent_share
):
    monkeypatch.setattr(language_model, "_FREQUENT_SHARE", frequent_share)
    counts = Counter(token for text in training for token in [*split_words(text), None])
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, training[0], "ONCE w1 never"]),
        (None, "w1"),
        (None, "w1"),
    ]
    result = language_model.score(documents(spark, rows), model).collect()
    assert Counter(row.doc_id for row in result) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in result:
        tokens = [*split_words(dict(rows)[row.doc_id]), None]
        base_score = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        assert row[1:5] == (
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            pytest.approx(base_score),
        )
        assert -math.inf < row.score < 0


def test_held_out_scores_approximate_reference_and_beat_baseline(
    spark, training, model
):
    rng = random.Random(6)
    texts = [generate_markov_text(rng, 200) for _ in range(3)]
    for doc_id, row in index_by_id(
        language_model.score(documents(spark, list(enumerate(texts))), model)
    ).items():
        assert row.score == pytest.approx(
            reference_score(training, texts[doc_id]), abs=0.06 * row.n_tokens
        )
        assert row.score > 0.6 * row.base_score


def test_passage_seen_twice_is_scored_with_its_ngrams(spark):
    repeated_text, unique_text = (
        " ".join(f"{letter}{n}" for n in range(30)) for letter in "ab"
    )
    training = [repeated_text, repeated_text, unique_text]
    docs = documents(spark, list(enumerate(training)))
    scores = index_by_id(language_model.score(docs, language_model.train(docs)))
    for doc_id, text in enumerate(training):
        assert scores[doc_id].score == pytest.approx(
            reference_score(training, text), abs=0.01 * scores[doc_id].n_tokens
        )
    assert scores[0].perplexity < 2 < scores[2].perplexity


@pytest.mark.parametrize(("pieces", "task_bytes"), [(32, 256 << 20), (2, 50_000)])
def test_scores_match_when_filter_is_too_large_to_broadcast(
    spark, training, monkeypatch, pieces, task_bytes
):
    monkeypatch.setattr(bloom_counts, "_BITS_PER_INSERT", 4000)
    monkeypatch.setattr(routed_probes, "_MIN_PIECES", pieces)
    monkeypatch.setattr(routed_probes, "_TASK_BYTES", task_bytes)
    large_model = language_model.train(documents(spark, list(enumerate(training))))
    assert large_model.counts.segments > 2
    docs = documents(
        spark,
        [
            *enumerate([*training, *EDGE_CASE_TEXTS]),
            (None, "w1"),
            (None, "w1"),
            (0, "w2 w15"),
        ],
    )
    broadcast_scores = language_model.score(docs, large_model).collect()

    monkeypatch.delattr(bloom_counts.CountFilter, "broadcast")
    routed_scores = language_model.score(
        docs, large_model, large_model.counts.size_bytes // 2
    ).collect()
    assert Counter(routed_scores) == Counter(broadcast_scores)
    assert language_model.score(docs.limit(0), large_model, 0).count() == 0


def test_routed_probes_find_no_keys_in_empty_filter(spark):
    empty_model = language_model.train(documents(spark, []))
    docs = documents(spark, [(1, "a b"), (2, None)])
    assert index_by_id(language_model.score(docs, empty_model, 0)) == index_by_id(
        language_model.score(docs, empty_model)
    )


def test_filter_never_underestimates_and_rarely_overestimates(spark):
    entries = spark.range(200_000).selectExpr(
        "1 AS kind", "id AS key", "1 + id % 7 * (id % 5) AS count", "true AS round_up"
    )
    count_filter = bloom_counts.CountFilter.build(entries)
    keys = np.arange(200_000, dtype=np.uint64)
    with count_filter.broadcast() as pieces:
        stored_levels, absent_levels = read_filter_levels(
            count_filter, pieces, keys, 1, 2
        )
    error = stored_levels.astype(int) - bloom_counts.ceiling_level(
        1 + keys % 7 * (keys % 5)
    )
    assert (
        error.min() == 0
        and (error > 0).mean() < 0.01
        and (absent_levels > 0).mean() < 0.01
    )


def test_splitting_broadcast_preserves_levels(spark, monkeypatch):
    monkeypatch.setattr(bloom_counts, "_BITS_PER_INSERT", 400)
    entries = spark.range(20_000).selectExpr(
        "1 AS kind", "id AS key", "1 + id % 9 AS count", "true AS round_up"
    )
    count_filter = bloom_counts.CountFilter.build(entries)
    keys = np.arange(40_000, dtype=np.uint64)
    with count_filter.broadcast() as single_broadcast:
        monkeypatch.setattr(bloom_counts, "PIECE_SEGMENTS", 2)
        with count_filter.broadcast() as split_broadcast:
            assert len(single_broadcast) == 1 and len(split_broadcast) > 2
            (expected,), (actual,) = (
                read_filter_levels(count_filter, pieces, keys, 1)
                for pieces in (single_broadcast, split_broadcast)
            )
    assert expected[:20_000].all() and (actual == expected).all()


@pytest.mark.parametrize("length", [0, 5, 100_000])
def test_broadcast_bytes_match_with_and_without_backing_file(spark, length):
    values = np.arange(length, dtype=np.uint64)
    broadcast_values = mapped.broadcast(spark, values)
    assert mapped.view(broadcast_values).tobytes() == values.tobytes()
    assert (
        mapped.view(SimpleNamespace(value=broadcast_values.value)).tobytes()
        == values.tobytes()
    )


def test_filter_stores_counts_up_to_max_quantization_level(spark):
    counts = bloom_counts.LEVEL_COUNTS[1:]
    entries = spark.createDataFrame(
        list(enumerate(counts.tolist())), "key long, count long"
    )
    count_filter = bloom_counts.CountFilter.build(
        entries.selectExpr("*", "1 AS kind", "true AS round_up")
    )
    with count_filter.broadcast() as pieces:
        (levels,) = read_filter_levels(
            count_filter, pieces, np.arange(len(counts), dtype=np.uint64), 1
        )
    assert bloom_counts.LEVEL_COUNTS[levels].tolist() == counts.tolist()


def test_handles_empty_tables(spark, model):
    assert language_model.score(documents(spark, []), model).count() == 0
    empty_model = language_model.train(documents(spark, []))
    assert language_model.score(
        documents(spark, [(1, "a b")]), empty_model
    ).collect() == [(1, 3, 0, 0, 0.0, 0.0, 1.0)]


@pytest.mark.parametrize("size", [3, 1_000_000])
def test_bucket_aggregation_is_exact_with_bounded_peak_memory(spark, monkeypatch, size):
    monkeypatch.setattr(
        GroupedData, "applyInArrow", lambda groups, function, schema: function
    )
    aggregate_bucket = language_model._count_ngrams(
        documents(spark, [(1, "a b")]).select("text"), 3, 1
    )
    keys = batches.mix64(np.arange(size, dtype=np.uint64))
    counts = np.ones(size, np.uint32)
    repeated_keys = keys[::100].copy()
    rows = [(keys, counts), (repeated_keys, 4 * counts[: len(repeated_keys)])]
    packed_rows = [
        [batches.pack_binary(values, np.array([0, len(values)])) for values in row]
        for row in rows
    ]
    bucket = pa.Table.from_batches(
        [pa.record_batch(row, names=["keys", "counts"]) for row in packed_rows]
    )

    tracemalloc.start()
    try:
        result = aggregate_bucket(bucket)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert result["key"].to_pylist() == np.sort(repeated_keys).view(np.int64).tolist()
    assert set(result["count"].to_pylist()) == {5} and peak_bytes < max(
        keys.nbytes, 1 << 20
    )
