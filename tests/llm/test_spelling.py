"""Tests for spelling normalization. The test data is synthetic and intentionally misspelled."""

import random

import duckdb
import pytest

from tests.comparison import assert_same_rows
from tests.llm.helpers import EDGE_CASE_TEXTS, documents
from wardline.llm import queries, spelling, statements
from wardline.sources import scratch


def brute_force_variants(counts: dict[str, int]) -> list[tuple]:
    """Compute the expected variants by looking up every single-character edit of each word."""
    alphabet = {"", *"".join(counts)}
    neighbors = {}
    parents = {}
    for word, n in counts.items():
        edits = {
            word[:pos] + char + word[pos + n_deleted :]
            for pos in range(len(word) + 1)
            for char in alphabet
            for n_deleted in (0, 1)
        }
        neighbors[word] = {
            candidate for candidate in edits - {word} if candidate in counts
        }
        best_neighbor = min(
            neighbors[word],
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        if best_neighbor and counts[best_neighbor] >= 2 * n:
            parents[word] = best_neighbor

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    return sorted(
        (
            w,
            parents.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(parents.get(w)),
        )
        for w, n in counts.items()
    )


def make_occurrences_df(spark, counts):
    counts_df = spark.createDataFrame(list(counts.items()), "word string, n int")
    return counts_df.selectExpr(
        "word", "explode(sequence(1, n)) AS n", "0 AS block", "0 AS form"
    )


@pytest.mark.parametrize("max_block", [2048, 12])
def test_dense_vocabulary_matches_brute_force_regardless_of_block_size(
    spark, max_block
):
    rng = random.Random(max_block)
    words = ["".join(rng.choices("aabé😀", k=rng.randint(1, 8))) for _ in range(4000)]
    counts = {
        word: rng.choice([1, 1, 2, 4, 8, 16, 40])
        for word in [*words, *("samestart" + word for word in words[:900])]
    }
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "150")
    try:
        actual = spelling.group_words(
            make_occurrences_df(spark, counts),
            min_length=1,
            min_count=1,
            max_block=max_block,
        ).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, actual)) == brute_force_variants(counts)


def test_skewed_block_with_shared_prefix_is_split_to_size_limit(spark):
    vocabulary_df = spark.range(1000, 3000).selectExpr(
        "concat('share', id) AS word", "3L AS n"
    )
    block_sizes_df = (
        spelling._build_blocks(vocabulary_df, 300, scratch.new_folder(spark, "test"))
        .groupBy("block")
        .count()
    )
    assert max(row["count"] for row in block_sizes_df.collect()) <= 300


def test_group_variants_handles_ties_chains_and_edge_cases(spark):
    long_word = "x" * 5000
    text = (
        "Colour " * 3
        + "color," * 6
        + "colorÉ colors " * 12
        + f"rarer rarer tiny tiny tiny {long_word}y "
        + f"{long_word} " * 2
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, text),
        *[(9, f"{long_word}y {long_word} {long_word}")] * 2,
    ]
    assert sorted(
        map(tuple, spelling.group_variants(documents(spark, rows)).collect())
    ) == [
        ("color", "colors", "colors", 6, 3, 12),
        ("colors", None, "colors", 12, 2, None),
        ("colorÉ", None, "colorÉ", 12, 2, None),
        ("colour", "color", "colors", 3, 1, 6),
        (long_word, None, long_word, 6, 1, None),
        (long_word + "y", long_word, long_word, 3, 1, 6),
    ]
    assert spelling.group_variants(documents(spark, [])).count() == 0


def test_normalize_spelling_replaces_variants_and_preserves_other_text(spark):
    variant_rows = [
        ("colour", "color"),
        ("colour", "colors"),
        ("cafée", "café"),
        ("color", "color"),
        ("one", None),
        (None, "x"),
    ]
    variants_df = spark.createDataFrame(variant_rows, "word string, root string")
    text = "Colour,COLOUR\ncolour2 colours écolour Cafée 😀"
    normalized_text = "Color,COLOR\ncolor2 colours écolour Café 😀"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, text),
        *[(99, text)] * 2,
        (100, "colour " * 50_000),
    ]
    expected = [
        (doc_id, (edge_case or "")) for doc_id, edge_case in enumerate(EDGE_CASE_TEXTS)
    ]
    expected += [
        (None, normalized_text),
        *[(99, normalized_text)] * 2,
        (100, "color " * 50_000),
    ]
    assert_same_rows(
        spelling.normalize_spelling(documents(spark, rows), variants_df), expected
    )
    assert spelling.normalize_spelling(documents(spark, []), variants_df).count() == 0


def test_normalized_word_counts_equal_variant_group_totals(spark):
    rng = random.Random(7)
    words = ["".join(rng.choices("aaabbc", k=rng.randint(5, 6))) for _ in range(6000)]
    docs_df = documents(
        spark,
        [
            (start, " ".join(words[start : start + 40]))
            for start in range(0, len(words), 40)
        ],
    )
    variants_df = spelling.group_variants(docs_df, min_count=1)
    word_counts_df = (
        spelling.extract_words(spelling.normalize_spelling(docs_df, variants_df))
        .groupBy("word")
        .count()
    )
    assert variants_df.filter("word <> root").count() > 100
    assert_same_rows(word_counts_df, variants_df.groupBy("root").sum("n"))


def test_query_matches_reference_sql(spark, data_dirs):
    conn = duckdb.connect()
    conn.read_parquet(f"{data_dirs['small']}/documents.parquet").create_view(
        "documents"
    )
    actual = queries.spelling_variants(spark, data_dirs["small"]).collect()
    assert actual and sorted(map(tuple, actual)) == sorted(
        conn.sql(statements.SPELLING_VARIANTS).fetchall()
    )
