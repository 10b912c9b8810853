import random
from collections import Counter

import pytest

from tests.llm.helpers import index_by_id, documents
from wardline.llm import line_dedup, queries, suffix_array
from wardline.sources import scratch


def brute_force_dedup(
    texts: dict[int, str], min_chars: int, min_documents: int
) -> dict[int, str]:
    """Deduplicate lines by comparing each suffix of a document's lines with every earlier suffix."""
    seen_suffixes, result = [], {}
    doc_frequency = Counter(
        line
        for text in texts.values()
        for line in {raw_line.strip(" \t\v\f\r") for raw_line in text.split("\n")}
    )
    for doc_id, text in sorted(texts.items()):
        lines, removed_line_nos = text.split("\n"), set()
        non_blank_lines = [
            (line_no, line.strip(" \t\v\f\r"))
            for line_no, line in enumerate(lines)
            if line.strip(" \t\v\f\r")
        ]
        for start in range(len(non_blank_lines)):
            suffix = [line for _, line in non_blank_lines[start:]]
            prefix_lengths = (
                next(
                    n
                    for n, (a, b) in enumerate(zip([*suffix, 0], [*other, 1]))
                    if a != b
                )
                for other in seen_suffixes
            )
            longest_match = max(prefix_lengths, default=0)
            if sum(map(len, suffix[:longest_match])) >= min_chars:
                removed_line_nos |= set(
                    range(
                        non_blank_lines[start][0],
                        non_blank_lines[start + longest_match - 1][0] + 1,
                    )
                )
            if (
                longest_match
                and doc_frequency[suffix[0]] >= min_documents
                and any(map(str.isalnum, suffix[0]))
            ):
                removed_line_nos.add(non_blank_lines[start][0])
            seen_suffixes.append(suffix)
        result[doc_id] = "\n".join(
            line
            for line_no, line in enumerate(lines)
            if line_no not in removed_line_nos
        )
    return result


@pytest.mark.parametrize(
    "min_documents", [50, 1000], ids=["with_boilerplate", "runs_alone"]
)
def test_matches_brute_force_on_random_texts_across_partitions(spark, min_documents):
    rng = random.Random(1)
    lines = ["a", "b", " b\r", "cc", "", "ddd", "a line that is long enough"]
    texts = {
        n: "\n".join(rng.choices(lines, [9, 5, 2, 3, 2, 1, 0.3], k=rng.randrange(16)))
        for n in range(70)
    }
    texts |= {
        70: texts[3],
        71: "\n".join(["a"] * 14),
        72: f"{texts[5]}\nnew\n{texts[6]}",
    }
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        result = index_by_id(
            line_dedup.deduplicate_lines(
                documents(spark, list(texts.items())),
                line_dedup.DedupRules(7, min_documents),
            )
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {doc_id: row.text for doc_id, row in result.items()} == brute_force_dedup(
        texts, 7, min_documents
    )


def test_path_order_matches_lexicographic_suffix_order(spark):
    sequences = {1: [2, 1, 3, 1, 3, 1], 2: [1, 3, 1, 3], 3: [3, 1, 3, 2]}
    items = [
        (doc_id, pos, len(ids), value)
        for doc_id, ids in sequences.items()
        for pos, value in enumerate(ids)
    ]
    items = spark.createDataFrame(items, "doc_id long, pos long, end long, id long")
    sorted_suffixes = (
        suffix_array.sort_suffixes(items, scratch.new_folder(spark, "test"))
        .orderBy("path")
        .collect()
    )
    assert [sequences[row.doc_id][row.pos :] for row in sorted_suffixes] == sorted(
        ids[n:] for ids in sequences.values() for n in range(len(ids))
    )


def test_reports_maximal_run_once_with_its_source(spark):
    run = "{\nthe body of a repeated block\n\n}"
    rows = [(1, f"first\n{run}"), (2, f"second\nthird\n{run}\nlast"), (3, "}")]
    assert line_dedup.repeated_runs(documents(spark, rows)).collect() == [
        (2, 2, 5, 30, 1, 1)
    ]


def test_removes_short_line_with_high_document_frequency(spark):
    base_texts = {
        n: f"own {n}\n}}\nmore {n}"
        + "\nAnd." * (n < 49)
        + f"\nlast {n}"
        + "\nAnd." * (n == 7)
        for n in range(50)
    }
    rows = [
        (n, f"Mehr Größen\n{text}" + "\nMehr Größen" * (n == 0))
        for n, text in base_texts.items()
    ]
    result = index_by_id(line_dedup.deduplicate_lines(documents(spark, rows)))
    assert {doc_id: row.text for doc_id, row in result.items()} == base_texts | {
        0: f"Mehr Größen\n{base_texts[0]}"
    }
    assert {row.lines_removed for row in result.values()} == {1}


def test_keeps_rare_short_line_in_large_corpus(spark):
    text_expr = "concat(id, CASE WHEN id % 400 = 1 THEN '\\nYes.' WHEN id % 100 = 0 THEN '\\nSign up' ELSE '' END)"
    result = line_dedup.deduplicate_lines(
        spark.range(40_000).selectExpr("id AS doc_id", f"{text_expr} AS text")
    )
    assert result.selectExpr(
        "count_if(text LIKE '%Yes.')", "count_if(text LIKE '%Sign up')"
    ).first() == (100, 1)


def test_query_comparison_count_is_linear_for_long_shuffled_documents(
    spark, tmp_path, monkeypatch
):
    lines = [f"this is the line numbered {line_no}" for line_no in range(30_000)]
    rows = [
        (1, "\n".join(lines)),
        (2, "\n".join(["own", *random.Random(0).sample(lines, len(lines))])),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    comparison_counts = []
    original_common_prefixes = line_dedup._common_prefixes

    def spy_common_prefixes(items, pairs):
        comparison_counts.append(pairs.selectExpr("sum(reach)").first()[0])
        return original_common_prefixes(items, pairs)

    monkeypatch.setattr(line_dedup, "_common_prefixes", spy_common_prefixes)
    assert sorted(queries.deduplicated_lines(spark, str(tmp_path)).collect()) == [
        (*rows[0], 0),
        (2, "own", len(lines)),
    ]
    assert comparison_counts[0] < 3 * len(lines)


def test_handles_edge_case_rows(spark):
    long_text = "word " * 50_000
    rows = [
        (1, None),
        (2, ""),
        (3, "\n \n"),
        (4, long_text),
        (4, long_text),
        (5, "a"),
        (5, long_text + "\nkept"),
        (None, "gone"),
    ]
    result = index_by_id(line_dedup.deduplicate_lines(documents(spark, rows)))
    assert {doc_id: tuple(row[1:]) for doc_id, row in result.items()} == {
        1: ("", 0),
        2: ("", 0),
        3: ("\n \n", 0),
        4: (long_text, 0),
        5: ("kept", 1),
    }
    assert line_dedup.deduplicate_lines(documents(spark, [])).count() == 0
