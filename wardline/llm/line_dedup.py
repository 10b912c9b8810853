"""Deduplicate repeated runs of lines using a suffix array over line ids, keeping the first occurrence.

Lines are compared after trimming leading and trailing ASCII whitespace. Blank lines are skipped, so they
neither match nor interrupt a run. Occurrences are ordered by `doc_id`, then by position within the text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm import corpus, suffix_array
from wardline.sources import scratch

_TRIMMED_LINE_SQL = r"btrim(line, ' \t\u000B\u000C\r')"
_PAIR_COLUMNS = ["doc_id", "pos", "source_id", "source_pos"]
_RUN_COLUMNS = [
    "doc_id",
    "first_line",
    "last_line",
    "chars",
    "source_id",
    "source_line",
]


@dataclass(frozen=True)
class DedupRules:
    """Thresholds for removing duplicates: runs of at least `min_chars` characters, and shorter boilerplate lines.

    A boilerplate line contains a letter or digit and appears in at least `min_share` of all documents. That
    fraction is unreliable in a small corpus, so the line must also appear in at least `min_documents` documents.
    """

    min_chars: int = 20
    min_documents: int = 50
    min_share: float = 0.005


def _find_repeated_lines(texts: DataFrame, folder: str) -> DataFrame:
    """Return the lines that occur more than once, with their `id`. A unique line terminates a sequence."""
    numbered_lines_sql = rf"transform(split(text, '\n'), (line, number) -> struct(number, {_TRIMMED_LINE_SQL} AS line))"
    lines = texts.selectExpr(
        "doc_id",
        f"posexplode(filter({numbered_lines_sql}, entry -> entry.line <> '')) AS (pos, entry)",
    )
    lines = lines.selectExpr(
        "doc_id",
        "CAST(pos AS bigint) AS pos",
        "entry.number",
        "length(entry.line) AS chars",
        r"entry.line RLIKE '[\\p{L}\\p{N}]' AS worded",
        "unhex(md5(entry.line)) AS digest",
    )
    lines = corpus.spill(lines, "lines", folder)
    repeated_digests = (
        lines.groupBy("digest").count().filter("count > 1").select("digest")
    )
    line_ids = corpus.spill(
        suffix_array.add_rank(repeated_digests, "digest").withColumnRenamed(
            "rank", "id"
        ),
        "line-ids",
        folder,
    )
    gaps = F.col("pos") - F.row_number().over(
        Window.partitionBy("doc_id").orderBy("pos")
    )
    sequence_end = F.max("pos").over(Window.partitionBy("doc_id", "gaps")) + 1
    repeated_lines = (
        lines.join(line_ids, "digest")
        .withColumn("gaps", gaps)
        .withColumn("end", sequence_end)
    )
    return corpus.spill(repeated_lines.drop("digest", "gaps"), "repeated-lines", folder)


def _common_prefixes(items: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return one row per line in each pair's longest common prefix, with the matching `source_line`.

    Each pair is compared line by line up to its `reach`, which is at most twice the match length. The cost
    therefore scales with match length rather than document length.
    """
    steps = F.expr("sequence(0L, least(reach, end - pos, source_end - source_pos) - 1)")
    compared = pairs.dropDuplicates(_PAIR_COLUMNS).select(
        *_PAIR_COLUMNS, F.explode(steps).alias("step")
    )
    compared = compared.selectExpr(
        "*", "pos + step AS at", "source_pos + step AS source_at"
    )
    source_lines = items.selectExpr(
        "doc_id AS source_id",
        "pos AS source_at",
        "id AS other",
        "number AS source_line",
    )
    lines = items.withColumnRenamed("pos", "at").drop("end")
    # Both sides grow with the corpus, so force sort-merge joins to prevent a broadcast.
    compared = compared.join(source_lines.hint("merge"), ["source_id", "source_at"])
    compared = compared.join(lines.hint("merge"), ["doc_id", "at"])
    in_common_prefix = F.bool_and(F.expr("id = other")).over(
        Window.partitionBy(*_PAIR_COLUMNS).orderBy("step")
    )
    matched = compared.withColumn("equal", in_common_prefix).filter("equal")
    return matched.select(
        *_PAIR_COLUMNS, "source_line", "id", "number", "chars", "worded"
    )


def _find_repeated_runs(texts: DataFrame, rules: DedupRules) -> DataFrame:
    with scratch.temporary_folder(texts.sparkSession, "suffix-array") as folder:
        repeated_lines = _find_repeated_lines(texts, folder)
        suffixes = suffix_array.sort_suffixes(repeated_lines, folder)
        matched = _common_prefixes(
            repeated_lines, suffix_array.find_earlier_neighbours(suffixes, folder)
        )
        matched = corpus.spill(matched, "matched", folder)
        runs = matched.groupBy(*_PAIR_COLUMNS).agg(
            F.min("number").alias("first_line"),
            F.max("number").alias("last_line"),
            F.sum("chars").alias("chars"),
            F.min("source_line").alias("source_line"),
        )

        frequent_ids = suffix_array.find_frequent_ids(
            suffixes, max(rules.min_share * texts.count(), rules.min_documents)
        )
        short_lines = matched.filter(
            F.col("worded") & (F.col("chars") < rules.min_chars)
        )
        short_lines = short_lines.join(
            corpus.spill(frequent_ids, "widespread", folder), "id"
        )
        boilerplate = short_lines.withColumns(
            {"first_line": F.col("number"), "last_line": F.col("number")}
        )
        runs = (
            runs.filter(F.col("chars") >= rules.min_chars)
            .select(*_RUN_COLUMNS)
            .union(boilerplate.select(*_RUN_COLUMNS))
        )
        run_order = ["first_line", F.desc("last_line"), "source_id", "source_line"]
        preceding_runs = (
            Window.partitionBy("doc_id")
            .orderBy(*run_order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        covered_to = F.max("last_line").over(preceding_runs)
        runs = runs.withColumn("covered_to", F.coalesce(covered_to, F.lit(-1)))
        return corpus.spill(
            runs.filter("last_line > covered_to").drop("covered_to"), "repeated-runs"
        )


def repeated_runs(documents: DataFrame, rules: DedupRules = DedupRules()) -> DataFrame:
    """Return the maximal runs of lines that duplicate an earlier run and qualify for removal under `rules`.

    Returns `doc_id`, `first_line` and `last_line` (zero-based, inclusive), `chars`, and the start of one earlier
    occurrence as `source_id` and `source_line`. Runs may overlap, but none is contained in another. Edge
    cases are handled as in `deduplicate_lines`.
    """
    return _find_repeated_runs(corpus.deduplicate_by_id(corpus.texts(documents)), rules)


def _compute_removals(texts: DataFrame, rules: DedupRules) -> DataFrame:
    line_numbers = F.array_distinct(
        F.flatten(F.collect_list(F.sequence("first_line", "last_line")))
    )
    removals = (
        _find_repeated_runs(texts, rules)
        .groupBy("doc_id")
        .agg(line_numbers.alias("removed"))
    )
    # This table grows with the corpus, so force a sort-merge join at every size instead of a broadcast.
    return corpus.spill(removals, "removed").hint("merge")


def find_lines_to_remove(
    documents: DataFrame, rules: DedupRules = DedupRules()
) -> DataFrame:
    """Return each `doc_id` that has `repeated_runs`, with the line numbers they cover as `removed`."""
    return _compute_removals(corpus.deduplicate_by_id(corpus.texts(documents)), rules)


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the given lines from the text, or return it unchanged if `line_numbers` is null."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_numbers, lambda number: F.get(lines, number)), "\n"
        )

    # Bind the lines to a lambda variable so that the text is split once rather than once per line.
    return F.when(line_numbers.isNull(), text).otherwise(
        F.transform(F.array(F.split(text, r"\n")), join_remaining_lines)[0]
    )


def deduplicate_lines(
    documents: DataFrame, rules: DedupRules = DedupRules()
) -> DataFrame:
    """Remove all `repeated_runs` from each document, returning `doc_id`, `text` and a `lines_removed` count.

    The first occurrence of every line is always kept. A short line that is not boilerplate, such as a closing
    brace, is removed only as part of a longer run; blank lines inside a run are removed with it. A text without
    runs is returned unchanged, and a null text becomes an empty string. Texts are never truncated for comparison.
    Rows with a null id are dropped, duplicate ids are resolved by keeping the maximum text, and empty input
    returns no rows. Other columns are ignored.
    """
    texts = corpus.deduplicate_by_id(corpus.texts(documents))
    return texts.join(_compute_removals(texts, rules), "doc_id", "left").select(
        "doc_id",
        remove_lines(F.col("text"), F.col("removed")).alias("text"),
        F.coalesce(F.array_size("removed"), F.lit(0))
        .cast("long")
        .alias("lines_removed"),
    )
