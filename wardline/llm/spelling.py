"""Group spelling variants by mapping each word to a much more frequent word at edit distance 1.

The search uses a bit-sliced position index (`bit_slices`). Indexing the whole vocabulary at once would be
quadratic, so Spark first partitions the words into blocks. A single edit changes only one half of a word,
so the unchanged half serves as the blocking key and only the remaining substring (`stretch`) is indexed.
Oversized blocks are split recursively in the same way. Every pair of neighbours is found in exactly one
block, and pairs are counted as bits rather than materialized.
"""

import re
import string
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm import corpus
from wardline.llm.batches import run_starts
from wardline.llm.bit_slices import find_one_edit_neighbours
from wardline.sources import scratch

_LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_TO_UPPER = str.maketrans(string.ascii_lowercase, string.ascii_uppercase)
_MATCHES_SCHEMA = "word string, n_near long, best string, best_n long"


def extract_words(documents: DataFrame, min_length: int = 5) -> DataFrame:
    """Return (`doc_id`, `word`) for every maximal run of at least `min_length` Latin-1 letters, lowercasing A-Z."""
    word_col = F.explode(
        F.regexp_extract_all("text", F.lit(f"{_LETTER_PATTERN}{{{min_length},}}"), 0)
    )
    words_df = corpus.texts(documents).select("doc_id", word_col.alias("word"))
    return words_df.withColumn(
        "word", F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    )


def _split_edit_ranges(entries_df: DataFrame) -> DataFrame:
    """Emit two rows per entry: one for an edit in the first half of `stretch`, and one for the second half.

    `width` is the length of `stretch` for the block's shorter words; a `longer` word has one extra letter.
    """
    midpoints_df = entries_df.selectExpr(
        "*", "int(width DIV 2) AS half", "int(width DIV 2) + int(longer) AS head"
    )
    halves_expr = """stack(2,
        half, concat(block, '<', substring(stretch, head + 1)), left(stretch, head),
        width - half, concat(block, '>', left(stretch, half)), substring(stretch, half + 1)
    ) AS (width, block, stretch)"""
    return midpoints_df.selectExpr("word", "n", "longer", halves_expr)


def _build_blocks(vocabulary: DataFrame, max_block: int, temp_dir: str) -> DataFrame:
    """Assign words to blocks of at most `max_block` entries. Width-1 blocks are bounded by the alphabet size instead."""
    # Compare each word with words of equal length and, as `longer`, one letter shorter. A trailing space marks its end.
    words_df = vocabulary.selectExpr(
        "*", "explode(array(false, true)) AS longer", "concat(word, ' ') AS stretch"
    )
    words_df = words_df.withColumn(
        "width", F.expr("length(stretch) - int(longer)")
    ).filter("width > 1")
    entries_df = _split_edit_ranges(
        words_df.withColumn("block", F.col("width").cast("string"))
    )
    completed_dfs = []
    while True:
        oversized_df = (
            entries_df.filter("width > 1")
            .groupBy("block")
            .count()
            .filter(F.col("count") > max_block)
        )
        oversized_df = corpus.spill(oversized_df.select("block"), "crowded", temp_dir)
        if oversized_df.isEmpty():
            return reduce(DataFrame.unionByName, [*completed_dfs, entries_df])
        completed_dfs.append(entries_df.join(oversized_df, "block", "left_anti"))
        entries_df = corpus.spill(
            _split_edit_ranges(entries_df.join(oversized_df, "block", "left_semi")),
            "entries",
            temp_dir,
        )


def _block_starts(entries: pa.Table) -> np.ndarray:
    return run_starts(
        entries["block"].combine_chunks().dictionary_encode().indices.to_numpy()
    )


def _iter_complete_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches into tables that each contain only complete blocks of a single width."""
    pending_batches = []
    for batch in filter(len, batches):
        entries = pa.Table.from_batches([*pending_batches, batch])
        last_block_start = _block_starts(entries)[-1]
        for start, stop in pairwise(
            [
                *run_starts(entries["width"].to_numpy()[:last_block_start]),
                last_block_start,
            ]
        ):
            yield entries[start:stop]
        pending_batches = entries[last_block_start:].to_batches()
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def _find_matches_in_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for entries in _iter_complete_blocks(batches):
        block_sizes = np.diff(_block_starts(entries), append=len(entries))
        entries = entries.filter(np.repeat(block_sizes > 1, block_sizes))
        block_sizes = block_sizes[block_sizes > 1]
        if not len(entries):
            continue
        padded_substrings = pc.utf8_rpad(
            entries["stretch"], entries["width"][0].as_py() + 1
        )
        code_points = np.frombuffer(
            "".join(padded_substrings.to_pylist()).encode("utf-32-le"), np.uint32
        )
        letter_ids = np.unique(code_points, return_inverse=True)[1].reshape(
            len(entries), -1
        )
        counts, first_neighbours = find_one_edit_neighbours(
            letter_ids, entries["longer"].to_numpy(), block_sizes
        )
        matched_rows = np.flatnonzero(counts)
        best = entries.take(first_neighbours[matched_rows])
        columns = dict(
            word=entries["word"].take(matched_rows),
            n_near=counts[matched_rows],
            best=best["word"],
            best_n=best["n"],
        )
        yield from pa.table(columns).to_batches()


def _resolve_roots(forms_df: DataFrame, temp_dir: str) -> DataFrame:
    """Resolve the `root` of each `word` that has a `form` by pointer jumping: each round doubles the links followed."""
    links_df = forms_df.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_hop_df = links_df.join(links_df.toDF("root", "next"), "root", "left")
        next_hop_df = corpus.spill(next_hop_df, "links", temp_dir)
        links_df = next_hop_df.selectExpr("word", "coalesce(next, root) AS root")
        if next_hop_df.filter("next IS NOT NULL").isEmpty():
            return links_df


def group_words(
    words: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    dominance: float = 2,
    max_block: int = 2048,
) -> DataFrame:
    """Group the distinct values of `word` with at least `min_length` code points and `min_count` occurrences.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point. Returns each
    `word` with its count `n` and its number of neighbours `n_near`. `form` is the most frequent neighbour,
    provided its count `form_n` is at least `dominance` times `n`; otherwise both are null. Ties are broken
    by code-point order. `root` is the last word in the chain of `form` links.

    Nulls and values containing a space are ignored. `max_block` limits work per task without affecting results.
    """
    if dominance <= 1:
        raise ValueError("dominance must exceed 1, or forms could lead in a circle")
    with scratch.temporary_folder(words.sparkSession, "spelling") as temp_dir:
        counts_df = words.groupBy("word").agg(F.count("*").alias("n"))
        # Combining these checks with the count prevents predicate pushdown, so they run once per distinct word.
        vocabulary_filter = f"IF(n >= {min_count}, length(word) >= {max(min_length, 1)} AND NOT contains(word, ' '), NULL)"
        vocabulary = corpus.spill(
            counts_df.filter(vocabulary_filter), "vocabulary", temp_dir
        )

        blocks_df = _build_blocks(vocabulary, max_block, temp_dir).repartition("block")
        matches_df = blocks_df.sortWithinPartitions(
            "width", "block", F.desc("n"), "word"
        ).mapInArrow(_find_matches_in_blocks, _MATCHES_SCHEMA)
        top_neighbour = F.expr("min(struct(-best_n AS rank, best)) AS top")
        neighbours_df = matches_df.groupBy("word").agg(
            F.sum("n_near").alias("n_near"), top_neighbour
        )
        is_dominated = f"-top.rank >= {dominance} * n"
        forms_df = vocabulary.join(neighbours_df, "word", "left").selectExpr(
            "word",
            f"IF({is_dominated}, top.best, NULL) AS form",
            "n",
            "coalesce(n_near, 0) AS n_near",
            f"IF({is_dominated}, -top.rank, NULL) AS form_n",
        )
        forms_df = corpus.spill(forms_df, "forms", temp_dir)
        resolved_df = forms_df.join(_resolve_roots(forms_df, temp_dir), "word", "left")
        variants_df = resolved_df.selectExpr(
            "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
        )
        return corpus.spill(variants_df, "variants")


def group_variants(
    documents: DataFrame, min_length: int = 5, min_count: int = 3, dominance: float = 2
) -> DataFrame:
    """Apply `group_words` to the output of `extract_words` for all texts, regardless of their length.

    Null and empty texts contribute no words, and empty input returns no rows. Every row is counted, including
    duplicates, regardless of its id. Long words are compared without truncation. Other columns are ignored.
    """
    return group_words(
        extract_words(documents, min_length), min_length, min_count, dominance
    )


def _replace_variants(text: str, roots: dict[str, str]) -> str:
    def replace_match(match: re.Match) -> str:
        word = match[0]
        if (root := roots.get(word.translate(_TO_LOWER))) is None:
            return word
        num_uppercase = (
            len(root) if word.isupper() else int(word[0] in string.ascii_uppercase)
        )
        return root[:num_uppercase].translate(_TO_UPPER) + root[num_uppercase:]

    return re.sub(f"{_LETTER_PATTERN}+", replace_match, text) if roots else text


def _replace_variants_batch(texts: pa.Array, roots: pa.Array) -> pa.Array:
    pairs = zip(texts.to_pylist(), roots.to_pylist())
    return pa.array(
        [_replace_variants(text, dict(text_roots or ())) for text, text_roots in pairs],
        pa.string(),
    )


def normalize_spelling(documents: DataFrame, variants: DataFrame) -> DataFrame:
    """Return `doc_id` and `text` for every row, replacing each `word` in `variants` with its `root`.

    A rare word may be correct even though it is one edit from a frequent one, so pass only trusted variants,
    such as those found with a high `dominance`. Initial capitals and all caps are preserved for A-Z.

    The variants are joined to each text's distinct words, so they need not fit on one machine, and a text of any
    length is rewritten in one pass. Null texts become empty. Null and duplicate ids pass through, empty input
    returns no rows, and other columns are ignored. Null roots are skipped; if a word has several roots, the first
    in code-point order is used.
    """
    # Duplicate texts share one root mapping. A hash collision is harmless: it only adds unused entries.
    texts = corpus.texts(documents).withColumn("digest", F.xxhash64("text"))
    lowercase_text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    word_col = F.explode(
        F.array_distinct(
            F.regexp_extract_all(lowercase_text, F.lit(f"{_LETTER_PATTERN}+"), 0)
        )
    )
    with scratch.temporary_folder(documents.sparkSession, "respelling") as temp_dir:
        roots = (
            variants.groupBy("word")
            .agg(F.min("root").alias("root"))
            .filter("word <> root")
        )
        matched_df = texts.select("digest", word_col.alias("word")).join(
            corpus.spill(roots, "roots", temp_dir), "word"
        )
        root_maps_df = matched_df.groupBy("digest").agg(
            F.expr("map_from_entries(collect_set(struct(word, root))) AS roots")
        )
        root_maps_df = corpus.spill(root_maps_df, "roots")
    normalized_text = F.arrow_udf(_replace_variants_batch, "string")("text", "roots")
    return texts.join(root_maps_df, "digest", "left").select(
        "doc_id", normalized_text.alias("text")
    )
