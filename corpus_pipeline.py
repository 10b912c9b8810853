"""Build packed training sequences from raw documents: toxicity filtering, line and near-duplicate removal, packing.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the data directory. All but the last preserve
the columns of `docs`. From the second stage on, documents are keyed by id: rows with a null id are
dropped, and duplicate ids are deduplicated by keeping the maximum text value. Every stage processes
texts of any length without truncation and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm import corpus, jaccard_join, line_dedup, queries


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows with a toxicity score below 0.5, using a model trained on the labelled documents in `sf_dir`.

    Null and empty texts are kept unless every training label is toxic. A single insult rejects a text of any length.
    Duplicate rows get the same score, and empty input produces empty output.
    """
    return docs.filter(queries.toxicity_model(spark, sf_dir).score(F.col("text")) < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later occurrences of repeated line runs, and drop documents left blank as a result.

    Other texts, including null and empty ones, are unchanged. `n_chars` is recomputed for modified texts.
    Long texts are compared without truncation, and empty input produces empty output.
    """
    docs = corpus.deduplicate_by_id(docs)
    removals = line_dedup.find_lines_to_remove(docs).alias("removals")
    joined = docs.alias("docs").join(
        removals, F.col("docs.doc_id") == F.col("removals.doc_id"), "left"
    )
    columns = {name: F.col(f"docs.{corpus.quoted(name)}") for name in docs.columns}
    is_unchanged = F.col("removals.removed").isNull()
    text = columns["text"] = line_dedup.remove_lines(
        columns["text"], F.col("removals.removed")
    )
    if "n_chars" in columns:
        length = F.length(text).cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(is_unchanged, columns["n_chars"]).otherwise(length)
    return joined.filter(is_unchanged | text.rlike(r"\S")).select(
        *(column.alias(name) for name, column in columns.items())
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group.

    Null texts and texts with no words are always kept. Long texts are compared without truncation,
    and empty input produces empty output.
    """
    docs = corpus.deduplicate_by_id(docs)
    duplicate_ids = (
        jaccard_join.find_near_duplicate_groups(docs)
        .filter("doc_id <> component_id")
        .select("doc_id")
    )
    return docs.join(duplicate_ids, "doc_id", "left_anti").select(
        *map(corpus.quoted, docs.columns)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per document chunk.

    A null or empty text contributes only its end token. Long texts are split into multiple chunks,
    and empty input produces empty output.
    """
    return queries.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = corpus.spill(stage(spark, docs, sf_dir), name)
    return docs
