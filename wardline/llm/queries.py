"""Queries that run each operator with its production parameters on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm import (
    corpus,
    exact_dedup,
    html_text,
    jaccard_join,
    language_model,
    license_templates,
    licenses,
    line_dedup,
    neighbours,
    packing,
    sentence_pieces,
    spelling,
    toxicity,
    url_filter,
    whitening,
)
from wardline.llm.url_filter import ALLOW, BLOCK, UrlRule
from wardline.session import configure_session
from wardline.sources import paths

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
# Seed distrust scores by hostname keyword. Keywords with legitimate uses score too low to block a host on their own.
SUSPECT_HOST_WORDS = {
    **dict.fromkeys("ads adult".split(), 0.05),
    **dict.fromkeys(
        "bets betting casino malware phishing pills poker porn spam xxx".split(), 0.25
    ),
}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from the data directory."""
    return configure_session(spark).read.parquet(
        paths.join(str(data_dir), f"{name}.parquet")
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate for documents in the given fold, used to hold them out from training."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def sentencepiece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode to the original text."""
    return sentence_pieces.encode(
        table(spark, data_dir, "documents"),
        corpus.resolve_tokenizer_path("piece_bpe_32k.model"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that already appear in an earlier document."""
    return line_dedup.deduplicate_lines(table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at 75% Jaccard similarity on five-word shingles."""
    return jaccard_join.find_near_duplicate_groups(table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on the corpus, holding out one of seven folds."""
    documents = table(spark, data_dir, "documents")
    scores_df = language_model.score(
        documents, language_model.train(documents.filter(~_in_fold(2, 7)))
    )
    return scores_df.select(
        "doc_id", _in_fold(2, 7).alias("held_out"), *scores_df.columns[1:]
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return html_text.extract(table(spark, data_dir, "pages"))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labelled documents, holding out one of five folds."""
    return toxicity.train(
        table(spark, data_dir, "documents"),
        table(spark, data_dir, "labels").filter(~_in_fold(0, 5)),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag the held-out documents."""
    scores_df = toxicity.score_documents(
        table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scores_df.select(
        "doc_id", _in_fold(0, 5).alias("held_out"), "score", "predicted"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page URL as allowed or blocked by rule, falling back to its host's link graph score."""
    pages = table(spark, data_dir, "pages")
    seeds = url_filter.derive_seeds_from_rules(
        url_filter.apply_rules(pages, URL_RULES), SUSPECT_HOST_WORDS
    )
    return url_filter.classify_urls(pages, URL_RULES, seeds)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace differences."""
    return exact_dedup.find_exact_duplicates(table(spark, data_dir, "documents"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    embeddings = table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 20 = 0"), k=20
    )


def pack(documents: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's placement and token id checksum."""
    return packing.pack_documents(
        documents, corpus.resolve_tokenizer_path("byte_bpe_50k.json"), with_ids=False
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return pack(table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten each embedding, keeping all components."""
    return whitening.whiten(table(spark, data_dir, "embeddings"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document's licenses and separately report where it mentions the four main license families."""
    scanned_df = licenses.scan(table(spark, data_dir, "documents"))
    family_indices = [
        license_templates.TEMPLATES.index(template)
        for template in license_templates.FAMILY_NAMES
    ]
    base_matches_df = scanned_df.withColumn(
        "base",
        F.filter("matches", lambda match: match["template"].isin(family_indices)),
    )
    return base_matches_df.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        licenses.format_labels(F.col("base")).alias("base_labels"),
        "labels",
        "score",
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word in the corpus to the more frequent spelling it is a variant of."""
    return spelling.group_variants(table(spark, data_dir, "documents"))
