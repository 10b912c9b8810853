import random
import zlib
from pathlib import Path

import duckdb
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.helpers import index_by_id, documents, random_text, split_words
from wardline.llm import corpus, queries, statements


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_duplicates, statements.EXACT_DUPLICATES),
        (queries.near_duplicates, statements.NEAR_DUPLICATES),
    ],
)
def test_query_matches_reference_sql(spark, data_dirs, query, sql):
    conn = duckdb.connect()
    conn.read_parquet(f"{data_dirs['small']}/documents.parquet").create_view(
        "documents"
    )
    assert sorted(map(tuple, query(spark, data_dirs["small"]).collect())) == sorted(
        conn.sql(sql).fetchall()
    )


def test_token_ids_match_sentencepiece_library(spark, data_dirs):
    reference = sentencepiece.SentencePieceProcessor(
        corpus.resolve_tokenizer_path("piece_bpe_32k.model")
    )
    docs_by_id = index_by_id(queries.table(spark, data_dirs["small"], "documents"))
    actual = index_by_id(queries.sentencepiece_ids(spark, data_dirs["small"]))
    assert {doc_id: row.ids for doc_id, row in actual.items()} == {
        doc_id: reference.encode(row.text or "") for doc_id, row in docs_by_id.items()
    }


def test_language_model_scores_all_documents_and_excludes_holdout_from_training(
    spark, data_dirs
):
    docs = queries.table(spark, data_dirs["small"], "documents").collect()
    expected = {
        row.doc_id: (
            zlib.crc32(str(row.doc_id).encode()) % 7 == 2,
            len(split_words(row.text)) + 1,
        )
        for row in docs
    }
    actual = index_by_id(queries.language_model_scores(spark, data_dirs["small"]))
    assert {
        doc_id: (row.held_out, row.n_tokens) for doc_id, row in actual.items()
    } == expected
    assert {row.train_tokens for row in actual.values()} == {
        sum(n_tokens for held_out, n_tokens in expected.values() if not held_out)
    }


def test_toxicity_is_accurate_on_held_out_documents(spark, data_dirs):
    data_dir = str(Path(data_dirs["medium"]).with_name("sf0.1"))
    scores_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labelled_df = scores_df.join(queries.table(spark, data_dir, "labels"), "doc_id")
    metric_exprs = (
        "avg(int(predicted = toxic))",
        "sum(predicted * toxic) / sum(predicted)",
        "sum(predicted * toxic) / sum(toxic)",
    )
    accuracy, precision, recall = labelled_df.selectExpr(*metric_exprs).first()
    assert accuracy > 0.95 and precision > 0.92 and recall > 0.83


def test_pipeline_stages_filter_documents_and_preserve_schema(spark, tmp_path):
    rng = random.Random(11)
    # Synthetic training data; toxic documents contain "dimwit".
    train_rows = [
        (100 + n, random_text(rng, 8, 50) + " dimwit" * (n % 2)) for n in range(60)
    ]
    documents(spark, train_rows).write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id, _ in train_rows], "doc_id long, toxic int"
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))

    text_a, text_b, unique_text = (
        random_text(rng, length, 50) for length in (60, 60, 100_000)
    )
    rows = [
        (1, text_a),
        (2, text_a),
        (3, f"{unique_text}\n{text_a}"),
        (4, text_b),
        (5, text_b + " w1"),
        (6, "w1 dimwit"),
        (7, None),
        (7, None),
        (8, ""),
    ]
    docs_df = documents(spark, [*rows, (None, "w2")]).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    ids_by_stage = []
    for stage_index, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs_df, str(tmp_path)).write.parquet(
            str(tmp_path / str(stage_index))
        )
        result_df = spark.read.parquet(str(tmp_path / str(stage_index)))
        ids_by_stage.append({row.doc_id for row in result_df.collect()})
        if stage_index < 3:
            assert result_df.dtypes == docs_df.dtypes
            docs_df = result_df
    assert ids_by_stage == [
        {1, 2, 3, 4, 5, 7, 8, None},
        {1, 3, 4, 5, 7, 8},
        {1, 3, 4, 7, 8},
        {1, 3, 4, 7, 8},
    ]
    assert {
        doc_id: (row.text, row.n_chars)
        for doc_id, row in index_by_id(docs_df).items()
        if doc_id in (3, 7)
    } == {3: (unique_text, len(unique_text)), 7: (None, None)}


def test_pipeline_handles_empty_tables(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
