import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.helpers import EDGE_CASE_TEXTS, documents
from wardline.llm import corpus, sentence_pieces
from wardline.llm.sentence_pieces import (
    AhoCorasickAutomaton,
    PieceModel,
    SentencePieceTokenizer,
)

TEXTS = st.lists(st.text() | st.text(" aethinrs▁\n.é"), min_size=1, max_size=4)


@pytest.fixture(scope="module")
def model_path():
    return corpus.resolve_tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def bpe(model_path):
    return SentencePieceTokenizer(PieceModel.load(model_path)), SentencePieceProcessor(
        model_file=model_path
    )


@pytest.fixture(scope="module")
def unigram(tmp_path_factory):
    """Load a synthetic unigram model from a hand-serialized protobuf file. Its scores are chosen so that sums do not tie."""

    def serialize_piece(text: str, score: float, piece_type: int) -> bytes:
        payload = (
            b"\x0a"
            + bytes([len(text.encode())])
            + text.encode()
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([24, piece_type])
        )
        return b"\x0a" + bytes([len(payload)]) + payload

    pieces = "▁ a b c ab bc abc ▁a ▁ab ca cab b▁".split()
    entries = [
        serialize_piece("<unk>", 0, 2),
        *(
            serialize_piece(text, -1 - 2.0 ** -(n + 1), 1)
            for n, text in enumerate(pieces)
        ),
    ]
    path = tmp_path_factory.mktemp("unigram") / "small.model"
    path.write_bytes(b"".join(entries) + b"\x12\x02\x18\x01")
    return SentencePieceTokenizer(PieceModel.load(str(path))), SentencePieceProcessor(
        model_file=str(path)
    )


def test_output_links_list_all_pieces_ending_at_position():
    automaton = AhoCorasickAutomaton(["he", "she", "e", "hers"])
    state = 0
    for char in "she":
        state = automaton.moves[state][char]
    matches = []
    while state:
        matches.append(automaton.piece[state])
        state = automaton.output[state]
    assert matches == ["she", "he", "e"]


@settings(max_examples=400, deadline=None)
@given(TEXTS)
def test_bpe_encoding_matches_sentencepiece_library(bpe, texts):
    tokenizer, reference = bpe
    assert tokenizer.encode(pa.array(texts)).to_pylist() == [
        reference.encode(text) for text in texts
    ]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("abc xy", max_size=14), min_size=1, max_size=3))
def test_unigram_encoding_matches_sentencepiece_library(unigram, texts):
    tokenizer, reference = unigram
    for actual, expected in zip(
        tokenizer.encode(pa.array(texts)).to_pylist(), map(reference.encode, texts)
    ):
        assert sorted(actual) == sorted(expected) and reference.decode(
            actual
        ) == reference.decode(expected)


def all_segmentations(text: str, pieces: dict) -> list[list[str]]:
    """Return every segmentation of the text into vocabulary pieces and unknown characters."""
    prefixes = [
        text[:end]
        for end in range(1, len(text) + 1)
        if end == 1 or text[:end] in pieces
    ]
    return (
        [
            [prefix, *rest]
            for prefix in prefixes
            for rest in all_segmentations(text[len(prefix) :], pieces)
        ]
        if text
        else [[]]
    )


@settings(max_examples=300, deadline=None)
@given(st.text("abc x", max_size=12))
def test_unigram_segmentation_maximizes_score(unigram, text):
    tokenizer, _ = unigram

    def score_path(path: list[str]) -> float:
        return sum(
            tokenizer.model.scores.get(piece, tokenizer.unknown_score) for piece in path
        )

    paths = all_segmentations(text, tokenizer.model.scores)
    best_score = max(map(score_path, paths))
    assert tokenizer.segment(text) in [
        path for path in paths if score_path(path) == best_score
    ]


def test_edge_case_rows_round_trip(spark, model_path):
    rows = [*enumerate(EDGE_CASE_TEXTS), (4, "one"), (None, " " * 100 + "no id")]
    encoded_df = sentence_pieces.encode(documents(spark, rows), model_path)
    assert all(
        row.round_trip and row.n_tokens == len(row.ids) for row in encoded_df.collect()
    )
    assert sentence_pieces.decode(encoded_df, model_path).collect() == [
        (doc_id, text or "") for doc_id, text in rows
    ]
    assert sentence_pieces.encode(documents(spark, []), model_path).count() == 0


def test_decode_handles_null_special_and_invalid_ids(spark, model_path):
    ids_df = spark.createDataFrame(
        [(1, None), (2, [1, 2]), (3, [None, 99_999]), (4, [258])],
        "doc_id long, ids array<int>",
    )
    assert [
        row.text for row in sentence_pieces.decode(ids_df, model_path).collect()
    ] == ["", "", "⁇  ⁇ ", "\ufffd"]
