"""Tests for the toxicity classifier. All sentences, including the insults, are synthetic."""

import random
import re
from collections import Counter
from concurrent.futures import ProcessPoolExecutor
from itertools import combinations
from multiprocessing import get_context
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.helpers import EDGE_CASE_TEXTS, documents
from wardline.llm import string_kernel, toxicity
from wardline.llm.plain_text import TextNormalizer

INSULTS = ["nincompoop", "blockhead", "dimwit", "green river boat"]
NEUTRAL_WORDS = "the a river boat green slowly house under morning block head dinner with nine open market window".split()


def random_sentence(rng: random.Random, insult: str | None = None) -> str:
    words = rng.choices(NEUTRAL_WORDS, k=7)
    words.insert(rng.randrange(8), insult or "today")
    text = " ".join(words)
    return (
        random_sentence(rng)
        if not insult and INSULTS[-1] in text
        else text.capitalize() + "."
    )


def score_texts(model, texts):
    return toxicity.ToxicityScorer(model).scores(pa.array(texts, pa.string()))


def subsequences(span: str, kernel: string_kernel.SubsequenceKernel) -> Counter:
    """Compute gap-weighted subsequence counts by enumerating every combination of positions."""
    weights = Counter()
    for length in kernel.lengths:
        for positions in combinations(range(len(span)), length):
            gaps = positions[-1] - positions[0] + 1 - length
            if kernel.max_gaps is None or gaps <= kernel.max_gaps:
                weights["".join(span[pos] for pos in positions)] += kernel.decay**gaps
    return weights


def sparse_dot_product(left: Counter, right: Counter) -> float:
    return sum(left[key] * right[key] for key in left.keys() & right.keys())


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(7)
    toxic_flags = [n % 4 == 0 for n in range(1200)]
    texts = [
        f"{random_sentence(rng)} {random_sentence(rng, rng.choice(INSULTS) if is_toxic else None)}"
        for is_toxic in toxic_flags
    ]
    labels = [
        *((n, int(is_toxic)) for n, is_toxic in enumerate(toxic_flags)),
        (1, None),
        (None, 1),
        (0, 1),
        (9999, 1),
    ]
    return toxicity.train(
        documents(spark, list(enumerate(texts))),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
    )


@pytest.mark.parametrize(
    "kernel",
    [
        string_kernel.SubsequenceKernel(),
        string_kernel.SubsequenceKernel(10, (2, 3), 0.5, None),
    ],
    ids=["usual", "complete"],
)
def test_kernel_matches_brute_force(kernel):
    spans = ["a", "banana", "ban dana", "ärger mit", "aaaaaaaaaa"]
    expected = [
        [
            sparse_dot_product(subsequences(a, kernel), subsequences(b, kernel))
            for b in spans
        ]
        for a in spans
    ]
    landmarks = string_kernel.LandmarkIndex(spans, kernel)
    np.testing.assert_allclose(landmarks.kernel(spans), expected)
    features = landmarks.kernel(spans) @ landmarks.whitening()
    np.testing.assert_allclose(features @ features.T, expected, atol=1e-7)


def test_margins_match_brute_force_over_all_spans(model, monkeypatch):
    monkeypatch.setattr(string_kernel, "_POSITIONS_AT_ONCE", 50)
    landmarks = [subsequences(landmark, model.kernel) for landmark in model.landmarks]
    span_length = model.kernel.span
    texts = ["The dim-wit's BOAT, under nine houses!", "open window", "", "Blockxhead"]

    def brute_force_margin(text: str) -> float:
        normalized = re.sub(
            r"\W+",
            lambda separator: " " if " " in separator[0] else "-",
            f" {text.lower()} ",
        )
        spans = (
            subsequences(normalized[max(stop - span_length, 0) : stop], model.kernel)
            for stop in range(len(normalized) + span_length)
        )
        return model.bias + max(
            model.coefficients
            @ [sparse_dot_product(span, landmark) for landmark in landmarks]
            for span in spans
        )

    np.testing.assert_allclose(
        toxicity.ToxicityScorer(model).margins(pa.array(texts)),
        list(map(brute_force_margin, texts)),
        atol=1e-4,
    )


def test_linear_svm_matches_gradient_descent_optimum():
    rng = np.random.default_rng(0)
    features = rng.standard_normal((60, 4))
    penalties = rng.uniform(0.1, 1, 60)
    labels = np.sign(features[:, 0] + rng.standard_normal(60))
    signed_features = np.column_stack([features, np.ones(60)]) * labels[:, None]
    weights = np.zeros(5)
    for _ in range(3000):
        weights -= 0.01 * (
            weights
            - penalties * np.maximum(1 - signed_features @ weights, 0) @ signed_features
        )
    np.testing.assert_allclose(
        toxicity._fit_linear_svm(features, labels, penalties), weights, atol=1e-3
    )


def test_classifies_held_out_sentences(model):
    rng = random.Random(8)
    insults = [rng.choice([None, *INSULTS]) for _ in range(200)]
    scores = score_texts(model, [random_sentence(rng, insult) for insult in insults])
    assert (scores >= 0.5).tolist() == [insult is not None for insult in insults]


def test_flags_obfuscated_insults_but_not_benign_phrases(model):
    obfuscated = [
        "n i n c o m p o o p",
        "block-head",
        "d.i.m.w.i.t",
        "nincomxpoop",
        "blockhhead",
        "DIMWIT!",
        "dim wit",
        "dixmwit",
    ]
    obfuscated += [
        "the,dimwit,and",
        "well-known-dimwit",
        "green river boat",
        "green, rivxer boat",
    ]
    benign = ["green market", "river boat", "boat green river", "block head"]
    flagged = (
        score_texts(
            model, [f"Under the {phrase} window" for phrase in obfuscated + benign]
        )
        >= 0.5
    )
    assert [
        phrase for phrase, is_toxic in zip(obfuscated + benign, flagged) if is_toxic
    ] == obfuscated


def test_normalizer_separates_words_with_single_spaces_or_hyphens():
    normalized = TextNormalizer(2)(pa.array(["Ü, f.o o-L\0it", "", "a b"]))
    assert (normalized.text(0, None), normalized.offsets.tolist()) == (
        "\0\0 üfool-it \0\0 \0\0 a b ",
        [0, 12, 15, 22],
    )


def test_scores_edge_cases_and_insult_at_end_of_long_text(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "green boat"),
        *[(9, "river " * 200_000 + "dimwit")] * 2,
    ]
    scored = toxicity.score_documents(documents(spark, rows), model).collect()
    assert [(row.doc_id, row.predicted) for row in scored] == [
        (doc_id, int(doc_id == 9)) for doc_id, _ in rows
    ]
    assert (
        all(0 <= row.score <= 1 for row in scored)
        and scored[0].score == scored[1].score
    )
    assert toxicity.score_documents(documents(spark, []), model).count() == 0


@pytest.mark.parametrize(
    ("texts", "labels", "toxic"),
    [([], [], False), (["a"], [True], True), (["", "b"], [True, False], False)],
)
def test_prediction_is_constant_with_fewer_than_two_classes(texts, labels, toxic):
    assert (score_texts(toxicity.fit(texts, labels), ["", "a b"]) >= 0.5).tolist() == [
        toxic
    ] * 2


@pytest.mark.parametrize(
    "texts", [["a", "b"], ["same words", "same words"], ["x", "some clean words"]]
)
def test_uninformative_labels_produce_valid_scores(texts):
    assert all(
        0 <= score <= 1
        for score in score_texts(toxicity.fit(texts, [True, False]), ["", *texts])
    )


def megabytes_kept_by_a_fit() -> float:
    def get_anon_rss_mb() -> float:
        return (
            int(
                re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
            )
            / 1024
        )

    rng = random.Random(3)
    labels = [i % 2 == 1 for i in range(2000)]
    words = [rng.randbytes(3).hex() for _ in range(5000)]
    texts = [
        " ".join([*rng.choices(words, k=400), "nincompoop" if label else "today"])
        for label in labels
    ]
    config = toxicity.TrainingConfig(landmarks=32, fits=1, hard_spans=50)
    toxicity.fit(texts[:20], labels[:20], config)
    baseline_mb = get_anon_rss_mb()
    model = toxicity.fit(texts, labels, config)
    retained_mb = get_anon_rss_mb() - baseline_mb
    assert (score_texts(model, texts[:2]) >= 0.5).tolist() == labels[:2]
    return retained_mb


def test_fit_releases_memory():
    with ProcessPoolExecutor(1, get_context("spawn")) as executor:
        assert executor.submit(megabytes_kept_by_a_fit).result() < 3
