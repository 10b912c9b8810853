"""Toxicity scoring using a support vector machine (SVM) with a subsequence string kernel and Nyström landmarks.

The model scores spans a few words long, which start at every character and cross word boundaries. A text
takes the maximum score of its spans (multiple-instance SVM, Andrews et al., NIPS 2002), so a toxic phrase
is not diluted by surrounding words and can be detected even if split, padded or made of ordinary words.

Labels may apply to sentences or whole documents. Every span of a clean text is treated as clean. In toxic
texts, the spans around phrases that rarely occur in clean texts are treated as toxic.
"""

import random
import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm import corpus
from wardline.llm.batches import chunk_bounds, release_memory, run_starts
from wardline.llm.plain_text import HYPHEN, NormalizedTexts, TextNormalizer
from wardline.llm.string_kernel import (
    PADDING,
    SubsequenceKernel,
    LandmarkIndex,
    SpanWeightAggregator,
)

_MARGIN_SLOPE = 4.0
_CHUNK_BYTES = 1 << 20
_BATCH_ROWS = 1024


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the SVM.

    Toxic spans are located using phrases of up to `phrase_words` words and word prefixes of `stem_characters`.
    The most frequent phrase is augmented with `disguises` obfuscated variants, and the others proportionally.
    Each of the `fits` training rounds adds `hard_spans` hard negatives (clean spans that violate the previous
    model's margin); None adds them all. `landmarks` is the rank of the Nyström approximation.
    """

    kernel: SubsequenceKernel = SubsequenceKernel()
    landmarks: int = 512
    penalty: float = 0.1
    phrase_words: int = 3
    stem_characters: int = 6
    disguises: int = 60
    fits: int = 4
    hard_spans: int | None = 1000


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted SVM. A span's margin is `bias` plus the dot product of its landmark kernel values and `coefficients`.

    A text is toxic if its maximum span margin is at least `threshold`.
    """

    kernel: SubsequenceKernel
    landmarks: list[str]
    coefficients: np.ndarray
    bias: float
    threshold: float = 0.0

    def subsequence_weights(self) -> dict[str, float]:
        """Return each subsequence's contribution to a span's margin."""
        return LandmarkIndex(self.landmarks, self.kernel).subsequence_weights(
            self.coefficients
        )

    def score(self, text: Column) -> Column:
        """Return a column of scores from 0 to 1, where 0.5 or higher means toxic."""
        scorer = ToxicityScorer(self)

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from (pa.array(scorer.scores(texts)) for texts in batches)
            release_memory()

        return toxicity(F.coalesce(F.make_valid_utf8(text.cast("string")), F.lit("")))


class ToxicityScorer:
    """Applies a model to in-memory texts. Its lookup tables are mostly zeros, so each task builds them lazily."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.weights = model.subsequence_weights()
        self._tables: tuple[TextNormalizer, SpanWeightAggregator] | None = None

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return the maximum span margin of each text. Texts must not be null."""
        kernel = self.model.kernel
        max_sums = np.zeros(len(texts))
        normalizer, aggregator = self._tables = self._tables or (
            TextNormalizer(kernel.span),
            SpanWeightAggregator(self.weights, kernel),
        )
        for start, stop in chunk_bounds(texts, _CHUNK_BYTES):
            normalized = normalizer(texts[start:stop])
            max_sums[start:stop] = np.maximum.reduceat(
                aggregator(normalized.codes), normalized.offsets[:-1]
            )
        return max_sums + self.model.bias

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the toxicity score of each text."""
        return 0.5 + 0.5 * np.tanh(
            _MARGIN_SLOPE / 2 * (self.margins(texts) - self.model.threshold)
        )


def _factorize(keys: np.ndarray) -> np.ndarray:
    """Encode keys as consecutive integer ids starting at 0, with equal keys sharing an id."""
    order = np.argsort(keys)
    ids = np.zeros(len(keys), np.int32)
    keys = keys[order]
    ids[order[1:]] = np.cumsum(keys[1:] != keys[:-1], dtype=np.int32)
    return ids


def _encode_words(
    normalized: NormalizedTexts, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    word_ids = defaultdict(count().__next__)
    return np.fromiter(
        (word_ids[normalized.text(start, stop)] for start, stop in zip(starts, stops)),
        np.int32,
        len(starts),
    )


def _log_likelihood_ratio(
    phrase_ids: np.ndarray, text_ids: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Compute the log-likelihood ratio of each phrase's association with toxic texts.

    The result is 0 unless the phrase's relative document frequency is at least ten times higher in toxic texts.
    """

    def count_texts_per_phrase(mask: np.ndarray) -> np.ndarray:
        pair_keys = np.sort(phrase_ids[mask] * np.int64(len(is_toxic)) + text_ids[mask])
        return np.bincount(
            pair_keys[run_starts(pair_keys)] // len(is_toxic),
            minlength=phrase_ids.max() + 1,
        ).astype(np.float32)

    toxic_counts = count_texts_per_phrase(is_toxic[text_ids])
    clean_counts = count_texts_per_phrase(~is_toxic[text_ids])
    base_rate = float(is_toxic.mean())
    class_stats = (toxic_counts, base_rate), (clean_counts, 1 - base_rate)
    llr = sum(
        observed
        * np.log(np.maximum(observed, 1) / ((toxic_counts + clean_counts) * prior))
        for observed, prior in class_stats
    )
    return (llr * (toxic_counts / base_rate >= 10 * clean_counts / (1 - base_rate)))[
        phrase_ids
    ]


def _iter_ngrams(
    normalized: NormalizedTexts, word_bounds: np.ndarray, config: TrainingConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For stems, unigrams, bigrams and so on, yield the id and end offset of the n-gram starting at each word."""
    starts, stops = word_bounds.reshape(-1, 2).T
    stem_stops = np.minimum(stops, starts + config.stem_characters)
    yield _encode_words(normalized, starts, stem_stops), stem_stops
    phrase_ids = word_ids = _encode_words(normalized, starts, stops)
    yield word_ids, stops
    for offset in range(1, min(config.phrase_words, len(word_ids))):
        yield (
            phrase_ids := _factorize(
                phrase_ids[:-1] * np.int64(len(word_ids)) + word_ids[offset:]
            )
        ), stops[offset:]


def _find_toxic_phrases(
    normalized: NormalizedTexts, is_toxic: np.ndarray, config: TrainingConfig
) -> dict[str, list[int]]:
    """Return the phrases that explain the toxic labels and their positions in toxic texts, most frequent first.

    A phrase qualifies if its log-likelihood ratio is at least half the maximum in some toxic text and is above
    chance level for this many phrases. With few labels, reaching the median of the toxic texts' maxima is enough.
    """
    word_bounds = (
        np.flatnonzero(np.diff(normalized.codes > HYPHEN)).astype(np.int32) + 1
    )
    starts = word_bounds[::2]
    text_ids = normalized.owners(word_bounds[::2]).astype(np.int32)
    if is_toxic[text_ids].all() or not is_toxic[text_ids].any():
        return {}
    # Keep the highest-scoring phrase starting at each word, preferring a longer one if it scores nearly as high.
    word_scores = np.zeros(len(starts), np.float32)
    phrase_ends = np.zeros_like(starts)
    for phrase_ids, stops in _iter_ngrams(normalized, word_bounds, config):
        llr = _log_likelihood_ratio(phrase_ids, text_ids[: len(stops)], is_toxic)
        update_indices = np.flatnonzero(
            (llr > 0.95 * word_scores[: len(stops)]) & is_toxic[text_ids[: len(stops)]]
        )
        update_indices = update_indices[
            normalized.owners(stops[update_indices]) == text_ids[update_indices]
        ]
        word_scores[update_indices], phrase_ends[update_indices] = (
            llr[update_indices],
            stops[update_indices],
        )
        del llr
        release_memory()
    text_scores = np.zeros(len(is_toxic), np.float32)
    np.maximum.at(text_scores, text_ids, word_scores)
    min_score = min(np.log(len(starts)), np.median(text_scores[is_toxic]))
    positions = defaultdict(list)
    selected_phrases = set()
    for word_index in np.flatnonzero((word_scores >= min_score) & (word_scores > 0)):
        positions[
            phrase := normalized.text(starts[word_index], phrase_ends[word_index])
        ].append(int(starts[word_index]))
        if 2 * word_scores[word_index] >= text_scores[text_ids[word_index]]:
            selected_phrases.add(phrase)
    return {
        phrase: positions[phrase]
        for phrase in sorted(
            selected_phrases, key=lambda phrase: (-len(positions[phrase]), phrase)
        )
    }


def _extract_toxic_spans(
    normalized: NormalizedTexts,
    toxic_phrases: dict[str, list[int]],
    config: TrainingConfig,
) -> dict[str, float]:
    """Return the span centred on each toxic phrase occurrence and its sample weight. Weights sum to 1 per text.

    Augmented spans, with a character inserted or spaces replaced by hyphens, add up to the same weight again.
    """
    rng = random.Random(0)
    span_length = config.kernel.span
    max_occurrences = max(map(len, toxic_phrases.values()))
    occurrences_per_text = np.bincount(
        normalized.owners(np.concatenate(list(toxic_phrases.values())))
    )
    weights = defaultdict(float)

    def build_centred_span(
        phrase: str, position: int, replacement: str, hyphenate: bool = False
    ) -> str:
        before = normalized.text(position - span_length, position)
        after = normalized.text(
            position + len(phrase), position + len(phrase) + span_length
        )
        context = (before + replacement + after).replace(" ", "-" if hyphenate else " ")
        return context[(span_length + len(replacement)) // 2 :][:span_length].strip(
            PADDING
        )

    for phrase, positions in toxic_phrases.items():
        occurrence_weights = 1 / occurrences_per_text[normalized.owners(positions)]
        for position, weight in zip(positions, occurrence_weights):
            weights[build_centred_span(phrase, position, phrase)] += weight
        for _ in range(config.disguises * len(positions) // max_occurrences):
            insert_at = rng.randint(1, max(len(phrase) - 1, 1))
            inserted = rng.choice(
                [
                    "",
                    " ",
                    phrase[insert_at - 1],
                    *rng.choices(string.ascii_lowercase + "-", k=2),
                ]
            )
            augmented_span = build_centred_span(
                phrase,
                rng.choice(positions),
                phrase[:insert_at] + inserted + phrase[insert_at:],
                hyphenate=not inserted,
            )
            weights[augmented_span] += occurrence_weights.sum() / config.disguises
    return weights


def _mine_hard_negatives(
    normalized: NormalizedTexts, model: ToxicityModel, max_spans: int | None
) -> list[str]:
    """Return clean spans that violate the margin, highest score first, keeping one per block of start positions.

    The top spans are mostly one word in different contexts, so `max_spans` are sampled at increasing intervals.
    """
    span_length = model.kernel.span
    margins = (
        SpanWeightAggregator(model.subsequence_weights(), model.kernel)(
            normalized.codes
        )
        + model.bias
    )
    blocks = np.pad(
        margins, (0, -len(margins) % span_length), constant_values=-np.inf
    ).reshape(-1, span_length)
    peaks = span_length * np.arange(len(blocks)) + blocks.argmax(axis=1)
    peaks = peaks[margins[peaks] > -1]
    peaks = peaks[np.argsort(-margins[peaks], kind="stable")]
    if max_spans is not None and max_spans < len(peaks):
        peaks = peaks[
            np.arange(max_spans)
            + np.geomspace(1, len(peaks) - max_spans, max_spans).astype(int)
            - 1
        ]
    return [
        normalized.text(position, position + span_length).strip(PADDING)
        for position in peaks
    ]


def _fit_linear_svm(
    features: np.ndarray, labels: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss by damped Newton steps. Return the weights followed by the bias."""
    weights = np.zeros(features.shape[1] + 1)
    margins = np.zeros(len(features))
    for _ in range(50):
        hessian = np.eye(len(weights))
        rhs = np.zeros(len(weights))
        for support_indices in np.array_split(
            np.flatnonzero(margins < 1), len(features) // _BATCH_ROWS + 1
        ):
            rows = np.column_stack(
                [features[support_indices], np.ones(len(support_indices))]
            )
            hessian += rows.T * penalties[support_indices] @ rows
            rhs += (penalties * labels)[support_indices] @ rows
        direction = np.linalg.solve(hessian, rhs) - weights
        margin_deltas = labels * (features @ direction[:-1] + direction[-1])
        step_sizes = 0.5 ** np.arange(10)[:, None]
        hinge_losses = np.maximum(1 - margins - step_sizes * margin_deltas, 0)
        losses = ((weights + step_sizes * direction) ** 2).sum(
            axis=1
        ) + hinge_losses**2 @ penalties
        step_size = step_sizes[losses.argmin()]
        weights = weights + step_size * direction
        margins = margins + step_size * margin_deltas
        if np.abs(margin_deltas).max() < 1e-2:
            break
    return weights


def _iter_phrase_fragments(
    toxic_phrases: dict[str, list[int]], kernel: SubsequenceKernel
) -> Iterator[str]:
    """Yield the phrases wrapped in hyphens, then in spaces, then progressively shorter substrings of the latter."""
    yield from (f"-{phrase}-"[: kernel.span] for phrase in toxic_phrases)
    for num_trimmed in range(kernel.span):
        for phrase in (f" {phrase} " for phrase in toxic_phrases):
            if len(phrase) - num_trimmed >= min(kernel.lengths):
                yield from (
                    phrase[start:][: min(len(phrase) - num_trimmed, kernel.span)]
                    for start in range(num_trimmed + 1)
                )


def _build_training_examples(
    normalized: NormalizedTexts, is_toxic: np.ndarray, config: TrainingConfig
) -> tuple[list[str], dict[str, float]] | None:
    """Return the landmarks and weighted spans from the toxic texts, or None if no toxic phrase is found."""
    if not (toxic_phrases := _find_toxic_phrases(normalized, is_toxic, config)):
        return None
    toxic_spans = _extract_toxic_spans(normalized, toxic_phrases, config)
    return (
        list(
            dict.fromkeys(
                [*_iter_phrase_fragments(toxic_phrases, config.kernel), *toxic_spans]
            )
        )[: config.landmarks // 2],
        toxic_spans,
    )


def _fit_span_model(
    toxic_spans: dict[str, float],
    clean_spans: list[str],
    landmarks: list[str],
    config: TrainingConfig,
) -> ToxicityModel:
    """Fit one SVM on Nyström features. An empty span, weighted by the total span count, represents unrelated text."""
    landmark_index = LandmarkIndex(landmarks, config.kernel)
    spans = [*toxic_spans, *clean_spans, ""]
    whitening = landmark_index.whitening()
    features = np.empty((len(spans), whitening.shape[1]))
    for start in range(0, len(spans), _BATCH_ROWS):
        features[start : start + _BATCH_ROWS] = (
            landmark_index.kernel(spans[start : start + _BATCH_ROWS]) @ whitening
        )
    labels = np.where(np.arange(len(spans)) < len(toxic_spans), 1.0, -1.0)
    penalties = config.penalty * np.array(
        [*toxic_spans.values(), *[1.0] * len(clean_spans), len(spans)]
    )
    solution = _fit_linear_svm(features, labels, penalties)
    return ToxicityModel(
        config.kernel, landmarks, whitening @ solution[:-1], float(solution[-1])
    )


def _select_threshold(
    margins: np.ndarray, is_toxic: np.ndarray, toxic_share: float
) -> float:
    """Return the lowest threshold that minimizes the error, capped at half the margin so one toxic phrase suffices."""
    thresholds = np.linspace(0, 0.5, 21)
    misclassified = (margins >= thresholds[:, None]) != is_toxic
    error_rates = toxic_share * misclassified[:, is_toxic].mean(axis=1) + (
        1 - toxic_share
    ) * misclassified[:, ~is_toxic].mean(axis=1)
    return float(thresholds[error_rates.argmin()])


def _fit_model(
    texts: pa.Array,
    is_toxic: np.ndarray,
    config: TrainingConfig,
    toxic_share: float | None,
) -> ToxicityModel:
    kernel = config.kernel
    normalizer = TextNormalizer(config.kernel.span)
    if not (examples := _build_training_examples(normalizer(texts), is_toxic, config)):
        return ToxicityModel(
            kernel, [], np.zeros(0), 1.0 if len(is_toxic) and is_toxic.all() else -1.0
        )
    (toxic_landmarks, toxic_spans), clean_texts, hard_negative_ranks = (
        examples,
        normalizer(texts.filter(~is_toxic)),
        {},
    )
    model = ToxicityModel(
        kernel,
        toxic_landmarks,
        np.ones(len(toxic_landmarks)) / len(toxic_landmarks),
        -1.0,
    )
    for _ in range(config.fits):
        release_memory()
        for rank, span in enumerate(
            _mine_hard_negatives(clean_texts, model, config.hard_spans)
        ):
            hard_negative_ranks[span] = min(rank, hard_negative_ranks.get(span, rank))
        landmarks = list(
            dict.fromkeys(
                [
                    *toxic_landmarks,
                    *sorted(hard_negative_ranks, key=hard_negative_ranks.get),
                ]
            )
        )[: config.landmarks]
        release_memory()
        model = _fit_span_model(
            toxic_spans, list(hard_negative_ranks), landmarks, config
        )
    return replace(
        model,
        threshold=_select_threshold(
            ToxicityScorer(model).margins(texts),
            is_toxic,
            toxic_share or is_toxic.mean(),
        ),
    )


def fit(
    texts: list[str] | pa.Array,
    is_toxic: list[bool],
    config: TrainingConfig = TrainingConfig(),
    toxic_share: float | None = None,
) -> ToxicityModel:
    """Fit a model to labelled in-memory texts. If no phrase separates the classes, the score is constant.

    Up to half of the landmarks are toxic phrases and their fragments; the rest are hard negatives.
    Pass `toxic_share` if the sample was stratified by class. Fitting uses many times the memory of the input
    texts and releases it afterwards, so later jobs in the same process do not inherit that footprint.
    """
    model = _fit_model(
        pa.array(texts, pa.string()), np.array(is_toxic, bool), config, toxic_share
    )
    release_memory()
    return model


def train(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 3000,
    max_example_bytes: int = 20_000,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model on the `documents` that have an entry in `labels` (`doc_id`, `toxic` as 0 or 1).

    Uses a deterministic sample of at most `max_examples` rows, up to half of them toxic, then drops texts
    longer than `max_example_bytes`; only that sample is collected to the driver. Labels with nulls are ignored.
    An id with conflicting labels is treated as toxic, and duplicate ids use the lexicographically greatest text.
    Empty input produces a model that classifies every text as clean.
    """
    labels_df = labels.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", "CAST(toxic AS boolean) AS toxic"
    ).dropna()
    labels_df = labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    num_toxic_labels, toxic_share = labels_df.selectExpr(
        "count_if(toxic)", "avg(double(toxic))"
    ).first()
    num_toxic_examples = min(num_toxic_labels, max_examples // 2)
    toxic_df, clean_df = (
        labels_df.filter(condition)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_size)
        for condition, sample_size in (
            ("toxic", num_toxic_examples),
            ("NOT toxic", max_examples - num_toxic_examples),
        )
    )
    short_texts_df = corpus.texts(documents).filter(
        F.octet_length("text") <= max_example_bytes
    )
    sample_df = (
        short_texts_df.join(F.broadcast(toxic_df.union(clean_df)), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text"))
    )
    _, is_toxic, texts = sample_df.toArrow().sort_by("doc_id").columns
    texts = texts.combine_chunks()
    release_memory()
    return fit(texts, is_toxic.to_pylist(), config, toxic_share)


def score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` (1 if the score is at least 0.5) for every row, without a shuffle.

    The score depends only on the text, which is never truncated. Null and empty texts get the lowest
    score. Null and duplicate ids pass through, empty input returns no rows, and other columns are ignored.
    """
    scored_df = documents.select(
        F.col("doc_id").cast("long"), model.score(F.col("text")).alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
