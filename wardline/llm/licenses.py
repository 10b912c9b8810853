"""Detect license names and notices in text using a positional inverted index of rare words.

Each template is indexed by its rarest words in the corpus, along with their positions in the template.
Each occurrence of an indexed word in a document votes for the position where the template would start.
Key phrases and word coverage are checked only at positions where enough votes agree.

The index size depends only on the templates, so it is embedded in the query plan and each row is scanned
within its partition. The implementation uses only DataFrame functions and never shuffles document text.
"""

import json
import math
import re
import string
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm import corpus
from wardline.llm.license_templates import TEMPLATES, Template

# Matches runs of a-z, digits and non-ASCII characters. Assumes A-Z has already been lowercased.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Word separators, and a pattern matching a word in its original case plus its trailing separators.
_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
_RAW_WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+[\p{ASCII}&&\P{Alnum}]*"

# A vote is packed into one integer: template index in the high bits, start in the low bits (offset to stay positive).
_START_BITS = 33
_START_OFFSET = 1 << 32

_ENTRIES_DDL = """array<struct<label string, length int, quorum int, slack int, key_phrases array<string>,
    words array<struct<word string, share double>>>>"""


def _split_words(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.translate(_ASCII_LOWERCASE_MAP))


def _tokenize_documents(documents: DataFrame) -> DataFrame:
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return corpus.texts(documents).withColumn(
        "words", F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)
    )


def _json_literal(value: object, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)


def compute_idf(
    documents: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> dict[str, float]:
    """Compute the smoothed inverse document frequency of each template word across all documents."""
    vocabulary = sorted(
        {word for template in templates for word in _split_words(template.text)}
    )
    # Append an empty-string sentinel to every document so that its count gives the total number of documents.
    terms = F.array_append(
        F.array_intersect("words", _json_literal(vocabulary, "array<string>")), ""
    )
    counts = dict(
        _tokenize_documents(documents)
        .select(F.explode(terms).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: 1 + math.log((1 + counts.get("", 0)) / (1 + counts.get(word, 0)))
        for word in vocabulary
    }


@dataclass(frozen=True)
class LicenseIndex:
    """Positional inverted index of license templates.

    `postings` maps each rare word to its encoded votes relative to position 0. `entries` holds per-template metadata.
    """

    postings: Mapping[str, list[int]]
    entries: list[dict]

    @classmethod
    def build(
        cls,
        templates: Sequence[Template],
        idf: Mapping[str, float],
        rare_words: int = 8,
        slack: int = 8,
    ) -> "LicenseIndex":
        """Index each notice by its `rare_words` rarest words, half of which must align within `slack` positions.

        A license name is indexed by its two rarest words, which must align exactly, so names are never missed.
        """
        postings, entries = defaultdict(list), []
        for template_index, template in enumerate(templates):
            if not (words := _split_words(template.text)):
                raise ValueError(f"The template for {template.label} has no words.")
            is_exact = not template.key_phrases
            by_rarity = sorted(
                set(words), key=lambda word: (-idf[word], -len(word), word)
            )
            indexed_words = by_rarity[: 2 if is_exact else rare_words]
            for word in indexed_words:
                postings[word].append(
                    (template_index << _START_BITS) + _START_OFFSET - words.index(word)
                )
            total_idf = sum(idf[word] for word in by_rarity)
            entries.append(
                {
                    "label": template.label,
                    "length": len(words),
                    "quorum": (
                        len(indexed_words)
                        if is_exact
                        else math.ceil(len(indexed_words) / 2)
                    ),
                    "slack": 0 if is_exact else slack,
                    "key_phrases": [
                        f" {' '.join(_split_words(phrase))} "
                        for phrase in template.key_phrases or [template.text]
                    ],
                    "words": [
                        {"word": word, "share": idf[word] / total_idf}
                        for word in by_rarity
                    ],
                }
            )
        return cls(dict(postings), entries)

    def _entry(self, template_index: Column) -> Column:
        return F.get(_json_literal(self.entries, _ENTRIES_DDL), template_index)

    def votes(self, words: Column) -> Column:
        """Return the sorted votes for all indexed words in a document."""
        postings = _json_literal(self.postings, "map<string, array<bigint>>")
        hits = F.array_compact(
            F.transform(
                words,
                lambda word, position: F.when(word.isin(*self.postings), position),
            )
        )
        votes_per_hit = F.transform(
            hits,
            lambda pos: F.transform(
                postings[F.get(words, pos)], lambda vote: vote + pos
            ),
        )
        return F.sort_array(F.flatten(votes_per_hit))

    def candidates(self, votes: Column) -> Column:
        """Intersect the postings by position, returning each (template, start) with a quorum of nearby votes."""

        def decode_template(vote: Column) -> Column:
            return F.shiftright(vote, _START_BITS).cast("int")

        def has_quorum(vote: Column, index: Column) -> Column:
            entry = self._entry(decode_template(vote))
            return F.get(votes, index + entry["quorum"] - 1) - vote <= entry["slack"]

        def decode_vote(vote: Column) -> Column:
            start = vote % (1 << _START_BITS) - _START_OFFSET
            return F.struct(
                decode_template(vote).alias("template"), start.alias("start")
            )

        return F.transform(F.array_distinct(F.filter(votes, has_quorum)), decode_vote)

    def verified(
        self, candidates: Column, words: Column, min_coverage: float
    ) -> Column:
        """Return the candidates that contain all key phrases and reach `min_coverage` of the template's IDF-weighted words."""

        def verify(candidate: Column) -> Column:
            entry = self._entry(candidate["template"])
            start = candidate["start"]

            def score_window(window: Column) -> Column:
                text = F.concat(F.lit(" "), F.array_join(window, " "), F.lit(" "))
                missing_terms = F.filter(
                    entry["words"], lambda term: ~F.array_contains(window, term["word"])
                )
                match = F.struct(
                    entry["label"].alias("label"),
                    candidate["template"].alias("template"),
                    F.greatest(start, F.lit(0)).alias("start"),
                    entry["length"].alias("length"),
                    F.aggregate(
                        missing_terms, F.lit(1.0), lambda acc, term: acc - term["share"]
                    ).alias("coverage"),
                )
                return F.when(
                    F.forall(
                        entry["key_phrases"], lambda phrase: F.contains(text, phrase)
                    ),
                    match,
                )

            first = F.greatest(start - entry["slack"], F.lit(0))
            end = start + entry["length"] + 2 * entry["slack"]
            window = F.slice(
                words,
                (first + 1).cast("int"),
                F.greatest(end - first, F.lit(0)).cast("int"),
            )
            # Bind the window to a lambda variable so that the slice is evaluated only once.
            return F.transform(F.array(window), score_window)[0]

        return F.filter(
            F.transform(candidates, verify),
            lambda match: match["coverage"] >= min_coverage,
        )

    def once_each(self, matches: Column) -> Column:
        """Deduplicate matches, dropping any that start within `slack` words of the previous match of the same template."""

        def is_distinct(match: Column, index: Column) -> Column:
            previous = F.get(matches, index - 1)
            slack = self._entry(match["template"])["slack"]
            return (
                (index == 0)
                | (previous["template"] != match["template"])
                | (match["start"] - previous["start"] > slack)
            )

        return F.filter(matches, is_distinct)


def format_labels(matches: Column) -> Column:
    """Return the distinct match labels as a sorted, comma-separated string."""
    return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")


def _match_templates(
    documents: DataFrame, templates: Sequence[Template], min_coverage: float
) -> DataFrame:
    index = LicenseIndex.build(templates, compute_idf(documents, templates))
    with_votes = _tokenize_documents(documents).withColumn(
        "votes", index.votes(F.col("words"))
    )
    verified = with_votes.withColumn(
        "found",
        index.verified(index.candidates(F.col("votes")), F.col("words"), min_coverage),
    )
    # The generator blocks predicate pushdown, which would re-tokenize the text for every reference to `words`.
    matches = F.explode(F.array(index.once_each(F.col("found"))))
    return verified.select(
        "doc_id",
        "text",
        F.size("words").cast("long").alias("n_words"),
        matches.alias("matches"),
    )


def scan(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.75,
) -> DataFrame:
    """Scan each row for licenses, returning `doc_id`, `n_words`, `matches`, `labels` and a `score` from 0 to 1.

    Each match has a `label`, a `template` index, a zero-based `start` word offset, the template's `length`
    and its word `coverage`. The score is the highest coverage after penalizing short templates: 0.5 for a
    two-word name, over 0.9 for a full notice.

    Texts are scanned in linear time and never truncated. A null or empty text has no words, no labels and a
    score of 0. Ties in word rarity are broken by indexing the longer word. Rows are processed independently, so
    null and duplicate ids pass through, and empty input returns no rows. Other columns are ignored.
    """
    scanned = _match_templates(documents, templates, min_coverage).drop("text")
    max_score = F.expr(
        "array_max(transform(matches, match -> match.coverage * match.length / (match.length + 2)))"
    )
    return scanned.withColumns(
        {
            "labels": format_labels(F.col("matches")),
            "score": F.coalesce(max_score, F.lit(0.0)),
        }
    )


def extract_evidence(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.75,
    context: int = 8,
) -> DataFrame:
    """Return one row per `scan` match, with its `doc_id`, the match fields and a supporting `excerpt`.

    The excerpt is the original text, spanning the template's length plus `context` words on either side. It lets
    a reviewer distinguish a license grant from a mention such as "not under the MIT License". Edge cases are
    handled as in `scan`, and documents without a match produce no rows. Each text is split only once, regardless
    of its length or number of matches.
    """

    def add_excerpt(match: Column) -> Column:
        first = F.greatest(match["start"] - context, F.lit(0))
        end = match["start"] + match["length"] + context
        words = F.slice("written", (first + 1).cast("int"), (end - first).cast("int"))
        return match.withField(
            "excerpt", F.rtrim(F.array_join(words, ""), F.lit(_SEPARATORS))
        )

    # Without the generator, Spark would inline the tokenization into `add_excerpt` and repeat it for every match.
    raw_words = F.explode(
        F.array(F.regexp_extract_all("text", F.lit(_RAW_WORD_PATTERN), 0))
    )
    matched = (
        _match_templates(documents, templates, min_coverage)
        .filter("size(matches) > 0")
        .withColumn("written", raw_words)
    )
    return matched.select("doc_id", F.inline(F.transform("matches", add_excerpt)))
