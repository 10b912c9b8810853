"""Extract the main text of web pages using shallow text features (Kohlschütter et al., WSDM 2010).

Each page is flattened into blocks. A decision tree classifies each block by its own word count and link density
and those of its two neighbours. Splits on markup hints are only allowed below the root.
"""

from collections.abc import Iterable, Iterator
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.batches import iter_chunks, lengths_to_offsets
from wardline.llm.decision_tree import Tree, fit_tree
from wardline.llm.html_blocks import Block, flatten

TEXT_FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "shorter_neighbour_words",
    "words_under_heading",
)
HINT_FEATURES = ("furniture", "outside")
_MIN_HINT_DEPTH = 1
_MAIN_TEXT_MARKER = "¶"


def _extract_features(blocks: list[Block]) -> Iterator[tuple]:
    stats = [
        (0, 0.0),
        *((block.words, block.link_density) for block in blocks),
        (0, 0.0),
    ]
    for block, previous, current, following in zip(blocks, stats, stats[1:], stats[2:]):
        unlinked_words = [
            words * (1 - density) for words, density in (previous, following)
        ]
        yield *current, *previous, *following, min(
            unlinked_words
        ), block.heading * unlinked_words[1], block.furniture, block.outside


def features(pages: list[list[Block]]) -> np.ndarray:
    """Build the feature matrix, with one row of `TEXT_FEATURES` and `HINT_FEATURES` per block."""
    rows = [row for blocks in pages for row in _extract_features(blocks)]
    return np.array(rows, float).reshape(-1, len(TEXT_FEATURES) + len(HINT_FEATURES))


def load_labelled_pages() -> list[tuple[str, str]]:
    """Load the bundled hand-labelled pages as (html, main text) pairs. Some have misleading markup or none."""
    source = (
        resources.files(__package__)
        .joinpath("labelled_pages.html")
        .read_text(encoding="utf-8")
    )
    pages = source.split("<!DOCTYPE html>")[1:]
    return [
        (
            page.replace(_MAIN_TEXT_MARKER, ""),
            "\n".join(
                block.text[1:] for block in blocks if block.text[0] == _MAIN_TEXT_MARKER
            ),
        )
        for page, blocks in zip(pages, flatten(pages))
    ]


def train(pages: Iterable[tuple[str, str]], max_depth: int = 8) -> Tree:
    """Fit a tree on a small set of (html, main text) pairs. A block is positive if it is a line of the main text."""
    pages = [
        (page or "", set((main_text or "").split("\n"))) for page, main_text in pages
    ]
    page_blocks = flatten([page for page, _ in pages])
    labels = [
        block.text in lines
        for blocks, (_, lines) in zip(page_blocks, pages)
        for block in blocks
    ]
    first_levels = np.repeat(
        [0, _MIN_HINT_DEPTH], [len(TEXT_FEATURES), len(HINT_FEATURES)]
    )
    return fit_tree(
        features(page_blocks),
        np.array(labels, bool),
        max_depth,
        first_levels=first_levels,
    )


def extract_main_texts(pages: list[str], tree: Tree) -> list[str]:
    """Return each page's main text: the blocks that the tree classifies as content, joined by newlines."""
    page_blocks = flatten(pages)
    masks = np.split(
        tree.predict(features(page_blocks)),
        lengths_to_offsets([len(blocks) for blocks in page_blocks])[1:-1],
    )
    return [
        "\n".join(block.text for block, keep in zip(blocks, mask) if keep)
        for blocks, mask in zip(page_blocks, masks)
    ]


def extract(pages: DataFrame, tree: Tree | None = None) -> DataFrame:
    """Extract the main `text` from each row's `html`, along with `page_id`, `url` and `n_chars`, without a shuffle.

    Character references are decoded and whitespace within a block is collapsed to one space. If `tree` is omitted,
    one is trained on `load_labelled_pages()`. Null html, or a page containing only boilerplate, yields empty
    text. Pages are never truncated, and references outside the Unicode range become U+FFFD. Rows are processed
    independently, so nulls and duplicates pass through and empty input returns no rows. Other columns are ignored.
    """
    tree = tree or train(load_labelled_pages())

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "html"):
            texts = pa.array(
                extract_main_texts(chunk["html"].to_pylist(), tree), pa.string()
            )
            yield pa.record_batch(
                {"page_id": chunk["page_id"], "url": chunk["url"], "text": texts}
            )

    normalized = pages.selectExpr(
        "CAST(page_id AS bigint) AS page_id",
        "CAST(url AS string) AS url",
        "coalesce(make_valid_utf8(CAST(html AS string)), '') AS html",
    )
    extracted = normalized.mapInArrow(
        extract_batches, "page_id long, url string, text string"
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))
