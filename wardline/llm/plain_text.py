"""Normalize text to lowercase words separated by single spaces or hyphens, to undo simple obfuscation."""

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardline.llm.batches import (
    chunk_bounds,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from wardline.llm.string_kernel import PADDING, to_code_points

# Both separators sort before all letters and digits.
SPACE, HYPHEN = ord(" "), ord("-")
_BATCH_BYTES = 1 << 18


class NormalizedTexts(NamedTuple):
    """Concatenated code points of left-padded texts. `offsets` marks where each text's padding starts."""

    codes: np.ndarray
    offsets: np.ndarray

    def text(self, start: int, stop: int) -> str:
        """Decode the code points from `start` to `stop`, including any padding."""
        return self.codes[start:stop].tobytes().decode("utf-32-le")

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each position."""
        return np.searchsorted(self.offsets, positions, "right") - 1


class TextNormalizer:
    """Maps alphanumerics to lowercase, whitespace to a space and everything else to a hyphen, caching each mapping."""

    def __init__(self, padding: int):
        self.padding = padding
        self.known = np.zeros(sys.maxunicode + 1, np.uint32)

    def _folded(self, codes: np.ndarray) -> np.ndarray:
        folded = self.known[codes]
        if folded.all():
            return folded
        for code in np.unique(codes[folded == 0]).tolist():
            char = chr(code)
            separator = SPACE if char.isspace() else HYPHEN
            self.known[code] = ord(char.lower()[0]) if char.isalnum() else separator
        return self.known[codes]

    def _simplified(self, texts: pa.Array) -> np.ndarray:
        prefix = " " * (self.padding + 1)
        codes = self._folded(
            to_code_points("".join(f"{prefix}{text} " for text in texts.to_pylist()))
        )
        text_starts = lengths_to_offsets(
            pc.utf8_length(texts).to_numpy() + len(prefix) + 1
        )[:-1]
        codes[concat_ranges(text_starts, np.full(len(texts), self.padding))] = ord(
            PADDING
        )
        separator_positions = np.flatnonzero((codes == SPACE) | (codes == HYPHEN))
        run_offsets = run_starts(
            separator_positions - np.arange(len(separator_positions))
        )
        codes[separator_positions[run_offsets]] = np.minimum.reduceat(
            codes[separator_positions], run_offsets
        )
        codes = np.delete(codes, np.delete(separator_positions, run_offsets))

        is_separator = (codes == SPACE) | (codes == HYPHEN)
        single_char_positions = np.flatnonzero(is_separator[:-2] & is_separator[2:]) + 1
        triple_starts = single_char_positions[:-2][
            single_char_positions[2:] - single_char_positions[:-2] == 4
        ]
        return np.delete(codes, np.concatenate([triple_starts + 1, triple_starts + 3]))

    def __call__(self, texts: pa.Array) -> NormalizedTexts:
        """Normalize each text and surround it with spaces.

        A run of separators collapses to a space if it contains one, otherwise to a hyphen. Three or
        more consecutive single-character words are merged into one word.
        """
        codes = np.empty(texts.nbytes + len(texts) * (self.padding + 2), np.uint32)
        size = 0
        for start, stop in chunk_bounds(texts, _BATCH_BYTES):
            chunk_codes = self._simplified(texts[start:stop])
            codes[size : size + len(chunk_codes)] = chunk_codes
            size += len(chunk_codes)
        return NormalizedTexts(
            codes[:size],
            np.append(
                np.flatnonzero(codes[:size] == ord(PADDING))[:: self.padding], size
            ),
        )
