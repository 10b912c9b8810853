"""Find strings at edit distance 1 within a block, using a bit-sliced positional index.

The slice for a position maps each character to the bitset of strings with that character at that position.
While scanning a string, a few ANDs and ORs maintain the set of candidates that match exactly so far and the
sets that match with one edit, at 64 candidates per machine word. An insertion or deletion shifts the rest
of a candidate, so those sets continue with the slice for the next or previous position.
"""

import numpy as np

from wardline.llm.batches import lengths_to_offsets, concat_ranges, run_starts

_WORD_BITS = 64
_ONE, _ALL = np.uint64(1), ~np.uint64(0)


def _build_letter_bitsets(char_codes: np.ndarray, alphabet_size: int) -> np.ndarray:
    """Build one bitset per character, marking the indices at which it occurs in `char_codes`."""
    indices = np.arange(len(char_codes))
    bitsets = np.zeros((alphabet_size, -(-len(char_codes) // _WORD_BITS)), np.uint64)
    np.bitwise_or.at(
        bitsets,
        (char_codes, indices // _WORD_BITS),
        _ONE << (indices % _WORD_BITS).astype(np.uint64),
    )
    return bitsets


def _build_block_masks(
    block_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (row index, word index, block bitmask) arrays, with an entry per string and machine word its block spans."""
    offsets = lengths_to_offsets(block_sizes)
    first = np.repeat(offsets[:-1], block_sizes)
    last = np.repeat(offsets[1:] - 1, block_sizes)
    num_words = last // _WORD_BITS - first // _WORD_BITS + 1
    row_idx = np.repeat(np.arange(len(first)), num_words)
    word_idx = concat_ranges(first // _WORD_BITS, num_words)
    low, high = (
        (bound[row_idx] - _WORD_BITS * word_idx)
        .clip(0, _WORD_BITS - 1)
        .astype(np.uint64)
        for bound in (first, last)
    )
    return row_idx, word_idx, _ALL << low & _ALL >> np.uint64(_WORD_BITS - 1) - high


def find_one_edit_neighbours(
    char_codes: np.ndarray, is_longer: np.ndarray, block_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each string's number of one-edit neighbours in its block, and the row of the first one (-1 if none).

    `char_codes` has one row of small integers per string, grouped by block. Its last column applies only
    where `is_longer` is set. Two longer strings are never compared, nor is a longer string compared with
    its own prefix: those edits fall outside the character range that the block covers.
    """
    alphabet_size = int(char_codes.max()) + 1
    row_idx, word_idx, exact = _build_block_masks(block_sizes)
    substituted, inserted, deleted = np.zeros((3, len(word_idx)), np.uint64)
    curr_slice = _build_letter_bitsets(char_codes[:, 0], alphabet_size)
    prev_slice = np.zeros_like(curr_slice)
    for position in range(char_codes.shape[1] - 1):
        next_slice = _build_letter_bitsets(char_codes[:, position + 1], alphabet_size)
        chars = char_codes[row_idx, position]
        inserted = (inserted | exact) & next_slice[chars, word_idx]
        deleted = deleted & prev_slice[chars, word_idx] | exact
        substituted = substituted & curr_slice[chars, word_idx] | exact
        exact = exact & curr_slice[chars, word_idx]
        prev_slice, curr_slice = curr_slice, next_slice
    deleted &= prev_slice[char_codes[row_idx, -1], word_idx]

    short_mask, long_mask = _build_letter_bitsets(is_longer.astype(np.int64), 2)[
        :, word_idx
    ]
    neighbours = (
        np.where(
            is_longer[row_idx],
            deleted & short_mask,
            substituted & short_mask | inserted & long_mask,
        )
        & ~exact
    )
    hits = np.flatnonzero(neighbours)
    hits = hits[run_starts(row_idx[hits])]
    first_neighbour = np.full(len(char_codes), -1)
    first_neighbour[row_idx[hits]] = _WORD_BITS * word_idx[hits] + np.bitwise_count(
        ~neighbours[hits] & neighbours[hits] - _ONE
    )
    return (
        np.bincount(row_idx, np.bitwise_count(neighbours)).astype(np.int64),
        first_neighbour,
    )
