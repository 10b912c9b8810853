"""Vectorised word splitting, hashing and encoding for batches of texts.

Words repeat often in a corpus, so each batch is dictionary-encoded and Python processes each distinct word once.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wardline.llm.batches import lengths_to_offsets, pack_binary, unpack_binary

# A task's word cache is cleared when it reaches this many entries (about 100 MB).
MAX_CACHE_ENTRIES = 600_000


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace. Return the non-empty words and each text's offsets into them."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_non_empty = pc.greater(pc.binary_length(words), 0)
    offsets = lengths_to_offsets(is_non_empty.to_numpy(zero_copy_only=False))[
        lengths_to_offsets(word_lists.value_lengths().to_numpy())
    ]
    return words.dictionary_encode().filter(is_non_empty), offsets


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each ASCII-lowercased word, and each text's offsets into the hashes."""
    words, offsets = split_words(pc.ascii_lower(texts))
    distinct_words = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    return hashes[words.indices.to_numpy()], offsets


class MemoCache(dict):
    """A memoisation cache for a single-argument function, cleared when it reaches `MAX_CACHE_ENTRIES`."""

    def __init__(self, function: Callable):
        super().__init__()
        self.function = function

    def __missing__(self, key):
        if len(self) >= MAX_CACHE_ENTRIES:
            self.clear()
        value = self[key] = self.function(key)
        return value


def encode_by_word(
    text_bytes: np.ndarray,
    offsets: np.ndarray,
    is_word_start: np.ndarray,
    encode_words: Callable,
    dtype: type,
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenise texts given as bytes and offsets. Return the token IDs and each text's offsets into them.

    Texts are split wherever `is_word_start` is true; no token may span these boundaries.
    `encode_words` maps a binary array of distinct words to a binary array of their packed token IDs.
    """
    boundaries = np.append(is_word_start, False)
    boundaries[offsets] = True
    boundaries = np.flatnonzero(boundaries)
    words = pack_binary(text_bytes, boundaries).dictionary_encode()
    token_ids, word_offsets = unpack_binary(
        encode_words(words.dictionary).take(words.indices), dtype
    )
    return token_ids, word_offsets[np.searchsorted(boundaries, offsets)]
