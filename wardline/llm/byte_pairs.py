"""Tokenize text with a `tokenizers` vocabulary, encoding each distinct word once when that gives identical ids."""

import json
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from wardline.llm.batches import lengths_to_offsets, pack_binary, unpack_binary
from wardline.llm.words import encode_by_word

# The pre-tokenization regex that byte-level BPE applies before merging.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that byte-level BPE maps to their own code points. The rest map to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_NON_LATIN_PATTERN = r"[^\x00-\x{24F}]"
_SEPARATOR = "\uffff"


def _byte_ranks(spec: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids, or return None unless the tokenizer is plain byte-level BPE with ids in merge order."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    is_plain_bpe = (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer["use_regex"]
        and not (
            pre_tokenizer["add_prefix_space"] or spec["normalizer"] or model["dropout"]
        )
        and not (model["continuing_subword_prefix"] or model["end_of_word_suffix"])
        and not any(
            t["lstrip"] or t["rstrip"] or re.search(r"\s", t["content"])
            for t in spec["added_tokens"]
        )
    )
    if not is_plain_bpe:
        return None
    merge_ids = [model["vocab"]["".join(pair)] for pair in model["merges"]]
    if merge_ids != sorted(set(merge_ids)):
        return None
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
    char_to_byte |= {
        chr(0x100 + n): byte
        for n, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
    }
    tokens = [*char_to_byte, *map("".join, model["merges"])]
    return {
        bytes(map(char_to_byte.get, token)): model["vocab"][token] for token in tokens
    }


@dataclass(frozen=True)
class Vocabulary:
    """A serializable tokenizer definition that is sent to tasks."""

    definition: str
    added_tokens: tuple[str, ...]
    ranks: dict[bytes, int] | None
    size: int

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a tokenizer file, ignoring its truncation and padding settings."""
        tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        spec = json.loads(definition := tokenizer.to_str())
        added_tokens = tuple(token["content"] for token in spec["added_tokens"])
        return cls(
            definition,
            added_tokens,
            _byte_ranks(spec),
            max(tokenizer.get_vocab().values()) + 1,
        )


class Encoder:
    """Produces the same token ids as `tokenizers` with add_special_tokens=False. Create one per task.

    Byte-level BPE never merges across the whitespace before a word or the punctuation after it, so
    each distinct word in a chunk is encoded once. Latin-script words are encoded by `tiktoken` with the
    same ranks, which is several times faster. Other words fall back to `tokenizers` and its Unicode tables.
    """

    def __init__(self, vocabulary: Vocabulary, dtype: type):
        self.dtype = dtype
        self.separator_id = vocabulary.size
        self.tokenizer = Tokenizer.from_str(vocabulary.definition)
        self.merger = vocabulary.ranks and tiktoken.Encoding(
            "words",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=vocabulary.ranks,
            special_tokens={_SEPARATOR: vocabulary.size},
        )
        self.unusual = "|".join(
            [_NON_LATIN_PATTERN, *map(re.escape, vocabulary.added_tokens)]
        )
        self.may_start_word = np.arange(256) > 0x20
        self.may_start_word[
            [
                *_SPACE_LEAD_BYTES,
                *(token.encode()[0] for token in vocabulary.added_tokens),
            ]
        ] = False
        self.stops = [
            ord(char)
            for char in ",."
            if not any(char in token for token in vocabulary.added_tokens)
        ]

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        encodings = self.tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array(
            [np.array(encoding.ids, self.dtype).tobytes() for encoding in encodings],
            pa.binary(),
        )

    def _merge_all(self, words: pa.Array) -> pa.Array:
        delimited_bytes, _ = unpack_binary(
            pc.binary_join_element_wise(words, "", _SEPARATOR), np.uint8
        )
        ids = self.merger.encode_to_numpy(
            delimited_bytes.tobytes().decode(), allowed_special="all"
        )
        word_ends = np.flatnonzero(ids == self.separator_id)
        return pack_binary(
            np.delete(ids, word_ends).astype(self.dtype),
            lengths_to_offsets(np.diff(word_ends, prepend=-1) - 1),
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        words = words.cast(pa.string())
        needs_fallback = pc.match_substring_regex(words, self.unusual)
        encoded = self._merge_all(pc.if_else(needs_fallback, "", words))
        return pc.replace_with_mask(
            encoded, needs_fallback, self._encode_each(words.filter(needs_fallback))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets of each text's ids. `texts` must not contain nulls."""
        if not self.merger:
            return unpack_binary(self._encode_each(texts), self.dtype)
        data, offsets = unpack_binary(texts, np.uint8)
        is_word_start = (data == 0x20) | (data == 0x0A)
        is_word_start[:-1] &= self.may_start_word[data[1:]]
        is_word_start[offsets[offsets > 0] - 1] = False
        follows_lowercase = (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
        for punctuation_byte in self.stops:
            is_word_start[1:] |= follows_lowercase & (data[1:] == punctuation_byte)
        return encode_by_word(
            data, offsets, is_word_start, self._encode_words, self.dtype
        )
