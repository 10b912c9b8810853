"""SentencePiece encoding and decoding.

An Aho-Corasick automaton built from the vocabulary scans each text in one pass. At each position, its
output links enumerate the pieces that end there, and each one relaxes that position's best score (Viterbi).

For a unigram model, a path's score is the sum of its pieces' log probabilities. BPE scores are only
merge priorities, so a transition instead scores 0 if BPE would leave the two adjacent pieces unchanged,
and negative infinity otherwise. Exactly one path consists solely of valid transitions, and it is the BPE
tokenization (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Both model types
therefore produce the same ids as in training.
"""

import math
from array import array
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from wardline.llm import corpus
from wardline.llm.batches import (
    iter_chunks,
    lengths_to_offsets,
    pack_binary,
    unpack_binary,
)
from wardline.llm.words import MemoCache, encode_by_word

SPACE = "▁"
_NEG_INF = -math.inf
# SentencePiece's penalty for an unknown character (subtracted from the minimum score) and its decoded text.
_UNKNOWN_PENALTY = 10.0
_UNKNOWN_TEXT = " ⁇ "
# Field numbers and enum values from the model file's protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TYPE, _MODEL_TYPE, _ADD_DUMMY_PREFIX = 3, 3, 3
_UNIGRAM, _BPE, _USER_DEFINED = 1, 2, 4


def _parse_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the (field number, value) pairs of a serialized protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            value, shift, pos = (
                value | (message[pos] & 0x7F) << shift,
                shift + 7,
                pos + 1,
            )
            if message[pos - 1] < 0x80:
                return value

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[pos : pos + size]
            pos += size


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary with the U+2581 marker replaced by plain spaces.

    The `sentencepiece` library is used only to read the model file and apply its normalization rules.
    """

    serialized: bytes
    is_bpe: bool
    dummy_prefix: bool
    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int] | None
    unknown_id: int
    surfaces: list[bytes]

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a unigram or BPE model. User-defined symbols are not supported."""
        serialized = Path(path).read_bytes()
        fields = list(_parse_proto_fields(serialized))
        trainer_spec, normalizer_spec = (
            dict(_parse_proto_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALIZER)
        )
        model_type = trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
        piece_types = {
            dict(_parse_proto_fields(piece)).get(_PIECE_TYPE)
            for field_number, piece in fields
            if field_number == _PIECES
        }
        if model_type not in (_UNIGRAM, _BPE) or _USER_DEFINED in piece_types:
            raise ValueError(
                f"{path} is not a unigram or BPE model without user-defined symbols."
            )

        processor = SentencePieceProcessor(model_proto=serialized)
        ids, byte_ids, surfaces = {}, {}, []
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                byte_ids[surfaces[-1]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(
                    _UNKNOWN_TEXT.encode() if processor.is_unknown(piece_id) else b""
                )
            else:
                surfaces.append(piece.replace(SPACE, " ").encode())
                if not processor.is_unused(piece_id):
                    ids[piece.replace(SPACE, " ")] = piece_id
        return cls(
            serialized,
            model_type == _BPE,
            bool(normalizer_spec.get(_ADD_DUMMY_PREFIX, True)),
            ids,
            {piece: processor.get_score(piece_id) for piece, piece_id in ids.items()},
            [byte_ids[byte] for byte in sorted(byte_ids)] or None,
            processor.unk_id(),
            surfaces,
        )


class AhoCorasickAutomaton:
    """Aho-Corasick automaton over a set of pieces. State 0 is the root and matches no piece."""

    def __init__(self, pieces):
        self.moves: list[dict[str, int]] = [{}]
        self.piece: list[str | None] = [None]
        for piece in pieces:
            state = 0
            for char in piece:
                state = self.moves[state].setdefault(char, len(self.moves))
                if state == len(self.moves):
                    self.moves.append({})
                    self.piece.append(None)
            self.piece[state] = piece

        # Failure links point to the longest proper suffix that is a state, output links to the longest that is a piece.
        self.failure, self.output = [0] * len(self.moves), [0] * len(self.moves)
        queue = deque(self.moves[0].values())
        while queue:
            state = queue.popleft()
            for char, child in self.moves[state].items():
                suffix = self.failure[state]
                while suffix and char not in self.moves[suffix]:
                    suffix = self.failure[suffix]
                suffix = self.failure[child] = self.moves[suffix].get(char, 0)
                self.output[child] = (
                    suffix if self.piece[suffix] else self.output[suffix]
                )
                queue.append(child)


class SentencePieceTokenizer:
    """Tokenizes batches of text with a single model. Create one instance per task."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.normalize = SentencePieceProcessor(model_proto=model.serialized).normalize
        self.automaton = AhoCorasickAutomaton(model.ids)
        self.back = [-len(piece or "") for piece in self.automaton.piece]
        self.unknown_score = min(model.scores.values()) - _UNKNOWN_PENALTY
        # Text can be safely split between two bytes that are never adjacent within any piece.
        self.may_cut = np.ones((256, 256), bool)
        self.may_cut[:, 0x80:0xC0] = False
        piece_bytes, offsets = unpack_binary(pa.array(model.ids, pa.string()), np.uint8)
        inner_positions = np.setdiff1d(np.arange(len(piece_bytes)), offsets)
        self.may_cut[piece_bytes[inner_positions - 1], piece_bytes[inner_positions]] = (
            False
        )
        self.stable = MemoCache(self._is_stable)
        self.words = MemoCache(self._encode_word)

    def _is_stable(self, state_pair: int) -> bool:
        """Check whether BPE on two states' concatenated pieces yields the same pieces. The first may be the root."""
        pieces = [
            self.automaton.piece[state]
            for state in divmod(state_pair, len(self.automaton.piece))
            if state
        ]
        joined = "".join(pieces)
        scores = self.model.scores
        if len(pieces) == 2 and joined in scores:
            return False
        symbols = list(joined)
        merge_scores = [
            scores.get(joined[i : i + 2], _NEG_INF) for i in range(len(joined) - 1)
        ]
        while merge_scores and (best_score := max(merge_scores)) > _NEG_INF:
            i = merge_scores.index(best_score)
            symbols[i] += symbols.pop(i + 1)
            del merge_scores[i]
            if i:
                merge_scores[i - 1] = scores.get(symbols[i - 1] + symbols[i], _NEG_INF)
            if i < len(merge_scores):
                merge_scores[i] = scores.get(symbols[i] + symbols[i + 1], _NEG_INF)
        return symbols == pieces

    def segment(self, text: str) -> list[str]:
        """Return the best segmentation of normalized text. Out-of-vocabulary characters are emitted individually."""
        automaton = self.automaton
        scores = self.model.scores
        is_bpe = self.model.is_bpe
        stable_pairs = self.stable
        transitions = automaton.moves
        failure = automaton.failure
        output = automaton.output
        pieces = automaton.piece
        back_offsets, num_states = self.back, len(pieces)
        # For each position, track the best score and the state of the last piece on that path (0 if none).
        best_scores, backpointers, state = [0.0], [0], 0
        for char in text:
            while state and char not in transitions[state]:
                state = failure[state]
            state = transitions[state].get(char, 0)
            match = state if pieces[state] else output[state]
            if is_bpe:
                # Only one piece is valid here, so stop at the first stable match; the score stays 0.
                while (
                    match
                    and not stable_pairs[
                        backpointers[back_offsets[match]] * num_states + match
                    ]
                ):
                    match = output[match]
                backpointers.append(match)
                continue
            score, best_match = _NEG_INF, 0
            while match:
                if (
                    candidate_score := best_scores[back_offsets[match]]
                    + scores[pieces[match]]
                ) > score:
                    score, best_match = candidate_score, match
                match = output[match]
            if (
                char not in scores
                and (candidate_score := best_scores[-1] + self.unknown_score) > score
            ):
                score, best_match = candidate_score, 0
            best_scores.append(score)
            backpointers.append(best_match)

        path, end = [], len(text)
        while end:
            path.append(piece := pieces[backpointers[end]] or text[end - 1])
            end -= len(piece)
        return path[::-1]

    def _encode_word(self, word: bytes) -> bytes:
        model, ids = self.model, array("i")
        for piece in self.segment(word.decode()):
            if piece in model.ids:
                ids.append(model.ids[piece])
            elif model.byte_ids:
                ids.extend(model.byte_ids[byte] for byte in piece.encode())
            else:
                ids.append(model.unknown_id)
        return ids.tobytes()

    def _encode_words(self, words: pa.Array) -> pa.Array:
        return pa.array(
            [self.words[word] for word in words.to_numpy(zero_copy_only=False)],
            pa.binary(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as token ids. Each distinct span between split points is segmented only once."""
        normalized = pa.array(
            [self.normalize(text).replace(SPACE, " ") for text in texts.to_pylist()],
            pa.string(),
        )
        data, offsets = unpack_binary(normalized, np.uint8)
        is_word_start = self.may_cut.ravel()[
            np.roll(data, 1).astype(np.uint16) << 8 | data
        ]
        ids, id_offsets = encode_by_word(
            data, offsets, is_word_start, self._encode_words, np.int32
        )
        if not self.model.byte_ids:
            # Collapse consecutive unknown characters into a single id.
            keep_mask = np.append(
                (ids != self.model.unknown_id) | (np.roll(ids, 1) != ids), True
            )
            keep_mask[id_offsets] = True
            ids = ids[keep_mask[:-1]]
            id_offsets = lengths_to_offsets(keep_mask)[id_offsets]
        return pa.ListArray.from_arrays(id_offsets.astype(np.int32), ids)


def _decode(id_lists: pa.ListArray, model: PieceModel) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(model.surfaces)), ids, model.unknown_id)
    data, piece_offsets = unpack_binary(
        pa.array(model.surfaces, pa.binary()).take(ids), np.uint8
    )
    joined = pack_binary(
        data,
        piece_offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ],
    )
    prefix = b" " if model.dummy_prefix else b""
    return pa.array(
        [
            text.removeprefix(prefix).decode(errors="replace")
            for text in joined.to_pylist()
        ],
        pa.string(),
    )


def encode(documents: DataFrame, model_path: str) -> DataFrame:
    """Encode each row's text without a shuffle, returning `doc_id`, `ids`, `n_tokens` and `round_trip`.

    `round_trip` is true if decoding the ids reproduces the text. This holds unless the model's
    normalization changed the text, for example by converting U+2581 to a space. Null or empty text
    produces no ids, and long texts are never truncated. Rows are processed independently, so null and
    duplicate `doc_id` values pass through. Empty input returns no rows, and other columns are ignored.
    """
    model = PieceModel.load(model_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = SentencePieceTokenizer(model)
        for chunk in iter_chunks(batches, "text"):
            ids = tokenizer.encode(chunk["text"])
            round_trip = pc.equal(_decode(ids, model), chunk["text"])
            n_tokens = ids.value_lengths().cast(pa.int64())
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "ids": ids,
                    "n_tokens": n_tokens,
                    "round_trip": round_trip,
                }
            )

    schema = "doc_id long, ids array<int>, n_tokens long, round_trip boolean"
    return corpus.texts(documents).mapInArrow(encode_batches, schema)


def decode(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's `ids`, returning `doc_id` and `text`.

    A null or empty array decodes to an empty string. Control ids are skipped, and null or
    out-of-vocabulary ids decode to the unknown piece. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    model = PieceModel.load(model_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": _decode(batch["ids"], model)}
            )

    ids_df = encoded_df.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", "CAST(ids AS array<int>) AS ids"
    )
    return ids_df.mapInArrow(decode_batches, "doc_id long, text string")
