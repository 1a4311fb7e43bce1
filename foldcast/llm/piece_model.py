"""Parse a SentencePiece model file and segment normalised text into its pieces."""

import math
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, pairwise

import ahocorasick
import numpy as np

from foldcast.llm.fragments import read_vocabulary

SPACE_MARK = "▁"
# Field numbers and enum values from the model file's protobuf schema.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
PIECE_TEXT, PIECE_SCORE, PIECE_TYPE = 1, 2, 3
MODEL_TYPE, SPACE_AS_SUFFIX = 3, 24
ADD_DUMMY_PREFIX = 3
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNKNOWN_SURFACE = " ⁇ "

PAIR_CACHE_SIZE = 1 << 18


class PieceModel:
    """The vocabulary of a unigram or BPE model. Models with user-defined or unused pieces are rejected."""

    def __init__(self, path: str):
        self.file = read_vocabulary(path)
        model_fields = list(_fields(self.file))
        pieces = [
            dict(_fields(value))
            for field_number, value in model_fields
            if field_number == PIECES
        ]
        trainer_spec, normalizer_spec = (
            dict(_fields(dict(model_fields).get(field_number, b"")))
            for field_number in (TRAINER, NORMALIZER)
        )
        self.kind = trainer_spec.get(MODEL_TYPE, UNIGRAM)
        self.adds_space = bool(normalizer_spec.get(ADD_DUMMY_PREFIX, True))
        self.texts = [piece[PIECE_TEXT].decode() for piece in pieces]
        self.scores = [piece.get(PIECE_SCORE, 0.0) for piece in pieces]
        self.types = [piece.get(PIECE_TYPE, NORMAL) for piece in pieces]
        all_types_supported = {NORMAL, UNKNOWN, CONTROL, BYTE}.issuperset(self.types)
        if (
            self.kind not in (UNIGRAM, BPE)
            or trainer_spec.get(SPACE_AS_SUFFIX)
            or not all_types_supported
        ):
            raise ValueError(
                f"{path} is not a unigram or BPE model of ordinary, control and byte pieces."
            )

    def ids_of(self, piece_type: int) -> dict[str, int]:
        return {
            text: piece_id
            for piece_id, text in enumerate(self.texts)
            if self.types[piece_id] == piece_type
        }

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes of each piece, indexed by id."""
        decoders = {
            NORMAL: lambda text: text.replace(SPACE_MARK, " ").encode(),
            BYTE: lambda text: bytes([int(text.strip("<>"), 16)]),
            UNKNOWN: lambda _: UNKNOWN_SURFACE.encode(),
            CONTROL: lambda _: b"",
        }
        return [
            decoders[piece_type](text)
            for text, piece_type in zip(self.texts, self.types)
        ]


class Segmenter:
    """Single-pass Viterbi segmenter, driven by an Aho-Corasick automaton over the pieces.

    At each position, the automaton's output links give the pieces that end there, and each one relaxes that position's
    best score. For a unigram model, a piece contributes its log probability.

    BPE scores are merge priorities, so summing them is meaningless. However, a sequence of pieces is the BPE encoding
    of a text if and only if every adjacent pair is the encoding of its own concatenation (Berglund and van der Merwe,
    2023). A transition therefore scores 0 for such a pair and -inf otherwise, which leaves exactly one valid path.
    """

    def __init__(self, model: PieceModel):
        self._ids = model.ids_of(NORMAL)
        self._scores = {
            piece: model.scores[piece_id] for piece, piece_id in self._ids.items()
        }
        self._alphabet = frozenset("".join(self._ids))
        if not self._alphabet.issubset(self._ids):
            raise ValueError("Every character of a piece must be a piece itself.")
        self._byte_ids = model.ids_of(BYTE)
        (self.unknown_id,) = model.ids_of(UNKNOWN).values()
        self._may_follow = (
            lru_cache(PAIR_CACHE_SIZE)(self._stay_apart) if model.kind == BPE else None
        )
        self._automaton = ahocorasick.Automaton()
        self._separable = np.ones((256, 256), bool)
        self._separable[:, 0x80:0xC0] = False
        for piece, score in self._scores.items():
            self._automaton.add_word(
                piece, (piece, len(piece), score if model.kind == UNIGRAM else 0.0)
            )
            for byte_pair in pairwise(piece.encode()):
                self._separable[byte_pair] = False
        self._automaton.make_automaton()

    def find_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of safe split points: character boundaries whose adjacent byte pair occurs in no piece."""
        split_mask = np.zeros(len(data), bool)
        split_mask[1:] = self._separable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        return split_mask

    def encode(self, text: str) -> list[int]:
        """Encode normalised text. Out-of-vocabulary characters use byte fallback if available, else the unknown id."""
        if self._alphabet.issuperset(text):
            return self._best_path(text)
        ids = []
        for in_vocabulary, characters in groupby(text, self._alphabet.__contains__):
            segment = "".join(characters)
            if in_vocabulary:
                ids += self._best_path(segment)
            elif self._byte_ids:
                ids += (self._byte_ids[f"<0x{byte:02X}>"] for byte in segment.encode())
            else:
                ids.append(self.unknown_id)
        return ids

    def _best_path(self, text: str) -> list[int]:
        may_follow = self._may_follow
        best_scores = [0.0] + [-math.inf] * len(text)
        last_pieces = [""] * (len(text) + 1)
        for last_char_idx, (piece, length, score) in self._automaton.iter(text):
            end = last_char_idx + 1
            path_score = best_scores[end - length] + score
            if path_score > best_scores[end] and (
                may_follow is None or may_follow(last_pieces[end - length], piece)
            ):
                best_scores[end], last_pieces[end] = path_score, piece
        ids, end = [], len(text)
        while end:
            ids.append(self._ids[last_pieces[end]])
            end -= len(last_pieces[end])
        return ids[::-1]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether BPE encodes `left + right` as exactly these two pieces. `left` may be empty."""
        parts = list(left + right)
        while len(parts) > 1:
            priorities = [
                self._scores.get(first + second, -math.inf)
                for first, second in pairwise(parts)
            ]
            if (max_priority := max(priorities)) == -math.inf:
                break
            merge_idx = priorities.index(max_priority)
            parts[merge_idx : merge_idx + 2] = [parts[merge_idx] + parts[merge_idx + 1]]
        return parts == ([left, right] if left else [right])


def _fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Yield (field number, value) pairs from a protobuf message of varint, float and length-delimited fields."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == 5:
            (value,), pos = struct.unpack_from("<f", message, pos), pos + 4
        else:
            value, pos = _read_varint(message, pos)
        if tag & 7 == 2:
            value, pos = message[pos : pos + value], pos + value
        yield tag >> 3, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    if message[pos] < 0x80:
        return message[pos], pos + 1
    high_bits, end = _read_varint(message, pos + 1)
    return high_bits << 7 | message[pos] & 0x7F, end
