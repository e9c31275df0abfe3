"""Load a SentencePiece model file and compute the scores used for lattice search.

A unigram model scores a segmentation by the sum of its pieces' log-probabilities.

A BPE model has merge priorities instead, and summing them would not reproduce its segmentation.
However, a piece sequence is the BPE encoding of its text if and only if every adjacent pair is the
BPE encoding of that pair's text (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
Each junction (piece boundary) that BPE would merge across is therefore penalised, more heavily for
more frequent merges. Only the canonical segmentation scores 0, and the next best segmentations
omit its least frequent merges.
"""

import math
import struct
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd

SPACE_MARK = "▁"

# Sentinel lattice id for an out-of-vocabulary character, which is encoded with byte fallback.
NO_PIECE = -1

# Field numbers and enum values from the public sentencepiece_model.proto.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_TRIMS_SPACES = 4
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2

# SentencePiece's surface form for the unknown piece, and its penalty relative to the lowest score.
_UNKNOWN_SURFACE, _UNKNOWN_PENALTY = " ⁇ ", 10.0

_CODE_POINT_BITS = 21
_JUNCTION_CACHE_SIZE = 4_194_301


def _read_varint(data: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while data[offset] & 0x80:
        value = value | (data[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | data[offset] << shift, offset + 1


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _get_surface_bytes(text: str, kind: int) -> bytes:
    if kind == _BYTE:
        return bytes([int(text[1:-1], 16)])
    return {_NORMAL: text, _UNKNOWN: _UNKNOWN_SURFACE, _CONTROL: ""}[kind].encode()


class PieceModel:
    """A lossless unigram or BPE model, with byte fallback and no normalisation."""

    def __init__(self, path: str):
        fields = list(_iter_proto_fields(Path(path).read_bytes()))
        trainer, normalizer = (
            dict(_iter_proto_fields(dict(fields)[n])) for n in (_TRAINER, _NORMALIZER)
        )
        pieces = [
            dict(_iter_proto_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        texts = [piece[_TEXT].decode().replace(SPACE_MARK, " ") for piece in pieces]
        kinds = [piece.get(_KIND, _NORMAL) for piece in pieces]
        if (
            trainer.get(_MODEL_TYPE, _UNIGRAM) not in (_UNIGRAM, _BPE)
            or trainer.get(_SPACE_AS_SUFFIX)
            or normalizer.get(_CHARACTER_MAP)
            or normalizer.get(_TRIMS_SPACES, True)
            or kinds.count(_BYTE) != 256
            or not {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}.issuperset(kinds)
        ):
            raise ValueError(
                f"{path} is not a lossless unigram or BPE model with byte fallback"
            )

        self.is_bpe = trainer.get(_MODEL_TYPE) == _BPE
        self.prefix = " " if normalizer.get(_DUMMY_PREFIX, True) else ""
        self.surfaces = list(map(_get_surface_bytes, texts, kinds))
        byte_pieces = (piece_id for piece_id, kind in enumerate(kinds) if kind == _BYTE)
        self.byte_pieces = np.array(
            sorted(byte_pieces, key=self.surfaces.__getitem__), np.int32
        )

        scores = np.array(
            [struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces]
        )
        normal_vocab = {
            texts[piece_id]: piece_id
            for piece_id, kind in enumerate(kinds)
            if kind == _NORMAL
        }
        priorities = np.sort(-scores[list(normal_vocab.values())])
        ranks = priorities.searchsorted(-scores).tolist()
        self._texts = texts
        self._ranks = {text: ranks[piece_id] for text, piece_id in normal_vocab.items()}
        # Scores are indexed by piece id. Index NO_PIECE holds the unknown-character score.
        if self.is_bpe:
            self.scores = np.array([*map(self._bpe_piece_score, texts), 0.0])
        else:
            self.scores = np.append(scores, -priorities[-1] - _UNKNOWN_PENALTY)
        self._build_trie(normal_vocab)

        # Mark the byte pairs that a piece can span. The lattice can be split at any other pair.
        self.joinable = np.zeros((256, 256), bool)
        self.joinable[:, 0x80:0xC0] = True
        for pair in {pair for text in normal_vocab for pair in pairwise(text.encode())}:
            self.joinable[pair] = True

    def _build_trie(self, vocab: dict[str, int]) -> None:
        """Build the piece trie. State 0 is the root, and the nth transition leads to state n."""
        transitions, piece_by_state = {}, {}
        for text, piece_id in vocab.items():
            state = 0
            for character in text:
                key = state << _CODE_POINT_BITS | ord(character)
                state = transitions.setdefault(key, len(transitions) + 1)
            piece_by_state[state] = piece_id
        self._transitions = pd.Index(list(transitions))
        self._piece_at = np.full(len(transitions) + 1, NO_PIECE)
        self._piece_at[list(piece_by_state)] = list(piece_by_state.values())

    def advance(
        self, states: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next trie states (0 if there is no transition) and the pieces ending there."""
        states = (
            self._transitions.get_indexer(states << _CODE_POINT_BITS | code_points) + 1
        )
        return states, self._piece_at[states]

    def _merges(self, text: str) -> Iterator[tuple[int, int]]:
        """Run BPE on a short text, yielding the junction offset and rank of each merge."""
        boundaries = list(range(len(text) + 1))
        get_rank = self._ranks.get
        while len(boundaries) > 2:
            ranks = [
                get_rank(text[start:end], math.inf)
                for start, end in zip(boundaries, boundaries[2:])
            ]
            if (rank := min(ranks)) == math.inf:
                return
            yield boundaries.pop(ranks.index(rank) + 1), rank

    def _penalty(self, rank: int) -> float:
        return -math.log1p(len(self._ranks) / (rank + 1))

    def _bpe_piece_score(self, text: str) -> float:
        is_reachable = sum(1 for _ in self._merges(text)) == len(text) - 1
        return 0.0 if is_reachable else self._penalty(0)

    def _bpe_junction_score(self, left: int, right: int) -> float:
        if NO_PIECE not in (left, right):
            for merge_offset, rank in self._merges(
                self._texts[left] + self._texts[right]
            ):
                if merge_offset == len(self._texts[left]):
                    return self._penalty(rank)
        return 0.0

    @cached_property
    def _junction_cache(self) -> tuple[np.ndarray, np.ndarray]:
        """Keys and scores of a fixed-size, direct-mapped cache. Collisions evict the old entry."""
        # Zero-initialisation is safe: key 0 represents two unknown characters, whose score is 0.
        keys = np.zeros(_JUNCTION_CACHE_SIZE, np.min_scalar_type(len(self.scores) ** 2))
        return keys, np.zeros(_JUNCTION_CACHE_SIZE, np.float32)

    def junction_scores(
        self, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray | float:
        """Return the transition score for each pair of adjacent ``left`` and ``right`` pieces."""
        if not self.is_bpe:
            return 0.0
        cached_keys, cached_scores = self._junction_cache
        keys = (left + 1) * len(self.scores) + (right + 1)
        slots = keys % _JUNCTION_CACHE_SIZE
        scores = cached_scores[slots]
        cache_misses = np.flatnonzero(cached_keys[slots] != keys)
        if len(cache_misses):
            new_keys, first_indices, inverse = np.unique(
                keys[cache_misses], return_index=True, return_inverse=True
            )
            first_indices = cache_misses[first_indices]
            new_scores = list(
                map(
                    self._bpe_junction_score,
                    left[first_indices].tolist(),
                    right[first_indices].tolist(),
                )
            )
            cached_keys[slots[first_indices]], cached_scores[slots[first_indices]] = (
                new_keys,
                new_scores,
            )
            scores[cache_misses] = np.array(new_scores)[inverse]
        return scores
