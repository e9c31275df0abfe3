"""Tokenize batches of Arrow strings without creating a Python object per token.

Tokens repeat, so each batch is dictionary-encoded as its distinct tokens plus one code per
occurrence. Operators process each distinct token once and map results back with an array lookup.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

ASCII_SPACE = b" \t\n\x0b\x0c\r"

# Bounds worker memory, since intermediate arrays use tens of bytes per byte of text.
SLICE_BYTES = 2**20


def build_byte_lookup(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table for membership in ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


_NOT_SPACE = ~build_byte_lookup(ASCII_SPACE)


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices of texts or lists, each at most one row plus ``SLICE_BYTES``."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(texts.type) else pc.binary_length
    )
    sizes = length_fn(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_BYTES, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers beginning at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the hash of each n-gram of ``width`` entries, indexed by start position."""
    count = max(len(hashes) - width + 1, 0)
    ngrams = np.zeros(count, np.uint64)
    for offset in range(width):
        ngrams = mix64(ngrams + hashes[offset : offset + count])
    return ngrams


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of ``texts``, which must be non-null."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens: text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def cut(
        cls, data: np.ndarray, offsets: np.ndarray, start_mask: np.ndarray
    ) -> "Tokens":
        """Split ``to_utf8_buffers`` output between texts and before bytes set in ``start_mask``."""
        bounds = np.append(start_mask, True)
        bounds[offsets] = True
        bounds = np.flatnonzero(bounds)
        tokens = pa.LargeStringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
        ).dictionary_encode()
        return cls(
            tokens.dictionary,
            tokens.indices.to_numpy(),
            np.searchsorted(bounds, offsets),
        )

    @classmethod
    def words(cls, texts: pa.Array, word_bytes: np.ndarray = _NOT_SPACE) -> "Tokens":
        """Tokenize into maximal runs of ``word_bytes``; by default, split on ASCII whitespace."""
        data, offsets = to_utf8_buffers(texts)
        idx = np.flatnonzero(word_bytes[data])
        return cls.cut(
            data[idx], np.searchsorted(idx, offsets), np.diff(idx, prepend=-2) > 1
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the parent text index of each token occurrence."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def strings(self) -> list[str]:
        """Return the distinct tokens as Python strings."""
        return self.distinct.to_numpy(zero_copy_only=False).tolist()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token occurrence, stable across batches."""
        encoded = self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64)[
            self.codes
        ]

    def totals(self, token_values: np.ndarray) -> np.ndarray:
        """Sum ``token_values`` (one integer per distinct token) over the tokens of each text."""
        return np.diff(counts_to_offsets(token_values[self.codes])[self.offsets])
