"""Minimiser-based suffix sampling and comparison of sorted suffixes within a single task.

A *window* is any ``min_words`` consecutive words. Its *anchor* is the position of its minimiser:
the n-gram of ``seed_words`` words with the smallest hash, taking the leftmost on ties. The anchor
depends only on the window's contents, so identical windows have anchors at the same offset, and
indexing only the suffixes at anchors is enough to find every repeated window.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fleetvitals.llm.tokens import (
    Tokens,
    ngram_hashes,
    lists,
    counts_to_offsets,
    concat_ranges,
)
from fleetvitals.llm.workers import Columns

_POSITION_MASK = np.uint64(2**32 - 1)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _build_phrases(words: Tokens, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Join each word range, with a space after every word so string order matches word order."""
    padded_vocab = pc.binary_join_element_wise(
        words.distinct.cast(pa.string()), "", " "
    )
    parts = padded_vocab.take(words.codes[concat_ranges(starts, ends - starts)])
    return pc.binary_join(lists(counts_to_offsets(ends - starts), parts), "")


def _build_word_code_matrix(words: Tokens, width: int, backwards: bool) -> np.ndarray:
    """Return one row of word codes per text, reversed if ``backwards`` and padded with -1."""
    columns = concat_ranges(np.zeros_like(words.counts), words.counts)
    rows = words.owners()
    matrix = np.full((len(words.counts), width), -1, np.int64)
    matrix[rows, words.counts[rows] - 1 - columns if backwards else columns] = (
        words.codes
    )
    return matrix


@dataclass(frozen=True)
class SparseSuffixes:
    """Suffix sampler and matcher for repeats of at least ``min_words`` words.

    With the default settings, about one word in twenty is an anchor.
    """

    min_words: int = 50
    seed_words: int = 12

    def __post_init__(self):
        if not 0 < self.seed_words <= self.min_words:
            raise ValueError("seed_words must be between 1 and min_words")

    @property
    def _seeds_per_window(self) -> int:
        return self.min_words - self.seed_words + 1

    def _anchors(self, words: Tokens) -> tuple[np.ndarray, ...]:
        """Return each anchor's position, seed hash, and the overall start and end of its windows."""
        seeds = ngram_hashes(words.hashes(), self.seed_words)
        packed_keys = seeds & ~_POSITION_MASK | np.arange(len(seeds), dtype=np.uint64)
        windows = concat_ranges(
            words.offsets[:-1], np.maximum(words.counts - self.min_words + 1, 0)
        )
        min_keys = _sliding_min(packed_keys, self._seeds_per_window)[windows]
        anchors = (min_keys & _POSITION_MASK).astype(np.int64)
        is_first = np.diff(anchors, prepend=-1) != 0
        is_last = np.diff(anchors, append=-1) != 0
        anchors = anchors[is_first]
        return (
            anchors,
            seeds[anchors],
            windows[is_first],
            windows[is_last] + self.min_words,
        )

    def seeds(self, texts: pa.Array, ids: pa.Array) -> Columns:
        """Return each text's id and the seed hashes of its anchors, in position order."""
        words = Tokens.words(texts)
        anchors, seeds, _, _ = self._anchors(words)
        return ids, lists(anchors.searchsorted(words.offsets), seeds.view(np.int64))

    def entries(self, texts: pa.Array, ids: pa.Array, ordinals: pa.Array) -> Columns:
        """Return the suffix, left context, id and word position of the anchors at ``ordinals``.

        The suffix and left context extend only as far as the anchor's own windows. Text beyond
        that is covered by other anchors.
        """
        words = Tokens.words(texts)
        anchors, _, starts, ends = self._anchors(words)
        text_indices = pc.list_parent_indices(ordinals).to_numpy()
        selected = (
            anchors.searchsorted(words.offsets)[text_indices]
            + ordinals.flatten().to_numpy()
        )
        anchors = anchors[selected]
        return (
            _build_phrases(words, anchors, ends[selected]),
            _build_phrases(words, starts[selected], anchors),
            ids.take(text_indices),
            anchors - words.offsets[text_indices],
        )

    def _classify(
        self, right: Tokens, left: Tokens, corpus_order: np.ndarray
    ) -> np.ndarray:
        """Return three flags for each window, indexed by entry and left context length.

        The flags indicate whether the window is repeated in this slice of the suffix array, whether
        it duplicates one earlier in ``corpus_order``, and whether it may also have matches in an
        adjacent slice.
        """
        right_codes = _build_word_code_matrix(
            right, self.min_words + 1, backwards=False
        )
        left_codes = _build_word_code_matrix(
            left, self._seeds_per_window, backwards=True
        )
        lcp = np.argmax(
            (right_codes[1:] != right_codes[:-1]) | (right_codes[1:] < 0), axis=1
        )
        num_entries = len(corpus_order)
        flags = np.zeros((3, num_entries, self._seeds_per_window), bool)
        left_group_ids = np.zeros(num_entries, np.int64)
        for left_len in range(self._seeds_per_window):
            # Adjacent suffixes form a run if their longest common prefix (LCP) is long enough.
            # Splitting each run by left context gives the groups of identical windows.
            runs = counts_to_offsets(lcp < self.min_words - left_len)
            has_window = (left.counts >= left_len) & (
                right.counts >= self.min_words - left_len
            )
            rows = corpus_order[has_window[corpus_order]]
            groups = pd.Index(runs[rows] * num_entries + left_group_ids[rows])
            is_copy = groups.duplicated()
            at_boundary = (runs[rows] == 0) | (runs[rows] == runs[-1])
            flags[:, rows, left_len] = (
                groups.duplicated(keep=False),
                is_copy,
                at_boundary & ~is_copy,
            )
            left_group_ids, _ = pd.factorize(
                left_codes[:, left_len] * num_entries + left_group_ids
            )
        return flags

    def marks(
        self,
        suffixes: pa.Array,
        left_contexts: pa.Array,
        ids: pa.Array,
        positions: pa.Array,
    ) -> Columns:
        """Find repeated word ranges in a slice of sorted suffix array entries.

        Returns id, start word, end word, is_copy and fingerprint columns. Rows without a
        fingerprint are confirmed repeats. Rows with one are the first occurrence of a window in
        this slice and still need to be compared across slices.
        """
        right = Tokens.words(suffixes)
        left = Tokens.words(left_contexts)
        ids = ids.to_numpy()
        positions = positions.to_numpy()
        repeated, copied, unresolved = self._classify(
            right, left, np.lexsort((positions, ids))
        )

        # All windows of an anchor contain its seed, so any subset merges into one contiguous range.
        parts = []
        for is_copy, flags in ((False, repeated & ~copied), (True, copied)):
            rows = np.flatnonzero(flags.any(axis=1))
            max_left = flags.shape[1] - 1 - flags[rows, ::-1].argmax(axis=1)
            ends = positions[rows] - flags[rows].argmax(axis=1) + self.min_words
            parts.append(
                (
                    ids[rows],
                    positions[rows] - max_left,
                    ends,
                    np.full(len(rows), is_copy),
                )
            )
        fingerprints = [None] * sum(len(part[0]) for part in parts)

        rows, left_lens = np.nonzero(unresolved)
        starts = positions[rows] - left_lens
        parts.append(
            (ids[rows], starts, starts + self.min_words, np.zeros(len(rows), bool))
        )
        left_buf = left.hashes().tobytes()
        right_buf = right.hashes().tobytes()
        width = 8 * self.min_words
        byte_offsets = 8 * np.column_stack(
            [left.offsets[rows + 1], right.offsets[rows], left_lens]
        )
        fingerprints += (
            xxhash.xxh3_128_digest(
                left_buf[end - size : end] + right_buf[start : start + width - size]
            )
            for end, start, size in byte_offsets.tolist()
        )
        return *map(np.concatenate, zip(*parts)), fingerprints
