"""Task-local shingling, circulant MinHash signatures and exact Jaccard verification.

Circulant MinHash is from Li and Li, "C-MinHash: Improving Minwise Hashing with Circulant
Permutation" (ICML 2022). An initial permutation spreads a set over the hash space. A second one
ranks the positions, and signature coordinate k is the minimum rank after a circular shift by k.
All ranks of an element are therefore a contiguous slice of one table, so nothing is rehashed.
"""

from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from fleetvitals.llm.tokens import (
    Tokens,
    ngram_hashes,
    lists,
    mix64,
    counts_to_offsets,
    concat_ranges,
)
from fleetvitals.llm.workers import Columns

HASH_SPACE_SIZE = 2**20
_SHINGLE_BATCH_SIZE = 1024


def permutation(seed: int) -> np.ndarray:
    """Return a pseudo-random permutation of the hash space, deterministic across machines."""
    return np.argsort(
        mix64(np.arange(HASH_SPACE_SIZE, dtype=np.uint64) + seed * HASH_SPACE_SIZE)
    ).astype(np.int32)


@lru_cache(maxsize=2)
def _build_permutation_tables(seed: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the initial permutation and each position's rank under every shift of the second."""
    ranks = permutation(2 * seed + 1)
    return permutation(2 * seed), sliding_window_view(
        np.append(ranks, ranks[:length]), length
    )


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.append(values[:1], values[1:][values[1:] != values[:-1]])


@dataclass(frozen=True)
class MinHash:
    """Similarity criteria and LSH parameters for near-duplicate detection.

    With the default bands, two sets with exactly 80% Jaccard similarity share no bucket with
    probability 3e-6.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 32
    band_rows: int = 5
    seed: int = 0

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles.

        Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than one shingle
        yields a single shorter shingle, and a text with no words yields an empty set.
        """
        words = Tokens.words(pc.ascii_lower(texts))
        width = self.shingle_words
        hashes = words.hashes()
        shingles = ngram_hashes(hashes, width)
        return [
            (
                _deduplicate_sorted(shingles[start : end - width + 1])
                if end - start >= width
                else ngram_hashes(hashes[start:end], max(end - start, 1))
            )
            for start, end in pairwise(words.offsets.tolist())
        ]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute a shingle set's MinHash signature, of length ``bands * band_rows``."""
        initial_perm, shifted_ranks = _build_permutation_tables(
            self.seed, self.bands * self.band_rows
        )
        positions = initial_perm[shingles & (HASH_SPACE_SIZE - 1)]
        min_ranks = np.full(shifted_ranks.shape[1], HASH_SPACE_SIZE, np.int32)
        for start in range(0, len(positions), _SHINGLE_BATCH_SIZE):
            np.minimum(
                min_ranks,
                shifted_ranks[positions[start : start + _SHINGLE_BATCH_SIZE]].min(0),
                out=min_ranks,
            )
        return min_ranks

    def sketches(self, texts: pa.Array, ids: pa.Array) -> Columns:
        """Return each text's id, shingle count, 128-bit set digest and one LSH bucket per band."""
        sets = self.shingle_sets(texts)
        signatures = np.array(
            [self.signature(shingles) for shingles in sets], np.uint64
        )
        buckets = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for row in range(self.band_rows):
            buckets = mix64(buckets + signatures[:, row :: self.band_rows])
        return (
            ids,
            [len(shingles) for shingles in sets],
            [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets],
            lists(
                np.arange(len(sets) + 1) * self.bands, buckets.ravel().view(np.int64)
            ),
        )

    def full_sets(self, texts: pa.Array, ids: pa.Array) -> Columns:
        """Return each text's id and full shingle set."""
        sets = self.shingle_sets(texts)
        return ids, lists(
            counts_to_offsets(list(map(len, sets))), np.concatenate(sets).view(np.int64)
        )

    def links(self, group: pa.Table) -> Columns:
        """Compare each probe row in a group with all indexed rows by exact Jaccard similarity.

        Indexed rows are those with a ``label``, the id of a document they are already connected to.
        Only edges that add a new connection are returned, so there are fewer edges than rows.
        """
        is_indexed = pc.is_valid(group["label"])
        indexed = group.filter(is_indexed)
        probes = group.filter(pc.invert(is_indexed))
        labels = indexed["label"].to_numpy().copy()
        sizes = pc.list_value_length(indexed["shingles"]).to_numpy().astype(np.int64)
        index_keys = pc.list_flatten(indexed["shingles"]).to_numpy()
        order = np.argsort(index_keys, kind="stable")
        index_keys = index_keys[order]
        postings = np.repeat(np.arange(len(sizes)), sizes)[order]

        sources, targets = [], []
        for probe_id, shingles in zip(probes["doc_id"].to_pylist(), probes["shingles"]):
            shingles = shingles.values.to_numpy()
            starts = index_keys.searchsorted(shingles)
            ends = index_keys.searchsorted(shingles, "right")
            overlap = np.bincount(
                postings[concat_ranges(starts, ends - starts)], minlength=len(sizes)
            )
            is_similar = 100 * overlap >= self.min_percent * (
                sizes + len(shingles) - overlap
            )
            matched_labels = sorted(set(labels[is_similar].tolist()))
            if len(matched_labels) > 1:
                labels[np.isin(labels, matched_labels)] = matched_labels[0]
            sources += [probe_id] * len(matched_labels)
            targets += matched_labels
        return sources, targets
