"""LSH Forest index over the vectors in a single task (Bawa et al., "LSH Forest", WWW 2005).

Each tree hashes vectors with random hyperplanes and is stored as a sorted array of hashes, so each
prefix maps to a contiguous range. A search starts at the longest prefix matched in any tree, then
shortens the prefix across all trees together, scoring the new candidates at each depth.

The search stops once it is unlikely that every tree missed a vector nearer than the current results
(the stopping criterion from Aumüller et al., "PUFFINN", ESA 2019). Recall therefore needs no
per-dataset tuning: searches stop early on clustered data, while unstructured data requires shorter
prefixes and more work.
"""

import math
from typing import NamedTuple

import numpy as np

from fleetvitals.llm.tokens import concat_ranges

_HASH_BITS = 32
_HASH_BATCH_SIZE = 1024


class SearchResult(NamedTuple):
    """Neighbour ids and distances, nearest first, and the number of candidates scored."""

    ids: np.ndarray
    distances: np.ndarray
    scored: int


class PrefixForest:
    """Approximate nearest-neighbour index over ``vectors``, a float64 matrix with a row per id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, trees: int, seed: int):
        self._ids = ids
        self._vectors = vectors
        self._trees = trees
        self._centre = vectors.mean(axis=0)
        self._planes = np.random.default_rng(seed).normal(
            size=(vectors.shape[1], trees * _HASH_BITS)
        )
        norms = np.linalg.norm(vectors - self._centre, axis=1)
        self._norms = norms.min(), norms.max()

        # Each hash is prefixed with its tree index, so one sorted array holds all trees.
        batches = np.array_split(vectors, math.ceil(len(vectors) / _HASH_BATCH_SIZE))
        hashes = np.concatenate([self._strings(batch) for batch in batches]).T
        sort_indices = np.argsort(hashes, axis=1)
        self._sorted = np.take_along_axis(hashes, sort_indices, axis=1).ravel()
        self._members = sort_indices.ravel()

    def _strings(self, vectors: np.ndarray) -> np.ndarray:
        bits = np.packbits((vectors - self._centre) @ self._planes > 0, axis=-1)
        return bits.view(">u4") + (np.arange(self._trees) << _HASH_BITS)

    def _miss_chance(self, norm: float, radius: float, depth: int) -> float:
        """Upper-bound the probability that all trees miss a vector in ``radius`` at ``depth``."""
        # This norm maximises the angle between a neighbour and the query, relative to the centroid.
        neighbour_norm = np.clip(
            math.sqrt(max(norm * norm - radius * radius, 0)), *self._norms
        )
        if not (norm * neighbour_norm > 0 and radius < norm + neighbour_norm):
            return 1.0
        cosine = (norm * norm + neighbour_norm * neighbour_norm - radius * radius) / (
            2 * norm * neighbour_norm
        )
        bit_collision_prob = 1 - math.acos(np.clip(cosine, -1, 1)) / math.pi
        return (1 - bit_collision_prob**depth) ** self._trees

    def search(
        self, query_id: int, query: np.ndarray, k: int, radius: float, recall: float
    ) -> SearchResult:
        """Return the ``k`` nearest neighbours within ``radius``, excluding ``query_id``.

        Ties are broken by ascending id. Each true neighbour is returned with a probability of at
        least ``recall``.
        """
        suffix_bits = np.arange(_HASH_BITS, -1, -1)[:, None]
        prefixes = self._strings(query) >> suffix_bits
        starts = self._sorted.searchsorted((prefixes << suffix_bits).T).T
        counts = self._sorted.searchsorted(((prefixes + 1) << suffix_bits).T).T - starts
        max_depth = np.flatnonzero(counts.any(axis=1))[-1]

        norm = np.linalg.norm(query - self._centre)
        unvisited = self._ids != query_id
        ids = self._ids[:0]
        distances = np.empty(0)
        n_scored = 0
        for depth in range(max_depth, -1, -1):
            candidates = np.zeros_like(unvisited)
            candidates[self._members[concat_ranges(starts[depth], counts[depth])]] = (
                True
            )
            candidates = np.flatnonzero(candidates & unvisited)
            unvisited[candidates], n_scored = False, n_scored + len(candidates)

            diffs = self._vectors[candidates] - query
            ids = np.append(ids, self._ids[candidates])
            distances = np.append(
                distances, np.sqrt(np.square(diffs, out=diffs).sum(axis=1))
            )
            ids = ids[distances <= radius]
            distances = distances[distances <= radius]
            top_k = np.lexsort((ids, distances))[:k]
            ids, distances = ids[top_k], distances[top_k]
            if len(ids) == k:
                radius = distances[-1]
            if (
                not unvisited.any()
                or self._miss_chance(norm, radius, depth) < 1 - recall
            ):
                break
        return SearchResult(ids, distances, n_scored)
