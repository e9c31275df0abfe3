"""Segmentation lattice with Viterbi decoding and backward A* n-best search.

The forward Viterbi pass is vectorised across all text chunks and computes the score of the best
path ending at each node. These scores are an exact heuristic for a backward A* search, which
therefore yields paths in score order without expanding unnecessary nodes (Nagata, COLING 1994).
"""

from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import count, pairwise

import numpy as np
import pyarrow as pa

from fleetvitals.llm.piece_model import NO_PIECE, PieceModel
from fleetvitals.llm.tokens import lists, counts_to_offsets, concat_ranges

# Appended to each chunk. Not a valid code point, so it forms a terminal node shared by all paths.
_END_SENTINEL = 0x110000

_NODE_BATCH_SIZE = 2048


def _find_piece_matches(model: PieceModel, code_points: np.ndarray) -> list[np.ndarray]:
    """Return the starts, ends and ids of all piece matches and single characters, sorted by end."""
    starts = np.arange(len(code_points))
    states = np.zeros(len(code_points), np.int64)
    matches = []
    for length in count(1):
        states, pieces = model.advance(states, code_points[starts + length - 1])
        is_node = (pieces != NO_PIECE) | (length == 1)
        matches.append((starts[is_node], starts[is_node] + length, pieces[is_node]))
        starts = starts[states > 0]
        states = states[states > 0]
        if not len(starts):
            break
    columns = [np.concatenate(column) for column in zip(*matches)]
    order = np.argsort(columns[1], kind="stable")
    return [column[order] for column in columns]


class Lattice:
    """Lattice of all segmentations of ``chunks``, each of which must be non-empty.

    ``scores`` holds the best segmentation score for each chunk. ``margins`` holds the gap between
    the best and second-best scores, or infinity if the chunk has only one segmentation.
    """

    def __init__(self, model: PieceModel, chunks: list[str]):
        lengths = np.fromiter(map(len, chunks), np.int64)
        self._model, self._text = model, "".join(chunks)
        code_points = np.frombuffer(self._text.encode("utf-32-le"), np.int32)
        self._points = np.insert(code_points, np.cumsum(lengths), _END_SENTINEL)
        self._starts, ends, self._pieces = _find_piece_matches(model, self._points)
        # Nodes ending at position p have indices in the range [_ending[p], _ending[p + 1]).
        self._ending = counts_to_offsets(np.bincount(ends, minlength=1))
        self._last_nodes = self._ending[np.cumsum(lengths + 1)]

        depths = concat_ranges(np.zeros_like(lengths), lengths + 1)[self._starts]
        margins = self._viterbi(
            depths.astype(np.min_scalar_type(lengths.max(initial=0)))
        )
        self.scores = self._forward[self._back[self._last_nodes]]
        self.margins = margins[self._last_nodes]
        self._edge_block = None

    def _arrivals(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's in-degree, its predecessors and the best score via each of them."""
        first_predecessors = self._ending[self._starts[nodes]]
        counts = self._ending[self._starts[nodes] + 1] - first_predecessors
        predecessors = concat_ranges(first_predecessors, counts)
        pieces = np.repeat(self._pieces[nodes], counts)
        junction_scores = self._model.junction_scores(
            self._pieces[predecessors], pieces
        )
        return counts, predecessors, self._forward[predecessors] + junction_scores

    def _viterbi(self, depths: np.ndarray) -> np.ndarray:
        """Compute forward scores and backpointers one depth at a time, and return node margins."""
        self._forward, self._back = self._model.scores[self._pieces], np.full(
            len(depths), -1
        )
        margins = np.full(len(depths), np.inf)
        order = np.argsort(depths, kind="stable")
        for start, end in pairwise(np.cumsum(np.bincount(depths)).tolist()):
            nodes = order[start:end]
            counts, predecessors, scores = self._arrivals(nodes)
            edge_offsets = counts_to_offsets(counts)[:-1]
            best_scores = np.maximum.reduceat(scores, edge_offsets)
            losses = np.repeat(best_scores, counts) - scores
            zero_loss_edges = np.flatnonzero(losses == 0)
            best_edges = zero_loss_edges[zero_loss_edges.searchsorted(edge_offsets)]
            losses[best_edges] = margins[predecessors[best_edges]]
            margins[nodes] = np.minimum.reduceat(losses, edge_offsets)
            self._back[nodes] = predecessors[best_edges]
            self._forward[nodes] += best_scores
        return margins

    def best_paths(self) -> pa.ListArray:
        """Return the piece ids of each chunk's best segmentation."""
        on_path = np.zeros(len(self._back), bool)
        nodes = self._back[self._last_nodes]
        while len(nodes):
            on_path[nodes] = True
            nodes = self._back[nodes]
            nodes = nodes[nodes >= 0]

        # Start with byte-fallback ids, write each piece id at its first byte and mask out the rest.
        utf8_widths = np.digitize(self._points, [0, 0x80, 0x800, 0x10000]) * (
            self._points != _END_SENTINEL
        )
        byte_offsets = counts_to_offsets(utf8_widths)
        ids = self._model.byte_pieces[np.frombuffer(self._text.encode(), np.uint8)]
        byte_starts = byte_offsets[self._starts[on_path]]
        pieces = self._pieces[on_path]
        is_piece = pieces != NO_PIECE
        keep_mask = np.repeat(~is_piece, np.diff(byte_starts, append=len(ids)))
        ids[byte_starts[is_piece]], keep_mask[byte_starts] = pieces[is_piece], True
        chunk_ends = counts_to_offsets(keep_mask)[
            byte_offsets[self._starts[self._last_nodes]]
        ]
        return lists(np.append(0, chunk_ends), ids[keep_mask])

    def _edges(self, node: int) -> Iterator[tuple[int, float]]:
        """Return each predecessor of ``node`` with its score loss relative to the best edge."""
        batch_id, index = divmod(node, _NODE_BATCH_SIZE)
        if self._edge_block is None or self._edge_block[0] != batch_id:
            nodes = np.arange(
                node - index, min(node - index + _NODE_BATCH_SIZE, len(self._back))
            )
            counts, predecessors, scores = self._arrivals(nodes)
            self._edge_block = (
                batch_id,
                counts_to_offsets(counts).tolist(),
                predecessors.tolist(),
                scores.tolist(),
            )
        _, offsets, predecessors, scores = self._edge_block
        edge_slice = slice(offsets[index], offsets[index + 1])
        best_score = max(scores[edge_slice])
        return zip(
            predecessors[edge_slice],
            [best_score - score for score in scores[edge_slice]],
        )

    def _ids(self, node: int) -> list[int]:
        if self._pieces[node] != NO_PIECE:
            return [int(self._pieces[node])]
        code_point = self._points[self._starts[node]]
        return (
            []
            if code_point == _END_SENTINEL
            else self._model.byte_pieces[list(chr(code_point).encode())].tolist()
        )

    def paths(self, chunk_index: int) -> Iterator[tuple[float, list[int]]]:
        """Yield a chunk's segmentations, best first, as (loss relative to the best, piece ids).

        A hypothesis is a path from some node to the end. Its priority is the loss of its best
        completion, which the forward scores give exactly. Ties pop in LIFO order and the Viterbi
        predecessor is pushed last, so tied paths are explored depth-first, not breadth-first.
        """
        tiebreaker = count(step=-1)
        heap = [(0.0, next(tiebreaker), (int(self._last_nodes[chunk_index]), None))]
        while heap:
            loss, _, path = heappop(heap)
            best_predecessor = int(self._back[path[0]])
            if best_predecessor < 0:
                ids = []
                while path:
                    node, path = path
                    ids += self._ids(node)
                yield loss, ids
                continue
            for node, edge_loss in self._edges(path[0]):
                if node != best_predecessor:
                    heappush(heap, (loss + edge_loss, next(tiebreaker), (node, path)))
            heappush(heap, (loss, next(tiebreaker), (best_predecessor, path)))
