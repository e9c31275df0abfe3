"""SentencePiece encoding and decoding, with n-best segmentation of full texts.

Each text is split into chunks (roughly words) at boundaries that no piece can span. Chunks are
deduplicated so each is searched once. A text's n best segmentations can differ from the best only
in the n - 1 chunks with the smallest margins, so the backward search runs only on those chunks.
"""

import re
from functools import partial
from itertools import islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, coalesce, col, concat, reverse, size

from fleetvitals.llm.documents import named, sanitize_text
from fleetvitals.llm.piece_lattice import Lattice
from fleetvitals.llm.piece_model import SPACE_MARK, PieceModel
from fleetvitals.llm.tokens import Tokens, lists, to_utf8_buffers
from fleetvitals.llm.workers import Columns, with_text_columns

# Limits for the per-worker caches reused across batches: recent best paths and n-best lists.
_REMEMBERED_BYTES = 12 * 2**20
_REMEMBERED_LISTS = 25_000
_LONGEST_REMEMBERED = 64

# Limits memory use, since a lattice needs a few kilobytes per chunk.
_CHUNK_BATCH_SIZE = 8192

_ENCODED_SCHEMA = """
    piece_ids array<int>, piece_score double,
    alternatives array<struct<
        score: double, edits: array<struct<start: int, end: int, ids: array<int>>>
    >>
"""
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


class Segmenter:
    """Batch encoder and decoder for a single SentencePiece model."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._surfaces = pa.array(model.surfaces, pa.binary())
        self._known = self._solve(pa.array([], pa.large_string()))
        self._ranked: dict[tuple[str, int], list] = {}

    def _solve(self, chunks: pa.Array) -> pa.RecordBatch:
        lattice = Lattice(self._model, chunks.to_numpy(zero_copy_only=False).tolist())
        columns = [chunks, lattice.best_paths(), lattice.scores, lattice.margins]
        return pa.record_batch(columns, names=["chunk", "ids", "score", "margin"])

    def _best(self, chunks: pa.Array) -> pa.RecordBatch:
        """Return the ``_solve`` results for distinct ``chunks``, using an LRU cache."""
        hit_mask = pc.is_in(self._known["chunk"], chunks)
        results = self._known.filter(hit_mask)
        uncached = chunks.filter(pc.invert(pc.is_in(chunks, results["chunk"])))
        batches = (
            uncached.slice(offset, _CHUNK_BATCH_SIZE)
            for offset in range(0, len(uncached), _CHUNK_BATCH_SIZE)
        )
        results = pa.concat_batches([results, *map(self._solve, batches)])
        cache = pa.concat_batches([results, self._known.filter(pc.invert(hit_mask))])
        self._known = cache[: len(cache) * _REMEMBERED_BYTES // max(cache.nbytes, 1)]
        return results.take(pc.index_in(chunks, results["chunk"]))

    def _n_best(self, chunks: set[str], n: int) -> dict[str, list]:
        if len(self._ranked) > _REMEMBERED_LISTS:
            self._ranked.clear()
        paths_by_chunk = {chunk: self._ranked.get((chunk, n)) for chunk in chunks}
        uncached = [chunk for chunk, paths in paths_by_chunk.items() if paths is None]
        lattice = Lattice(self._model, uncached)
        for index, chunk in enumerate(uncached):
            paths_by_chunk[chunk] = list(islice(lattice.paths(index), n))
            if len(chunk) <= _LONGEST_REMEMBERED:
                self._ranked[chunk, n] = paths_by_chunk[chunk]
        return paths_by_chunk

    def _runners_up(
        self, chunks: Tokens, margins: np.ndarray, id_offsets: np.ndarray, n: int
    ) -> list[list[tuple[float, list]]]:
        """Return the score loss and edits of up to ``n - 1`` alternative segmentations per text."""
        candidate_positions = [
            sorted(
                (
                    start + np.argsort(margins[start:end], kind="stable")[: n - 1]
                ).tolist()
            )
            for start, end in pairwise(chunks.offsets.tolist())
        ]
        positions = [pos for positions in candidate_positions for pos in positions]
        chunk_by_position = dict(
            zip(positions, chunks.distinct.take(chunks.codes[positions]).to_pylist())
        )
        paths_by_chunk = self._n_best(set(chunk_by_position.values()), n)
        alternatives = []
        for positions, text_offset in zip(
            candidate_positions, id_offsets[chunks.offsets].tolist()
        ):
            beam = [(0.0, [])]
            for pos in positions:
                start, end = (
                    int(id_offsets[pos]) - text_offset,
                    int(id_offsets[pos + 1]) - text_offset,
                )
                beam += [
                    (loss + chunk_loss, [*edits, (start, end, ids)])
                    for loss, edits in beam
                    for chunk_loss, ids in paths_by_chunk[chunk_by_position[pos]][1:]
                ]
                beam = sorted(beam, key=itemgetter(0))[:n]
            alternatives.append(beam[1:])
        return alternatives

    def encode(self, texts: pa.Array, n_best: int) -> Columns:
        """Return the ids and score of each text's best segmentation, plus alternatives as edits."""
        normalised = pc.replace_substring(texts, SPACE_MARK, " ")
        prefixed = pc.binary_replace_slice(normalised, 0, 0, self._model.prefix)
        data, offsets = to_utf8_buffers(
            pc.if_else(pc.equal(texts, ""), texts, prefixed)
        )
        chunks = Tokens.cut(
            data, offsets, ~self._model.joinable[np.roll(data, 1), data]
        )

        best_paths = (
            self._best(chunks.distinct).drop_columns("chunk").take(chunks.codes)
        )
        id_offsets = best_paths["ids"].offsets.to_numpy()
        scores = np.bincount(
            chunks.owners(), best_paths["score"].to_numpy(), len(texts)
        ).astype(float)
        candidates_per_text = self._runners_up(
            chunks, best_paths["margin"].to_numpy(), id_offsets, n_best
        )
        alternatives = [
            [(score - loss, edits) for loss, edits in candidates]
            for score, candidates in zip(scores.tolist(), candidates_per_text)
        ]
        return (
            lists(id_offsets[chunks.offsets], best_paths["ids"].values),
            scores,
            alternatives,
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of piece ids to text."""
        offsets = ids.offsets.to_numpy()
        pieces = lists(
            offsets - offsets[0], self._surfaces.take(ids.flatten()).fill_null(b"")
        )
        texts = map(_decode_utf8, pc.binary_join(pieces, b"").to_pylist())
        return [text.removeprefix(self._model.prefix) for text in texts]


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub(
            "\ufffd", data.decode(errors="surrogateescape")
        )


def _encode_batch(segmenter: Broadcast, n_best: int, texts: pa.Array) -> Columns:
    return segmenter.value.encode(texts, n_best)


def _encode_and_verify_batch(
    segmenter: Broadcast, n_best: int, texts: pa.Array
) -> Columns:
    ids, *other_columns = segmenter.value.encode(texts, n_best)
    return (
        ids,
        *other_columns,
        pc.equal(pa.array(segmenter.value.decode(ids), texts.type), texts),
    )


def _decode_batch(segmenter: Broadcast, ids: pa.Array) -> Columns:
    return [segmenter.value.decode(ids)]


class PieceCodec:
    """Encodes and decodes DataFrame columns with a broadcast SentencePiece model.

    The model is loaded from ``model_path``. Neither operation triggers a shuffle. Other columns,
    duplicate rows and empty DataFrames pass through, and output columns overwrite existing columns
    with the same name.
    """

    def __init__(self, spark: SparkSession, model_path: str):
        self._segmenter = spark.sparkContext.broadcast(
            Segmenter(PieceModel(model_path))
        )

    def encode(
        self,
        df: DataFrame,
        text_col: str = "text",
        n_best: int = 1,
        verify: bool = False,
    ) -> DataFrame:
        """Add ``piece_ids``, their ``piece_score`` and up to ``n_best - 1`` ``alternatives``.

        The ids match the SentencePiece library's output, with no BOS/EOS tokens or truncation.
        Each alternative has a score and ``edits``, each of which replaces ``piece_ids[start:end]``
        with its ``ids``; see ``alternative_ids``. Alternatives are sorted by descending score,
        with deterministic tie-breaking. Null or empty text produces no pieces.

        If ``verify`` is set, the ids are decoded in the same task and ``round_trip`` indicates
        whether the result matches the input text.
        """
        if n_best < 1:
            raise ValueError("n_best must be at least 1")
        encode = partial(
            _encode_and_verify_batch if verify else _encode_batch,
            self._segmenter,
            n_best,
        )
        schema = f"{_ENCODED_SCHEMA}, round_trip boolean" if verify else _ENCODED_SCHEMA
        return with_text_columns(df, encode, schema, sanitize_text(text_col))

    def decode(self, df: DataFrame, ids_col: str = "piece_ids") -> DataFrame:
        """Add a ``decoded`` column with the original text, except that "▁" decodes to a space.

        Null arrays, null ids and control pieces decode to empty strings. Invalid UTF-8 bytes are
        replaced with U+FFFD, and an out-of-range id fails the job.
        """
        ids = coalesce(named(ids_col), array()).cast("array<int>")
        return with_text_columns(
            df, partial(_decode_batch, self._segmenter), "decoded string", ids
        )


def alternative_ids(alternative: Column) -> Column:
    """Reconstruct the full id array for one of the ``alternatives`` from ``PieceCodec.encode``."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["end"] + 1, size(ids))
        return concat(F.slice(ids, 1, edit["start"]), edit["ids"], suffix)

    return aggregate(reverse(alternative["edits"]), col("piece_ids"), apply_edit)
