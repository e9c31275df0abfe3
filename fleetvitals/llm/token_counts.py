"""Count byte-level BPE tokens without materialising them.

Each word starts as a doubly linked list with one symbol per byte. A min-heap orders adjacent pairs
by merge rank; the lowest is popped and merged, and the two new pairs are pushed. The token count is
the number of symbols minus the number of merges, computed in O(n log n) even for very long words.
"""

import json
import re
import string
from collections.abc import Sequence
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from fleetvitals.llm.documents import sanitize_text
from fleetvitals.llm.tokens import (
    ASCII_SPACE,
    Tokens,
    build_byte_lookup,
    to_utf8_buffers,
)
from fleetvitals.llm.workers import Columns, with_text_columns

# Maximum number of chunk token counts cached per worker (about 100 MB).
_REMEMBERED = 1_000_000
_MAX_CACHED_WORD_LENGTH = 64

# UTF-8 lead bytes of all Unicode whitespace characters.
_WHITESPACE_LEAD_BYTES = ASCII_SPACE + b"\xc2\xe1\xe2\xe3"
_LETTERS = build_byte_lookup(string.ascii_letters.encode())
_STOPS = b".,;:!?\n"


def count_merges(word: str, ranks: dict[tuple[str, str], int]) -> int:
    """Count the BPE merges in ``word``, applied lowest rank first and leftmost on ties."""
    get_rank, size = ranks.get, len(word)
    # Encode heap entries as rank * size + position, since integers compare faster than tuples.
    heap = [
        rank * size + position
        for position, rank in enumerate(map(get_rank, pairwise(word)))
        if rank is not None
    ]
    heapify(heap)
    # The trailing None is the sentinel for both ends, since index -1 wraps around to it.
    symbols = [*word, None]
    next_indices = list(range(1, size + 2))
    prev_indices = list(range(-1, size))
    num_merges = 0
    while heap:
        rank, left = divmod(heappop(heap), size)
        right = next_indices[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        num_merges += 1
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        prev_idx = prev_indices[left]
        next_idx = next_indices[right]
        next_indices[left], prev_indices[next_idx] = next_idx, left
        if (rank := get_rank((symbols[prev_idx], merged))) is not None:
            heappush(heap, rank * size + prev_idx)
        if (rank := get_rank((merged, symbols[next_idx]))) is not None:
            heappush(heap, rank * size + left)
    return num_merges


class TokenCounter:
    """Token counter for a vocabulary's BPE ``merges``. Each special token counts as one."""

    def __init__(
        self, merges: Sequence[Sequence[str]], special_tokens: Sequence[str] = ()
    ):
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._may_be_gap = build_byte_lookup(
            _WHITESPACE_LEAD_BYTES
            + bytes(token.encode()[0] for token in special_tokens)
        )
        self._stops = build_byte_lookup(_STOPS) & ~build_byte_lookup(
            "".join(special_tokens).encode()
        )
        # Regex engines disagree on which recently added Unicode characters are letters, so split
        # words with the vocabulary's own pre-tokenizer.
        self._splitter = ByteLevel(add_prefix_space=False)
        self._known: dict[str, int] = {}

    @classmethod
    def from_file(cls, path: str) -> "TokenCounter":
        """Load a ``tokenizer.json``, rejecting settings that would change the counts."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        added = spec["added_tokens"]
        unsupported = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
            or spec["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(map(model.get, unsupported))
            or any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        return cls(merges, [token["content"] for token in added])

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        data, offsets = to_utf8_buffers(texts)
        chunks = Tokens.cut(data, offsets, self._word_starts(data, offsets))
        get_cached = self._known.get
        counts = [
            get_cached(chunk) or self._count_chunk(chunk) for chunk in chunks.strings()
        ]
        if len(self._known) > _REMEMBERED:
            # Frequent chunks tend to be cached early, so evict the newer half.
            self._known = dict(islice(self._known.items(), _REMEMBERED // 2))
        return chunks.totals(np.array(counts, np.int64))

    def _word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Flag bytes that start a word in any context, so chunks can be counted independently.

        These are spaces not followed by whitespace or a special token, and ``_STOPS`` delimiters
        that follow a letter.
        """
        spaces = (data == ord(" ")) & ~np.roll(self._may_be_gap[data], -1)
        spaces[offsets[offsets > 0] - 1] = False
        return spaces | (self._stops[data] & np.roll(_LETTERS[data], 1))

    def _count_chunk(self, chunk: str) -> int:
        segments = self._special.split(chunk)
        count = len(segments) - 1
        for segment in segments:
            for word, _ in self._splitter.pre_tokenize_str(segment):
                count += len(word) - count_merges(word, self._ranks)
        if len(chunk) <= _MAX_CACHED_WORD_LENGTH:
            self._known[chunk] = count
        return count


def _count(counter: Broadcast, texts: pa.Array) -> Columns:
    return [counter.value.count(texts)]


def count_tokens(
    df: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens`` using the byte-level BPE tokenizer in the JSON file at ``tokenizer_path``.

    No BOS or EOS token is added, and a special token inside a text counts as one. Null and empty
    texts have 0 tokens, and long texts are not truncated. Other columns, duplicate rows and empty
    inputs pass through; an existing ``n_tokens`` is replaced. The vocabulary's merge list is
    broadcast, and no shuffle is needed.
    """
    counter = df.sparkSession.sparkContext.broadcast(
        TokenCounter.from_file(tokenizer_path)
    )
    return with_text_columns(
        df, partial(_count, counter), "n_tokens long", sanitize_text(text_col)
    )
