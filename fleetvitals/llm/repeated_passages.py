"""Exact substring deduplication of a corpus using a sparse suffix array.

1. Sample suffixes at minimisers (see ``suffixes``), keeping those whose seed occurs at least twice.
2. Range-partition and sort the suffixes to build the suffix array. This tolerates skew: a passage
   that appears in a third of all documents simply spans many partitions.
3. Within each slice of the array, compare adjacent suffixes and extend matches in both directions.
4. Resolve matches that may cross a slice boundary with one small aggregation.

The result is equivalent to a pairwise comparison of all windows in the corpus.
"""

import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    posexplode,
    sort_array,
    struct,
)

from fleetvitals.llm.documents import prepare_corpus, join_doc_results
from fleetvitals.llm.suffixes import SparseSuffixes
from fleetvitals.llm.workers import Columns, map_slices
from fleetvitals.operators.joins import join_summary
from fleetvitals.session import checkpoint

_WORD_PATTERN = re.compile(r"\S+", re.ASCII)
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_RESULT_SCHEMA = f"""
    doc_id long, repeated_words long, removed_words long,
    repeated_spans {_SPANS_TYPE}, removed_spans {_SPANS_TYPE}, text string
"""


def _build_suffix_array(corpus: DataFrame, suffixes: SparseSuffixes) -> DataFrame:
    anchors = checkpoint(
        map_slices(corpus, suffixes.seeds, "doc_id long, seeds array<long>")
    )
    anchors = anchors.select("doc_id", posexplode("seeds").alias("ordinal", "seed"))
    candidates = join_summary(
        anchors, anchors.groupBy("seed").count().filter("count > 1"), "seed"
    )
    ordinals = collect_list("ordinal").alias("ordinals")
    candidates_by_doc = checkpoint(candidates.groupBy("doc_id").agg(ordinals))
    entries = map_slices(
        join_doc_results(corpus, candidates_by_doc).select(
            "text", "doc_id", "ordinals"
        ),
        suffixes.entries,
        "suffix string, before string, doc_id long, at int",
    )
    sort_cols = "suffix", "doc_id", "at"
    return entries.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)


def _find_repeated_ranges(
    suffix_array: DataFrame, suffixes: SparseSuffixes
) -> DataFrame:
    """Return ``marks``, the possibly overlapping repeated word ranges, per affected document."""
    schema = "doc_id long, start int, end int, is_copy boolean, fingerprint binary"
    matches = checkpoint(map_slices(suffix_array, suffixes.marks, schema))
    unresolved = matches.filter("fingerprint IS NOT NULL")
    position = struct("doc_id", "start")
    first_occurrences = unresolved.groupBy("fingerprint").agg(
        F.min(position).alias("first"), count("*").alias("n")
    )
    resolved = join_summary(
        unresolved, first_occurrences.filter("n > 1"), "fingerprint"
    )
    resolved = resolved.withColumn("is_copy", position != col("first")).select(
        *matches.columns
    )
    return (
        matches.filter("fingerprint IS NULL")
        .union(resolved)
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("start", "end", "is_copy"))).alias("marks"))
    )


def _merge_ranges(marks: list[dict]) -> list[list[int]]:
    """Merge overlapping or adjacent word ranges. ``marks`` must be sorted by start."""
    merged = []
    for mark in marks:
        if merged and mark["start"] <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], mark["end"])
        else:
            merged.append([mark["start"], mark["end"]])
    return merged


def _deduplicate_text(text: str, marks: list[dict]) -> tuple:
    """Deduplicate one text and return the ``_RESULT_SCHEMA`` fields after ``doc_id``."""
    spans = [word.span() for word in _WORD_PATTERN.finditer(text)] + [
        (len(text), len(text))
    ]
    repeated = _merge_ranges(marks)
    removed = _merge_ranges([mark for mark in marks if mark["is_copy"]])
    boundaries = [
        0,
        *(spans[idx][0] for passage in removed for idx in passage),
        len(text),
    ]
    return (
        *(
            sum(end - start for start, end in passages)
            for passages in (repeated, removed)
        ),
        *(
            [(spans[a][0], spans[b - 1][1]) for a, b in ranges]
            for ranges in (repeated, removed)
        ),
        "".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        ),
    )


def _deduplicate_batch(texts: pa.Array, ids: pa.Array, marks: pa.Array) -> Columns:
    results = [
        (
            _deduplicate_text(texts[row].as_py(), doc_marks)
            if doc_marks
            else (0, 0, [], [], None)
        )
        for row, doc_marks in enumerate(marks.to_pylist())
    ]
    *stats, deduplicated_texts = zip(*results)
    return ids, *stats, pc.coalesce(pa.array(deduplicated_texts, texts.type), texts)


def remove_repeated_passages(
    rows: DataFrame,
    suffixes: SparseSuffixes = SparseSuffixes(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate passages of at least ``suffixes.min_words`` words across the corpus.

    Words are split on ASCII whitespace and must match exactly. The first occurrence of a passage,
    ordered by id and then position, is kept. Later occurrences, including those in the same
    document, are removed along with their trailing whitespace.

    Returns one row per document: ``doc_id``; ``repeated_words`` and ``repeated_spans`` for all
    occurrences; ``removed_words`` and ``removed_spans`` for the removed ones; and the deduplicated
    ``text``. Spans are end-exclusive code point offsets into the original text.

    Null, empty and short texts have no repeats, and long texts are not truncated. Rows with a null
    id are dropped. Rows sharing an id produce one row and are not matched against each other.
    Other columns are ignored, and empty input produces empty output.
    """
    corpus = prepare_corpus(rows, id_col, text_col)
    marks = checkpoint(
        _find_repeated_ranges(_build_suffix_array(corpus, suffixes), suffixes)
    )
    marked_docs = join_doc_results(corpus, marks, "left").select(
        "text", "doc_id", "marks"
    )
    return map_slices(marked_docs, _deduplicate_batch, _RESULT_SCHEMA)
