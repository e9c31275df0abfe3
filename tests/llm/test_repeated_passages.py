"""Test that the sparse suffix array flags the same words as a brute-force n-gram index."""

import random
import re
from collections import defaultdict

import pytest

from fleetvitals.llm import queries
from fleetvitals.llm.repeated_passages import remove_repeated_passages
from fleetvitals.llm.suffixes import SparseSuffixes
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_words,
)


def words_of(text):
    return re.findall(r"\S+", text or "", re.ASCII)


def brute_force(texts, width):
    """Return (repeated word count, removed word count, remaining words) for each text."""
    ngram_index = defaultdict(list)
    words = list(map(words_of, texts))
    for doc_id, doc_words in enumerate(words):
        for start in range(len(doc_words) - width + 1):
            ngram_index[" ".join(doc_words[start : start + width])].append(
                (doc_id, start)
            )
    repeated = defaultdict(set)
    removed = defaultdict(set)
    for positions in (
        positions for positions in ngram_index.values() if len(positions) > 1
    ):
        for occurrence, (doc_id, start) in enumerate(positions):
            repeated[doc_id].update(range(start, start + width))
            removed[doc_id].update(range(start, start + width) if occurrence else ())
    return [
        (
            len(repeated[doc_id]),
            len(removed[doc_id]),
            [word for n, word in enumerate(doc_words) if n not in removed[doc_id]],
        )
        for doc_id, doc_words in enumerate(words)
    ]


def collect_results(df):
    return [
        (r.repeated_words, r.removed_words, words_of(r.text))
        for r in sorted(df.collect())
    ]


def test_keeps_first_occurrence_and_reports_spans_in_code_points(spark):
    texts = ["é a b c d x", "👩 a  b\nc d\ty", "a b c", "A b c d", "p q r s - p q r s"]
    df = documents(spark, texts)
    result = sorted(remove_repeated_passages(df, SparseSuffixes(4, 2)).collect())
    assert result == [
        (0, 4, 0, [(2, 9)], [], "é a b c d x"),
        (1, 4, 4, [(2, 10)], [(2, 10)], "👩 y"),
        (2, 0, 0, [], [], "a b c"),
        (3, 0, 0, [], [], "A b c d"),
        (4, 8, 4, [(0, 7), (10, 17)], [(10, 17)], "p q r s - "),
    ]


@pytest.mark.parametrize(("width", "seed_words"), [(9, 3), (8, 8), (7, 1)])
def test_overlapping_repeats_across_partitions_and_batches(
    no_broadcast, width, seed_words
):
    session = no_broadcast.newSession()
    rng = random.Random(width)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    vocabulary = ["a", "a\x01", "ab"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(60))) for _ in range(120)]
    texts += ["a " * 200, *EDGE_CASE_TEXTS]
    result = remove_repeated_passages(
        documents(session, texts), SparseSuffixes(width, seed_words)
    )
    assert collect_results(result) == brute_force(texts, width)


def test_removes_frequent_50_word_passage_and_keeps_49_word_passage(spark):
    long = random_words(1, 50)
    short = random_words(2, 49)
    huge = random_words(3, 40_000)
    words = [
        random_words(10 + n, n % 40)
        + (long if n % 3 else [f"x{n}", *short, f"y{n}"])
        + random_words(-n, n % 7)
        for n in range(600)
    ]
    texts = list(map(" ".join, [*words, huge, replace_random_words(huge, 4, 500)]))
    actual = collect_results(
        remove_repeated_passages(documents(spark, texts).repartition(4))
    )
    assert actual == brute_force(texts, 50)
    assert [row[:2] for row in actual[:4]] == [(0, 0), (50, 0), (50, 50), (0, 0)]


def test_sample_deduplication_matches_brute_force(spark, sample, sample_texts):
    assert collect_results(queries.passage_dedup(spark, sample)) == brute_force(
        sample_texts, 50
    )
