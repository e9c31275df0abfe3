"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from fleetvitals.llm import near_duplicates, queries
from fleetvitals.llm.minhash import HASH_SPACE_SIZE, MinHash, permutation
from fleetvitals.llm.near_duplicates import near_duplicate_groups
from fleetvitals.sql import equivalent_sql
from tests.comparison import assert_matches_sql
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_words,
)


def brute_force(texts, shingle_size):
    """Return the expected (ID, shingle count, component ID, kept) rows, with IDs starting at 0."""
    shingle_sets = []
    for text in texts:
        words = re.findall(rb"\S+", (text or "").encode().lower())
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    component_ids, inverted_index = list(range(len(shingle_sets))), defaultdict(list)
    for doc_id, shingles in enumerate(shingle_sets):
        for other_id, overlap in Counter(
            n for shingle in shingles for n in inverted_index[shingle]
        ).items():
            if 100 * overlap >= 80 * (
                len(shingles) + len(shingle_sets[other_id]) - overlap
            ):
                min_label, max_label = sorted(
                    (component_ids[doc_id], component_ids[other_id])
                )
                component_ids = [
                    min_label if label == max_label else label
                    for label in component_ids
                ]
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return [
        (n, len(shingle_sets[n]), label, n == label)
        for n, label in enumerate(component_ids)
    ]


@pytest.fixture(scope="module")
def hard_texts():
    """Return near-threshold clusters, a transitive chain, shared boilerplate and edge cases."""
    original = random_words(1, 150)
    boilerplate = random_words(2, 60)
    long_doc = random_words(3, 30_000)
    variant = replace_random_words(original, 4, 8)
    chain = random_words(5, 400)
    word_lists = [
        *[original] * 40,
        *(replace_random_words(original, 100 + n, 1 + n % 6) for n in range(150)),
        *(replace_random_words(variant, 300 + n, 1 + n % 4) for n in range(60)),
        *(original[: 100 + 3 * n] for n in range(15)),
        *(chain[9 * n : 9 * n + 100] for n in range(30)),
        *(boilerplate + random_words(500 + n, 4 + n % 12) for n in range(80)),
        *(
            long_doc,
            replace_random_words(long_doc, 6, 600),
            replace_random_words(long_doc, 7, 800),
        ),
    ]
    texts = [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
    ]
    random.Random(0).shuffle(texts)
    return texts


def test_signature_is_min_rank_under_each_circular_shift_of_permutation():
    minhash = MinHash(bands=4, band_rows=3)
    (shingles,) = minhash.shingle_sets(pa.array([" ".join(random_words(1, 3000))]))
    positions = permutation(0)[shingles % HASH_SPACE_SIZE]
    ranks = permutation(1)
    assert np.array_equal(np.sort(ranks), np.arange(HASH_SPACE_SIZE))
    expected = [np.roll(ranks, -shift)[positions].min() for shift in range(12)]
    assert minhash.signature(shingles).tolist() == expected


def test_signature_match_rate_approximates_jaccard_similarity():
    minhash = MinHash(shingle_words=3, bands=400)
    words = random_words(1, 1002)
    shingle_sets = minhash.shingle_sets(
        pa.array([" ".join(words[:802]), " ".join(words[200:])])
    )
    assert np.equal(*map(minhash.signature, shingle_sets)).mean() == pytest.approx(
        0.6, abs=0.04
    )


def test_links_documents_at_similarity_threshold_but_not_below(spark):
    first_doc = random_words(1, 104)
    second_doc = random_words(2, 104)
    groups_df = near_duplicate_groups(
        documents(spark, [first_doc[:84], first_doc, second_doc[:83], second_doc])
    )
    assert sorted(groups_df.collect()) == [
        (0, 80, 0, True),
        (1, 100, 0, False),
        (2, 79, 2, True),
        (3, 100, 3, True),
    ]


def test_edge_case_groups_match_brute_force_with_small_blocks(no_broadcast, hard_texts):
    documents_df = documents(no_broadcast, hard_texts).repartition(3)
    groups_df = near_duplicate_groups(documents_df, block_shingles=2000)
    assert sorted(groups_df.collect()) == brute_force(hard_texts, 5)


def test_large_cluster_avoids_quadratic_comparisons(spark, monkeypatch):
    def spy_verified_links(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verified_links(candidates_df, *args)

    candidate_counts = []
    original_verified_links = near_duplicates._verified_links
    monkeypatch.setattr(near_duplicates, "_verified_links", spy_verified_links)
    original = random_words(1, 150)
    cluster_docs = [
        *(
            replace_random_words(original, n, 1 + n % 3 if n % 10 else 7)
            for n in range(3000)
        ),
        original,
    ]
    groups_df = near_duplicate_groups(
        documents(spark, cluster_docs), block_shingles=3000
    )
    assert groups_df.filter("component_id = 1").count() == 2701
    assert sum(candidate_counts) < 2 * len(cluster_docs)


def test_sample_groups_match_sql_and_brute_force(spark, sample, sample_texts):
    result_df = queries.near_duplicate_components(spark, sample)
    assert_matches_sql(
        result_df, equivalent_sql("llm", "near_duplicate_components"), sample
    )
    groups = sorted(result_df.collect())
    assert groups == brute_force(sample_texts, 4)
    assert not all(row.kept for row in groups)
