"""Test nearest-neighbour recall against brute force, along with exact scores and ranking."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from fleetvitals.llm import queries
from fleetvitals.llm.neighbours import ForestSearch, compute_recall, nearest_neighbours
from fleetvitals.llm.prefix_forest import PrefixForest
from fleetvitals.session import create_small_dataframe

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force(vectors, query_ids, k=10):
    """Return each query's exact k nearest neighbours as {(query, neighbour): distance}."""
    pairs = {}
    for query in query_ids:
        distances = np.linalg.norm(vectors - vectors[query], axis=1)
        nearest = [
            n for n in np.argsort(distances, kind="stable").tolist() if n != query
        ][:k]
        pairs |= {(query, n): distances[n] for n in nearest}
    return pairs


def make_vector_datasets():
    rng = np.random.default_rng(0)
    noise = rng.normal(size=(4000, 32))
    return {
        "structureless": noise,
        "clustered": noise + 4 * rng.normal(size=(100, 32))[np.arange(4000) % 100],
        "far from the origin": noise + 1000,
        "of many lengths": noise * rng.lognormal(size=(4000, 1)),
    }


@pytest.mark.parametrize("name", make_vector_datasets())
def test_single_forest_meets_target_recall_across_distributions(name):
    vectors = make_vector_datasets()[name]
    query_ids = range(0, 4000, 97)
    forest = PrefixForest(np.arange(4000), vectors, trees=128, seed=0)
    results = {
        query: forest.search(query, vectors[query], 10, math.inf, 0.97)
        for query in query_ids
    }
    exact = brute_force(vectors, query_ids)
    assert (
        np.mean([neighbour in results[query].ids for query, neighbour in exact]) >= 0.97
    )
    if name == "clustered":
        assert np.mean([result.scored for result in results.values()]) < 0.03 * len(
            vectors
        )


def test_search_across_multiple_shards_blocks_and_rounds(spark):
    vectors = make_vector_datasets()["structureless"][:2000]
    vectors[1::3] = vectors[1]
    df = create_small_dataframe(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    query_df = df.filter("vec_id % 50 = 0")
    expected = brute_force(vectors, range(0, 2000, 50))
    params = {"trees": 32, "shard_rows": 100, "block_rows": 16}
    exact_df = nearest_neighbours(df, query_df, ForestSearch(recall=1, **params))
    assert {
        (r.query_id, r.vec_id): r.score for r in exact_df.collect()
    } == pytest.approx(expected)
    assert (
        compute_recall(
            nearest_neighbours(df, query_df, ForestSearch(**params)), exact_df
        )
        >= 0.95
    )
    assert compute_recall(exact_df.filter("rank <= 3"), exact_df) == pytest.approx(0.3)


def test_handles_ties_few_candidates_and_invalid_vectors(spark):
    valid_rows = [
        (0, [1.0, 1.0]),
        (5, [1.0, 2.0]),
        (3, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (9, [1.0, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    excluded_rows = [
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 1.0]),
        (20, [1.0, 1.0, 1.0]),
    ]
    df = create_small_dataframe(spark, valid_rows + excluded_rows, VECTORS_SCHEMA)
    result = nearest_neighbours(df, df.filter("vec_id = 0 OR vec_id >= 10"))
    assert sorted(result.collect()) == [(0, 1, 9, 0.0), (0, 2, 3, 1.0), (0, 3, 5, 1.0)]


def test_recall_on_sample_data(spark, sample):
    table = pq.read_table(f"{sample}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    exact = brute_force(vectors, range(0, len(vectors), 100))
    rows = queries.embedding_neighbours(spark, sample).collect()
    assert [row.rank for row in rows] == list(range(1, 11)) * (len(exact) // 10)
    assert np.mean([(row.query_id, row.vec_id) in exact for row in rows]) >= 0.9
    for query, _, neighbour, score in rows:
        assert score == pytest.approx(
            math.dist(vectors[query], vectors[neighbour]), rel=1e-14
        )
