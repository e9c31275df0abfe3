"""Tests that every join strategy returns the same rows as a standard join."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from fleetvitals.operators import joins
from fleetvitals.session import create_small_dataframe
from tests.builders import collect_sorted, collect_values, get_physical_plan

ROWS = (
    [(f"site{n % 300}", n) for n in range(900)]
    + [("site7", None)] * 400
    + [(None, 1), ("", 2)]
)
SITES = [(f"site{n}", "x" * 500) for n in range(0, 700, 7)]
SITES += [("site7", None), (None, ""), ("", "")]


@pytest.mark.parametrize(
    "budget, broadcasts, shuffles",
    [(10**6, "Inner", 0), (10**4, "LeftSemi", 2), (10**2, None, 2)],
    ids=["whole table", "hashes only", "nothing"],
)
def test_lookup_join_respects_broadcast_threshold(
    spark, monkeypatch, budget, broadcasts, shuffles
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", budget)
    joined = joins.lookup_join(
        create_small_dataframe(spark, ROWS, "origin string, n long"),
        create_small_dataframe(spark, SITES, "origin string, name string"),
        "origin",
    )
    plan = get_physical_plan(joined).splitlines()
    broadcast_joins = [line for line in plan if "BroadcastHashJoin" in line]
    assert len(broadcast_joins) == bool(broadcasts)
    assert all(broadcasts in line for line in broadcast_joins)
    assert sum("Exchange hashpartitioning" in line for line in plan) == shuffles

    expected = [
        (a, n, name) for a, n in ROWS for b, name in SITES if a == b and a is not None
    ]
    assert collect_sorted(joined) == sorted(expected, key=repr)


@pytest.mark.parametrize("key_count, kept_aside", [(2, 3), (10**12, 0)])
def test_split_by_key_hash_preserves_rows_without_false_negatives(
    spark, key_count, kept_aside
):
    keys = [("a", None), ("b", "phone")]
    other_keys = [("a", "phone"), ("b", None), ("c", "tablet")]
    schema = "origin string, device string"
    candidates, unmatched = joins.split_by_key_hash(
        create_small_dataframe(spark, keys * 2 + other_keys, schema),
        create_small_dataframe(spark, keys, schema),
        key_count,
    )
    assert Counter(collect_values(candidates) + collect_values(unmatched)) == Counter(
        keys * 2 + other_keys
    )
    assert len(collect_values(unmatched)) == kept_aside and not set(
        collect_values(unmatched)
    ) & set(keys)


def test_skewed_join_returns_all_pairs_across_multiple_partitions(spark):
    left = (
        [("hot", 0)] * 3000
        + [("hot", n) for n in range(300)]
        + [("cold", None), (None, 1)]
    )
    right = [("hot", 0)] * 257 + [("hot", None), ("cold", 2), ("other", 3), (None, 1)]
    joined = joins.many_to_many_join(
        create_small_dataframe(spark, left, "key string, a long"),
        create_small_dataframe(spark, right, "key string, b long"),
        ["key"],
    )
    pairs = joins.explode_copies(joined)
    expected = Counter((k, a, b) for k, a in left for j, b in right if k == j and k)
    assert {
        row[:3]: row[3]
        for row in collect_values(pairs.groupBy("key", "a", "b").count())
    } == expected
    partition_sizes = collect_values(
        pairs.groupBy(spark_partition_id()).count(), "count"
    )
    assert len(partition_sizes) >= min(4, spark.sparkContext.defaultParallelism)


def test_right_side_hot_key_is_spread_across_partitions(spark):
    left = create_small_dataframe(
        spark, [("hot", 1), ("hot", 1), ("cold", 2)], "key string, a long"
    )
    right = spark.range(90_000).selectExpr("'hot' AS key", "id % 3 AS b")
    pairs = joins.explode_copies(joins.many_to_many_join(left, right, ["key"]))
    assert collect_sorted(pairs.groupBy("a", "b").count()) == [
        (1, b, 60_000) for b in range(3)
    ]
    partition_sizes = collect_values(
        pairs.groupBy(spark_partition_id()).count(), "count"
    )
    assert len(partition_sizes) >= min(4, spark.sparkContext.defaultParallelism)
