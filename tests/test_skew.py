"""Test that the skew-handling helpers exactly match naive reference implementations."""

import math
import random
import re
import statistics
from collections import Counter

import pytest

from fleetvitals.operators import cohorts, identity, queries, skew
from fleetvitals.operators.graph import connected_components
from fleetvitals.session import create_small_dataframe, task_count
from tests.builders import (
    collect_sorted,
    collect_values,
    measured,
    get_physical_plan,
    site,
)


@pytest.fixture(scope="module")
def values():
    rng = random.Random(0)
    candidates = [
        None,
        0.0,
        -0.0001,
        1e12,
        *(round(rng.gauss(0, 50), 1) for _ in range(300)),
    ]
    return [(rng.choice("aaabc"), rng.choice(candidates)) for _ in range(1500)] + [
        ("d", 7.0)
    ]


def test_cumulative_counts_match_brute_force(spark, values):
    df = create_small_dataframe(spark, values, "key string, x double")
    counts = collect_values(skew.cumulative_counts(df, ["key"], "x"))
    assert len(counts) == len({pair for pair in values if pair[1] is not None})
    for key, x, num_below, num_equal, total in counts:
        group = [value for k, value in values if k == key and value is not None]
        assert (num_below, num_equal, total) == (
            sum(v < x for v in group),
            group.count(x),
            len(group),
        )


def test_group_size_hints_do_not_change_cumulative_counts(spark, values):
    edge_cases = [None, math.nan, math.inf, -math.inf, -0.0, 0.0, 0.0001, 5.0, 5.0]
    values = [
        *values,
        *((key, x) for key in (None, "", "a") for x in edge_cases),
        ("nulls", None),
    ]
    df = create_small_dataframe(spark, values, "key string, x double")
    expected = repr(collect_sorted(skew.cumulative_counts(df, ["key"], "x")))
    for hot_key in ("a", None):
        sizes = [(key, 10**6 if key == hot_key else 1) for key in dict(values)]
        sizes = create_small_dataframe(spark, sizes, "key string, row_count long")
        assert (
            repr(collect_sorted(skew.cumulative_counts(df, ["key"], "x", sizes)))
            == expected
        )


def test_exact_median(spark, values):
    df = create_small_dataframe(spark, values, "key string, x double")
    assert dict(collect_values(skew.exact_median(df, ["key"], "x", "median"))) == {
        key: statistics.median(x for k, x in values if k == key and x is not None)
        for key in "abcd"
    }


def test_connected_components_match_union_find_on_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    shuffled_nodes = rng.sample(range(1000, 1200), 200)
    edges = [
        *((n, n + 1) for n in range(150)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((2500, n) for n in range(2000, 3000) if n != 2500),
        *(rng.sample(range(4000, 4400), 2) for _ in range(220)),
    ]
    parent = {}

    def find_root(node):
        while parent.get(node, node) != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    edges_df = create_small_dataframe(
        spark, [(max(edge), min(edge)) for edge in edges], "high long, low long"
    )
    expected = sorted(
        (node, find_root(node)) for node in parent if find_root(node) != node
    )
    assert sorted(collect_values(connected_components(edges_df))) == expected


def test_dealer_clusters_match_on_host_and_name_and_ignore_blanks(registry_of):
    registry = registry_of(
        site("https://z.example", "Z Motors", state="QA"),
        site("http://www.y.example", "Z Motors", state="QA", is_active=False),
        site("https://Y.example/", "X Cars", state="QB"),
        site("https://x.example", "X Cars", state="QB"),
        site("https://elsewhere.example", "X Cars", state="QC"),
        site("https://", "", state="QA"),
        site("www.", "", state="QA"),
    )
    clusters = identity.dealer_site_clusters(registry)
    assert Counter(collect_sorted(clusters, "cluster_origin", "cluster_size")) == {
        ("http://www.y.example", 4): 4,
        ("https://elsewhere.example", 1): 1,
        ("https://", 1): 1,
        ("www.", 1): 1,
    }


def test_skewed_group_median_uses_value_buckets(fact_of):
    rng = random.Random(0)
    lcp = [rng.randrange(10**8) / 10**4 for _ in range(20_000)]
    rows = (
        measured(202601, f"site{n}", lcp=x, dealer_group="G") for n, x in enumerate(lcp)
    )
    scorecard = cohorts.group_scorecard(fact_of(*rows))
    assert collect_values(scorecard, "median_lcp") == [statistics.median(lcp)]
    assert "_band" in get_physical_plan(scorecard)


@pytest.mark.parametrize("hot", [False, True])
def test_only_skewed_groups_are_shuffled_by_value_bucket(spark, fact_of, hot):
    rng = random.Random(0)
    num_groups = 20 * task_count(spark)
    sizes = {f"G{n}": 2 + n % 2 for n in range(num_groups)} | (
        {"hot": num_groups} if hot else {}
    )
    lcp = {
        group: rng.choices(range(0, 5000, 100), k=size) for group, size in sizes.items()
    }
    rows = (
        measured(202601, "a", lcp=x, dealer_group=group)
        for group in lcp
        for x in lcp[group]
    )
    scorecard = cohorts.group_scorecard(fact_of(*rows))
    medians = {row.dealer_group: row.median_lcp for row in scorecard.collect()}
    assert medians == {group: statistics.median(lcp[group]) for group in lcp}
    final_plan = get_physical_plan(scorecard).partition("\n+- == Initial Plan ==")[0]
    assert bool(re.search(r"Exchange hashpartitioning\([^)]*_band", final_plan)) == hot


def test_origin_variant_join_splits_skewed_host(source_of, registry_of):
    source = source_of(
        *(measured(202601, "https://a.example" + "/" * n) for n in range(300))
    )
    registry = registry_of(*(site("http://a.example" + "/" * n) for n in range(300)))
    matches = identity.origin_variant_matches(registry, source)
    assert matches.count() == matches.distinct().count() == 300 * 300
    assert "_cell" in get_physical_plan(matches)
