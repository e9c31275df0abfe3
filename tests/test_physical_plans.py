"""Test physical plan properties that results and timings on small datasets cannot reveal."""

import re

import pytest

from fleetvitals import session
from fleetvitals.operators import (
    changes,
    cohorts,
    fleet,
    queries,
    rankings,
    scorecard,
    sites,
)
from fleetvitals.operators.extraction import enrich
from fleetvitals.operators.joins import join_summary
from fleetvitals.operators.quality import drop_repeats, fact_source_reconcile
from fleetvitals.sources.snapshot import read_fact, read_registry, read_source
from fleetvitals.sources.warehouse import Warehouse
from fleetvitals.sql import queries_with_sql
from tests.builders import NOW, get_physical_plan


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with auto-broadcast disabled and skew thresholds sized for test data."""
    cluster_session = spark.newSession()
    for name, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.maxMetadataStringLength": "2000",
    }.items():
        cluster_session.conf.set(name, value)
    return cluster_session


@pytest.fixture(scope="module")
def stored_fact(cluster, sample):
    table = Warehouse.scratch(cluster).fact
    table.append(read_fact(cluster, sample))
    return table.read()


@pytest.mark.parametrize("name", queries_with_sql("operators"))
def test_no_cross_join_python_udf_or_unpartitioned_window(cluster, sample, name):
    result = getattr(queries, name)(cluster, sample)
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas", get_physical_plan(result)
    )
    unpartitioned_window = (
        r"windowspecdefinition\((specifiedwindowframe|\S+ (ASC|DESC))"
    )
    assert not re.search(unpartitioned_window, get_physical_plan(result))


@pytest.mark.parametrize(
    "operator",
    [
        fleet.pass_rate_by_brand,
        fleet.fleet_distribution,
        scorecard.month_statistics,
        changes.improvements,
        rankings.worst_sites,
    ],
)
def test_monthly_operators_prune_partitions(stored_fact, operator):
    filters = re.findall(
        r"PartitionFilters: \[(.*?)\]", get_physical_plan(operator(stored_fact, 202412))
    )
    assert filters and all(re.search("20241[12]", predicate) for predicate in filters)


def test_regressions_scan_both_month_partitions_once(stored_fact, monkeypatch):
    plans = []
    monkeypatch.setattr(
        changes,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or session.checkpoint(df),
    )
    plans.append(get_physical_plan(changes.regressions(stored_fact, 202412)))
    (partition_filter,) = re.findall(r"PartitionFilters: \[(.*?)\]", "".join(plans))
    assert "202411" in partition_filter and "202412" in partition_filter


@pytest.mark.parametrize(
    "panel", [sites.site_status, sites.site_device_breakdown, sites.site_navigation_mix]
)
def test_latest_month_per_site_uses_single_scan_and_no_join(stored_fact, panel):
    plan = get_physical_plan(panel(stored_fact))
    assert plan.count("FileScan") == 1 and "Join" not in plan
    assert "partial_" in plan.rpartition("Exchange")[2]


def test_column_pruning_and_origin_predicate_pushdown(stored_fact):
    plan = get_physical_plan(fleet.pass_rate_trend(stored_fact))
    assert "struct<device:string,p75_lcp:double,p75_inp:double,p75_cls:double>" in plan
    assert "EqualTo(origin,wanted)" in get_physical_plan(
        sites.site_p75_trend(stored_fact, "wanted")
    )


def test_top_n_uses_take_ordered_and_partial_window_group_limit(stored_fact):
    assert (
        get_physical_plan(rankings.worst_sites(stored_fact)).count(
            "TakeOrderedAndProject"
        )
        == 3
    )
    for df in (drop_repeats(stored_fact), rankings.worst_sites_per_group(stored_fact)):
        assert re.search(r"WindowGroupLimit .*Partial", get_physical_plan(df))


def test_group_scorecard_shares_one_shuffle_for_medians_and_previous_month(stored_fact):
    plan = get_physical_plan(cohorts.group_scorecard(stored_fact))
    (last_shuffle,) = re.findall(
        r"Exchange hashpartitioning\((.*?)\)", plan.partition("Union")[0]
    )
    assert (
        re.fullmatch(r"dealer_group#\d+, \d+", last_shuffle) and "LeftOuter" not in plan
    )


def test_extraction_broadcasts_small_registry_without_shuffling_source(spark, sample):
    plan = get_physical_plan(
        enrich(read_source(spark, sample), read_registry(spark, sample), NOW, [202501])
    )
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_extraction_uses_skew_join_for_large_registry(cluster, awkward):
    source = read_source(cluster, awkward).repartition(8)
    result = enrich(source, read_registry(cluster, awkward), NOW)
    result.collect()
    assert "skew=true" in get_physical_plan(result)


def test_reconciliation_uses_skew_join_for_large_registry(cluster, awkward):
    fact = read_fact(cluster, awkward)
    source = read_source(cluster, awkward).repartition(8)
    result = fact_source_reconcile(fact, source, read_registry(cluster, awkward))
    result.collect()
    assert "skew=true" in get_physical_plan(result)


def test_join_summary_uses_skew_join_for_hot_key(cluster):
    df = cluster.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    joined_df = join_summary(df, df.groupBy("key").count(), "key")
    assert len(joined_df.collect()) == 30_000 and "skew=true" in get_physical_plan(
        joined_df
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.conf, "get", lambda *_: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(spark)
