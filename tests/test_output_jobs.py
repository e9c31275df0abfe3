"""Test the validation, dashboard, report and summary refresh jobs."""

import json

import pytest

from fleetvitals.operators.cohorts import region_summary
from fleetvitals.plans import dashboards, report, summaries, validation
from fleetvitals.sources.snapshot import read_fact, read_registry
from tests.builders import (
    collect_sorted,
    inject_failure,
    collect_values,
    local_path,
    measured,
    site,
)


def statuses(result):
    return dict(collect_values(result.verdicts, "check_name", "status"))


def test_half_weighted_buckets_fail_and_missing_buckets_warn(
    warehouse, fact_of, registry_of
):
    buckets = {"fast_lcp": 0.1, "avg_lcp": 0.05, "slow_lcp": 0.0, "phonedensity": 0.3}
    boundary_buckets = {"fast_fcp": 0.1, "avg_fcp": 0.1, "slow_fcp": 0.07}
    fact = fact_of(
        measured(202601, "a", **buckets, **boundary_buckets), measured(202601, None)
    )
    result = validation.validate(
        warehouse, lambda: fact, lambda: registry_of(site("a"))
    )

    assert result.failed == ["null_keys", "ratio_lcp"] and not result.passed
    assert (
        statuses(result).items() >= {"ratio_inp": "WARN", "ratio_fcp": "PASS"}.items()
    )
    assert ("overall", 2.0, "FAIL") in collect_values(result.verdicts)
    inventory_df = warehouse.spark.read.parquet(
        warehouse.path(validation.MONTH_INVENTORY_PATH)
    )
    assert collect_values(inventory_df) == [(202601, 2, 1)]


def test_check_exception_does_not_fail_unrelated_checks(
    warehouse, fact_of, registry_of
):
    fact = inject_failure(fact_of(measured(202601, "a")), "fast_lcp", "true")
    result = validation.validate(
        warehouse, lambda: fact, lambda: registry_of(site("a"))
    )
    assert result.failed == [
        f"ratio_{name}" for name in ("lcp", "inp", "cls", "fcp", "ttfb")
    ]
    assert (
        statuses(result).items() >= {"months": "PASS", "coverage_pct": "INFO"}.items()
    )


def test_missing_table_fails_only_dependent_checks(spark, warehouse, fact_of, tmp_path):
    fact = fact_of(measured(202601, "a"))
    result = validation.validate(
        warehouse, lambda: fact, lambda: read_registry(spark, tmp_path)
    )
    assert result.failed == ["registry_rows", "active_rows", "coverage_pct"]


def test_rerun_with_different_devices_overwrites_panels(warehouse, fact_of):
    fact = fact_of(
        measured(202601, "a", "phone", 1), measured(202601, "b", "tablet", 2)
    )
    dashboards.refresh_worst_offenders(warehouse, fact)
    panels = dashboards.refresh_worst_offenders(warehouse, fact, devices=["phone"])
    assert collect_values(panels["worst_sites"], "origin") == ["a"]


def test_single_site_drilldown_preserves_all_sites_panels(warehouse, fact_of):
    fact = fact_of(measured(202601, "a", lcp=1), measured(202601, "b", lcp=2))
    all_sites_panels = dashboards.refresh_site_drilldown(warehouse, fact)
    single_site_panels = dashboards.refresh_site_drilldown(warehouse, fact, origin="b")
    assert collect_values(single_site_panels["site_p75_trend"], "origin", "p75") == [
        ("b", 2.0)
    ]
    assert collect_sorted(all_sites_panels["site_overview"], "origin") == ["a", "b"]


def test_report_removes_stale_change_lists_without_previous_month(
    warehouse, fact_of, registry_of
):
    december = measured(202512, "a", lcp=9000)
    january = measured(202601, "a", lcp=1)
    first_run = report.write_report(
        warehouse, fact_of(december, january), registry_of(site("a"))
    )
    assert first_run["improvements"].count() == 1
    assert set(collect_values(first_run["scorecard"], "coverage_pct")) == {100.0}
    second_run = report.write_report(warehouse, fact_of(january), registry_of())
    outputs = {
        path.name for path in local_path(warehouse.path("reports/2026-01")).iterdir()
    }
    assert (
        outputs
        == second_run.keys()
        == {"summary", "scorecard", "worst", "digest", "document"}
    )


def test_report_document_includes_delta_for_each_example(
    warehouse, fact_of, registry_of
):
    fact = fact_of(
        measured(202512, "https://a.example", lcp=1000),
        measured(202601, "https://a.example", lcp=2200),
        measured(202601, "", lcp=9),
    )
    tables = report.write_report(warehouse, fact, registry_of())
    document = json.loads(tables["document"].first().document)
    (change,) = document["changes"]["lcp_increase"]["moves"]
    assert (change["origin"], change["prev_value"], change["delta"]) == (
        "https://a.example",
        1000,
        1200,
    )
    assert "a.example (phone): 1,000ms → 2,200ms (+1,200ms)" in document["text"]
    assert "LCP 2. unknown (phone): 9ms" in document["text"]


@pytest.mark.parametrize("months", [[202512, 202601], None])
def test_summary_refresh_matches_full_rebuild(warehouse, fact_of, months):
    november = measured(202511, "a", lcp=1, region="", state=None)
    summaries.refresh_region_summary(
        warehouse, fact_of(november, measured(202512, "deleted"))
    )
    fact = fact_of(november, measured(202601, "b", lcp=2, region="North", state="QA"))
    for _ in range(2):
        refreshed_df = summaries.refresh_region_summary(warehouse, fact, months)
        assert collect_sorted(refreshed_df) == collect_sorted(region_summary(fact))


def test_incremental_refresh_preserves_other_months(warehouse, fact_of):
    summaries.refresh_region_summary(warehouse, fact_of(measured(202512, "a", lcp=1)))
    restated_df = fact_of(measured(202512, "a", lcp=7), measured(202601, "a", lcp=8))
    summary = summaries.refresh_region_summary(warehouse, restated_df, [202601])
    assert collect_sorted(summary.filter("level = 'fleet'"), "avg_p75_lcp") == [
        1.0,
        8.0,
    ]
