"""Tests for dashboard and report metrics against hand-calculated values on a small dataset."""

import json

import pytest

from fleetvitals.metrics import INP, LCP
from fleetvitals.operators import (
    changes,
    document,
    fleet,
    history,
    rankings,
    scorecard,
    sites,
)
from fleetvitals.operators.slices import (
    latest_month,
    filter_month,
    filter_site_latest_month,
    slice_fact,
)
from tests.builders import collect_sorted, collect_values, measured, site

HISTORY = (
    measured(202511, "e", "phone", 1000, 50, 0.01),
    measured(202511, "f", "phone", 3000, 300, 0.20),
    measured(202512, "a", "phone", 2500, 200, 0.10),
    measured(202512, "b", "phone", 4001, 501, 0.26),
    measured(202512, "c", "phone", 2000, 100, 0.05),
    measured(202512, "d", None, 1000, 50, 0.01),
    measured(202601, "a", "phone", 4001, 501, 0.26),
    measured(202601, "a", "desktop", 900, 50, 0.0),
    measured(202601, "b", "phone", 2500, 200, 0.10),
    measured(202601, "c", "phone", 4000, None, 0.05),
    measured(202601, "d", None, 9000, 900, 0.90),
    measured(202601, "e", "phone", 5000, 600, 0.30),
)


@pytest.fixture(scope="module")
def fact(fact_of):
    return fact_of(*HISTORY)


@pytest.fixture(scope="module")
def registry(registry_of):
    return registry_of(site("a"), site("a"), site("b"), site("c", is_active=None))


def test_pass_rates_count_null_metrics_as_failing_and_exclude_null_devices(fact):
    assert collect_values(fleet.pass_rates(fact)) == [(40.0, 40.0, 60.0, 0.0, 0.0)]


def test_pass_rates_filter_by_month_and_device(fact):
    assert collect_values(fleet.pass_rates(fact, 202512), "lcp_pass_pct") == [66.7]
    assert collect_values(
        fleet.pass_rates(fact, devices=["desktop"]), "lcp_pass_pct"
    ) == [100.0]


def test_history_filters_by_arbitrary_device_names(fact_of):
    devices = ("phone", "Phone", "smart.tv", "origin")
    fact = fact_of(
        *(measured(month, "a", d) for month in (202512, 202601) for d in devices)
    )
    streaks = history.failing_streaks(fact, [*devices[1:], "Phone"], min_months=2)
    assert collect_sorted(streaks, "device", "months") == [
        ("Phone", 2),
        ("origin", 2),
        ("smart.tv", 2),
    ]
    with pytest.raises(ValueError, match="at least one device"):
        history.rating_transitions(fact, devices=[])


def test_empty_selection_does_not_fall_back_to_older_month(fact_of):
    fact = fact_of(
        measured(202512, "a", "tablet", 1000), measured(202601, "a", None, 1000)
    )
    assert collect_values(fleet.pass_rates(fact), "lcp_pass_pct") == [None]
    assert collect_values(sites.site_overview(fact), "yyyymm", "p75_lcp_ms") == [
        (202601, None)
    ]
    assert sites.site_history(fact).isEmpty()


def test_site_pass_fail_uses_complete_rows_across_devices(fact):
    assert collect_values(fleet.site_pass_fail(fact)) == [(1, 2)]


def test_coverage_can_exceed_100_percent(fact, registry):
    assert collect_values(fleet.coverage(fact, registry)) == [(5, 3, 166.7)]
    assert collect_values(scorecard.fleet_summary(fact, registry), "coverage_pct") == [
        250.0
    ]


def test_trends_and_device_breakdowns_are_sorted(fact):
    assert collect_values(fleet.pass_rate_trend(fact), "lcp_good_pct") == [
        50.0,
        66.7,
        40.0,
    ]
    assert collect_values(fleet.fleet_p75_trend(fact, [INP]), "avg_p75") == [
        175.0,
        267.0,
        338.0,
    ]
    assert collect_values(fleet.pass_rate_by_device(fact), "device") == [
        "desktop",
        "phone",
    ]
    assert collect_values(fleet.load_summary(fact), "device") == [
        None,
        "desktop",
        "phone",
    ]


def test_brand_pass_rates_require_ten_rows_and_sort_worst_first(fact_of):
    fact = fact_of(
        *[measured(202601, "a", lcp=1000, oem_brand="X,\N{NO-BREAK SPACE}Y\t,Z")] * 9,
        measured(202601, "b", lcp=1000, oem_brand="X"),
        measured(202601, "c", lcp=9000, oem_brand="Y"),
    )
    brands = fleet.pass_rate_by_brand(fact)
    assert collect_values(brands, "brand", "lcp_good_pct") == [
        ("Y", 90.0),
        ("X", 100.0),
    ]


def test_distribution_is_mean_of_ratios_and_traffic_weighting_is_ratio_of_sums(fact_of):
    buckets = {
        "phone": (0.6, 0.1, 0.1),
        "desktop": (0.05, 0.05, 0.1),
        "tablet": (0.0, 0.0, 0.0),
    }
    fact = fact_of(
        *(
            measured(202601, "a", d, **dict(zip(LCP.buckets, row)))
            for d, row in buckets.items()
        )
    )
    assert collect_values(fleet.fleet_distribution(fact), "good") == [50.0, None, None]
    assert collect_values(
        sites.traffic_weighted_experience(fact), "devices", "good"
    ) == [(3, 65.0)]


def test_scorecard_deltas_use_rounded_values_across_year_boundary(fact, registry):
    stats = {
        row.stat: row[2:5]
        for row in scorecard.fleet_scorecard(fact, registry).collect()
    }
    assert stats["cwv_pass_rate"] == (33.3, -41.7, "worse")
    assert stats["avg_p75_lcp"] == (4234.0, 1859.0, "worse")
    assert stats["fcp_pass_rate"] == (0.0, 0.0, "flat")
    assert stats["avg_p75_fcp"] == (None, None, None)


def test_first_month_has_no_changes(fact, registry):
    assert set(
        collect_values(scorecard.fleet_scorecard(fact, registry, 202511), "delta")
    ) == {None}
    assert set(collect_values(changes.change_digest(fact, 202511), "status")) == {
        "no_previous_month"
    }
    assert set(collect_values(changes.change_digest(fact, 202512), "status")) == {
        "no_changes"
    }


def test_month_pairs_require_match_in_previous_calendar_month(fact):
    assert collect_sorted(changes.month_pairs(fact), "origin", "prev_lcp") == [
        ("a", 2500.0),
        ("b", 4001.0),
        ("c", 2000.0),
    ]


def test_regressions_and_improvements_are_sorted(fact):
    assert collect_values(changes.regressions(fact), "category", "origin", "delta") == [
        ("cls_regression", "a", 0.16),
        ("inp_regression", "a", 301.0),
        ("lcp_increase", "c", 2000.0),
        ("lcp_increase", "a", 1501.0),
        ("lcp_regression", "a", 1501.0),
    ]
    assert collect_values(changes.improvements(fact), "delta") == [
        -0.16,
        -301.0,
        -1501.0,
    ]


def test_swapping_months_swaps_regressions_and_improvements(fact):
    swapped = fact.replace({202512: 202601, 202601: 202512}, subset="yyyymm")
    regressions = changes.regressions(fact).filter("category != 'lcp_increase'")
    assert collect_sorted(
        regressions, "origin", "prev_value", "current_value"
    ) == collect_sorted(
        changes.improvements(swapped), "origin", "current_value", "prev_value"
    )


def test_null_devices_are_ranked_but_excluded_from_worst_sites(fact):
    assert collect_values(
        rankings.worst_ranks(fact), "origin", "lcp_rank", "inp_rank", "cls_rank"
    ) == [
        ("d", 1, 1, 1),
        ("e", 2, 2, 2),
        ("a", 3, 3, 3),
        ("c", 4, 6, 5),
        ("b", 5, 4, 4),
        ("a", 6, 5, 6),
    ]
    worst = rankings.worst_sites(fact, metrics=[LCP], k=2)
    assert collect_sorted(worst, "place", "origin") == [(1, "e"), (2, "a")]


def test_latest_month_is_resolved_per_site(fact):
    assert latest_month(fact) == 202601
    assert "f" not in collect_values(filter_month(fact), "origin")
    assert collect_values(filter_site_latest_month(fact, "f"), "yyyymm") == [202511]
    assert collect_values(sites.site_status(fact, "f")) == [("f", 3000.0, 300.0, 0.2)]
    assert collect_values(sites.site_status(fact, "a")) == [("a", 2451.0, 276.0, 0.13)]


def test_lookup_filters_are_optional(fact):
    assert slice_fact(fact).count() == len(HISTORY)
    assert collect_values(sites.site_history(fact), "origin", "yyyymm") == [
        ("e", 202511),
        ("e", 202601),
    ]
    assert collect_values(sites.site_history(fact, devices=None), "origin") == [
        "d",
        "d",
    ]
    assert collect_values(
        sites.site_history(fact, "c", not_null=["p75_inp"]), "yyyymm"
    ) == [202512]
    assert collect_values(sites.site_history(fact, month=202511), "origin") == ["f"]


def test_report_document_contains_structured_data_and_text(fact, registry):
    links = {"Overview": "https://dashboards.example/overview"}
    ((label, report_json),) = collect_values(
        document.build_report_document(fact, registry, links=links)
    )
    report = json.loads(report_json)
    lines = {section["heading"]: section["lines"] for section in report["sections"]}
    assert label == report["month"] == "2026-01"
    assert report["scorecard"]["cwv_pass_rate"] == {"value": 33.3, "delta": -41.7}
    assert report["changes"]["lcp_regression"]["n"] == 1
    assert len(report["worst"]) == 15
    assert lines["Fleet health"][:3] == [
        "Passing all core vitals: 33.3% (-41.7 pp, worse)",
        "Measured: 5 sites of 2 active (250.0%)",
        "LCP: 33.3% good (-41.7 pp, worse), mean p75 4,234ms (+1,859ms, worse)",
    ]
    assert (
        lines["Fell from good to poor"][2]
        == "CLS: 1, led by a (phone): 0.100 → 0.260 (+0.160)"
    )
    assert "LCP 1. d (no device): 9,000ms" in lines["Worst sites"]
    assert lines["Dashboards"] == ["Overview: https://dashboards.example/overview"]
    assert all(line in report["text"] for section in lines.values() for line in section)


def test_report_document_handles_empty_tables(fact_of, registry_of):
    report = json.loads(
        document.build_report_document(fact_of(), registry_of()).first().document
    )
    assert report["month"] is None and report["worst"] == []
    assert "Passing all core vitals: N/A" in report["text"]
    assert "no previous month to compare with" in report["text"]
    assert "null" not in report["text"]
