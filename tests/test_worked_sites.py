"""Tests for row-level ratings and the site drill-down against hand-computed results."""

from datetime import datetime

from fleetvitals.operators import ratings, sites
from tests.builders import assert_rows, collect_values, measured


def lcp_buckets(good, middle, poor):
    return {"fast_lcp": good, "avg_lcp": middle, "slow_lcp": poor}


def test_ratings_at_and_just_above_thresholds(fact_of):
    boundary_row = measured(
        202601, "a", None, 2500, 100, 0.1, p75_fcp=3000, p75_ttfb=1800.1
    )
    fact_df = fact_of(
        boundary_row, boundary_row, measured(202601, "b", lcp=1800, inp=500.0001)
    )
    labels = ("good", "good", "good", "needs_improvement", "poor")
    expected_complete = (202601, "a", None, *labels, 1, 1, 1, 0, 0, 0, 1, 0, "PASS")
    labels = ("good", "poor", None, None, None)
    expected_partial = (202601, "b", "phone", *labels, 1, 0, 0, 0, 0, 1, 0, 0, "FAIL")
    assert_rows(
        ratings.metric_ratings(fact_df),
        expected_complete,
        expected_complete,
        expected_partial,
    )


def test_buckets_are_normalized_unless_incomplete_or_zero(fact_of):
    weighted_row = measured(202601, "a", **lcp_buckets(0.1, 0.06, 0.04))
    fact_df = fact_of(
        *(weighted_row, weighted_row),
        measured(202601, "incomplete", **lcp_buckets(0.1, None, 0.1)),
        measured(202601, "zero", None, **lcp_buckets(0.0, 0.0, 0.0)),
    )
    assert_rows(
        ratings.normalized_buckets(fact_df).select(
            "origin", "lcp_good", "lcp_middle", "lcp_poor"
        ),
        *[("a", 0.5, 0.3, 0.2)] * 2,
        ("incomplete", None, None, None),
        ("zero", None, None, None),
    )


def test_site_info_uses_single_row_from_latest_month_per_site(fact_of):
    fact_df = fact_of(
        measured(202512, "a", dealer_name="Aardvark"),
        measured(202601, "a", dealer_name=None, state="QA"),
        measured(202601, "a", None, dealer_name="Bee", state="QC"),
        measured(202601, "a", dealer_name="Cat", state="QB"),
        *[measured(202401, "gone", oem_brand="Old")] * 2,
    )
    assert_rows(
        sites.site_info(fact_df),
        ("a", 202601, "Bee", None, "QC", None),
        ("gone", 202401, None, "Old", None, None),
    )


def test_status_covers_all_sites_and_device_breakdown_uses_latest_month(fact_of):
    fact_df = fact_of(
        measured(202512, "a", "tablet", 9000),
        *[measured(202601, "a", "phone", 1000, None, 0.1)] * 2,
        *[measured(202601, "a", "phone", 1001, None, 0.11)] * 2,
        measured(202601, "a", "watch", 5),
        measured(202512, "no device now", "phone", 1),
        measured(202601, "no device now", None, 2),
        measured(202401, "gone", "desktop", 7),
    )
    assert_rows(
        sites.site_status(fact_df),
        ("a", 1001.0, None, 0.11),
        ("no device now", None, None, None),
        ("gone", 7.0, None, None),
    )
    assert_rows(
        sites.site_device_breakdown(fact_df),
        ("a", "phone", 202601, 1001.0, None, 0.11, None, None),
        ("a", "watch", 202601, 5.0, None, None, None, None),
        ("gone", "desktop", 202401, 7.0, None, None, None, None),
    )


def test_site_distribution_is_unweighted_mean_of_rows(fact_of):
    fact_df = fact_of(
        *[measured(202511, "a", "phone", **lcp_buckets(0.9, 0.0, 0.0))] * 2,
        measured(202511, "a", "tablet", **lcp_buckets(0.0, 0.005, 0.005)),
        measured(202511, "a", None, **lcp_buckets(0.0, 0.0, 1.0)),
        measured(202512, "a", **lcp_buckets(None, 0.5, 0.5)),
        measured(202601, "a", **lcp_buckets(0.0, 0.0, 0.0)),
    )
    assert_rows(
        sites.site_distribution_trend(fact_df),
        ("a", "lcp", datetime(2025, 11, 1), 66.7, 16.7, 16.7),
        ("a", "lcp", datetime(2026, 1, 1), None, None, None),
    )


def test_navigation_mix_sums_devices_without_fallback_to_earlier_months(fact_of):
    fact_df = fact_of(
        *[measured(202601, "a", "phone", nav_navigate=0.15, nav_restore=0.5)] * 2,
        measured(202601, "a", "desktop", nav_reload=0.1),
        measured(202601, "a", None, nav_prerender=1.0),
        measured(202512, "had data once", nav_navigate=1.0),
        measured(202601, "had data once"),
        measured(202601, "zero", nav_navigate=0.0),
    )
    shares = dict.fromkeys(sites.DISPLAYED_NAVIGATION_TYPES, 0.0) | {
        "navigate": 75.0,
        "reload": 25.0,
    }
    assert_rows(
        sites.site_navigation_mix(fact_df),
        *(("a", k, 202601, v) for k, v in shares.items()),
    )


def test_sites_with_navigation_returns_first_ten_rows_including_duplicates(fact_of):
    rows = [
        measured(202601, origin, None, nav_navigate=0.0)
        for origin in "c" + "b" * 9 + "Z"
    ]
    result_df = sites.sites_with_navigation(
        fact_of(measured(202601, "A", nav_reload=1.0), *rows)
    )
    assert collect_values(result_df, "origin") == ["Z", *"b" * 9]
