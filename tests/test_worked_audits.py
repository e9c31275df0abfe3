"""Tests for the registry, data quality and cost audits against hand-computed results."""

from datetime import UTC, date, datetime

import pytest

from fleetvitals import schemas
from fleetvitals.operators import identity, quality, registry, usage
from tests.builders import assert_rows, make_df, measured, site


def test_registry_diff_reports_added_changed_and_removed_sites(spark, registry_of):
    rows = [
        {"origin": "same/", "state": ""},
        {"origin": "same", "state": "a later line"},
        {"origin": "changed", "dealer_name": "A", "is_active": " No "},
        {"origin": "added"},
        {"origin": "/"},
    ]
    site_list_df = make_df(
        spark, schemas.SITE_LIST, ({"line_no": n} | row for n, row in enumerate(rows))
    )
    registry_df = registry_of(
        site("same"), site("changed", "A", None), site("changed", "B", False), site("x")
    )
    assert_rows(
        registry.registry_diff(site_list_df, registry_df),
        ("changed", "changed", "dealer_name,is_active"),
        ("added", "added", ""),
        ("x", "removed", ""),
    )


def test_suggests_source_variants_for_unmatched_origins(source_of, registry_of):
    months = (202511, 202601, 202601)
    source_df = source_of(
        *(measured(month, "https://a.example", None) for month in months),
        measured(202512, "http://www.a.example"),
        measured(202512, "https://a.example:8443"),
        measured(202512, "http://"),
    )
    registry_df = registry_of(
        *[site(" HTTPS://WWW.A.example/")] * 2,
        site("a.example", is_active=None),
        site("http://www.a.example"),
        site("https://"),
    )
    assert_rows(
        identity.origin_variant_matches(registry_df, source_df),
        (" HTTPS://WWW.A.example/", "https://a.example", 2, 202601, False),
        (" HTTPS://WWW.A.example/", "http://www.a.example", 1, 202512, True),
    )


def test_continuity_reports_missing_months_and_returning_sites(fact_of):
    fact_df = fact_of(
        *[measured(202511, "a", None)] * 2,
        *(measured(202511, "b"), measured(202601, "a"), measured(202601, "c")),
    )
    assert_rows(
        quality.month_continuity(fact_df),
        (202511, 3, 2, False, 2, 0, 0),
        (202512, 0, 0, True, 0, 0, 2),
        (202601, 2, 2, False, 1, 1, 0),
    )


def test_histogram_ten_percent_tolerance_is_inclusive(fact_of):
    def make_row(origin, poor, density):
        buckets = {"fast_lcp": 0.1, "avg_lcp": 0.1, "slow_lcp": poor}
        return measured(
            202601, origin, **buckets, phonedensity=density, desktopdensity=0.5
        )

    fact_df = fact_of(
        *(
            make_row("lowest", 0.07, 0.3),
            make_row("highest", 0.13, 0.3),
            measured(202601, "unmeasured"),
        ),
        *[make_row("over", 0.1301, 0.3)] * 2,
        *(make_row("partial", None, None), make_row("weightless", 0.1, 0.0)),
    )
    assert_rows(
        quality.distribution_violations(fact_df).drop("yyyymm", "device"),
        *[("over", "lcp", "out_of_range", 0.3301, 0.3)] * 2,
        ("partial", "lcp", "incomplete", None, None),
        ("weightless", "lcp", "no_density", 0.3, 0.0),
    )


def test_reconciliation_reports_first_applicable_finding(
    fact_of, source_of, registry_of
):
    matching = measured(202601, "agrees", None)
    duplicated = measured(202601, "doubled", lcp=1)
    fact_df = fact_of(
        matching,
        duplicated,
        measured(202601, "restated", lcp=1),
        measured(202601, "off"),
    )
    source_df = source_of(
        *(matching, duplicated, measured(202601, "off")),
        *(measured(month, "new") for month in (202601, 202602)),
        *[measured(202601, "restated", lcp=2)] * 2,
    )
    active = map(site, ("agrees", "doubled", "doubled", "restated", "new"))
    assert_rows(
        quality.fact_source_reconcile(
            fact_df, source_df, registry_of(*active, site("off", None, False))
        ),
        (202601, "doubled", "phone", "count_differs", 1, 2),
        (202601, "restated", "phone", "restated", 1, 2),
        (202601, "off", "phone", "surplus", 1, 0),
        (202601, "new", "phone", "missing", 0, 1),
    )


def test_uncovered_sites_include_reason(fact_of, source_of, registry_of):
    fact_df = fact_of(
        measured(202601, "covered", None), measured(202510, "a"), measured(202510, "b")
    )
    source_df = source_of(
        measured(202601, "a"), *(measured(202602, origin) for origin in "abc")
    )
    registry_df = registry_of(
        *map(site, ["covered", *"abcdd"]), site("off", is_active=None)
    )
    assert_rows(
        quality.uncovered_sites(registry_df, fact_df, source_df),
        ("a", 202510, 202602, "not_extracted"),
        ("b", 202510, 202602, "lapsed"),
        ("c", None, 202602, "upcoming"),
        ("d", None, None, "never_seen"),
    )


@pytest.fixture(scope="module")
def jobs(spark):
    terabyte = 1024**4
    rows = [
        (1, datetime(2026, 1, 1, tzinfo=UTC), "extract", "all", terabyte),
        *[
            (
                2,
                datetime(2026, 1, 31, 23, 59, tzinfo=UTC),
                "extract",
                "all",
                3 * terabyte,
            )
        ]
        * 2,
        (3, datetime(2026, 3, 1, tzinfo=UTC), "overview", "trend", terabyte // 4),
        (4, datetime(2026, 3, 2, tzinfo=UTC), "overview", "trend", 0),
        (5, datetime(2026, 3, 2, tzinfo=UTC), "overview", "brands", terabyte // 4),
        (6, datetime(2026, 3, 3, tzinfo=UTC), None, None, None),
    ]
    return make_df(
        spark, schemas.JOB_LOG, (dict(zip(schemas.JOB_LOG.names, row)) for row in rows)
    )


def test_monthly_bill_charges_only_above_one_terabyte_free_tier(jobs):
    assert_rows(
        usage.monthly_scan_bill(jobs),
        (202601, 2, 4.0, 18.75, date(2026, 1, 31)),
        (202603, 4, 0.5, 0.0, None),
    )


def test_each_cost_rollup_level_sums_to_total(jobs):
    assert_rows(
        usage.scan_cost_by_panel(jobs),
        ("panel", "extract", "all", 2, 4.0, 25.0),
        ("panel", "overview", "trend", 2, 0.25, 1.5625),
        ("panel", "overview", "brands", 1, 0.25, 1.5625),
        ("panel", None, None, 1, 0.0, 0.0),
        ("workload", "extract", None, 2, 4.0, 25.0),
        ("workload", "overview", None, 3, 0.5, 3.125),
        ("workload", None, None, 1, 0.0, 0.0),
        ("total", None, None, 6, 4.5, 28.125),
    )


def test_cost_projection_excludes_cached_runs_and_duplicates(jobs):
    assert_rows(
        usage.scan_cost_projection(jobs),
        ("extraction", 2.0, 12.5),
        ("backfill", 48.0, 300.0),
        ("page_load", 0.5, 3.125),
        ("dashboards_per_day", 25.0, 156.25),
        ("dashboards_per_month", 750.0, 4687.5),
        ("total_per_month", 752.0, 4700.0),
    )
