"""Tests for the history and cohort analyses against hand-computed results."""

from fleetvitals.models import outlook, trends
from fleetvitals.operators import cohorts, history, rankings, web
from tests.builders import assert_rows, measured, site

PASSING = {"lcp": 2500, "inp": 200, "cls": 0.1}


def series(origin, lcp_by_month, **kwargs):
    """Build one measurement row for each month in ``lcp_by_month``."""
    return [
        measured(month, origin, lcp=lcp, **kwargs)
        for month, lcp in lcp_by_month.items()
    ]


def test_rating_transitions_use_mean_and_skip_gaps(fact_of):
    fact_df = fact_of(
        *series("a", {202512: 2000, 202601: 4001}),
        *series("a", {202512: 3000}),
        *series("b", {202512: 1, 202601: None}),
        *series("gap", {202511: 1, 202601: 1}),
    )
    assert_rows(
        history.rating_transitions(fact_df),
        (202601, "lcp", "good", "poor", 1, 0.5),
        (202601, "lcp", "good", "unknown", 1, 0.5),
        (202601, "inp", "unknown", "unknown", 2, 1.0),
        (202601, "cls", "unknown", "unknown", 2, 1.0),
    )


def test_pass_rate_change_is_broken_down_by_cohort(fact_of):
    fact_df = fact_of(
        measured(202510, "before a gap", **PASSING),
        measured(202512, "stays", None),
        measured(202601, "stays", None, **PASSING),
        *[measured(202512, "leaves", **PASSING)] * 3,
        measured(202601, "joins", lcp=1),
    )
    assert_rows(
        history.pass_rate_change_breakdown(fact_df),
        (202601, "stayed", 1, 0, 1, 1, 50.0),
        (202601, "joined", 0, 0, 1, 0, 0.0),
        (202601, "left", 3, 3, 0, 0, -75.0),
    )


def test_upgrade_impact_compares_versions_as_strings(fact_of):
    fact_df = fact_of(
        *series("a", {202512: 1000}, platform_version="6.1") * 2,
        *series("a", {202512: 4000}, platform_version=""),
        *series("a", {202601: 1500}, platform_version="6.10"),
        *series(
            "b",
            {202510: 1, 202512: 100, 202601: 200, 202602: None},
            platform_version="6.1",
        ),
        *series("unversioned", {202512: 1, 202601: 1}),
    )
    assert_rows(
        history.platform_upgrade_impact(fact_df),
        ("6.1", "6.10", "lcp", 1, 2000.0, 1500.0),
        ("6.1", "6.1", "lcp", 1, 100.0, 200.0),
    )


def test_regression_requires_consecutive_months_but_recovery_does_not(fact_of):
    fact_df = fact_of(
        *series("a", {202510: 2500, 202511: 4001, 202512: None}),
        *series("a", {202601: 3000, 202603: 1, 202604: 5000}),
        *series("a", {202511: 1}),
        *series("gap", {202510: 1, 202512: 9000}),
    )
    assert_rows(
        history.regression_recovery(fact_df),
        ("a", "phone", "lcp", 202511, 2500.0, 4001.0, 202603, 4),
        ("a", "phone", "lcp", 202604, 1.0, 5000.0, None, None),
    )


def test_spike_must_strictly_exceed_rolling_median_threshold(fact_of):
    fact_df = fact_of(
        *series("a", {202501: 9, 202502: 90, 202503: 100, 202504: 110, 202505: None})
        * 2,
        *series("a", {202507: 120, 202508: 158}),
        *series("on the limit", {202501: 100, 202502: 100, 202503: 100, 202504: 150}),
        *series("too few", {202401: 100, 202502: 100, 202503: 100, 202504: 900}),
    )
    assert_rows(
        history.site_lcp_spikes(fact_df), ("a", "phone", 202508, 158.0, 105.0, 4)
    )


def test_attribute_periods_span_gaps_and_distinguish_null_from_empty(fact_of):
    months = (202501, 202503, 202504, 202504, 202504, 202505)
    monthly_names = zip(months, (None, None, "", "Z", None, None))
    fact_df = fact_of(
        *(measured(month, "a", None, dealer_name=name) for month, name in monthly_names)
    )
    periods_df = history.site_attribute_history(fact_df)
    assert_rows(
        periods_df.select("valid_from", "valid_to", "months_seen", "dealer_name"),
        (202501, 202504, 2, None),
        (202504, 202505, 1, ""),
        (202505, None, 1, None),
    )


def test_forecast_accounts_for_missing_months(fact_of):
    linear_trend = {
        202507: 100,
        202508: 200,
        202509: None,
        202510: 400,
        202512: 600,
        202601: 700,
    }
    fact_df = fact_of(
        *series("a", linear_trend | {202602: 700}),
        *series("a", {202602: 900}),
        *series("too short", linear_trend | {202507: None, 202602: 1}),
        *series("not current", linear_trend | {202506: 0}),
    )
    assert_rows(
        trends.site_lcp_forecast(fact_df), ("a", "phone", 6, 800.0, 800.0, 900.0)
    )


def test_outlook_applies_past_transitions_and_defaults_to_same_rating(fact_of):
    fact_df = fact_of(
        *series("a", {202512: 1, 202601: 2500}) * 2,
        *series("b", {202512: 1, 202601: 4001}),
        *series("gap", {202510: 9000, 202512: 1, 202601: None}),
    )
    expected = (("lcp", n, 0.5 ** (n + 1), 0.0, 1 - 0.5 ** (n + 1)) for n in range(13))
    assert_rows(outlook.rating_outlook(fact_df), *expected)


def test_worst_sites_returns_five_per_group_and_breaks_ties_by_origin(fact_of):
    origin_lcps = [*zip("gfedcb", [5] * 6), ("g", 9), ("g", 9), ("a", None)]
    fact_df = fact_of(
        *(
            measured(202601, origin, lcp=lcp, dealer_group="G")
            for origin, lcp in origin_lcps
        ),
        *(
            measured(202601, "loner", lcp=99, dealer_group=group)
            for group in ("", None)
        ),
    )
    ranked_sites = enumerate(
        [("g", 9.0), ("b", 5.0), ("c", 5.0), ("d", 5.0), ("e", 5.0)], start=1
    )
    expected = ((202601, "G", "lcp", rank, *entry) for rank, entry in ranked_sites)
    assert_rows(rankings.worst_sites_per_group(fact_df), *expected)


def test_groups_with_equal_pass_rates_share_rank(fact_of):
    fact_df = fact_of(
        measured(202511, "b", dealer_group="B", **PASSING),
        measured(202512, "a", dealer_group="A"),
        *[measured(202601, "a", dealer_group="A", **PASSING)] * 2,
        *[measured(202601, "a2", lcp=1000, dealer_group="A")] * 2,
        measured(202601, "b", dealer_group="B", **PASSING),
        measured(202601, "b", "tablet", dealer_group="B"),
        measured(202601, "c", dealer_group="C"),
    )
    assert_rows(
        cohorts.group_scorecard(fact_df).filter("yyyymm = 202601"),
        (202601, "A", 4, 2, 50.0, 0.0, 1750.0, 1),
        (202601, "B", 2, 1, 50.0, None, 2500.0, 1),
        (202601, "C", 1, 1, 0.0, None, None, 3),
    )


def test_group_scorecard_handles_nulls_duplicates_and_empty_input(fact_of):
    fact_df = fact_of(
        *[measured(202512, None, dealer_group="A", **PASSING)] * 2,
        measured(202512, "a", lcp=9000, dealer_group="A"),
        measured(202601, "a", dealer_group="A"),
        measured(202601, "a", None, dealer_group="A", **PASSING),
        measured(None, "a", dealer_group="A", **PASSING),
        *(
            measured(202601, "a", dealer_group=group, **PASSING)
            for group in (None, "", " ")
        ),
    )
    assert_rows(
        cohorts.group_scorecard(fact_df),
        (202512, "A", 3, 2, 66.7, None, 2500.0, 1),
        (202601, "A", 1, 1, 0.0, 66.7, None, 2),
        (202601, " ", 1, 1, 100.0, None, 2500.0, 1),
    )
    assert_rows(cohorts.group_scorecard(fact_of()))


def test_pass_rate_by_tag_counts_each_row_once_per_tag(fact_of, registry_of):
    fact_df = fact_of(
        *[measured(202601, "a", **PASSING)] * 2, *(measured(202601, o) for o in "bc")
    )
    registry_df = registry_of(
        site("a", tags="x, x,,X"),
        site("a", tags="x"),
        site("b", tags=" x "),
        site("b", tags=None),
        site("c", is_active=None, tags="x"),
    )
    assert_rows(
        cohorts.pass_rate_by_tag(fact_df, registry_df),
        ("x", 202601, 3, 2, 66.7),
        ("X", 202601, 2, 1, 100.0),
    )


def test_fleet_vs_web_benchmark_does_not_double_count(source_of, registry_of):
    source_df = source_of(
        measured(202601, "a", **PASSING),
        measured(202601, "a", lcp=2501, cls=0.101),
        measured(202601, "off", lcp=10),
        measured(202601, "web", rank=1000),
        measured(202601, "web", None, lcp=1),
    )
    registry_df = registry_of(site("a"), site("a"), site("off", is_active=False))
    assert_rows(
        web.fleet_vs_web_benchmark(source_df, registry_df),
        (202601, "phone", None, True, 2, 1, 50.0, 2501.0, 200.0, 0.101),
        (202601, "phone", None, False, 1, 1, 0.0, 10.0, None, None),
        (202601, "phone", 1000, False, 1, 1, 0.0, None, None, None),
    )


def test_web_percentile_assigns_same_rank_to_ties(source_of, registry_of):
    origin_lcps = [
        ("a", 100),
        ("a", 300),
        ("tied", 200),
        ("fast", 1),
        ("slow", 900),
        ("blank", None),
    ]
    source_df = source_of(
        *(measured(202601, origin, lcp=lcp) for origin, lcp in origin_lcps),
        measured(202512, "x", lcp=1),
    )
    registry_df = registry_of(site("a"), site("a"), site("slow"), site("blank"))
    assert_rows(
        web.site_web_percentile(source_df, registry_df),
        ("a", "phone", 200.0, 4, 2, 25.0),
        ("slow", "phone", 900.0, 4, 4, 0.0),
    )
