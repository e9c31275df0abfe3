"""Read-only analyses available through ``fleetvitals analyse``, keyed by name."""

from fleetvitals.models import failure_risk, lcp_causes, outlook, segments, trends
from fleetvitals.operators import (
    changes,
    cohorts,
    fleet,
    history,
    identity,
    quality,
    rankings,
    ratings,
    registry,
    releases,
    scorecard,
    sites,
    triage,
    usage,
    web,
)

ANALYSES = {
    analysis.__name__: analysis
    for analysis in (
        fleet.pass_rates,
        fleet.site_pass_fail,
        fleet.coverage,
        fleet.pass_rate_by_device,
        fleet.pass_rate_by_brand,
        fleet.pass_rate_trend,
        fleet.fleet_p75_trend,
        fleet.fleet_distribution,
        fleet.load_summary,
        scorecard.fleet_summary,
        scorecard.fleet_scorecard,
        ratings.metric_ratings,
        ratings.normalized_buckets,
        changes.month_pairs,
        changes.regressions,
        changes.improvements,
        changes.largest_increases,
        changes.change_digest,
        rankings.worst_sites,
        rankings.worst_per_metric,
        rankings.worst_ranks,
        rankings.worst_sites_per_group,
        triage.regression_hotspots,
        triage.pass_rate_what_if,
        sites.site_overview,
        sites.site_history,
        sites.site_p75_trend,
        sites.site_distribution_trend,
        sites.site_device_breakdown,
        sites.site_navigation_mix,
        sites.sites_with_navigation,
        sites.traffic_weighted_experience,
        history.rating_transitions,
        history.pass_rate_change_breakdown,
        history.platform_upgrade_impact,
        history.failing_streaks,
        history.regression_recovery,
        history.site_lcp_spikes,
        history.site_attribute_history,
        cohorts.region_summary,
        cohorts.group_scorecard,
        cohorts.pass_rate_by_tag,
        web.fleet_vs_web_benchmark,
        web.site_web_percentile,
        web.approx_metric_quantiles,
        registry.registry_issues,
        registry.clean_site_list,
        registry.registry_diff,
        identity.origin_variant_matches,
        identity.dealer_site_clusters,
        quality.month_continuity,
        quality.distribution_violations,
        quality.fact_source_reconcile,
        quality.stale_attributes,
        quality.uncovered_sites,
        quality.repeated_keys,
        releases.release_drift,
        releases.release_faults,
        usage.scan_cost,
        usage.monthly_scan_bill,
        usage.scan_cost_by_panel,
        usage.scan_cost_projection,
        trends.mix_adjusted_lcp_trend,
        trends.site_lcp_forecast,
        trends.lcp_level_shifts,
        outlook.rating_outlook,
        lcp_causes.lcp_driver_model,
        segments.site_profile_segments,
        failure_risk.backtest_failure_risk,
        failure_risk.failure_watchlist,
    )
}
