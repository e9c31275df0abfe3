"""Read-only queries, each taking a Spark session and a snapshot folder.

The ``sql`` folder next to this module contains equivalent DuckDB queries with the same names.
The tests compare the results of the two implementations.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetvitals.operators import (
    changes,
    checks,
    cohorts,
    document,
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
from fleetvitals.sources.snapshot import (
    SNAPSHOT_TIME,
    read_fact,
    read_job_log,
    read_registry,
    read_site_list,
    read_source,
    read_staged_releases,
)

# Fleet metrics


def pass_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the percentage of rows rated good on each metric in the latest month."""
    return fleet.pass_rates(read_fact(spark, folder))


def site_pass_fail(spark: SparkSession, folder: str) -> DataFrame:
    """Count passing and failing sites in the latest month, using their means across devices."""
    return fleet.site_pass_fail(read_fact(spark, folder))


def coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the number of sites with data in the latest month to the active registry rows."""
    return fleet.coverage(read_fact(spark, folder), read_registry(spark, folder))


def pass_rate_by_device(spark: SparkSession, folder: str) -> DataFrame:
    """Return site counts, core pass rates and mean p75 per device for the latest month."""
    return fleet.pass_rate_by_device(read_fact(spark, folder))


def pass_rate_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return core pass rates by month."""
    return fleet.pass_rate_trend(read_fact(spark, folder))


def fleet_p75_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean p75 of each metric by month."""
    return fleet.fleet_p75_trend(read_fact(spark, folder))


def pass_rate_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Return core pass rates per vehicle brand for the latest month."""
    return fleet.pass_rate_by_brand(read_fact(spark, folder))


def fleet_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean share of page loads in each rating bucket for the latest month."""
    return fleet.fleet_distribution(read_fact(spark, folder))


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return row counts and mean p75 per device for the most recently loaded month."""
    return fleet.load_summary(read_fact(spark, folder))


def fleet_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row of coverage, rates and means, with month-over-month deltas."""
    return scorecard.fleet_summary(
        read_fact(spark, folder), read_registry(spark, folder)
    )


def monthly_report_document(spark: SparkSession, folder: str) -> DataFrame:
    """Build the latest month's report as a single JSON document."""
    return document.build_report_document(
        read_fact(spark, folder), read_registry(spark, folder)
    )


def metric_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ratings, pass flags and overall status of each fact row."""
    return ratings.metric_ratings(read_fact(spark, folder))


def normalized_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize each fact row's histogram buckets to proportions."""
    return ratings.normalized_buckets(read_fact(spark, folder))


# Changes and rankings


def month_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest and previous month's core values for each site and device."""
    return changes.month_pairs(read_fact(spark, folder))


def regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Return month-over-month good-to-poor regressions and the ten largest LCP increases."""
    return changes.regressions(read_fact(spark, folder))


def improvements(spark: SparkSession, folder: str) -> DataFrame:
    """Return month-over-month poor-to-good improvements."""
    return changes.improvements(read_fact(spark, folder))


def largest_increases(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten largest month-over-month LCP increases."""
    return changes.largest_increases(read_fact(spark, folder))


def change_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the month's changes as counts with a few text examples."""
    return changes.change_digest(read_fact(spark, folder))


def worst_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows among the five worst on any core metric, with all three ranks."""
    return rankings.worst_ranks(read_fact(spark, folder))


def worst_per_metric(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five worst rows for each core metric."""
    return rankings.worst_per_metric(read_fact(spark, folder))


def worst_sites_per_group(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five worst sites per dealer group, core metric and month."""
    return rankings.worst_sites_per_group(read_fact(spark, folder))


def regression_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Find the devices, groups, locations and versions where the month's new failures cluster."""
    return triage.regression_hotspots(read_fact(spark, folder))


def pass_rate_what_if(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate the pass rate after a fleet-wide improvement in each core metric."""
    return triage.pass_rate_what_if(read_fact(spark, folder))


# Site drill-down


def site_info(spark: SparkSession, folder: str) -> DataFrame:
    """Return each site's attributes as of its latest month."""
    return sites.site_info(read_fact(spark, folder))


def site_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each site's mean core p75 values for its latest month."""
    return sites.site_status(read_fact(spark, folder))


def site_p75_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each site's monthly p75 per metric."""
    return sites.site_p75_trend(read_fact(spark, folder))


def site_distribution_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each site's monthly share of page loads per rating bucket."""
    return sites.site_distribution_trend(read_fact(spark, folder))


def traffic_weighted_experience(spark: SparkSession, folder: str) -> DataFrame:
    """Return each site's monthly page load distribution, weighted by device traffic."""
    return sites.traffic_weighted_experience(read_fact(spark, folder))


def site_device_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Return each site's five p75 values per device for its latest month."""
    return sites.site_device_breakdown(read_fact(spark, folder))


def site_navigation_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Break down page loads by navigation type for sites with navigation data."""
    return sites.site_navigation_mix(read_fact(spark, folder))


def sites_with_navigation(spark: SparkSession, folder: str) -> DataFrame:
    """Return ten rows with navigation data as a starting point for a drill-down."""
    return sites.sites_with_navigation(read_fact(spark, folder))


def site_history_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full history of the site with the worst LCP in the latest month."""
    return sites.site_history(read_fact(spark, folder))


# History and cohorts


def rating_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly transitions between the good, needs improvement and poor ratings."""
    return history.rating_transitions(read_fact(spark, folder))


def pass_rate_change_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each month's pass rate change by retained, new and dropped sites."""
    return history.pass_rate_change_breakdown(read_fact(spark, folder))


def platform_upgrade_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compare core metrics before and after each platform version change."""
    return history.platform_upgrade_impact(read_fact(spark, folder))


def failing_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find sites that failed for three or more consecutive months."""
    return history.failing_streaks(read_fact(spark, folder))


def regression_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Return every historical regression and when the site recovered to a good rating."""
    return history.regression_recovery(read_fact(spark, folder))


def site_lcp_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find months in which a site's LCP was far above its recent baseline."""
    return history.site_lcp_spikes(read_fact(spark, folder))


def site_attribute_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validity periods of each site's name, group, brand, location and version."""
    return history.site_attribute_history(read_fact(spark, folder))


def group_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return each dealer group's monthly pass rate, median LCP and rank."""
    return cohorts.group_scorecard(read_fact(spark, folder))


def pass_rate_by_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly site pass rate per registry tag."""
    return cohorts.pass_rate_by_tag(
        read_fact(spark, folder), read_registry(spark, folder)
    )


# Web benchmarks


def fleet_vs_web_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark the fleet against other sites of similar popularity, per month and device."""
    return web.fleet_vs_web_benchmark(
        read_source(spark, folder), read_registry(spark, folder)
    )


def site_web_percentile(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each active site's LCP against all web origins."""
    return web.site_web_percentile(
        read_source(spark, folder), read_registry(spark, folder)
    )


def approx_metric_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate percentiles of each metric across the web."""
    return web.approx_metric_quantiles(read_source(spark, folder))


# Registry


def registry_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Report blank, non-HTTPS and duplicate origins in the staged site list."""
    return registry.registry_issues(read_site_list(spark, folder))


def clean_site_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staged site list as it would be loaded, with source line numbers."""
    return registry.clean_site_list(read_site_list(spark, folder))


def registry_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sites that loading the staged list would add, remove or change."""
    return registry.registry_diff(
        read_site_list(spark, folder), read_registry(spark, folder)
    )


def origin_variant_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Find origin variants in the source for active sites that have no exact match."""
    return identity.origin_variant_matches(
        read_registry(spark, folder), read_source(spark, folder)
    )


def dealer_site_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster registry entries by dealership."""
    return identity.dealer_site_clusters(read_registry(spark, folder))


# Data quality


def check_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Return the registry's total and active row counts, with a check status."""
    return checks.check_registry(read_registry(spark, folder))


def month_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows and distinct sites per stored month."""
    return checks.month_inventory(read_fact(spark, folder))


def check_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Report fact rows with a null key or device, with a check status."""
    return checks.check_nulls(read_fact(spark, folder))


def check_distributions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each metric's mean ratio of bucket sum to traffic share, with a check status."""
    return checks.check_distributions(read_fact(spark, folder))


def month_continuity(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows and sites per calendar month, reporting gaps and site churn."""
    return quality.month_continuity(read_fact(spark, folder))


def distribution_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the individual rows whose histogram buckets do not sum to the expected total."""
    return quality.distribution_violations(read_fact(spark, folder))


def fact_source_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile stored months against a fresh extraction and return the differences."""
    return quality.fact_source_reconcile(
        read_fact(spark, folder),
        read_source(spark, folder),
        read_registry(spark, folder),
    )


def stale_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per month, rows whose denormalized site attributes no longer match the registry."""
    return quality.stale_attributes(
        read_fact(spark, folder), read_registry(spark, folder)
    )


def release_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source release's drift from the previous release, with a check status."""
    return releases.release_drift(read_source(spark, folder))


def release_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Detect and classify faults in the staged releases."""
    return releases.release_faults(read_staged_releases(spark, folder))


def uncovered_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Return the active sites missing from the latest month, with the reason for each."""
    return quality.uncovered_sites(
        read_registry(spark, folder),
        read_fact(spark, folder),
        read_source(spark, folder),
    )


# Query cost


def scan_cost(
    spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the terabytes scanned in the 30 days before ``as_of`` and their cost."""
    return usage.scan_cost(read_job_log(spark, folder), as_of)


def monthly_scan_bill(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly scan cost after deducting the free tier."""
    return usage.monthly_scan_bill(read_job_log(spark, folder))


def scan_cost_by_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Return the scan cost per panel and workload, with a grand total."""
    return usage.scan_cost_by_panel(read_job_log(spark, folder))


def scan_cost_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the cost of an extraction, a two-year backfill and fifty page loads a day."""
    return usage.scan_cost_projection(read_job_log(spark, folder))
