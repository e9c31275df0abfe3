"""Precompute the three dashboards so that viewers never scan the fact table.

Each job writes its panels to ``dashboards/<dashboard>/<panel>`` in the warehouse, overwriting
the previous run's output, and returns the stored panels keyed by name.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetvitals.metrics import DEVICES
from fleetvitals.operators import fleet, rankings, sites
from fleetvitals.operators.joins import lookup_join
from fleetvitals.operators.slices import (
    latest_month_per_site,
    filter_origin,
    resolve_month,
)
from fleetvitals.session import checkpoint, run_concurrently
from fleetvitals.sources.warehouse import Warehouse


def refresh_fleet_overview(
    warehouse: Warehouse,
    fact: DataFrame,
    registry: DataFrame,
    devices: Sequence[str] = DEVICES,
    month: int | None = None,
) -> dict[str, DataFrame]:
    """Publish the headline metrics, device and brand breakdowns, and pass rate and p75 trends."""
    month = resolve_month(fact, month)
    return warehouse.publish_all(
        "dashboards/fleet_overview",
        pass_rate_trend=lambda: fleet.pass_rate_trend(fact, devices),
        fleet_p75_trend=lambda: fleet.fleet_p75_trend(fact, devices=devices),
        headline=lambda: fleet.headline(fact, registry, month, devices),
        pass_rate_by_device=lambda: fleet.pass_rate_by_device(fact, month, devices),
        pass_rate_by_brand=lambda: fleet.pass_rate_by_brand(fact, month, devices),
    )


def refresh_worst_offenders(
    warehouse: Warehouse,
    fact: DataFrame,
    devices: Sequence[str] = DEVICES,
    month: int | None = None,
) -> dict[str, DataFrame]:
    """Publish the 25 worst rows per core metric and the fleet's page load distribution."""
    month = resolve_month(fact, month)
    return warehouse.publish_all(
        "dashboards/worst_offenders",
        worst_sites=lambda: rankings.worst_sites(fact, month, devices),
        fleet_distribution=lambda: fleet.fleet_distribution(fact, month, devices),
    )


def refresh_site_drilldown(
    warehouse: Warehouse,
    fact: DataFrame,
    origin: str | None = None,
    devices: Sequence[str] = DEVICES,
) -> dict[str, DataFrame]:
    """Publish attributes, status, trends and breakdowns for all sites, or only for ``origin``.

    A single-site run writes to a separate dashboard and leaves the fleet-wide panels unchanged.
    """
    output_dir = (
        "dashboards/site_drilldown" if origin is None else "dashboards/single_site"
    )

    def publish_history_panels() -> dict[str, DataFrame]:
        return warehouse.publish_all(
            output_dir,
            site_p75_trend=lambda: sites.site_p75_trend(fact, origin, devices),
            site_distribution_trend=lambda: sites.site_distribution_trend(
                fact, origin, devices
            ),
        )

    def publish_latest_panels() -> dict[str, DataFrame]:
        site_df = filter_origin(fact, origin).select(*sites.LATEST_MONTH_COLUMNS)
        latest_df = checkpoint(
            lookup_join(
                site_df, checkpoint(latest_month_per_site(site_df)), "yyyymm", "origin"
            )
        )
        return warehouse.publish_all(
            output_dir,
            site_overview=lambda: sites.site_overview(latest_df, origin, devices),
            site_device_breakdown=lambda: sites.site_device_breakdown(
                latest_df, origin
            ),
            site_navigation_mix=lambda: sites.site_navigation_mix(
                latest_df, origin, devices
            ),
        )

    history_panels, latest_panels = run_concurrently(
        warehouse.spark, publish_history_panels, publish_latest_panels
    )
    return history_panels | latest_panels
