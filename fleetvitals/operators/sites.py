"""Site-level drill-down queries. With ``origin=None``, all sites are computed in one job."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from fleetvitals.functions import exact, vitals
from fleetvitals.functions.months import month_start
from fleetvitals.metrics import (
    ALL_P75_COLUMNS,
    CORE_METRICS,
    DEVICES,
    LCP,
    METRICS,
    RATINGS,
    Metric,
)
from fleetvitals.operators.fleet import p75_trend
from fleetvitals.operators.series import device_column_names, pivot_by_device
from fleetvitals.operators.skew import ascending, first_per_group
from fleetvitals.operators.slices import (
    filter_month,
    filter_origin,
    filter_site_latest_month,
    slice_fact,
)
from fleetvitals.schemas import FACT_KEY, NAVIGATION_TYPES

INFO_COLUMNS = ("dealer_name", "oem_brand", "state", "platform_version")
DISPLAYED_NAVIGATION_TYPES = tuple(
    kind for kind in NAVIGATION_TYPES if kind != "restore"
)

# All columns required by the latest-month site panels.
LATEST_MONTH_COLUMNS = (
    *FACT_KEY,
    *INFO_COLUMNS,
    *ALL_P75_COLUMNS,
    *(f"nav_{kind}" for kind in DISPLAYED_NAVIGATION_TYPES),
)


def site_info(fact: DataFrame, origin: str | None = None) -> DataFrame:
    """Return each site's latest month and the attribute snapshot from one row of that month."""
    site_df = filter_origin(fact, origin).select("origin", "yyyymm", *INFO_COLUMNS)
    return first_per_group(
        site_df, ["origin"], [desc("yyyymm"), *ascending(*INFO_COLUMNS)]
    )


def site_status(
    fact: DataFrame, origin: str | None = None, devices: Sequence[str] = DEVICES
) -> DataFrame:
    """Return each site's mean core p75 in its latest month; null if no selected device has data."""
    masked_p75 = {
        m.p75: when(col("device").isin(list(devices)), col(m.p75)) for m in CORE_METRICS
    }
    means = (
        vitals.mean_p75(m).alias(f"{m.p75}_{m.unit}" if m.unit else m.p75)
        for m in CORE_METRICS
    )
    monthly_df = fact.withColumns(masked_p75).groupBy("origin", "yyyymm").agg(*means)
    return filter_site_latest_month(monthly_df, origin).drop("yyyymm")


def site_overview(
    fact: DataFrame, origin: str | None = None, devices: Sequence[str] = DEVICES
) -> DataFrame:
    """Join ``site_info`` and ``site_status`` on ``origin``."""
    return site_info(fact, origin).join(site_status(fact, origin, devices), "origin")


def site_p75_trend(
    fact: DataFrame,
    origin: str | None = None,
    devices: Sequence[str] = DEVICES,
    metrics: Sequence[Metric] = METRICS,
) -> DataFrame:
    """Return the mean p75 across devices per site, metric and month."""
    return p75_trend(
        slice_fact(fact, devices=devices, origin=origin), ["origin"], metrics
    )


def site_distribution_trend(
    fact: DataFrame,
    origin: str | None = None,
    devices: Sequence[str] = DEVICES,
    metrics: Sequence[Metric] = CORE_METRICS,
) -> DataFrame:
    """Return the mean percentage of page loads by rating per site, metric and measured month."""

    def share_aggregates(metric: Metric) -> dict[str, Column]:
        return {"measured": count(metric.buckets[0]) > 0, **vitals.mean_shares(metric)}

    return (
        slice_fact(fact, devices=devices, origin=origin)
        .groupBy("origin", "yyyymm")
        .agg(
            month_start(col("yyyymm")).alias("time"),
            vitals.unpivot_metrics(metrics, share_aggregates),
        )
        .filter("measured")
        .select("origin", "metric", "time", "good", "needs_improvement", "poor")
    )


def traffic_weighted_experience(
    fact: DataFrame, origin: str | None = None, devices: Sequence[str] = DEVICES
) -> DataFrame:
    """Return the percentage of all page loads in each rating per site, month and core metric.

    Bucket values already include each device's traffic share, so summing them across devices
    weights each device by its actual visits. Duplicate rows for a device are averaged first.
    """
    device_cols = device_column_names(devices)
    bucket_means = {
        bucket: avg(when(isnotnull(sum(map(col, metric.buckets))), exact.units(bucket)))
        for metric in CORE_METRICS
        for bucket in metric.buckets
    }

    def sum_across_devices(metric: Metric) -> dict[str, Column]:
        device_count_sql = " + ".join(
            f"bigint(isnotnull({c}.{metric.buckets[0]}))" for c in device_cols.values()
        )
        rating_totals = {
            rating: expr(
                " + ".join(f"coalesce({c}.{bucket}, 0)" for c in device_cols.values())
            )
            for rating, bucket in zip(RATINGS, metric.buckets)
        }
        return {"devices": expr(device_count_sql), **rating_totals}

    total = sum(map(col, RATINGS))
    return (
        pivot_by_device(filter_origin(fact, origin), device_cols, **bucket_means)
        .select(
            "origin", "yyyymm", vitals.unpivot_metrics(CORE_METRICS, sum_across_devices)
        )
        .filter(total > 0)
        .withColumns({rating: col(rating) * 100 / total for rating in RATINGS})
    )


def site_device_breakdown(fact: DataFrame, origin: str | None = None) -> DataFrame:
    """Return the five p75 values per site and device for the site's latest month."""
    # Pivot the standard devices so that they shuffle as a single row per site and month.
    device = col("device")
    nonstandard_device = when(~device.isin(list(DEVICES)), device)

    def p75_struct(matches_device: Column) -> Column:
        means = (
            exact.round_half_up(
                exact.mean(when(matches_device, col(m.p75))), m.panel_decimals
            ).alias(m.p75)
            for m in METRICS
        )
        return when(bool_or(matches_device), struct(*means))

    monthly_df = fact.groupBy(
        "origin", "yyyymm", nonstandard_device.alias("unusual")
    ).agg(
        array(
            *(p75_struct(device == name) for name in (*DEVICES, nonstandard_device))
        ).alias("figures")
    )
    device_names = array(*map(lit, DEVICES), "unusual").alias("device")
    return (
        filter_site_latest_month(monthly_df, origin)
        .select("origin", "yyyymm", inline(arrays_zip(device_names, "figures")))
        .filter("figures IS NOT NULL")
        .select("origin", "device", "yyyymm", "figures.*")
    )


def site_navigation_mix(
    fact: DataFrame, origin: str | None = None, devices: Sequence[str] = DEVICES
) -> DataFrame:
    """Return the latest-month percentage of page loads by navigation type per site with data."""

    def navigation_total(kind: str) -> Column:
        selected_units = when(
            col("device").isin(list(devices)), exact.units(f"nav_{kind}")
        )
        return coalesce(F.sum(selected_units), lit(0.0)).alias(kind)

    total = sum(map(col, DISPLAYED_NAVIGATION_TYPES))
    shares = {
        kind: {"share": col(kind) * 100 / total} for kind in DISPLAYED_NAVIGATION_TYPES
    }
    monthly_df = fact.groupBy("origin", "yyyymm").agg(
        *map(navigation_total, DISPLAYED_NAVIGATION_TYPES)
    )
    return (
        filter_site_latest_month(monthly_df, origin)
        .filter(total > 0)
        .select("origin", "yyyymm", vitals.unpivot("nav_type", shares))
        .select("origin", "nav_type", "yyyymm", "share")
    )


def sites_with_navigation(fact: DataFrame, k: int = 10) -> DataFrame:
    """Return the origins of the first ``k`` rows with navigation data, which few sites have."""
    return (
        slice_fact(fact, not_null=["nav_navigate"])
        .select("origin")
        .orderBy("origin")
        .limit(k)
    )


def site_history(
    fact: DataFrame,
    origin: str | None = None,
    month: int | None = None,
    devices: Sequence[str] | None = DEVICES,
    not_null: Sequence[str] = (LCP.p75,),
) -> DataFrame:
    """Return one site's rows in chronological order, optionally filtered to ``month``.

    ``origin`` defaults to the top entry of the worst-offenders list: the site with the highest
    LCP among the matching rows of ``month`` (default: latest).
    """
    if origin is None:
        candidates_df = slice_fact(
            filter_month(fact, month), devices=devices, not_null=not_null
        )
        worst_site = (
            candidates_df.orderBy(desc(LCP.p75), "origin").select("origin").first()
        )
        origin = worst_site.origin if worst_site else None
    return (
        slice_fact(
            fact.filter(col("origin") == origin), month, devices, not_null=not_null
        )
        .select("origin", "yyyymm", "device", "platform_version", *ALL_P75_COLUMNS)
        # A global sort samples its input; shuffling first avoids scanning the history twice.
        .hint("rebalance")
        .orderBy("yyyymm", "device", *ALL_P75_COLUMNS)
    )
