"""Fleet-wide aggregates for the overview panels and the load summary.

Pass rates are computed over site-device rows, and a null metric counts as failing.
Means ignore nulls. Fleet "p75" values are unweighted means of the per-site p75.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    split,
)

from fleetvitals.functions import exact, vitals
from fleetvitals.functions.months import month_start
from fleetvitals.functions.text import trim_white_space
from fleetvitals.metrics import CORE_METRICS, CORE_P75_COLUMNS, DEVICES, METRICS, Metric
from fleetvitals.operators.slices import (
    active_sites,
    filter_month,
    filter_devices,
    resolve_month,
    combine_single_rows,
    slice_fact,
)

MIN_BRAND_ROWS = 10


def pass_rates(
    fact: DataFrame, month: int | None = None, devices: Sequence[str] = DEVICES
) -> DataFrame:
    """Return one row with the month's percentage of good rows for each of the five metrics."""
    return filter_devices(filter_month(fact, month), devices).agg(
        *(exact.rate(vitals.is_good(m)).alias(f"{m.name}_pass_pct") for m in METRICS)
    )


def site_pass_fail(
    fact: DataFrame, month: int | None = None, devices: Sequence[str] = DEVICES
) -> DataFrame:
    """Return one row counting passing and failing sites, based on their means across devices.

    Unlike the pass rates, this evaluates sites and uses only rows with all three core metrics.
    """
    complete_rows = slice_fact(
        filter_month(fact, month), devices=devices, not_null=CORE_P75_COLUMNS
    )
    site_means = complete_rows.groupBy("origin").agg(
        *(exact.mean(p75).alias(p75) for p75 in CORE_P75_COLUMNS)
    )
    passes = vitals.passes_cwv()
    return site_means.agg(
        count_if(passes).alias("sites_pass"), count_if(~passes).alias("sites_fail")
    )


def coverage(
    fact: DataFrame, registry: DataFrame, month: int | None = None
) -> DataFrame:
    """Return one row comparing the month's measured site count to the active registry row count.

    Coverage can exceed 100%, because sites deactivated since the load still have fact rows.
    """
    return combine_single_rows(
        filter_month(fact, month).agg(
            count_distinct("origin").alias("origins_with_data")
        ),
        active_sites(registry).agg(count("*").alias("total_origins")),
    ).withColumn("coverage_pct", exact.percent("origins_with_data", "total_origins"))


def headline(
    fact: DataFrame,
    registry: DataFrame,
    month: int | None = None,
    devices: Sequence[str] = DEVICES,
) -> DataFrame:
    """Return one row with the month, its pass rates, site pass/fail counts and coverage."""
    month = resolve_month(fact, month)
    return combine_single_rows(
        pass_rates(fact, month, devices),
        site_pass_fail(fact, month, devices),
        coverage(fact, registry, month),
    ).select(lit(month).cast("long").alias("yyyymm"), "*")


def pass_rate_by_device(
    fact: DataFrame, month: int | None = None, devices: Sequence[str] = DEVICES
) -> DataFrame:
    """Return the month's site count, core pass rates and mean p75 per device."""
    return (
        filter_devices(filter_month(fact, month), devices)
        .groupBy("device")
        .agg(
            count_distinct("origin").alias("sites"),
            *(
                exact.rate(vitals.is_good(m)).alias(f"{m.name}_pass_pct")
                for m in CORE_METRICS
            ),
            exact.rate(vitals.passes_cwv()).alias("cwv_pass_pct"),
            *(vitals.mean_p75(m).alias(f"avg_{m.name}") for m in CORE_METRICS),
        )
        .orderBy("device")
    )


def pass_rate_trend(fact: DataFrame, devices: Sequence[str] = DEVICES) -> DataFrame:
    """Return the core pass rates for each month with data, oldest first."""
    return (
        filter_devices(fact, devices)
        .groupBy("yyyymm")
        .agg(
            month_start(col("yyyymm")).alias("time"),
            *(
                exact.rate(vitals.is_good(m)).alias(f"{m.name}_good_pct")
                for m in CORE_METRICS
            ),
        )
        .drop("yyyymm")
        .orderBy("time")
    )


def p75_trend(
    df: DataFrame, keys: Sequence[str], metrics: Sequence[Metric]
) -> DataFrame:
    """Return the mean ``p75`` per ``keys``, metric and month, omitting all-null groups."""
    return (
        df.groupBy(*keys, "yyyymm")
        .agg(
            month_start(col("yyyymm")).alias("time"),
            vitals.unpivot_metrics(metrics, lambda m: {"p75": vitals.mean_p75(m)}),
        )
        .select(*keys, "metric", "time", "p75")
        .filter(col("p75").isNotNull())
    )


def fleet_p75_trend(
    fact: DataFrame,
    metrics: Sequence[Metric] = METRICS,
    devices: Sequence[str] = DEVICES,
) -> DataFrame:
    """Return the fleet's mean p75 per metric and month, oldest first."""
    trend = p75_trend(filter_devices(fact, devices), [], metrics)
    return trend.withColumnRenamed("p75", "avg_p75").orderBy("time", "metric")


def explode_brands(fact: DataFrame) -> DataFrame:
    """Explode the comma-separated ``oem_brand`` into one row per trimmed ``brand``."""
    return (
        fact.filter(col("oem_brand") != "")
        .withColumn("brand", explode(split("oem_brand", ",")))
        .withColumn("brand", trim_white_space(col("brand")))
    )


def pass_rate_by_brand(
    fact: DataFrame,
    month: int | None = None,
    devices: Sequence[str] = DEVICES,
    min_rows: int = MIN_BRAND_ROWS,
) -> DataFrame:
    """Return core pass rates for brands with at least ``min_rows`` rows, worst LCP rate first.

    A site that sells several brands counts under each.
    """
    return (
        explode_brands(filter_devices(filter_month(fact, month), devices))
        .groupBy("brand")
        .agg(
            count("*").alias("row_count"),
            *(
                exact.rate(vitals.is_good(m)).alias(f"{m.name}_good_pct")
                for m in CORE_METRICS
            ),
        )
        .filter(col("row_count") >= min_rows)
        .orderBy("lcp_good_pct", "brand")
    )


def fleet_distribution(
    fact: DataFrame,
    month: int | None = None,
    devices: Sequence[str] = DEVICES,
    metrics: Sequence[Metric] = CORE_METRICS,
) -> DataFrame:
    """Return the month's mean percentage of page loads in each rating bucket, per metric."""
    filtered = filter_devices(filter_month(fact, month), devices)
    return filtered.agg(vitals.unpivot_metrics(metrics, vitals.mean_shares))


def load_summary(fact: DataFrame, month: int | None = None) -> DataFrame:
    """Return the month's row count (``origins``) and mean p75 per device, including null."""
    return (
        filter_month(fact, month)
        .groupBy("yyyymm", "device")
        .agg(
            count("*").alias("origins"),
            *(vitals.mean_p75(m).alias(f"avg_{m.p75}") for m in METRICS),
        )
        .orderBy("device")
    )
