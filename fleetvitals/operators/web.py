"""Benchmarks of the fleet against the rest of the web, computed directly from the public source."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from fleetvitals.functions import exact, vitals
from fleetvitals.metrics import CORE_METRICS, DEVICES, LCP, METRICS, Metric
from fleetvitals.operators.skew import cumulative_counts
from fleetvitals.operators.slices import (
    active_sites,
    filter_month,
    filter_devices,
    slice_fact,
    union_by_name,
)

PERCENTILES = (50, 75, 90, 99)

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# 2**16 registers: a standard error of 0.4% in at most 64 KiB per sketch.
SKETCH_PRECISION = 16


def fleet_vs_web_benchmark(
    source: DataFrame, registry: DataFrame, devices: Sequence[str] = DEVICES
) -> DataFrame:
    """Compare fleet and non-fleet pass rate and mean core p75 by month, device and popularity."""
    group_keys = ["yyyymm", "device", "rank"]
    per_site_df = (
        filter_devices(source, devices)
        .groupBy(*group_keys, "origin")
        .agg(
            count("*").alias("rows"),
            count_if(vitals.passes_cwv()).alias("passing"),
            *(exact.total(m.p75).alias(f"{m.name}_total") for m in CORE_METRICS),
            *(count(m.p75).alias(f"{m.name}_count") for m in CORE_METRICS),
        )
    )

    def mean_p75(metric: Metric) -> Column:
        mean = try_divide(
            exact.total(f"{metric.name}_total"), F.sum(f"{metric.name}_count")
        )
        return exact.round_half_up(mean, metric.report_decimals).alias(
            f"avg_{metric.p75}"
        )

    fleet_df = active_sites(registry).select("origin", "is_active").distinct()
    return (
        per_site_df.join(fleet_df, "origin", "left")
        .groupBy(*group_keys, col("is_active").isNotNull().alias("in_fleet"))
        .agg(
            F.sum("rows").alias("row_count"),
            count("*").alias("sites"),
            exact.percent(F.sum("passing"), F.sum("rows")).alias("cwv_pass_pct"),
            *map(mean_p75, CORE_METRICS),
        )
    )


def site_web_percentile(
    source: DataFrame,
    registry: DataFrame,
    month: int | None = None,
    devices: Sequence[str] = DEVICES,
) -> DataFrame:
    """Return each active site's exact LCP rank among all origins per device; ties share a rank."""
    web_df = (
        slice_fact(
            filter_month(source, month), devices=devices, not_null=["origin", LCP.p75]
        )
        .groupBy("origin", "device")
        .agg(exact.mean(LCP.p75).alias(LCP.p75))
    )
    slower_count = col("total") - col("below") - col("at")
    return (
        web_df.join(active_sites(registry).select("origin").distinct(), "origin")
        .join(cumulative_counts(web_df, ["device"], LCP.p75), ["device", LCP.p75])
        .select(
            *("origin", "device", LCP.p75),
            col("total").alias("web_size"),
            (col("below") + 1).alias("web_rank"),
            (slower_count * 100 / col("total")).alias("faster_than_pct"),
        )
    )


def approx_metric_quantiles(
    source: DataFrame,
    devices: Sequence[str] = DEVICES,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate web-wide percentiles of each metric per month and device in a single pass."""
    fractions = [pct / 100 for pct in percentiles]

    def quantile_aggregates(metric: Metric) -> dict[str, Column]:
        value = col(metric.p75).cast("double")
        return {
            "n": count(value),
            "estimate": percentile_approx(value, fractions, QUANTILE_ACCURACY),
        }

    return (
        filter_devices(source, devices)
        .groupBy("yyyymm", "device")
        .agg(vitals.unpivot_metrics(METRICS, quantile_aggregates))
        .filter(col("n") > 0)
        .withColumn("pct", lit(list(percentiles)).cast("array<long>"))
        .select(
            "yyyymm", "device", "metric", "n", inline(arrays_zip("pct", "estimate"))
        )
        .select("yyyymm", "device", "metric", "pct", "n", "estimate")
    )


def origin_sketches(source: DataFrame, devices: Sequence[str] = DEVICES) -> DataFrame:
    """Return the row count and a mergeable HyperLogLog sketch of origins per month and device."""
    return (
        filter_devices(source, devices)
        .groupBy("yyyymm", "device")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("origin", SKETCH_PRECISION).alias("sketch"),
        )
    )


def distinct_origins(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct origins by month, by device, by both and in total."""
    aggregates = [
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("origins_estimate"),
    ]
    level = (
        when(grouping("yyyymm") == 1, "device")
        .when(grouping("device") == 1, "month")
        .otherwise("month_device")
    )
    keys = ["yyyymm", "device"]
    grouped = sketches.groupingSets([keys, ["yyyymm"], ["device"]], *keys)
    return union_by_name(
        grouped.agg(level.alias("level"), *aggregates),
        sketches.agg(lit("total").alias("level"), *aggregates),
    ).select("level", "yyyymm", "device", "row_count", "origins_estimate")
