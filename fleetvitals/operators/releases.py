"""Validate a release of the public source against neighbouring releases before loading it.

A truncated file, a dropped column or a change in how a metric is measured would otherwise appear
on the dashboards as a change in fleet performance.
"""

import math
from collections.abc import Sequence
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    create_map,
    exp,
    explode,
    expr,
    inline,
    isnull,
    lit,
    log,
    percentile,
    sequence,
    sqrt,
    std,
    struct,
    try_divide,
    when,
)

from fleetvitals.functions import exact, vitals
from fleetvitals.functions.months import month_index, month_key, month_range
from fleetvitals.metrics import DEVICES, METRICS, Metric
from fleetvitals.operators.checks import PASS, WARN
from fleetvitals.operators.slices import list_months, filter_devices, union_by_name
from fleetvitals.session import checkpoint

# The histogram bin width is 1/20 of the metric's good threshold; the last bin is open-ended.
_BINS_PER_LIMIT, _LAST_BIN = 20, 100

# Drift warning thresholds for changes in row count, null rate and value distribution.
MAX_ROW_CHANGE_PCT = 20.0
MAX_MISSING_CHANGE_PP = 5.0
MAX_SHIFT_PP = 10.0

# Fault thresholds for the duplicate row rate and the scale factor of a metric's geometric mean.
MAX_REPEATED_PCT, MAX_FACTOR = 10.0, 1.2


def _bin(metric: Metric) -> dict[str, Column]:
    bin_width = round(metric.good * exact.FIXED_POINT_SCALE) / _BINS_PER_LIMIT
    bin_index = ceil(exact.units(metric.p75) / bin_width)
    return {
        "bin": when(bin_index > _LAST_BIN, _LAST_BIN)
        .when(bin_index < 0, 0)
        .otherwise(bin_index)
    }


def release_drift(source: DataFrame, devices: Sequence[str] = DEVICES) -> DataFrame:
    """Measure drift from the previous release per month, device and metric.

    Dropped devices and undelivered months produce rows with a count of 0 and a warning.
    New devices also produce a warning, with null deltas.

    ``shift_pp`` is the Kolmogorov-Smirnov distance of the binned values: the maximum difference,
    in percentage points, between the two releases' cumulative distributions. The values are
    scanned once into a histogram whose size does not depend on the number of origins.
    """
    histogram_df = (
        filter_devices(source, devices)
        .select("yyyymm", "device", vitals.unpivot_metrics(METRICS, _bin))
        .groupBy("yyyymm", "device", "metric", "bin")
        .count()
    )
    # Each release is the baseline for every later month up to and including the next release.
    month = col("yyyymm")
    release_months = list_months(source)
    next_release_map = create_map(*map(lit, chain(*pairwise(release_months))))
    next_release = next_release_map.cast("map<long, long>")[month]
    month_indices = sequence(
        month_index(month), month_index(coalesce(next_release, month))
    )
    is_release_month = col("step") == month_index(month)
    count_columns = {
        "now": when(is_release_month, col("count")).otherwise(0),
        "before": when(is_release_month, 0).otherwise(col("count")),
    }
    group_keys = ["step", "device", "metric"]
    cumulative_window = Window.partitionBy(*group_keys).orderBy("bin")

    def cumulative_share(count_column: str) -> Column:
        non_null_count = F.sum(when(col("bin").isNotNull(), col(count_column)))
        return try_divide(
            non_null_count.over(cumulative_window),
            non_null_count.over(Window.partitionBy(*group_keys)),
        )

    def missing_pct(count_column: str) -> Column:
        return exact.percent(
            expr(f"sum(if(bin IS NULL, {count_column}, 0))"), F.sum(count_column)
        )

    should_warn = (
        isnull("row_change_pct")
        | (F.abs("row_change_pct") > MAX_ROW_CHANGE_PCT)
        | (F.abs("missing_change_pp") > MAX_MISSING_CHANGE_PP)
        | (col("shift_pp") > MAX_SHIFT_PP)
    )
    return (
        histogram_df.withColumn("step", explode(month_indices))
        .filter(month_key(col("step")) > min(release_months, default=0))
        .withColumns(count_columns)
        .withColumn("gap", F.abs(cumulative_share("now") - cumulative_share("before")))
        .groupBy(*group_keys)
        .agg(
            F.sum("now").alias("row_count"),
            exact.percent(F.sum("now") - F.sum("before"), F.sum("before")).alias(
                "row_change_pct"
            ),
            missing_pct("now").alias("missing_pct"),
            missing_pct("before").alias("was_missing_pct"),
            (F.max("gap") * 100).alias("shift_pp"),
        )
        .select(
            month_key(col("step")).alias("yyyymm"),
            *("device", "metric", "row_count", "row_change_pct", "missing_pct"),
            exact.difference("missing_pct", "was_missing_pct", 1).alias(
                "missing_change_pp"
            ),
            "shift_pp",
        )
        .withColumn("status", when(should_warn, WARN).otherwise(PASS))
    )


def _compute_fault_statistics(source: DataFrame, devices: Sequence[str]) -> DataFrame:
    """Compute the test statistic and its sampling noise per month, device, metric and ``fault``."""
    row_count = count("*")
    origin_count = count_distinct("origin")
    null_metric = lit(None).cast("string")

    def build_statistic(
        fault: str, metric: Column, observed: Column, noise: Column
    ) -> Column:
        fields = {
            "fault": lit(fault),
            "metric": metric,
            "observed": observed,
            "noise": noise,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    stats = [
        build_statistic(
            "cut_off", null_metric, origin_count.cast("double"), sqrt(origin_count)
        ),
        build_statistic(
            "sent_twice",
            null_metric,
            100 - 100 * origin_count / row_count,
            100 / row_count,
        ),
    ]
    for metric in METRICS:
        name, log_values, null_rate = (
            lit(metric.name),
            log(metric.p75),
            1 - count(metric.p75) / row_count,
        )
        null_rate_noise = 3 * sqrt(null_rate * (1 - null_rate) / row_count)
        log_mean_noise = 3 * try_divide(std(log_values), sqrt(count(log_values)))
        stats.append(
            build_statistic(
                "values_missing", name, 100 * null_rate, 100 * null_rate_noise
            )
        )
        stats.append(
            build_statistic("rescaled", name, exp(avg(log_values)), log_mean_noise)
        )
    return (
        filter_devices(source, devices)
        .groupBy("yyyymm", "device")
        .agg(inline(array(*stats)))
    )


def release_faults(
    source: DataFrame, devices: Sequence[str] = DEVICES, nearby_months: int = 3
) -> DataFrame:
    """Detect release faults, returning one row per month, device, ``fault`` and metric (if any).

    ``release_drift`` flags both a faulty release and the valid one after it. This check compares
    the ``observed`` statistic with ``expected``, the rolling median of nearby releases, and only
    flags deviations above a threshold plus sampling noise. The faults and their statistics are
    'not_delivered' and 'cut_off' (origin count), 'sent_twice' (percent of rows duplicating an origin),
    'values_missing' (percent null) and 'rescaled' (geometric mean of the positive values).
    """
    stats_df = checkpoint(_compute_fault_statistics(source, devices))
    missing_releases_df = (
        stats_df.agg(
            explode(month_range(F.min("yyyymm"), F.max("yyyymm"))).alias("yyyymm")
        )
        .withColumn("device", explode(lit(list(devices))))
        .join(stats_df, ["yyyymm", "device"], "left_anti")
        .withColumn("fault", lit("cut_off"))
    )
    series_window = Window.partitionBy("device", "metric", "fault").orderBy(
        month_index(col("yyyymm"))
    )
    rolling_window = series_window.rangeBetween(-nearby_months, nearby_months)
    fault = col("fault")
    observed = col("observed")
    expected = col("expected")
    excess_deviation = (
        when(fault == "cut_off", expected * (1 - MAX_ROW_CHANGE_PCT / 100) - observed)
        .when(fault == "sent_twice", observed - expected - MAX_REPEATED_PCT)
        .when(fault == "values_missing", observed - expected - MAX_MISSING_CHANGE_PP)
        .otherwise(F.abs(log(observed) - log(expected)) - math.log(MAX_FACTOR))
    )
    is_undelivered = (fault == "cut_off") & observed.isNull() & expected.isNotNull()
    return (
        union_by_name(stats_df, missing_releases_df)
        .withColumn("expected", percentile("observed", 0.5).over(rolling_window))
        .filter(is_undelivered | (excess_deviation > col("noise")))
        .withColumn("fault", when(is_undelivered, "not_delivered").otherwise(fault))
        .fillna(0.0, ["observed"])
        .select("yyyymm", "device", "fault", "metric", "observed", "expected")
    )
