"""Column expressions for metric ratings, pass/fail status and histogram shares."""

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, stack, try_divide, when

from fleetvitals.functions import exact
from fleetvitals.metrics import (
    CORE_METRICS,
    DEVICES,
    GOOD,
    NEEDS_IMPROVEMENT,
    POOR,
    RATINGS,
    Metric,
)


def _value_or_p75(value: Column | None, metric: Metric) -> Column:
    return col(metric.p75) if value is None else value


def is_good(metric: Metric, value: Column | None = None) -> Column:
    """Return whether ``value`` (default: the row's p75) is rated good, or null if missing."""
    return _value_or_p75(value, metric) <= metric.good


def is_poor(metric: Metric, value: Column | None = None) -> Column:
    """Return whether ``value`` (default: the row's p75) is rated poor, or null if missing."""
    return _value_or_p75(value, metric) > metric.poor


def meets_target(metric: Metric) -> Column:
    """Return whether the row's p75 meets the fleet's stricter target, or null if missing."""
    return col(metric.p75) <= metric.target


def rating(metric: Metric, value: Column | None = None) -> Column:
    """Classify a value as 'good', 'needs_improvement' or 'poor', or null if missing."""
    value = _value_or_p75(value, metric)
    return (
        when(is_good(metric, value), GOOD)
        .when(is_poor(metric, value), POOR)
        .when(value.isNotNull(), NEEDS_IMPROVEMENT)
    )


def passes_cwv() -> Column:
    """Return whether all three core metrics are rated good. A missing metric is a failure."""
    return reduce(operator.and_, map(is_good, CORE_METRICS)).eqNullSafe(True)


def cwv_status() -> Column:
    """Return the result of ``passes_cwv`` as 'PASS' or 'FAIL'."""
    return when(passes_cwv(), "PASS").otherwise("FAIL")


def mean_p75(metric: Metric) -> Column:
    """Aggregate: the unweighted mean p75 at dashboard precision."""
    return exact.round_half_up(exact.mean(metric.p75), metric.panel_decimals)


def report_mean(metric: Metric) -> Column:
    """Aggregate: the unweighted mean p75 at report precision."""
    return exact.round_half_up(exact.mean(metric.p75), metric.report_decimals)


def bucket_units(metric: Metric) -> Column:
    """Sum the row's three buckets in fixed-point ten-thousandths; null if any is missing."""
    return reduce(operator.add, map(exact.units, metric.buckets))


def bucket_shares(metric: Metric) -> dict[str, Column]:
    """Return the normalised share of page loads per rating; null if incomplete or all zero.

    Stored buckets are weighted by the device's share of traffic. Dividing by their sum
    removes that weight.
    """
    total_units = bucket_units(metric)
    return {
        name: try_divide(exact.units(bucket), total_units)
        for name, bucket in zip(RATINGS, metric.buckets)
    }


def mean_shares(metric: Metric) -> dict[str, Column]:
    """Aggregate: the unweighted mean ``bucket_shares`` as percentages."""
    return {
        name: exact.round_half_up(exact.mean_of_ratios(share) * 100, 1)
        for name, share in bucket_shares(metric).items()
    }


def device_density() -> Column:
    """Return the share of the site's traffic that comes from the row's device."""
    device = col("device")
    return coalesce(*(when(device == name, col(f"{name}density")) for name in DEVICES))


def unpivot(key_column: str, rows: Mapping[str, Mapping[str, Column | str]]) -> Column:
    """Generate one output row per entry of ``rows``, with the entry's key in ``key_column``.

    Works in both ``select`` and ``agg``. Aggregating in wide format and then unpivoting scans
    and shuffles each input row once instead of once per entry.
    """
    names = list(next(iter(rows.values())))
    exprs = [
        expr for key, row in rows.items() for expr in (lit(key), *map(row.get, names))
    ]
    return stack(lit(len(rows)), *exprs).alias(key_column, *names)


def unpivot_metrics(
    metrics: Iterable[Metric], build_columns: Callable[[Metric], Mapping[str, Column]]
) -> Column:
    """Generate one row per metric, with ``metric`` and the columns from ``build_columns``."""
    return unpivot("metric", {metric.name: build_columns(metric) for metric in metrics})
