"""Regression triage: find what new failures have in common and estimate the impact of fixes."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    sqrt,
    try_divide,
    when,
)

from fleetvitals.functions import exact, vitals
from fleetvitals.functions.months import previous_month
from fleetvitals.metrics import CORE_METRICS, DEVICES, Metric
from fleetvitals.operators.slices import filter_month, filter_devices, resolve_month
from fleetvitals.schemas import SERIES_KEY
from fleetvitals.session import checkpoint

# Attributes shared by many sites, where a single change can regress a whole cohort.
HOTSPOT_ATTRIBUTES = ("dealer_group", "region", "state", "platform_version")
SPEEDUP_PERCENTAGES = (5, 10, 20, 30, 50)


def regression_hotspots(
    fact: DataFrame, month: int | None = None, devices: Sequence[str] = DEVICES
) -> DataFrame:
    """Count newly failing series per device, dealer group, region, state and platform version.

    A series is ``at_risk`` if it passed in the previous month and was measured again. ``z_score``
    compares a cohort's regression rate with the rest of the fleet's, so a bad platform release
    outranks a small group with one chance failure. Results are sorted by descending ``z_score``.
    """
    month = resolve_month(fact, month)
    is_current = col("yyyymm") == month
    series_df = (
        filter_devices(
            fact.filter(col("yyyymm").isin(month, previous_month(month))), devices
        )
        .groupBy(*SERIES_KEY)
        .agg(
            bool_or(when(~is_current, vitals.passes_cwv())).alias("passed"),
            bool_or(when(is_current, vitals.passes_cwv())).alias("passes"),
            *(
                F.max(when(is_current, col(name))).alias(name)
                for name in HOTSPOT_ATTRIBUTES
            ),
        )
        .filter("passed AND passes IS NOT NULL")
    )
    dimensions = {name: {"value": name} for name in ("device", *HOTSPOT_ATTRIBUTES)}
    cohorts_df = checkpoint(
        series_df.select("passes", vitals.unpivot("attribute", dimensions))
        .filter("value != ''")
        .groupBy("attribute", "value")
        .agg(count("*").alias("at_risk"), count_if(~col("passes")).alias("fell"))
    )

    # Each series has exactly one device, so the device cohorts sum to the fleet totals.
    fleet_totals = (
        cohorts_df.filter("attribute = 'device'")
        .agg(F.sum("at_risk"), F.sum("fell"))
        .first()
    )
    total_at_risk, total_regressed = (lit(float(total or 0)) for total in fleet_totals)
    at_risk = col("at_risk")
    regressed = col("fell")
    others_at_risk = total_at_risk - at_risk
    pooled_rate = try_divide(total_regressed, total_at_risk)
    stddev = sqrt(
        try_divide(
            pooled_rate * (1 - pooled_rate) * at_risk * others_at_risk, total_at_risk
        )
    )
    return cohorts_df.withColumns(
        {
            "fell_pct": exact.percent(regressed, at_risk),
            "others_fell_pct": exact.percent(
                total_regressed - regressed, others_at_risk
            ),
            "z_score": try_divide(regressed - pooled_rate * at_risk, stddev),
        }
    ).orderBy(desc("z_score"), "attribute", "value")


def _required_speedup_pct(metric: Metric) -> Column:
    """Return the minimum whole-percent reduction for p75 to rate good, or 100 if p75 is null."""
    value = exact.units(metric.p75)
    threshold = round(metric.good * exact.FIXED_POINT_SCALE)
    excess_pct = ceil(try_divide((value - threshold) * 100, value))
    return when(vitals.is_good(metric), 0).otherwise(coalesce(excess_pct, lit(100)))


def pass_rate_what_if(
    fact: DataFrame,
    month: int | None = None,
    devices: Sequence[str] = DEVICES,
    speed_ups: Sequence[int] = SPEEDUP_PERCENTAGES,
) -> DataFrame:
    """Simulate the month's pass rate with one core metric, or 'all' three, reduced by a percentage.

    Use ``rows_gained`` to rank fleet-wide fixes: improving LCP does not help a row that also
    fails on INP. Rows are pre-aggregated by the speed-up each metric requires, so additional
    scenarios scan no extra data.
    """
    if not all(0 <= pct < 100 for pct in speed_ups):
        raise ValueError(
            f"speed-ups are percentages from 0 to 99, not {list(speed_ups)}"
        )
    speedup_counts_df = (
        filter_devices(filter_month(fact, month), devices)
        .groupBy(*(_required_speedup_pct(m).alias(m.name) for m in CORE_METRICS))
        .count()
    )

    def count_passing(improved: Sequence[Metric]) -> Column:
        conditions = (
            col(m.name) <= (col("faster_by_pct") if m in improved else 0)
            for m in CORE_METRICS
        )
        return F.sum(when(reduce(operator.and_, conditions), col("count")).otherwise(0))

    def scenario_aggregates(improved: Sequence[Metric]) -> dict[str, Column]:
        return {
            "cwv_pass_pct": exact.percent(count_passing(improved), F.sum("count")),
            "rows_gained": count_passing(improved) - count_passing(()),
        }

    scenarios = {m.name: scenario_aggregates([m]) for m in CORE_METRICS} | {
        "all": scenario_aggregates(CORE_METRICS)
    }
    return (
        speedup_counts_df.withColumn(
            "faster_by_pct", explode(lit(sorted(set(speed_ups))))
        )
        .groupBy("faster_by_pct")
        .agg(vitals.unpivot("metric", scenarios))
        .select(
            "metric", col("faster_by_pct").cast("long"), "cwv_pass_pct", "rows_gained"
        )
    )
