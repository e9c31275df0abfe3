"""Monthly fleet health statistics, compared with the previous calendar month.

Each month is aggregated over all of its rows, including those with a null device. Deltas are
computed from the rounded values, so they always match the displayed numbers.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, when, zip_with

from fleetvitals.functions import exact, vitals
from fleetvitals.functions.months import month_label, previous_month
from fleetvitals.metrics import CORE_METRICS, METRICS
from fleetvitals.operators.fleet import coverage
from fleetvitals.operators.slices import resolve_month, combine_single_rows

COVERAGE_COLUMNS = ("origins_with_data", "total_active_origins", "coverage_pct")
RATE_COLUMNS = (
    "cwv_pass_rate",
    *(f"{m.name}_pass_rate" for m in METRICS),
    *(f"{m.name}_target_rate" for m in CORE_METRICS),
)
MEAN_COLUMNS = tuple(f"avg_{m.p75}" for m in METRICS)

_MAX_REPORT_DECIMALS = max(m.report_decimals for m in METRICS)


def month_statistics(fact: DataFrame, month: int | None = None) -> DataFrame:
    """Return exactly one row: the month's ``RATE_COLUMNS`` and ``MEAN_COLUMNS``, then each ``_delta``."""
    month = resolve_month(fact, month)
    conditions = [
        vitals.passes_cwv(),
        *map(vitals.is_good, METRICS),
        *map(vitals.meets_target, CORE_METRICS),
    ]
    stats = array(*map(exact.rate, conditions), *map(vitals.report_mean, METRICS))
    is_current = col("yyyymm") == month
    deltas = zip_with(
        "later", "earlier", lambda a, b: exact.difference(a, b, _MAX_REPORT_DECIMALS)
    )
    return (
        fact.filter(col("yyyymm").isin(month, previous_month(month)))
        .groupBy("yyyymm")
        .agg(stats.alias("figures"))
        .agg(
            F.max(when(is_current, col("figures"))).alias("later"),
            F.max(when(~is_current, col("figures"))).alias("earlier"),
        )
        .withColumn("change", deltas)
        .selectExpr(
            *(
                f"later[{i}] AS {name}"
                for i, name in enumerate(RATE_COLUMNS + MEAN_COLUMNS)
            ),
            *(
                f"change[{i}] AS {name}_delta"
                for i, name in enumerate(RATE_COLUMNS + MEAN_COLUMNS)
            ),
        )
    )


def fleet_summary(
    fact: DataFrame, registry: DataFrame, month: int | None = None
) -> DataFrame:
    """Return exactly one row: coverage of the distinct active sites, then ``month_statistics``."""
    month = resolve_month(fact, month)
    distinct_sites_df = registry.select("origin", "is_active").distinct()
    coverage_df = coverage(fact, distinct_sites_df, month).toDF(*COVERAGE_COLUMNS)
    return combine_single_rows(coverage_df, month_statistics(fact, month))


def to_scorecard(summary: DataFrame, month: int | None) -> DataFrame:
    """Unpivot a ``fleet_summary`` to one row per statistic, labelled better, worse or flat."""
    stat_columns = {
        name: {"value": name, "delta": f"{name}_delta"}
        for name in RATE_COLUMNS + MEAN_COLUMNS
    }
    improvement = when(col("stat").isin(*RATE_COLUMNS), col("delta")).otherwise(
        -col("delta")
    )
    direction = (
        when(improvement > 0, "better")
        .when(improvement < 0, "worse")
        .when(improvement == 0, "flat")
    )
    return summary.select(
        vitals.unpivot("stat", stat_columns), *COVERAGE_COLUMNS
    ).select(
        lit(month_label(month)).cast("string").alias("month_label"),
        *("stat", "value", "delta"),
        direction.alias("direction"),
        *COVERAGE_COLUMNS,
    )


def fleet_scorecard(
    fact: DataFrame, registry: DataFrame, month: int | None = None
) -> DataFrame:
    """Return the month's fourteen statistics, with delta, direction and coverage on every row."""
    month = resolve_month(fact, month)
    return to_scorecard(fleet_summary(fact, registry, month), month)
