"""The five data quality checks. Each returns rows of ``check_name``, ``value`` and ``status``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    try_divide,
    when,
)

from fleetvitals.functions import exact, vitals
from fleetvitals.metrics import LCP, METRICS, Metric
from fleetvitals.operators.fleet import coverage

PASS = "PASS"
FAIL = "FAIL"
WARN = "WARN"
INFO = "INFO"

# A row's three buckets should sum to its device's traffic share, within these ratio bounds.
LOWEST_RATIO, HIGHEST_RATIO = 0.9, 1.1

# Maps each check name to its (value, status) expressions.
CheckExpressions = dict[str, tuple[Column, Column]]


def _unpivot_checks(**checks: tuple[Column, Column]) -> Column:
    return vitals.unpivot(
        "check_name",
        {
            name: {"value": value.cast("double"), "status": status}
            for name, (value, status) in checks.items()
        },
    )


def _pass_if(condition: Column) -> Column:
    return when(condition, PASS).otherwise(FAIL)


def month_inventory(fact: DataFrame) -> DataFrame:
    """Count rows and distinct sites for each month in the fact table."""
    return fact.groupBy("yyyymm").agg(
        count("*").alias("row_count"), count_distinct("origin").alias("origins")
    )


def check_registry(registry: DataFrame) -> DataFrame:
    """Check that the registry is not empty. The active row count is informational."""
    row_count = count("*")
    return registry.agg(
        _unpivot_checks(
            registry_rows=(row_count, _pass_if(row_count > 0)),
            active_rows=(count_if("is_active"), lit(INFO)),
        )
    )


def check_months(fact: DataFrame) -> DataFrame:
    """Check that the fact table, or its ``month_inventory``, contains at least one month."""
    month_count = count_distinct("yyyymm")
    return fact.agg(_unpivot_checks(months=(month_count, _pass_if(month_count > 0))))


def _build_null_checks() -> CheckExpressions:
    null_key_count = count_if(col("origin").isNull() | col("yyyymm").isNull())
    return {
        "null_keys": (null_key_count, _pass_if(null_key_count == 0)),
        "null_devices": (count_if(col("device").isNull()), lit(INFO)),
    }


def check_nulls(fact: DataFrame) -> DataFrame:
    """Check that origin and month are never null. Null devices are expected and only counted."""
    return fact.agg(_unpivot_checks(**_build_null_checks()))


def bucket_ratio(metric: Metric) -> Column:
    """Return the ratio of a row's bucket sum to its device's traffic share, which should be 1."""
    return try_divide(vitals.bucket_units(metric), exact.units(vitals.device_density()))


def _build_ratio_checks() -> CheckExpressions:
    def build_check(metric: Metric) -> tuple[Column, Column]:
        ratio = exact.mean_of_ratios(
            when(isnotnull(LCP.buckets[0]), bucket_ratio(metric))
        )
        range_status = _pass_if(ratio.between(LOWEST_RATIO, HIGHEST_RATIO))
        return ratio, when(ratio.isNull(), WARN).otherwise(range_status)

    return {f"ratio_{m.name}": build_check(m) for m in METRICS}


def check_distributions(fact: DataFrame) -> DataFrame:
    """Check that each metric's mean ``bucket_ratio`` is near 1. Metrics without data only warn."""
    return fact.filter(isnotnull(LCP.buckets[0])).agg(
        _unpivot_checks(**_build_ratio_checks())
    )


def check_rows(fact: DataFrame) -> DataFrame:
    """Run the checks of ``check_nulls`` and ``check_distributions`` in a single pass."""
    return fact.agg(_unpivot_checks(**_build_null_checks(), **_build_ratio_checks()))


def check_coverage(
    fact: DataFrame, registry: DataFrame, month: int | None = None
) -> DataFrame:
    """Report the month's sites as a percentage of active registry rows (informational only)."""
    return coverage(fact, registry, month).select(
        _unpivot_checks(coverage_pct=(col("coverage_pct"), lit(INFO)))
    )
