"""Run the data quality checks and publish their results."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from fleetvitals.metrics import METRICS
from fleetvitals.operators import checks
from fleetvitals.operators.slices import latest_month
from fleetvitals.session import first_line, run_concurrently, create_small_dataframe
from fleetvitals.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

VERDICTS_PATH = "validation/verdicts"
MONTH_INVENTORY_PATH = "validation/months"


@dataclass(frozen=True)
class ValidationResult:
    """Published results (``check_name``, ``value``, ``status``) and the names of failed checks."""

    verdicts: DataFrame
    failed: list[str]

    @property
    def passed(self) -> bool:
        return not self.failed


def _run_check(names: Sequence[str], check: Callable[[], DataFrame]) -> list[tuple]:
    try:
        return check().collect()
    except Exception as error:
        log.error("could not check %s: %s", ", ".join(names), first_line(error))
        return [(name, None, checks.FAIL) for name in names]


def _run_checks_combined(
    warehouse: Warehouse, fact: DataFrame, registry: DataFrame
) -> list[list[tuple]]:
    """Run all checks using one scan of the fact table's keys and one of its values."""

    def run_monthly_checks() -> tuple[list, list]:
        inventory = warehouse.publish(
            MONTH_INVENTORY_PATH, checks.month_inventory(fact)
        )
        coverage = checks.check_coverage(fact, registry, latest_month(inventory))
        return checks.check_months(inventory).collect(), coverage.collect()

    registry_results, row_results, (month_results, coverage_results) = run_concurrently(
        warehouse.spark,
        checks.check_registry(registry).collect,
        checks.check_rows(fact).collect,
        run_monthly_checks,
    )
    return [registry_results, month_results, row_results, coverage_results]


def _run_checks_individually(
    warehouse: Warehouse,
    fact: Callable[[], DataFrame],
    registry: Callable[[], DataFrame],
) -> list[list[tuple]]:
    def check_months() -> DataFrame:
        return checks.check_months(
            warehouse.publish(MONTH_INVENTORY_PATH, checks.month_inventory(fact()))
        )

    suite = {
        ("registry_rows", "active_rows"): lambda: checks.check_registry(registry()),
        ("months",): check_months,
        ("null_keys", "null_devices"): lambda: checks.check_nulls(fact()),
        tuple(f"ratio_{m.name}" for m in METRICS): lambda: checks.check_distributions(
            fact()
        ),
        ("coverage_pct",): lambda: checks.check_coverage(fact(), registry()),
    }
    return run_concurrently(
        warehouse.spark, *(partial(_run_check, *item) for item in suite.items())
    )


def validate(
    warehouse: Warehouse,
    fact: Callable[[], DataFrame],
    registry: Callable[[], DataFrame],
) -> ValidationResult:
    """Run the five checks and publish their results, an overall status and monthly row counts.

    The checks share table scans. On any error, including ``fact`` or ``registry`` failing to read
    its table, each check is rerun as a separate job so an exception fails only that check.
    """
    try:
        result_groups = _run_checks_combined(warehouse, fact(), registry())
    except Exception as error:
        log.warning("running the checks one by one after %s", first_line(error))
        result_groups = _run_checks_individually(warehouse, fact, registry)
    results = [row for group in result_groups for row in group]
    failed = [name for name, _, status in results if status == checks.FAIL]
    results.append(
        ("overall", float(len(failed)), checks.FAIL if failed else checks.PASS)
    )
    for name, value, status in results:
        level = (
            logging.WARNING if status in (checks.FAIL, checks.WARN) else logging.INFO
        )
        log.log(level, "[%s] %s = %s", status, name, value)
    results_df = create_small_dataframe(
        warehouse.spark, results, "check_name string, value double, status string"
    )
    return ValidationResult(
        warehouse.publish(VERDICTS_PATH, results_df.coalesce(1)), failed
    )


def validate_stored(warehouse: Warehouse) -> ValidationResult:
    """Run ``validate`` on the warehouse's fact and registry tables."""
    return validate(warehouse, warehouse.fact.read, warehouse.registry.read)
