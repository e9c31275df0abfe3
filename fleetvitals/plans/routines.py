"""End-to-end pipelines for the initial setup and the monthly update. Both are safe to rerun."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fleetvitals.operators import fleet
from fleetvitals.plans import loading
from fleetvitals.plans.registry import RegistryLoadResult, load_registry
from fleetvitals.plans.report import write_report
from fleetvitals.plans.setup import create_tables
from fleetvitals.plans.validation import ValidationResult, validate_stored
from fleetvitals.session import first_line, run_concurrently
from fleetvitals.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class InitialSetupResult:
    """The new warehouse and the result of each setup step."""

    warehouse: Warehouse
    registry_load: RegistryLoadResult
    loads: list[loading.MonthLoad]
    validation: ValidationResult


@dataclass(frozen=True)
class MonthlyUpdateResult:
    """The load result, per-device summary, validation result and report tables, if written."""

    load: loading.MonthLoad | None
    summary: DataFrame
    validation: ValidationResult
    report: dict[str, DataFrame] | None


def initial_setup(
    spark: SparkSession,
    namespace: str,
    csv_path: str,
    source: DataFrame,
    now: datetime,
    location: str | None = None,
    start: int = loading.FIRST_MONTH,
) -> InitialSetupResult:
    """Create the tables, load the site list, backfill all history and validate the result."""
    warehouse = create_tables(spark, namespace, location)
    registry_load = load_registry(warehouse, csv_path, now)
    loads = loading.backfill(warehouse, source, now, start)
    return InitialSetupResult(
        warehouse, registry_load, loads, validate_stored(warehouse)
    )


def monthly_update(
    warehouse: Warehouse,
    source: DataFrame,
    now: datetime,
    month: int | None = None,
    force: bool = False,
    report: bool = True,
    links: Mapping[str, str] | None = None,
) -> MonthlyUpdateResult:
    """Load a month (default: the latest in the source), validate the tables and write the report.

    Skipped months get no new report. A report failure logs a warning and does not undo the load.
    """
    load = loading.load_month(warehouse, source, now, month, force)
    month, action = (load.yyyymm, load.action) if load else (None, None)
    fact = warehouse.fact.read()
    registry = warehouse.registry.read()

    def try_write_report() -> dict[str, DataFrame] | None:
        if not (report and load and load.status == loading.PROCESSED):
            return None
        try:
            return write_report(warehouse, fact, registry, month, links)
        except Exception as error:
            log.warning(
                "%d is loaded, but its report failed: %s", month, first_line(error)
            )
            return None

    validation, report_tables = run_concurrently(
        warehouse.spark, lambda: validate_stored(warehouse), try_write_report
    )
    summary = fleet.load_summary(fact.filter(col("yyyymm") == month), month)
    summary = summary.select(
        *summary.columns[:2],
        lit(action).cast("string").alias("action"),
        *summary.columns[2:]
    )
    return MonthlyUpdateResult(load, summary, validation, report_tables)
