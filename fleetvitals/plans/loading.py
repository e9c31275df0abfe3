"""Load monthly data from the public source into the fact table.

Load state is derived from the table itself, so an interrupted run can safely be restarted.
A month becomes visible, or replaces its existing rows, only after it is fully written.
"""

import logging
from collections import ChainMap, Counter
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import astuple, dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fleetvitals.operators.checks import month_inventory
from fleetvitals.operators.extraction import (
    LOAD,
    REPLACE,
    SKIP,
    enrich,
    filter_unloaded_sites,
    plan_backfill,
    scan_source,
)
from fleetvitals.operators.joins import lookup_join
from fleetvitals.operators.slices import list_months, resolve_month
from fleetvitals.session import (
    checkpoint,
    first_line,
    run_concurrently,
    create_small_dataframe,
)
from fleetvitals.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FIRST_MONTH = 202301
LOAD_LOG = "audit/loads"

PROCESSED = "processed"
SKIPPED = "skipped"
ERROR = "error"


@dataclass(frozen=True)
class MonthLoad:
    """The planned ``action`` and resulting ``status`` of one month's load."""

    yyyymm: int
    existing_rows: int
    action: str
    status: str
    rows_added: int = 0
    error: str | None = None


def loads_to_dataframe(spark: SparkSession, loads: Sequence[MonthLoad]) -> DataFrame:
    """Convert a run's load results to a DataFrame."""
    schema = (
        "yyyymm long, existing_rows long, action string, status string, rows_added long, "
        "error string"
    )
    return create_small_dataframe(spark, map(astuple, loads), schema)


def _build_month_load(
    month: int,
    existing_rows: int,
    action: str,
    rows_added: int,
    error: Exception | None = None,
) -> MonthLoad:
    if action == SKIP:
        log.info("%d already has %d rows; skipped", month, existing_rows)
        return MonthLoad(month, existing_rows, action, SKIPPED)
    if error:
        log.error(
            "%d failed and keeps its %d rows: %s",
            month,
            existing_rows,
            first_line(error),
        )
        return MonthLoad(month, existing_rows, action, ERROR, error=first_line(error))
    log.info("%d had %d rows; inserted %d", month, existing_rows, rows_added)
    if rows_added == 0:
        log.warning("%d is empty: no source row matches an active site", month)
    return MonthLoad(month, existing_rows, action, PROCESSED, rows_added)


def _write_load_log(
    warehouse: Warehouse, loads: Sequence[MonthLoad], now: datetime
) -> None:
    audit_df = loads_to_dataframe(warehouse.spark, loads).withColumn("run_at", lit(now))
    warehouse.record(LOAD_LOG, audit_df.coalesce(1))


def load_month(
    warehouse: Warehouse,
    source: DataFrame,
    now: datetime,
    month: int | None = None,
    force: bool = False,
) -> MonthLoad | None:
    """Load one month (default: the source's latest). Return None if there is no month to load.

    A month that already has rows is skipped. With ``force``, it is overwritten to pick up restated
    values and current site attributes. If the extraction raises, the existing rows are preserved.
    """
    month = resolve_month(source, month)
    if month is None:
        log.warning("the source has no month to load")
        return None
    table = warehouse.fact
    existing_rows = table.row_counts([month])[month]
    action = LOAD if existing_rows == 0 else REPLACE if force else SKIP
    rows_added = 0
    if action != SKIP:
        table.replace(enrich(source, warehouse.registry.read(), now, [month]), [month])
        rows_added = table.row_counts([month])[month]
    result = _build_month_load(month, existing_rows, action, rows_added)
    _write_load_log(warehouse, [result], now)
    return result


def _split_into_retry_batches(
    source: DataFrame, months: Sequence[int]
) -> list[list[int]]:
    """Return one batch per month, grouping months missing from the source to avoid extra jobs."""
    with suppress(Exception):
        if available_months := list_months(scan_source(source, months)):
            missing_months = [
                month for month in months if month not in available_months
            ]
            return [[month] for month in available_months] + (
                [missing_months] if missing_months else []
            )
    return [[month] for month in months]


def _extract_with_fallback(
    warehouse: Warehouse, source: DataFrame, now: datetime, months: Sequence[int]
) -> dict[int, Exception]:
    """Load ``months`` in one job, retrying them separately on failure. Return errors by month."""
    table = warehouse.fact
    enriched_df = enrich(source, warehouse.registry.read(), now, months)

    def load_batch(batch: Sequence[int]) -> dict[int, Exception]:
        try:
            table.replace(enriched_df, batch)
            return {}
        except Exception as error:
            if len(batch) == 1:
                return {batch[0]: error}
            log.warning("loading the months one by one after %s", first_line(error))
        retries = (
            partial(load_batch, retry_batch)
            for retry_batch in _split_into_retry_batches(source, batch)
        )
        return dict(ChainMap(*run_concurrently(warehouse.spark, *retries)))

    return load_batch(months)


def backfill(
    warehouse: Warehouse,
    source: DataFrame,
    now: datetime,
    start: int = FIRST_MONTH,
    end: int | None = None,
    force: bool = False,
) -> list[MonthLoad]:
    """Load the months from ``start`` to ``end`` (default: the source's latest).

    The resulting table is the same as calling ``load_month`` for each month, but the source is
    scanned once. A failed month is recorded as an error and does not stop the others.
    """
    end = resolve_month(source, end)
    plan = sorted(plan_backfill(warehouse.fact.read(), start, end, force).collect())
    pending_months = [row.yyyymm for row in plan if row.action != SKIP]
    failures = (
        _extract_with_fallback(warehouse, source, now, pending_months)
        if pending_months
        else {}
    )
    row_counts = warehouse.fact.row_counts(
        [month for month in pending_months if month not in failures]
    )
    loads = [
        _build_month_load(*row, row_counts.get(row.yyyymm, 0), failures.get(row.yyyymm))
        for row in plan
    ]
    _write_load_log(warehouse, loads, now)
    status_counts = Counter(load.status for load in loads)
    log.info(
        "backfill: %d months processed, %d skipped, %d failed; %d rows added",
        status_counts[PROCESSED],
        status_counts[SKIPPED],
        status_counts[ERROR],
        sum(load.rows_added for load in loads),
    )
    return loads


def backfill_new_sites(
    warehouse: Warehouse, source: DataFrame, now: datetime
) -> DataFrame:
    """Append and return rows for active sites that are missing from already loaded months.

    A forced backfill would also add them, but would overwrite other sites' attribute snapshots.
    This job is idempotent, leaves existing rows unchanged and does not populate unloaded months.
    """
    table = warehouse.fact
    enriched_df = enrich(
        source, warehouse.registry.read(), now, list_months(table.read())
    )
    missing_df = checkpoint(filter_unloaded_sites(enriched_df, table.read()))
    table.append_whole(missing_df)
    for month, row_count, site_count in sorted(month_inventory(missing_df).collect()):
        log.info("%d gained %d rows of %d sites", month, row_count, site_count)
    backfilled_keys_df = checkpoint(missing_df.select("yyyymm", "origin").distinct())
    return lookup_join(table.read(), backfilled_keys_df, "yyyymm", "origin")
