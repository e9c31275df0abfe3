"""Small summary tables that are refreshed incrementally by month partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetvitals.functions.months import check_month
from fleetvitals.operators import cohorts, web
from fleetvitals.operators.slices import list_months
from fleetvitals.sources.warehouse import Warehouse


def _refresh_summary(
    warehouse: Warehouse,
    table_name: str,
    summarise,
    df: DataFrame,
    months: Sequence[int] | None,
) -> DataFrame:
    target_months = (
        list_months(df) if months is None else [check_month(month) for month in months]
    )
    summary = summarise(df.filter(df.yyyymm.isin(target_months)))
    table = warehouse.partitioned_table(table_name, summary.schema.toNullable())
    existing_partitions = table.partitions() if months is None else []
    table.replace(summary, sorted({*target_months, *existing_partitions}))
    return table.read()


def refresh_region_summary(
    warehouse: Warehouse, fact: DataFrame, months: Sequence[int] | None = None
) -> DataFrame:
    """Rebuild the region and state summary for ``months`` (default: all) and return the table."""
    return _refresh_summary(
        warehouse, "region_summary", cohorts.region_summary, fact, months
    )


def refresh_origin_sketches(
    warehouse: Warehouse, source: DataFrame, months: Sequence[int] | None = None
) -> DataFrame:
    """Rebuild the source's origin sketches for ``months`` (default: all) and return the table."""
    return _refresh_summary(
        warehouse, "origin_sketches", web.origin_sketches, source, months
    )
