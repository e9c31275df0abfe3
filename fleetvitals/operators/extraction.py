"""Extract fact rows from the public source data and plan which months to load."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, when
from pyspark.sql.types import DoubleType, StructField

from fleetvitals.functions.months import check_month, month_range
from fleetvitals.operators.joins import lookup_join
from fleetvitals.operators.slices import active_sites, union_by_name
from fleetvitals.schemas import FACT, NAVIGATION_TYPES, SITE_ATTRIBUTES, SOURCE

LOAD, SKIP, REPLACE = "load", "skip", "replace"

_SOURCE_COLUMN_NAMES = {
    f"nav_{nav_type}": f"navigation_types_{nav_type}" for nav_type in NAVIGATION_TYPES
}


def scan_source(source: DataFrame, months: Sequence[int] | None = None) -> DataFrame:
    """Select the 38 source columns the fact table needs, optionally filtered to ``months``."""
    filtered = (
        source if months is None else source.filter(col("yyyymm").isin(list(months)))
    )
    return filtered.selectExpr(*SOURCE.names)


def _fact_column_expr(field: StructField) -> str:
    expr = f"CAST({_SOURCE_COLUMN_NAMES.get(field.name, field.name)} AS {field.dataType.simpleString()})"
    if isinstance(field.dataType, DoubleType):
        # Spark orders NaN above every number, so it would be rated poor instead of missing.
        expr = f"nanvl({expr}, NULL)"
    return f"{expr} AS {field.name}"


def enrich(
    source: DataFrame,
    registry: DataFrame,
    now: datetime,
    months: Sequence[int] | None = None,
) -> DataFrame:
    """Build the 45-column fact rows for active sites, snapshotting their current attributes.

    ``source`` may be a stream. Most of its rows are for origins outside the fleet, which
    ``lookup_join`` drops at the scan unless the fleet has millions of sites.
    """
    sites = active_sites(registry).select("origin", *SITE_ATTRIBUTES)
    return (
        lookup_join(scan_source(source, months), sites, "origin")
        .withColumn("extracted_at", lit(now))
        .selectExpr(*map(_fact_column_expr, FACT))
    )


def filter_unloaded_sites(extracted: DataFrame, fact: DataFrame) -> DataFrame:
    """Return the ``extracted`` rows whose site has no rows in ``fact`` for that month."""
    loaded_keys = fact.select("yyyymm", "origin").distinct()
    return extracted.join(loaded_keys, loaded_keys.columns, "left_anti").select(
        *FACT.names
    )


def month_row_counts(fact: DataFrame) -> DataFrame:
    """Return ``row_count`` per non-empty month. On a stored table this reads only file footers."""
    return fact.groupBy("yyyymm").agg(count("*").alias("row_count"))


def plan_backfill(
    fact: DataFrame, start: int, end: int | None, force: bool = False
) -> DataFrame:
    """Return each month from ``start`` to ``end`` with its ``existing_rows`` and planned action.

    The ``action`` is 'load' for an empty month and otherwise 'skip', or 'replace' when forced.
    The result is empty if ``end`` is before ``start`` or is None (as for an empty source).
    """
    start_month = lit(check_month(start)).cast("long")
    end_month = lit(None if end is None else check_month(end)).cast("long")
    calendar = fact.sparkSession.range(1, numPartitions=1).select(
        explode(month_range(start_month, end_month)).alias("yyyymm"),
        lit(0).alias("row_count"),
    )
    stored_counts = month_row_counts(
        fact.filter(col("yyyymm").between(start_month, end_month))
    )
    existing_rows = F.sum("row_count")
    action = when(existing_rows == 0, LOAD).otherwise(REPLACE if force else SKIP)
    return (
        union_by_name(calendar, stored_counts)
        .groupBy("yyyymm")
        .agg(existing_rows.alias("existing_rows"), action.alias("action"))
    )
