"""Dry runs of the batch jobs, each taking a Spark session and a snapshot folder.

Each loads the snapshot data it needs into a scratch warehouse, runs the real job there and
returns the resulting data. The snapshot is never modified, so a dry run previews the effect of
a load, forced rebuild or repair before it runs in production.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from fleetvitals.functions import exact
from fleetvitals.metrics import CORE_P75_COLUMNS
from fleetvitals.operators import extraction, web
from fleetvitals.operators.checks import month_inventory
from fleetvitals.operators.scorecard import COVERAGE_COLUMNS
from fleetvitals.operators.slices import active_sites, latest_month, list_months
from fleetvitals.plans import (
    dashboards,
    loading,
    maintenance,
    registry,
    report,
    routines,
    setup,
    summaries,
    validation,
)
from fleetvitals.schemas import FACT_KEY
from fleetvitals.session import checkpoint, run_concurrently, new_scratch_path
from fleetvitals.sources.site_lists import write_registry_csv
from fleetvitals.sources.snapshot import (
    SNAPSHOT_TIME,
    read_fact,
    read_registry,
    read_site_list,
    read_site_list_batches,
    read_site_list_lines,
    read_source,
)
from fleetvitals.sources.warehouse import Warehouse


def _warehouse_with_registry(spark: SparkSession, folder: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    warehouse.registry.append(read_registry(spark, folder))
    return warehouse


def _warehouse_with_fact(spark: SparkSession, folder: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    setup.import_history(warehouse, read_fact(spark, folder))
    return warehouse


def _warehouse_with_registry_and_fact(spark: SparkSession, folder: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    setup.import_tables(
        warehouse, read_registry(spark, folder), read_fact(spark, folder)
    )
    return warehouse


def _export_site_list_csv(spark: SparkSession, folder: str) -> str:
    path = new_scratch_path(spark, "site_list")
    write_registry_csv(read_site_list(spark, folder), path)
    return path


def _count_stored_rows_by_month(warehouse: Warehouse, *extra_aggs: Column) -> DataFrame:
    return (
        warehouse.fact.read()
        .groupBy("yyyymm")
        .agg(count("*").alias("rows_after"), *extra_aggs)
    )


# Table setup and registry loads


def setup_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create and populate both tables, rerun the setup, and describe the resulting tables."""
    scratch = Warehouse.scratch(spark)
    warehouse = setup.create_tables(spark, scratch.namespace)
    setup.import_tables(
        warehouse, read_registry(spark, folder), read_fact(spark, folder)
    )
    return setup.describe_tables(setup.create_tables(spark, scratch.namespace))


def registry_full_load(
    spark: SparkSession, folder: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Overwrite the registry from a CSV of the pending site list and return the result."""
    warehouse, csv_path = run_concurrently(
        spark,
        lambda: _warehouse_with_registry(spark, folder),
        lambda: _export_site_list_csv(spark, folder),
    )
    registry.load_registry(warehouse, csv_path, now)
    return warehouse.registry.read()


def registry_append_load(
    spark: SparkSession, folder: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Clean and append each site list batch, then return the registry."""
    warehouse = _warehouse_with_registry(spark, folder)
    registry.append_site_lists(warehouse, read_site_list_batches(spark, folder), now)
    return warehouse.registry.read()


def registry_upsert(
    spark: SparkSession, folder: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Upsert the site list batches into the registry and return the result."""
    warehouse = _warehouse_with_registry(spark, folder)
    registry.upsert_registry(warehouse, read_site_list_batches(spark, folder), now)
    return warehouse.registry.read()


def registry_csv_parse(
    spark: SparkSession, folder: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Parse the manually created site lists using their headers and flag invalid lines."""
    lines = read_site_list_lines(spark, folder)
    return registry.validate_site_lists(Warehouse.scratch(spark), lines, now)


def registry_file_intake(
    spark: SparkSession, folder: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Ingest the manually created site lists and return each file's status and rows added."""
    lines = read_site_list_lines(spark, folder)
    return registry.ingest_site_list_files(
        _warehouse_with_registry(spark, folder), lines, now
    )


# Fact table


def monthly_extract(
    spark: SparkSession, folder: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Load the latest source month, unless already loaded, and return its fact rows."""
    warehouse = _warehouse_with_registry_and_fact(spark, folder)
    load = loading.load_month(warehouse, read_source(spark, folder), now)
    return warehouse.fact.read().filter(
        col("yyyymm") == (load.yyyymm if load else None)
    )


def monthly_force_reload(
    spark: SparkSession, folder: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Force-reload the latest stored month and summarise by month and platform version."""
    warehouse = _warehouse_with_registry_and_fact(spark, folder)
    if month := latest_month(warehouse.fact.read()):
        loading.load_month(
            warehouse, read_source(spark, folder), now, month, force=True
        )
    return (
        warehouse.fact.read()
        .groupBy("yyyymm", "platform_version")
        .agg(
            count("*").alias("row_count"),
            count_distinct("origin").alias("origins"),
            exact.total("p75_lcp").alias("lcp_sum"),
            count_if(col("extracted_at") == lit(now)).alias("fresh_rows"),
        )
    )


def plan_backfill(
    spark: SparkSession, folder: str, start: int = loading.FIRST_MONTH
) -> DataFrame:
    """List the months a backfill would load or skip, up to the latest source month. Read-only."""
    end = latest_month(read_source(spark, folder))
    return extraction.plan_backfill(read_fact(spark, folder), start, end).orderBy(
        "yyyymm"
    )


def history_backfill(
    spark: SparkSession, folder: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Run a backfill and return each month's action and row counts before and after."""
    warehouse = _warehouse_with_registry_and_fact(spark, folder)
    loads = loading.backfill(warehouse, read_source(spark, folder), now)
    return (
        loading.loads_to_dataframe(spark, loads)
        .select("yyyymm", "existing_rows", "action", "rows_added")
        .join(_count_stored_rows_by_month(warehouse), "yyyymm", "left")
        .fillna(0)
    )


def history_backfill_forced(
    spark: SparkSession, folder: str, start: int = 202408, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Force a backfill from ``start`` onwards and return each month's action and counts."""
    warehouse = _warehouse_with_registry_and_fact(spark, folder)
    counts_before = checkpoint(
        _count_stored_rows_by_month(warehouse).toDF("yyyymm", "existing_rows")
    )
    loads = loading.backfill(
        warehouse, read_source(spark, folder), now, start, force=True
    )
    counts_after = _count_stored_rows_by_month(
        warehouse,
        count_distinct("origin").alias("origins_after"),
        count_distinct("dealer_group").alias("groups_after"),
    )
    return (
        counts_before.join(
            loading.loads_to_dataframe(spark, loads).select("yyyymm", "action"),
            "yyyymm",
            "full",
        )
        .join(counts_after, "yyyymm", "left")
        .fillna(0)
        .fillna("keep")
    )


def new_site_catch_up(
    spark: SparkSession, folder: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Backfill newly registered sites into already loaded months and return the added rows."""
    added_rows = loading.backfill_new_sites(
        _warehouse_with_registry_and_fact(spark, folder),
        read_source(spark, folder),
        now,
    )
    attributes = ("dealer_name", "dealer_group", "platform_version")
    return added_rows.select(*FACT_KEY, *attributes, *CORE_P75_COLUMNS, "extracted_at")


def month_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the latest month and return each month's row counts before and after."""
    warehouse = _warehouse_with_fact(spark, folder)
    counts_before = checkpoint(
        _count_stored_rows_by_month(warehouse).toDF("yyyymm", "rows_before")
    )
    if month := latest_month(warehouse.fact.read()):
        maintenance.delete_month(warehouse, month)
    counts_after = _count_stored_rows_by_month(
        warehouse, count_distinct("origin").alias("origins_after")
    )
    return counts_before.join(counts_after, "yyyymm", "left").fillna(0)


def fact_duplicate_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the fact table; return each duplicate key's removed count and retained row."""
    return maintenance.repair_duplicates(_warehouse_with_fact(spark, folder))


# End-to-end pipelines


def initial_setup_run(
    spark: SparkSession, folder: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Run the initial setup and return each month's row count, site count and coverage."""
    namespace = Warehouse.scratch(spark).namespace
    csv_path = _export_site_list_csv(spark, folder)
    source = read_source(spark, folder)
    result = routines.initial_setup(spark, namespace, csv_path, source, now)
    active_count = (
        active_sites(result.warehouse.registry.read()).agg(count("*")).scalar()
    )
    return (
        month_inventory(result.warehouse.fact.read())
        .withColumn("active_sites", active_count)
        .withColumn("coverage_pct", exact.percent("origins", "active_sites"))
    )


def monthly_update_run(
    spark: SparkSession, folder: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Run the monthly load, validation and report, and return the load summary per device."""
    warehouse = _warehouse_with_registry_and_fact(spark, folder)
    return routines.monthly_update(warehouse, read_source(spark, folder), now).summary


# Data quality checks, reports, dashboards and summaries


def data_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Run the data quality checks and return their results, including an overall status."""
    fact_reader = partial(read_fact, spark, folder)
    registry_reader = partial(read_registry, spark, folder)
    return validation.validate(
        Warehouse.scratch(spark), fact_reader, registry_reader
    ).verdicts


def monthly_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write all report tables for the latest month and return the scorecard."""
    fact = read_fact(spark, folder)
    sites = read_registry(spark, folder)
    tables = report.write_report(Warehouse.scratch(spark), fact, sites)
    return tables["scorecard"].drop(*COVERAGE_COLUMNS)


def fleet_overview_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh all fleet overview panels and return the headline panel."""
    fact = read_fact(spark, folder)
    sites = read_registry(spark, folder)
    return dashboards.refresh_fleet_overview(Warehouse.scratch(spark), fact, sites)[
        "headline"
    ]


def worst_offenders_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh all worst offenders panels and return the 25 worst rows per core metric."""
    panels = dashboards.refresh_worst_offenders(
        Warehouse.scratch(spark), read_fact(spark, folder)
    )
    return panels["worst_sites"]


def site_drilldown_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh all drill-down panels and return each site's attributes and status."""
    panels = dashboards.refresh_site_drilldown(
        Warehouse.scratch(spark), read_fact(spark, folder)
    )
    return panels["site_overview"]


def region_summary_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build the region and state summary for earlier months, then add the latest incrementally."""
    warehouse = Warehouse.scratch(spark)
    fact = read_fact(spark, folder)
    months = list_months(fact)
    summaries.refresh_region_summary(warehouse, fact, months[:-1])
    return summaries.refresh_region_summary(warehouse, fact, months[-1:])


def approx_distinct_origins(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the source's distinct origins at four aggregation levels from stored sketches."""
    source = read_source(spark, folder)
    return web.distinct_origins(
        summaries.refresh_origin_sketches(Warehouse.scratch(spark), source)
    )
