"""Load site lists into the registry table by overwrite, append or upsert."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit

from fleetvitals.operators import csv_files, csv_lines
from fleetvitals.operators import registry as ops
from fleetvitals.schemas import SITE_LIST_BATCHES
from fleetvitals.session import checkpoint, run_concurrently
from fleetvitals.sources.site_lists import read_registry_csv
from fleetvitals.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

BLANK_ORIGINS = "quarantine/blank_origins"
MALFORMED_LINES = "quarantine/malformed_lines"
REJECTED_FILES = "quarantine/rejected_files"
REJECTED_LISTS = "quarantine/rejected_lists"
DUPLICATE_APPENDS = "audit/appended_again"
PARSED_LISTS = "intake/parsed_site_lists"


@dataclass(frozen=True)
class RegistryLoadResult:
    """Load statistics. ``issues`` counts blank, not_https and duplicate origins in the input."""

    rows_written: int
    table_rows: int
    already_registered: int
    issues: dict[str, int]


@dataclass(frozen=True)
class RegistryMergeResult:
    """Counts of rows inserted, updated and left unchanged by an upsert."""

    inserted: int
    updated: int
    kept: int


def _with_run_timestamp(df: DataFrame, now: datetime) -> DataFrame:
    return df.withColumn("run_at", lit(now))


def _quarantine_blank_origins(
    warehouse: Warehouse, site_list: DataFrame, now: datetime
) -> None:
    warehouse.record(
        BLANK_ORIGINS,
        _with_run_timestamp(ops.blank_origins(site_list).to(SITE_LIST_BATCHES), now),
    )


def _log_origin_issues(site_list: DataFrame, list_key: Sequence[str]) -> dict[str, int]:
    issues = ops.registry_issues(site_list, list_key).collect()
    for issue, count, examples in issues:
        if count:
            log.warning("%d listed origins are %s, first: %s", count, issue, examples)
    return {issue: count for issue, count, _ in issues}


def _report_collisions(warehouse: Warehouse, sites: DataFrame, now: datetime) -> int:
    observation = Observation()
    existing_sites = ops.already_registered(sites, warehouse.registry.read())
    warehouse.record(
        DUPLICATE_APPENDS,
        _with_run_timestamp(existing_sites, now).observe(
            observation, F.count("*").alias("n")
        ),
    )
    if collision_count := observation.get["n"]:
        log.warning(
            "%d appended origins were registered already, so their fact rows will double; see %s",
            collision_count,
            warehouse.path(DUPLICATE_APPENDS),
        )
    return collision_count


def load_site_list(
    warehouse: Warehouse,
    site_list: DataFrame,
    now: datetime,
    append: bool = False,
    list_key: Sequence[str] = (),
) -> RegistryLoadResult:
    """Audit and clean a site list, then overwrite or append to the registry.

    Origin issues are only logged as warnings, and rows without an origin are quarantined. If
    ``list_key`` is given, ``site_list`` contains multiple lists and each is cleaned separately.
    """
    table = warehouse.registry
    observation = Observation()
    registry_rows = ops.to_registry_rows(
        ops.clean_site_list(site_list, list_key), now
    ).observe(observation, F.count("*").alias("n"))

    def write_registry() -> int:
        if not append:
            table.replace(registry_rows)
            return 0
        collision_count = _report_collisions(
            warehouse, ops.normalize_origins(site_list), now
        )
        table.append(registry_rows)
        return collision_count

    collision_count, issues, _ = run_concurrently(
        warehouse.spark,
        write_registry,
        lambda: _log_origin_issues(site_list, list_key),
        lambda: _quarantine_blank_origins(warehouse, site_list, now),
    )
    result = RegistryLoadResult(
        observation.get["n"], table.read().count(), collision_count, issues
    )
    log.info(
        "wrote %d rows; %s now has %d",
        result.rows_written,
        table.name,
        result.table_rows,
    )
    return result


def load_registry(
    warehouse: Warehouse, csv_path: str, now: datetime, append: bool = False
) -> RegistryLoadResult:
    """Run ``load_site_list`` on a CSV site list. Parse errors are raised before any write."""
    site_list = read_registry_csv(warehouse.spark, csv_path)
    return load_site_list(warehouse, checkpoint(site_list), now, append)


def ingest_site_list_files(
    warehouse: Warehouse, lines: DataFrame, now: datetime
) -> DataFrame:
    """Append raw CSV site lists, all-or-nothing per file, and return each file's load status.

    Every line of a rejected file is quarantined with the reason. The result contains ``file_id``,
    ``status``, ``records`` (the record count of a loaded file) and ``rows_added``.
    """
    records = checkpoint(csv_files.parse_csv_records(lines))
    file_statuses = checkpoint(
        csv_files.validate_files(records, lines.select("file_id").distinct())
    )
    site_list = checkpoint(csv_files.extract_site_rows(records, file_statuses))

    rejected_files = file_statuses.filter(col("status") != csv_files.LOADED)
    rejected_lines = lines.join(
        rejected_files.select("file_id", "status", "fault_line"), "file_id"
    )
    warehouse.record(REJECTED_LISTS, _with_run_timestamp(rejected_lines, now))
    load_site_list(warehouse, site_list, now, append=True, list_key=["file_id"])

    sites = ops.normalize_origins(site_list)
    added_counts = sites.groupBy("file_id").agg(count_distinct("origin").alias("n"))
    return file_statuses.join(added_counts, "file_id", "left").selectExpr(
        "file_id", "status", "records", "coalesce(n, 0) AS rows_added"
    )


def append_site_lists(
    warehouse: Warehouse, batches: DataFrame, now: datetime
) -> RegistryLoadResult:
    """Append site list batches in one job, cleaning each separately and dropping resent lines."""
    distinct_lines = checkpoint(batches.distinct())
    return load_site_list(
        warehouse, distinct_lines, now, append=True, list_key=["batch_id"]
    )


def upsert_registry(
    warehouse: Warehouse, batches: DataFrame, now: datetime
) -> RegistryMergeResult:
    """Upsert site lists into the registry, updating existing sites instead of duplicating them.

    The upsert is idempotent, and an interrupted run leaves the previous registry intact.
    """
    table = warehouse.registry
    latest_records = checkpoint(
        ops.conform_fields(ops.get_latest_per_origin(ops.normalize_origins(batches)))
    )
    observation = Observation()
    action_counts = (
        count_if(col("action") == a).alias(a) for a in ("inserted", "updated", "kept")
    )
    merged = ops.merge_registry(table.read(), latest_records).observe(
        observation, *action_counts
    )
    run_concurrently(
        warehouse.spark,
        lambda: table.replace(merged),
        lambda: _quarantine_blank_origins(warehouse, batches, now),
    )
    result = RegistryMergeResult(**observation.get)
    log.info(
        "%s: %d rows inserted, %d updated", table.name, result.inserted, result.updated
    )
    return result


def validate_site_lists(
    warehouse: Warehouse, lines: DataFrame, now: datetime
) -> DataFrame:
    """Parse manually created site lists and return every data line with its status.

    Files without an origin column are rejected, and malformed lines are quarantined with their
    raw text for manual correction.
    """
    parsed, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.publish(PARSED_LISTS, csv_lines.parse_site_lists(lines)),
        lambda: warehouse.record(
            REJECTED_FILES, _with_run_timestamp(csv_lines.rejected_files(lines), now)
        ),
    )
    malformed = parsed.filter(col("status") == "malformed").select(
        "file_id", "line_no", "line"
    )
    warehouse.record(MALFORMED_LINES, _with_run_timestamp(malformed, now))
    return parsed.drop("line")
