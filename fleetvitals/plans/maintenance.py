"""Maintenance jobs for the fact table: month deletion, deduplication and compaction."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    row_number,
    struct,
    xxhash64,
)

from fleetvitals.functions.months import check_month
from fleetvitals.metrics import CORE_P75_COLUMNS
from fleetvitals.operators.extraction import month_row_counts
from fleetvitals.operators.joins import split_by_key_hash
from fleetvitals.operators.quality import drop_repeats, repeated_keys
from fleetvitals.operators.slices import union_by_name
from fleetvitals.schemas import FACT_KEY
from fleetvitals.session import checkpoint
from fleetvitals.sources.warehouse import FACT_CLUSTERING, Warehouse

log = logging.getLogger(__name__)

FILES_PER_MONTH = 4


def delete_month(warehouse: Warehouse, month: int) -> None:
    """Drop one month's partition from the fact table, if it exists."""
    warehouse.fact.drop([check_month(month)])
    log.info("%s has no rows for %d", warehouse.fact.name, month)


def repair_duplicates(warehouse: Warehouse) -> DataFrame:
    """Deduplicate by month, origin and device, and return the row kept for each duplicate key.

    Only partitions with duplicates are rewritten, and only after verifying that the retained
    and removed rows in each one add up to its original row count.
    """
    table = warehouse.fact
    duplicate_keys = checkpoint(repeated_keys(table.read()))
    removed_counts = dict(
        duplicate_keys.groupBy("yyyymm").sum("rows_removed").collect()
    )
    counts_before = table.row_counts(removed_counts)
    expected_counts = {
        month: counts_before[month] - n for month, n in removed_counts.items()
    }

    def split_candidates(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        return split_by_key_hash(
            df, duplicate_keys.select(*FACT_KEY), sum(removed_counts.values())
        )

    def deduplicate(df: DataFrame) -> DataFrame:
        candidates, unique_rows = split_candidates(df)
        return union_by_name(unique_rows, drop_repeats(candidates))

    def verify_row_counts(deduplicated: DataFrame) -> None:
        actual_counts = dict(month_row_counts(deduplicated).collect())
        if actual_counts != expected_counts:
            raise RuntimeError(
                f"repair would keep {actual_counts} rows per month instead of {expected_counts}"
            )

    if removed_counts:
        table.rewrite(removed_counts, deduplicate, verify_row_counts)
    log.info(
        "removed %d repeated rows from %d months",
        sum(removed_counts.values()),
        len(removed_counts),
    )

    kept, _ = split_candidates(
        table.read().filter(col("yyyymm").isin(list(removed_counts)))
    )
    join_condition = [
        col(f"kept.{name}").eqNullSafe(col(f"repeats.{name}")) for name in FACT_KEY
    ]
    retained_rows = kept.alias("kept").join(
        duplicate_keys.alias("repeats"), join_condition
    )
    return retained_rows.select(
        "repeats.*", "dealer_name", *CORE_P75_COLUMNS, "extracted_at"
    )


def _monthly_checksums(fact: DataFrame) -> dict[int, tuple]:
    """Return each month's row count and order-independent checksum (the sum of its row hashes)."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*fact.columns, *map(isnull, fact.columns)).cast("decimal(38,0)")
    checksums = fact.groupBy("yyyymm").agg(count("*"), F.sum(row_hash))
    return {row[0]: row[1:] for row in checksums.collect()}


def file_layout(fact: DataFrame) -> DataFrame:
    """Return each data file's row count and origin range, numbered in key order within a month."""
    window = Window.partitionBy("yyyymm").orderBy(
        "first_origin", "last_origin", "keys", "file"
    )
    return (
        fact.groupBy("yyyymm", col("_metadata.file_path").alias("file"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("origin").alias("origins"),
            F.min("origin").alias("first_origin"),
            F.max("origin").alias("last_origin"),
            array(*(agg(struct(*FACT_CLUSTERING)) for agg in (F.min, F.max))).alias(
                "keys"
            ),
        )
        .withColumn("file_no", row_number().over(window).cast("long"))
        .select(
            "yyyymm", "file_no", "row_count", "origins", "first_origin", "last_origin"
        )
    )


def compact(
    warehouse: Warehouse,
    months: Sequence[int] | None = None,
    files_per_month: int = FILES_PER_MONTH,
) -> DataFrame:
    """Compact ``months`` (default: all) into a few clustered files and return the ``file_layout``.

    Every append adds files that span all sites, so single-site lookups scan more files over time.
    The new files replace the old ones only after their row counts and checksums are verified.
    """
    if files_per_month < 1:
        raise ValueError("a month needs at least one file")
    table = warehouse.fact
    month_filter = (
        lit(True)
        if months is None
        else col("yyyymm").isin(list(map(check_month, months)))
    )
    expected_checksums = _monthly_checksums(table.read().filter(month_filter))
    files_before = len(table.read().inputFiles())

    def verify_checksums(compacted: DataFrame) -> None:
        if _monthly_checksums(compacted) != expected_checksums:
            raise RuntimeError("the compacted files do not hold the same rows")

    if expected_checksums:
        table.rewrite(
            expected_checksums, lambda df: df, verify_checksums, files_per_month
        )
    log.info(
        "%s had %d files and has %d",
        table.name,
        files_before,
        len(table.read().inputFiles()),
    )
    return file_layout(table.read().filter(month_filter))
