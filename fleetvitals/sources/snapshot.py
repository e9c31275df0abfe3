"""Readers for a snapshot: a folder that stores each table as ``<table>.parquet``.

A table may be one file, a folder of files or a folder partitioned by month. Schemas are
explicit, so opening a table does not trigger a Spark job for schema inference.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetvitals import schemas

# Default current time for snapshot queries, fixed so that results are reproducible.
SNAPSHOT_TIME = datetime(2025, 3, 15, tzinfo=UTC)


def table_path(folder: str, table_name: str) -> str:
    """Return the path of a table within a snapshot folder."""
    return f"{folder}/{table_name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the Parquet data at ``path``, selecting the columns of ``schema`` in order."""
    return spark.read.schema(schema).parquet(path).selectExpr(*schema.names)


def read_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Read the fleet's measurements by month, origin and device, with site attributes."""
    return read_parquet(spark, table_path(folder, "cwv_monthly"), schemas.FACT)


def read_source(spark: SparkSession, folder: str) -> DataFrame:
    """Read the public monthly measurements for the whole web."""
    return read_parquet(spark, table_path(folder, "device_summary"), schemas.SOURCE)


def read_staged_releases(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw source releases, before validation."""
    return read_parquet(
        spark, table_path(folder, "staged_releases"), schemas.STAGED_RELEASES
    )


def read_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored site registry."""
    return read_parquet(spark, table_path(folder, "origins"), schemas.REGISTRY)


def read_site_list(spark: SparkSession, folder: str) -> DataFrame:
    """Read a full site list that has not been loaded yet, with every field as a string."""
    return read_parquet(spark, table_path(folder, "registry_export"), schemas.SITE_LIST)


def read_site_list_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Read the small site list batches to append or merge, each with the time it was sent."""
    return read_parquet(
        spark, table_path(folder, "registry_additions"), schemas.SITE_LIST_BATCHES
    )


def read_site_list_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read manually created site lists as numbered lines of raw CSV text."""
    return read_parquet(
        spark, table_path(folder, "registry_files"), schemas.SITE_LIST_LINES
    )


def read_job_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read the log of warehouse queries and the bytes they scanned."""
    return read_parquet(spark, table_path(folder, "query_jobs"), schemas.JOB_LOG)
