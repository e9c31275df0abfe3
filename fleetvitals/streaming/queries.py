"""Query wrappers that run the streaming jobs given a session and a snapshot folder.

Each replays a whole table into a scratch warehouse in several batches and returns the job's
output table. The job stops and resumes between batches.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetvitals import schemas
from fleetvitals.metrics import CORE_P75_COLUMNS
from fleetvitals.schemas import FACT_KEY
from fleetvitals.sources.snapshot import SNAPSHOT_TIME, read_registry, table_path
from fleetvitals.sources.warehouse import Warehouse
from fleetvitals.streaming import alerts, ingest, registry, usage, vitals
from fleetvitals.streaming.runner import Feed, replay

BATCHES = 3

_SCHEMAS = {
    "device_summary": schemas.SOURCE,
    "cwv_monthly": schemas.FACT,
    "registry_additions": schemas.SITE_LIST_BATCHES,
    "query_jobs": schemas.JOB_LOG,
}


def _run_streaming_job(
    spark: SparkSession,
    folder: str,
    table_name: str,
    job: Callable[[Warehouse, Feed], StreamingQuery],
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    path = table_path(folder, table_name)
    for feed in replay(
        spark, path, _SCHEMAS[table_name], warehouse.path("inbox"), BATCHES
    ):
        job(warehouse, feed).awaitTermination()
    return warehouse


def stream_source_ingest(
    spark: SparkSession, folder: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Stream the source, enrich it from the registry and return the stored fact rows."""
    job = partial(ingest.ingest_source, registry=read_registry(spark, folder), now=now)
    fact_df = ingest.read_streamed_fact(
        _run_streaming_job(spark, folder, "device_summary", job)
    )
    return fact_df.select(
        *FACT_KEY, "dealer_name", "dealer_group", "platform_version", *CORE_P75_COLUMNS
    )


def stream_pass_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Stream fact rows and return monthly pass rates per device."""
    warehouse = _run_streaming_job(
        spark, folder, "cwv_monthly", vitals.track_pass_rates
    )
    return vitals.pass_rates_table(warehouse).read()


def stream_change_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return regression and improvement alerts, each raised once after both its months arrive."""
    warehouse = _run_streaming_job(
        spark, folder, "cwv_monthly", alerts.raise_change_alerts
    )
    return alerts.raised_alerts(warehouse)


def stream_site_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream fact rows and return the latest measurements for each site and device."""
    warehouse = _run_streaming_job(
        spark, folder, "cwv_monthly", vitals.track_site_status
    )
    return vitals.site_status_table(warehouse).read().drop("extracted_at")


def stream_registry_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert site lists that may arrive out of order and return the resulting registry."""
    warehouse = _run_streaming_job(
        spark, folder, "registry_additions", registry.track_registry
    )
    return registry.live_registry(warehouse)


def stream_daily_scan_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the job log and return the daily query cost per workload."""
    warehouse = _run_streaming_job(spark, folder, "query_jobs", usage.track_daily_cost)
    return usage.daily_cost_table(warehouse).read()
