"""Streaming aggregation of daily query cost from the job log."""

from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fleetvitals import schemas
from fleetvitals.functions.months import utc_day
from fleetvitals.operators.usage import BYTES_COLUMN, USD_PER_TB, cost_aggregates
from fleetvitals.sources.tables import AtomicSwapTable
from fleetvitals.sources.warehouse import Warehouse
from fleetvitals.streaming.runner import Feed, foreach_batch_writer, stateful_session


def daily_cost_table(warehouse: Warehouse) -> AtomicSwapTable:
    """Return the table of job count, terabytes scanned and cost per UTC day and workload."""
    schema = "day date, workload string, jobs long, tb_scanned double, cost_usd double"
    return warehouse.swap_table("daily_scan_cost", StructType.fromDDL(schema))


def track_daily_cost(
    warehouse: Warehouse, feed: Feed, usd_per_tb: float = USD_PER_TB
) -> StreamingQuery:
    """Start a stream that maintains ``daily_cost_table``, deduplicating by job ID.

    Duplicates are dropped however late they arrive. The state store holds all job IDs seen so far
    and running totals per day and workload, so each micro-batch looks up only its own jobs.
    """
    costs_df = (
        feed.read(stateful_session(warehouse.spark), schemas.JOB_LOG)
        .select(
            "job_id",
            BYTES_COLUMN,
            "workload",
            utc_day(col("creation_time")).alias("day"),
        )
        .dropDuplicates(["job_id"])
        .groupBy("day", "workload")
        .agg(*cost_aggregates(usd_per_tb))
    )
    writer = foreach_batch_writer(
        costs_df, daily_cost_table(warehouse).replace
    ).outputMode("complete")
    return feed.start(warehouse, "daily_scan_cost", writer)
