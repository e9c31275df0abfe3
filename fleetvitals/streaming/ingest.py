"""Streaming ingestion of source files into a fact table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from fleetvitals import schemas
from fleetvitals.operators.extraction import enrich
from fleetvitals.sources import files
from fleetvitals.sources.layout import range_partition_and_sort, pinned
from fleetvitals.sources.snapshot import read_parquet
from fleetvitals.sources.warehouse import FACT_CLUSTERING, Warehouse
from fleetvitals.streaming.runner import Feed

STREAMED_FACT = "cwv_streamed"


def ingest_source(
    warehouse: Warehouse, feed: Feed, registry: DataFrame, now: datetime | None = None
) -> StreamingQuery:
    """Enrich incoming source rows from ``registry`` and append them, partitioned by month.

    Duplicate source rows must be preserved, so a replayed batch cannot be detected by its content.
    Instead, each batch is published atomically to a folder named by its batch ID, which is why this
    table is separate from the batch-loaded fact table. Both use the same clustering. Rows are
    timestamped with ``now``, which defaults to the micro-batch timestamp.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        folder = f"{STREAMED_FACT}/batch={batch_id}"
        if not files.exists(warehouse.spark, warehouse.path(folder)):
            clustered_df = range_partition_and_sort(
                pinned(batch_df), ["yyyymm", *FACT_CLUSTERING]
            )
            warehouse.publish(folder, clustered_df, partition_by=["yyyymm"])

    stream_df = feed.read(warehouse.spark, schemas.SOURCE)
    enriched_df = enrich(stream_df, registry, now or current_timestamp())
    return feed.start(
        warehouse, STREAMED_FACT, enriched_df.writeStream.foreachBatch(write_batch)
    )


def read_streamed_fact(warehouse: Warehouse) -> DataFrame:
    """Read the 45-column fact rows from all completed batches."""
    folder = files.make_folder(warehouse.spark, warehouse.path(STREAMED_FACT))
    return read_parquet(warehouse.spark, folder, schemas.FACT)
