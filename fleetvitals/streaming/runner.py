"""File sources and micro-batch execution helpers for Structured Streaming jobs."""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from fleetvitals.session import clone_session, task_count
from fleetvitals.sources import files
from fleetvitals.sources.snapshot import read_parquet
from fleetvitals.sources.warehouse import Warehouse

# Keep unbounded state off-heap in RocksDB, unless the session overrides these settings.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Feed:
    """A streaming source backed by a directory of Parquet files.

    With an ``interval`` such as '5 minutes', the job polls the directory on that trigger.
    Without one, it processes the available files and stops, which suits scheduled runs.
    ``only`` restricts a run to specific files, given as paths relative to the directory.
    """

    path: str
    max_files_per_batch: int | None = None
    interval: str | None = None
    only: Sequence[str] = ()

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the directory as a streaming DataFrame."""
        # By default, Spark ignores files more than a week older than the newest file.
        reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        path = self.path
        if self.only:
            escaped_names = ",".join(
                re.sub(r"[\\*?,{}\[\]]", r"\\\g<0>", name) for name in self.only
            )
            reader = reader.option("basePath", path)
            path = f"{path}/{{{escaped_names}}}"
        return reader.parquet(path).selectExpr(*schema.names)

    def start(
        self, warehouse: Warehouse, job_name: str, writer: DataStreamWriter
    ) -> StreamingQuery:
        """Start ``writer``, resuming from the warehouse's checkpoint for ``job_name``."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.queryName(f"{warehouse.namespace}.{job_name}")
            .option("checkpointLocation", warehouse.path(f"checkpoints/{job_name}"))
            .trigger(**trigger)
            .start()
        )


def stateful_session(spark: SparkSession) -> SparkSession:
    """Clone the session for a stream with unbounded state. The stream retains these settings."""
    state_store_conf = {
        key: spark.conf.get(key, default)
        for key, default in _LARGE_STATE_SETTINGS.items()
    }
    return clone_session(
        spark,
        {**state_store_conf, "spark.sql.shuffle.partitions": str(task_count(spark))},
    )


def foreach_batch_writer(
    df: DataFrame, process_batch: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Return a writer that passes each batch to ``process_batch``, which must be idempotent."""
    return df.writeStream.foreachBatch(lambda batch_df, _: process_batch(batch_df))


def replay(
    spark: SparkSession,
    table_path: str,
    schema: StructType,
    landing_dir: str,
    batches: int,
) -> Iterator[Feed]:
    """Replay a stored table as ``batches`` feeds. Run the job to completion on each feed.

    Each feed covers a subset of the table's files. Spark cannot stream part of a file, so a table
    with too few files is first hash-partitioned by row into ``landing_dir``.
    """
    df = read_parquet(spark, table_path, schema)
    if len(input_files := df.inputFiles()) >= batches:
        root = files.absolute_path(spark, table_path)
        relative_paths = sorted(
            unquote(urlsplit(uri).path).removeprefix(f"{root}/") for uri in input_files
        )
        yield from (
            Feed(table_path, only=relative_paths[batch_id::batches])
            for batch_id in range(batches)
        )
        return
    staging_dir = f"{landing_dir}_outbox"
    batched_df = df.withColumn("delivery", expr(f"pmod(xxhash64(*), {batches:d})"))
    batched_df.write.partitionBy("delivery").parquet(staging_dir)
    files.make_folder(spark, landing_dir)
    for batch_id in range(batches):
        if files.exists(spark, partition_dir := f"{staging_dir}/delivery={batch_id}"):
            files.move(spark, partition_dir, f"{landing_dir}/delivery={batch_id}")
        yield Feed(landing_dir)
