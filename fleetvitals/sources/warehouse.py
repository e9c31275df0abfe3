"""The warehouse: a catalog namespace and a folder containing the registry and the fact table."""

import re
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import cached_property, partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetvitals import schemas
from fleetvitals.session import run_concurrently, new_scratch_path
from fleetvitals.sources import files
from fleetvitals.sources.tables import PartitionedTable, AtomicSwapTable

REGISTRY_TABLE = "origins"
FACT_TABLE = "cwv_monthly"
FACT_CLUSTERING = ("origin", "oem_brand", "region")
RETIRED = "retired"

_MARKER = "_WAREHOUSE"


def _init_warehouse_folder(spark: SparkSession, folder: str) -> str:
    """Mark a new or empty folder as a warehouse, and return its fully qualified path.

    Jobs overwrite their outputs, so a non-empty folder without the marker is rejected.
    """
    entries = files.list_dir(spark, folder)
    if entries and _MARKER not in entries:
        raise ValueError(f"{folder} is neither empty nor a warehouse")
    qualified_path = files.make_folder(spark, folder)
    files.touch(spark, f"{qualified_path}/{_MARKER}")
    return qualified_path


class Warehouse:
    """A catalog namespace, created at ``location`` if it does not exist.

    Tables are registered on first use and recovered from their folders, so a warehouse
    persists across sessions even without a persistent metastore.
    """

    def __init__(
        self, spark: SparkSession, namespace: str, location: str | None = None
    ):
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", namespace):
            raise ValueError(f"{namespace!r} is not a plain namespace name")
        self.spark = spark
        self.namespace = namespace
        create_sql = f"CREATE NAMESPACE IF NOT EXISTS {namespace}"
        if location:
            location = _init_warehouse_folder(spark, location)
            spark.sql(f"{create_sql} LOCATION :location", args={"location": location})
        else:
            spark.sql(create_sql)
        self.location = unquote(spark.catalog.getDatabase(namespace).locationUri)
        if not location:
            _init_warehouse_folder(spark, self.location)
        elif location != self.location:
            raise ValueError(
                f"namespace {namespace} is at {self.location}, not at {location}"
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty scratch warehouse in the shared folder, for running jobs in isolation."""
        location = new_scratch_path(spark, "trial")
        return cls(spark, location.rpartition("/")[2], location)

    @cached_property
    def registry(self) -> AtomicSwapTable:
        """The registry of the fleet's current sites."""
        return self.swap_table(REGISTRY_TABLE, schemas.REGISTRY, required=("origin",))

    @cached_property
    def fact(self) -> PartitionedTable:
        """The fact table of monthly fleet measurements, with site attributes as of load time."""
        return self.partitioned_table(
            FACT_TABLE,
            schemas.FACT,
            required=("origin", "yyyymm"),
            cluster_by=FACT_CLUSTERING,
        )

    def swap_table(
        self, name: str, schema: StructType, **table_options
    ) -> AtomicSwapTable:
        """Open an unpartitioned table, creating it if it does not exist."""
        return self._open(AtomicSwapTable, name, schema, table_options)

    def partitioned_table(
        self, name: str, schema: StructType, **table_options
    ) -> PartitionedTable:
        """Open a partitioned table, creating it if it does not exist."""
        return self._open(PartitionedTable, name, schema, table_options)

    def _open(self, table_cls, name, schema, table_options):
        table = table_cls(
            spark=self.spark,
            name=f"{self.namespace}.{name}",
            location=self.path(name),
            schema=schema,
            **table_options,
        )
        table.open()
        return table

    def path(self, name: str) -> str:
        """Return the path of a table or output within the warehouse folder."""
        return f"{self.location}/{name}"

    def retire(self, name: str) -> None:
        """Archive an output, if it exists, to a timestamped folder under ``retired``."""
        if files.exists(self.spark, self.path(name)):
            folder = files.make_folder(self.spark, self.path(f"{RETIRED}/{name}"))
            timestamp = f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
            files.move(self.spark, self.path(name), f"{folder}/{timestamp}")

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a derived output such as a panel, replacing its previous version, and read it back.

        The previous version stays in place until the new one is fully written.
        """
        with files.staging_folder(self.spark, self.path(".staging")) as folder:
            df.write.partitionBy(*partition_by).parquet(f"{folder}/rows")
            files.make_folder(self.spark, self.path(name).rpartition("/")[0])
            self.retire(name)
            files.move(self.spark, f"{folder}/rows", self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def publish_all(
        self, folder: str, **builders: Callable[[], DataFrame]
    ) -> dict[str, DataFrame]:
        """Build and ``publish`` several outputs into one folder concurrently."""

        def publish_output(name: str) -> DataFrame:
            return self.publish(f"{folder}/{name}", builders[name]())

        published_dfs = run_concurrently(
            self.spark, *(partial(publish_output, name) for name in builders)
        )
        return dict(zip(builders, published_dfs))

    def record(self, name: str, df: DataFrame) -> None:
        """Write ``df`` to an append-only output, such as a quarantine or an audit trail."""
        df.write.mode("append").parquet(self.path(name))
