"""Create, populate and describe the warehouse tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from fleetvitals.operators.slices import union_by_name
from fleetvitals.session import run_concurrently
from fleetvitals.sources.tables import Table, get_table_metadata
from fleetvitals.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def create_tables(
    spark: SparkSession, namespace: str, location: str | None = None
) -> Warehouse:
    """Create the namespace, registry and fact table if missing. Existing data is preserved."""
    warehouse = Warehouse(spark, namespace, location)
    for table in (warehouse.registry, warehouse.fact):
        log.info("%s is ready at %s", table.name, table.location)
    return warehouse


def import_history(warehouse: Warehouse, fact: DataFrame) -> None:
    """Append an exported fact history to the warehouse unchanged."""
    warehouse.fact.append(fact)


def import_tables(warehouse: Warehouse, registry: DataFrame, fact: DataFrame) -> None:
    """Append an exported registry and fact history to the warehouse unchanged."""
    run_concurrently(
        warehouse.spark,
        lambda: import_history(warehouse, fact),
        lambda: warehouse.registry.append(registry),
    )


def describe_tables(warehouse: Warehouse) -> DataFrame:
    """Return the columns, partitioning and row counts of the stored registry and fact tables."""

    def describe_table(table: Table) -> DataFrame:
        metadata = get_table_metadata(warehouse.spark, table.name)
        columns = sorted(column["name"].lower() for column in metadata["columns"])
        partition_columns = ",".join(metadata.get("partition_columns", [])) or None
        return table.read().agg(
            lit(metadata["table_name"]).alias("table_name"),
            lit(len(columns)).cast("long").alias("column_count"),
            lit(",".join(columns)).alias("column_names"),
            lit(partition_columns).cast("string").alias("partition_column"),
            count("*").alias("row_count"),
        )

    return union_by_name(
        describe_table(warehouse.registry), describe_table(warehouse.fact)
    )
