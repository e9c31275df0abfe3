"""A table with one row per site that a stream upserts into."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from fleetvitals.sources.warehouse import Warehouse

# Retain few versions: each is a full copy of the table and spans many batches.
_RETAINED_VERSIONS = 3


class KeyedTable:
    """A merge-on-read table: batches append only their own keys, and reads deduplicate by key.

    Once appends have doubled the table's size, the next batch compacts it. Compaction processes at
    most twice the appended data, so a batch's amortized cost scales with its size. ``deduplicate``
    must return one row per key for any rows matching the schema, regardless of order or
    duplicates, which makes upserts idempotent.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType,
        deduplicate: Callable[[DataFrame], DataFrame],
    ):
        self._reduce = deduplicate
        self._table = warehouse.swap_table(name, schema, retained=_RETAINED_VERSIONS)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._reduce(self._table.read())

    def upsert(self, updates_df: DataFrame) -> None:
        """Upsert ``updates_df``, compacting the table if it has doubled in size."""
        if self._table.has_doubled():
            self._table.replace(
                self._reduce(self._table.read().unionByName(updates_df))
            )
        else:
            self._table.append(self._reduce(updates_df))
