"""Parquet tables in the session catalog, written so that a failed job leaves existing data intact.

Plain Parquet has no locking, so each table or partition must have only one writer at a time.
"""

import json
from collections import deque
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set
from pyspark.sql.types import StructType

from fleetvitals.session import run_concurrently, clone_session
from fleetvitals.sources import files
from fleetvitals.sources.layout import range_partition_and_sort, pinned

# Prevent Spark from splitting or combining input files, so each task reads exactly one file.
_FILE_PER_TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}


def get_table_metadata(spark: SparkSession, name: str) -> dict | None:
    """Return a table's catalog metadata, or None if the table does not exist."""
    if not spark.catalog.tableExists(name):
        return None
    return json.loads(spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").first()[0])


@dataclass(kw_only=True)
class Table:
    """A table with an explicit schema. Writes fail on a null in any ``required`` column."""

    spark: SparkSession
    name: str
    location: str
    schema: StructType
    required: Sequence[str] = ()

    def read(self) -> DataFrame:
        """Read the table with its columns in schema order."""
        return self.spark.table(self.name).selectExpr(*self.schema.names)

    def _create(self, location: str, clauses: str = "") -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self.schema.toDDL()}) "
            f"USING parquet {clauses} LOCATION :location",
            args={"location": files.make_folder(self.spark, location)},
        )

    def _conform(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Select ``columns`` and cast them to their schema types.

        Parquet tables do not enforce NOT NULL, so the write itself raises on a null key. That
        needs no extra pass, and the job fails before it commits anything.
        """

        def build_column_expr(name: str) -> str:
            expr = f"CAST({name} AS {self.schema[name].dataType.simpleString()})"
            if name in self.required:
                expr = f"coalesce({expr}, raise_error('{self.name}.{name} must not be null'))"
            return f"{expr} AS {name}"

        return df.selectExpr(*map(build_column_expr, columns))

    def _insert(self, df: DataFrame, overwrite: bool) -> None:
        df.write.insertInto(self.name, overwrite=overwrite)
        # Micro-batches run in a separate session, and an insert refreshes only that session.
        self.spark.catalog.refreshTable(self.name)


@dataclass(kw_only=True)
class AtomicSwapTable(Table):
    """An unpartitioned table that is overwritten atomically.

    Spark's built-in overwrite deletes before it writes. This class writes to a new versioned
    folder, adds a completion marker, and then updates the table location in the catalog. Active
    readers keep their original files, and the new data may be derived from the table itself.

    Only the last ``retained`` versions written by this instance are kept, so a stream does not
    fill the disk. Versions from earlier runs are never deleted.
    """

    retained: int = 20
    _written: deque[files.ManagedFolder] = field(default_factory=deque, init=False)

    # Completion marker prefix, followed by the version's initial size in bytes.
    _MARKER = "_complete_"

    def _folder(self, version: int) -> str:
        return f"{self.location}/v{version}"

    def _versions(self) -> list[int]:
        names = files.list_dir(self.spark, self.location)
        return sorted(
            int(name[1:]) for name in names if name[0] == "v" and name[1:].isdigit()
        )

    def _current(self) -> tuple[str, int]:
        """Return the folder of the latest complete version and its size before any appends."""
        for folder in map(self._folder, reversed(self._versions())):
            for name in files.list_dir(self.spark, folder):
                if name.startswith(self._MARKER):
                    return folder, int(name.removeprefix(self._MARKER))
        return self._folder(0), 0

    def _point_at(self, folder: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION :folder", args={"folder": folder}
        )

    def open(self) -> None:
        """Register the table if needed and set its location to the latest complete version."""
        folder, _ = self._current()
        self._create(folder)
        if folder != self._folder(0):
            self._point_at(folder)

    def has_doubled(self) -> bool:
        """Return whether the table has at least doubled in bytes since the last ``replace``."""
        folder, original_size = self._current()
        return files.size(self.spark, folder) >= 2 * original_size

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self._insert(self._conform(df, self.schema.names), overwrite=False)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``. The old data stays visible until the write completes."""
        folder = files.ManagedFolder(
            self.spark, self._folder(max(self._versions(), default=0) + 1)
        )
        self._conform(df, self.schema.names).write.mode("append").parquet(folder.path)
        size = files.size(self.spark, folder.path)
        files.touch(self.spark, f"{folder.path}/{self._MARKER}{size}")
        self._point_at(folder.path)
        self._written.append(folder)
        while len(self._written) > max(self.retained, 1):
            self._written.popleft().remove()


@dataclass(kw_only=True)
class PartitionedTable(Table):
    """A table partitioned by one integer column and clustered by ``cluster_by``.

    It uses dynamic partition overwrite: Spark writes to a hidden staging folder and swaps whole
    partitions in only after every task has succeeded. Other partitions are never modified.
    """

    partition_column: str = "yyyymm"
    cluster_by: Sequence[str] = ()

    def open(self) -> None:
        """Register the table and its existing partitions if needed, then finish pending commits."""
        metadata = get_table_metadata(self.spark, self.name)
        if metadata is None:
            options_clause = "OPTIONS (partitionOverwriteMode 'dynamic')"
            self._create(
                self.location,
                f"{options_clause} PARTITIONED BY ({self.partition_column})",
            )
            if files.list_dir(self.spark, self.location):
                self.spark.catalog.recoverPartitions(self.name)
        elif "dynamic" not in metadata.get("storage_properties", {}).values():
            raise ValueError(
                f"{self.name} exists without the option partitionOverwriteMode 'dynamic', "
                "so replacing one partition would empty all the others"
            )
        self._finish_rewrites()

    def partitions(self) -> list[int]:
        """Return the catalog's partition values, ascending. Some partitions may be empty."""
        partition_specs = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return sorted(int(spec.partition("=")[2]) for (spec,) in partition_specs)

    def row_counts(self, partitions: Collection[int]) -> dict[int, int]:
        """Return the row count for each of ``partitions``, read from the Parquet footers."""
        counts_df = (
            self._within(self.read(), partitions).groupBy(self.partition_column).count()
        )
        return dict.fromkeys(partitions, 0) | dict(counts_df.collect())

    def _within(self, df: DataFrame, partitions: Collection[int]) -> DataFrame:
        return df.filter(col(self.partition_column).isin(list(partitions)))

    @property
    def _order(self) -> list[str]:
        return [self.partition_column, *self.cluster_by]

    def _as_stored(self, df: DataFrame) -> DataFrame:
        data_columns = [
            name for name in self.schema.names if name != self.partition_column
        ]
        return self._conform(df, [*data_columns, self.partition_column])

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return range_partition_and_sort(pinned(self._as_stored(df)), self._order)

    def _in_files(
        self, df: DataFrame, partitions: Collection[int], file_count: int
    ) -> DataFrame:
        """Cluster ``df`` like ``_laid_out``, but with ``file_count`` tasks per table partition."""
        partition_dfs = (
            self._as_stored(self._within(df, [value])) for value in partitions
        )
        partition_dfs = run_concurrently(
            self.spark, *(partial(pinned, part_df) for part_df in partition_dfs)
        )
        return reduce(
            DataFrame.union,
            (
                range_partition_and_sort(part_df, self._order, file_count)
                for part_df in partition_dfs
            ),
        )

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self._finish_rewrites()
        self._insert(self._laid_out(df), overwrite=False)

    def append_whole(self, df: DataFrame) -> None:
        """Append all rows of ``df`` or none, even if the run is interrupted during the commit.

        Spark commits file by file. This method stages the files before moving them into the
        table, and the next open or write moves any files left by an interrupted commit.
        """
        self._finish_rewrites()
        with files.staging_folder(self.spark, self._staging) as folder:
            self._laid_out(df).write.partitionBy(self.partition_column).parquet(
                f"{folder}/added"
            )
            files.touch(self.spark, f"{folder}/accepted")
            self._publish(folder)

    def replace(self, df: DataFrame, partitions: Collection[int]) -> None:
        """Overwrite ``partitions`` with ``df``, dropping any that have no rows in ``df``."""
        if not partitions:
            return
        self._finish_rewrites()
        observation = Observation()
        written_partitions = collect_set(self.partition_column).alias("filled")
        filtered_df = self._within(df, partitions).observe(
            observation, written_partitions
        )
        self._insert(self._laid_out(filtered_df), overwrite=True)
        self.drop(set(partitions).difference(observation.get["filled"]))

    def drop(self, partitions: Collection[int]) -> None:
        """Drop ``partitions`` and delete their data. Missing partitions are ignored."""
        if not partitions:
            return
        self._finish_rewrites()
        for value in set(partitions).intersection(self.partitions()):
            # Truncate first: an external table keeps a dropped partition's files, which recovery would find.
            partition_spec = f"PARTITION ({self.partition_column} = {value:d})"
            empty_query = (
                f"SELECT {', '.join(['NULL'] * (len(self.schema) - 1))} WHERE false"
            )
            self.spark.sql(
                f"INSERT OVERWRITE {self.name} {partition_spec} {empty_query}"
            )
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {partition_spec}")

    def rewrite(
        self,
        partitions: Collection[int],
        transform: Callable[[DataFrame], DataFrame],
        validate: Callable[[DataFrame], None] | None = None,
        file_count: int | None = None,
    ) -> None:
        """Rewrite ``partitions`` by applying ``transform``, which must not leave any of them empty.

        The existing data has no other copy, so the result is fully staged first, where
        ``validate`` can still reject it. If the run is interrupted during the swap, the next
        open or write completes it. ``file_count`` sets the number of files per partition.
        """
        self._finish_rewrites()
        df = transform(self._within(self.read(), partitions))
        with files.staging_folder(self.spark, self._staging) as folder:
            if file_count:
                df = self._in_files(df, partitions, file_count)
            else:
                df = self._laid_out(df)
            df.write.parquet(f"{folder}/rows")
            if validate:
                validate(self._staged(self.spark, folder))
            files.touch(self.spark, f"{folder}/accepted")
            self._publish(folder)

    @property
    def _staging(self) -> str:
        return f"{self.location}/.staging"

    def _staged(self, spark: SparkSession, folder: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(f"{folder}/rows")

    def _move_in(self, staged_path: str) -> None:
        for partition in (
            name for name in files.list_dir(self.spark, staged_path) if "=" in name
        ):
            target_path = files.make_folder(self.spark, f"{self.location}/{partition}")
            for name in files.list_dir(self.spark, f"{staged_path}/{partition}"):
                files.move(
                    self.spark,
                    f"{staged_path}/{partition}/{name}",
                    f"{target_path}/{name}",
                )
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS PARTITION ({partition})"
            )
        self.spark.catalog.refreshTable(self.name)

    def _swap_in(self, folder: str) -> None:
        """Overwrite partitions with the staged data, one task per file to preserve the layout."""
        staged_df = self._as_stored(
            self._staged(clone_session(self.spark, _FILE_PER_TASK_SETTINGS), folder)
        )
        self._insert(staged_df.sortWithinPartitions(*self._order), overwrite=True)

    def _publish(self, folder: str) -> None:
        if files.exists(self.spark, f"{folder}/added"):
            self._move_in(f"{folder}/added")
        else:
            self._swap_in(folder)
        files.touch(self.spark, f"{folder}/published")

    def _finish_rewrites(self) -> None:
        for name in files.list_dir(self.spark, self._staging):
            entries = files.list_dir(self.spark, f"{self._staging}/{name}")
            if "accepted" in entries and "published" not in entries:
                self._publish(f"{self._staging}/{name}")
