"""Arrow UDF helpers that run this package's code on executors over bounded slices of text."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Sequence
from importlib.resources import files
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetvitals.llm.documents import temp_column_name
from fleetvitals.llm.tokens import iter_slices
from fleetvitals.session import get_shared_dir
from fleetvitals.sources.files import write_bytes

Columns = Sequence[pa.Array | np.ndarray | Sequence]

# By default an Arrow batch of documents is tens of megabytes, and both the JVM (off-heap) and the
# Python worker hold several copies. This limit applies unless the session sets its own.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3_000_000

_SHIPPED_CONTEXTS = weakref.WeakSet()


def _add_sources(archive: zipfile.ZipFile, folder: Traversable, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on all current and future executors, once per application."""
    if spark.sparkContext in _SHIPPED_CONTEXTS:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        _add_sources(archive, files("fleetvitals"), "fleetvitals")
    path = f"{get_shared_dir(spark)}/fleetvitals_{uuid.uuid4().hex[:12]}.zip"
    write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _SHIPPED_CONTEXTS.add(spark.sparkContext)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        column.cast(dtype) if isinstance(column, pa.Array) else pa.array(column, dtype)
        for column, dtype in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _apply_in_slices(
    func: Callable[..., Columns], columns: Sequence[pa.Array], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for row_slice in iter_slices(columns[0]):
        yield _to_record_batch(func(*(column[row_slice] for column in columns)), schema)
        # Workers are reused across operators, and Arrow would otherwise retain their peak memory.
        pa.default_memory_pool().release_unused()


def _prepare_udf(df: DataFrame, schema: str) -> tuple[StructType, pa.Schema]:
    spark = df.sparkSession
    ship_library(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    spark_schema = StructType.fromDDL(schema)
    return spark_schema, to_arrow_schema(spark_schema)


def with_text_columns(
    df: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    text: Column,
    *extra_cols: Column,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to slices of ``text`` and ``extra_cols``.

    The other columns stay in the JVM.
    """
    spark_schema, arrow_schema = _prepare_udf(df, schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for output_batch in _apply_in_slices(func, batch.flatten(), arrow_schema):
                yield output_batch.to_struct_array()

    # The UDF is deterministic, but marking it nondeterministic stops the optimiser from inlining
    # it into a downstream filter, which would evaluate it twice.
    udf = arrow_udf(process_batches, spark_schema).asNondeterministic()
    result_col = temp_column_name()
    return (
        df.withColumn(result_col, udf(struct(text, *extra_cols)))
        .withColumns({name: col(result_col)[name] for name in spark_schema.names})
        .drop(result_col)
    )


def map_slices(df: DataFrame, func: Callable[..., Columns], schema: str) -> DataFrame:
    """Map ``func`` over slices of the columns of ``df``. The first column must contain text."""
    spark_schema, arrow_schema = _prepare_udf(df, schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _apply_in_slices(func, batch.columns, arrow_schema)

    return df.mapInArrow(process_batches, spark_schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by ``keys`` and apply ``func`` to each group. The caller must bound the group size."""
    spark_schema, arrow_schema = _prepare_udf(df, schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(func(group), arrow_schema)])

    return df.groupBy(*keys).applyInArrow(process_group, spark_schema)
