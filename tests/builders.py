"""Helpers for building and inspecting small test DataFrames."""

from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, raise_error, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.comparison import assert_same_rows, collect_rows

NOW = datetime(2026, 2, 10, tzinfo=UTC)


def make_df(spark: SparkSession, schema: StructType, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from ``rows``, filling omitted columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def measured(
    yyyymm, origin, device="phone", lcp=None, inp=None, cls=None, **more
) -> dict:
    """Build a row for the fact or source table."""
    p75_values = {"p75_lcp": lcp, "p75_inp": inp, "p75_cls": cls}
    return {"yyyymm": yyyymm, "origin": origin, "device": device, **p75_values, **more}


def site(origin, name=None, is_active=True, **more) -> dict:
    """Build a registry row."""
    return {"origin": origin, "dealer_name": name, "is_active": is_active, **more}


def collect_values(df: DataFrame, *columns: str) -> list:
    """Collect rows in result order, as scalars if one column is named and as tuples otherwise."""
    rows = (df.select(*columns) if columns else df).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def collect_sorted(df: DataFrame, *columns: str) -> list:
    """Return ``collect_values`` in a deterministic order, for comparing unordered results."""
    return sorted(collect_values(df, *columns), key=repr)


def assert_rows(result_df: DataFrame, *expected: tuple) -> None:
    """Assert that the result contains exactly the expected rows, ignoring order."""
    assert_same_rows(collect_rows(result_df), list(expected))


def inject_failure(df: DataFrame, column: str, condition: str) -> DataFrame:
    """Return a DataFrame whose tasks fail on reading ``column`` in rows matching ``condition``."""
    failing_col = when(expr(condition), raise_error("made to fail")).otherwise(
        col(column)
    )
    return df.repartition(2).withColumn(column, failing_col)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action on ``df``, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def local_path(location: str) -> Path:
    return Path(location.removeprefix("file:"))


def data_files(location: str) -> set[Path]:
    """Return all Parquet files under a table's directory."""
    return set(local_path(location).rglob("*.parquet"))
