"""Row filters shared by dashboards, reports and load jobs."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, rank

from fleetvitals.functions.months import check_month
from fleetvitals.metrics import DEVICES
from fleetvitals.session import run_concurrently
from fleetvitals.sources.files import partition_values


def latest_month(df: DataFrame) -> int | None:
    """Return the latest month in a table, or None if it is empty.

    This eagerly runs a small job. Later plans use the result as a literal, which lets Spark
    prune the partitions and row groups of all other months. If the table is partitioned by month,
    only the latest non-empty partition is read.
    """
    for month in reversed(partition_values(df, "yyyymm")):
        if (
            max_month := df.filter(col("yyyymm") >= month)
            .agg(F.max("yyyymm"))
            .first()[0]
        ):
            return max_month
    return df.agg(F.max("yyyymm")).first()[0]


def resolve_month(df: DataFrame, month: int | None) -> int | None:
    """Validate and return ``month``, or return the table's latest month if it is None."""
    return latest_month(df) if month is None else check_month(month)


def list_months(df: DataFrame) -> list[int]:
    """List non-empty months in ascending order, reading only one row per month partition."""
    month_col = col("yyyymm")
    partition_months = partition_values(df, "yyyymm")
    months_df = df.select(month_col).dropna()
    probes = (
        partial(months_df.filter(month_col == month).take, 1)
        for month in partition_months
    )
    collect_other_months = (
        months_df.filter(~month_col.isin(partition_months)).distinct().collect
    )
    results = run_concurrently(df.sparkSession, *probes, collect_other_months)
    return sorted(row.yyyymm for rows in results for row in rows)


def filter_month(df: DataFrame, month: int | None = None) -> DataFrame:
    """Filter to one month (default: latest).

    Apply this before any other filter so that an empty selection cannot fall back to an older month.
    """
    return df.filter(col("yyyymm") == resolve_month(df, month))


def filter_devices(df: DataFrame, devices: Sequence[str] = DEVICES) -> DataFrame:
    """Filter to the selected devices."""
    return df.filter(col("device").isin(list(devices)))


def filter_origin(df: DataFrame, origin: str | None) -> DataFrame:
    """Filter to one site, or return all rows if ``origin`` is None."""
    return df if origin is None else df.filter(col("origin") == origin)


def slice_fact(
    fact: DataFrame,
    month: int | None = None,
    devices: Sequence[str] | None = None,
    origin: str | None = None,
    not_null: Sequence[str] = (),
) -> DataFrame:
    """Apply the optional month, device, origin and not-null filters."""
    df = filter_origin(fact, origin)
    if month is not None:
        df = filter_month(df, month)
    if devices is not None:
        df = filter_devices(df, devices)
    for column in not_null:
        df = df.filter(col(column).isNotNull())
    return df


def latest_month_per_site(fact: DataFrame) -> DataFrame:
    """Return the latest ``yyyymm`` for each ``origin``."""
    return fact.groupBy("origin").agg(F.max("yyyymm").alias("yyyymm"))


def filter_site_latest_month(fact: DataFrame, origin: str | None = None) -> DataFrame:
    """Filter to each site's latest month, which may be earlier than the table's latest month.

    The history is scanned once, and each task drops its older months locally. When querying all
    sites, pre-aggregate by site and month to limit skew from sites with very many rows.
    """
    recency_rank = rank().over(Window.partitionBy("origin").orderBy(desc("yyyymm")))
    ranked_df = filter_origin(fact, origin).withColumn("_recency", recency_rank)
    return ranked_df.filter("_recency = 1").drop("_recency")


def active_sites(registry: DataFrame) -> DataFrame:
    """Return active registry rows. A null ``is_active`` is treated as inactive."""
    return registry.filter(col("is_active"))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of ``dfs`` into exactly one row. Each input must have at most one row."""
    union_df = union_by_name(*dfs)
    return union_df.selectExpr(
        *(f"max({column}) AS {column}" for column in union_df.columns)
    )
