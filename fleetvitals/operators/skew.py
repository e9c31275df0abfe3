"""Ranking and group aggregation helpers that preserve parallelism under data skew.

All results are exact. Hot keys are reduced before the shuffle or split across tasks, without
sampling.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    floor,
    lit,
    log1p,
    pmod,
    row_number,
    signum,
    when,
    xxhash64,
)

from fleetvitals.operators.joins import split_by_key_hash
from fleetvitals.operators.slices import union_by_name
from fleetvitals.session import task_count

# Maximum number of salt buckets that a group is split into.
_SALT_BUCKETS = 1024

_BUCKETS_PER_LOG_UNIT = 256

# A group is small if its row count is at most the average rows per task divided by this value.
_GROUPS_PER_TASK = 10


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``k`` rows per group by ``order_by``, numbered from 1 in ``rank_col``.

    For ``k`` up to 1000, Spark applies a partial window group limit: each input partition
    shuffles at most ``k`` rows per group, regardless of group size.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    ranked_df = df.withColumn(rank_col, row_number().over(window))
    return ranked_df.filter(col(rank_col) <= k).withColumn(
        rank_col, col(rank_col).cast("long")
    )


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first full row per group by ``order_by``, reducing before the shuffle."""
    return top_per_group(df, keys, order_by, 1, "_place").drop("_place")


def ascending(*columns: str) -> list[Column]:
    """Return the standard tie-break ordering: ascending, strings by code point, nulls last."""
    return [asc_nulls_last(column) for column in columns]


def _histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count rows per group and distinct non-null value of ``value_col``, as ``at``."""
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("at"))
    )


def _with_running_totals(
    counts_df: DataFrame, keys: Sequence[str], *order_by: str
) -> DataFrame:
    """Add the sum of ``at`` over preceding rows (``below``) and the whole group (``total``)."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    running_total, total = (
        F.sum("at").over(window.rowsBetween(Window.unboundedPreceding, frame_end))
        for frame_end in (Window.currentRow, Window.unboundedFollowing)
    )
    return counts_df.withColumns({"below": running_total - col("at"), "total": total})


def _with_log_bucket(counts_df: DataFrame, value_col: str) -> DataFrame:
    """Add the logarithmic bucket index of ``value_col`` as ``_band``."""
    bucket = floor(signum(value_col) * log1p(F.abs(value_col)) * _BUCKETS_PER_LOG_UNIT)
    return counts_df.withColumn("_band", coalesce(bucket, lit(0)))


def _cumulative_counts_bucketed(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute ``cumulative_counts`` with each group bucketed across many tasks."""
    counts_df = _with_log_bucket(_histogram(df, keys, value_col), value_col)
    bucket_keys = [*keys, "_band"]
    buckets_df = _with_running_totals(
        counts_df.groupBy(*bucket_keys).agg(F.sum("at").alias("at")), keys, "_band"
    )
    return (
        _with_running_totals(counts_df, bucket_keys, value_col)
        .drop("total")
        .join(
            buckets_df.select(*bucket_keys, col("below").alias("_offset"), "total"),
            bucket_keys,
        )
        .select(
            *keys,
            value_col,
            (col("_offset") + col("below")).alias("below"),
            "at",
            "total"
        )
    )


def _cumulative_counts_unbucketed(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the same rows as ``_cumulative_counts_bucketed``, windowing each group in one task."""
    counts_df = _histogram(df.dropna(subset=list(keys)), keys, value_col).repartition(
        *keys
    )
    # Order by bucket first so that NaN sorts to the same position in small and large groups.
    return _with_running_totals(
        _with_log_bucket(counts_df, value_col), keys, "_band", value_col
    ).drop("_band")


def cumulative_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, sizes: DataFrame | None = None
) -> DataFrame:
    """Count the rows ``below`` and ``at`` each distinct value per group, plus the group ``total``.

    The counts give exact ranks within a few very large groups without fully sorting any of them.
    Values are counted, then assigned to narrow logarithmic buckets. One window runs within each
    bucket and another over the bucket totals (a few thousand per group). Null keys are excluded.

    A small group has about as many buckets as values, so bucketing only adds shuffles. If
    ``sizes`` provides each group's ``row_count``, small groups use a single window instead. The
    input is split by broadcasting the large groups' keys, of which there are only a few per task.
    """
    if sizes is None:
        return _cumulative_counts_bucketed(df, keys, value_col)
    max_large_groups = _GROUPS_PER_TASK * task_count(df.sparkSession)
    is_large = (
        col("row_count") > sizes.agg(F.sum("row_count") / max_large_groups).scalar()
    )
    large_df, small_df = split_by_key_hash(
        df, sizes.filter(is_large).select(*keys), max_large_groups
    )
    return union_by_name(
        _cumulative_counts_bucketed(large_df, keys, value_col),
        _cumulative_counts_unbucketed(small_df, keys, value_col),
    )


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Return the exact median of non-null ``value_col`` per group, as ``output_col``.

    The median is derived from ``cumulative_counts``, so no task processes all values of a large
    group. See that function for ``sizes``.
    """

    def value_at(position: Column) -> Column:
        contains_position = (col("below") < position) & (
            position <= col("below") + col("at")
        )
        return F.max(when(contains_position, col(value_col)))

    midpoint = (col("total") + 1) / 2
    median = (value_at(floor(midpoint)) + value_at(ceil(midpoint))) / 2
    return (
        cumulative_counts(df, keys, value_col, sizes)
        .groupBy(*keys)
        .agg(median.alias(output_col))
    )


def _with_salted_aggregate(
    df: DataFrame,
    key: str,
    salt_col: str,
    partial_agg: Column,
    merge_agg: Callable[[str], Column],
    output_col: str,
) -> DataFrame:
    """Add a per-key aggregate to each row by aggregating per salt bucket and merging the results."""
    salted_df = df.withColumn("_lane", pmod(xxhash64(salt_col), lit(_SALT_BUCKETS)))
    aggregated_df = (
        salted_df.groupBy(key, "_lane")
        .agg(partial_agg.alias(output_col))
        .withColumn(output_col, merge_agg(output_col).over(Window.partitionBy(key)))
    )
    return salted_df.join(aggregated_df, [key, "_lane"]).drop("_lane")


def with_group_min(
    df: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the minimum of ``value_col`` per non-null ``key`` as ``output_col``."""
    return _with_salted_aggregate(
        df, key, value_col, F.min(value_col), F.min, output_col
    )


def with_group_count(
    df: DataFrame, key: str, salt_col: str, output_col: str
) -> DataFrame:
    """Add the row count per non-null ``key``. ``salt_col`` should distinguish rows within a key."""
    return _with_salted_aggregate(df, key, salt_col, count("*"), F.sum, output_col)
