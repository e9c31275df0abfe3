"""Joins that measure their inputs first, for cases where Spark's estimates lead to a poor plan.

Each is equivalent to a plain join. A table is broadcast only if its measured size is small
enough, and never when ``spark.sql.autoBroadcastJoinThreshold`` is negative.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    concat_ws,
    count,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from fleetvitals.operators.slices import union_by_name
from fleetvitals.session import checkpoint, task_count

# Per-executor memory limit for one broadcast, and the row and field overhead excluding text.
BROADCAST_BYTES = 128 * 2**20
_ROW_BYTES, _FIELD_BYTES = 32, 16

# A join key is skewed if it produces more pairs than the cross product of two blocks of rows.
_BLOCK_ROWS = 256
SKEW_PAIR_THRESHOLD = _BLOCK_ROWS**2


def _fits_broadcast(df: DataFrame, row_count: int, text_bytes: int = 0) -> bool:
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    return (
        row_count * (_ROW_BYTES + _FIELD_BYTES * len(df.columns)) + text_bytes
        <= BROADCAST_BYTES
    )


def split_by_key_hash(
    df: DataFrame, keys_df: DataFrame, key_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without a shuffle, into rows that may match ``keys_df`` and rows that cannot.

    Only the key hashes are broadcast. If ``key_count``, an upper bound on the row count of
    ``keys_df``, is too large even for that, every row is returned as a possible match.
    """
    key_hash = xxhash64(*keys_df.columns)
    hashes = keys_df.select(key_hash.alias("_wanted"))
    if not _fits_broadcast(hashes, key_count):
        return df, df.filter(lit(False))
    hashes, is_match = broadcast(hashes), key_hash == hashes["_wanted"]
    return df.join(hashes, is_match, "left_semi"), df.join(
        hashes, is_match, "left_anti"
    )


def lookup_join(df: DataFrame, lookup: DataFrame, *keys: str) -> DataFrame:
    """Inner-join a large or streaming ``df`` to a ``lookup`` table that matches few of its rows.

    A small lookup table is broadcast to avoid a shuffle. For a larger one, ``split_by_key_hash``
    pre-filters ``df`` so only candidate matches are shuffled. If even the hashes are too large to
    broadcast, both sides are fully shuffled and adaptive execution splits the skewed partitions.
    """
    text_length = octet_length(concat_ws("", *lookup.columns))
    row_count, text_bytes = lookup.agg(count("*"), F.sum(text_length)).first()
    if _fits_broadcast(lookup, row_count, text_bytes or 0):
        return df.join(broadcast(lookup), list(keys))
    candidates, _ = split_by_key_hash(df, lookup.select(*keys), row_count)
    return candidates.join(lookup.hint("merge"), list(keys))


def join_summary(
    df: DataFrame, summary: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``summary`` aggregated by the same ``key``, allowing skew join splitting.

    Spark would reuse the aggregate's partitioning, but adaptive execution splits skewed partitions
    only when both sides come directly from a shuffle. A no-op coalesce discards the known output
    partitioning, at the cost of one extra shuffle of the summary.
    """
    return df.coalesce(2**31 - 1).join(summary.coalesce(2**31 - 1), key, how)


def _find_skewed_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the skewed join keys with each side's block count in ``_left`` and ``_right``."""
    tagged_keys = union_by_name(
        left.selectExpr(*keys, "1 AS _left"), right.selectExpr(*keys, "1 AS _right")
    )
    return (
        tagged_keys.groupBy(*keys)
        .agg(count("_left").alias("_left"), count("_right").alias("_right"))
        .filter(f"double(_left) * _right > {SKEW_PAIR_THRESHOLD}")
        .withColumns(
            {side: ceil(col(side) / _BLOCK_ROWS) for side in ("_left", "_right")}
        )
    )


def _pack_duplicates(df: DataFrame) -> DataFrame:
    """Collapse exact duplicates into numbered bundles that each represent up to ``_BLOCK_ROWS`` rows.

    A hash cannot distinguish duplicates, and a random salt is not stable across task retries.
    The bundle number separates them deterministically.
    """
    copies = col("count")
    block_size = lit(_BLOCK_ROWS)
    return (
        df.groupBy(*df.columns)
        .count()
        .withColumn("_bundle", explode(sequence(lit(0), copies - 1, block_size)))
        .select(
            *df.columns,
            "_bundle",
            least(copies - col("_bundle"), block_size).alias("copies"),
        )
    )


def _salt_and_replicate(
    df: DataFrame,
    skewed_keys: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    other_salt_col: str,
) -> DataFrame:
    """Salt one side's bundles in ``salt_col`` and replicate them for each ``other_salt_col`` value."""
    num_partitions = task_count(df.sparkSession)
    bundle_columns = [*df.columns, "_bundle"]
    # Use a single join key with the same type on both sides: a cast would cause another shuffle.
    salted_key = array(
        *(col(name).cast("string") for name in (*keys, "_left", "_right"))
    )
    return (
        _pack_duplicates(df.dropna(subset=list(keys)))
        .join(skewed_keys, list(keys), "left")
        .fillna(1, [salt_col, other_salt_col])
        .repartition(num_partitions, *bundle_columns)
        .withColumn(salt_col, pmod(xxhash64(*bundle_columns), salt_col))
        .withColumn(other_salt_col, explode(sequence(lit(0), col(other_salt_col) - 1)))
        .select(*df.columns, "copies", salted_key.alias("_cell"))
        .repartition(num_partitions, "_cell")
    )


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner-join on non-unique ``keys``. Each result row represents ``copies`` identical pairs.

    Adaptive execution detects skew by input size, so it misses a key whose few megabytes of rows
    fan out into a huge output. One counting job checks for such keys, and if there are none this
    is a plain join. Otherwise each skewed key is salted into a grid of small cells that are joined
    independently (Okcan and Riedewald, "Processing Theta-Joins using MapReduce", 2011).
    """
    skewed_keys = _find_skewed_keys(left, right, keys)
    if skewed_keys.isEmpty():
        return left.join(right, list(keys)).withColumn("copies", lit(1))

    skewed_keys = checkpoint(skewed_keys)
    salted_right = _salt_and_replicate(
        right, skewed_keys, keys, "_right", "_left"
    ).drop(*keys)
    return (
        _salt_and_replicate(left, skewed_keys, keys, "_left", "_right")
        .join(
            salted_right.withColumnRenamed("copies", "_partners").hint("merge"), "_cell"
        )
        .withColumn("copies", col("copies") * col("_partners"))
        .drop("_cell", "_partners")
    )


def explode_copies(df: DataFrame, order_by: Sequence[Column | str] = ()) -> DataFrame:
    """Repeat each row ``copies`` times, applying ``order_by`` first so fewer rows are sorted."""
    if order_by:
        partitioned = df.repartitionByRange(task_count(df.sparkSession), *order_by)
        df = partitioned.sortWithinPartitions(*order_by)
    exploded = df.withColumn("copies", explode(sequence(lit(1), "copies")))
    return exploded.drop("copies")
