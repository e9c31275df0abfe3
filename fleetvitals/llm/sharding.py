"""Uniform random shuffle into shards of exact sizes, using only DataFrame functions.

Implements Gustedt, "Efficient Sampling of Random Permutations" (2008). A *communication matrix*
specifies how many rows each source partition sends to each shard. It is sampled from the
multivariate hypergeometric distribution, so it is distributed exactly as under a uniform
permutation of all rows. Each partition permutes its rows and splits them according to its matrix
row, the rows are exchanged, and each shard permutes the rows it receives.

Source partitions are hash buckets and all randomness comes from hashing the seed, so the result is
independent of the file layout and the cluster, and task retries are deterministic. The exception
is a bucket that is oversized because of a skewed id, which is redistributed by input row position.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    col,
    collect_list,
    element_at,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from fleetvitals.llm.documents import named
from fleetvitals.session import checkpoint, task_count

ROWS_PER_SORT = 2**18

# Use at least this many sort groups so that small tables still parallelise across the cluster.
_MIN_SORT_GROUPS = 1024

# The probability that a hypergeometric variable deviates from its mean by more than
# _TAIL_CUTOFF * (stddev + 1) is below double precision.
_TAIL_CUTOFF = 12


def _hash_to_uniform(*key: Column) -> Column:
    """Hash ``key`` to a deterministic uniform value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*key), 12) + 0.5) / 2.0**52


def hypergeometric(good: Column, bad: Column, draws: Column, key: Column) -> Column:
    """Sample the number of ``good`` items in ``draws`` draws without replacement.

    ``key`` is the random seed. A single pass over the possible values updates the log-probability
    from the ratio of consecutive terms, which avoids factorials, and selects the value with the
    highest log-probability plus Gumbel noise (the Gumbel-max trick).
    """
    total = greatest(good + bad, lit(1))
    mean = draws * (good / total)
    max_deviation = _TAIL_CUTOFF * (
        sqrt(mean * (bad / total) * (1 - draws / total)) + 1
    )
    lower = greatest(lit(0), draws - bad, floor(mean - max_deviation))
    upper = least(draws, good, ceil(mean + max_deviation))

    def update_argmax(state: Column, value: Column) -> Column:
        score = state["log_weight"] - log(-log(_hash_to_uniform(key, value)))
        ratio = (
            (good - value) / (value + 1) * (draws - value) / (bad - draws + value + 1)
        )
        best = greatest(
            state["best"], struct(score.alias("noisy"), value.alias("value"))
        )
        log_weight = state["log_weight"] + log(ratio)
        return struct(log_weight.alias("log_weight"), best.alias("best"))

    initial_best = struct(lit(-math.inf).alias("noisy"), lower.alias("value"))
    initial_state = struct(lit(0.0).alias("log_weight"), initial_best.alias("best"))
    return aggregate(sequence(lower, upper), initial_state, update_argmax)["best"][
        "value"
    ]


def _array_sum(values: Column | str) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda total, value: total + value)


def _multivariate_hypergeometric(
    category_counts: Column, draws: Column, key: Column
) -> Column:
    """Sample ``draws`` items from ``category_counts`` and return the number drawn per category."""

    def make_state(samples: Column, items_left: Column, draws_left: Column) -> Column:
        return struct(
            samples.alias("taken"),
            items_left.alias("items"),
            draws_left.alias("wanted"),
        )

    def sample_category(state: Column, good: Column) -> Column:
        samples = state["taken"]
        bad = state["items"] - good
        draws_left = state["wanted"]
        sample = hypergeometric(good, bad, draws_left, xxhash64(key, size(samples)))
        # Bind the sample to a variable via a single-element array so it is evaluated only once.
        return transform(
            array(sample),
            lambda n: make_state(array_append(samples, n), bad, draws_left - n),
        )[0]

    initial_state = make_state(
        array().cast("array<long>"), _array_sum(category_counts), draws
    )
    return aggregate(category_counts, initial_state, sample_category)["taken"]


def communication_matrix(
    sizes: DataFrame, num_partitions: int, shards: int, seed: int
) -> DataFrame:
    """Return the per-shard row counts (``sends``) for each ``partition`` in ``sizes``.

    ``sizes`` holds the row count (``rows``) of at most ``num_partitions`` partitions. Shard totals
    differ by at most one, with larger shards first. The partition list is bisected recursively,
    and each split samples the first half's share of the per-shard counts. The halves are processed
    in parallel.
    """
    total = _array_sum("members.rows")
    members = col("members")
    sends = col("sends")
    shard_sizes = transform(
        sequence(lit(1), lit(shards)), lambda i: floor((total + shards - i) / shards)
    )
    nodes = sizes.agg(
        sort_array(collect_list(struct("partition", "rows"))).alias("members")
    )
    nodes = nodes.withColumn("sends", shard_sizes)

    midpoint = ceil(size(members) / 2).cast("int")
    left = F.slice(members, 1, midpoint)
    right = F.slice(members, midpoint + 1, midpoint)
    key = xxhash64(lit(seed), get(members, 0)["partition"], size(members))
    left_counts = _multivariate_hypergeometric(sends, _array_sum(left["rows"]), key)
    right_counts = zip_with(
        sends, "drawn", lambda count, left_count: count - left_count
    )
    children = array(
        struct(left.alias("members"), col("drawn").alias("sends")),
        struct(right.alias("members"), right_counts.alias("sends")),
    )
    for level in range(math.ceil(math.log2(num_partitions))):
        if level % 6 == 5:
            nodes = nodes.repartition(task_count(sizes.sparkSession), key)
        nodes = nodes.withColumn("drawn", left_counts).select(inline(children))
    return nodes.select(explode("members.partition").alias("partition"), "sends")


def _shard_offsets(send_counts: Column) -> Column:
    """Return the prefix sums of a communication matrix row, with a leading 0."""
    initial = array(lit(0).cast("long"))
    return aggregate(
        send_counts, initial, lambda acc, n: array_append(acc, element_at(acc, -1) + n)
    )


def _assign_shards(
    ranked_df: DataFrame, shards: int, pieces: int, seed: int
) -> DataFrame:
    """Map ``partition`` and ``rank`` to a ``shard``, a random sort key ``lot`` and a ``piece``."""

    def bisect(shard: Column, step: Column) -> Column:
        return when(get("ends", shard + step) <= col("rank"), shard + step).otherwise(
            shard
        )

    steps = lit([2**power for power in reversed(range(shards.bit_length()))])
    key = _hash_to_uniform(
        lit(seed), lit("receiver"), col("partition"), col("rank").cast("long")
    )
    return ranked_df.withColumns(
        {
            "shard": aggregate(steps, lit(0), bisect),
            "lot": key,
            "piece": floor(key * pieces),
        }
    )


def _rebalance_partitions(
    source: DataFrame, num_partitions: int, max_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Spread skewed partitions across all partitions and return the data and partition sizes.

    Hashing cannot separate exact duplicates, so rows are redistributed by position. A checkpoint
    keeps the assignment stable across retries.
    """

    def count_by_partition(df: DataFrame) -> DataFrame:
        return df.groupBy("partition").agg(F.count("*").alias("rows"))

    sizes = checkpoint(count_by_partition(source))
    skewed_partitions = [
        row.partition for row in sizes.filter(col("rows") > max_rows).collect()
    ]
    if not skewed_partitions:
        return source, sizes
    is_skewed = col("partition").isin(skewed_partitions)
    new_partition = pmod(xxhash64(monotonically_increasing_id()), lit(num_partitions))
    redistributed = checkpoint(
        source.filter(is_skewed).withColumn("partition", new_partition)
    )
    source = source.filter(~is_skewed).unionByName(redistributed)
    return source, count_by_partition(source)


def shuffle_into_shards(
    df: DataFrame,
    shards: int,
    id_col: str = "doc_id",
    seed: int = 0,
    rows_per_sort: int = ROWS_PER_SORT,
) -> DataFrame:
    """Shuffle ``df`` and add ``shard`` and within-shard ``slot`` indices, both contiguous from 0.

    Shard sizes differ by at most one row, and every such assignment is equally likely. Each shard
    is permuted in sort groups of about ``rows_per_sort`` rows, so no task holds a whole shard. The
    ids are counted before the shuffle, so checkpoint the input if it is non-deterministic.

    Every row gets a unique position regardless of its text, including duplicates and rows with a
    null id. A heavily skewed id is spread across all source partitions. All columns pass through,
    an existing ``shard`` or ``slot`` is replaced, and empty input produces empty output.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    num_partitions = max(_MIN_SORT_GROUPS, math.ceil(df.count() / rows_per_sort))
    pieces = math.ceil(num_partitions / shards)
    dtypes = df.drop("shard", "slot").dtypes
    hash_cols = [
        name for name, dtype in dtypes if "map<" not in dtype and "variant" not in dtype
    ]
    source = df.select(
        pmod(xxhash64(named(id_col)), lit(num_partitions)).alias("partition"),
        xxhash64(lit(seed), lit("sender"), *map(named, hash_cols)).alias("order"),
        struct(*(named(name) for name, _ in dtypes)).alias("row"),
    )

    source, sizes = _rebalance_partitions(source, num_partitions, 2 * rows_per_sort)
    matrix = communication_matrix(sizes, num_partitions, shards, seed)
    matrix = checkpoint(
        matrix.select("partition", _shard_offsets(col("sends")).alias("ends"))
    )

    # Derive the sort group sizes from the matrix alone so that the data is moved only once.
    ranks = explode(sequence(lit(0), element_at("ends", -1) - 1))
    by_shard = Window.partitionBy("shard").orderBy("piece")
    group_offsets = (
        _assign_shards(matrix.withColumn("rank", ranks), shards, pieces, seed)
        .groupBy("shard", "piece")
        .count()
        .select(
            "shard",
            "piece",
            (F.sum("count").over(by_shard) - col("count")).alias("start"),
        )
    )

    rank = row_number().over(Window.partitionBy("partition").orderBy("order")) - 1
    ranked_df = source.withColumn("rank", rank).join(
        matrix.hint("shuffle_hash"), "partition"
    )
    by_sort_group = Window.partitionBy("shard", "piece").orderBy(
        "lot", "partition", "rank"
    )
    return (
        _assign_shards(ranked_df, shards, pieces, seed)
        .withColumn("place", row_number().over(by_sort_group) - 1)
        .join(group_offsets.hint("shuffle_hash"), ["shard", "piece"])
        .select("row.*", "shard", (col("start") + col("place")).alias("slot"))
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write ``shuffle_into_shards`` output to a new ``path`` as Parquet, partitioned by shard.

    Each file is sorted by slot, so readers can restore a shard's order by merging its files.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
