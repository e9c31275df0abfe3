"""Test that shards have exact sizes and the shuffle is a uniform random permutation."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from fleetvitals.llm import queries, sharding
from fleetvitals.llm.sharding import (
    communication_matrix,
    hypergeometric,
    shuffle_into_shards,
)
from fleetvitals.session import create_small_dataframe
from tests.builders import collect_sorted, data_files, collect_values, get_physical_plan


def sample_hypergeometric(spark, num_samples, num_good, num_bad, num_draws):
    args = (lit(number).cast("long") for number in (num_good, num_bad, num_draws))
    samples_df = spark.range(num_samples).select(
        hypergeometric(*args, col("id")).alias("value")
    )
    return samples_df.toArrow()["value"].to_numpy()


@pytest.mark.parametrize(
    ("good", "bad", "taken"), [(7, 13, 9), (9, 2, 8), (0, 4, 2), (0, 0, 0)]
)
def test_samples_follow_hypergeometric_distribution(spark, good, bad, taken):
    observed = Counter(sample_hypergeometric(spark, 20_000, good, bad, taken).tolist())
    for value in range(taken + 1):
        combinations = math.comb(good, value) * math.comb(bad, taken - value)
        expected = 20_000 * combinations / math.comb(good + bad, taken)
        assert abs(observed[value] - expected) <= 4.5 * math.sqrt(expected)


def test_large_population_samples_have_expected_mean_and_stddev(spark):
    values = sample_hypergeometric(spark, 300, 10**10, 3 * 10**10, 120_000)
    assert values.mean() == pytest.approx(30_000, abs=40)
    assert values.std() == pytest.approx(150, rel=0.2)


def test_communication_matrix_has_exact_row_and_column_sums(spark):
    sizes = [(0, 50), (2, 1), (3, 0), (5, 1000), (6, 12)]
    matrix_df = communication_matrix(
        create_small_dataframe(spark, sizes, "partition long, rows long"), 7, 4, 0
    )
    rows = sorted(matrix_df.collect())
    assert [(partition, sum(shard_counts)) for partition, shard_counts in rows] == sizes
    assert np.sum([shard_counts for _, shard_counts in rows], axis=0).tolist() == [
        266,
        266,
        266,
        265,
    ]


def test_shuffle_is_uniform_deterministic_and_spark_native(spark):
    df = spark.range(6000).toDF("doc_id")
    shuffled_df = shuffle_into_shards(df, 6, seed=1)
    assignments = np.array(sorted(shuffled_df.collect()))
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(shuffled_df)
    )
    positions = assignments[:, 1] * 1000 + assignments[:, 2]
    assert sorted(positions) == list(range(6000))

    # Chi-squared test that input and output positions are independent (121 degrees of freedom).
    observed, _, _ = np.histogram2d(assignments[:, 0], positions, bins=12)
    assert 70 < ((observed - observed.mean()) ** 2 / observed.mean()).sum() < 185

    rerun_df = shuffle_into_shards(df.repartition(5), 6, seed=1)
    assert np.array_equal(sorted(rerun_df.collect()), assignments)
    reseeded = np.array(sorted(shuffle_into_shards(df, 6, seed=2).collect()))
    assert (reseeded[:, 1] == assignments[:, 1]).mean() == pytest.approx(
        1 / 6, abs=0.03
    )


def test_duplicate_and_null_ids_get_slots_and_files_are_sorted_by_slot(spark, tmp_path):
    rows = [
        (None, None, 9),
        (None, None, 9),
        *[(1, "same", 9)] * 8,
        (2, "x" * 10**6, 9),
    ]
    df = create_small_dataframe(spark, rows, "doc_id long, text string, shard int")
    sharding.write_shards(shuffle_into_shards(df, 3), path := str(tmp_path / "shards"))
    stored_df = spark.read.parquet(path)
    assert collect_sorted(stored_df, "doc_id", "text") == collect_sorted(
        df, "doc_id", "text"
    )
    assert sorted(collect_values(stored_df, "shard", "slot")) == [
        (n // 4, n % 4) for n in range(11)
    ]
    for file in data_files(path):
        slots = pq.ParquetFile(file).read(["slot"])["slot"].to_pylist()
        assert slots == sorted(slots)


def test_skewed_id_is_split_across_partitions(spark, monkeypatch):
    partition_sizes = []

    def record_partition_sizes(sizes_df, *args):
        partition_sizes.extend(collect_values(sizes_df, "rows"))
        return communication_matrix(sizes_df, *args)

    monkeypatch.setattr(sharding, "communication_matrix", record_partition_sizes)
    df = spark.range(9000).selectExpr(
        "CASE id % 3 WHEN 0 THEN id WHEN 1 THEN 7 END AS doc_id"
    )
    shuffled = shuffle_into_shards(df, 4, rows_per_sort=50).collect()
    assert sum(partition_sizes) == 9000 and max(partition_sizes) <= 50
    assert Counter(row.doc_id for row in shuffled) == Counter(
        collect_values(df, "doc_id")
    )
    assert sorted(row[1:] for row in shuffled) == [divmod(n, 2250) for n in range(9000)]


def test_sample_manifest_has_correct_sizes_and_balanced_shards(
    spark, sample, sample_texts
):
    manifest = sorted(queries.shard_manifest(spark, sample).collect())
    assert [row.size for row in manifest] == [
        len(text.encode()) + 8 for text in sample_texts
    ]
    sizes = Counter(row.shard for row in manifest)
    assert (
        sorted(sizes) == list(range(24))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )
    slots = {(shard, slot) for shard, size in sizes.items() for slot in range(size)}
    assert {(row.shard, row.slot) for row in manifest} == slots
