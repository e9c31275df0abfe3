"""Approximate nearest neighbours by Euclidean distance, using a sharded hash-prefix forest.

Every vector is indexed. Vectors are hash-partitioned into shards by id, so identical vectors do not
cause skew, and queries are partitioned into blocks. Each task searches one shard's forest with one
block of queries and returns at most k rows per query.

Shards are searched in batches of increasing size. Results from earlier batches bound the search
radius, which lets later batches stop at deeper levels of their trees.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from fleetvitals.llm.documents import named, deduplicate_by_id
from fleetvitals.llm.prefix_forest import PrefixForest
from fleetvitals.llm.workers import Columns, map_groups
from fleetvitals.operators.skew import top_per_group
from fleetvitals.session import checkpoint, create_small_dataframe, task_count

_RESULT_SCHEMA = "query_id long, vec_id long, score double"
_SHARD_BATCH_GROWTH_FACTOR = 16


def _to_matrix(table: pa.Table) -> np.ndarray:
    return (
        pc.list_flatten(table["vector"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )


@dataclass(frozen=True)
class ForestSearch:
    """Search settings for ``k`` neighbours, each found with probability at least ``recall``.

    A ``recall`` of 1 traverses up to the tree roots, making the search exact. Each task holds about
    ``shard_rows`` vectors and ``block_rows`` queries.
    """

    k: int = 10
    recall: float = 0.97
    trees: int = 128
    seed: int = 0
    shard_rows: int = 16_384
    block_rows: int = 2_048

    def in_cell(self, group: pa.Table) -> Columns:
        """Index the rows with a null ``radius`` and query the index with the remaining rows."""
        is_query = pc.is_valid(group["radius"])
        queries = group.filter(is_query)
        indexed = group.filter(pc.invert(is_query)).sort_by("id")
        if not (len(queries) and len(indexed)):
            return [], [], []
        forest = PrefixForest(
            indexed["id"].to_numpy(), _to_matrix(indexed), self.trees, self.seed
        )
        query_ids = queries["id"].to_numpy()
        radii = queries["radius"].to_numpy()
        results = [
            forest.search(query_id, vector, self.k, radius, self.recall)
            for query_id, vector, radius in zip(query_ids, _to_matrix(queries), radii)
        ]
        return (
            np.repeat(query_ids, [len(result.ids) for result in results]),
            np.concatenate([result.ids for result in results]),
            np.concatenate([result.distances for result in results]),
        )


def _prepare_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(
        named(id_col).cast("long").alias("id"), named(vector_col).alias("vector")
    )
    is_finite = forall("vector", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    valid_vectors = vectors.filter(
        isnotnull("id") & is_finite & exists("vector", lambda x: x != 0)
    )
    return deduplicate_by_id(valid_vectors, "id", col("vector"))


def _search_shard_batch(
    indexed: DataFrame,
    queries: DataFrame,
    shards: range,
    n_blocks: int,
    search: ForestSearch,
) -> DataFrame:
    """Find each query's nearest neighbours within each of the given ``shards``."""
    first_shard = lit(shards[0])
    last_shard = lit(shards[-1])
    indexed = indexed.filter(col("shard").between(first_shard, last_shard))
    indexed = indexed.withColumn("block", explode(sequence(lit(0), lit(n_blocks - 1))))
    queries = queries.withColumn("shard", explode(sequence(first_shard, last_shard)))
    group_keys = "shard", "block", "dimensions"
    # Groups are small but compute-heavy, so AQE must not coalesce their partitions by size.
    n_partitions = max(task_count(indexed.sparkSession), len(shards), n_blocks)
    partitioned = (
        indexed.unionByName(queries, allowMissingColumns=True)
        .withColumn("dimensions", size("vector"))
        .repartition(n_partitions, *group_keys)
    )
    return map_groups(partitioned, group_keys, search.in_cell, _RESULT_SCHEMA)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    search: ForestSearch = ForestSearch(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Find the nearest ``vectors`` for each query.

    Columns: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``, the Euclidean distance in
    double precision. Ties go to the smaller id. Vectors with the query's own id or a different
    dimensionality are not candidates; with fewer than ``search.k`` candidates, all are returned.

    Rows with a null id, and vectors that are null, all zero or have a null or non-finite component,
    are excluded from both inputs. Duplicate ids keep their greatest vector. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    indexed, queries = (
        _prepare_vectors(df, id_col, vector_col) for df in (vectors, queries)
    )
    queries = checkpoint(queries)
    n_shards = max(math.ceil(vectors.count() / search.shard_rows), 1)
    n_blocks = max(math.ceil(queries.count() / search.block_rows), 1)
    indexed = indexed.withColumn("shard", pmod(xxhash64("id"), lit(n_shards)))
    queries = queries.withColumn("block", pmod(xxhash64("id"), lit(n_blocks)))

    top_k = create_small_dataframe(
        vectors.sparkSession, [], f"{_RESULT_SCHEMA}, rank long"
    )
    n_searched = 0
    while n_searched < n_shards:
        shard_batch = range(
            n_searched, min(max(n_searched, 1) * _SHARD_BATCH_GROWTH_FACTOR, n_shards)
        )
        radii = top_k.filter(col("rank") == search.k)
        radii = radii.selectExpr("query_id AS id", "score AS radius")
        bounded_queries = queries.join(radii, "id", "left").fillna(math.inf, ["radius"])
        candidates = _search_shard_batch(
            indexed, bounded_queries, shard_batch, n_blocks, search
        ).union(top_k.drop("rank"))
        top_k = checkpoint(
            top_per_group(
                candidates, ["query_id"], ["score", "vec_id"], search.k, "rank"
            )
        )
        n_searched = shard_batch.stop
    return top_k.select("query_id", col("rank").cast("int"), "vec_id", "score")


def compute_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours in ``approximate``; 1 if ``exact`` is empty."""
    hits = approximate.select("query_id", "vec_id", lit(1).alias("hit"))
    joined = exact.join(hits, ["query_id", "vec_id"], "left")
    n_hits, n_expected = joined.agg(count("hit"), count("*")).first()
    return n_hits / n_expected if n_expected else 1.0
