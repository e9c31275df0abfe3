"""Connected components using alternating large-star and small-star operations.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
It takes O(log^2 n) iterations at worst, even on long chains, and never increases the edge count.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, least, when

from fleetvitals.operators.skew import with_group_min
from fleetvitals.session import checkpoint


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    symmetric_edges = edges.selectExpr(
        "stack(2, high, low, low, high) AS (node, neighbour)"
    )
    return (
        with_group_min(symmetric_edges, "node", "neighbour", "hub")
        .filter(col("neighbour") > col("node"))
        .select(col("neighbour").alias("high"), least("hub", "node").alias("low"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    high = when(col("low") == col("hub"), col("high")).otherwise(col("low"))
    return (
        with_group_min(edges.distinct(), "high", "low", "hub")
        .select(high.alias("high"), col("hub").alias("low"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    return (
        edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
        .groupBy("node")
        .agg((bool_or("is_high") & (count("*") > 1)).alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its component's root, given edges (``high``, ``low``) with high > low.

    The root is the component's minimum node and gets no row of its own. Each iteration is
    checkpointed to truncate lineage, so a lost executor costs at most one iteration.
    """
    edges = checkpoint(edges.distinct())
    while not _has_converged(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges
