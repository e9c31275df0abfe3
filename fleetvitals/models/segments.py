"""Segment sites into performance profiles using k-means on their five metrics.

MLlib's k-means initializes by sampling partitions, so the same table would be segmented
differently after a compaction. This implementation initializes from LCP quantile groups and
uses fixed-point sums, so the segments are deterministic regardless of partitioning.
"""

from collections.abc import Sequence
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, expr, greatest, lit, log1p, rint

from fleetvitals.functions import exact
from fleetvitals.metrics import DEVICES, METRICS
from fleetvitals.operators.slices import filter_month, filter_devices
from fleetvitals.session import checkpoint

SCORE_COLUMNS = tuple(f"{m.name}_score" for m in METRICS)

_FIXED_POINT_SCALE = 1e8

# K-means has converged once at most this fraction of sites would be reassigned.
_CONVERGENCE_TOLERANCE = 0.01


def compute_site_scores(
    fact: DataFrame, month: int | None = None, devices: Sequence[str] = DEVICES
) -> DataFrame:
    """Normalize each metric as ln(1 + mean p75 / good threshold), for sites with all five."""
    means = (
        filter_devices(filter_month(fact, month), devices)
        .groupBy("origin")
        .agg(*(exact.mean(m.p75).alias(m.name) for m in METRICS))
        .dropna()
    )
    scores = (log1p(greatest(m.name, lit(0.0)) / m.good) for m in METRICS)
    return means.select(
        "origin", *(score.alias(name) for score, name in zip(scores, SCORE_COLUMNS))
    )


def _assign_nearest_centroid(
    sites: DataFrame, centroids: np.ndarray, output_col: str
) -> DataFrame:
    """Add the nearest centroid's index as ``output_col`` and the squared ``distance`` to it."""
    distances = ", ".join(
        " + ".join(
            f"pow({score} - {float(coord)!r}D, 2)"
            for score, coord in zip(SCORE_COLUMNS, centroid)
        )
        for centroid in centroids
    )
    return sites.selectExpr("*", f"array({distances}) AS distances").selectExpr(
        *(column for column in sites.columns if column != "distance"),
        "array_min(distances) AS distance",
        f"int(array_position(distances, array_min(distances))) - 1 AS {output_col}",
    )


def _collect_group_totals(sites: DataFrame, *keys: Column | str) -> np.ndarray:
    """Collect each group's keys, row count and fixed-point score sums, sorted by key."""
    sums = (
        expr(f"sum(rint({score} * {_FIXED_POINT_SCALE}D))") for score in SCORE_COLUMNS
    )
    return np.array(
        sorted(sites.groupBy(*keys).agg(F.count("*"), *sums).collect()), dtype=float
    )


def _compute_centroids(totals: np.ndarray) -> np.ndarray:
    non_empty = totals[totals[:, 0] > 0]
    return non_empty[:, 1:] / non_empty[:, :1] / _FIXED_POINT_SCALE


def _init_quantile_centroids(sites: DataFrame, k: int) -> np.ndarray:
    """Return the means of ``k`` LCP score quantile groups, using a histogram with 0.01-wide bins."""
    bins = _collect_group_totals(sites, rint(col(SCORE_COLUMNS[0]) * 100))[:, 1:]
    cumulative = np.vstack([np.zeros(bins.shape[1]), bins.cumsum(axis=0)])
    edges = np.linspace(0, cumulative[-1, 0], k + 1)
    edge_totals = np.column_stack(
        [np.interp(edges, cumulative[:, 0], column) for column in cumulative.T]
    )
    return _compute_centroids(np.diff(edge_totals, axis=0))


def _reseed_empty_clusters(
    sites: DataFrame, centroids: np.ndarray, k: int
) -> np.ndarray:
    """Reseed empty clusters with the sites farthest from their nearest centroid."""
    while len(centroids) < k:
        assignments = _assign_nearest_centroid(sites, centroids, "segment")
        farthest = assignments.orderBy(desc("distance"), *SCORE_COLUMNS).first()
        if farthest.distance == 0:
            break
        centroids = np.vstack([centroids, [farthest[score] for score in SCORE_COLUMNS]])
    return centroids


def _fit_kmeans(sites: DataFrame, k: int) -> np.ndarray:
    """Run Lloyd's algorithm, with one aggregation to at most ``k * k`` rows per iteration.

    Convergence is guaranteed because every iteration that reassigns a site lowers the error.
    """
    prev_centroids = centroids = _init_quantile_centroids(sites, k)
    for iteration in count():
        assignments = _assign_nearest_centroid(
            _assign_nearest_centroid(sites, prev_centroids, "was"), centroids, "now"
        )
        transitions = _collect_group_totals(assignments, "was", "now")
        prev_labels, labels, totals = (
            transitions[:, 0],
            transitions[:, 1],
            transitions[:, 2:],
        )
        reassigned_share = totals[prev_labels != labels, 0].sum() / totals[:, 0].sum()
        if iteration and (
            reassigned_share == 0
            or reassigned_share <= _CONVERGENCE_TOLERANCE
            and len(set(prev_labels)) == k
        ):
            return prev_centroids
        segment_totals = np.array(
            [totals[labels == index].sum(axis=0) for index in range(k)]
        )
        prev_centroids = centroids
        centroids = _reseed_empty_clusters(sites, _compute_centroids(segment_totals), k)


def site_profile_segments(
    fact: DataFrame,
    month: int | None = None,
    devices: Sequence[str] = DEVICES,
    k: int = 4,
) -> DataFrame:
    """Return ``compute_site_scores`` with a ``segment`` column, numbered fastest to slowest."""
    sites = checkpoint(compute_site_scores(fact, month, devices))
    points = sites.select(*SCORE_COLUMNS).persist()
    try:
        centroids = (
            np.zeros((1, len(SCORE_COLUMNS)))
            if sites.isEmpty()
            else _fit_kmeans(points, k)
        )
    finally:
        points.unpersist()
    sorted_centroids = centroids[np.argsort(centroids.sum(axis=1), kind="stable")]
    return _assign_nearest_centroid(sites, sorted_centroids, "segment").drop("distance")


def segment_profiles(segmented_sites: DataFrame) -> DataFrame:
    """Return the site count and mean scores for each segment."""
    means = (avg(score).alias(score) for score in SCORE_COLUMNS)
    return segmented_sites.groupBy("segment").agg(F.count("*").alias("sites"), *means)
