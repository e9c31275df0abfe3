"""Linear regression of LCP on server response time, early rendering time and network latency."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, covar_pop

from fleetvitals.metrics import DEVICES
from fleetvitals.operators.slices import slice_fact
from fleetvitals.session import create_small_dataframe

# The three predictors, followed by the target.
_VARIABLES = ("p75_ttfb", "render", "high_rtt", "p75_lcp")
_UPPER_TRIANGLE = np.triu_indices(len(_VARIABLES))

# Predictors are treated as collinear if their correlation matrix has an eigenvalue below this.
_SINGULARITY_TOLERANCE = 1e-12

_SCHEMA = (
    "device string, n long, intercept double, ttfb_coef double, render_coef double, "
    "high_rtt_coef double, r_squared double"
)


def _solve_least_squares(moments: Row) -> list[float | None]:
    """Return the intercept, coefficients and R-squared, or all None if the fit is not unique."""
    covariance = np.zeros((len(_VARIABLES),) * 2)
    covariance[_UPPER_TRIANGLE] = covariance.T[_UPPER_TRIANGLE] = moments.covariances
    if not all(moments.varies[:-1]):
        return [None] * 5
    stddevs = np.sqrt(np.diag(covariance))[:-1]
    correlation = covariance[:-1, :-1] / np.outer(stddevs, stddevs)
    if np.linalg.eigvalsh(correlation)[0] < _SINGULARITY_TOLERANCE:
        return [None] * 5
    target_cov = covariance[:-1, -1]
    coefficients = np.linalg.solve(correlation, target_cov / stddevs) / stddevs
    intercept = moments.means[-1] - coefficients @ moments.means[:-1]
    r_squared = (
        coefficients @ target_cov / covariance[-1, -1] if moments.varies[-1] else None
    )
    return [intercept, *coefficients, r_squared]


def lcp_driver_model(source: DataFrame, devices: Sequence[str] = DEVICES) -> DataFrame:
    """Fit a per-device OLS regression of LCP on TTFB, FCP minus TTFB and the high-RTT share.

    A single pass aggregates centred moments, which are numerically stable at any row count.
    Each device then requires solving only a 3x3 linear system.
    """
    required_cols = ["p75_lcp", "p75_ttfb", "p75_fcp", "high_rtt"]
    covariances = (
        covar_pop(_VARIABLES[i], _VARIABLES[j]) for i, j in zip(*_UPPER_TRIANGLE)
    )
    device_moments = (
        slice_fact(source, devices=devices, not_null=required_cols)
        .withColumn("render", col("p75_fcp") - col("p75_ttfb"))
        .groupBy("device")
        .agg(
            count("*").alias("n"),
            array(*map(avg, _VARIABLES)).alias("means"),
            array(*(F.min(name) < F.max(name) for name in _VARIABLES)).alias("varies"),
            array(*covariances).alias("covariances"),
        )
        .collect()
    )
    fits = [
        (row.device, row.n, *_solve_least_squares(row))
        for row in sorted(device_moments)
    ]
    return create_small_dataframe(source.sparkSession, fits, _SCHEMA)
