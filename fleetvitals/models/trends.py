"""Least-squares LCP trends, for the fleet as a whole and for each site."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    desc,
    inline,
    last,
    lit,
    regr_intercept,
    regr_r2,
    regr_slope,
    signum,
    struct,
    try_divide,
    var_pop,
    when,
)

from fleetvitals.functions import exact
from fleetvitals.functions.months import month_index
from fleetvitals.metrics import DEVICES, LCP
from fleetvitals.operators.series import series_window, aggregate_monthly_series
from fleetvitals.operators.skew import first_per_group
from fleetvitals.operators.slices import latest_month, list_months
from fleetvitals.schemas import SERIES_KEY
from fleetvitals.session import create_small_dataframe


def _build_observations(fact: DataFrame, devices: Sequence[str]) -> DataFrame:
    lcp_rows = fact.filter(col(LCP.p75).isNotNull())
    return aggregate_monthly_series(lcp_rows, devices, lcp=exact.mean(LCP.p75))


def site_lcp_forecast(
    fact: DataFrame, devices: Sequence[str] = DEVICES, min_months: int = 6
) -> DataFrame:
    """Fit a linear LCP trend per current series and evaluate it at the latest and next month."""
    latest_month_index = month_index(lit(latest_month(fact)).cast("long"))
    month_offset = col("step") - latest_month_index
    lcp = col("lcp")
    intercept = regr_intercept(lcp, month_offset)
    return (
        _build_observations(fact, devices)
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("months_used"),
            F.max(when(month_offset == 0, lcp)).alias("latest_lcp"),
            intercept.alias("fitted_lcp"),
            (intercept + regr_slope(lcp, month_offset)).alias("forecast_lcp"),
        )
        .filter(col("latest_lcp").isNotNull() & (col("months_used") >= min_months))
    )


def lcp_level_shifts(
    fact: DataFrame,
    devices: Sequence[str] = DEVICES,
    min_months: int = 3,
    min_explained: float = 0.6,
    min_shift_ms: float = 250,
) -> DataFrame:
    """Detect series with a sustained LCP level shift and return the month of the change point.

    Unlike a spike, a level shift indicates a lasting change to the site. Each series' monthly
    maximum LCP is split where two constant segments of at least ``min_months`` fit best, with
    ties going to the earliest month. A split is reported if its ``explained`` variance ratio is
    at least ``min_explained`` and exceeds that of a linear fit, the segment means differ by at
    least ``min_shift_ms``, and the last value is closer to the new mean. Cumulative sums score
    all candidate splits in one pass.
    """
    window = series_window()
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lcp_rows = fact.filter(col(LCP.p75).isNotNull())
    splits = aggregate_monthly_series(
        lcp_rows, devices, lcp=exact.units(F.max(LCP.p75))
    ).withColumns(
        {
            "months_before": count("*").over(preceding_window),
            "sum_before": F.sum("lcp").over(preceding_window),
            "months": count("*").over(full_window),
            "total": F.sum("lcp").over(full_window),
            "variance": var_pop("lcp").over(full_window),
            "line_explained": regr_r2("lcp", "step").over(full_window),
            "last": last("lcp").over(full_window),
        }
    )
    n_before = col("months_before")
    n_after = col("months_after")
    n_months = col("months")
    scaled_shift = col("total") * n_before - col("sum_before") * n_months
    between_variance = try_divide(
        scaled_shift * scaled_shift, n_before * n_after * n_months * n_months
    )
    eligible_splits = (
        splits.withColumn("months_after", n_months - n_before)
        .filter((n_before >= min_months) & (n_after >= min_months))
        .withColumn("explained", try_divide(between_variance, "variance"))
        .filter(col("explained") >= min_explained)
    )
    mean_before = col("sum_before") / n_before
    mean_after = (col("total") - col("sum_before")) / n_after
    return (
        first_per_group(eligible_splits, SERIES_KEY, [desc("explained"), "step"])
        .filter(col("explained") > col("line_explained") + 1e-9)
        .filter(
            F.abs(scaled_shift)
            >= n_before * n_after * min_shift_ms * exact.FIXED_POINT_SCALE
        )
        .filter(
            signum(scaled_shift) * (2 * col("last") - mean_before - mean_after) > 1e-3
        )
        .select(
            *(*SERIES_KEY, "yyyymm", n_before, n_after),
            (mean_before / exact.FIXED_POINT_SCALE).alias("lcp_before"),
            (mean_after / exact.FIXED_POINT_SCALE).alias("lcp_after"),
            "explained",
        )
    )


def _solve_month_effects(
    counts: np.ndarray,
    raw_means: np.ndarray,
    deviations: np.ndarray,
    overlap: np.ndarray,
) -> np.ndarray:
    """Solve the normal equations for the month effects, with series effects already eliminated.

    Months that share series form connected components, each identified only up to a constant.
    The constant is fixed by constraining the component's effects to have the same weighted mean
    as its raw values.
    """
    reachable = overlap > 0
    while not np.array_equal(next_reachable := reachable @ reachable, reachable):
        reachable = next_reachable
    component_weights = reachable * counts
    constraint = (
        counts[:, None]
        * component_weights
        / component_weights.sum(axis=1, keepdims=True)
    )
    return np.linalg.solve(
        np.diag(counts) - overlap + constraint, deviations + constraint @ raw_means
    )


def mix_adjusted_lcp_trend(
    fact: DataFrame, devices: Sequence[str] = DEVICES
) -> DataFrame:
    """Return the fleet's monthly mean LCP, both raw and adjusted for sites joining and leaving.

    Fits a two-way fixed-effects model with month and series effects. Demeaning each series
    eliminates the series effects and leaves one equation per month, whose coefficients Spark
    aggregates in a single pass.
    """
    months = list_months(fact)
    series = (
        _build_observations(fact, devices)
        .groupBy(*SERIES_KEY)
        .agg(
            collect_list(struct("yyyymm", "lcp")).alias("history"),
            avg("lcp").alias("own_mean"),
        )
        .selectExpr(
            "history",
            "own_mean",
            "history.yyyymm AS seen",
            "1 / size(history) AS weight",
        )
    )
    weight_exprs = [
        f"if(array_contains(seen, {month}), weight, 0) AS in_{month}"
        for month in months
    ]
    equations = sorted(
        series.selectExpr("history", "own_mean", *weight_exprs)
        .select("*", inline("history"))
        .groupBy("yyyymm")
        .agg(
            count("*"),
            avg("lcp"),
            F.sum(col("lcp") - col("own_mean")),
            array(*(F.sum(f"in_{month}") for month in months)),
        )
        .collect()
    )
    rows = []
    if equations:
        observed_months, counts, raw_means, deviations, overlap = map(
            np.array, zip(*equations)
        )
        effects = _solve_month_effects(
            counts * 1.0,
            raw_means,
            deviations,
            overlap[:, np.isin(months, observed_months)],
        )
        rows = zip(
            observed_months.tolist(),
            counts.tolist(),
            raw_means.tolist(),
            effects.tolist(),
        )
    schema = "yyyymm long, observations long, raw_lcp double, adjusted_lcp double"
    return create_small_dataframe(fact.sparkSession, rows, schema)
