"""Predict the probability that a site fails the Core Web Vitals next month."""

import logging
from collections.abc import Sequence
from math import prod

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    exp,
    lead,
    lit,
    rint,
    sqrt,
    when,
)

from fleetvitals.functions import vitals
from fleetvitals.functions.months import previous_month
from fleetvitals.metrics import CORE_METRICS, DEVICES, Metric
from fleetvitals.operators.series import series_window, aggregate_monthly_series
from fleetvitals.operators.slices import latest_month, resolve_month
from fleetvitals.schemas import SERIES_KEY
from fleetvitals.session import checkpoint

log = logging.getLogger(__name__)

RECENT_MONTHS = 6

# The model and baseline get equal weight when the model's gain is this many standard errors.
_EVIDENCE_MIDPOINT = 3.0

# Features are categorical or coarsely quantized. Identical examples are aggregated into one
# weighted row, which caps the training set at roughly 60,000 rows.
_FEATURE_COLUMNS = ("device", "fails", "health", "recent_health", "gap_rate")


def _headroom_score(metric: Metric) -> Column:
    """Build an aggregate score: near 1 well below the threshold, 0.5 just above, near 0 far above."""
    return 1 / (1 + F.pow(F.min(metric.p75) / (metric.good * 1.05), 8))


def _quantize(value: Column, steps: int) -> Column:
    return rint(value * steps) / steps


def _build_examples(fact: DataFrame, devices: Sequence[str]) -> DataFrame:
    """Build one example per series and month, with features from that month and earlier only.
    The ``failed`` label is the next calendar month's outcome, or null if it is missing.
    """
    monthly = aggregate_monthly_series(
        fact,
        devices,
        fails=~bool_or(vitals.passes_cwv()),
        **{m.name: _headroom_score(m) for m in CORE_METRICS},
    )
    window = series_window()
    recent_window = window.rangeBetween(1 - RECENT_MONTHS, 0)
    rolling_means = {
        m.name: coalesce(avg(m.name).over(recent_window), lit(0.5))
        for m in CORE_METRICS
    }
    health = prod(coalesce(name, mean) for name, mean in rolling_means.items())
    has_missing_metric = prod(col(m.name) for m in CORE_METRICS).isNull().cast("double")
    has_next_month = lead("step").over(window) == col("step") + 1
    return monthly.select(
        *(*SERIES_KEY, "yyyymm", "fails"),
        _quantize(health, 10).alias("health"),
        (_quantize(sqrt(prod(rolling_means.values())), 40) ** 2).alias("recent_health"),
        _quantize(avg(has_missing_metric).over(window), 10).alias("gap_rate"),
        when(has_next_month, lead("fails").over(window)).alias("failed"),
    )


def _feature_expressions() -> list[Column]:
    return [
        col("fails").cast("double"),
        col("health"),
        col("recent_health"),
        F.log(col("recent_health") + 0.02),
        col("gap_rate"),
        *((col("device") == name).cast("double") for name in DEVICES[1:]),
    ]


def _weighted_mean(value: Column) -> Column:
    return F.sum(col("count") * value) / F.sum("count")


def _squared_error(risk: Column) -> Column:
    return (risk - col("failed").cast("double")) ** 2


def _compute_blend_weight(train_df: DataFrame, risk: Column, baseline: Column) -> float:
    """Return a 0-1 weight that rises smoothly with evidence that ``risk`` beats ``baseline``."""
    gain = col("gain")
    mean, mean_square, n = (
        train_df.withColumn("gain", _squared_error(baseline) - _squared_error(risk))
        .agg(_weighted_mean(gain), _weighted_mean(gain**2), F.sum("count"))
        .first()
    )
    signal = max(mean, 0) ** 2
    noise = _EVIDENCE_MIDPOINT**2 * mean_square / n
    return signal**2 / (signal**2 + noise**2) if signal else 0.0


def _split_train_and_score(
    examples: DataFrame, scoring_month: int | None
) -> tuple[DataFrame, DataFrame]:
    """Split into weighted training rows before ``scoring_month`` and that month's rows to score.

    Both come from one pass over the history. Only the rows to score keep their origin, so the
    rest are aggregated to a ``count`` per feature and label combination before checkpointing.
    """
    is_scored = col("yyyymm") == scoring_month
    origin = when(is_scored, col("origin")).alias("origin")
    counts = checkpoint(
        examples.groupBy(
            is_scored.alias("is_scored"), origin, *_FEATURE_COLUMNS, "failed"
        ).count()
    )
    train_df = counts.filter("NOT is_scored AND failed IS NOT NULL").hint(
        "rebalance", *_FEATURE_COLUMNS
    )
    return checkpoint(train_df.sortWithinPartitions(*train_df.columns)), counts.filter(
        "is_scored"
    )


def _fit_risk_model(train_df: DataFrame) -> tuple[Column, Column]:
    """Return expressions for the fitted risk and a baseline that uses only current failure status.

    When history is short or has little extra signal, the model would mostly add noise, so the
    risk is shrunk towards the baseline. Weaker evidence for the model means more shrinkage.
    """
    failure_rate = _weighted_mean(col("failed").cast("long"))
    rates = dict(train_df.groupBy("fails").agg(failure_rate).collect())
    baseline = when(col("fails"), rates.get(True, 0.5)).otherwise(rates.get(False, 0.5))
    if all(rate in (0.0, 1.0) for rate in rates.values()):
        return baseline, baseline

    features_df = train_df.select(
        array_to_vector(array(*_feature_expressions())).alias("features"),
        col("failed").cast("double").alias("label"),
        "count",
    )
    model = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4).fit(
        features_df
    )
    terms = (
        feature * float(weight)
        for feature, weight in zip(_feature_expressions(), model.coefficients)
    )
    model_risk = 1 / (1 + exp(-(sum(terms) + model.intercept)))
    blend_weight = _compute_blend_weight(train_df, model_risk, baseline)
    log.info(
        "the failure risk is %.1f%% the fitted model, the rest the baseline",
        100 * blend_weight,
    )
    return baseline + blend_weight * (model_risk - baseline), baseline


def backtest_failure_risk(
    fact: DataFrame, month: int | None = None, devices: Sequence[str] = DEVICES
) -> DataFrame:
    """Train on the months before ``month`` and predict it for series present the previous month.

    Returns the outcome ``failed``, the logistic model's ``risk`` and ``baseline_risk``. No
    data from ``month`` leaks into either prediction.
    """
    month = resolve_month(fact, month)
    history = _build_examples(fact.filter(col("yyyymm") <= month), devices)
    train_df, test_df = _split_train_and_score(history, previous_month(month))
    risk, baseline = _fit_risk_model(train_df)
    return test_df.filter("failed IS NOT NULL").select(
        *SERIES_KEY, "failed", risk.alias("risk"), baseline.alias("baseline_risk")
    )


def compute_backtest_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the series count and the model and baseline mean squared errors."""
    return predictions.agg(
        count("*").alias("series"),
        avg(_squared_error(col("risk"))).alias("model_mse"),
        avg(_squared_error(col("baseline_risk"))).alias("baseline_mse"),
    )


def failure_watchlist(fact: DataFrame, devices: Sequence[str] = DEVICES) -> DataFrame:
    """Predict next month's failure ``risk`` for every series that passes in the latest month."""
    month = latest_month(fact)
    train_df, latest_df = _split_train_and_score(_build_examples(fact, devices), month)
    risk, _ = _fit_risk_model(train_df)
    return latest_df.filter("NOT fails").select(
        *SERIES_KEY, lit(month).cast("long").alias("yyyymm"), risk.alias("risk")
    )
