"""Markov chain forecast of the fleet's rating distribution."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    sequence,
    struct,
    try_divide,
)

from fleetvitals.functions import vitals
from fleetvitals.metrics import CORE_METRICS, DEVICES, RATINGS, Metric
from fleetvitals.operators.series import aggregate_monthly_series_with_lag
from fleetvitals.operators.slices import latest_month


def rating_outlook(
    fact: DataFrame, devices: Sequence[str] = DEVICES, horizon: int = 12
) -> DataFrame:
    """Forecast each core metric's rating distribution from 0 to ``horizon`` months ahead.

    Assumes that the historical month-to-month transition probabilities stay constant.
    A rating with no observed outgoing transitions is treated as an absorbing state.
    """
    ratings = {m.name: vitals.rating(m, F.max(m.p75)) for m in CORE_METRICS}
    before, after = col("before"), col("after")
    is_latest_month = col("yyyymm") == latest_month(fact)

    def transition_columns(metric: Metric) -> dict[str, Column]:
        return {"before": col(f"prev_{metric.name}"), "after": col(metric.name)}

    def rating_share(rating: str, condition: Column) -> Column:
        return try_divide(count_if(condition & (after == rating)), count_if(condition))

    def transition_probability(start: str, end: str) -> Column:
        identity = lit(float(start == end))
        return coalesce(rating_share(end, before == start), identity).alias(
            f"{start}_to_{end}"
        )

    chains = (
        aggregate_monthly_series_with_lag(fact, devices, **ratings)
        .select("yyyymm", vitals.unpivot_metrics(CORE_METRICS, transition_columns))
        .filter(after.isNotNull())
        .groupBy("metric")
        .agg(
            struct(*(rating_share(r, is_latest_month).alias(r) for r in RATINGS)).alias(
                "today"
            ),
            *(
                transition_probability(start, end)
                for start in RATINGS
                for end in RATINGS
            ),
        )
        .filter(col("today.good").isNotNull())
    )

    def apply_transition(shares: Column, _: Column) -> Column:
        return struct(
            *(
                sum(
                    shares[start] * col(f"{start}_to_{end}") for start in RATINGS
                ).alias(end)
                for end in RATINGS
            )
        )

    steps = array_repeat(lit(0), col("months_ahead"))
    return (
        chains.withColumn("months_ahead", explode(sequence(lit(0), lit(horizon))))
        .withColumn("shares", aggregate(steps, col("today"), apply_transition))
        .select("metric", col("months_ahead").cast("long"), "shares.*")
    )
