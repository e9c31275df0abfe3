"""Historical site analysis: rating transitions, streaks, recoveries and spikes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    get,
    lag,
    lead,
    lit,
    nullif,
    row_number,
    shiftright,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from fleetvitals.functions import exact, vitals
from fleetvitals.functions.months import month_index, month_key
from fleetvitals.metrics import CORE_METRICS, DEVICES, LCP, Metric
from fleetvitals.operators.series import (
    series_window,
    aggregate_monthly_series,
    aggregate_monthly_series_with_lag,
)
from fleetvitals.operators.skew import ascending, first_per_group
from fleetvitals.operators.slices import latest_month
from fleetvitals.schemas import SERIES_KEY, SITE_ATTRIBUTES

_CORE_METRIC_NAMES = tuple(m.name for m in CORE_METRICS)


def rating_transitions(fact: DataFrame, devices: Sequence[str] = DEVICES) -> DataFrame:
    """Count the series making each rating transition, per month and core metric.

    ``share`` is the fraction of all transitions from the same rating. A month in which the
    metric is null in every row is rated 'unknown'.
    """
    ratings = {
        m.name: coalesce(vitals.rating(m, exact.mean(m.p75)), lit("unknown"))
        for m in CORE_METRICS
    }

    def build_transition_columns(metric: Metric) -> dict[str, Column]:
        return {
            "from_rating": col(f"prev_{metric.name}"),
            "to_rating": col(metric.name),
        }

    from_rating_window = Window.partitionBy("yyyymm", "metric", "from_rating")
    return (
        aggregate_monthly_series_with_lag(fact, devices, **ratings)
        .select(
            "yyyymm", vitals.unpivot_metrics(CORE_METRICS, build_transition_columns)
        )
        .filter(col("from_rating").isNotNull())
        .groupBy("yyyymm", "metric", "from_rating", "to_rating")
        .agg(count("*").alias("n"))
        .withColumn("share", col("n") / F.sum("n").over(from_rating_window))
    )


def pass_rate_change_breakdown(fact: DataFrame) -> DataFrame:
    """Attribute each month's overall pass rate change to series that stayed, joined or left.

    A month's three ``contribution_pp`` values sum to its change in percentage points. Rows with
    a null device are included, to match the report whose change this explains.
    """
    # Each month is the current side of its own comparison and the previous side of the next.
    # Pre-aggregate so the shuffle that pairs them gets only one row per series and month.
    step = month_index(col("yyyymm"))
    sides = vitals.unpivot(
        "side", {"prev": {"step": step + 1}, "current": {"step": step}}
    )
    side_counts = {
        f"{side}_{measure}": when(col("side") == side, col(measure)).otherwise(0)
        for side in ("prev", "current")
        for measure in ("rows", "pass")
    }
    series_counts = (
        fact.groupBy(*SERIES_KEY, "yyyymm")
        .agg(count("*").alias("rows"), count_if(vitals.passes_cwv()).alias("pass"))
        .repartition(*SERIES_KEY)
        .select("*", sides)
        .groupBy(*SERIES_KEY, "step")
        .agg(*(F.sum(expr).alias(name) for name, expr in side_counts.items()))
    )

    def build_cohort_columns(in_cohort: Column) -> dict[str, Column]:
        sums = {
            name: F.sum(when(in_cohort, col(name)).otherwise(0)) for name in side_counts
        }
        prev_share = try_divide(sums["prev_pass"], F.sum("prev_rows"))
        current_share = try_divide(sums["current_pass"], F.sum("current_rows"))
        return {**sums, "contribution_pp": (current_share - prev_share) * 100}

    in_prev = col("prev_rows") > 0
    in_current = col("current_rows") > 0
    cohorts = {"stayed": in_prev & in_current, "joined": ~in_prev, "left": ~in_current}
    return (
        series_counts.groupBy(month_key(col("step")).alias("yyyymm"))
        .agg(
            vitals.unpivot(
                "cohort",
                {name: build_cohort_columns(cond) for name, cond in cohorts.items()},
            )
        )
        .filter(col("contribution_pp").isNotNull())
    )


def platform_upgrade_impact(
    fact: DataFrame, devices: Sequence[str] = DEVICES
) -> DataFrame:
    """Return mean core p75 before and after each month-over-month platform version transition.

    Transitions with an unchanged version serve as the control group.
    """
    transitions = aggregate_monthly_series_with_lag(
        fact,
        devices,
        version=F.max(nullif(col("platform_version"), lit(""))),
        **{m.name: exact.mean(m.p75) for m in CORE_METRICS},
    )

    def build_impact_columns(metric: Metric) -> dict[str, Column]:
        before = col(f"prev_{metric.name}")
        after = col(metric.name)
        both_present = before.isNotNull() & after.isNotNull()
        return {
            "n": count_if(both_present),
            "mean_before": avg(when(both_present, before)),
            "mean_after": avg(when(both_present, after)),
        }

    return (
        transitions.withColumnsRenamed(
            {"prev_version": "from_version", "version": "to_version"}
        )
        .dropna(subset=["from_version", "to_version"])
        .groupBy("from_version", "to_version")
        .agg(vitals.unpivot_metrics(CORE_METRICS, build_impact_columns))
        .filter(col("n") > 0)
    )


def failing_streaks(
    fact: DataFrame, devices: Sequence[str] = DEVICES, min_months: int = 3
) -> DataFrame:
    """Find runs of at least ``min_months`` consecutive months where a series has no passing row."""
    return (
        aggregate_monthly_series(fact, devices, passes=bool_or(vitals.passes_cwv()))
        .filter(~col("passes"))
        .withColumn("run", col("step") - row_number().over(series_window()))
        .groupBy(*SERIES_KEY, "run")
        .agg(
            F.min("yyyymm").alias("first_month"),
            F.max("yyyymm").alias("last_month"),
            count("*").alias("months"),
            (F.max("yyyymm") == latest_month(fact)).alias("ongoing"),
        )
        .filter(col("months") >= min_months)
        .drop("run")
    )


def regression_recovery(fact: DataFrame, devices: Sequence[str] = DEVICES) -> DataFrame:
    """Return every good-to-poor regression with the first later month rated good, if any."""
    # A running frame over the descending series takes one pass, whereas an unbounded following
    # frame would be recomputed for every row.
    desc_window = Window.partitionBy(*SERIES_KEY).orderBy(desc("step"))
    lookahead_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    window_columns = {
        f"prev_{name}": lead(name).over(desc_window)
        for name in ("step", *_CORE_METRIC_NAMES)
    }
    for m in CORE_METRICS:
        good_step = when(vitals.is_good(m, col(m.name)), col("step"))
        window_columns[f"next_good_{m.name}"] = F.min(good_step).over(lookahead_window)

    def build_regression_columns(metric: Metric) -> dict[str, Column]:
        before = col(f"prev_{metric.name}")
        after = col(metric.name)
        return {
            "fell": vitals.is_good(metric, before) & vitals.is_poor(metric, after),
            "prev_value": before,
            "current_value": after,
            "recovered": col(f"next_good_{metric.name}"),
        }

    monthly_series = aggregate_monthly_series(
        fact, devices, **{m.name: F.max(m.p75) for m in CORE_METRICS}
    )
    return (
        monthly_series.withColumns(window_columns)
        .filter(col("prev_step") == col("step") - 1)
        .select(
            *SERIES_KEY,
            "yyyymm",
            "step",
            vitals.unpivot_metrics(CORE_METRICS, build_regression_columns),
        )
        .filter("fell")
        .select(
            *(*SERIES_KEY, "metric", "yyyymm", "prev_value", "current_value"),
            month_key(col("recovered")).alias("recovered_month"),
            (col("recovered") - col("step")).alias("months_to_recover"),
        )
    )


def site_lcp_spikes(
    fact: DataFrame,
    devices: Sequence[str] = DEVICES,
    lookback_months: int = 6,
    min_months: int = 3,
    factor: float = 1.5,
) -> DataFrame:
    """Find months in which a series' LCP exceeds ``factor`` times its trailing median."""
    lookback_window = series_window().rangeBetween(-lookback_months, -1)
    sample_size = size("recent")
    middle_values = [get("recent", shiftright(sample_size - i, 1)) for i in (0, 1)]
    baseline_units = (exact.units(middle_values[0]) + exact.units(middle_values[1])) / 2
    return (
        aggregate_monthly_series(
            fact.filter(col(LCP.p75).isNotNull()), devices, p75_lcp=F.max(LCP.p75)
        )
        .withColumn("recent", sort_array(collect_list(LCP.p75).over(lookback_window)))
        .filter(
            (sample_size >= min_months)
            & (exact.units(LCP.p75) > baseline_units * factor)
        )
        .select(
            *(*SERIES_KEY, "yyyymm", LCP.p75),
            (baseline_units / exact.FIXED_POINT_SCALE).alias("baseline"),
            sample_size.cast("long").alias("baseline_months"),
        )
    )


def site_attribute_history(fact: DataFrame) -> DataFrame:
    """Rebuild each site's attribute history (SCD type 2) from the snapshots in ``fact``.

    The registry stores only the current state. ``valid_to`` is the next period's first month.
    """
    snapshots = first_per_group(
        fact.select("origin", "yyyymm", *SITE_ATTRIBUTES),
        ["origin", "yyyymm"],
        ascending(*SITE_ATTRIBUTES),
    )
    site_window = Window.partitionBy("origin").orderBy("yyyymm")
    unbounded_window = site_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    attributes = struct(*SITE_ATTRIBUTES)
    period_starts = snapshots.withColumns(
        {
            "unchanged": lag(attributes).over(site_window).eqNullSafe(attributes),
            "months_left": count("*").over(unbounded_window)
            - row_number().over(site_window)
            + 1,
        }
    ).filter("NOT unchanged")
    return period_starts.select(
        "origin",
        col("yyyymm").alias("valid_from"),
        lead("yyyymm").over(site_window).alias("valid_to"),
        (col("months_left") - lead("months_left", 1, 0).over(site_window)).alias(
            "months_seen"
        ),
        *SITE_ATTRIBUTES,
    )
