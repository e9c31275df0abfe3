"""Rankings of the worst sites. Ties are broken by origin and device for deterministic results.

Fleet-wide rankings use ``orderBy`` with ``limit``, which Spark executes with a bounded heap per
partition instead of a full sort.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    expr,
    get,
    greatest,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from fleetvitals.functions import exact, vitals
from fleetvitals.metrics import CORE_METRICS, CORE_P75_COLUMNS, DEVICES, Metric
from fleetvitals.operators.skew import ascending, top_per_group
from fleetvitals.operators.slices import filter_month, filter_devices, union_by_name

_REPORT_COLUMNS = ("origin", "device", "dealer_name", *CORE_P75_COLUMNS)
_PANEL_COLUMNS = (
    "origin",
    "device",
    "dealer_name",
    "oem_brand",
    "state",
    *CORE_P75_COLUMNS,
)


def _top_k_worst_per_metric(
    df: DataFrame, metrics: Sequence[Metric], k: int
) -> DataFrame:
    """Return the ``k`` worst rows per metric with ``value`` and ``place``; break ties by column order."""
    sort_order = [desc_nulls_last("value"), *ascending(*df.columns)]
    top_k_dfs = [
        df.select(lit(m.name).alias("metric"), col(m.p75).alias("value"), "*")
        .orderBy(*sort_order)
        .limit(k)
        for m in metrics
    ]
    return top_per_group(union_by_name(*top_k_dfs), ["metric"], sort_order, k)


def worst_sites(
    fact: DataFrame,
    month: int | None = None,
    devices: Sequence[str] = DEVICES,
    metrics: Sequence[Metric] = CORE_METRICS,
    k: int = 25,
) -> DataFrame:
    """Return the month's ``k`` rows with the highest p75 per core metric, for the dashboard."""
    month_df = filter_devices(filter_month(fact, month), devices).select(
        *_PANEL_COLUMNS
    )
    return (
        _top_k_worst_per_metric(month_df, metrics, k)
        .filter(col("value").isNotNull())
        .select(
            *(
                "metric",
                "place",
                "origin",
                "dealer_name",
                "oem_brand",
                "state",
                "device",
            ),
            *(
                exact.round_half_up(m.p75, m.panel_decimals).alias(m.p75)
                for m in CORE_METRICS
            ),
            vitals.cwv_status().alias("cwv_status"),
        )
    )


def worst_per_metric(
    fact: DataFrame, month: int | None = None, k: int = 5
) -> DataFrame:
    """Return the month's ``k`` worst rows per core metric for the report, including null devices."""
    month_df = filter_month(fact, month).select(*_REPORT_COLUMNS)
    return _top_k_worst_per_metric(month_df, CORE_METRICS, k).select(
        "metric", col("place").alias("rank"), "origin", "device", "dealer_name", "value"
    )


def _ranking_sort_key() -> Column:
    """Build a struct of core values (nulls lowest) and a ``tie`` field that sorts like ``ascending``."""
    value_exprs = (
        f"coalesce({m.p75}, double('-inf')) AS {m.name}" for m in CORE_METRICS
    )
    tiebreak_exprs = (
        f"{name} IS NULL AS no_{name}, {name}" for name in _REPORT_COLUMNS
    )
    return expr(
        f"struct({', '.join(value_exprs)}, struct({', '.join(tiebreak_exprs)}) AS tie)"
    )


def worst_ranks(fact: DataFrame, month: int | None = None, k: int = 5) -> DataFrame:
    """Return rows among the ``k`` worst on any core metric, with their month-wide rank on all three.

    Three global ``row_number`` windows would sort the month in a single task. The output has at most
    ``3 * k`` rows, so one pass selects those candidates and a second counts the rows ranked above each.
    """
    month_df = filter_month(fact, month).select(*_REPORT_COLUMNS)
    sort_key = _ranking_sort_key().alias("position")

    unpivoted_df = month_df.select(
        vitals.unpivot_metrics(CORE_METRICS, lambda m: {"value": m.p75}), "*"
    )
    sort_order = [desc_nulls_last("value"), *ascending(*_REPORT_COLUMNS)]

    # Duplicate rows get consecutive ranks, so each candidate is a distinct row plus its occurrence count.
    candidate = struct(sort_key, struct(*_REPORT_COLUMNS).alias("row"), "copies")
    candidates = (
        top_per_group(unpivoted_df, ["metric"], sort_order, k)
        .groupBy(*_REPORT_COLUMNS)
        .agg(
            greatest(*(count_if(col("metric") == m.name) for m in CORE_METRICS)).alias(
                "copies"
            )
        )
        .agg(sort_array(collect_list(candidate)))
        .scalar()
    )

    def count_preceding_rows(metric: Metric) -> Column:
        row_key = col("position")
        candidate_key = col("finalist.position")
        is_tied = row_key[metric.name] == candidate_key[metric.name]
        precedes = when(is_tied, row_key.tie < candidate_key.tie).otherwise(
            row_key[metric.name] > candidate_key[metric.name]
        )
        return count_if(precedes).alias(metric.name)

    return (
        month_df.select(sort_key)
        .select("position", posexplode(candidates).alias("slot", "finalist"))
        .groupBy("slot")
        .agg(*map(count_preceding_rows, CORE_METRICS))
        .withColumn("finalist", get(candidates, "slot"))
        .withColumn("copy", explode(sequence(lit(1), "finalist.copies")))
        .select(
            "finalist.row.*",
            *(
                (col(m.name) + col("copy")).alias(f"{m.name}_rank")
                for m in CORE_METRICS
            ),
        )
        .orderBy("lcp_rank")
        .limit(len(CORE_METRICS) * k)
    )


def worst_sites_per_group(
    fact: DataFrame, devices: Sequence[str] = DEVICES, k: int = 5
) -> DataFrame:
    """Return the ``k`` sites with the highest p75 per month, dealer group and core metric."""
    site_values_df = (
        filter_devices(fact, devices)
        .filter(col("dealer_group") != "")
        .groupBy("yyyymm", "dealer_group", "origin")
        .agg(vitals.unpivot_metrics(CORE_METRICS, lambda m: {"value": F.max(m.p75)}))
        .filter(col("value").isNotNull())
    )
    group_keys = ["yyyymm", "dealer_group", "metric"]
    ranked_df = top_per_group(site_values_df, group_keys, [desc("value"), "origin"], k)
    return ranked_df.select(*group_keys, "place", "origin", "value")
