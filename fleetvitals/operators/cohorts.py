"""Monthly pass rates by fleet segment: regions, dealer groups and tagged cohorts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    grouping,
    lag,
    row_number,
    split,
    trim,
    try_divide,
    when,
)

from fleetvitals.functions import exact, vitals
from fleetvitals.functions.months import month_index
from fleetvitals.metrics import DEVICES, LCP
from fleetvitals.operators.series import lag_calendar_month
from fleetvitals.operators.skew import exact_median
from fleetvitals.operators.slices import active_sites, filter_devices, union_by_name
from fleetvitals.session import checkpoint


def _aggregate_by_site(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Count total and passing rows per month, ``keys`` and site."""
    return df.groupBy("yyyymm", *keys, "origin").agg(
        count("*").alias("rows"),
        count_if(vitals.passes_cwv()).alias("passing"),
        *extra_aggs,
    )


def _size_and_pass_rate(site_count: Column | None = None) -> list[Column]:
    """Build aggregates over ``_aggregate_by_site``. ``site_count`` defaults to one site per row."""
    return [
        F.sum("rows").alias("row_count"),
        (count("*") if site_count is None else site_count).alias("sites"),
        exact.percent(F.sum("passing"), F.sum("rows")).alias("cwv_pass_pct"),
    ]


def region_summary(fact: DataFrame, devices: Sequence[str] = DEVICES) -> DataFrame:
    """Roll up monthly counts, pass rate and mean LCP to the 'state', 'region' and 'fleet' levels.

    A site can be listed in several states. Counting only its first row within a region or the
    fleet avoids a distinct count, which would shuffle every site once per level.
    """

    def select_by_level(
        fleet: Column | str, region: Column | str, state: Column | str
    ) -> Column:
        fleet_case = when(grouping("region") == 1, fleet)
        return fleet_case.when(grouping("state") == 1, region).otherwise(state)

    lcp_aggs = [
        exact.total(LCP.p75).alias("lcp_total"),
        count(LCP.p75).alias("lcp_count"),
    ]
    site_window = Window.partitionBy("origin", "yyyymm").orderBy("region", "state")
    is_first = row_number().over(site_window) == 1
    same_region = lag("region").over(site_window).eqNullSafe(col("region"))
    site_count = select_by_level(
        count_if("first_in_fleet"), count_if("first_in_region"), count("*")
    )
    mean_lcp = try_divide(exact.total("lcp_total"), F.sum("lcp_count"))
    keys = ["yyyymm", "region", "state"]
    return (
        _aggregate_by_site(filter_devices(fact, devices), keys[1:], *lcp_aggs)
        .withColumns(
            {"first_in_fleet": is_first, "first_in_region": is_first | ~same_region}
        )
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            select_by_level("fleet", "region", "state").alias("level"),
            *_size_and_pass_rate(site_count),
            exact.round_half_up(mean_lcp, LCP.panel_decimals).alias("avg_p75_lcp"),
        )
        .select(
            "yyyymm",
            "level",
            *keys[1:],
            "row_count",
            "sites",
            "cwv_pass_pct",
            "avg_p75_lcp",
        )
    )


def group_scorecard(fact: DataFrame, devices: Sequence[str] = DEVICES) -> DataFrame:
    """Return each dealer group's monthly pass rate, prior-month rate, exact median LCP and rank.

    Groups with the same rate share a rank. A rate has only 1,001 possible values, so ranks are
    computed from group counts per rate instead of sorting a month's groups in one task, and the
    broadcast rank table has at most that many rows per month.

    Rates and medians are combined in the per-group sort that the prior-month rate already
    requires. Each group contributes at most two rows per month to that sort.
    """
    keys = ["yyyymm", "dealer_group"]
    rows = filter_devices(fact, devices).filter(col("dealer_group") != "")
    rates = checkpoint(
        _aggregate_by_site(rows, keys[1:]).groupBy(*keys).agg(*_size_and_pass_rate())
    )

    rank_window = Window.partitionBy("yyyymm").orderBy(desc("cwv_pass_pct"))
    ranks = (
        rates.groupBy("yyyymm", "cwv_pass_pct")
        .count()
        .withColumn("place", F.sum("count").over(rank_window) - col("count") + 1)
    )
    group_window = Window.partitionBy("dealer_group").orderBy("step")
    month_window = group_window.orderBy("step", "yyyymm").rangeBetween(0, 0)
    return (
        union_by_name(
            rates, exact_median(rows, keys, LCP.p75, "median_lcp", sizes=rates)
        )
        .withColumn("step", month_index(col("yyyymm")))
        .withColumn("median_lcp", F.max("median_lcp").over(month_window))
        .filter(col("row_count").isNotNull())
        .join(broadcast(ranks), ["yyyymm", "cwv_pass_pct"])
        .select(
            *(*keys, "row_count", "sites", "cwv_pass_pct"),
            lag_calendar_month("cwv_pass_pct", group_window).alias("prev_pass_pct"),
            *("median_lcp", "place"),
        )
    )


def site_tags(registry: DataFrame) -> DataFrame:
    """Return the distinct (``origin``, ``tag``) pairs of the active sites."""
    return (
        active_sites(registry)
        .select("origin", explode(split("tags", ",")).alias("tag"))
        .withColumn("tag", trim("tag"))
        .filter(col("tag") != "")
        .distinct()
    )


def pass_rate_by_tag(
    fact: DataFrame, registry: DataFrame, devices: Sequence[str] = DEVICES
) -> DataFrame:
    """Return the monthly pass rate per tag, using each site's current tags.

    The fact table is pre-aggregated to one row per site and month to limit join fan-out, since
    a site may have hundreds of tags.
    """
    return (
        _aggregate_by_site(filter_devices(fact, devices), [])
        .join(site_tags(registry), "origin")
        .groupBy("tag", "yyyymm")
        .agg(*_size_and_pass_rate())
    )
