"""Month-over-month changes per site and device.

Each row is joined to every row of the previous calendar month with the same origin and device.
Rows with a null device, new sites and dropped sites have no match, and there is no fallback to
an older month. Duplicate join keys cause fan-out, so pairs are built only when the output needs
them: both sides are filtered first, pair counts are computed as products of row counts, and
top-k candidates are pruned before the join.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    dense_rank,
    desc,
    expr,
    floor,
    format_string,
    isnotnull,
    lit,
    sort_array,
    struct,
    substring_index,
    when,
)

from fleetvitals.functions import exact, vitals
from fleetvitals.functions.months import previous_month
from fleetvitals.functions.text import format_metric_value, strip_scheme
from fleetvitals.metrics import CORE_METRICS, CORE_P75_COLUMNS, LCP, Metric
from fleetvitals.operators.joins import (
    SKEW_PAIR_THRESHOLD,
    many_to_many_join,
    explode_copies,
)
from fleetvitals.operators.skew import ascending, top_per_group
from fleetvitals.operators.slices import resolve_month, union_by_name
from fleetvitals.schemas import SERIES_KEY
from fleetvitals.session import checkpoint, run_concurrently, create_small_dataframe

MAX_LISTED_INCREASES = 10


@dataclass(frozen=True)
class Change:
    """A type of change in one metric. Its two monthly values are the low and high endpoints."""

    metric: Metric
    kind: str

    @property
    def category(self) -> str:
        return f"{self.metric.name}_{self.kind}"

    @property
    def rises(self) -> bool:
        """Whether the high endpoint is in the current month."""
        return self.kind != "improvement"

    @property
    def crosses_limits(self) -> bool:
        """Whether the low endpoint must be rated good and the high endpoint poor."""
        return self.kind != "increase"

    @property
    def examples(self) -> int:
        """The number of examples shown in the digest."""
        return 3 if self.crosses_limits else 5


REGRESSIONS = tuple(Change(m, "regression") for m in CORE_METRICS)
IMPROVEMENTS = tuple(Change(m, "improvement") for m in CORE_METRICS)
LCP_INCREASE = Change(LCP, "increase")
REPORTED_CHANGES = (*REGRESSIONS, LCP_INCREASE, *IMPROVEMENTS)

_CHANGE_JOIN_KEY = ("category", *SERIES_KEY)
_FEED_TIEBREAKERS = (*SERIES_KEY, "dealer_name", "current_value", "prev_value")
_FEED_COLUMNS = ("category", *_FEED_TIEBREAKERS, "delta")


def has_previous_month(fact: DataFrame, month: int | None) -> bool:
    """Return whether the calendar month before ``month`` has any rows to compare with."""
    return not fact.filter(col("yyyymm") == previous_month(month)).isEmpty()


def _filter_comparable_rows(fact: DataFrame, *months: int | None) -> DataFrame:
    return fact.filter(col("yyyymm").isin(*months) & isnotnull("device"))


def month_pairs(fact: DataFrame, month: int | None = None) -> DataFrame:
    """Join the month's core metric values to the previous month's by site and device."""
    month = resolve_month(fact, month)
    current = _filter_comparable_rows(fact, month).selectExpr(
        *SERIES_KEY,
        "dealer_name",
        *(f"{m.p75} AS current_{m.name}" for m in CORE_METRICS),
    )
    previous = _filter_comparable_rows(fact, previous_month(month)).selectExpr(
        *SERIES_KEY, *(f"{m.p75} AS prev_{m.name}" for m in CORE_METRICS)
    )
    value_columns = [
        f"{prefix}_{m.name}" for m in CORE_METRICS for prefix in ("current", "prev")
    ]
    pairs = explode_copies(many_to_many_join(current, previous, SERIES_KEY))
    return pairs.select(*SERIES_KEY, "dealer_name", *value_columns)


def _get_candidate_endpoints(
    fact: DataFrame, month: int | None, changes: Sequence[Change]
) -> DataFrame:
    """Return current and previous month rows, once per change they could be an endpoint of."""

    def build_rule(change: Change) -> dict[str, Column]:
        metric = change.metric
        return {
            "value": col(metric.p75),
            "rises": lit(change.rises),
            "low_at_most": lit(float(metric.good) if change.crosses_limits else inf),
            "high_above": lit(float(metric.poor) if change.crosses_limits else -inf),
            "scale": lit(10.0**metric.report_decimals),
        }

    rules = vitals.unpivot(
        "category", {change.category: build_rule(change) for change in changes}
    )
    return (
        _filter_comparable_rows(fact, month, previous_month(month))
        .select(
            *SERIES_KEY,
            "dealer_name",
            (col("yyyymm") == month).alias("is_current"),
            rules,
        )
        .withColumn("is_high", expr("is_current = rises"))
        .filter("if(is_high, value > high_above, value <= low_at_most)")
    )


def _split_endpoints_by_month(endpoints: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split endpoints into the current and previous month for a join on ``_CHANGE_JOIN_KEY``."""
    current = endpoints.filter("is_current").selectExpr(
        *_CHANGE_JOIN_KEY, "dealer_name", "rises", "scale", "value AS current_value"
    )
    return current, endpoints.filter("NOT is_current").selectExpr(
        *_CHANGE_JOIN_KEY, "value AS prev_value"
    )


def _delta(end_column: str, start_column: str) -> Column:
    """Return ``end_column - start_column``, rounded to the precision set by the row's ``scale``."""
    scaled_delta = (
        (exact.units(end_column) - exact.units(start_column))
        * col("scale")
        / exact.FIXED_POINT_SCALE
    )
    return exact.round_half_up(scaled_delta, 0) / col("scale")


def _build_change_feed(
    fact: DataFrame, month: int | None, changes: Sequence[Change]
) -> DataFrame:
    """Build the change feed for ``changes``. Each row represents ``copies`` identical pairs."""
    pairs = many_to_many_join(
        *_split_endpoints_by_month(_get_candidate_endpoints(fact, month, changes)),
        _CHANGE_JOIN_KEY,
    )
    feed = pairs.withColumn("delta", _delta("current_value", "prev_value"))
    return feed.select(*_FEED_COLUMNS, "copies")


def _summarize_changed_series(endpoints: DataFrame) -> DataFrame:
    """Return the pair count and largest delta (``widest``) per category and changed series."""
    return (
        endpoints.groupBy(*_CHANGE_JOIN_KEY, "scale")
        .agg(
            expr("count_if(is_high) * count_if(NOT is_high) AS pairs"),
            expr("max(value) FILTER (WHERE is_high) AS highest"),
            expr("min(value) FILTER (WHERE NOT is_high) AS lowest"),
        )
        .filter("pairs > 0 AND highest > lowest")
        .select(*_CHANGE_JOIN_KEY, "pairs", _delta("highest", "lowest").alias("widest"))
    )


def _prune_endpoints(endpoints: DataFrame, k: int) -> DataFrame:
    """Keep only the endpoints that can appear in a series' ``k`` largest changes.

    At most ``k`` rows with the same value can qualify. A value is also dropped if ``k + 1``
    non-empty rounding buckets are more extreme: whatever it is paired with, at least ``k`` other
    pairs have a delta that is larger by a full rounding step.
    """
    partition_keys = [*_CHANGE_JOIN_KEY, "is_current"]
    capped_endpoints = top_per_group(
        endpoints, [*partition_keys, "value"], ascending("dealer_name"), k
    )
    bucket = floor(exact.units("value") * col("scale") / exact.FIXED_POINT_SCALE)
    rank_window = Window.partitionBy(*partition_keys).orderBy(
        when(col("is_high"), -bucket).otherwise(bucket)
    )
    ranked = capped_endpoints.withColumn("place", dense_rank().over(rank_window))
    return ranked.filter(col("place") <= k + 1)


def _build_top_series_feed(
    top_series: Sequence[Row], endpoints: DataFrame, k: int
) -> DataFrame:
    """Build a change feed with at least the ``k`` largest changes of each of ``top_series``.

    ``top_series`` holds a few rows from ``_summarize_changed_series``. A category's ``k`` largest
    changes all come from the ``k`` series with the largest single change, so only those are
    re-read and joined. The origin filter is pushed down to the clustered files.
    """
    origins = list({row.origin for row in top_series})
    keys = ["\n".join(row[name] for name in _CHANGE_JOIN_KEY) for row in top_series]
    endpoints = endpoints.filter(
        col("origin").isin(origins) & concat_ws("\n", *_CHANGE_JOIN_KEY).isin(keys)
    )
    if any(row.pairs > SKEW_PAIR_THRESHOLD for row in top_series):
        endpoints = _prune_endpoints(endpoints, k)
    current, previous = _split_endpoints_by_month(endpoints)
    return (
        current.join(previous, list(_CHANGE_JOIN_KEY))
        .filter("if(rises, current_value > prev_value, current_value < prev_value)")
        .withColumn("delta", _delta("current_value", "prev_value"))
        .select(*_FEED_COLUMNS)
    )


def largest_increases(
    fact: DataFrame,
    month: int | None = None,
    metric: Metric = LCP,
    k: int = MAX_LISTED_INCREASES,
) -> DataFrame:
    """Return the ``k`` pairs with the largest p75 increase, regardless of rating thresholds."""
    endpoints = _get_candidate_endpoints(
        fact, resolve_month(fact, month), [Change(metric, "increase")]
    )
    top_series = (
        _summarize_changed_series(endpoints)
        .orderBy(desc("widest"), *SERIES_KEY)
        .take(k)
    )
    return (
        _build_top_series_feed(top_series, endpoints, k)
        .orderBy(desc("delta"), *ascending(*_FEED_TIEBREAKERS))
        .limit(k)
    )


def regressions(fact: DataFrame, month: int | None = None) -> DataFrame:
    """Return pairs that went from good to poor on a core metric, plus the top ten LCP increases."""
    month = resolve_month(fact, month)
    both_months = _filter_comparable_rows(fact, month, previous_month(month))
    rows = checkpoint(
        both_months.select("yyyymm", *SERIES_KEY, "dealer_name", *CORE_P75_COLUMNS)
    )
    regression_feed, increase_feed = run_concurrently(
        fact.sparkSession,
        lambda: _build_change_feed(rows, month, REGRESSIONS),
        lambda: largest_increases(rows, month).withColumn("copies", lit(1)),
    )
    return explode_copies(
        union_by_name(regression_feed, increase_feed),
        ["category", desc("delta"), *_FEED_TIEBREAKERS],
    )


def improvements(fact: DataFrame, month: int | None = None) -> DataFrame:
    """Return pairs that went from poor to good on a core metric, largest improvement first."""
    feed = _build_change_feed(fact, resolve_month(fact, month), IMPROVEMENTS)
    return explode_copies(feed, ["category", "delta", *_FEED_TIEBREAKERS])


def format_change() -> Column:
    """Format a change feed row as text, e.g. 'a.example (phone): 2,100ms → 5,200ms'."""
    metric = substring_index("category", "_", 1)
    return format_string(
        "%s (%s): %s → %s",
        strip_scheme(col("origin")),
        "device",
        format_metric_value(col("prev_value"), metric),
        format_metric_value(col("current_value"), metric),
    )


def build_detailed_digest(fact: DataFrame, month: int | None = None) -> DataFrame:
    """Return each category's change count and its largest changes, as both text and structs.

    The result always has seven rows. ``status`` distinguishes 'no_changes' from
    'no_previous_month'. Only listed increases are counted, so their count is capped at ten.
    """
    spark, month, k = (
        fact.sparkSession,
        resolve_month(fact, month),
        MAX_LISTED_INCREASES,
    )
    endpoints = _get_candidate_endpoints(fact, month, REPORTED_CHANGES)
    changed_series = _summarize_changed_series(endpoints)
    # Collect the top series and totals as one DataFrame so the endpoints are shuffled only once.
    summary = union_by_name(
        top_per_group(changed_series, ["category"], [desc("widest"), *SERIES_KEY], k),
        changed_series.groupBy("category").agg(F.sum("pairs").alias("total")),
    )
    summary_rows, has_previous = run_concurrently(
        spark, summary.collect, lambda: has_previous_month(fact, month)
    )
    top_series = [row for row in summary_rows if row.place]
    totals = {row.category: row.total for row in summary_rows if row.total}

    categories = create_small_dataframe(
        spark,
        [
            (c.category, c.examples, c.crosses_limits, totals.get(c.category, 0))
            for c in REPORTED_CHANGES
        ],
        "category string, shown int, counts_all boolean, total long",
    )
    sort_order = [
        F.abs("delta").desc(),
        *ascending(*SERIES_KEY, "prev_value", "current_value"),
    ]
    text = format_change().alias("text")
    change_struct = struct(*SERIES_KEY, "prev_value", "current_value", "delta", text)
    top_changes = (
        top_per_group(
            _build_top_series_feed(top_series, endpoints, k),
            ["category"],
            sort_order,
            k,
        )
        .select(
            "category", struct("place", change_struct.alias("move")).alias("ranked")
        )
        .groupBy("category")
        .agg(sort_array(collect_list("ranked"))["move"].alias("moves"))
    )
    empty_status = "no_changes" if has_previous else "no_previous_month"
    return (
        categories.join(top_changes, "category", "left")
        .selectExpr(
            "category",
            "if(counts_all, total, coalesce(array_size(moves), 0)) AS n",
            "concat_ws(', ', slice(moves.text, 1, shown)) AS examples",
            "coalesce(slice(moves, 1, shown), array()) AS moves",
        )
        .withColumn("status", when(col("n") > 0, "changes").otherwise(empty_status))
    )


def change_digest(fact: DataFrame, month: int | None = None) -> DataFrame:
    """Return the result of ``build_detailed_digest`` with text examples only."""
    return build_detailed_digest(fact, month).drop("moves")
