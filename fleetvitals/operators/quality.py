"""Diagnostics that identify the months, sites and rows behind a failed or suspicious check."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc_nulls_last,
    explode,
    expr,
    isnull,
    lag,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from fleetvitals.functions import exact, vitals
from fleetvitals.functions.months import month_index, month_key
from fleetvitals.metrics import ALL_P75_COLUMNS, CORE_P75_COLUMNS, METRICS, Metric
from fleetvitals.operators.checks import HIGHEST_RATIO, LOWEST_RATIO
from fleetvitals.operators.joins import lookup_join
from fleetvitals.operators.skew import ascending, first_per_group
from fleetvitals.operators.slices import (
    active_sites,
    latest_month,
    list_months,
    filter_devices,
    union_by_name,
)
from fleetvitals.schemas import FACT_KEY, SITE_ATTRIBUTES
from fleetvitals.session import checkpoint, run_concurrently


def month_continuity(fact: DataFrame) -> DataFrame:
    """Count new, returned and lost sites per calendar month, including months not loaded."""
    last_seen = lag("step").over(Window.partitionBy("origin").orderBy("step"))
    monthly_counts = (
        fact.groupBy("origin", "yyyymm")
        .agg(month_index(col("yyyymm")).alias("step"), count("*").alias("rows"))
        .withColumn("months_apart", col("step") - last_seen)
        .groupBy("step")
        .agg(
            struct(
                F.sum("rows").alias("rows"),
                count("*").alias("sites"),
                count_if(col("months_apart").isNull()).alias("new"),
                count_if(col("months_apart") > 1).alias("returned"),
                count_if(col("months_apart") == 1).alias("stayed"),
            ).alias("counts")
        )
    )
    calendar = monthly_counts.agg(
        map_from_entries(collect_list(struct("step", "counts"))).alias("loaded"),
        explode(sequence(F.min("step"), F.max("step"))).alias("step"),
    )

    def get_count(name: str, months_back: int = 0) -> Column:
        return coalesce(
            try_element_at("loaded", col("step") - months_back)[name], lit(0)
        )

    return calendar.select(
        month_key(col("step")).alias("yyyymm"),
        get_count("rows").alias("row_count"),
        get_count("sites").alias("origins"),
        (get_count("rows") == 0).alias("is_gap"),
        get_count("new").alias("new_origins"),
        get_count("returned").alias("returned_origins"),
        (get_count("sites", months_back=1) - get_count("stayed")).alias("lost_origins"),
    )


def distribution_violations(fact: DataFrame) -> DataFrame:
    """Return the rows and metrics whose buckets do not sum to their device's traffic share.

    The mean ratio check misses these, because errors in opposite directions cancel out.
    """

    def build_histogram_columns(metric: Metric) -> dict[str, Column]:
        return {
            "measured": coalesce(*metric.buckets).isNotNull(),
            "bucket_units": vitals.bucket_units(metric),
        }

    density = col("density")
    bucket_units = col("bucket_units")
    ratio = try_divide(bucket_units, exact.units(density))
    problem = (
        when(bucket_units.isNull(), "incomplete")
        .when(density.isNull() | (density <= 0), "no_density")
        .when(~ratio.between(LOWEST_RATIO, HIGHEST_RATIO), "out_of_range")
    )
    return (
        filter_devices(fact)
        .select(
            *FACT_KEY,
            vitals.device_density().alias("density"),
            vitals.unpivot_metrics(METRICS, build_histogram_columns),
        )
        .filter(col("measured") & problem.isNotNull())
        .select(
            *(*FACT_KEY, "metric"),
            problem.alias("problem"),
            (bucket_units / exact.FIXED_POINT_SCALE).alias("bucket_sum"),
            "density",
        )
    )


def fact_source_reconcile(
    fact: DataFrame, source: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return keys whose stored rows differ from a fresh extraction, for months in both tables.

    The finding is 'missing', 'surplus', 'restated' (different p75 values) or 'count_differs'. The
    extraction is never materialised, because it fans out to source rows times active registry rows.
    """
    stored_months, source_months, registry_counts = run_concurrently(
        fact.sparkSession,
        lambda: list_months(fact),
        lambda: list_months(source),
        lambda: checkpoint(active_sites(registry).groupBy("origin").count()),
    )

    def select_measurements(df: DataFrame) -> DataFrame:
        filtered = df.filter(
            col("yyyymm").isin(set(stored_months) & set(source_months))
        )
        return filtered.selectExpr(
            *FACT_KEY, *(f"double({name}) AS {name}" for name in ALL_P75_COLUMNS)
        )

    def sum_or_zero(name: str) -> Column:
        return coalesce(F.sum(name), lit(0)).alias(name)

    stored_rows = col("stored_rows")
    expected_rows = col("expected_rows")
    finding = (
        when(stored_rows == 0, "missing")
        .when(expected_rows == 0, "surplus")
        .when(col("values_differ"), "restated")
        .when(stored_rows != expected_rows, "count_differs")
    )
    return (
        union_by_name(
            select_measurements(fact).withColumn("stored_rows", lit(1)),
            lookup_join(
                select_measurements(source),
                registry_counts.toDF("origin", "expected_rows"),
                "origin",
            ),
        )
        .groupBy(*FACT_KEY, *ALL_P75_COLUMNS)
        .agg(sum_or_zero("stored_rows"), sum_or_zero("expected_rows"))
        .withColumn("one_sided", (stored_rows == 0) | (expected_rows == 0))
        .groupBy(*FACT_KEY)
        .agg(
            sum_or_zero("stored_rows"),
            sum_or_zero("expected_rows"),
            bool_or("one_sided").alias("values_differ"),
        )
        .select(*FACT_KEY, finding.alias("finding"), stored_rows, expected_rows)
        .filter(col("finding").isNotNull())
    )


def stale_attributes(fact: DataFrame, registry: DataFrame) -> DataFrame:
    """Count, per month, rows that match the current registry and rows a forced reload would change.

    A row is 'outdated' if no active registry row for its site matches its six attributes, and
    'unlisted' if the site is no longer active. Null and '' differ, as loads copy them unchanged.
    Attributes are compared per site by a 64-bit hash, which keeps them out of the shuffle.
    """
    attribute_hash = xxhash64(*SITE_ATTRIBUTES, *map(isnull, SITE_ATTRIBUTES)).alias(
        "attributes"
    )
    registry_hashes = (
        active_sites(registry).select("origin", attribute_hash, "is_active").distinct()
    )
    site_month_counts = (
        fact.groupBy("yyyymm", "origin", attribute_hash)
        .count()
        .join(registry_hashes, ["origin", "attributes"], "left")
        .groupBy("yyyymm", "origin")
        .agg(
            F.sum("count").alias("rows"),
            expr("sum(if(is_active, count, 0)) AS agreeing"),
        )
    )
    return (
        site_month_counts.join(
            registry_hashes.drop("attributes").distinct(), "origin", "left"
        )
        .groupBy("yyyymm")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("agreeing").alias("current_rows"),
            expr("sum(if(is_active, rows - agreeing, 0)) AS outdated_rows"),
            expr("sum(if(is_active, 0, rows)) AS unlisted_rows"),
        )
    )


def uncovered_sites(
    registry: DataFrame, fact: DataFrame, source: DataFrame
) -> DataFrame:
    """Return the active sites missing from the fact table's latest month, with a reason.

    The reason is 'not_extracted' (the source has the month), 'lapsed' (seen before it),
    'upcoming' (seen only after it) or 'never_seen'.
    """
    target_month = lit(latest_month(fact)).cast("long")
    stored_month = col("stored_month")
    source_month = col("source_month")
    reason = (
        when(bool_or(source_month == target_month), "not_extracted")
        .when(bool_or(coalesce(stored_month, source_month) < target_month), "lapsed")
        .when(F.max(source_month) > target_month, "upcoming")
        .otherwise("never_seen")
    )
    return (
        union_by_name(
            active_sites(registry).select("origin", "is_active"),
            fact.select("origin", col("yyyymm").alias("stored_month")),
            source.select("origin", col("yyyymm").alias("source_month")),
        )
        .groupBy("origin")
        .agg(
            F.max(stored_month).alias("last_stored_month"),
            F.max(source_month).alias("last_source_month"),
            reason.alias("reason"),
            (
                bool_or("is_active") & (count_if(stored_month == target_month) == 0)
            ).alias("uncovered"),
        )
        .filter("uncovered")
        .drop("uncovered")
    )


def repeated_keys(fact: DataFrame) -> DataFrame:
    """Return duplicate (month, origin, device) keys with the ``rows_removed`` by deduplication."""
    duplicate_counts = fact.groupBy(*FACT_KEY).agg(
        (count("*") - 1).alias("rows_removed")
    )
    return duplicate_counts.filter(col("rows_removed") > 0)


def drop_repeats(fact: DataFrame) -> DataFrame:
    """Deduplicate by month, origin and device, keeping the most recently extracted row.

    A row hash is the final tie-breaker, so the result is deterministic across task retries.
    """
    order_by = [
        desc_nulls_last("extracted_at"),
        *ascending("dealer_name", *CORE_P75_COLUMNS),
        expr("xxhash64(*)"),
    ]
    return first_per_group(fact, FACT_KEY, order_by)
