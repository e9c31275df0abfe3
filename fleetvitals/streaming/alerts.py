"""Regression and improvement alerts from streaming fact rows.

The two months of a rating change may arrive in either order, and years late, so state must cover
every month. It takes only a few bytes: per site, device and year, each core metric has one bitmask
of good months and one of poor months. Duplicates set no new bits, so a skewed site is partially
aggregated before the shuffle, and a micro-batch reads state only for the sites it contains.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, explode, expr, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fleetvitals import schemas
from fleetvitals.functions import vitals
from fleetvitals.metrics import CORE_METRICS
from fleetvitals.operators.changes import IMPROVEMENTS, REGRESSIONS, Change
from fleetvitals.schemas import SERIES_KEY
from fleetvitals.session import checkpoint
from fleetvitals.sources.tables import PartitionedTable
from fleetvitals.sources.warehouse import Warehouse
from fleetvitals.streaming.runner import Feed, foreach_batch_writer, stateful_session

_ALERT_KEY = (*SERIES_KEY, "yyyymm", "category")


def _table(warehouse: Warehouse) -> PartitionedTable:
    schema = "origin string, device string, yyyymm long, category string, year long"
    return warehouse.partitioned_table(
        "change_alerts",
        StructType.fromDDL(schema),
        partition_column="year",
        cluster_by=("yyyymm", *SERIES_KEY),
    )


def raised_alerts(warehouse: Warehouse) -> DataFrame:
    """Return all regression and improvement alerts, each dated by the later of its two months."""
    return _table(warehouse).read().select(*_ALERT_KEY)


def _build_rating_bitmasks(fact_df: DataFrame) -> DataFrame:
    """Build the ``good_<metric>`` and ``poor_<metric>`` bitmasks per series and year.

    Bit n represents month n. December is also month 0 of the next year, so that every pair of
    consecutive months falls within one bitmask.
    """
    month_slots = expr(
        "if(yyyymm % 100 = 12, array(yyyymm, yyyymm - 12 + 100), array(yyyymm))"
    )
    month_bit = col("bit")
    return (
        fact_df.filter(col("device").isNotNull())
        .withColumn("slot", explode(month_slots))
        .selectExpr("*", "slot div 100 AS year", "shiftleft(1, int(slot % 100)) AS bit")
        .groupBy(*SERIES_KEY, "year")
        .agg(
            *(
                bit_or(when(vitals.is_good(m), month_bit)).alias(f"good_{m.name}")
                for m in CORE_METRICS
            ),
            *(
                bit_or(when(vitals.is_poor(m), month_bit)).alias(f"poor_{m.name}")
                for m in CORE_METRICS
            ),
        )
    )


def _detect_alerts(bitmasks_df: DataFrame) -> DataFrame:
    """Return one row per month-over-month rating change from good to poor or poor to good."""

    def build_transition_mask(change: Change) -> dict[str, Column]:
        good_col = f"good_{change.metric.name}"
        poor_col = f"poor_{change.metric.name}"
        from_col, to_col = (
            (good_col, poor_col) if change.rises else (poor_col, good_col)
        )
        return {"months": expr(f"shiftleft({from_col}, 1) & {to_col}")}

    transition_masks = {
        change.category: build_transition_mask(change)
        for change in (*REGRESSIONS, *IMPROVEMENTS)
    }
    return (
        bitmasks_df.select(
            *SERIES_KEY, "year", vitals.unpivot("category", transition_masks)
        )
        .filter("months != 0")
        .selectExpr("*", "explode(sequence(1, 12)) AS month")
        .filter("bit_get(months, month) = 1")
        .selectExpr(*SERIES_KEY, "year * 100 + month AS yyyymm", "category", "year")
    )


def raise_change_alerts(warehouse: Warehouse, feed: Feed) -> StreamingQuery:
    """Append each alert to ``raised_alerts`` once, as soon as both of its months have arrived."""
    spark = stateful_session(warehouse.spark)
    table = _table(warehouse)

    def append_new_alerts(batch_df: DataFrame) -> None:
        candidates_df = checkpoint(batch_df)
        if years := [
            year for (year,) in candidates_df.select("year").distinct().collect()
        ]:
            existing_df = table.read().filter(col("year").isin(years))
            table.append(candidates_df.join(existing_df, list(_ALERT_KEY), "left_anti"))

    alerts_df = _detect_alerts(_build_rating_bitmasks(feed.read(spark, schemas.FACT)))
    writer = foreach_batch_writer(alerts_df, append_new_alerts).outputMode("update")
    return feed.start(warehouse, "change_alerts", writer)
