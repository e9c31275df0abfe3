"""Warehouse query costs, computed from the bytes scanned in the job log."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, when

from fleetvitals.functions import vitals
from fleetvitals.functions.months import month_of, utc_day
from fleetvitals.operators.slices import union_by_name

# On-demand pricing: dollars per binary terabyte scanned, with one free terabyte per month.
BYTES_PER_TB = 1024**4
USD_PER_TB = 6.25
FREE_TB_PER_MONTH = 1

EXTRACT_WORKLOAD = "extract"
DASHBOARD_WORKLOADS = ("overview", "offenders", "drilldown")

BYTES_COLUMN = "total_bytes_processed"


def distinct_jobs(jobs: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate jobs, keeping ID, bytes and ``columns``. Redelivered jobs are exact duplicates."""
    return jobs.select("job_id", BYTES_COLUMN, *columns).distinct()


def _total_bytes() -> Column:
    """Sum bytes as a decimal, since thirty million extractions would overflow a 64-bit sum."""
    return F.sum(col(BYTES_COLUMN).cast("decimal(28,0)"))


def _terabytes(total_bytes: Column) -> Column:
    return total_bytes.cast("double") / BYTES_PER_TB


def cost_aggregates(usd_per_tb: float = USD_PER_TB) -> list[Column]:
    """Return the ``jobs``, ``tb_scanned`` and ``cost_usd`` aggregates for ``distinct_jobs``."""
    tb_scanned = coalesce(_terabytes(_total_bytes()), lit(0.0))
    return [
        count("*").alias("jobs"),
        tb_scanned.alias("tb_scanned"),
        (tb_scanned * usd_per_tb).alias("cost_usd"),
    ]


def scan_cost(
    jobs: DataFrame, as_of: datetime, days: int = 30, usd_per_tb: float = USD_PER_TB
) -> DataFrame:
    """Return one row with the terabytes scanned and their cost since ``days`` before ``as_of``."""
    recent_df = jobs.filter(col("creation_time") > lit(as_of - timedelta(days=days)))
    tb_scanned = _terabytes(_total_bytes())
    return distinct_jobs(recent_df).agg(
        tb_scanned.alias("tb_scanned"),
        (tb_scanned * usd_per_tb).alias("estimated_cost_usd"),
    )


def monthly_scan_bill(
    jobs: DataFrame, usd_per_tb: float = USD_PER_TB, free_tb: float = FREE_TB_PER_MONTH
) -> DataFrame:
    """Return each UTC month's cost after the free tier, and the day the free tier was exceeded."""
    cumulative_bytes = F.sum("bytes").over(Window.partitionBy("yyyymm").orderBy("day"))
    tb_scanned = _terabytes(F.sum("bytes"))
    return (
        distinct_jobs(jobs, utc_day(col("creation_time")).alias("day"))
        .groupBy(month_of(col("day")).alias("yyyymm"), "day")
        .agg(count("*").alias("jobs"), coalesce(_total_bytes(), lit(0)).alias("bytes"))
        .withColumn("spent", cumulative_bytes > int(free_tb * BYTES_PER_TB))
        .groupBy("yyyymm")
        .agg(
            F.sum("jobs").alias("jobs"),
            tb_scanned.alias("tb_scanned"),
            (greatest(tb_scanned - free_tb, lit(0.0)) * usd_per_tb).alias("cost_usd"),
            F.min(when(col("spent"), col("day"))).alias("allowance_spent_on"),
        )
    )


def scan_cost_by_panel(jobs: DataFrame, usd_per_tb: float = USD_PER_TB) -> DataFrame:
    """Roll up job count, terabytes and cost at the 'panel', 'workload' and 'total' levels."""
    panels_df = (
        distinct_jobs(jobs, "workload", "panel")
        .groupBy("workload", "panel")
        .agg(*cost_aggregates(usd_per_tb))
    )
    sums = [F.sum(name).alias(name) for name in ("jobs", "tb_scanned", "cost_usd")]
    rollups = {
        "panel": panels_df,
        "workload": panels_df.groupBy("workload").agg(*sums),
        "total": panels_df.agg(*sums).fillna(0),
    }
    return union_by_name(
        *(df.select(lit(level).alias("level"), "*") for level, df in rollups.items())
    )


def scan_cost_projection(
    jobs: DataFrame,
    backfill_months: int = 24,
    page_loads_per_day: int = 50,
    usd_per_tb: float = USD_PER_TB,
) -> DataFrame:
    """Estimate extraction, backfill and dashboard costs from the job log.

    Each query is averaged over its runs with non-zero bytes scanned, so the estimate assumes no
    cache hits. A page load runs every panel of every dashboard once, and a month has 30 days.
    """
    avg_scan_df = (
        distinct_jobs(jobs.filter(col(BYTES_COLUMN) > 0), "workload", "panel")
        .groupBy("workload", "panel")
        .agg((_terabytes(_total_bytes()) / count("*")).alias("tb"))
    )

    def tb_per_run(*workloads: str) -> Column:
        matches_workload = col("workload").isin(*workloads)
        return coalesce(F.sum(when(matches_workload, col("tb"))), lit(0.0))

    extraction_tb = tb_per_run(EXTRACT_WORKLOAD)
    page_load_tb = tb_per_run(*DASHBOARD_WORKLOADS)
    monthly_dashboard_tb = page_load_tb * (page_loads_per_day * 30)
    tb_by_item = {
        "extraction": extraction_tb,
        "backfill": extraction_tb * backfill_months,
        "page_load": page_load_tb,
        "dashboards_per_day": page_load_tb * page_loads_per_day,
        "dashboards_per_month": monthly_dashboard_tb,
        "total_per_month": extraction_tb + monthly_dashboard_tb,
    }
    estimates = {
        item: {"tb_scanned": tb, "cost_usd": tb * usd_per_tb}
        for item, tb in tb_by_item.items()
    }
    return avg_scan_df.agg(vitals.unpivot("item", estimates))
