"""Monthly time series used as the input to all historical analyses.

A series is one site on one device. Rows are aggregated to one per site and month before windowing,
so window partition size is bounded by the number of months regardless of a site's row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, count, lag, struct, when

from fleetvitals.functions import vitals
from fleetvitals.functions.months import month_index
from fleetvitals.operators.slices import filter_devices
from fleetvitals.schemas import SERIES_KEY


def lag_calendar_month(column_name: str, window: WindowSpec) -> Column:
    """Return the previous calendar month's value. Unlike a plain ``lag``, this is null after a gap."""
    is_consecutive = lag("step").over(window) == col("step") - 1
    return when(is_consecutive, lag(column_name).over(window))


def device_column_names(devices: Sequence[str]) -> dict[str, str]:
    """Map each device to a safe column name, regardless of the characters in the device name."""
    if not devices:
        raise ValueError("select at least one device")
    return {device: f"device_{index}" for index, device in enumerate(devices)}


def pivot_by_device(
    fact: DataFrame, slots: dict[str, str], **aggregates: Column
) -> DataFrame:
    """Pivot to one row per site and month, with a struct of ``aggregates`` for each device present.

    Stored rows are sorted by site, so pivoting devices into columns shuffles far fewer rows.
    """
    aggregate_struct = struct(
        *(value.alias(name) for name, value in aggregates.items())
    )
    return (
        filter_devices(fact, list(slots))
        .groupBy("origin", "yyyymm")
        .pivot("device", list(slots))
        .agg(when(count("device") > 0, aggregate_struct))
        .toDF("origin", "yyyymm", *slots.values())
        .withColumn("step", month_index(col("yyyymm")))
    )


def _unpivot_devices(
    pivoted_df: DataFrame, unpivot_spec: dict[str, dict[str, str]]
) -> DataFrame:
    unpivoted_df = pivoted_df.select(
        "origin", "yyyymm", "step", vitals.unpivot("device", unpivot_spec)
    )
    return unpivoted_df.filter("now IS NOT NULL")


def aggregate_monthly_series(
    fact: DataFrame, devices: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return one row per series and month with the ``aggregates`` and the month index ``step``."""
    device_columns = device_column_names(devices)
    unpivot_spec = {
        device: {"now": column} for device, column in device_columns.items()
    }
    series_df = _unpivot_devices(
        pivot_by_device(fact, device_columns, **aggregates), unpivot_spec
    )
    return series_df.select(*SERIES_KEY, "yyyymm", "step", "now.*")


def aggregate_monthly_series_with_lag(
    fact: DataFrame, devices: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return ``aggregate_monthly_series`` plus the previous calendar month's values as ``prev_<name>``."""
    device_columns = device_column_names(devices)
    site_window = Window.partitionBy("origin").orderBy("step")
    pivoted_df = pivot_by_device(fact, device_columns, **aggregates).withColumns(
        {
            f"prev_{column}": lag_calendar_month(column, site_window)
            for column in device_columns.values()
        }
    )
    unpivot_spec = {
        device: {"now": column, "before": f"prev_{column}"}
        for device, column in device_columns.items()
    }
    lag_exprs = (f"before.{name} AS prev_{name}" for name in aggregates)
    return _unpivot_devices(pivoted_df, unpivot_spec).selectExpr(
        *SERIES_KEY, "yyyymm", "step", "now.*", *lag_exprs
    )


def series_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by month, oldest first."""
    return Window.partitionBy(*SERIES_KEY).orderBy("step")
