"""Streaming jobs that compute pass rates and site status from incoming fact rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc_nulls_last
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructType

from fleetvitals import schemas
from fleetvitals.functions import exact, vitals
from fleetvitals.metrics import CORE_METRICS, CORE_P75_COLUMNS
from fleetvitals.operators.skew import first_per_group
from fleetvitals.operators.slices import filter_devices
from fleetvitals.schemas import SERIES_KEY
from fleetvitals.session import clone_session
from fleetvitals.sources.tables import AtomicSwapTable
from fleetvitals.sources.warehouse import Warehouse
from fleetvitals.streaming.keyed import KeyedTable
from fleetvitals.streaming.runner import Feed, foreach_batch_writer

_STATUS_COLUMNS = (*SERIES_KEY, "yyyymm", *CORE_P75_COLUMNS, "extracted_at")


def pass_rates_table(warehouse: Warehouse) -> AtomicSwapTable:
    """Return the table of Core Web Vitals pass rates per month and device."""
    schema = (
        "yyyymm long, device string, row_count long, lcp_pass_pct double, inp_pass_pct double, "
        "cls_pass_pct double, cwv_pass_pct double"
    )
    return warehouse.swap_table("live_pass_rates", StructType.fromDDL(schema))


def track_pass_rates(warehouse: Warehouse, feed: Feed) -> StreamingQuery:
    """Stream updates to ``pass_rates_table``. State is a few counters per month and device."""
    # A shuffle sized for the fact table would commit thousands of empty state files every batch.
    stream_session = clone_session(
        warehouse.spark, {"spark.sql.shuffle.partitions": "2"}
    )
    rates_df = (
        filter_devices(feed.read(stream_session, schemas.FACT))
        .groupBy("yyyymm", "device")
        .agg(
            count("*").alias("row_count"),
            *(
                exact.rate(vitals.is_good(m)).alias(f"{m.name}_pass_pct")
                for m in CORE_METRICS
            ),
            exact.rate(vitals.passes_cwv()).alias("cwv_pass_pct"),
        )
    )
    writer = foreach_batch_writer(
        rates_df, pass_rates_table(warehouse).replace
    ).outputMode("complete")
    return feed.start(warehouse, "live_pass_rates", writer)


def _latest_per_series(rows: DataFrame) -> DataFrame:
    order_by = [
        desc_nulls_last(name) for name in ("yyyymm", "extracted_at", *CORE_P75_COLUMNS)
    ]
    return first_per_group(rows, SERIES_KEY, order_by)


def site_status_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of the latest core metrics and PASS/FAIL status per site and device."""
    fact_fields = [schemas.FACT[name] for name in _STATUS_COLUMNS]
    schema = StructType([*fact_fields, *schemas.fields(StringType(), "cwv_status")])
    return KeyedTable(warehouse, "live_site_status", schema, _latest_per_series)


def track_site_status(warehouse: Warehouse, feed: Feed) -> StreamingQuery:
    """Stream upserts to ``site_status_table``. Late data never overwrites a newer month."""
    status_df = filter_devices(feed.read(warehouse.spark, schemas.FACT)).select(
        *_STATUS_COLUMNS, vitals.cwv_status().alias("cwv_status")
    )
    table = site_status_table(warehouse)
    return feed.start(
        warehouse, "live_site_status", foreach_batch_writer(status_df, table.upsert)
    )
