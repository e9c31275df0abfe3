"""Maintain a registry with one row per site from out-of-order or duplicate site lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, max_by, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

from fleetvitals import schemas
from fleetvitals.operators.registry import (
    blank_origins,
    conform_fields,
    normalize_origins,
)
from fleetvitals.sources.warehouse import Warehouse
from fleetvitals.streaming.keyed import KeyedTable
from fleetvitals.streaming.runner import Feed

BLANK_ORIGINS = "quarantine/streamed_blank_origins"

# Registry columns plus each row's source batch and line number, to break ties with later arrivals.
_SCHEMA = StructType(
    [*schemas.REGISTRY, *schemas.fields(LongType(), "batch_id", "line_no")]
)


def _latest_per_site(rows: DataFrame) -> DataFrame:
    """Return the latest row per site by ``updated_at``, with the site's earliest ``added_at``.

    Ties are broken by the highest ``batch_id``, then the lowest ``line_no``.
    """
    ordering_key = struct("updated_at", "batch_id", bitwise_not("line_no"))
    payload = struct(
        *(name for name in _SCHEMA.names if name not in ("origin", "added_at"))
    )
    return (
        rows.groupBy("origin")
        .agg(
            F.min("added_at").alias("added_at"),
            max_by(payload, ordering_key).alias("winner"),
        )
        .select("origin", "added_at", "winner.*")
    )


def _table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(warehouse, "live_origins", _SCHEMA, _latest_per_site)


def live_registry(warehouse: Warehouse) -> DataFrame:
    """Read the streamed registry with the 11-column registry schema that all operators expect."""
    return _table(warehouse).read().select(*schemas.REGISTRY.names)


def track_registry(warehouse: Warehouse, feed: Feed) -> StreamingQuery:
    """Upsert incoming site lists into ``live_registry`` and quarantine rows without an origin."""
    table = _table(warehouse)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.publish(
            f"{BLANK_ORIGINS}/delivery={batch_id}", blank_origins(batch_df)
        )
        sent_at = col("sent_at")
        sites_df = conform_fields(normalize_origins(batch_df))
        table.upsert(
            sites_df.withColumns({"added_at": sent_at, "updated_at": sent_at}).select(
                *_SCHEMA.names
            )
        )

    stream_df = feed.read(warehouse.spark, schemas.SITE_LIST_BATCHES)
    return feed.start(
        warehouse, "live_origins", stream_df.writeStream.foreachBatch(upsert_batch)
    )
