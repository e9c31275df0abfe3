"""Explicit schemas for the input and warehouse tables. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from fleetvitals.metrics import CLS, FCP, INP, LCP, TTFB

# SERIES_KEY identifies a monthly time series; FACT_KEY identifies one measurement in it.
SERIES_KEY = ("origin", "device")
FACT_KEY = ("yyyymm", *SERIES_KEY)

# Registry columns denormalized into the fact table with their values as of load time.
SITE_ATTRIBUTES = (
    "dealer_name",
    "dealer_group",
    "oem_brand",
    "region",
    "state",
    "platform_version",
)
SITE_FIELDS = (*SITE_ATTRIBUTES, "is_active", "tags")
SITE_LIST_COLUMNS = ("origin", *SITE_FIELDS)

NAVIGATION_TYPES = (
    "navigate",
    "navigate_cache",
    "reload",
    "restore",
    "back_forward",
    "back_forward_cache",
    "prerender",
)


def fields(data_type: DataType, *names: str) -> list[StructField]:
    """Return a nullable ``StructField`` of ``data_type`` for each name."""
    return [StructField(name, data_type) for name in names]


_STORED_METRICS = (LCP, FCP, INP, CLS, TTFB)
_DIMENSIONS = [
    *fields(LongType(), "yyyymm"),
    *fields(DateType(), "date"),
    *fields(StringType(), "origin", "device"),
    *fields(LongType(), "rank"),
]
_BUCKETS = fields(DoubleType(), *(name for m in _STORED_METRICS for name in m.buckets))
_DENSITIES = fields(DoubleType(), "desktopdensity", "phonedensity", "tabletdensity")
_NETWORK = fields(DoubleType(), "low_rtt", "medium_rtt", "high_rtt")

SOURCE = StructType(
    [
        *_DIMENSIONS,
        *fields(LongType(), "p75_lcp", "p75_fcp", "p75_inp"),
        *fields(DoubleType(), "p75_cls"),
        *fields(LongType(), "p75_ttfb"),
        *_BUCKETS,
        *_DENSITIES,
        *fields(
            DoubleType(), *(f"navigation_types_{kind}" for kind in NAVIGATION_TYPES)
        ),
        *_NETWORK,
    ]
)

# A release's initial delivery contains only the source's key columns and p75 values.
STAGED_RELEASES = StructType([*_DIMENSIONS, *(SOURCE[m.p75] for m in _STORED_METRICS)])

FACT = StructType(
    [
        *_DIMENSIONS,
        *fields(StringType(), *SITE_ATTRIBUTES),
        *fields(DoubleType(), *(m.p75 for m in _STORED_METRICS)),
        *_BUCKETS,
        *_DENSITIES,
        *fields(DoubleType(), *(f"nav_{kind}" for kind in NAVIGATION_TYPES)),
        *_NETWORK,
        *fields(TimestampType(), "extracted_at"),
    ]
)

REGISTRY = StructType(
    [
        *fields(StringType(), "origin", *SITE_ATTRIBUTES),
        *fields(BooleanType(), "is_active"),
        *fields(StringType(), "tags"),
        *fields(TimestampType(), "added_at", "updated_at"),
    ]
)

SITE_LIST = StructType(
    [*fields(LongType(), "line_no"), *fields(StringType(), *SITE_LIST_COLUMNS)]
)

SITE_LIST_BATCHES = StructType(
    [
        *fields(LongType(), "batch_id", "line_no"),
        *fields(TimestampType(), "sent_at"),
        *fields(StringType(), *SITE_LIST_COLUMNS),
    ]
)

SITE_LIST_LINES = StructType(
    [*fields(LongType(), "file_id", "line_no"), *fields(StringType(), "line")]
)

JOB_LOG = StructType(
    [
        *fields(LongType(), "job_id"),
        *fields(TimestampType(), "creation_time"),
        *fields(StringType(), "workload", "panel"),
        *fields(LongType(), "total_bytes_processed"),
    ]
)
