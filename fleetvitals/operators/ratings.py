"""Row-level ratings for the fact table. These are pure projections with no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when

from fleetvitals.functions import vitals
from fleetvitals.metrics import CORE_METRICS, METRICS
from fleetvitals.schemas import FACT_KEY


def _flag(condition: Column) -> Column:
    return when(condition, 1).otherwise(0)


def pass_flags() -> list[Column]:
    """Build 0/1 flags for each metric's threshold and each stricter target. A null metric yields 0."""
    return [
        *(_flag(vitals.is_good(m)).alias(f"{m.name}_pass") for m in METRICS),
        *(
            _flag(vitals.meets_target(m)).alias(f"{m.name}_target")
            for m in CORE_METRICS
        ),
    ]


def metric_ratings(fact: DataFrame) -> DataFrame:
    """Return each row's metric ratings, pass and target flags, and overall PASS or FAIL status."""
    return fact.select(
        *FACT_KEY,
        *(vitals.rating(m).alias(f"{m.name}_rating") for m in METRICS),
        *pass_flags(),
        vitals.cwv_status().alias("cwv_status"),
    )


def normalized_buckets(fact: DataFrame) -> DataFrame:
    """Return each row's good, middle and poor shares per metric, with device weighting removed."""
    return fact.select(
        *FACT_KEY,
        *(
            share.alias(f"{m.name}_{bucket}")
            for m in METRICS
            for bucket, share in zip(
                ("good", "middle", "poor"), vitals.bucket_shares(m).values()
            )
        ),
    )
