"""Train the models and publish their outputs and evaluation results under ``models``."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetvitals.metrics import DEVICES
from fleetvitals.models import failure_risk, segments
from fleetvitals.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def refresh_segments(
    warehouse: Warehouse,
    fact: DataFrame,
    month: int | None = None,
    devices: Sequence[str] = DEVICES,
) -> dict[str, DataFrame]:
    """Publish segment assignments (``sites``) and segment sizes and mean scores (``profiles``)."""
    segmented = segments.site_profile_segments(fact, month, devices)
    tables = warehouse.publish_all(
        "models/segments",
        sites=lambda: segmented,
        profiles=lambda: segments.segment_profiles(segmented),
    )
    for segment, site_count, *means in sorted(tables["profiles"].collect()):
        scores = ", ".join(
            f"{name} {mean:.2f}" for name, mean in zip(segments.SCORE_COLUMNS, means)
        )
        log.info("segment %d has %d sites: %s", segment, site_count, scores)
    return tables


def refresh_risk_backtest(
    warehouse: Warehouse,
    fact: DataFrame,
    month: int | None = None,
    devices: Sequence[str] = DEVICES,
) -> dict[str, DataFrame]:
    """Publish ``predictions`` for a held-out month, along with model and baseline ``errors``."""
    backtest = failure_risk.backtest_failure_risk(fact, month, devices)
    tables = warehouse.publish_all(
        "models/failure_risk",
        predictions=lambda: backtest,
        errors=lambda: failure_risk.compute_backtest_errors(backtest),
    )
    errors = tables["errors"].first()
    log.info(
        "over %d series the mean squared error is %s; the baseline's is %s", *errors
    )
    return tables
