"""Write the month-over-month report for later delivery. This module does not send it."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from fleetvitals.functions.months import month_label
from fleetvitals.operators import changes, rankings, scorecard
from fleetvitals.operators.document import assemble_document
from fleetvitals.operators.slices import resolve_month
from fleetvitals.sources.warehouse import Warehouse


def write_report(
    warehouse: Warehouse,
    fact: DataFrame,
    registry: DataFrame,
    month: int | None = None,
    links: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Write the month's report to ``reports/<YYYY-MM>`` and return its tables by name.

    The tables are ``summary``, ``scorecard``, ``worst``, ``digest`` and ``document``, plus
    ``regressions`` and ``improvements`` if the previous month has data.
    """
    month = resolve_month(fact, month)
    folder = f"reports/{month_label(month) or 'empty'}"
    builders = {
        "digest": lambda: changes.build_detailed_digest(fact, month),
        "summary": lambda: scorecard.fleet_summary(fact, registry, month),
        "worst": lambda: rankings.worst_per_metric(fact, month),
    }
    change_builders = {
        "regressions": lambda: changes.regressions(fact, month),
        "improvements": lambda: changes.improvements(fact, month),
    }
    if changes.has_previous_month(fact, month):
        builders |= change_builders
    tables = warehouse.publish_all(folder, **builders)
    # Remove stale change tables from an earlier run if the previous month has since been deleted.
    for name in change_builders.keys() - tables.keys():
        warehouse.retire(f"{folder}/{name}")
    summary = tables["summary"]
    digest = tables["digest"]
    worst = tables["worst"]
    return tables | warehouse.publish_all(
        folder,
        scorecard=lambda: scorecard.to_scorecard(summary, month),
        document=lambda: assemble_document(summary, digest, worst, month, links),
    )
