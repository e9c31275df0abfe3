"""Build the monthly report as one JSON document with both structured data and readable text.

Spark aggregates the month into three tables of 1, 7 and 15 rows. Only those are collected to the
driver and formatted.
"""

import json
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row

from fleetvitals.functions.months import month_label
from fleetvitals.functions.text import MISSING, SCHEME_PATTERN
from fleetvitals.metrics import CORE_METRICS, METRICS, Metric
from fleetvitals.operators import changes
from fleetvitals.operators.rankings import worst_per_metric
from fleetvitals.operators.scorecard import (
    COVERAGE_COLUMNS,
    MEAN_COLUMNS,
    RATE_COLUMNS,
    fleet_summary,
)
from fleetvitals.operators.slices import resolve_month
from fleetvitals.session import run_concurrently, create_small_dataframe


def _format_percentage(value: float | None) -> str:
    return MISSING if value is None else f"{value:,.1f}%"


def _format_metric_value(value: float | None, metric: Metric) -> str:
    return (
        MISSING
        if value is None
        else f"{value:,.{metric.report_decimals}f}{metric.unit}"
    )


def _format_delta(summary: Row, stat: str, decimals: int = 1, unit: str = " pp") -> str:
    """' (+1.2 pp, better)', or nothing where there is no month to compare with."""
    delta = summary[f"{stat}_delta"]
    if not delta:
        return "" if delta is None else " (unchanged)"
    trend = "better" if (delta > 0) == (stat in RATE_COLUMNS) else "worse"
    return f" ({delta:+,.{decimals}f}{unit}, {trend})"


def _format_rate(summary: Row, stat: str, suffix: str = "") -> str:
    return _format_percentage(summary[stat]) + suffix + _format_delta(summary, stat)


def _format_metric_line(summary: Row, metric: Metric) -> str:
    mean_column = f"avg_{metric.p75}"
    return (
        f"{metric.label}: {_format_rate(summary, f'{metric.name}_pass_rate', ' good')}, "
        f"mean p75 {_format_metric_value(summary[mean_column], metric)}"
        f"{_format_delta(summary, mean_column, metric.report_decimals, metric.unit)}"
    )


def _format_change_line(digest: Mapping[str, Row], change: changes.Change) -> str:
    entry = digest[change.category]
    metric = change.metric
    count_prefix = f"{entry.n:,}, led by " if change.crosses_limits else ""
    examples = (
        f"{example.text} ({example.delta:+,.{metric.report_decimals}f}{metric.unit})"
        for example in entry.moves
    )
    text_by_status = {
        "changes": count_prefix + ", ".join(examples),
        "no_changes": "none",
        "no_previous_month": "no previous month to compare with",
    }
    return f"{metric.label}: {text_by_status[entry.status]}"


def _format_worst_site_line(row: Row, metric: Metric) -> str:
    site = f"{re.sub(SCHEME_PATTERN, '', row.origin or '') or 'unknown'} ({row.device or 'no device'})"
    return (
        f"{metric.label} {row.rank}. {site}: {_format_metric_value(row.value, metric)}"
    )


def _build_sections(
    summary: Row, digest: Mapping[str, Row], worst_sites: Sequence[Row]
) -> dict[str, list[str]]:
    measured_count, active_count, coverage_pct = (
        summary[name] for name in COVERAGE_COLUMNS
    )
    return {
        "Fleet health": [
            f"Passing all core vitals: {_format_rate(summary, 'cwv_pass_rate')}",
            f"Measured: {measured_count:,} sites of {active_count:,} active ({_format_percentage(coverage_pct)})",
            *(_format_metric_line(summary, m) for m in METRICS),
        ],
        "Stricter targets": [
            f"{m.label} at most {m.target:,}{m.unit}: {_format_rate(summary, f'{m.name}_target_rate')}"
            for m in CORE_METRICS
        ],
        "Fell from good to poor": [
            _format_change_line(digest, c) for c in changes.REGRESSIONS
        ],
        "Largest increases": [_format_change_line(digest, changes.LCP_INCREASE)],
        "Worst sites": [
            _format_worst_site_line(row, m)
            for m in CORE_METRICS
            for row in worst_sites
            if row.metric == m.name
        ],
        "Rose from poor to good": [
            _format_change_line(digest, c) for c in changes.IMPROVEMENTS
        ],
    }


def assemble_document(
    summary: DataFrame,
    digest: DataFrame,
    worst_sites: DataFrame,
    month: int | None,
    links: Mapping[str, str] | None = None,
) -> DataFrame:
    """Combine the report's three small tables into one row of ``month_label`` and ``document``.

    ``links`` maps dashboard names to URLs.
    """
    spark = summary.sparkSession
    label = month_label(month)
    (summary_row,), digest_rows, worst_rows = run_concurrently(
        spark, summary.collect, digest.collect, worst_sites.collect
    )
    digest_by_category = {row.category: row for row in sorted(digest_rows)}
    ranked_sites = sorted(worst_rows)

    title = f"Web vitals report for {label}" if label else "Web vitals report"
    sections = _build_sections(summary_row, digest_by_category, ranked_sites)
    if links:
        sections["Dashboards"] = [f"{name}: {url}" for name, url in links.items()]
    paragraphs = ("\n- ".join([heading, *lines]) for heading, lines in sections.items())
    document = {
        "title": title,
        "month": label,
        "text": "\n\n".join([title, *paragraphs]),
        "sections": [
            {"heading": heading, "lines": lines} for heading, lines in sections.items()
        ],
        "coverage": {name: summary_row[name] for name in COVERAGE_COLUMNS},
        "scorecard": {
            stat: {"value": summary_row[stat], "delta": summary_row[f"{stat}_delta"]}
            for stat in RATE_COLUMNS + MEAN_COLUMNS
        },
        "changes": {
            category: {
                "n": row.n,
                "status": row.status,
                "examples": row.examples,
                "moves": [example.asDict() for example in row.moves],
            }
            for category, row in digest_by_category.items()
        },
        "worst": [row.asDict() for row in ranked_sites],
    }
    document_json = json.dumps(document, ensure_ascii=False)
    return create_small_dataframe(
        spark, [(label, document_json)], "month_label string, document string"
    )


def build_report_document(
    fact: DataFrame,
    registry: DataFrame,
    month: int | None = None,
    links: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build the monthly report as a single row of JSON, ready to post. Does not send it."""
    month = resolve_month(fact, month)
    tables = run_concurrently(
        fact.sparkSession,
        lambda: fleet_summary(fact, registry, month),
        lambda: changes.build_detailed_digest(fact, month),
        lambda: worst_per_metric(fact, month),
    )
    return assemble_document(*tables, month, links)
