"""CLI with one subcommand per job. Exits with status 1 if a check or a monthly load fails."""

import argparse
import inspect
import logging
import shlex
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from fleetvitals import schemas
from fleetvitals.analyses import ANALYSES
from fleetvitals.functions.months import check_month
from fleetvitals.metrics import DEVICES
from fleetvitals.operators.csv_files import LOADED
from fleetvitals.operators.fleet import load_summary
from fleetvitals.operators.web import distinct_origins
from fleetvitals.plans import (
    dashboards,
    loading,
    maintenance,
    modelling,
    registry,
    report,
    routines,
    setup,
    summaries,
    validation,
)
from fleetvitals.session import build_session
from fleetvitals.sources import snapshot
from fleetvitals.sources.site_lists import read_lines, read_registry_csv
from fleetvitals.sources.warehouse import Warehouse
from fleetvitals.streaming.alerts import raise_change_alerts
from fleetvitals.streaming.ingest import ingest_source, read_streamed_fact
from fleetvitals.streaming.registry import track_registry
from fleetvitals.streaming.runner import Feed
from fleetvitals.streaming.usage import track_daily_cost
from fleetvitals.streaming.vitals import track_pass_rates, track_site_status

Options = argparse.Namespace

STREAMING_JOBS = {
    "ingest": lambda warehouse, feed: ingest_source(
        warehouse, feed, warehouse.registry.read()
    ),
    "pass-rates": track_pass_rates,
    "alerts": raise_change_alerts,
    "site-status": track_site_status,
    "registry": track_registry,
    "daily-cost": track_daily_cost,
}


def month(text: str) -> int:
    return check_month(int(text))


def instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


_ARGUMENTS = {
    "source": {"help": "Parquet path of the public monthly source"},
    "csv": {"help": "path of a CSV site list"},
    "batches": {
        "help": "Parquet path of site lists with batch_id, line_no and sent_at"
    },
    "lists": {"help": "folder of hand-made CSV site lists"},
    "snapshot": {"help": "folder with origins.parquet and cwv_monthly.parquet"},
    "jobs": {"help": "Parquet path of the query log"},
    "feed": {"help": "folder in which Parquet files arrive"},
    "stream": {"choices": STREAMING_JOBS},
    "analysis": {
        "choices": ANALYSES,
        "metavar": "ANALYSIS",
        "help": ", ".join(ANALYSES),
    },
    "month": {"type": month, "help": "YYYYMM"},
    "months": {
        "type": month,
        "nargs": "+",
        "help": "rebuild only these (default: all)",
    },
    "start": {
        "type": month,
        "default": loading.FIRST_MONTH,
        "help": "first month (%(default)s)",
    },
    "end": {"type": month, "help": "last month (default: the source's newest)"},
    "force": {"action": "store_true", "help": "replace months that already have rows"},
    "append": {
        "action": "store_true",
        "help": "add to the registry instead of replacing it",
    },
    "load": {"action": "store_true", "help": "append the usable lines to the registry"},
    "files-per-month": {
        "type": int,
        "default": maintenance.FILES_PER_MONTH,
        "metavar": "N",
    },
    "no-report": {"action": "store_true", "help": "do not write the monthly report"},
    "devices": {"nargs": "+", "choices": DEVICES, "default": DEVICES},
    "origin": {"help": "one site, exactly as it is registered"},
    "not-null": {
        "nargs": "*",
        "metavar": "COLUMN",
        "help": "columns that a row must have",
    },
    "link": {
        "type": assignment,
        "action": "append",
        "default": [],
        "metavar": "DASHBOARD=URL",
    },
    "interval": {"help": "keep polling, e.g. '5 minutes' (default: catch up and stop)"},
    "max-files": {"type": int, "help": "files per batch (default: all that are there)"},
    "output": {
        "help": "new folder for the result as Parquet (default: show its first rows)"
    },
}


def _read_source(warehouse: Warehouse, options: Options) -> DataFrame:
    return snapshot.read_parquet(warehouse.spark, options.source, schemas.SOURCE)


def _read_batches(warehouse: Warehouse, options: Options) -> DataFrame:
    return snapshot.read_parquet(
        warehouse.spark, options.batches, schemas.SITE_LIST_BATCHES
    )


def _read_fact(warehouse: Warehouse, options: Options) -> DataFrame:
    return read_streamed_fact(warehouse) if options.streamed else warehouse.fact.read()


def _all_loads_succeeded(loads: Sequence[loading.MonthLoad]) -> bool:
    return all(load.status != loading.ERROR for load in loads)


def run_setup(warehouse: Warehouse, options: Options) -> None:
    """Create the tables if they do not exist, and describe them."""
    setup.describe_tables(
        setup.create_tables(warehouse.spark, warehouse.namespace)
    ).show()


def run_import(warehouse: Warehouse, options: Options) -> None:
    """Import a snapshot of the registry and fact history into the tables."""
    spark = warehouse.spark
    snapshot_dir = options.snapshot
    setup.import_tables(
        warehouse,
        snapshot.read_registry(spark, snapshot_dir),
        snapshot.read_fact(spark, snapshot_dir),
    )


def run_first_run(warehouse: Warehouse, options: Options) -> bool:
    """Create the tables, load the site list, backfill history and validate."""
    result = routines.initial_setup(
        warehouse.spark,
        warehouse.namespace,
        options.csv,
        _read_source(warehouse, options),
        options.now,
        start=options.start,
    )
    return _all_loads_succeeded(result.loads) and result.validation.passed


def run_update(warehouse: Warehouse, options: Options) -> bool:
    """Run the monthly update: load the latest month, validate and write the report."""
    result = routines.monthly_update(
        warehouse,
        _read_source(warehouse, options),
        options.now,
        options.month,
        options.force,
        report=not options.no_report,
        links=dict(options.link),
    )
    result.summary.show()
    return result.load is not None and result.validation.passed


def run_load_registry(warehouse: Warehouse, options: Options) -> None:
    """Overwrite the registry with a CSV site list, or append the list."""
    registry.load_registry(warehouse, options.csv, options.now, options.append)


def run_append_registry(warehouse: Warehouse, options: Options) -> None:
    """Append site list batches to the registry without modifying existing rows."""
    registry.append_site_lists(
        warehouse, _read_batches(warehouse, options), options.now
    )


def run_merge_registry(warehouse: Warehouse, options: Options) -> None:
    """Upsert site lists into the registry, updating existing sites without duplicating them."""
    registry.upsert_registry(warehouse, _read_batches(warehouse, options), options.now)


def run_screen_lists(warehouse: Warehouse, options: Options) -> None:
    """Parse manually created site lists and quarantine invalid files and lines."""
    lines_df = read_lines(warehouse.spark, options.lists)
    parsed_df = registry.validate_site_lists(warehouse, lines_df, options.now)
    parsed_df.groupBy("status").count().show()
    if options.load:
        valid_df = parsed_df.filter("status = 'ok'")
        registry.load_site_list(
            warehouse, valid_df, options.now, append=True, list_key=["file_id"]
        )


def run_intake(warehouse: Warehouse, options: Options) -> bool:
    """Append CSV site lists, all-or-nothing per file, and quarantine rejected files."""
    lines_df = read_lines(warehouse.spark, options.lists)
    results_df = registry.ingest_site_list_files(warehouse, lines_df, options.now)
    results_df.groupBy("status").count().show()
    return results_df.filter(results_df.status != LOADED).isEmpty()


def run_extract(warehouse: Warehouse, options: Options) -> bool:
    """Load one month, defaulting to the latest in the source."""
    source_df = _read_source(warehouse, options)
    load = loading.load_month(
        warehouse, source_df, options.now, options.month, options.force
    )
    if load:
        load_summary(warehouse.fact.read(), load.yyyymm).show()
    return load is not None


def run_backfill(warehouse: Warehouse, options: Options) -> bool:
    """Load a range of months."""
    source_df = _read_source(warehouse, options)
    return _all_loads_succeeded(
        loading.backfill(
            warehouse, source_df, options.now, options.start, options.end, options.force
        )
    )


def run_catch_up(warehouse: Warehouse, options: Options) -> None:
    """Backfill newly registered sites for months that are already loaded."""
    loading.backfill_new_sites(warehouse, _read_source(warehouse, options), options.now)


def run_compact(warehouse: Warehouse, options: Options) -> None:
    """Compact monthly partitions into a few files clustered by site."""
    maintenance.compact(warehouse, options.months, options.files_per_month).show()


def run_delete_month(warehouse: Warehouse, options: Options) -> None:
    """Remove one month from the fact table."""
    maintenance.delete_month(warehouse, options.month)


def run_repair(warehouse: Warehouse, options: Options) -> None:
    """Deduplicate the fact table by month, origin and device."""
    maintenance.repair_duplicates(warehouse).show()


def run_validate(warehouse: Warehouse, options: Options) -> bool:
    """Run the data quality checks."""
    fact = _read_fact(warehouse, options)
    return validation.validate(warehouse, lambda: fact, warehouse.registry.read).passed


def run_report(warehouse: Warehouse, options: Options) -> None:
    """Write the report for a month (default: latest) and print its JSON document."""
    fact = _read_fact(warehouse, options)
    sites = warehouse.registry.read()
    tables = report.write_report(
        warehouse, fact, sites, options.month, dict(options.link)
    )
    print(tables["document"].first().document)


def run_overview(warehouse: Warehouse, options: Options) -> None:
    """Refresh the fleet overview dashboard panels."""
    fact = _read_fact(warehouse, options)
    sites = warehouse.registry.read()
    panels = dashboards.refresh_fleet_overview(
        warehouse, fact, sites, options.devices, options.month
    )
    panels["headline"].show()


def run_offenders(warehouse: Warehouse, options: Options) -> None:
    """Refresh the worst-offenders dashboard panels."""
    fact = _read_fact(warehouse, options)
    dashboards.refresh_worst_offenders(warehouse, fact, options.devices, options.month)


def run_drilldown(warehouse: Warehouse, options: Options) -> None:
    """Refresh the drill-down panels for all sites or a single site."""
    fact = _read_fact(warehouse, options)
    dashboards.refresh_site_drilldown(warehouse, fact, options.origin, options.devices)


def run_regions(warehouse: Warehouse, options: Options) -> None:
    """Refresh the stored summary by region and state."""
    summaries.refresh_region_summary(
        warehouse, _read_fact(warehouse, options), options.months
    )


def run_sketches(warehouse: Warehouse, options: Options) -> None:
    """Refresh the source's origin sketches and show the approximate distinct counts."""
    source = _read_source(warehouse, options)
    distinct_origins(
        summaries.refresh_origin_sketches(warehouse, source, options.months)
    ).show(500)


def run_segments(warehouse: Warehouse, options: Options) -> None:
    """Cluster sites into four performance profiles and save the assignments."""
    fact = _read_fact(warehouse, options)
    modelling.refresh_segments(warehouse, fact, options.month, options.devices)


def run_backtest(warehouse: Warehouse, options: Options) -> None:
    """Train the failure-risk model on earlier months and save its evaluation on the latest."""
    fact = _read_fact(warehouse, options)
    modelling.refresh_risk_backtest(warehouse, fact, options.month, options.devices)


def run_stream(warehouse: Warehouse, options: Options) -> None:
    """Run a streaming job, resuming from its checkpoint."""
    feed = Feed(options.feed, options.max_files, options.interval)
    STREAMING_JOBS[options.stream](warehouse, feed).awaitTermination()


def run_analyse(warehouse: Warehouse, options: Options) -> None:
    """Run one analysis on the warehouse, passing the options that match its parameters."""
    spark = warehouse.spark
    analysis = ANALYSES[options.analysis]
    available_args = {
        "fact": _read_fact(warehouse, options),
        "registry": warehouse.registry.read(),
        "source": options.source and _read_source(warehouse, options),
        "jobs": options.jobs
        and snapshot.read_parquet(spark, options.jobs, schemas.JOB_LOG),
        "listed": options.csv and read_registry_csv(spark, options.csv),
        "as_of": options.now,
        **{
            name: getattr(options, name)
            for name in ("month", "devices", "origin", "not_null")
        },
    }
    kwargs = {}
    for name, parameter in inspect.signature(analysis).parameters.items():
        if available_args.get(name) is not None:
            kwargs[name] = available_args[name]
        elif parameter.default is parameter.empty:
            raise SystemExit(
                f"{options.analysis} needs --{'csv' if name == 'listed' else name}"
            )
    result = analysis(**kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(100, truncate=False)


_COMMANDS: dict[Callable[[Warehouse, Options], bool | None], str] = {
    run_setup: "",
    run_import: "snapshot",
    run_first_run: "csv source --start",
    run_update: "source --month --force --no-report --link",
    run_load_registry: "csv --append",
    run_append_registry: "batches",
    run_merge_registry: "batches",
    run_screen_lists: "lists --load",
    run_intake: "lists",
    run_extract: "source --month --force",
    run_backfill: "source --start --end --force",
    run_catch_up: "source",
    run_compact: "--months --files-per-month",
    run_delete_month: "month",
    run_repair: "",
    run_validate: "",
    run_report: "--month --link",
    run_overview: "--month --devices",
    run_offenders: "--month --devices",
    run_drilldown: "--origin --devices",
    run_regions: "--months",
    run_sketches: "source --months",
    run_segments: "--month --devices",
    run_backtest: "--month --devices",
    run_stream: "stream feed --interval --max-files",
    run_analyse: "analysis --source --jobs --csv --month --devices --origin --not-null --output",
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="fleetvitals",
        description=__doc__,
        epilog="@FILE stands for the arguments in that file, such as an environment's settings.",
        fromfile_prefix_chars="@",
    )
    parser.convert_arg_line_to_args = lambda line: shlex.split(line, comments=True)
    parser.add_argument(
        "--namespace", default="fleetvitals", help="in the catalog (%(default)s)"
    )
    parser.add_argument(
        "--location", help="the warehouse's folder (default: the catalog's choice)"
    )
    parser.add_argument("--master", help="Spark master (default: that of spark-submit)")
    parser.add_argument(
        "--conf", type=assignment, action="append", default=[], metavar="KEY=VALUE"
    )
    parser.add_argument(
        "--now", type=instant, default=datetime.now(UTC), help="the run's time"
    )
    parser.add_argument(
        "--streamed", action="store_true", help="read what `stream ingest` stored"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, arg_names in _COMMANDS.items():
        name = handler.__name__.removeprefix("run_").replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name.removeprefix("--")])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("fleetvitals").setLevel(logging.INFO)
    spark = build_session(options.master, dict(options.conf))
    succeeded = options.run(
        Warehouse(spark, options.namespace, options.location), options
    )
    return 1 if succeeded is False else 0
