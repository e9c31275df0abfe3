"""Test the CLI end to end, from an empty warehouse to a report."""

import json
import os
from pathlib import Path

import pytest

from fleetvitals import cli
from fleetvitals.operators.slices import list_months
from fleetvitals.sources.site_lists import write_registry_csv
from fleetvitals.sources.snapshot import (
    read_fact,
    read_registry,
    read_site_list,
    read_source,
)
from tests.builders import collect_values, local_path


@pytest.fixture(scope="module")
def tables():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture
def run(spark, warehouse, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    return lambda *args: cli.main(["--namespace", warehouse.namespace, *map(str, args)])


def test_end_to_end_from_empty_warehouse_to_report(
    spark, warehouse, run, tables, tmp_path, capsys
):
    source = f"{tables}/device_summary.parquet"
    site_list = tmp_path / "sites"
    write_registry_csv(read_site_list(spark, tables), str(site_list))
    *_, previous_month, latest_month = list_months(read_source(spark, tables))

    assert run("setup") == 0
    assert run("validate") == 1
    assert run("first-run", site_list, source, "--start", previous_month) == 0
    assert run("delete-month", latest_month) == 0
    assert list_months(warehouse.fact.read()) == [previous_month]
    assert run("update", source, "--no-report") == 0
    assert run("extract", source, "--month", previous_month, "--force") == 0
    assert (
        run("backfill", source, "--start", previous_month, "--end", latest_month) == 0
    )
    assert warehouse.fact.partitions() == [previous_month, latest_month]

    capsys.readouterr()
    assert run("report", "--link", "Overview=https://dashboards.example/?a=b") == 0
    report = json.loads(capsys.readouterr().out)
    assert report["month"].replace("-", "") == str(latest_month)
    assert report["text"].endswith("Overview: https://dashboards.example/?a=b")


def test_jobs_run_on_imported_history(spark, warehouse, run, tables, tmp_path):
    (tmp_path / "lists").mkdir()
    (tmp_path / "lists" / "new.csv").write_text("origin\nhttps://new.example\n")
    read_fact(spark, tables).write.parquet(str(tmp_path / "feed"))
    for args in (
        ("import", tables),
        ("repair",),
        ("screen-lists", tmp_path / "lists", "--load"),
        ("load-registry", tmp_path / "lists" / "new.csv", "--append"),
        ("intake", tmp_path / "lists"),
        ("compact", "--months", 202501, "--files-per-month", 2),
        ("append-registry", f"{tables}/registry_additions.parquet"),
        ("merge-registry", f"{tables}/registry_additions.parquet"),
        ("overview", "--devices", "phone"),
        ("offenders",),
        ("drilldown",),
        ("regions",),
        ("sketches", f"{tables}/device_summary.parquet"),
        ("segments",),
        ("backtest", "--devices", "phone"),
        ("stream", "pass-rates", tmp_path / "feed"),
        ("analyse", "repeated_keys", "--output", tmp_path / "repeats"),
        ("catch-up", f"{tables}/device_summary.parquet"),
    ):
        assert run(*args) == 0

    assert spark.read.parquet(str(tmp_path / "repeats")).isEmpty()
    assert (
        collect_values(warehouse.registry.read(), "origin").count("https://new.example")
        == 3
    )
    panel_df = spark.read.parquet(
        warehouse.path("dashboards/fleet_overview/pass_rate_by_device")
    )
    assert collect_values(panel_df, "device") == ["phone"]
    output_dirs = {path.name for path in local_path(warehouse.location).iterdir()}
    assert output_dirs >= {
        "region_summary",
        "origin_sketches",
        "live_pass_rates",
        "intake",
    }
    profiles_df = spark.read.parquet(warehouse.path("models/segments/profiles"))
    segmented_df = spark.read.parquet(warehouse.path("models/segments/sites"))
    assert sum(collect_values(profiles_df, "sites")) == segmented_df.count() > 0
    assert (
        spark.read.parquet(warehouse.path("models/failure_risk/errors")).first().series
        > 0
    )


def test_analyses_can_read_streamed_table(spark, warehouse, run, tables, tmp_path):
    warehouse.registry.append(read_registry(spark, tables))
    read_source(spark, tables).write.partitionBy("yyyymm").parquet(
        str(tmp_path / "feed")
    )
    assert run("stream", "ingest", tmp_path / "feed") == 0
    assert (
        run("--streamed", "analyse", "pass_rate_trend", "--output", tmp_path / "trend")
        == 0
    )
    num_months = len(list_months(read_source(spark, tables)))
    assert spark.read.parquet(str(tmp_path / "trend")).count() == num_months


def test_reads_arguments_from_file(tmp_path):
    args_file = tmp_path / "production"
    args_file.write_text(
        "# where the tables are\n--location '/data/web vitals'\n--conf a=b=c\n"
    )
    options = cli.build_parser().parse_args([f"@{args_file}", "validate"])
    assert (options.location, options.conf) == ("/data/web vitals", [("a", "b=c")])


def test_invalid_arguments_exit_with_error_message(run, capsys):
    with pytest.raises(SystemExit, match="scan_cost needs --jobs"):
        run("analyse", "scan_cost")
    with pytest.raises(SystemExit):
        run("delete-month", 202513)
    assert "invalid month value" in capsys.readouterr().err
