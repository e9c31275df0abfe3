"""Tests for load, backfill and repair jobs and the routines that orchestrate them."""

import pytest

from fleetvitals import schemas
from fleetvitals.operators.extraction import enrich, plan_backfill
from fleetvitals.plans import loading, maintenance, routines
from fleetvitals.sources import files
from fleetvitals.sources.snapshot import read_parquet
from fleetvitals.sources.warehouse import Warehouse
from tests.builders import (
    NOW,
    collect_sorted,
    data_files,
    inject_failure,
    collect_values,
    local_path,
    measured,
    site,
)

MONTHS = (202511, 202512, 202602)


@pytest.fixture
def source(source_of):
    return source_of(
        *(measured(m, o, lcp=m % 100) for m in MONTHS for o in ("a", "off", "web"))
    )


@pytest.fixture
def warehouse(warehouse, registry_of):
    warehouse.registry.replace(
        registry_of(site("a", "Old name"), site("off", is_active=False))
    )
    return warehouse


def test_enrich_renames_navigation_columns_and_converts_nan_to_null(
    source_of, registry_of
):
    source = source_of(
        measured(202601, "a", cls=float("nan"), navigation_types_reload=0.25)
    )
    enriched = enrich(
        source, registry_of(site("a"), site("A"), site("a", is_active=None)), NOW
    )
    assert collect_values(enriched, "p75_cls", "nav_reload") == [(None, 0.25)]


def test_attributes_update_only_on_forced_reload(warehouse, source, registry_of):
    assert loading.load_month(warehouse, source, NOW) == loading.MonthLoad(
        202602, 0, "load", "processed", 1
    )
    warehouse.registry.replace(registry_of(site("a", "New name")))
    assert loading.load_month(warehouse, source, NOW).status == "skipped"
    assert collect_values(warehouse.fact.read(), "dealer_name") == ["Old name"]

    for _ in range(2):
        result = loading.load_month(warehouse, source, NOW, force=True)
        assert (result.existing_rows, result.action, result.rows_added) == (
            1,
            "replace",
            1,
        )
        assert collect_values(warehouse.fact.read(), "dealer_name") == ["New name"]


def test_forced_reload_without_matches_clears_only_target_month(
    warehouse, source, registry_of, caplog
):
    loading.backfill(warehouse, source, NOW, start=202511)
    warehouse.registry.replace(registry_of(site("a", is_active=False)))
    loading.load_month(warehouse, source, NOW, 202512, force=True)
    assert collect_sorted(warehouse.fact.read(), "yyyymm") == [202511, 202602]
    assert "202512 is empty" in caplog.text


def test_failed_extraction_preserves_existing_partition(warehouse, source):
    loading.load_month(warehouse, source, NOW)
    with pytest.raises(Exception, match="made to fail"):
        loading.load_month(
            warehouse, inject_failure(source, "p75_lcp", "true"), NOW, force=True
        )
    assert collect_values(warehouse.fact.read(), "p75_lcp") == [2.0]


def test_plan_backfill_handles_year_boundary_and_empty_range(fact_of):
    fact = fact_of(measured(202510, "a"), measured(202512, "a"))
    assert collect_sorted(plan_backfill(fact, 202511, 202601, force=True)) == [
        (202511, 0, "load"),
        (202512, 1, "replace"),
        (202601, 0, "load"),
    ]
    assert plan_backfill(fact, 202602, 202511).isEmpty()


def test_backfill_matches_incremental_loads(spark, warehouse, source):
    incremental = Warehouse.scratch(spark)
    incremental.registry.replace(warehouse.registry.read())
    for month in MONTHS:
        loading.load_month(incremental, source, NOW, month)
    loading.backfill(warehouse, source, NOW)
    assert collect_sorted(warehouse.fact.read()) == collect_sorted(
        incremental.fact.read()
    )


def test_backfill_continues_after_failed_month_and_loads_it_on_rerun(
    spark, warehouse, source
):
    failing_source = inject_failure(source, "p75_lcp", "yyyymm = 202512")
    first_run = loading.backfill(warehouse, failing_source, NOW, start=202511)
    assert [load.status for load in first_run] == [
        "processed",
        "error",
        "processed",
        "processed",
    ]
    assert collect_sorted(warehouse.fact.read(), "yyyymm") == [202511, 202602]
    logged_errors = spark.read.parquet(warehouse.path(loading.LOAD_LOG)).filter(
        "status = 'error'"
    )
    assert "made to fail" in logged_errors.first().error

    second_run = loading.backfill(
        Warehouse(spark, warehouse.namespace), source, NOW, start=202511
    )
    assert [load.status for load in second_run] == [
        "skipped",
        "processed",
        "processed",
        "skipped",
    ]
    assert collect_sorted(warehouse.fact.read(), "yyyymm") == list(MONTHS)


def test_backfill_isolates_write_failure_for_month_missing_from_source(
    warehouse, source, monkeypatch
):
    def fail_on_january(df, months, original_replace=warehouse.fact.replace):
        if 202601 in months:
            raise OSError("made to fail")
        original_replace(df, months)

    monkeypatch.setattr(warehouse.fact, "replace", fail_on_january)
    loads = loading.backfill(warehouse, source, NOW, start=202509)
    assert [load.yyyymm for load in loads if load.status == "error"] == [202601]
    assert collect_sorted(warehouse.fact.read(), "yyyymm") == list(MONTHS)


def test_corrupt_source_file_fails_only_its_month(spark, warehouse, source, tmp_path):
    source.write.partitionBy("yyyymm").parquet(str(tmp_path / "source"))
    # Simulate a corrupt Parquet file in one partition.
    (tmp_path / "source" / "yyyymm=202512" / "torn.parquet").write_text(
        "not a Parquet file"
    )
    corrupt_source = read_parquet(spark, str(tmp_path / "source"), schemas.SOURCE)
    loads = loading.backfill(warehouse, corrupt_source, NOW, start=202511, end=202602)
    assert [load.yyyymm for load in loads if load.status == "error"] == [202512]
    assert collect_sorted(warehouse.fact.read(), "yyyymm") == [202511, 202602]


def test_delete_month_is_idempotent(warehouse, source):
    loading.backfill(warehouse, source, NOW, start=202511)
    expected_files = data_files(warehouse.fact.location) - data_files(
        f"{warehouse.fact.location}/yyyymm=202512"
    )
    for _ in range(2):
        maintenance.delete_month(warehouse, 202512)
        assert data_files(warehouse.fact.location) == expected_files
    assert collect_sorted(warehouse.fact.read(), "yyyymm") == [202511, 202602]


def test_deduplication_keeps_rows_intact_and_skips_clean_partitions(warehouse, fact_of):
    latest_row = measured(
        202601, "a", None, 900, extracted_at=NOW, state="QA", high_rtt=0.5
    )
    unique_row = measured(202512, "a")
    warehouse.fact.append(
        fact_of(unique_row, latest_row, *[measured(202601, "a", None, 100)] * 2)
    )
    december_files = data_files(f"{warehouse.fact.location}/yyyymm=202512")

    retained = maintenance.repair_duplicates(warehouse)
    assert collect_values(retained, "rows_removed", "p75_lcp") == [(2, 900)]
    assert collect_sorted(warehouse.fact.read()) == collect_sorted(
        fact_of(unique_row, latest_row)
    )
    files_after_repair = data_files(warehouse.fact.location)
    assert december_files < files_after_repair and len(files_after_repair) == 2

    assert maintenance.repair_duplicates(warehouse).isEmpty()
    assert data_files(warehouse.fact.location) == files_after_repair


def test_deduplication_aborts_if_data_would_be_lost(warehouse, fact_of, monkeypatch):
    warehouse.fact.append(fact_of(*[measured(202601, "a")] * 2, measured(202601, "b")))
    monkeypatch.setattr(
        maintenance, "drop_repeats", lambda df: df.filter("origin = 'b'")
    )
    with pytest.raises(RuntimeError, match="repair would keep"):
        maintenance.repair_duplicates(warehouse)
    assert warehouse.fact.read().count() == 3


def test_initial_setup_is_idempotent(spark, source, tmp_path):
    (tmp_path / "sites.csv").write_text("origin,is_active\na/,yes\noff,no\n")
    for statuses in ({"processed"}, {"processed", "skipped"}):
        run = routines.initial_setup(
            spark,
            "first_run",
            str(tmp_path / "sites.csv"),
            source,
            NOW,
            str(tmp_path / "w"),
        )
        assert {load.status for load in run.loads} == statuses
        assert collect_sorted(run.warehouse.fact.read(), "yyyymm") == list(MONTHS)
        assert run.validation.passed and run.validation.verdicts.count() == 12


def test_monthly_update_writes_report_only_for_newly_loaded_month(warehouse, source):
    update = routines.monthly_update(warehouse, source, NOW)
    assert collect_values(update.summary, "yyyymm", "action", "origins") == [
        (202602, "load", 1)
    ]
    assert update.validation.passed
    outputs = {
        path.name for path in local_path(warehouse.path("reports/2026-02")).iterdir()
    }
    assert (
        outputs
        == set(update.report)
        == {"summary", "scorecard", "worst", "digest", "document"}
    )

    rerun = routines.monthly_update(warehouse, source, NOW)
    assert rerun.report is None and collect_values(rerun.summary, "action") == ["skip"]
    assert (
        routines.monthly_update(warehouse, source, NOW, force=True, report=False).report
        is None
    )


def test_report_failure_logs_warning_without_failing_load(
    warehouse, source, monkeypatch, caplog
):
    monkeypatch.setattr(routines, "write_report", lambda *_: 1 / 0)
    assert routines.monthly_update(warehouse, source, NOW).report is None
    assert "its report failed: ZeroDivisionError" in caplog.text
    assert warehouse.fact.read().count() == 1


def test_new_sites_are_backfilled_only_into_loaded_months(
    warehouse, source, fact_of, registry_of
):
    warehouse.fact.append(
        fact_of(measured(202511, "a", None), measured(202512, "gone"))
    )
    warehouse.registry.append(registry_of(site("web", "New"), site("web", "Again")))
    files_before = data_files(warehouse.fact.location)
    added = loading.backfill_new_sites(warehouse, source, NOW)
    assert collect_sorted(added, "yyyymm", "dealer_name") == [
        *((202511, name) for name in ("Again", "New")),
        *((202512, name) for name in ("Again", "New", "Old name")),
    ]
    assert loading.backfill_new_sites(warehouse, source, NOW).isEmpty()
    assert (
        files_before < data_files(warehouse.fact.location)
        and warehouse.fact.read().count() == 7
    )


def test_new_site_backfill_recovers_from_interrupted_commit(
    warehouse, source, fact_of, monkeypatch
):
    def move_then_interrupt(*args):
        original_move(*args)
        raise KeyboardInterrupt

    original_move = files.move
    warehouse.fact.append(fact_of(*(measured(month, "gone") for month in MONTHS)))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "move", move_then_interrupt)
        loading.backfill_new_sites(warehouse, source, NOW)
    recovered = Warehouse(warehouse.spark, warehouse.namespace).fact.read()
    assert collect_sorted(recovered.filter("origin = 'a'"), "yyyymm") == list(MONTHS)
