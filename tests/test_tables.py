"""Tests for table durability across failed writes, interruptions and session restarts."""

import pyarrow.parquet as pq
import pytest

from fleetvitals import schemas
from fleetvitals.operators.slices import latest_month
from fleetvitals.plans import setup
from fleetvitals.sources.tables import PartitionedTable
from fleetvitals.sources.warehouse import Warehouse
from tests.builders import (
    collect_sorted,
    data_files,
    inject_failure,
    local_path,
    measured,
    site,
)


def reopen_warehouse(warehouse):
    """Reopen the warehouse with an empty catalog to simulate a new session."""
    for table in warehouse.spark.catalog.listTables(warehouse.namespace):
        if not table.isTemporary:
            warehouse.spark.sql(f"DROP TABLE {warehouse.namespace}.{table.name}")
    return Warehouse(warehouse.spark, warehouse.namespace, warehouse.location)


def test_tables_are_recovered_from_storage(spark, tmp_path, fact_of, registry_of):
    warehouse = setup.create_tables(
        spark, "found_again", str(tmp_path / "it's 100% here")
    )
    for origin in ("first", "second", "third"):
        warehouse.registry.replace(registry_of(site(origin)))
    warehouse.registry.append(registry_of(site("extra")))
    warehouse.fact.append(fact_of(measured(202512, "a"), measured(202601, "b")))
    warehouse.fact.drop([202601, 199901])

    reopened = reopen_warehouse(warehouse)
    assert collect_sorted(reopened.registry.read(), "origin") == ["extra", "third"]
    assert collect_sorted(reopened.fact.read(), "yyyymm", "origin") == [(202512, "a")]
    assert latest_month(reopened.fact.read()) == 202512


def test_rejects_invalid_namespace_and_location_mismatch(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="plain namespace"):
        Warehouse(spark, "a; DROP TABLE b")
    with pytest.raises(ValueError, match="not at"):
        Warehouse(spark, warehouse.namespace, str(tmp_path))


def test_rejects_directory_with_unrelated_contents(spark, tmp_path):
    (tmp_path / "reports").mkdir()
    with pytest.raises(ValueError, match="neither empty nor a warehouse"):
        Warehouse(spark, "mistyped", str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["reports"]
    assert not spark.catalog.databaseExists("mistyped")


def test_rejects_existing_table_without_dynamic_partition_overwrite(spark, warehouse):
    spark.sql(
        f"CREATE TABLE {warehouse.namespace}.cwv_monthly (origin string, yyyymm long) "
        "USING parquet PARTITIONED BY (yyyymm)"
    )
    with pytest.raises(ValueError, match="partitionOverwriteMode"):
        warehouse.fact.read()


@pytest.mark.parametrize("bad_row", [measured(202601, None), measured(None, "b")])
def test_null_key_fails_entire_write(warehouse, fact_of, bad_row):
    with pytest.raises(Exception, match="must not be null"):
        warehouse.fact.append(fact_of(measured(202601, "a"), bad_row).repartition(2))
    assert reopen_warehouse(warehouse).fact.read().isEmpty()


def test_failed_replace_leaves_registry_unchanged(warehouse, registry_of):
    warehouse.registry.replace(registry_of(site("old")))
    with pytest.raises(Exception, match="must not be null"):
        warehouse.registry.replace(registry_of(site("new"), site(None)).repartition(2))
    assert collect_sorted(warehouse.registry.read(), "origin") == ["old"]
    assert collect_sorted(reopen_warehouse(warehouse).registry.read(), "origin") == [
        "old"
    ]


def test_replace_overwrites_only_specified_partitions(warehouse, fact_of):
    table = warehouse.fact
    table.append(
        fact_of(*(measured(month, "old") for month in (202511, 202512, 202601)))
    )
    original_files = data_files(f"{table.location}/yyyymm=202511")

    new_df = fact_of(
        measured(202511, "stray"), measured(202601, "new"), measured(202601, "new")
    )
    table.replace(new_df, [202512, 202601])
    assert table.row_counts([202512, 202601]) == {202512: 0, 202601: 2}
    assert collect_sorted(table.read(), "yyyymm", "origin") == [
        (202511, "old"),
        *[(202601, "new")] * 2,
    ]
    assert data_files(f"{table.location}/yyyymm=202511") == original_files


def test_files_are_sorted_by_origin_brand_and_region(warehouse, fact_of):
    rows = [
        measured(202601, o, oem_brand=b, region=r)
        for r in "yx"
        for b in "qp"
        for o in "cab"
    ]
    warehouse.fact.append(fact_of(*rows).repartition(3))
    warehouse.fact.replace(fact_of(*rows).replace(202601, 202602, "yyyymm"), [202602])
    for path in data_files(warehouse.fact.location):
        stored_rows = (
            pq.ParquetFile(path).read(["origin", "oem_brand", "region"]).to_pylist()
        )
        sort_keys = [tuple(row.values()) for row in stored_rows]
        assert len(sort_keys) == len(rows) and sort_keys == sorted(sort_keys)


def test_retention_keeps_recent_and_prior_run_versions(spark, warehouse, registry_of):
    warehouse.swap_table("sites", schemas.REGISTRY).replace(
        registry_of(site("an earlier run"))
    )
    table = warehouse.swap_table("sites", schemas.REGISTRY, retained=3)
    table.replace(registry_of(site("being read")))
    snapshot_df = spark.read.parquet(*table.read().inputFiles())
    for origin in "ab":
        table.replace(registry_of(site(origin)))
    assert collect_sorted(snapshot_df, "origin") == ["being read"]
    table.replace(registry_of(site("c")))
    versions = sorted(path.name for path in local_path(table.location).glob("v[1-9]"))
    assert versions == ["v1", "v3", "v4", "v5"]


def test_failed_publish_leaves_previous_output_readable(spark, warehouse, registry_of):
    warehouse.publish("panels/sites", registry_of(site("old")))
    with pytest.raises(Exception, match="made to fail"):
        warehouse.publish(
            "panels/sites", inject_failure(registry_of(site("new")), "origin", "true")
        )
    assert collect_sorted(
        spark.read.parquet(warehouse.path("panels/sites")), "origin"
    ) == ["old"]
    assert warehouse.publish("panels/sites", registry_of()).isEmpty()


def test_rejected_or_failed_rewrite_leaves_table_unchanged(warehouse, fact_of):
    def fail_validation(_):
        raise RuntimeError("rejected")

    warehouse.fact.append(fact_of(measured(202601, "a"), measured(202601, "b")))
    with pytest.raises(RuntimeError):
        warehouse.fact.rewrite([202601], lambda df: df.limit(1), fail_validation)
    with pytest.raises(Exception, match="made to fail"):
        warehouse.fact.rewrite(
            [202601], lambda df: inject_failure(df, "device", "origin = 'b'")
        )
    assert collect_sorted(reopen_warehouse(warehouse).fact.read(), "origin") == [
        "a",
        "b",
    ]


def test_rewrite_interrupted_mid_swap_completes_on_reopen(
    warehouse, fact_of, monkeypatch
):
    def delete_partition_and_interrupt(table, _):
        for path in data_files(f"{table.location}/yyyymm=202601"):
            path.unlink()
        raise KeyboardInterrupt

    warehouse.fact.append(fact_of(measured(202601, "a"), measured(202601, "a")))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(PartitionedTable, "_publish", delete_partition_and_interrupt)
        warehouse.fact.rewrite([202601], lambda df: df.distinct())

    table = reopen_warehouse(warehouse).fact
    assert collect_sorted(table.read(), "origin") == ["a"]
    table.replace(fact_of(measured(202601, "newer")), [202601])
    assert collect_sorted(reopen_warehouse(warehouse).fact.read(), "origin") == [
        "newer"
    ]
