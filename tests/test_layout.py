"""Tests that every write path clusters the fact table's files by origin."""

import random
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from fleetvitals import schemas
from fleetvitals.operators.slices import latest_month, list_months
from fleetvitals.plans import loading, maintenance, setup
from fleetvitals.session import clone_session
from fleetvitals.sources.snapshot import read_parquet
from fleetvitals.sources.tables import PartitionedTable
from fleetvitals.sources.warehouse import Warehouse
from fleetvitals.streaming import ingest
from fleetvitals.streaming.runner import Feed
from tests.builders import (
    NOW,
    collect_sorted,
    data_files,
    make_df,
    collect_values,
    measured,
    site,
)

# Unsorted and skewed: a third of the rows are exact duplicates of one row.
ORIGINS = random.Random(0).sample(
    [*(f"site{n}" for n in range(2000)), *["hot"] * 1000], 3000
)


@pytest.fixture
def small_files(spark):
    """Return a warehouse whose session writes only a few hundred rows per file."""
    session = clone_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    warehouse = Warehouse.scratch(session)
    warehouse.registry.append(
        make_df(session, schemas.REGISTRY, map(site, set(ORIGINS)))
    )
    return warehouse


def make_month_df(warehouse, schema, month=202601):
    return make_df(
        warehouse.spark, schema, (measured(month, origin) for origin in ORIGINS)
    )


def assert_clustered(directory):
    tables = (pq.ParquetFile(path).read(["origin"]) for path in data_files(directory))
    origins_per_file = sorted(table["origin"].to_pylist() for table in tables)
    assert sum(origins_per_file, []) == sorted(ORIGINS)
    assert len(origins_per_file) > 3 and max(map(len, origins_per_file)) < 1000


def test_import_clusters_files_and_splits_hot_origin(small_files):
    export = make_month_df(small_files, schemas.FACT).repartition(3)
    setup.import_history(small_files, export)
    assert collect_sorted(small_files.fact.read()) == collect_sorted(export)
    assert_clustered(small_files.fact.location)


def test_load_clusters_files_and_scans_source_once(spark, small_files):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    source = make_month_df(small_files, schemas.SOURCE).mapInArrow(
        count_rows, schemas.SOURCE
    )
    loading.load_month(small_files, source, NOW, 202601)
    assert_clustered(small_files.fact.location)
    assert rows_read.value == len(ORIGINS)


def test_streaming_micro_batch_is_clustered(small_files, tmp_path):
    make_month_df(small_files, schemas.SOURCE).write.parquet(
        feed := str(tmp_path / "feed")
    )
    ingest.ingest_source(
        small_files, Feed(feed), small_files.registry.read()
    ).awaitTermination()
    assert_clustered(small_files.path(ingest.STREAMED_FACT))


def test_compaction_rewrites_only_selected_partitions(warehouse, fact_of, caplog):
    table = warehouse.fact
    for offset in range(3):
        rows = (measured(202601, origin) for origin in ORIGINS[offset::3])
        table.append(
            fact_of(measured(202512, "untouched"), measured(202602, "tiny"), *rows)
        )
    rows_before = collect_sorted(table.read())
    december_files = data_files(f"{table.location}/yyyymm=202512")

    caplog.set_level("INFO", "fleetvitals")
    layout = sorted(
        maintenance.compact(warehouse, [202601, 202602, 202603], 5).collect()
    )
    assert (
        collect_sorted(table.read()) == rows_before and "files and has" in caplog.text
    )
    assert data_files(f"{table.location}/yyyymm=202512") == december_files
    assert_clustered(f"{table.location}/yyyymm=202601")
    january_layout = [row for row in layout if row.yyyymm == 202601]
    assert [row.file_no for row in january_layout] == [1, 2, 3, 4, 5]
    assert all(
        prev.last_origin <= curr.first_origin for prev, curr in pairwise(january_layout)
    )


def test_compaction_rejects_output_with_swapped_columns(
    warehouse, fact_of, monkeypatch
):
    def swap_columns(table, *args):
        renames = {"state": "_", "region": "state", "_": "region"}
        return original_in_files(table, *args).withColumnsRenamed(renames)

    original_in_files = PartitionedTable._in_files
    monkeypatch.setattr(PartitionedTable, "_in_files", swap_columns)
    warehouse.fact.append(fact_of(measured(202601, "a", state="QA")))
    with pytest.raises(RuntimeError, match="not hold the same rows"):
        maintenance.compact(warehouse)
    assert collect_values(warehouse.fact.read(), "state") == ["QA"]


def test_latest_month_does_not_scan_older_partitions(
    spark, warehouse, source_of, tmp_path
):
    source_dir = tmp_path / "source"
    df = source_of(measured(202512, "a"), measured(202601, "a"))
    df.write.partitionBy("yyyymm").parquet(str(source_dir))
    source_of().drop("yyyymm").write.parquet(str(source_dir / "yyyymm=202602"))
    source = read_parquet(spark, str(source_dir), schemas.SOURCE)
    assert list_months(source) == [202512, 202601]
    combined = source.union(source_of(measured(202605, "a")))
    assert (latest_month(combined), list_months(combined)) == (
        202605,
        [202512, 202601, 202605],
    )

    warehouse.registry.append(make_df(spark, schemas.REGISTRY, [site("a")]))
    loading.load_month(warehouse, source, NOW, 202512)
    # Corrupt December's files so that any attempt to read them raises an error.
    for table_path in (source_dir, warehouse.fact.location):
        for path in data_files(f"{table_path}/yyyymm=202512"):
            path.write_bytes(bytes(path.stat().st_size))
    assert loading.load_month(warehouse, source, NOW).yyyymm == 202601
    assert latest_month(warehouse.fact.read()) == 202601
