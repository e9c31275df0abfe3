"""Test that streaming results do not depend on file order, batch size or crashes."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from fleetvitals import schemas
from fleetvitals.metrics import CORE_P75_COLUMNS
from fleetvitals.operators import joins
from fleetvitals.sources.snapshot import read_fact, read_registry, table_path
from fleetvitals.sql import equivalent_sql
from fleetvitals.streaming import alerts, ingest, queries, registry, usage, vitals
from fleetvitals.streaming.runner import Feed, replay
from tests.builders import (
    NOW,
    collect_sorted,
    data_files,
    collect_values,
    local_path,
    measured,
)
from tests.comparison import assert_matches_sql

INGESTED_COLUMNS = (
    *schemas.FACT_KEY,
    "dealer_name",
    "dealer_group",
    "platform_version",
    *CORE_P75_COLUMNS,
)

# Query name -> (source table, streaming job, output reader).
STREAMS = {
    "stream_source_ingest": (
        "device_summary",
        lambda w, feed: ingest.ingest_source(w, feed, w.registry.read()),
        lambda w: ingest.read_streamed_fact(w).select(*INGESTED_COLUMNS),
    ),
    "stream_pass_rates": (
        "cwv_monthly",
        vitals.track_pass_rates,
        lambda w: vitals.pass_rates_table(w).read(),
    ),
    "stream_change_alerts": (
        "cwv_monthly",
        alerts.raise_change_alerts,
        alerts.raised_alerts,
    ),
    "stream_site_latest": (
        "cwv_monthly",
        vitals.track_site_status,
        lambda w: vitals.site_status_table(w).read().drop("extracted_at"),
    ),
    "stream_registry_upsert": (
        "registry_additions",
        registry.track_registry,
        registry.live_registry,
    ),
    "stream_daily_scan_cost": (
        "query_jobs",
        usage.track_daily_cost,
        lambda w: usage.daily_cost_table(w).read(),
    ),
}


def write_input_file(input_dir, rows, schema=schemas.FACT):
    path = input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)
    return path


def delete_last_commit(warehouse):
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    (commits_dir,) = local_path(warehouse.path("checkpoints")).glob("*/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_handles_crash_and_out_of_order_input(
    spark, warehouse, awkward, tmp_path, name
):
    table, job, read_result = STREAMS[name]
    warehouse.registry.append(read_registry(spark, awkward))
    rows = pq.read_table(f"{awkward}/{table}.parquet")
    indices = random.Random(name).sample(range(len(rows)), len(rows))
    batches = [indices[:1], indices[1 : len(rows) // 2], [], indices[len(rows) // 2 :]]
    feed = Feed(str(tmp_path), max_files_per_batch=1)

    for batch_id, batch in enumerate(batches):
        pq.write_table(
            rows.take(pa.array(batch, pa.int64())), tmp_path / f"{batch_id}.parquet"
        )
        if batch_id == 1:
            job(warehouse, feed).awaitTermination()
            delete_last_commit(warehouse)
    job(warehouse, feed).awaitTermination()

    assert_matches_sql(
        read_result(warehouse), equivalent_sql("streaming", name), awkward
    )


def test_alert_is_raised_after_both_months_arrive(warehouse, tmp_path):
    def ingest_and_collect_alerts(*rows, years_old=0):
        path = write_input_file(tmp_path, list(rows))
        mtime = path.stat().st_mtime - years_old * 365 * 86_400
        os.utime(path, (mtime, mtime))
        alerts.raise_change_alerts(warehouse, Feed(str(tmp_path))).awaitTermination()
        return collect_sorted(alerts.raised_alerts(warehouse), "yyyymm", "category")

    december = measured(202512, "a", lcp=1000)
    january = measured(202601, "a", lcp=9000)
    assert ingest_and_collect_alerts(january) == []
    assert ingest_and_collect_alerts(december, years_old=2) == [
        (202601, "lcp_regression")
    ]
    assert ingest_and_collect_alerts(december, january) == [(202601, "lcp_regression")]


@pytest.mark.parametrize("budget", [4000, 0], ids=["hashes only", "nothing"])
def test_ingest_with_registry_too_large_to_broadcast(
    spark, awkward, monkeypatch, budget
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", budget)
    ingested_df = queries.stream_source_ingest(spark, awkward)
    assert_matches_sql(
        ingested_df, equivalent_sql("streaming", "stream_source_ingest"), awkward
    )


def test_multi_file_table_is_streamed_in_place(spark, awkward, tmp_path):
    table_dir = table_path(str(tmp_path), "cwv_monthly")
    read_fact(spark, awkward).write.partitionBy("yyyymm").parquet(table_dir)
    feeds = list(
        replay(spark, table_dir, schemas.FACT, str(tmp_path / "inbox"), batches=3)
    )
    assert [feed.path for feed in feeds] == [table_dir] * 3 and not (
        tmp_path / "inbox"
    ).exists()
    input_files = [local_path(table_dir) / name for feed in feeds for name in feed.only]
    assert sorted(input_files) == sorted(data_files(table_dir))

    original_conf = spark.conf.getAll
    alerts_df = queries.stream_change_alerts(spark, str(tmp_path))
    assert_matches_sql(
        alerts_df, equivalent_sql("streaming", "stream_change_alerts"), awkward
    )
    assert spark.conf.getAll == original_conf


def test_small_batch_appends_only_updated_keys(warehouse, tmp_path):
    write_input_file(
        tmp_path, [measured(202512, f"site{n}", lcp=n) for n in range(4000)]
    )
    query = vitals.track_site_status(
        warehouse, Feed(str(tmp_path), interval="100 milliseconds")
    )
    try:
        query.processAllAvailable()
        files_before = data_files(warehouse.path("live_site_status"))
        staged_file = write_input_file(
            tmp_path.parent, [measured(202601, "site7", lcp=2)]
        )
        staged_file.rename(tmp_path / "later.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    (new_file,) = data_files(warehouse.path("live_site_status")) ^ files_before
    assert pq.read_table(new_file)["origin"].to_pylist() == ["site7"]
    table = vitals.site_status_table(warehouse)
    assert table.read().count() == 4000
    assert collect_values(table.read().where("yyyymm = 202601"), "origin") == ["site7"]


def test_compaction_eventually_removes_superseded_rows(spark, warehouse, tmp_path):
    for month in range(202501, 202508):
        write_input_file(
            tmp_path, [measured(month, f"site{n}", lcp=n) for n in range(100)]
        )
    vitals.track_site_status(warehouse, Feed(str(tmp_path), 1)).awaitTermination()
    assert spark.table(f"{warehouse.namespace}.live_site_status").count() <= 300
    assert (
        collect_values(vitals.site_status_table(warehouse).read(), "yyyymm")
        == [202507] * 100
    )


def test_late_arriving_job_updates_only_affected_state_rows(warehouse, tmp_path):
    def ingest_and_count_updates(job_ids):
        jobs = [
            {"job_id": n, "creation_time": NOW, "total_bytes_processed": 1}
            for n in job_ids
        ]
        write_input_file(tmp_path, jobs, schemas.JOB_LOG)
        query = usage.track_daily_cost(warehouse, Feed(str(tmp_path)))
        query.awaitTermination()
        return sorted(
            state.numRowsUpdated for state in query.lastProgress.stateOperators
        )

    assert (
        ingest_and_count_updates(range(500)),
        ingest_and_count_updates([7, 500]),
    ) == ([1, 500], [1, 1])
    assert collect_values(usage.daily_cost_table(warehouse).read(), "jobs") == [501]


def test_streamed_rows_with_blank_origin_are_quarantined_once(
    spark, warehouse, tmp_path
):
    row = {"batch_id": 1, "line_no": 4, "sent_at": NOW, "origin": "//"}
    write_input_file(tmp_path, [row], schemas.SITE_LIST_BATCHES)
    for _ in range(2):
        registry.track_registry(warehouse, Feed(str(tmp_path))).awaitTermination()
        delete_last_commit(warehouse)
    assert collect_values(
        spark.read.parquet(warehouse.path(registry.BLANK_ORIGINS)), "line_no"
    ) == [4]
    assert registry.live_registry(warehouse).isEmpty()
