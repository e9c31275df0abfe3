"""Tests that task failures and retries do not affect job output or reported row counts."""

import pytest

from fleetvitals.plans import queries, registry
from fleetvitals.sources.snapshot import (
    read_registry,
    read_site_list,
    read_site_list_batches,
)
from fleetvitals.sql import equivalent_sql
from tests.builders import NOW
from tests.comparison import assert_matches_sql


@pytest.mark.parametrize("name", ["history_backfill_forced", "fact_duplicate_repair"])
def test_fact_rows_are_written_exactly_once(spark, awkward, losses, name):
    result_df = getattr(queries, name)(spark, awkward)
    assert_matches_sql(result_df, equivalent_sql("plans", name), awkward)


def test_registry_row_count_matches_reported_counts(spark, warehouse, awkward, losses):
    existing_df = read_registry(spark, awkward)
    warehouse.registry.append(existing_df)
    load = registry.load_site_list(
        warehouse, read_site_list(spark, awkward), NOW, append=True
    )
    assert load.table_rows == existing_df.count() + load.rows_written

    upsert = registry.upsert_registry(
        warehouse, read_site_list_batches(spark, awkward), NOW
    )
    assert upsert.kept + upsert.updated == load.table_rows
    assert warehouse.registry.read().count() == load.table_rows + upsert.inserted
