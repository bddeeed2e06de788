"""Tests for the warehouse tables that jobs write in addition to the rows they return."""

import pytest
from pyspark.sql.functions import col, trunc

from tallyhouse.functions.money import is_gross_mismatch
from tallyhouse.plans.audits import repair
from tallyhouse.plans.loads import refresh, staging
from tallyhouse.plans.loads.sql import CURRENT_FACT
from tallyhouse.plans.monitors import cursors, feeds
from tallyhouse.sources.inputs import read_stored_fact
from tallyhouse.sources.schemas import FACT
from tallyhouse.streaming import checks, loads
from tallyhouse.streaming.sql import LOGGED_FAILURES, ORDERS_WITHOUT_ID, UNMATCHED_ITEMS
from tests.awkward_tables import DELIVERY_NUMBERS, generate_edge_case_tables
from tests.support import assert_matches_sql, to_multiset, write_inputs


def test_incremental_refresh_matches_full_rebuild(
    spark, awkward_dir, warehouse, tmp_path
):
    initial_tables = {
        name: [
            row
            for row in rows
            if "delta" not in name or row["etl_nr"] == DELIVERY_NUMBERS[0]
        ]
        for name, rows in generate_edge_case_tables(seed=1).items()
    }
    for data_dir in (write_inputs(tmp_path / "so_far", **initial_tables), awkward_dir):
        refresh.fact_incremental_refresh(spark, data_dir, warehouse.root)
    refreshed = refresh.IncrementalFact(warehouse).table.read().select(FACT.names)
    assert_matches_sql(refreshed, CURRENT_FACT, awkward_dir)


def test_no_missed_changes_remain_after_late_row_recovery(
    spark, awkward_dir, warehouse
):
    key_cols = "feed_nm", "record_key"
    missed = to_multiset(
        cursors.cursor_missed_changes(spark, awkward_dir, warehouse.root), *key_cols
    )
    assert missed == to_multiset(
        staging.stage_late_changes(spark, awkward_dir, warehouse.root), *key_cols
    )
    assert (
        missed
        and cursors.cursor_missed_changes(spark, awkward_dir, warehouse.root).isEmpty()
    )


def test_backfill_rewrites_only_failing_partitions_and_is_idempotent(
    spark, awkward_dir, warehouse
):
    fact = read_stored_fact(spark, awkward_dir)
    fact = fact.withColumn(repair.MONTH, trunc("order_date", "month"))
    in_june = col(repair.MONTH).cast("string").eqNullSafe("2025-06-01")
    table = repair.monthly_fact_table(warehouse)
    before = table.store(fact.where(~(in_june & is_gross_mismatch())))
    repair.repair_months(table)
    after = table.read()
    assert (
        after.where(is_gross_mismatch()).isEmpty() and after.count() == before.count()
    )
    unchanged_files = set(before.inputFiles()) & set(after.inputFiles())
    assert (
        unchanged_files
        == {path for path in before.inputFiles() if "2025-06-01" in path}
        != set()
    )
    repair.repair_months(table)
    assert set(table.read().inputFiles()) == set(after.inputFiles())


def test_feed_tests_store_their_failing_rows(spark, awkward_dir, warehouse):
    results = feeds.feed_tests(spark, awkward_dir, warehouse.root).where(
        "table_nm = 'order_feed'"
    )
    failure_counts = to_multiset(
        warehouse.table("order_feed_test_failures").read(), "test_nm"
    )
    assert failure_counts == {
        (row.test_nm,): row.failed_cnt for row in results.collect()
    }


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (loads.stream_stage_orders, "stg_order_latest_quarantine", ORDERS_WITHOUT_ID),
        (loads.stream_order_fact, "items_unmatched", UNMATCHED_ITEMS),
        (checks.stream_gross_audit, "gross_audit_failures", LOGGED_FAILURES),
    ],
    ids=["orders", "items", "failures"],
)
def test_streams_quarantine_invalid_rows(
    spark, awkward_dir, warehouse, job, table, sql
):
    job(spark, awkward_dir, warehouse.root)
    assert_matches_sql(warehouse.table(table).read(), sql, awkward_dir)
