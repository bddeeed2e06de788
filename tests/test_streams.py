"""Tests for streaming input that grows between runs and for the cost of incremental updates."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.sources.inputs import ORDERS
from tallyhouse.sources.scratch import cached
from tallyhouse.streaming import checks, loads, payment_events
from tallyhouse.streaming.runner import stream_feed
from tallyhouse.streaming.state import UpsertStore
from tests.support import (
    to_multiset,
    get_executed_plan,
    create_df,
    settings,
    write_inputs,
)

STREAMED_TABLES = {
    loads.stream_stage_orders: ["order_delta"],
    loads.stream_order_fact: ["order_item_delta"],
    loads.stream_product_totals: ["order_item_delta"],
    payment_events.stream_payment_dedup: ["payment_delta"],
    payment_events.stream_order_payment_match: ["order_feed", "payment_feed"],
    payment_events.stream_payment_bursts: ["payment_feed"],
    checks.stream_gross_audit: ["stored_fact"],
    checks.stream_extract_reconcile: ["extract_lines"],
}


def list_data_files(directory):
    return set(Path(directory).rglob("*.parquet"))


def test_single_file_input_is_split_once_and_rejected_if_modified(
    spark, warehouse, tmp_path
):
    orders = [{"order_id": n} for n in range(50)]
    data_dir = write_inputs(tmp_path / "input", order_feed=orders)
    stream_feed(warehouse, data_dir, ORDERS)
    split_files = list_data_files(warehouse.root)
    stream_feed(warehouse, data_dir, ORDERS)
    assert list_data_files(warehouse.root) == split_files and len(split_files) == 3
    write_inputs(tmp_path / "input", order_feed=[*orders, {"order_id": 50}])
    with pytest.raises(ValueError, match="has changed"):
        stream_feed(warehouse, data_dir, ORDERS)


def test_small_increment_avoids_full_state_scan_shuffle_and_rewrite(spark, warehouse):
    null_columns = {field.name: lit(None) for field in ORDERS.schema}
    state = loads.LatestVersions(warehouse, "orders", ORDERS)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        state.start_from(
            spark.range(200_000).withColumns(null_columns | {"order_id": col("id")})
        )
    files_before = list_data_files(warehouse.root)

    small_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "10k",
        "spark.sql.adaptive.enabled": False,
    }
    updates = create_df(spark, ORDERS.schema, [{"order_id": 777, "channel": "WEB"}])
    with settings(spark, small_broadcast_conf), cached(updates) as increment:
        matched = state.versions.matching(increment)
        assert "SortMergeJoin" not in get_executed_plan(matched)
        scan = matched._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert 0 < scan.metrics().apply("numOutputRows").value() < 200_000 / 4
        state.apply(state.changes(increment), load_nr=1)
    added_files = list_data_files(warehouse.root) - files_before
    assert sum(pq.read_metadata(path).num_rows for path in added_files) == 1
    assert set(to_multiset(state.read().where("channel IS NOT NULL"), "order_id")) == {
        (777,)
    }


def test_drop_outdated_preserves_current_rows(spark, warehouse):
    initial_df = create_df(spark, "k bigint, v string", [(1, "z"), (None, "z")])
    store = UpsertStore(warehouse, "t", initial_df.schema, ["k"])
    store.update(initial_df, 1)
    store.update(create_df(spark, initial_df.schema, [(None, "a")]), 2)
    store.drop_outdated()
    assert (
        set(to_multiset(store.read())) == {(1, "z"), (None, "a")}
        and store.table.read().count() == 2
    )
