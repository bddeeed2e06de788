"""Tests that small changes to large tables do not trigger a full-table shuffle."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime

import pytest
from pyspark.sql.functions import col, concat_ws, lit, sha2

from tallyhouse.functions.keys import row_hash
from tallyhouse.plans.loads.refresh import IncrementalFact
from tallyhouse.plans.loads.staging import (
    LatestVersionTable,
    recover_late_rows,
    stage,
    staged_table,
)
from tallyhouse.plans.monitors.cursors import find_missed_changes
from tallyhouse.sources.inputs import CUSTOMERS, FEEDS, ITEMS
from tallyhouse.sources.schemas import SALES, conform_to_schema
from tallyhouse.streaming.state import BucketedStore
from tests.support import to_multiset, get_executed_plan, create_df, settings

NUM_ROWS = 10_000
# A hash of 128 hex digits cannot be compressed below 64 bytes.
TEXT_BYTES = 64 * NUM_ROWS


@pytest.fixture(autouse=True)
def large_table_behaviour(spark):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.tallyhouse.filterFromBytes": 0,
    }
    with settings(spark, conf):
        yield


@contextmanager
def shuffling_less_than(spark, limit):
    def get_shuffle_write_bytes():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorList(True).head().totalShuffleWrite()

    bytes_before = get_shuffle_write_bytes()
    yield
    assert get_shuffle_write_bytes() - bytes_before < limit


def generate_feed_rows(spark, feed, count=NUM_ROWS, day=1):
    """Generate feed rows where customer n has one order, item and payment, all with ID n.

    String values vary with `day`.
    """
    text = sha2(concat_ws("-", "id", lit(day)), 512)
    values = {
        name: col("id") for name in ("customer_id", "order_id", "item_id", "payment_id")
    }
    values |= {
        "customer_name": text,
        "product_code": text,
        "payment_mode": text,
        "channel": text,
    }
    values |= {"updated_ts": lit(str(datetime(2025, 9, day)))}
    columns = (values.get(name, lit(None)).alias(name) for name in feed.schema.names)
    return conform_to_schema(
        spark.range(count, numPartitions=2).select(*columns), feed.schema
    )


@pytest.fixture
def staged(spark, warehouse):
    for feed in FEEDS:
        stage(warehouse, feed, generate_feed_rows(spark, feed))
    return warehouse


def test_merge_does_not_shuffle_full_rows_even_for_updated_keys(spark, warehouse):
    table = staged_table(warehouse, ITEMS)
    with shuffling_less_than(spark, TEXT_BYTES):
        table.merge(generate_feed_rows(spark, ITEMS))
        table.merge(generate_feed_rows(spark, ITEMS, NUM_ROWS // 2, day=2))
    assert (
        sorted(to_multiset(table.read(), "updated_ts").values()) == [NUM_ROWS // 2] * 2
    )


def test_row_hash_distinguishes_nulls_empty_strings_and_column_position(spark):
    rows = [
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("a", ""),
        (None, None),
        ("", None),
        (None, ""),
    ]
    hashes = create_df(spark, "x string, y string", rows).select(row_hash(["x", "y"]))
    assert len(to_multiset(hashes)) == len(rows)


def test_incremental_refresh_shuffles_only_affected_orders(spark, staged):
    customers = staged_table(staged, CUSTOMERS)
    customers.replace(customers.read().withColumn("customer_name", lit("x")))
    fact = IncrementalFact(staged)
    fact.create()
    stage(staged, ITEMS, generate_feed_rows(spark, ITEMS, 1, day=2))
    with shuffling_less_than(spark, TEXT_BYTES):
        fact.refresh()
    assert to_multiset(fact.changes.read(), "order_id", "change_cnt") == Counter(
        [(0, -1), (0, 1)]
    )


def test_late_rows_are_recovered_without_shuffling_the_staged_table(spark, staged):
    with shuffling_less_than(spark, NUM_ROWS):
        recovered = recover_late_rows(
            staged, ITEMS, generate_feed_rows(spark, ITEMS, 1, day=2)
        )
    assert to_multiset(recovered, "item_id") == Counter([(0,)])


def test_latest_version_load_does_not_shuffle_existing_rows(spark, warehouse):
    latest = LatestVersionTable(warehouse, ITEMS, "latest")
    latest.load(generate_feed_rows(spark, ITEMS))
    with shuffling_less_than(spark, NUM_ROWS):
        latest.load(generate_feed_rows(spark, ITEMS, 1, day=2))
    assert sorted(to_multiset(latest.table.read(), "updated_ts").values()) == [
        1,
        NUM_ROWS - 1,
    ]


def test_increment_spanning_all_buckets_shuffles_only_its_own_rows(spark, warehouse):
    state = BucketedStore(warehouse, "state", "item_id", ITEMS.schema)
    state.append(generate_feed_rows(spark, ITEMS), 0)
    increment = generate_feed_rows(spark, ITEMS).where("item_id % 64 = 0")
    with shuffling_less_than(spark, TEXT_BYTES / 4):
        assert to_multiset(state.matching(increment)) == to_multiset(increment)


def test_find_missed_changes_shuffles_only_keys_and_cursors(spark):
    target = (
        generate_feed_rows(spark, ITEMS)
        .union(generate_feed_rows(spark, ITEMS, 3))
        .where("item_id > 0")
    )
    source = generate_feed_rows(spark, ITEMS, NUM_ROWS - 1).union(
        generate_feed_rows(spark, ITEMS, 2, day=2)
    )
    missed = find_missed_changes(ITEMS, source, target)
    plan = get_executed_plan(missed)
    assert plan.count("Exchange ") == plan.count("hashpartitioning(record_key") == 2
    assert plan.count("partial_") == plan.count("partial_max(cursor") == 2
    old_ts = datetime(2025, 9, 1)
    new_ts = datetime(2025, 9, 2)
    assert sorted(map(tuple, missed.collect())) == [
        ("order_item", 0, "NEVER_LOADED", new_ts, None),
        ("order_item", 1, "OUTDATED", new_ts, old_ts),
    ]
