"""Tests that query plans scale to large and skewed tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    input_file_name,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyhouse.operators.incremental import changed_since
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import SlicedWindow, row_number
from tallyhouse.operators.salting import (
    HOT_KEY_ROWS_SETTING,
    find_hot_keys,
    salted_join,
)
from tallyhouse.plans.audits.diagnosis import gross_fault_scenarios
from tallyhouse.plans.loads.marts import build_fact, build_sales, paid_lines
from tallyhouse.plans.reports.revenue import top_products
from tallyhouse.sources.inputs import ORDERS, read_feeds
from tests.support import get_executed_plan, settings

NUM_ROWS = 120_000


@pytest.fixture(autouse=True)
def large_table_behaviour(spark):
    """Simulate large tables by disabling auto-broadcast joins and shuffle partition coalescing."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    }
    with settings(spark, conf):
        yield


@pytest.fixture
def data_dir(test_data):
    return str(test_data / "sf0.001")


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(NUM_ROWS, numPartitions=16).select(
        key.alias("k"), xxhash64("id").alias("v")
    )


def get_largest_task_share(df) -> float:
    sizes = df.groupBy(spark_partition_id()).agg(F.count(df.columns[-1])).collect()
    return max(size for _, size in sizes) / sum(size for _, size in sizes)


def test_salted_join_distributes_hot_key_in_optional_table(spark, skewed):
    tables = [spark.range(NUM_ROWS).toDF("k"), skewed]
    with settings(spark, {HOT_KEY_ROWS_SETTING: 2000}):
        hot_keys = find_hot_keys(tables, "k")
    assert [(hot_key.value, hot_key.table) for hot_key in hot_keys] == [(0, 1)]
    assert (
        get_largest_task_share(salted_join(tables, "k", [], last_optional=True)) > 0.33
    )
    assert (
        get_largest_task_share(salted_join(tables, "k", hot_keys, last_optional=True))
        < 0.07
    )


@pytest.mark.parametrize("keys", [["k"], []])
def test_sliced_window_distributes_skewed_group(skewed, keys):
    assert (
        get_largest_task_share(
            SlicedWindow.of(skewed, keys, ["v"]).scan(nr=row_number()).rows
        )
        < 0.1
    )


def test_aqe_splits_skewed_lookup_join_between_aggregations(spark, skewed):
    summary = skewed.groupBy("k").agg(F.min("v").alias("least"))
    small_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }

    def get_aggregation_plan(joined):
        return get_executed_plan(
            joined.groupBy("k").agg(F.max("v"), F.max("least")).limit(1)
        )

    with settings(spark, small_thresholds):
        assert "skew=true" not in get_aggregation_plan(skewed.join(summary, "k"))
        assert "skew=true" in get_aggregation_plan(lookup_join(skewed, summary, ["k"]))


def test_initial_load_distributes_hot_key_and_colocates_recent_keys(warehouse, skewed):
    table = warehouse.table("t", keys=["k"])
    table.merge(skewed)
    rows_per_file = table.read().groupBy(input_file_name()).count()
    assert max(count for _, count in rows_per_file.collect()) < 0.1 * NUM_ROWS

    table.merge(skewed.where(col("k") > NUM_ROWS - 1000))
    assert table.read_last_write().count() < 0.1 * NUM_ROWS
    assert table.read().count() == NUM_ROWS


def test_build_fact_shuffles_each_feed_once_and_reshuffles_only_orders(spark, data_dir):
    plan = get_executed_plan(build_fact(read_feeds(spark, data_dir)))
    assert sorted(re.findall(r"Exchange hashpartitioning\((\w+)", plan)) == [
        *["customer_id"] * 2,
        *["order_id"] * 3,
    ]
    assert not re.search("Python|Cartesian|Broadcast", plan)


@pytest.mark.parametrize(
    ("job", "column_cnt"), [(gross_fault_scenarios, 7), (paid_lines, 10)]
)
def test_salting_preserves_column_pruning(spark, data_dir, job, column_cnt):
    with settings(spark, {HOT_KEY_ROWS_SETTING: 8}):
        plan = get_executed_plan(job(spark, data_dir))
    assert "_salt" in plan
    assert (
        len(",".join(re.findall(r"FileScan parquet \[(.*?)\]", plan)).split(","))
        == column_cnt
    )


def test_build_sales_uses_seven_shuffles_with_guest_account_salted(spark, data_dir):
    with settings(spark, {HOT_KEY_ROWS_SETTING: 50}):
        plan = get_executed_plan(build_sales(read_feeds(spark, data_dir)))
    assert re.search(r"hashpartitioning\(customer_id#\w+, _salt", plan)
    assert plan.count("Exchange ") == 7


def test_cursor_filter_is_pushed_down_to_scan(spark, data_dir):
    source = ORDERS.read_deliveries(spark, data_dir)
    target = ORDERS.read(spark, data_dir)
    plan = get_executed_plan(changed_since(source, target, "updated_ts"))
    assert re.search(r"PushedFilters: \[.*GreaterThan\(updated_ts", plan)


def test_top_products_applies_group_limit_before_shuffle(spark, data_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_executed_plan(top_products(spark, data_dir))
    )
