"""Data quality checks and profiling for the raw source feeds."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from tallyhouse.functions.labels import check_status
from tallyhouse.operators.joins import (
    find_unmatched_keys,
    lookup_join,
    find_duplicate_keys,
    union_all,
)
from tallyhouse.operators.profile import (
    daily_volume,
    distribution_distance,
    profile_columns,
    with_weekday_baseline,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.inputs import CUSTOMERS, FEEDS, ITEMS, ORDERS, PAYMENTS, Feed
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Warehouse

# Each feed's parent. The foreign key column has the same name as the parent's key.
PARENT_FEEDS = {ORDERS: CUSTOMERS, ITEMS: ORDERS, PAYMENTS: ORDERS}

# The timestamp column used to group rows by day in the volume check.
VOLUME_TIME_COLUMNS = {
    ORDERS: "created_ts",
    ITEMS: "updated_ts",
    PAYMENTS: "payment_ts",
}

# The categorical columns monitored for distribution drift.
DRIFT_COLUMNS = {
    CUSTOMERS: ["country_code"],
    ORDERS: ["order_status", "channel"],
    ITEMS: ["product_code"],
    PAYMENTS: ["payment_mode", "payment_status"],
}


def _with_table_name(feed: Feed, df: DataFrame) -> DataFrame:
    return df.select(lit(feed.table_name).alias("table_nm"), "*")


def _failing_rows(
    spark: SparkSession, data_dir: str, feed: Feed
) -> Mapping[str, DataFrame]:
    df = feed.read(spark, data_dir)

    def filter_by_keys(invalid_keys: DataFrame) -> DataFrame:
        # Invalid keys are usually few. Materializing gives Spark their size to avoid a shuffle.
        return lookup_join(
            df, materialize(invalid_keys, "bad-keys"), invalid_keys.columns, "left_semi"
        )

    failures_by_test = {
        "KEY_NOT_NULL": df.where(isnull(feed.key)),
        "KEY_UNIQUE": filter_by_keys(find_duplicate_keys(df, feed.key)),
    }
    if parent := PARENT_FEEDS.get(feed):
        parent_df = parent.read(spark, data_dir)
        failures_by_test["PARENT_EXISTS"] = filter_by_keys(
            find_unmatched_keys(df, parent_df, [parent.key])
        )
    return failures_by_test


def _test_feed(warehouse: Warehouse, data_dir: str, feed: Feed) -> DataFrame:
    failures_by_test = _failing_rows(warehouse.spark, data_dir, feed)
    failures = warehouse.table(f"{feed.table_name}_test_failures").store(
        union_all(
            df.withColumn("test_nm", lit(name)) for name, df in failures_by_test.items()
        )
    )

    def build_test_result(name: str) -> Column:
        return struct(
            lit(name).alias("test_nm"),
            count_if(col("test_nm") == name).alias("failed_cnt"),
            count_if(isnull("test_nm")).alias("total_cnt"),
        )

    combined = union_all([failures, feed.read(warehouse.spark, data_dir)])
    results = combined.agg(
        array(*map(build_test_result, failures_by_test)).alias("results")
    )
    return _with_table_name(feed, results.select(inline("results")))


def feed_tests(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Test the feeds for null keys, duplicate keys and orphaned rows, and store failing rows."""
    warehouse = Warehouse(spark, warehouse_dir)
    results = run_concurrently(
        spark, [partial(_test_feed, warehouse, data_dir, f) for f in FEEDS]
    )
    return union_all(results).withColumn("status_cd", check_status())


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every feed column: null count, exact distinct count, top value frequency, range."""
    return profile_columns(
        {feed.table_name: feed.read(spark, data_dir) for feed in FEEDS}
    )


def feed_volume_check(
    spark: SparkSession, data_dir: str, tolerance: float = 2.0
) -> DataFrame:
    """Flag days whose volume is outside a ``tolerance`` factor of that weekday's recent median."""
    daily_counts = union_all(
        _with_table_name(
            feed,
            with_weekday_baseline(
                daily_volume(feed.read(spark, data_dir), time_column)
            ),
        )
        for feed, time_column in VOLUME_TIME_COLUMNS.items()
    )
    row_cnt = col("row_cnt")
    baseline = col("baseline")
    volume_status = (
        when(baseline.isNull(), "NO_BASELINE")
        .when(row_cnt > baseline * tolerance, "HIGH")
        .when(row_cnt < baseline / tolerance, "LOW")
        .otherwise("NORMAL")
    )
    return daily_counts.withColumn("verdict", volume_status)


def feed_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each delivery's categorical distributions drift from the initial load."""
    baseline = union_all(
        feed.read(spark, data_dir).unpivot([], columns, "column_nm", "value")
        for feed, columns in DRIFT_COLUMNS.items()
    )
    batches = union_all(
        feed.read_deliveries(spark, data_dir).unpivot(
            "etl_nr", columns, "column_nm", "value"
        )
        for feed, columns in DRIFT_COLUMNS.items()
    )
    return distribution_distance(baseline, batches)
