"""Monitors for the rows that incremental loads ingest or skip under a strict watermark filter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    equal_null,
    floor,
    greatest,
    isnull,
    lit,
    when,
)

from tallyhouse.batch import INITIAL_LOAD_BATCH
from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.dates import seconds_elapsed
from tallyhouse.operators.joins import lookup_join, union_all
from tallyhouse.plans.loads.staging import catch_up_all
from tallyhouse.sources.inputs import CURSOR_FEEDS, Feed
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Warehouse

_SECONDS_PER_DAY = 86_400


def _select_cursors(feed: Feed, df: DataFrame, *other_columns) -> DataFrame:
    return df.select(
        lit(feed.name).alias("feed_nm"),
        col(feed.key).alias("record_key"),
        col(feed.cursor).alias("cursor"),
        *other_columns,
    )


def _deliveries_with_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered row's ``cursor`` with its load's watermark, ``mark_ts``.

    A skipped row never exceeds the watermark, so a load's watermark is the maximum cursor
    delivered before it and can be computed without running any loads.
    """
    load_keys = ["feed_nm", "etl_nr"]
    initial_etl_nr = lit(INITIAL_LOAD_BATCH.etl_nr).alias("etl_nr")
    initial = union_all(
        _select_cursors(f, f.read(spark, data_dir), initial_etl_nr)
        for f in CURSOR_FEEDS
    )
    deliveries = union_all(
        _select_cursors(feed, feed.read_deliveries(spark, data_dir), "etl_nr")
        for feed in CURSOR_FEEDS
    )
    loads = (
        initial.unionByName(deliveries)
        .groupBy(load_keys)
        .agg(F.max("cursor").alias("newest"))
    )
    feed_window = Window.partitionBy("feed_nm").orderBy("etl_nr")
    watermark = F.max("newest").over(
        feed_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return lookup_join(
        deliveries,
        materialize(loads.select(*load_keys, watermark.alias("mark_ts")), "marks"),
        load_keys,
    )


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each incremental load's watermark and its counts of loaded and skipped rows."""
    cursor = col("cursor")
    watermark = col("mark_ts")
    return (
        _deliveries_with_watermarks(spark, data_dir)
        .groupBy("feed_nm", "etl_nr", "mark_ts")
        .agg(
            count("*").alias("delivered_cnt"),
            count_if(watermark.isNull() | (cursor > watermark)).alias("taken_cnt"),
            count_if(cursor <= watermark).alias("late_cnt"),
            count_if(watermark.isNotNull() & cursor.isNull()).alias("undated_cnt"),
        )
    )


def cursor_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many days of lookback from the watermark each feed needs to capture late rows.

    ``caught_share`` is the share of the feed's late rows that a lookback of that length captures.
    """
    days_late = floor(seconds_elapsed("cursor", "mark_ts") / _SECONDS_PER_DAY).cast(
        "long"
    )
    late_counts = (
        _deliveries_with_watermarks(spark, data_dir)
        .where(col("cursor") <= col("mark_ts"))
        .groupBy("feed_nm", (days_late + 1).alias("lookback_days"))
        .agg(count("*").alias("late_cnt"))
    )
    feed_window = Window.partitionBy("feed_nm")
    cumulative_count = F.sum("late_cnt").over(feed_window.orderBy("lookback_days"))
    return late_counts.withColumn(
        "caught_share", cumulative_count / F.sum("late_cnt").over(feed_window)
    )


def find_missed_changes(
    feed: Feed, received: DataFrame, staged: DataFrame
) -> DataFrame:
    """Return the keys whose latest received version is not in staging, with the reason."""

    def get_latest_cursors(df: DataFrame, alias: str) -> DataFrame:
        cursors = _select_cursors(feed, df).where(all_not_null("record_key"))
        return cursors.groupBy("record_key").agg(F.max("cursor").alias(alias))

    # Each side shuffles only keys and cursors, and the join reuses that partitioning.
    staged_cursors = get_latest_cursors(staged, "staged_ts").withColumn(
        "is_staged", lit(True)
    )
    joined = get_latest_cursors(received, "newest_ts").join(
        staged_cursors, "record_key", "left"
    )
    is_up_to_date = equal_null("staged_ts", greatest("staged_ts", "newest_ts"))
    missed = joined.where(isnull("is_staged") | ~is_up_to_date)
    reason = (
        when(col("is_staged"), "OUTDATED").otherwise("NEVER_LOADED").alias("reason")
    )
    feed_nm = lit(feed.name).alias("feed_nm")
    return missed.select(feed_nm, "record_key", reason, "newest_ts", "staged_ts")


def cursor_missed_changes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find customers, orders and items left missing or outdated in staging by incremental loads."""
    staged_dfs = catch_up_all(Warehouse(spark, warehouse_dir), data_dir, CURSOR_FEEDS)
    return union_all(
        find_missed_changes(feed, feed.read_versions(spark, data_dir), staged)
        for feed, staged in zip(CURSOR_FEEDS, staged_dfs)
    )
