"""Incremental loads of the source feeds into staging tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, greatest, lit

from tallyhouse.batch import INITIAL_LOAD_BATCH
from tallyhouse.functions.columns import all_not_null
from tallyhouse.operators.incremental import (
    list_batch_numbers,
    changed_since,
    filter_by_batch,
    get_max_row_per_key,
)
from tallyhouse.operators.joins import lookup_join, union_all
from tallyhouse.operators.key_filter import semi_join_with_key_filter
from tallyhouse.plans.loads.changes import has_bookmarks, log_changed_keys
from tallyhouse.session import run_concurrently
from tallyhouse.sources.inputs import (
    CURSOR_FEEDS,
    CUSTOMERS,
    FEEDS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    Feed,
    Feeds,
)
from tallyhouse.sources.schemas import conform_to_schema
from tallyhouse.sources.scratch import materialize, working_copies
from tallyhouse.sources.tables import Table, Warehouse


def iter_loads(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed] = FEEDS
) -> Iterator[tuple[int, list[DataFrame]]]:
    """Yield the batch number and per-feed DataFrames for the initial load, then each delta."""
    yield INITIAL_LOAD_BATCH.etl_nr, [feed.read(spark, data_dir) for feed in feeds]
    deltas = [feed.read_deliveries(spark, data_dir) for feed in feeds]
    for etl_nr in list_batch_numbers(deltas):
        yield etl_nr, [
            filter_by_batch(delta, etl_nr).drop("etl_nr") for delta in deltas
        ]


def staged_table(warehouse: Warehouse, feed: Feed) -> Table:
    """Return the staging table for a feed."""
    return warehouse.table(f"stg_{feed.name}", feed.schema, [feed.key])


def read_staged(warehouse: Warehouse) -> Feeds:
    """Read the current contents of the four staging tables."""
    return Feeds(*(staged_table(warehouse, feed).required().read() for feed in FEEDS))


def stage(
    warehouse: Warehouse, feed: Feed, rows: DataFrame, load_nr: int | None = None
) -> None:
    """Load one batch of a feed into its staging table.

    The first load writes all rows. Later loads filter to rows past the high watermark, if the feed
    has a cursor, and upsert them by key. Rows are not deduplicated. The result depends on load
    order, so a new, non-empty batch is rejected if a higher-numbered one is already loaded.
    """
    table = staged_table(warehouse, feed)
    applied_loads = table.loads()
    if load_nr in applied_loads:
        return
    if (
        load_nr is not None
        and load_nr < max(applied_loads, default=load_nr)
        and rows.isEmpty()
    ):
        return
    table.require_in_order(load_nr)
    rows = conform_to_schema(rows, feed.schema)
    if feed.cursor and table.exists():
        rows = changed_since(rows, table.read(), feed.cursor)
    merge_staged(warehouse, feed, rows, load_nr)


def merge_staged(
    warehouse: Warehouse, feed: Feed, rows: DataFrame, load_nr: int | None = None
) -> None:
    """Upsert rows into a staging table and log the changed keys for any incremental marts."""
    table = staged_table(warehouse, feed)
    if has_bookmarks(warehouse):
        replaced = semi_join_with_key_filter(table.read(), rows, table.keys)
        log_changed_keys(warehouse, feed, rows.unionByName(replaced))
    table.merge(rows, load_nr)


def stage_all(
    warehouse: Warehouse, sources: Sequence[DataFrame], load_nr: int | None
) -> None:
    """Stage one batch of all four feeds concurrently."""
    loads = zip(FEEDS, sources, strict=True)
    run_concurrently(
        warehouse.spark, [partial(stage, warehouse, *load, load_nr) for load in loads]
    )


def catch_up(warehouse: Warehouse, data_dir: str, feed: Feed) -> DataFrame:
    """Stage a feed's pending batches in order and return the staging table's contents."""
    for etl_nr, (batch,) in iter_loads(warehouse.spark, data_dir, [feed]):
        stage(warehouse, feed, batch, etl_nr)
    return staged_table(warehouse, feed).read()


def catch_up_all(
    warehouse: Warehouse, data_dir: str, feeds: Sequence[Feed] = FEEDS
) -> list[DataFrame]:
    """Stage pending batches for several feeds concurrently and return each feed's staged rows."""
    return run_concurrently(
        warehouse.spark, [partial(catch_up, warehouse, data_dir, f) for f in feeds]
    )


class LatestVersionTable:
    """A staging table that holds only the latest version per key, regardless of arrival order."""

    def __init__(self, warehouse: Warehouse, feed: Feed, name: str):
        self.table = warehouse.table(name, feed.schema, [feed.key])
        self.quarantine = warehouse.table(f"{name}_quarantine", feed.schema)

    def load(self, rows: DataFrame, load_nr: int | None = None) -> None:
        """Upsert the latest version of each key and quarantine rows with a null key."""
        keys = self.table.keys
        rows = conform_to_schema(rows, self.table.schema)
        self.quarantine.append(rows.where(~all_not_null(*keys)), load_nr)
        if self.table.has_load(load_nr):
            return
        valid = rows.where(all_not_null(*keys))
        versions = semi_join_with_key_filter(
            self.table.read(), valid, keys
        ).unionByName(valid)
        with working_copies(self.table.spark, "newest-versions") as persist:
            self.table.merge(
                persist(get_max_row_per_key(versions, keys, ["updated_ts"])), load_nr
            )


def stage_customers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage customers incrementally by change cursor, upserting on the customer id."""
    return catch_up(Warehouse(spark, warehouse_dir), data_dir, CUSTOMERS)


def stage_orders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage orders incrementally by change cursor, upserting on the order id."""
    return catch_up(Warehouse(spark, warehouse_dir), data_dir, ORDERS)


def stage_order_items(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage order items by change cursor, upserting on item id so items can move between orders."""
    return catch_up(Warehouse(spark, warehouse_dir), data_dir, ITEMS)


def stage_payments(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert payments with no cursor: late rows load, and later batches overwrite matching keys."""
    return catch_up(Warehouse(spark, warehouse_dir), data_dir, PAYMENTS)


def recover_late_rows(warehouse: Warehouse, feed: Feed, delta: DataFrame) -> DataFrame:
    """Upsert and return each key's latest delta row if it is newer than the staged rows.

    A key missing from staging gets its latest version, even if its cursor value is null.
    """
    table = staged_table(warehouse, feed)
    candidates = conform_to_schema(delta, feed.schema).where(all_not_null(feed.key))
    staged = semi_join_with_key_filter(table.read(), candidates, table.keys)
    watermarks = staged.groupBy(feed.key).agg(F.max(feed.cursor).alias("staged_ts"))
    latest = get_max_row_per_key(candidates, table.keys, [feed.cursor])
    is_up_to_date = equal_null("staged_ts", greatest("staged_ts", feed.cursor))
    late_rows = lookup_join(
        latest, watermarks, table.keys, "left_anti", condition=is_up_to_date
    )
    recovered = materialize(late_rows, "late-rows")
    merge_staged(warehouse, feed, recovered)
    return recovered


def stage_late_changes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage all batches, backfill late changes skipped by the cursors, and return their keys."""
    warehouse = Warehouse(spark, warehouse_dir)

    def backfill_feed(feed: Feed) -> DataFrame:
        catch_up(warehouse, data_dir, feed)
        recovered = recover_late_rows(
            warehouse, feed, feed.read_deliveries(spark, data_dir)
        )
        key = col(feed.key).alias("record_key")
        return recovered.select(lit(feed.name).alias("feed_nm"), key, feed.cursor)

    return union_all(
        run_concurrently(spark, [partial(backfill_feed, feed) for feed in CURSOR_FEEDS])
    )


def stage_items_latest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the latest version of each item, handling late-arriving and duplicate rows."""
    latest = LatestVersionTable(
        Warehouse(spark, warehouse_dir), ITEMS, "stg_order_item_latest"
    )
    for etl_nr, (batch,) in iter_loads(spark, data_dir, [ITEMS]):
        latest.load(batch, etl_nr)
    return latest.table.read()
