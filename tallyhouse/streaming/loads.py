"""Incremental loads of staging tables, the fact table and product totals from change streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DecimalType

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.money import FLAT_GROSS, US_FAULT, GrossRule
from tallyhouse.functions.totals import sum_money, widen_to_decimal
from tallyhouse.operators.incremental import get_max_row_per_key, net_changes
from tallyhouse.operators.joins import semi_join, anti_join
from tallyhouse.operators.salting import skew_aware_join
from tallyhouse.plans.loads.marts import derive_fact_columns, join_order_lines
from tallyhouse.plans.loads.staging import catch_up_all
from tallyhouse.sources.inputs import CUSTOMERS, ITEMS, ORDERS, PAYMENTS, Feed
from tallyhouse.sources.schemas import BIGINT, FACT, TEXT, conform_to_schema, schema_of
from tallyhouse.sources.scratch import cached
from tallyhouse.sources.tables import Warehouse
from tallyhouse.streaming.runner import (
    INITIAL_LOAD_NR,
    run_available_now,
    create_batch_writer,
    stream_deliveries,
)
from tallyhouse.streaming.state import BucketedStore


class LatestVersions:
    """Track a feed's latest version per key, storing only those that supersede the current one."""

    def __init__(self, warehouse: Warehouse, name: str, feed: Feed):
        self.feed = feed
        self.versions = BucketedStore(warehouse, name, feed.key, feed.schema)

    def start_from(self, snapshot_df: DataFrame) -> None:
        """Load the initial snapshot if it has not been loaded yet."""
        self.versions.append(self._newest(snapshot_df), INITIAL_LOAD_NR)

    def changes(self, batch_df: DataFrame) -> DataFrame:
        """Return new latest versions with ``change_cnt`` 1 and superseded versions with -1."""
        current_df = self._newest(self.versions.matching(batch_df))
        incoming_df = conform_to_schema(batch_df, self.feed.schema)
        return net_changes(
            current_df, self._newest(current_df.unionByName(incoming_df))
        )

    def apply(self, changes: DataFrame, load_nr: int) -> None:
        """Append the new versions in ``changes``, ignoring retractions."""
        self.versions.append(changes.where(col("change_cnt") > 0), load_nr)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self.versions.table.read())

    def _newest(self, df: DataFrame) -> DataFrame:
        valid_df = conform_to_schema(df, self.feed.schema).where(
            all_not_null(self.feed.key)
        )
        return get_max_row_per_key(valid_df, [self.feed.key], ["updated_ts"])


class OrderStaging:
    """Stage the latest version of each order and quarantine rows with a null order ID."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.orders = LatestVersions(warehouse, "stg_order_latest", ORDERS)
        self.quarantine = warehouse.table("stg_order_latest_quarantine", ORDERS.schema)

    def start_from(self, orders: DataFrame) -> None:
        """Load the initial snapshot if it has not been loaded yet."""
        self.orders.start_from(orders)
        self.quarantine.append(orders.where(isnull(ORDERS.key)), INITIAL_LOAD_NR)

    def writers(self, changes: DataFrame) -> list[DataStreamWriter]:
        """Return writers that upsert each micro-batch of order changes."""
        return [
            create_batch_writer(changes, self.warehouse, "order_staging", self._load)
        ]

    def _load(self, orders: DataFrame, load_nr: int) -> None:
        self.orders.apply(self.orders.changes(orders), load_nr)
        self.quarantine.append(orders.where(isnull(ORDERS.key)), load_nr)


def stream_stage_orders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply a change stream to the staged orders, keeping the latest version of each."""
    job = OrderStaging(Warehouse(spark, warehouse_dir))
    job.start_from(ORDERS.read(spark, data_dir))
    run_available_now(job.writers(stream_deliveries(job.warehouse, data_dir, ORDERS)))
    return job.orders.read()


class StreamingFactLoader:
    """Build fact rows by joining streaming items to static orders, customers and payments.

    The static inputs are joined and materialized once, and rejoined on restart only if their files
    have changed. Each micro-batch looks up the orders it references.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        orders: DataFrame,
        customers: DataFrame,
        payments: DataFrame,
        rule: GrossRule = FLAT_GROSS,
    ):
        self.warehouse = warehouse
        self.rule = rule
        self.headers = BucketedStore(warehouse, "order_headers", "order_id")
        self.headers.derive(self._headers, customers, orders, payments)
        lineage_schema = schema_of(item_id=BIGINT, etl_nr=BIGINT)
        self.fact = warehouse.table(
            "fct_order_streamed", schema_of(*lineage_schema, *FACT)
        )
        self.unmatched = warehouse.table("items_unmatched", ITEMS.delivery_schema)

    def writers(self, items: DataFrame) -> list[DataStreamWriter]:
        """Return writers that append fact rows and quarantine items with no order or customer."""
        return [create_batch_writer(items, self.warehouse, "streamed_fact", self._load)]

    @staticmethod
    def _headers(
        customers: DataFrame, orders: DataFrame, payments: DataFrame
    ) -> DataFrame:
        return join_order_lines(customers, orders, payments=payments)

    def _load(self, items: DataFrame, load_nr: int) -> None:
        with cached(self.headers.matching(items)) as headers:
            order_lines = skew_aware_join([headers, items], "order_id")
            self.fact.append(derive_fact_columns(order_lines, self.rule), load_nr)
            self.unmatched.append(anti_join(items, headers, ["order_id"]), load_nr)


def stream_order_fact(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    rule: GrossRule = US_FAULT,
) -> DataFrame:
    """Build fact rows by joining the order item stream to the other staged feeds."""
    warehouse = Warehouse(spark, warehouse_dir)
    staged_dfs = catch_up_all(warehouse, data_dir, [ORDERS, CUSTOMERS, PAYMENTS])
    job = StreamingFactLoader(warehouse, *staged_dfs, rule)
    run_available_now(job.writers(stream_deliveries(warehouse, data_dir, ITEMS)))
    return job.fact.read()


class ProductTotals:
    """Aggregate quantity and amount per product over the latest version of each item.

    Each micro-batch adds new item versions and retracts the versions they supersede, so the
    totals never need a full recomputation.
    """

    _TOTALS = schema_of(
        product_code=TEXT,
        item_cnt=BIGINT,
        total_qty=DecimalType(32, 0),
        total_amount=DecimalType(22, 2),
    )

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.items = LatestVersions(warehouse, "product_totals_items", ITEMS)
        self.totals = warehouse.table(
            "product_totals", self._TOTALS, ["product_code"], True
        )

    def start_from(self, items: DataFrame) -> None:
        """Load the initial snapshot if it has not been loaded yet."""
        self.items.start_from(items)
        initial_changes = self.items.read().withColumn("change_cnt", lit(1))
        self.totals.replace(
            self._summed(self._contributions(initial_changes)), INITIAL_LOAD_NR
        )

    def writers(self, changes: DataFrame) -> list[DataStreamWriter]:
        """Return writers that update the totals for each micro-batch of item changes."""
        return [
            create_batch_writer(changes, self.warehouse, "product_totals", self._load)
        ]

    def read(self) -> DataFrame:
        """Return the totals for products with at least one item."""
        return self.totals.read().withColumn("total_qty", col("total_qty").cast("long"))

    def _load(self, items: DataFrame, load_nr: int) -> None:
        with cached(self.items.changes(items)) as changes:
            previous_totals = semi_join(
                self.totals.read(), changes, self.totals.keys, nulls_match=True
            )
            with cached(
                self._summed(previous_totals.union(self._contributions(changes)))
            ) as totals:
                # Commit the totals first: a retry needs the old versions to compute retractions.
                self.totals.merge(
                    totals.where(col("item_cnt") > 0), load_nr, delete=totals
                )
            self.items.apply(changes, load_nr)

    @staticmethod
    def _contributions(changes: DataFrame) -> DataFrame:
        sign = col("change_cnt").cast("byte")
        return changes.select(
            "product_code",
            sign.alias("item_cnt"),
            (widen_to_decimal("quantity") * sign).alias("total_qty"),
            (col("amount") * sign).alias("total_amount"),
        )

    @staticmethod
    def _summed(contributions: DataFrame) -> DataFrame:
        return contributions.groupBy("product_code").agg(
            F.sum("item_cnt").alias("item_cnt"),
            coalesce(F.sum("total_qty"), lit(0)).alias("total_qty"),
            sum_money("total_amount", 22).alias("total_amount"),
        )


def stream_product_totals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain per-product totals from a stream of item changes, including corrections."""
    job = ProductTotals(Warehouse(spark, warehouse_dir))
    job.start_from(ITEMS.read(spark, data_dir))
    run_available_now(job.writers(stream_deliveries(job.warehouse, data_dir, ITEMS)))
    return job.read()
