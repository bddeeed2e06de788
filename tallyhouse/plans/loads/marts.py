"""Data marts: the order-line fact table and the per-order sales summary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.dates import days_between, minutes_between
from tallyhouse.functions.keys import concat_key
from tallyhouse.functions.labels import revenue_status, value_segment
from tallyhouse.functions.money import (
    FLAT_GROSS,
    US_FAULT,
    GrossRule,
    gross_by_country,
    tax_amount,
)
from tallyhouse.functions.totals import widen_to_decimal
from tallyhouse.operators.salting import find_hot_keys, salted_join
from tallyhouse.sources.inputs import Feeds, read_feeds
from tallyhouse.sources.schemas import FACT, SALES, conform_to_schema
from tallyhouse.sources.tables import Warehouse, create_temp_view

FACT_KEY = "fct_order_sk"
FACT_MART = "int_fct_order"
SALES_MART = "int_sales_order"


def fact_key() -> Column:
    """Concatenate order id and product code into ``fct_order_sk``, a nullable, non-unique key."""
    return concat_key("order_id", "product_code").alias(FACT_KEY)


def join_order_lines(
    customers: DataFrame,
    orders: DataFrame,
    items: DataFrame | None = None,
    payments: DataFrame | None = None,
) -> DataFrame:
    """Join orders to customers and, if given, to items and payments, with one row per combination.

    Orders without a customer or items are dropped; unpaid orders are kept with null payment
    columns. Customers are joined first so that items, the largest table, is shuffled only once.
    Salting reads every input column, so callers should prune unused columns.
    """
    orders = orders.withColumnsRenamed(
        {"created_ts": "order_created_ts", "updated_ts": "order_updated_ts"}
    )
    customers = customers.select(
        [name for name in customers.columns if name in FACT.names]
    )
    hot_customers = find_hot_keys([orders, customers], "customer_id")
    customer_orders = salted_join([orders, customers], "customer_id", hot_customers)

    child_dfs = [df.drop("updated_ts") for df in (items, payments) if df is not None]
    # A heavily duplicated customer fans out its orders into hot keys, visible only after the join.
    has_fan_out = any(hot_key.table == 1 for hot_key in hot_customers)
    hot_orders = find_hot_keys(
        [customer_orders if has_fan_out else orders, *child_dfs], "order_id"
    )
    # Use a sort-merge join, as the tables are similar in size. A broadcast would save little and
    # would cap parallelism for the expensive wide rows at the largest table's file split count.
    join_inputs = [customer_orders, *(df.hint("merge") for df in child_dfs)]
    return salted_join(join_inputs, "order_id", hot_orders, payments is not None)


def fact_derivations(rule: GrossRule = FLAT_GROSS) -> dict[str, Column]:
    """Return expressions for the fact columns derived from other columns in the same row."""
    return {
        "pay_latency_minutes": minutes_between("order_created_ts", "payment_ts"),
        "tax_amount": tax_amount("line_item_amount"),
        "gross_amount": gross_by_country("line_item_amount", "country_code", rule),
        "order_value_segment": value_segment("line_item_amount"),
        "revenue_impact_status": revenue_status("order_status", "payment_status"),
        FACT_KEY: fact_key(),
    }


def derive_fact_columns(
    order_lines: DataFrame, rule: GrossRule = FLAT_GROSS
) -> DataFrame:
    """Add the fact table's measures, labels and key to joined order lines."""
    processing_days = days_between("order_created_ts", "order_updated_ts")
    return order_lines.withColumnRenamed("amount", "line_item_amount").withColumns(
        {"processing_days": processing_days, **fact_derivations(rule)}
    )


def build_fact(feeds: Feeds, rule: GrossRule = FLAT_GROSS) -> DataFrame:
    """Build the fact table with one row per order line and payment."""
    return derive_fact_columns(join_order_lines(*feeds), rule).select(FACT.names)


def aggregate_order_items(items: DataFrame) -> DataFrame:
    """Aggregate ``item_cnt``, ``item_qty`` and ``item_sum`` per order, before any join."""
    return (
        items.where(all_not_null("order_id"))
        .groupBy("order_id")
        .agg(
            count("*").alias("item_cnt"),
            F.sum(widen_to_decimal("quantity")).alias("item_qty"),
            F.sum("amount").alias("item_sum"),
        )
    )


def item_sums(items: DataFrame) -> DataFrame:
    """Compute ``item_sum`` per order before any join. It is null if all item amounts are null."""
    valid_items = items.where(all_not_null("order_id"))
    return valid_items.groupBy("order_id").agg(F.sum("amount").alias("item_sum"))


def order_totals(
    feeds: Feeds,
    order_columns: Sequence[str] = (),
    customer_columns: Sequence[str] = (),
    paid_only: bool = False,
    sums: DataFrame | None = None,
) -> DataFrame:
    """Compute the fact's ``row_cnt``, ``total_qty`` and ``total_amount`` without building it.

    The grain is order, customer, payment status and the given columns. Customers, items and
    payments are pre-aggregated so that duplicate keys cause no join fan-out. Each order's item sums
    are then multiplied by the number of rows that the fact's joins would have matched. Pass a
    precomputed ``aggregate_order_items`` result as ``sums`` to reuse it.
    """

    def count_by(df: DataFrame, alias: str, *columns: str) -> DataFrame:
        return df.groupBy(*columns).agg(count("*").alias(alias))

    orders = feeds.orders.select("order_id", "customer_id", *order_columns)
    customers = count_by(
        feeds.customers, "customer_rows", "customer_id", *customer_columns
    )
    payments = count_by(feeds.payments, "payment_rows", "order_id", "payment_status")
    sums = aggregate_order_items(feeds.items) if sums is None else sums
    order_aggs = sums.join(payments, "order_id", "inner" if paid_only else "left")

    customer_orders = salted_join(
        [orders, customers], "customer_id", find_hot_keys([orders], "customer_id")
    )
    joined = salted_join(
        [customer_orders, order_aggs], "order_id", find_hot_keys([orders], "order_id")
    )
    grain = [*orders.columns, *customer_columns, "payment_status"]
    measures = {
        "item_cnt": "row_cnt",
        "item_qty": "total_qty",
        "item_sum": "total_amount",
    }
    match_cnt = F.sum(col("customer_rows") * coalesce("payment_rows", lit(1)))
    totals = (
        (col(name) * col("matches")).alias(alias) for name, alias in measures.items()
    )
    return (
        joined.groupBy(*grain, *measures)
        .agg(match_cnt.alias("matches"))
        .select(*grain, *totals)
    )


def build_sales(
    feeds: Feeds, dedupe_payments: bool = False, sums: DataFrame | None = None
) -> DataFrame:
    """Aggregate quantity and amount per paid order and payment status.

    Two payments with the same status double an order's totals, which the sum audit is designed to
    detect. With ``dedupe_payments``, each status counts once. See ``order_totals`` for ``sums``.
    """
    if dedupe_payments:
        statuses = feeds.payments.select("order_id", "payment_status").distinct()
        feeds = feeds._replace(payments=statuses)
    totals = order_totals(
        feeds, [], ["customer_name", "country_code"], paid_only=True, sums=sums
    )
    return conform_to_schema(totals, SALES)


def order_fact(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    rule: GrossRule = US_FAULT,
) -> DataFrame:
    """Rebuild the order-line fact from the feeds and overwrite the stored table.

    The default ``rule`` deliberately injects a fault into US rows to exercise the gross audit.
    """
    mart = Warehouse(spark, warehouse_dir).table(FACT_MART, FACT)
    return mart.store(build_fact(read_feeds(spark, data_dir), rule))


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the totals per order and payment status as the temp view ``int_sales_order``."""
    return create_temp_view(build_sales(read_feeds(spark, data_dir)), SALES_MART)


def paid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item-payment pairs behind the sales totals, for debugging an incorrect total."""
    feeds = read_feeds(spark, data_dir)
    payment_columns = ["payment_id", "payment_status"]
    order_lines = join_order_lines(
        feeds.customers.select("customer_id"),
        feeds.orders.select("order_id", "customer_id"),
        feeds.items.select("order_id", "item_id", "quantity", "amount"),
        feeds.payments.select("order_id", *payment_columns, lit(True).alias("is_paid")),
    )
    paid = order_lines.where("is_paid")
    return paid.select(
        "order_id", "customer_id", "item_id", *payment_columns, "quantity", "amount"
    )
