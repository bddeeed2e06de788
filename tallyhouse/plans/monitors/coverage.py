"""Reconciliation checks for items, payments and deliveries."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, when

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.labels import PAYMENT_COMPLETED
from tallyhouse.functions.money import gross_amount
from tallyhouse.functions.totals import sum_counts, sum_money
from tallyhouse.operators.joins import lookup_join, union_all, anti_join
from tallyhouse.operators.ordered import SlicedWindow, lag_value
from tallyhouse.sources.inputs import (
    FEEDS,
    ITEMS,
    PAYMENTS,
    read_audit_headers,
    read_feeds,
)


def join_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the items the mart joins drop, keep once or fan out, using only match counts."""
    customers, orders, items, payments = read_feeds(spark, data_dir)
    customer_counts = customers.groupBy("customer_id").agg(count("*").alias("accounts"))
    order_matches = lookup_join(
        orders.where(all_not_null("order_id")), customer_counts, ["customer_id"], "left"
    )
    one = lit(1)
    combined = union_all(
        [
            order_matches.select("order_id", "accounts", one.alias("order")),
            items.select("order_id", "amount", one.alias("item")),
            payments.select("order_id", one.alias("payment")),
        ]
    )
    per_order = combined.groupBy("order_id").agg(
        count("order").alias("order_rows"),
        sum_counts("accounts").alias("buyer_rows"),
        count("payment").alias("payment_rows"),
        count("item").alias("item_rows"),
        F.sum("amount").alias("amount"),
    )
    fan_out = col("buyer_rows") * greatest("payment_rows", one)
    join_outcome = (
        when(col("order_rows") == 0, "NO_ORDER")
        .when(col("buyer_rows") == 0, "NO_CUSTOMER")
        .when(col("payment_rows") == 0, "NO_PAYMENT")
        .when(fan_out > 1, "MULTIPLIED")
        .otherwise("ONCE")
    )
    return (
        per_order.where(col("item_rows") > 0)
        .groupBy(join_outcome.alias("fate"))
        .agg(
            F.sum("item_rows").alias("item_cnt"),
            sum_money("amount", 32).alias("item_amount"),
            F.sum(col("item_rows") * fan_out).alias("fact_row_cnt"),
            sum_money(col("amount") * fan_out, 32).alias("fact_amount"),
        )
    )


def payment_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's amount due with its amount paid. Duplicate rows count once."""
    items = ITEMS.read(spark, data_dir).distinct()
    payments = PAYMENTS.read(spark, data_dir).where(
        col("payment_status") == PAYMENT_COMPLETED
    )
    entries = union_all(
        [
            items.select(
                "order_id", gross_amount("amount").alias("due"), lit(1).alias("item")
            ),
            payments.distinct().select(
                "order_id", "payment_amount", lit(1).alias("payment")
            ),
        ]
    )
    orders = (
        entries.where(all_not_null("order_id"))
        .groupBy("order_id")
        .agg(
            sum_money("due", 24).alias("due_amount"),
            sum_money("payment_amount", 22).alias("paid_amount"),
            count("payment").alias("payment_cnt"),
            count("item").alias("item_cnt"),
        )
    )
    balance = col("due_amount") - col("paid_amount")
    status = (
        when(col("item_cnt") == 0, "NO_ITEMS")
        .when(balance == 0, "SETTLED")
        .when(col("payment_cnt") == 0, "UNPAID")
        .when(balance > 0, "UNDERPAID")
        .otherwise("OVERPAID")
    )
    return orders.withColumns({"balance": balance, "status": status}).drop("item_cnt")


def double_charge_check(
    spark: SparkSession, data_dir: str, within: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Find completed payments that repeat the order, mode and amount of one made shortly before."""
    match_keys = ["order_id", "payment_mode", "payment_amount"]
    sort_keys = ["payment_ts", "payment_id"]
    is_completed = col("payment_status") == PAYMENT_COMPLETED
    # Deduplicate so that duplicate rows or multiple versions of a payment count as one charge.
    charges = (
        PAYMENTS.read(spark, data_dir)
        .where(
            is_completed
            & all_not_null("order_id", *sort_keys)
            & (col("payment_amount") > 0)
        )
        .groupBy(*match_keys, "payment_id")
        .agg(F.min("payment_ts").alias("payment_ts"))
    )
    with_previous = SlicedWindow.of(charges, match_keys, sort_keys).scan(
        earlier_id=lag_value("payment_id"), earlier_ts=lag_value("payment_ts")
    )
    return with_previous.rows.where(col("payment_ts") - col("earlier_ts") <= within)


def unseen_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the deliveries that have no audit header, with their row counts per feed."""
    deliveries = union_all(
        feed.read_deliveries(spark, data_dir).select(
            "etl_nr", lit(feed.name).alias("feed_nm")
        )
        for feed in FEEDS
    )
    row_counts = deliveries.groupBy("etl_nr", "feed_nm").agg(
        count("*").alias("row_cnt")
    )
    return anti_join(row_counts, read_audit_headers(spark, data_dir), ["etl_nr"])
