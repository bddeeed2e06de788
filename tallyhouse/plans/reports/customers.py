"""Customer value and cohort retention reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.dates import month_index, month_start
from tallyhouse.functions.labels import ORDER_CANCELLED, PAYMENT_COMPLETED
from tallyhouse.functions.totals import sum_money
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import SlicedWindow, row_number, running_sum
from tallyhouse.plans.loads.marts import item_sums
from tallyhouse.sources.inputs import CUSTOMERS, ITEMS, ORDERS, PAYMENTS
from tallyhouse.sources.scratch import materialize


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by realized revenue, with a running total to show revenue concentration.

    An order counts once, however many rows or payments it has.
    """
    payments = PAYMENTS.read(spark, data_dir)
    paid_order_ids = payments.where(col("payment_status") == PAYMENT_COMPLETED).select(
        "order_id"
    )
    paid_order_totals = item_sums(ITEMS.read(spark, data_dir)).join(
        paid_order_ids.distinct(), "order_id"
    )
    orders = (
        ORDERS.read(spark, data_dir)
        .where(all_not_null("order_id", "customer_id"))
        .groupBy("customer_id", "order_id")
        .agg(
            F.max(col("order_status").eqNullSafe(ORDER_CANCELLED)).alias("cancelled"),
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
        )
    )
    realized_amount = when(~col("cancelled"), col("item_sum"))
    customers = (
        lookup_join(orders, paid_order_totals, ["order_id"], "left")
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_cnt"),
            F.min("first_date").alias("first_order_date"),
            F.max("last_date").alias("last_order_date"),
            sum_money(realized_amount, 32).alias("realized_amount"),
        )
    )
    with_sort_key = materialize(customers, "customers").withColumn(
        "negated", -col("realized_amount")
    )
    ranked = SlicedWindow.of(with_sort_key, [], ["negated", "customer_id"]).scan(
        value_rank=row_number(), running_amount=running_sum("realized_amount")
    )
    return ranked.rows.drop("negated")


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each monthly signup cohort ordering in that month and each later one."""
    customer_cohorts = (
        CUSTOMERS.read(spark, data_dir)
        .where(all_not_null("customer_id", "created_ts"))
        .groupBy("customer_id")
        .agg(month_start(F.min("created_ts")).alias("cohort_month"))
    )
    is_cancelled = col("order_status").eqNullSafe(ORDER_CANCELLED)
    active_months = (
        ORDERS.read(spark, data_dir)
        .where(all_not_null("customer_id", "created_ts") & ~is_cancelled)
        .select("customer_id", month_start("created_ts").alias("month"))
        .distinct()
    )
    month_offset = month_index("month") - month_index("cohort_month")
    active_counts = (
        active_months.join(customer_cohorts, "customer_id")
        .where(month_offset >= 0)
        .groupBy("cohort_month", month_offset.alias("month_offset"))
        .agg(count("*").alias("active_cnt"))
    )
    cohort_sizes = customer_cohorts.groupBy("cohort_month").agg(
        count("*").alias("cohort_size")
    )
    retention = (col("active_cnt") / col("cohort_size")).alias("retention")
    return active_counts.join(cohort_sizes, "cohort_month").select(
        "cohort_month", "month_offset", "cohort_size", "active_cnt", retention
    )
