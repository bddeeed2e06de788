"""Order processing time and status transition reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.dates import days_between, seconds_elapsed
from tallyhouse.functions.labels import ORDER_DELIVERED
from tallyhouse.operators.ordered import lag_value
from tallyhouse.operators.salting import skew_aware_join
from tallyhouse.operators.temporal import state_changes
from tallyhouse.sources.inputs import CUSTOMERS, ORDERS

_SECONDS_PER_HOUR = 3600


def processing_days_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cumulative share of delivered orders by processing days, country and channel."""
    is_delivered = col("order_status") == ORDER_DELIVERED
    orders = (
        ORDERS.read(spark, data_dir)
        .where(is_delivered & all_not_null("order_id", "created_ts", "updated_ts"))
        .withColumn("processing_days", days_between("created_ts", "updated_ts"))
        .select("customer_id", "order_id", "channel", "processing_days")
    )
    countries = (
        CUSTOMERS.read(spark, data_dir).select("customer_id", "country_code").distinct()
    )
    histogram = (
        skew_aware_join([orders, countries], "customer_id")
        .groupBy("country_code", "channel", "processing_days")
        .agg(count_distinct("order_id").alias("order_cnt"))
    )
    # Each window partition has one row per day count, so the date range bounds its size.
    group_window = Window.partitionBy("country_code", "channel")
    cumulative_count = F.sum("order_cnt").over(group_window.orderBy("processing_days"))
    return histogram.withColumn(
        "within_share", cumulative_count / F.sum("order_cnt").over(group_window)
    )


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order status transitions across deliveries, with hours spent in the prior status."""
    versions = ORDERS.read_versions(spark, data_dir).where(all_not_null("order_status"))
    status_changes = state_changes(
        versions, ["order_id"], "updated_ts", ["order_status"]
    )
    transitions = status_changes.scan(since=lag_value("updated_ts")).rows.where(
        all_not_null("since")
    )
    seconds = seconds_elapsed("since", "updated_ts")
    return transitions.groupBy(
        col("state_before.order_status").alias("from_status"),
        col("order_status").alias("to_status"),
    ).agg(
        count("*").alias("transition_cnt"),
        count_distinct("order_id").alias("order_cnt"),
        (F.sum(seconds).cast("double") / count("*") / _SECONDS_PER_HOUR).alias(
            "mean_hours"
        ),
        (F.max(seconds).cast("double") / _SECONDS_PER_HOUR).alias("max_hours"),
    )
