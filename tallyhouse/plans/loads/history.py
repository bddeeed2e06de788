"""Customer dimension history (SCD Type 2) and point-in-time lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.temporal import as_of_join, validity_intervals
from tallyhouse.sources.inputs import CUSTOMERS, ORDERS
from tallyhouse.sources.tables import Warehouse

TRACKED_ATTRIBUTES = ("customer_name", "email_id", "country_code", "customer_status")


def customer_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the SCD Type 2 customer history: one row per version, with its validity interval."""
    versions = CUSTOMERS.read_versions(spark, data_dir)
    history = validity_intervals(
        versions, ["customer_id"], "updated_ts", TRACKED_ATTRIBUTES
    )
    return Warehouse(spark, warehouse_dir).table("dim_customer_history").store(history)


def order_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its customer's country and status as of the order's creation time."""
    orders = ORDERS.read_versions(spark, data_dir).select(
        "order_id", "customer_id", "created_ts"
    )
    customers = (
        CUSTOMERS.read_versions(spark, data_dir)
        .select("customer_id", "updated_ts", "country_code", "customer_status")
        .withColumnRenamed("updated_ts", "customer_updated_ts")
    )
    return as_of_join(
        orders.distinct(),
        customers,
        ["customer_id"],
        "created_ts",
        "customer_updated_ts",
    )
