"""Readers for the input tables, each a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table's file or directory."""
    return f"{data_dir}/{name}.parquet"


def scan_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class Feed:
    """A source table, ingested as an initial snapshot followed by numbered delta deliveries."""

    name: str
    schema: StructType
    key: str
    cursor: str | None

    @property
    def table_name(self) -> str:
        """The name of the initial snapshot table."""
        return f"{self.name}_feed"

    @property
    def delivery_table_name(self) -> str:
        """The name of the table of delta deliveries."""
        return f"{self.name}_delta"

    @property
    def delivery_schema(self) -> StructType:
        """The feed's schema plus ``etl_nr``, which identifies each row's delivery."""
        return schemas.schema_of(*self.schema, etl_nr=schemas.BIGINT)

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the initial snapshot."""
        return scan_table(spark, data_dir, self.table_name, self.schema)

    def read_deliveries(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read all delta deliveries."""
        return scan_table(
            spark, data_dir, self.delivery_table_name, self.delivery_schema
        )

    def read_versions(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read every row version from the initial snapshot and all delta deliveries."""
        deliveries_df = self.read_deliveries(spark, data_dir).drop("etl_nr")
        return self.read(spark, data_dir).unionByName(deliveries_df)


CUSTOMERS = Feed("customer", schemas.CUSTOMER, key="customer_id", cursor="updated_ts")
ORDERS = Feed("order", schemas.ORDER, key="order_id", cursor="updated_ts")
ITEMS = Feed("order_item", schemas.ORDER_ITEM, key="item_id", cursor="updated_ts")
PAYMENTS = Feed("payment", schemas.PAYMENT, key="payment_id", cursor=None)

FEEDS = (CUSTOMERS, ORDERS, ITEMS, PAYMENTS)
CURSOR_FEEDS = tuple(feed for feed in FEEDS if feed.cursor)


class Feeds(NamedTuple):
    """DataFrames for the four feeds, in ``FEEDS`` order. They can come from any Spark source."""

    customers: DataFrame
    orders: DataFrame
    items: DataFrame
    payments: DataFrame


def read_feeds(spark: SparkSession, data_dir: str) -> Feeds:
    """Read the initial snapshots of all four feeds."""
    return Feeds(*(feed.read(spark, data_dir) for feed in FEEDS))


def read_catalog_feeds(spark: SparkSession, namespace: str) -> Feeds:
    """Read the four feeds from catalog tables such as ``<namespace>.customer_feed``."""
    tables = {feed: spark.table(f"{namespace}.{feed.table_name}") for feed in FEEDS}
    return Feeds(
        *(schemas.conform_to_schema(df, feed.schema) for feed, df in tables.items())
    )


def read_deliveries(spark: SparkSession, data_dir: str) -> Feeds:
    """Read the delta deliveries of all four feeds."""
    return Feeds(*(feed.read_deliveries(spark, data_dir) for feed in FEEDS))


def read_stored_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact rows written by previous loads."""
    return scan_table(spark, data_dir, "stored_fact", schemas.FACT)


def read_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the numbered text lines of the source system's extract."""
    return scan_table(spark, data_dir, "extract_lines", schemas.EXTRACT_LINE)


def read_audit_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the historical audit headers for all checks."""
    return scan_table(spark, data_dir, "audit_headers", schemas.AUDIT_HEADER)


def read_audit_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the historical audit details for all checks."""
    return scan_table(spark, data_dir, "audit_details", schemas.AUDIT_DETAIL)
