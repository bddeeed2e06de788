"""Price outlier detection and frequent itemset mining on order items."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, size

from tallyhouse.functions.columns import all_not_null
from tallyhouse.operators.clipping import sigma_clip
from tallyhouse.operators.itemsets import find_frequent_itemsets
from tallyhouse.sources.inputs import ITEMS
from tallyhouse.sources.schemas import PRICE


def _cents_to_price(cents_col: str) -> Column:
    return (col(cents_col).cast("decimal(10,0)") / 100).cast(PRICE)


def price_outlier_clipping(
    spark: SparkSession, data_dir: str, sigmas: int = 3, max_passes: int = 10
) -> DataFrame:
    """Summarise each product's prices after sigma clipping, iterating to expose masked outliers."""
    items = ITEMS.read(spark, data_dir).where(
        all_not_null("product_code", "unit_price")
    )
    cents = (col("unit_price") * 100).cast("long")
    return sigma_clip(items, ["product_code"], cents, sigmas, max_passes).select(
        "product_code",
        "kept_cnt",
        (col("row_cnt") - col("kept_cnt")).alias("removed_cnt"),
        col("pass_cnt").alias("round_cnt"),
        _cents_to_price("low").alias("low_price"),
        _cents_to_price("high").alias("high_price"),
        (col("kept_sum").cast("double") / (col("kept_cnt") * 100)).alias("mean_price"),
    )


def frequent_product_sets(
    spark: SparkSession,
    data_dir: str,
    min_support: Fraction = Fraction(1, 500),
    min_orders: int = 3,
) -> DataFrame:
    """Find frequent itemsets of products ordered together, with no maximum itemset size."""
    items = ITEMS.read(spark, data_dir).where(col("quantity") > 0)
    return find_frequent_itemsets(
        items, "order_id", "product_code", min_support, min_orders
    ).select(
        col("items").alias("product_codes"),
        size("items").alias("set_size"),
        col("basket_cnt").alias("order_cnt"),
        "support",
    )
