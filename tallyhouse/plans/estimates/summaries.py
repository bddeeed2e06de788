"""Sketch- and bitmap-based queries that avoid the full-table shuffle of their exact equivalents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
)

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.dates import minutes_between, month_start
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.salting import skew_aware_join
from tallyhouse.operators.sketches import (
    bitmap_difference,
    heavy_hitters,
    build_id_bitmap,
    filter_by_bitmap,
)
from tallyhouse.sources.inputs import ITEMS, ORDERS, PAYMENTS
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Warehouse

# 2^13 registers: at most 8 KB per sketch, for a standard error of about 1.15%.
SKETCH_BITS = 13

PERCENTILES = (25, 50, 75, 95, 99)
# A percentile's rank error is at most the group size divided by this value.
PERCENTILE_ACCURACY = 2000


def monthly_buyer_sketches(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute exact line counts and HLL sketches of buyers and orders per product and month."""
    lines = items.where(all_not_null("product_code")).select("order_id", "product_code")
    return (
        skew_aware_join(
            [lines, orders.select("order_id", "customer_id", "order_date")], "order_id"
        )
        .groupBy("product_code", month_start("order_date").alias("order_month"))
        .agg(
            count("*").alias("pair_cnt"),
            hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers"),
            hll_sketch_agg("order_id", SKETCH_BITS).alias("orders"),
        )
    )


def merge_buyer_sketches(sketches: DataFrame) -> DataFrame:
    """Merge the given monthly sketches to estimate distinct buyers and orders per product."""

    def estimate_distinct(column: str) -> Column:
        return hll_sketch_estimate(hll_union_agg(column))

    return sketches.groupBy("product_code").agg(
        F.sum("pair_cnt").alias("pair_cnt"),
        estimate_distinct("buyers").alias("buyer_estimate"),
        estimate_distinct("orders").alias("order_estimate"),
    )


def approx_product_buyers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store monthly sketches and use them to estimate distinct buyers and orders per product."""
    sketches = monthly_buyer_sketches(
        ORDERS.read(spark, data_dir), ITEMS.read(spark, data_dir)
    )
    stored = (
        Warehouse(spark, warehouse_dir).table("product_month_sketches").store(sketches)
    )
    return merge_buyer_sketches(stored)


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order-to-payment latency percentiles in minutes, by month and payment mode."""
    orders = ORDERS.read(spark, data_dir).select("order_id", "created_ts")
    payments = PAYMENTS.read(spark, data_dir).select(
        "order_id", "payment_mode", "payment_ts"
    )
    join_inputs = [
        orders.where(all_not_null("created_ts")),
        payments.where(all_not_null("payment_ts")),
    ]
    latencies = percentile_approx(
        minutes_between("created_ts", "payment_ts"),
        [percentile / 100 for percentile in PERCENTILES],
        PERCENTILE_ACCURACY,
    )
    stats = (
        skew_aware_join(join_inputs, "order_id")
        .groupBy(month_start("created_ts").alias("order_month"), "payment_mode")
        .agg(count("*").alias("pair_cnt"), latencies.alias("latencies"))
    )
    percentile_map = map_from_arrays(lit(list(PERCENTILES)), "latencies")
    exploded = stats.select(
        "*", explode(percentile_map).alias("percentile", "latency_minutes")
    )
    return exploded.select(
        "order_month", "payment_mode", "percentile", "pair_cnt", "latency_minutes"
    )


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.004
) -> DataFrame:
    """Find heavy-hitter products and customers in the feeds, with approximate row counts."""
    return union_all(
        heavy_hitters(feed.read(spark, data_dir), column, min_share).select(
            lit(column).alias("column_nm"),
            col("value").cast("string").alias("value_txt"),
            "row_estimate",
            "total_cnt",
        )
        for feed, column in ((ITEMS, "product_code"), (ORDERS, "customer_id"))
    )


def approx_orphan_screen(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find orphaned items and payments using a stored bitmap of order ids."""
    bitmap = build_id_bitmap(ORDERS.read(spark, data_dir), "order_id")
    stored_bitmap = (
        Warehouse(spark, warehouse_dir).table("order_id_bitmap").store(bitmap)
    )
    order_refs = union_all(
        feed.read(spark, data_dir).select(
            lit(feed.table_name).alias("table_nm"), "order_id"
        )
        for feed in (ITEMS, PAYMENTS)
    )
    # Only bitmaps are shuffled. The orphan id bitmap is normally small enough to broadcast.
    orphan_bitmap = materialize(
        bitmap_difference(build_id_bitmap(order_refs, "order_id"), stored_bitmap),
        "unknown-ids",
    )
    orphans = filter_by_bitmap(order_refs, "order_id", orphan_bitmap)
    return orphans.groupBy("table_nm", "order_id").agg(count("*").alias("row_cnt"))
