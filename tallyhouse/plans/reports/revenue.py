"""Revenue reports by period, country, value segment and product."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    col,
    count,
    count_distinct,
    desc,
    grouping_id,
    isnull,
    lag,
    lit,
    row_number,
    when,
)

from tallyhouse.batch import INITIAL_LOAD_BATCH
from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.dates import days_between, month_start
from tallyhouse.functions.labels import (
    REVENUE_LOST,
    REVENUE_PENDING,
    REVENUE_REALIZED,
    revenue_status,
)
from tallyhouse.functions.totals import sum_money, sum_quantity
from tallyhouse.plans.loads.marts import order_totals
from tallyhouse.sources.inputs import Feeds, read_feeds, read_stored_fact

# The inclusive upper bound of each age band, in days.
AGE_BANDS = (7, 30, 90)


def _order_revenue(feeds: Feeds, order_columns: Sequence[str]) -> DataFrame:
    totals = order_totals(feeds, ["order_status", *order_columns], ["country_code"])
    return totals.withColumn(
        "revenue_status", revenue_status("order_status", "payment_status")
    )


def _sum_amount_where(condition: Column) -> Column:
    return sum_money(when(condition, col("total_amount")), 22)


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report realized, pending and lost revenue by month, country and channel, with subtotals.

    ``depth`` is the number of dimensions in use, so 0 marks the grand total.
    """
    dimensions = ["order_month", "country_code", "channel"]
    status_totals = (
        _order_revenue(read_feeds(spark, data_dir), ["order_date", "channel"])
        .withColumn("order_month", month_start("order_date"))
        .groupBy(*dimensions, "revenue_status")
        .agg(
            F.sum("row_cnt").alias("row_cnt"),
            F.sum("total_amount").alias("total_amount"),
        )
    )
    status = col("revenue_status")
    rollup = status_totals.rollup(dimensions).agg(
        (len(dimensions) - bit_count(grouping_id())).alias("depth"),
        F.sum("row_cnt").alias("row_cnt"),
        _sum_amount_where(status == REVENUE_REALIZED).alias("realized_amount"),
        _sum_amount_where(status == REVENUE_PENDING).alias("pending_amount"),
        _sum_amount_where(status == REVENUE_LOST).alias("lost_amount"),
    )
    return rollup.select("depth", *rollup.drop("depth").columns)


def pending_revenue_aging(
    spark: SparkSession, data_dir: str, run_date: date = INITIAL_LOAD_BATCH.run_date
) -> DataFrame:
    """Report pending revenue by country and age band as of the run date."""
    orders = _order_revenue(read_feeds(spark, data_dir), ["order_date"])
    age_days = days_between("order_date", lit(run_date))
    band = when(age_days.isNull(), "UNKNOWN")
    for max_days in AGE_BANDS:
        band = band.when(age_days <= max_days, f"UP_TO_{max_days}")
    return (
        orders.where(col("revenue_status") == REVENUE_PENDING)
        .groupBy(
            "country_code", band.otherwise(f"OVER_{AGE_BANDS[-1]}").alias("age_band")
        )
        .agg(
            count_distinct("order_id").alias("order_cnt"),
            count_distinct("customer_id").alias("customer_cnt"),
            sum_money("total_amount", 22).alias("pending_amount"),
            _sum_amount_where(isnull("payment_status")).alias("no_payment_amount"),
        )
    )


def value_segment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each value segment's row share and month-over-month amount change by channel."""
    segment_totals = (
        read_stored_fact(spark, data_dir)
        .where(all_not_null("order_date"))
        .groupBy(
            month_start("order_date").alias("order_month"),
            "channel",
            "order_value_segment",
        )
        .agg(
            count("*").alias("row_cnt"),
            sum_money("line_item_amount", 22).alias("line_amount"),
        )
    )
    channel_month_window = Window.partitionBy("order_month", "channel")
    segment_window = Window.partitionBy("channel", "order_value_segment").orderBy(
        "order_month"
    )
    is_consecutive_month = lag("order_month").over(segment_window) == add_months(
        "order_month", -1
    )
    amount_change = col("line_amount") - lag("line_amount").over(segment_window)
    return segment_totals.withColumns(
        {
            "row_share": col("row_cnt") / F.sum("row_cnt").over(channel_month_window),
            "amount_change": when(is_consecutive_month, amount_change),
        }
    )


def top_products(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Rank the products with the most realized revenue in each country and month.

    Spark also applies the rank limit before the window's shuffle, so even for a skewed country
    only each task's top rows are shuffled to a single partition.
    """
    is_realized = col("revenue_impact_status") == REVENUE_REALIZED
    products = (
        read_stored_fact(spark, data_dir)
        .where(is_realized & all_not_null("product_code", "order_date"))
        .groupBy(
            month_start("order_date").alias("order_month"),
            "country_code",
            "product_code",
        )
        .agg(
            sum_money("line_item_amount", 22).alias("realized_amount"),
            sum_quantity("quantity").alias("total_qty"),
            count_distinct("order_id").alias("order_cnt"),
        )
    )
    partition_keys = ["order_month", "country_code"]
    rank_window = Window.partitionBy(partition_keys).orderBy(
        desc("realized_amount"), "product_code"
    )
    rank = row_number().over(rank_window).alias("product_rank")
    ranked = products.select(
        *partition_keys, rank, *products.drop(*partition_keys).columns
    )
    return ranked.where(col("product_rank") <= top)
