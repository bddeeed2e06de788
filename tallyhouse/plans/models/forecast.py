"""Daily order volume forecasting."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    explode,
    greatest,
    lit,
    percentile,
    regr_intercept,
    regr_slope,
    sequence,
    sqrt,
    try_divide,
    weekday,
    when,
)

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.dates import to_calendar_date, days_between
from tallyhouse.sources.inputs import ORDERS

# A day is an outlier if it deviates from its weekday's median by more than this fraction of the
# median plus this many standard deviations of Poisson noise.
_OUTLIER_SHARE = 0.25
_OUTLIER_SIGMAS = 3


def daily_orders(orders: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Count distinct orders per channel and ``day`` in the date range, filling gaps with 0."""
    counts = (
        orders.withColumn("day", to_calendar_date("created_ts"))
        .where(
            all_not_null("order_id", "channel")
            & col("day").between(first_day, last_day)
        )
        .groupBy("channel", "day")
        .agg(count_distinct("order_id").alias("actual_cnt"))
    )
    days = explode(sequence(lit(first_day), lit(last_day))).alias("day")
    date_spine = counts.select("channel").distinct().select("channel", days)
    return date_spine.join(counts, ["channel", "day"], "left").fillna(0, ["actual_cnt"])


def forecast_days(daily_counts: DataFrame, last_known_day: date) -> DataFrame:
    """Return days after ``last_known_day`` with ``forecast_cnt``: weekday level times linear trend.

    Outliers such as outages and promotions are excluded from the fit. Channels with no orders in
    the training period get no forecast. Each window partition holds at most one row per day.
    """
    channel_window = Window.partitionBy("channel")
    weekday_window = Window.partitionBy("channel", weekday("day"))
    observed = col("known")
    median = col("usual")
    level = col("level")
    day_offset = days_between(lit(last_known_day), "day")

    tolerance = _OUTLIER_SHARE * median + _OUTLIER_SIGMAS * sqrt(median + 1)
    inlier_volume = when(F.abs(observed - median) <= tolerance, observed)
    deseasonalised = try_divide(inlier_volume, level)
    slope = regr_slope(deseasonalised, day_offset).over(channel_window)
    trend = (
        regr_intercept(deseasonalised, day_offset).over(channel_window)
        + slope * day_offset
    )
    fitted = (
        daily_counts.withColumn("known", when(day_offset <= 0, col("actual_cnt")))
        .withColumn("usual", percentile(observed, 0.5).over(weekday_window))
        .withColumn("level", avg(inlier_volume).over(weekday_window))
        .withColumns(
            {
                "forecast_cnt": greatest(level * coalesce(trend, lit(1.0)), lit(0.0)),
                "known_orders": F.sum(observed).over(channel_window),
            }
        )
    )
    forecast = fitted.where((day_offset > 0) & (col("known_orders") > 0))
    return forecast.select(*daily_counts.columns, "forecast_cnt")


def order_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 1, 1),
    last_known_day: date = date(2025, 8, 3),
    horizon_days: int = 28,
) -> DataFrame:
    """Return forecast and actual daily order counts per channel over the forecast horizon."""
    last_day = last_known_day + timedelta(days=horizon_days)
    daily_counts = daily_orders(ORDERS.read(spark, data_dir), first_day, last_day)
    return forecast_days(daily_counts, last_known_day).withColumnRenamed(
        "day", "forecast_dt"
    )
