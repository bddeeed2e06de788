"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tallyhouse.batch import INITIAL_LOAD_BATCH
from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.dates import days_between
from tallyhouse.functions.totals import sum_money
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.loads.marts import item_sums
from tallyhouse.sources.inputs import ITEMS, ORDERS
from tallyhouse.sources.scratch import materialize

# A standard deviation below this is treated as floating-point noise in a constant feature.
_ZERO_VARIANCE_TOLERANCE = 1e-9


def buying_habits(orders: DataFrame, items: DataFrame, run_date: date) -> DataFrame:
    """Compute RFM metrics per customer: days since the last order, order count and total spend."""
    deduplicated_orders = (
        orders.where(all_not_null("order_id", "customer_id", "created_ts"))
        .groupBy("customer_id", "order_id")
        .agg(F.max("created_ts").alias("created_ts"))
    )
    return (
        lookup_join(deduplicated_orders, item_sums(items), ["order_id"], "left")
        .groupBy("customer_id")
        .agg(
            days_between(F.max("created_ts"), lit(run_date)).alias("recency_days"),
            count("*").alias("order_cnt"),
            sum_money("item_sum", 32).alias("total_amount"),
        )
    )


def _standardise_features(df: DataFrame, features: Sequence[Column]) -> list[Column]:
    """Scale features to zero mean and unit variance, dropping constant features."""
    moments = df.agg(*(struct(avg(col), stddev_pop(col)) for col in features)).first()
    return [
        (col - mean) / stddev
        for col, (mean, stddev) in zip(features, moments)
        if (stddev or 0) > _ZERO_VARIANCE_TOLERANCE
    ]


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    run_date: date = INITIAL_LOAD_BATCH.run_date,
    segments: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Segment customers by k-means clustering on standardised RFM features."""
    rfm = buying_habits(
        ORDERS.read(spark, data_dir), ITEMS.read(spark, data_dir), run_date
    )
    customers = materialize(rfm, "buying-habits")
    features = [
        F.col("recency_days").cast("double"),
        log1p("order_cnt"),
        log1p(greatest("total_amount", lit(0))),
    ]
    scaled_features = _standardise_features(customers, features)
    if not scaled_features:
        return customers.withColumn("segment", lit(0))
    training = customers.withColumn("features", array_to_vector(array(scaled_features)))
    model = KMeans(k=segments, seed=seed, tol=1e-2, predictionCol="segment").fit(
        training
    )
    return model.transform(training).drop("features")
