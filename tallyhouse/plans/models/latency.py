"""Payment latency prediction.

Latency depends mostly on payment mode and channel, and ranges from minutes to weeks. The model is a
lookup table of medians, which minimise absolute error on both linear and log scales. Combinations
with too few training payments fall back to the payment mode's median, then to the global median.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    grouping_id,
    lit,
    percentile_approx,
)

from tallyhouse.functions.dates import minutes_between, timestamp_literal
from tallyhouse.operators.joins import lookup_join, filter_unique_key_rows
from tallyhouse.plans.models.revenue_loss import TRAINING_CUTOFF
from tallyhouse.sources.inputs import ORDERS, PAYMENTS
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Warehouse

PREDICTORS = ["payment_mode", "channel"]
MIN_PAYMENTS = 8


def payment_examples(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Join payments to orders and add latency, excluding duplicated ids and negative latencies."""
    unique_orders = filter_unique_key_rows(
        orders.select("order_id", "channel", "created_ts"), "order_id"
    )
    joined = lookup_join(
        filter_unique_key_rows(payments, "payment_id"), unique_orders, ["order_id"]
    )
    labelled = joined.withColumn(
        "pay_latency_minutes", minutes_between("created_ts", "payment_ts")
    )
    examples = labelled.select(
        "payment_id", "created_ts", *PREDICTORS, "pay_latency_minutes"
    )
    return examples.where(col("pay_latency_minutes") >= 0)


def fit_latency_model(training: DataFrame) -> DataFrame:
    """Compute median and p95 latency at each rollup ``depth`` (the number of predictors used)."""
    percentiles = percentile_approx("pay_latency_minutes", [0.5, 0.95], 1000)
    rollup_stats = training.rollup(PREDICTORS).agg(
        (len(PREDICTORS) - bit_count(grouping_id())).alias("depth"),
        count("*").alias("payment_cnt"),
        percentiles.cast("array<double>").alias("minutes"),
    )
    return rollup_stats.where(
        (col("payment_cnt") >= MIN_PAYMENTS) | (col("depth") == 0)
    )


def predict_latency(model: DataFrame, payments: DataFrame) -> DataFrame:
    """Add ``predicted_minutes`` (median) and ``overdue_minutes`` (p95) from similar payments."""
    global_estimate = model.where(col("depth") == 0).select("minutes").scalar()
    df = payments.withColumn("estimate", coalesce(global_estimate, lit([0.0, 0.0])))
    for depth in range(1, len(PREDICTORS) + 1):
        join_keys = PREDICTORS[:depth]
        level_stats = model.where(col("depth") == depth).select(*join_keys, "minutes")
        joined = lookup_join(df, level_stats, join_keys, "left", nulls_match=True)
        df = joined.withColumn("estimate", coalesce("minutes", "estimate")).drop(
            "minutes"
        )
    estimate = col("estimate")
    return df.select(
        *payments.columns,
        estimate[0].alias("predicted_minutes"),
        estimate[1].alias("overdue_minutes"),
    )


def payment_latency_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train a latency model on orders before the cutoff, save it and score the holdout set."""
    orders = ORDERS.read(spark, data_dir)
    payments = PAYMENTS.read(spark, data_dir)
    examples = materialize(payment_examples(orders, payments), "payment-examples")
    is_training = col("created_ts") < timestamp_literal(cutoff)
    table = Warehouse(spark, warehouse_dir).table("payment_latency_model")
    model = table.store(fit_latency_model(examples.where(is_training)))
    predictions = predict_latency(model, examples.where(~is_training))
    return predictions.select("payment_id", "pay_latency_minutes", "predicted_minutes")
