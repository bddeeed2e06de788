"""Payment latency and failed payment recovery reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, struct, when

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.dates import minutes_between
from tallyhouse.functions.labels import PAYMENT_COMPLETED, PAYMENT_FAILED
from tallyhouse.functions.totals import widen_to_decimal
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.quantiles import cumulative_weights, weighted_percentile
from tallyhouse.sources.inputs import PAYMENTS, read_stored_fact

PERCENTILES = (50, 90, 99)


def payment_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency percentiles in minutes by mode and channel, over distinct payments."""
    group_keys = ["payment_mode", "channel"]
    minutes, weight = col("minutes"), col("count")
    histogram = (
        read_stored_fact(spark, data_dir)
        .select(
            *group_keys,
            "order_id",
            "payment_ts",
            col("pay_latency_minutes").alias("minutes"),
        )
        .where(all_not_null(minutes))
        .distinct()
        .groupBy(*group_keys, "minutes")
        .count()
    )
    return (
        cumulative_weights(histogram, group_keys, "minutes", "count")
        .groupBy(group_keys)
        .agg(
            F.sum(weight).alias("payment_cnt"),
            F.sum(when(minutes < 0, weight).otherwise(0)).alias("negative_cnt"),
            (
                F.sum(widen_to_decimal(minutes) * weight).cast("double") / F.sum(weight)
            ).alias("mean_minutes"),
            *(
                weighted_percentile("minutes", p).alias(f"p{p}_minutes")
                for p in PERCENTILES
            ),
            F.max(minutes).alias("max_minutes"),
        )
    )


def payment_retry_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders with a failed payment, with the time to recovery if a later one completed."""
    payments = PAYMENTS.read(spark, data_dir).where(
        all_not_null("order_id", "payment_ts")
    )
    status = col("payment_status")
    payment_ts = col("payment_ts")
    failed = payments.where(status == PAYMENT_FAILED)
    first_failures = failed.groupBy("order_id").agg(
        F.min(payment_ts).alias("first_failed_ts")
    )

    completed = payments.where(status == PAYMENT_COMPLETED)
    is_after_failure = payment_ts > col("first_failed_ts")
    # Break timestamp ties in favour of payments with a non-null mode.
    earliest = F.min(
        struct(payment_ts, isnull("payment_mode").alias("no_mode"), "payment_mode")
    )
    recoveries = (
        lookup_join(
            completed,
            first_failures,
            ["order_id"],
            "left_semi",
            condition=is_after_failure,
        )
        .groupBy("order_id")
        .agg(
            earliest["payment_ts"].alias("recovered_ts"),
            earliest["payment_mode"].alias("recovery_mode"),
        )
    )

    is_before_recovery = isnull("recovered_ts") | (payment_ts < col("recovered_ts"))
    orders = (
        lookup_join(failed.distinct(), recoveries, ["order_id"], "left")
        .groupBy(recoveries.columns)
        .agg(
            F.min(payment_ts).alias("first_failed_ts"),
            count_if(is_before_recovery).alias("failed_cnt"),
        )
    )
    return orders.select(
        "order_id",
        "first_failed_ts",
        "recovered_ts",
        "failed_cnt",
        minutes_between("first_failed_ts", "recovered_ts").alias("recovery_minutes"),
        "recovery_mode",
    )
