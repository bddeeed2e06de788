"""Anomaly scoring for fact rows, to detect data quality issues that fixed rules miss.

Implements the histogram-based outlier score (HBOS) of Goldstein and Dengel (2012), with each value
evaluated in context: price relative to the product's median, latency within its payment mode. A
signal's surprisal is the log ratio of the context's largest bin count to the row's bin count. Null
numeric values contribute nothing to the score; the audits report those.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    log,
    log2,
    percentile_approx,
    rint,
    signum,
    struct,
    try_divide,
    when,
)

from tallyhouse.functions.columns import all_not_null
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.inputs import read_stored_fact
from tallyhouse.sources.scratch import materialize

_OUTPUT_COLUMNS = (
    "order_id",
    "product_code",
    "quantity",
    "unit_price",
    "line_item_amount",
    "payment_mode",
    "pay_latency_minutes",
    "order_status",
    "payment_status",
    "revenue_impact_status",
)


class _Signal(NamedTuple):
    """Expressions for a row's histogram bin and the context within which bins are compared."""

    bin: Column
    context: Column


def _signed_log2_bin(value: Column) -> Column:
    """Assign a value to a signed log2 bin, whose width doubles at each step away from zero."""
    bin_index = signum(value) * ceil(log2(F.abs(value.cast("double")) + 1))
    return bin_index.cast("int").cast("string")


def _log2_ratio_bin(value: Column, expected: Column) -> Column:
    """Bin a value by the rounded log2 of its ratio to the expected value."""
    ratio = try_divide(value.cast("double"), expected)
    return (
        when(value == expected, "0")
        .when(ratio > 0, rint(log2(ratio)).cast("int").cast("string"))
        .when(all_not_null(value, expected), "other sign")
    )


def _signals() -> dict[str, _Signal]:
    no_context = lit("")
    price = col("unit_price")
    quantity = col("quantity")
    statuses = struct("order_status", "payment_status", "revenue_impact_status")
    return {
        "PRICE": _Signal(_log2_ratio_bin(price, col("usual_price")), no_context),
        "QUANTITY": _Signal(_signed_log2_bin(quantity), no_context),
        "AMOUNT": _Signal(
            _log2_ratio_bin(col("line_item_amount"), quantity * price), no_context
        ),
        "LATENCY": _Signal(
            _signed_log2_bin(col("pay_latency_minutes")), col("payment_mode")
        ),
        "STATUS": _Signal(statuses.cast("string"), no_context),
    }


def _surprisal_by_bin(df: DataFrame, signals: Mapping[str, _Signal]) -> DataFrame:
    """Compute the surprisal (``surprise``) of each observed ``signal``, ``context`` and ``bin``."""
    observations = array(
        *(
            struct(
                lit(name).alias("signal"),
                s.context.alias("context"),
                s.bin.alias("bin"),
            )
            for name, s in signals.items()
        )
    )
    unpivoted = df.select(inline(observations)).where(all_not_null("bin"))
    bin_counts = unpivoted.groupBy("signal", "context", "bin").count()
    max_counts = bin_counts.groupBy("signal", "context").agg(
        F.max("count").alias("peak")
    )
    joined = lookup_join(
        bin_counts, max_counts, ["signal", "context"], nulls_match=True
    )
    return joined.withColumn("surprise", log(col("peak") / col("count")))


def score_anomalies(fact: DataFrame) -> DataFrame:
    """Add ``anomaly_score`` (total surprisal) and ``main_signal`` (its largest contributor)."""
    median_price = (
        percentile_approx("unit_price", 0.5, 100).cast("double").alias("usual_price")
    )
    prices = materialize(fact.groupBy("product_code").agg(median_price), "usual-prices")
    df = lookup_join(fact, prices, ["product_code"], "left", nulls_match=True)

    signals = _signals()
    surprisals = materialize(_surprisal_by_bin(df, signals), "surprises")
    for name, signal in signals.items():
        signal_bins = surprisals.where(col("signal") == name)
        bin_scores = signal_bins.select(
            "context", "bin", col("surprise").alias(f"_{name}")
        )
        binned = df.withColumns({"context": signal.context, "bin": signal.bin})
        df = lookup_join(
            binned, bin_scores, ["context", "bin"], "left", nulls_match=True
        )

    scores = {
        name: coalesce(f"_{name}", lit(0.0)).alias("surprise") for name in signals
    }
    top_signal = greatest(
        *(struct(scores[name], lit(name).alias("name")) for name in scores)
    )
    return df.select(
        *fact.columns,
        sum(scores.values()).alias("anomaly_score"),
        when(top_signal["surprise"] > 0, top_signal["name"]).alias("main_signal"),
    )


def fact_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each stored fact row for price, quantity, amount, latency and status anomalies."""
    return score_anomalies(read_stored_fact(spark, data_dir).select(*_OUTPUT_COLUMNS))
