"""Root cause analysis and fault simulation for the gross audit."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    grouping_id,
    inline,
    lit,
    struct,
    try_divide,
)

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.dates import month_start
from tallyhouse.functions.labels import check_status
from tallyhouse.functions.money import (
    FLAT_GROSS,
    GENERAL_FAULT,
    GROSS_FACTOR,
    US_FAULT,
    GrossRule,
    expected_gross,
    gross_amount,
    gross_error,
    is_gross_mismatch,
    tax_amount,
)
from tallyhouse.functions.totals import sum_money
from tallyhouse.operators.quantiles import cumulative_weights, weighted_percentile
from tallyhouse.plans.loads.marts import join_order_lines
from tallyhouse.sources.inputs import read_feeds, read_stored_fact

SCENARIOS = {"FLAT_110": FLAT_GROSS, "US_115": US_FAULT, "ALL_112": GENERAL_FAULT}

# Range of fitted factors that can be explained by rounding to cents.
PLAUSIBLE_FACTORS = (1.095, 1.105)


def invariant_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored fact rows that fail the gross audit, with their ``gross_error``."""
    failures = read_stored_fact(spark, data_dir).where(is_gross_mismatch())
    return failures.withColumn("gross_error", gross_error())


def audit_under_rules(fact: DataFrame, rules: Mapping[str, GrossRule]) -> DataFrame:
    """Simulate the gross audit under each named rule in a single pass over the fact table."""

    def aggregate_scenario(name: str, rule: GrossRule) -> Column:
        factor = rule.factor_for("country_code")
        error = gross_amount("line_item_amount", factor) - expected_gross()
        failed_cnt = count_if(error != 0)
        return struct(
            lit(name).alias("scenario"),
            count("*").alias("total_cnt"),
            failed_cnt.alias("failed_cnt"),
            count_if((error == 0) & (factor != GROSS_FACTOR)).alias("hidden_cnt"),
            check_status(failed_cnt).alias("status_cd"),
            sum_money(error, 26).alias("gross_error"),
        )

    outcomes = array(*(aggregate_scenario(name, rule) for name, rule in rules.items()))
    return fact.agg(outcomes.alias("outcomes")).select(inline("outcomes"))


def gross_fault_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit gross under the correct rule and two faulty ones; count errors masked by rounding."""
    feeds = read_feeds(spark, data_dir)
    lines = join_order_lines(
        feeds.customers.select("customer_id", "country_code"),
        feeds.orders.select("order_id", "customer_id"),
        feeds.items.select("order_id", col("amount").alias("line_item_amount")),
        feeds.payments.select("order_id"),
    )
    lines_with_tax = lines.withColumn("tax_amount", tax_amount("line_item_amount"))
    return audit_under_rules(lines_with_tax, SCENARIOS)


def gross_failure_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failure rate and gross error per failing combination of month, country and channel.

    ``rolled_up`` is the grouping id bitmask: 4 for all months, 2 for all countries and 1 for all
    channels. ``lift`` is the slice's failure rate divided by the overall failure rate.
    """
    dimensions = ["order_month", "country_code", "channel"]
    fact = read_stored_fact(spark, data_dir).withColumn(
        "order_month", month_start("order_date")
    )
    # Pre-aggregate to the finest grain, because the cube replicates its input eight times.
    pre_aggregated = fact.groupBy(dimensions).agg(
        count("*").alias("rows"),
        count_if(is_gross_mismatch()).alias("failures"),
        F.sum(gross_error()).alias("error"),
    )
    failure_rate = try_divide(F.sum("failures"), F.sum("rows"))
    slices = pre_aggregated.cube(dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("rows").alias("row_cnt"),
        F.sum("failures").alias("failed_cnt"),
        failure_rate.alias("failure_rate"),
        sum_money("error", 26).alias("gross_error"),
    )
    lift = (col("failure_rate") / pre_aggregated.agg(failure_rate).scalar()).alias(
        "lift"
    )
    return slices.where(col("failed_cnt") > 0).select(
        "rolled_up",
        *dimensions,
        "row_cnt",
        "failed_cnt",
        "failure_rate",
        lift,
        "gross_error",
    )


def gross_factor_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the gross factor that was actually applied in each country and month.

    The factor that minimises absolute error is the median gross-to-amount ratio, weighted by the
    absolute amount. This estimate is robust to outliers.
    """
    group_keys = ["order_month", "country_code"]
    amount = col("line_item_amount")
    gross = col("gross_amount")
    # Whole cents are exact as doubles, so the division preserves the order of the true ratios.
    ratio = (gross * 100).cast("double") / (amount * 100).cast("double")
    histogram = (
        read_stored_fact(spark, data_dir)
        .where(all_not_null("order_date", gross) & (amount != 0))
        .groupBy(
            month_start("order_date").alias("order_month"),
            "country_code",
            ratio.alias("ratio"),
        )
        .agg(count("*").alias("row_cnt"), F.sum(F.abs(amount)).alias("weight"))
    )
    fitted = (
        cumulative_weights(histogram, group_keys, "ratio", "weight")
        .groupBy(group_keys)
        .agg(
            F.sum("row_cnt").alias("row_cnt"),
            weighted_percentile("ratio", 50).alias("factor"),
        )
    )
    return fitted.withColumn("suspect", ~col("factor").between(*PLAUSIBLE_FACTORS))
