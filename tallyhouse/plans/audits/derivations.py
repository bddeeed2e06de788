"""The derivation audit: a fact row's derived columns must be consistent with their inputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, equal_null, inline, lit, struct

from tallyhouse.functions.columns import all_of
from tallyhouse.functions.money import FLAT_GROSS, GrossRule
from tallyhouse.plans.loads.marts import fact_derivations
from tallyhouse.sources.inputs import read_stored_fact


def find_derivation_mismatches(
    fact: DataFrame, rule: GrossRule = FLAT_GROSS
) -> DataFrame:
    """Return one row per derived value that differs from its expected value (null-safe)."""
    derivations = fact_derivations(rule)

    def build_comparison(name: str, expected: Column) -> Column:
        return struct(
            lit(name).alias("column_nm"),
            col(name).cast("string").alias("stored_txt"),
            expected.cast("string").alias("expected_txt"),
        )

    is_valid = all_of(
        equal_null(name, expected) for name, expected in derivations.items()
    )
    comparisons = inline(
        array(*(build_comparison(*derivation) for derivation in derivations.items()))
    )
    unpivoted = fact.where(~is_valid).select("order_id", "product_code", comparisons)
    return unpivoted.where(~equal_null("stored_txt", "expected_txt"))


def fact_derivation_check(
    spark: SparkSession, data_dir: str, rule: GrossRule = FLAT_GROSS
) -> DataFrame:
    """Recompute the stored fact table's latency, tax, gross, labels and key, and list mismatches.

    Unlike the gross audit, this detects missing values and tax and gross errors that cancel out.
    """
    return find_derivation_mismatches(read_stored_fact(spark, data_dir), rule)
