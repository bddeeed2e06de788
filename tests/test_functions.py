"""Boundary-value tests for column expressions."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.functions import dates, keys, labels, money
from tallyhouse.functions.totals import sum_quantity
from tallyhouse.sources.schemas import TIMESTAMP
from tests.support import create_df


def evaluate(spark, schema, row, *columns):
    return tuple(create_df(spark, schema, [row]).select(*columns).first())


@pytest.mark.parametrize(
    ("start", "end", "minutes", "days"),
    [
        ("2025-09-01 23:59:59", "2025-09-02 00:00:01", 1, 1),
        ("2025-09-02 10:00:00", "2025-09-02 10:00:59", 0, 0),
        ("2025-09-04 12:00:00", "2025-09-04 11:58:30", -2, 0),
        ("1969-12-31 23:59:30", "1970-01-01 00:00:30", 1, 1),
        ("2025-03-09 01:30:00", "2025-03-09 02:30:00", 60, 0),
        ("2025-03-09 01:30:00", "2025-03-09 03:30:00", 120, 0),
    ],
)
def test_durations_count_crossed_boundaries_in_any_timezone(
    cluster_like_spark, start, end, minutes, days
):
    row = datetime.fromisoformat(start), datetime.fromisoformat(end)
    columns = dates.minutes_between("a", "b"), dates.days_between("a", "b")
    schema = "a timestamp_ntz, b timestamp_ntz"
    assert evaluate(cluster_like_spark, schema, row, *columns) == (minutes, days)


@pytest.mark.parametrize(
    ("amount", "tax", "gross", "segment"),
    [
        ("0.05", "0.01", "0.06", "LOW_VALUE"),
        ("-0.25", "-0.03", "-0.28", "LOW_VALUE"),
        ("49.99", "5.00", "54.99", "LOW_VALUE"),
        ("50.00", "5.00", "55.00", "MID_VALUE"),
        ("200.00", "20.00", "220.00", "MID_VALUE"),
        ("200.01", "20.00", "220.01", "HIGH_VALUE"),
    ],
)
def test_tax_gross_and_value_segment(spark, amount, tax, gross, segment):
    columns = money.tax_amount("a"), money.gross_amount("a"), labels.value_segment("a")
    result = evaluate(spark, "a decimal(12,2)", [Decimal(amount)], *columns)
    assert result == (Decimal(tax), Decimal(gross), segment)


def test_flat_rate_gross_reconciles_and_rounding_masks_us_fault_only_for_tiny_amounts(
    spark,
):
    amount = (col("id") * lit(Decimal("0.01"))).cast("decimal(12,2)")
    expected = amount + money.tax_amount(amount)
    cents_df = spark.range(100_001)
    assert cents_df.where(money.gross_amount(amount) != expected).isEmpty()
    undetected_df = cents_df.where(
        money.gross_by_country(amount, lit("US"), money.US_FAULT) == expected
    )
    assert sorted(row.id for row in undetected_df.collect()) == [
        0,
        1,
        2,
        3,
        5,
        6,
        7,
        8,
        9,
        15,
        16,
    ]


def test_string_keys_propagate_nulls(spark):
    formatted_key = keys.format_key({"O": "o", "P": "p"})
    columns = keys.concat_key("o", "p"), keys.record_id("o", "p"), formatted_key
    schema = "o bigint, p string"
    assert evaluate(spark, schema, (101, "A"), *columns) == (
        "101A",
        "101-A",
        "O=101|P=A",
    )
    assert evaluate(spark, schema, (101, None), *columns) == (None, None, None)


def test_surrogate_keys_avoid_concatenation_collisions(spark):
    pairs = create_df(
        spark, "o bigint, p string", [(1, "23"), (12, "3"), (123, ""), (123, None)]
    )
    assert pairs.select(keys.concat_key("o", "p")).distinct().count() == 2
    assert (
        pairs.select(keys.numeric_key(keys.surrogate_key("o", "p"))).distinct().count()
        == 4
    )


def test_sum_quantity_avoids_intermediate_bigint_overflow(spark):
    max_bigint = 2**63 - 1
    df = create_df(
        spark, "q bigint", [[max_bigint], [max_bigint], [-max_bigint], [None]]
    ).coalesce(1)
    assert df.agg(sum_quantity("q")).first()[0] == max_bigint
