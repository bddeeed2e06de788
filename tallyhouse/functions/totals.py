"""Exact sum aggregations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from tallyhouse.functions.columns import ColumnOrName, as_column


def widen_to_decimal(quantity: ColumnOrName) -> Column:
    """Cast an integer to decimal so partial sums cannot overflow when the final total fits."""
    return as_column(quantity).cast("decimal(22,0)")


def sum_quantity(quantity: ColumnOrName) -> Column:
    """Sum a quantity, returning 0 for empty or all-null input."""
    return coalesce(F.sum(widen_to_decimal(quantity)), lit(0)).cast("long")


def sum_money(amount: ColumnOrName, precision: int) -> Column:
    """Sum an amount as ``decimal(precision, 2)``, returning 0 for empty or all-null input."""
    return coalesce(F.sum(amount), lit(0)).cast(f"decimal({precision},2)")


def sum_counts(count: ColumnOrName) -> Column:
    """Sum partial counts, returning 0 for empty or all-null input."""
    return coalesce(F.sum(count), lit(0))
