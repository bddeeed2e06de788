"""Exact histogram percentiles. Spark's built-in holds a group's distinct values in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyhouse.operators.ordered import SlicedWindow, group_sum, running_sum


def cumulative_weights(
    histogram: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Add ``weight_up_to`` and ``group_weight`` to a table with one row per group and value."""
    window = SlicedWindow.of(histogram, keys, [value_col])
    return window.scan(
        weight_up_to=running_sum(weight_col), group_weight=group_sum(weight_col)
    ).rows


def weighted_percentile(value_col: str, percent: int) -> Column:
    """Aggregate ``cumulative_weights`` to the smallest value reaching ``percent`` of the weight."""
    meets_threshold = col("weight_up_to") * 100 >= col("group_weight") * percent
    return F.min(when(meets_threshold, col(value_col)))
