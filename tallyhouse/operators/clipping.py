"""Iterative per-group outlier removal (sigma clipping) using exact integer arithmetic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, lit

from tallyhouse.operators.joins import lookup_join, union_all
from tallyhouse.sources.scratch import materialize


def sigma_clip(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    sigmas: int = 3,
    max_passes: int = 10,
) -> DataFrame:
    """Remove outliers from each group until none remain or ``max_passes`` is reached.

    Values must be non-null integers. Each pass removes all values more than ``sigmas`` population
    standard deviations from the mean of the remaining values. Returns one row per group with the
    original ``row_cnt``, statistics of the retained values (``kept_cnt``, ``kept_sum``, ``low``,
    ``high``), and ``pass_cnt``, the number of passes that removed values.

    The input is aggregated into a histogram once. A group's retained values always form an
    interval, so each pass only joins the histogram to one row per unconverged group.
    """
    value_counts = df.groupBy(*keys, value.alias("value")).agg(
        count("*").alias("weight")
    )
    histogram = materialize(value_counts, "value-histogram")
    stats = _compute_group_stats(histogram, keys, F.sum("weight"), sigmas)
    converged = []
    while len(converged) < max_passes and not stats.where("has_outlier").isEmpty():
        converged.append(stats.where(~col("has_outlier")))
        is_inlier = col("value").between(col("low"), col("high")) & ~_is_outlier(
            "value"
        )
        inliers = lookup_join(
            histogram, stats.where("has_outlier"), keys, "inner", True, is_inlier
        )
        stats = _compute_group_stats(inliers, keys, F.max("row_cnt"), sigmas)
    results = union_all(
        group_stats.withColumn("pass_cnt", lit(pass_cnt))
        for pass_cnt, group_stats in enumerate([*converged, stats])
    )
    return results.select(
        *keys, "row_cnt", "kept_cnt", "kept_sum", "low", "high", "pass_cnt"
    )


def _compute_group_stats(
    histogram: DataFrame, keys: Sequence[str], row_cnt: Column, sigmas: int
) -> DataFrame:
    """Materialize each group's moments and the ``limit`` threshold used by ``_is_outlier``.

    With count n, sum S, sum of squares Q and k = sigmas^2, a value x is an outlier if
    (nx - S)^2 > k(nQ - S^2). Those squares can exceed 38 digits, so both sides are divided by n:
    x(nx - 2S) > kQ - (k + 1)S^2/n. Writing S = mn + r gives S^2/n = m(S + r) + r^2/n. Since the
    left side is an integer, the right side can be rounded down.
    """
    weighted_value = _to_wide_decimal(col("weight")) * col("value")
    moments = histogram.groupBy(*keys).agg(
        row_cnt.alias("row_cnt"),
        F.sum("weight").alias("kept_cnt"),
        F.sum(weighted_value).alias("kept_sum"),
        F.sum(weighted_value * col("value")).alias("squares"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    n = col("kept_cnt")
    total = col("kept_sum")
    k = sigmas**2
    m = call_function("div", total, n)
    r = _to_wide_decimal(total % n)
    remainder_term_ceil = call_function("div", (k + 1) * r * r + n - 1, n)
    threshold = k * col("squares") - (total + r) * m * (k + 1) - remainder_term_ceil
    stats = moments.withColumn("limit", threshold).drop("squares")
    has_outlier = _is_outlier("low") | _is_outlier("high")
    return materialize(stats.withColumn("has_outlier", has_outlier), "clipping-state")


def _is_outlier(col_name: str) -> Column:
    x = _to_wide_decimal(col(col_name))
    return x * (x * col("kept_cnt") - 2 * col("kept_sum")) > col("limit")


def _to_wide_decimal(value: Column) -> Column:
    return value.cast("decimal(38,0)")
