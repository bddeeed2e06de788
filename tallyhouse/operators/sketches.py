"""Compact summaries of large columns: id bitmaps and heavy-hitter sketches."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    count,
    inline,
    lit,
    pmod,
    shiftright,
    spark_partition_id,
)

from tallyhouse.functions.columns import all_not_null
from tallyhouse.operators.joins import lookup_join

# A frequent-items sketch of this size has a count error below 0.05% of the rows.
_MAX_TRACKED_VALUES = 6000
_PARTIAL_SKETCHES = 256


def _word(id_col: str) -> Column:
    return shiftright(id_col, 6).alias("word")


def _bit_mask(id_col: str) -> Column:
    offset = col(id_col).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), offset)


def build_id_bitmap(df: DataFrame, id_col: str) -> DataFrame:
    """Build a bitmap of bigint ids, with one row of ``bits`` per ``word`` of 64 consecutive ids.

    For sequential ids it has 1/64 of the rows. Unlike a Bloom filter it is exact, and as a
    regular DataFrame it never has to fit in one machine's memory.
    """
    return (
        df.where(all_not_null(id_col))
        .groupBy(_word(id_col))
        .agg(bit_or(_bit_mask(id_col)).alias("bits"))
    )


def bitmap_difference(bitmap: DataFrame, other: DataFrame) -> DataFrame:
    """Return a bitmap of the ids that are in ``bitmap`` but not in ``other``."""
    joined = bitmap.join(other.withColumnRenamed("bits", "other_bits"), "word", "left")
    remaining_bits = col("bits").bitwiseAND(bitwise_not(coalesce("other_bits", lit(0))))
    return joined.select("word", remaining_bits.alias("bits")).where(col("bits") != 0)


def filter_by_bitmap(df: DataFrame, id_col: str, bitmap: DataFrame) -> DataFrame:
    """Return the rows whose id is in the bitmap."""
    is_set = col("bits").bitwiseAND(_bit_mask(id_col)) != 0
    with_word = df.select("*", _word(id_col))
    return lookup_join(with_word, bitmap, ["word"], "left_semi", condition=is_set).drop(
        "word"
    )


def heavy_hitters(df: DataFrame, value_col: str, min_share: float) -> DataFrame:
    """Find the values whose estimated share of the non-null rows is at least ``min_share``.

    Returns ``value``, ``row_estimate`` and ``total_cnt``. This takes one scan and shuffles only
    fixed-size sketches. They are merged in two levels, so no task receives one from every input
    partition.
    """
    sketch = call_function(
        "approx_top_k_accumulate", col(value_col), lit(_MAX_TRACKED_VALUES)
    )
    partial_sketches = (
        df.where(all_not_null(value_col))
        .withColumn("_part", pmod(spark_partition_id(), _PARTIAL_SKETCHES))
        .groupBy("_part")
        .agg(sketch.alias("sketch"), count("*").alias("total_cnt"))
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(_MAX_TRACKED_VALUES)
    )
    # Group by a constant: a global aggregate would also combine empty partitions, which fails.
    merged_df = partial_sketches.groupBy(lit(value_col)).agg(
        merged_sketch.alias("sketch"), F.sum("total_cnt").alias("total_cnt")
    )
    top_k = call_function(
        "approx_top_k_estimate", col("sketch"), lit(ceil(2 / min_share))
    )
    estimates = merged_df.select(
        inline(top_k).alias("value", "row_estimate"), "total_cnt"
    )
    return estimates.where(col("row_estimate") >= col("total_cnt") * min_share)
