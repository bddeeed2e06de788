"""Bitmap-prefiltered joins of a large table to a smaller one, shuffling only candidate rows.

The smaller side's join keys are hashed into a fixed-size bitmap (a single-hash Bloom filter), which
is safe to broadcast. Rows rejected by the bitmap cannot match and skip the shuffle. The bitmap is
only an optimization: as it saturates, more rows go through the regular join, with the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tallyhouse.operators.joins import lookup_join

# Maximum number of rows in the bitmap, each holding one 64-bit word.
_BITMAP_WORDS = 1 << 19


def split_by_key_bitmap(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``lookup`` and rows whose key definitely isn't."""
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 6), _BITMAP_WORDS)
    bitmap = lookup.groupBy(word_index.alias("_word")).agg(
        bit_or(_bit_mask(key_hash)).alias("_bits")
    )
    probed = df.join(broadcast(bitmap), word_index == col("_word"), "left")
    may_match = coalesce("_bits", lit(0)).bitwiseAND(_bit_mask(key_hash)) != 0
    return tuple(
        probed.where(condition).drop("_word", "_bits")
        for condition in (may_match, ~may_match)
    )


def matching(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a prefiltered, null-safe inner join. ``lookup`` is read twice."""
    return lookup_join(
        split_by_key_bitmap(df, lookup, keys)[0], lookup, keys, nulls_match=True
    )


def prefiltered_anti_join(
    df: DataFrame, excluded: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a prefiltered, null-safe anti join. Both inputs are read twice."""
    candidates, unmatched = split_by_key_bitmap(df, excluded, keys)
    return lookup_join(
        candidates, excluded, keys, "left_anti", nulls_match=True
    ).unionByName(unmatched)


def _bit_mask(key_hash: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, 64).cast("int")
    )
