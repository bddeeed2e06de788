"""Filter a large table by a batch's keys without shuffling the whole table.

The keys are hashed into a Bloom filter of bounded size, which is safe to broadcast. Rows rejected
by the filter cannot match and are not shuffled. The filter is only an optimization: as its false
positive rate rises, more rows go through the regular join, but the result is the same.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from tallyhouse.functions.columns import all_of, all_not_null
from tallyhouse.operators.joins import semi_join, anti_join
from tallyhouse.session import estimated_bytes

FILTER_MIN_BYTES_SETTING = "spark.tallyhouse.filterFromBytes"
DEFAULT_FILTER_MIN_BYTES = 8 << 20

# At most 2^19 blocks of six 64-bit words (25 MB). A key sets one bit in each word of its block.
_BLOCK_BITS = 19
_WORDS = [f"_word_{position}" for position in range(6)]


class KeyFilter:
    """A Bloom filter over the keys of ``other``, for tables with the same key types as ``df``.

    There are no false negatives. If a key is a false positive, all rows with that key pass.
    """

    def __init__(
        self,
        df: DataFrame,
        other: DataFrame,
        keys: Sequence[str],
        nulls_match: bool = False,
    ):
        # Cast keys to a common type, since equal values of different types hash differently.
        common_schema = df.select(*keys).union(other.select(*keys)).schema
        key_hash = xxhash64(
            *(col(field.name).cast(field.dataType) for field in common_schema)
        )
        block_id = shiftrightunsigned(key_hash, 64 - _BLOCK_BITS)
        bit_positions = {
            word: shiftright(key_hash, 6 * word_index).bitwiseAND(63).cast("int")
            for word_index, word in enumerate(_WORDS)
        }
        one = lit(1).cast("long")
        word_aggs = (
            bit_or(call_function("shiftleft", one, b)).alias(w)
            for w, b in bit_positions.items()
        )
        build_side = other if nulls_match else other.where(all_not_null(*keys))
        self.blocks = build_side.groupBy(block_id.alias("_block")).agg(*word_aggs)
        all_bits_set = all_of(
            getbit(word, bit) == 1 for word, bit in bit_positions.items()
        )
        self._passes = (block_id == col("_block")) & all_bits_set

    def passing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return df.join(broadcast(self.blocks), self._passes, "left_semi")

    def failing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return df.join(broadcast(self.blocks), self._passes, "left_anti")


def should_prefilter(df: DataFrame) -> bool:
    """Return whether ``df`` is large enough that shuffling it costs more than building a filter."""
    min_bytes = df.sparkSession.conf.get(
        FILTER_MIN_BYTES_SETTING, str(DEFAULT_FILTER_MIN_BYTES)
    )
    return estimated_bytes(df) >= int(min_bytes)


def semi_join_with_key_filter(
    df: DataFrame, other: DataFrame, keys: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Run ``semi_join``, shuffling only the rows that may match. ``other`` is read twice."""
    if should_prefilter(df):
        df = KeyFilter(df, other, keys, nulls_match).passing(df)
    return semi_join(df, other, keys, nulls_match)


def prefilter_by_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Approximate ``semi_join_with_key_filter`` without shuffling a large table at all.

    The result may include false-positive keys, each with all of its rows. Use this when downstream
    logic is correct for any key and filtering only serves to reduce cost.
    """
    if should_prefilter(df):
        return KeyFilter(df, other, keys, nulls_match).passing(df)
    return semi_join(df, other, keys, nulls_match)


def anti_join_with_key_filter(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run ``anti_join``, shuffling only the rows that may match. Both sides are read twice."""
    if not should_prefilter(df):
        return anti_join(df, other, keys)
    key_filter = KeyFilter(df, other, keys)
    return key_filter.failing(df).unionByName(
        anti_join(key_filter.passing(df), other, keys)
    )
