"""Joins from large tables to per-key lookups, structured so Spark can split skewed partitions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, equal_null, first, lit, struct

from tallyhouse.functions.columns import all_of, all_not_null


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A union followed by one aggregation can replace a full outer join of aggregates. It needs only
    one shuffle, and hot keys are partially aggregated before that shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
    condition: Column | None = None,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup`` table with few rows per key.

    Adaptive query execution splits a skewed partition only if the join reads two shuffles of its
    own and nothing downstream relies on their partitioning. A plain join adjacent to an aggregation
    on the same key shares the aggregation's shuffle and is never split. A null-safe comparison
    partitions on expressions other than the bare key, so it is used even when nulls must not match.
    Spark still broadcasts the lookup table if it is small enough.
    """
    if not nulls_match:
        lookup = lookup.where(all_not_null(*keys))
        if how in ("inner", "left_semi"):
            df = df.where(all_not_null(*keys))
    key_aliases = {key: f"_summary_{key}" for key in keys}
    join_condition = all_of(
        equal_null(key, alias) for key, alias in key_aliases.items()
    )
    if condition is not None:
        join_condition &= condition
    return df.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def semi_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Return the rows whose key exists in ``other``. Handles key skew on either side."""
    return lookup_join(
        df, other.select(*keys).distinct(), keys, "left_semi", nulls_match
    )


def anti_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Return the rows whose key does not exist in ``other``. Handles key skew on either side."""
    return lookup_join(
        df, other.select(*keys).distinct(), keys, "left_anti", nulls_match
    )


def filter_unique_key_rows(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is non-null and occurs exactly once."""
    grouped = df.where(all_not_null(key)).groupBy(key)
    key_counts = grouped.agg(
        count("*").alias("_rows"), first(struct("*")).alias("_row")
    )
    return key_counts.where(col("_rows") == 1).select("_row.*")


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the non-null keys that occur in more than one row."""
    key_counts = df.where(all_not_null(key)).groupBy(key).count()
    return key_counts.where(col("count") > 1).select(key)


def find_unmatched_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct keys of ``df`` missing from ``other`` (null-safe), using one shuffle."""
    tagged = union_all(
        side.select(*keys, lit(is_other).alias("_in_other"))
        for side, is_other in ((df, False), (other, True))
    )
    key_flags = tagged.groupBy(*keys).agg(F.max("_in_other").alias("_in_other"))
    return key_flags.where(~col("_in_other")).select(*keys)
