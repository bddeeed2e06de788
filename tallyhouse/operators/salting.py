"""Salted many-to-many joins that distribute hot keys across tasks.

Adaptive query execution can't split the optional side of an outer join, or a join that reuses the
previous join's shuffle. Salting handles both: a hot key's rows are hashed into salt buckets in the
table where it is most frequent, and its rows in the other tables are replicated once per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    try_element_at,
    xxhash64,
)

from tallyhouse.functions.columns import all_not_null
from tallyhouse.operators.joins import union_all
from tallyhouse.session import estimated_bytes, shuffle_partitions

HOT_KEY_ROWS_SETTING = "spark.tallyhouse.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 500_000

# Keys beyond this limit each hold too small a share of the rows to matter, and are joined unsalted.
_MAX_HOT_KEYS = 200
_SAMPLE_ROWS_PER_HOT_KEY = 50
_STORED_BYTES_PER_ROW = 10
_SALT = "_salt"


class HotKey(NamedTuple):
    """A key value, the index of the table where it is most frequent, and its salt bucket count."""

    value: int | str
    table: int
    parts: int


def find_hot_keys(tables: Sequence[DataFrame], key: str) -> list[HotKey]:
    """Estimate from a sample which keys have more than ``spark.tallyhouse.hotKeyRows`` rows.

    This runs a Spark job over the key column, unless the tables are too small to hold such a key.
    The estimate only affects partitioning; the join result doesn't depend on it.
    """
    spark = tables[0].sparkSession
    row_threshold = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    sample_threshold = min(row_threshold, _SAMPLE_ROWS_PER_HOT_KEY)
    samples = [
        df.select(key, lit(table_idx).alias("table")).sample(
            sample_threshold / row_threshold, seed=0
        )
        for table_idx, df in enumerate(tables)
        if estimated_bytes(df) > row_threshold * _STORED_BYTES_PER_ROW
    ]
    if not samples:
        return []
    counts = union_all(samples).where(all_not_null(key)).groupBy(key, "table").count()
    hot_key_counts = counts.where(col("count") >= sample_threshold).orderBy(
        desc("count")
    )
    max_buckets = 4 * shuffle_partitions(spark)
    hot_keys: dict[int | str, HotKey] = {}
    for value, table_idx, count in hot_key_counts.take(_MAX_HOT_KEYS):
        hot_keys.setdefault(
            value,
            HotKey(value, table_idx, min(4 * count // sample_threshold, max_buckets)),
        )
    return list(hot_keys.values())


def skew_aware_join(tables: Sequence[DataFrame], key: str) -> DataFrame:
    """Detect hot keys and run an inner ``salted_join`` that salts them."""
    return salted_join(tables, key, find_hot_keys(tables, key))


def salted_join(
    tables: Sequence[DataFrame],
    key: str,
    hot_keys: Sequence[HotKey],
    last_optional: bool = False,
) -> DataFrame:
    """Join tables on one key, shuffling each table once. Null keys never match.

    With ``last_optional``, the last table is left-joined. ``hot_keys`` must come from tables in the
    same order, so that a key hot in the optional table is known to have rows there. The salt is a
    hash of the whole row, so prune unneeded columns first.
    """
    how = "left" if last_optional else "inner"
    if not hot_keys:
        return _join_all(tables, [key], how)
    salted = [
        _add_salt(df, table_idx, key, hot_keys) for table_idx, df in enumerate(tables)
    ]
    salted[-1] = salted[-1].withColumn("_matched", lit(True))
    # A salt bucket can be empty even though its key has matches; don't emit unmatched rows for it.
    has_known_match = col(key).isin(
        [hot.value for hot in hot_keys if hot.table == len(tables) - 1]
    )
    joined = _join_all(salted, [key, _SALT], how)
    return joined.where(coalesce("_matched", ~has_known_match, lit(True))).drop(
        _SALT, "_matched"
    )


def _join_all(
    tables: Sequence[DataFrame], on: list[str], last_join_type: str
) -> DataFrame:
    inner_joined = reduce(lambda left, right: left.join(right, on), tables[:-1])
    return inner_joined.join(tables[-1], on, last_join_type)


def _add_salt(
    df: DataFrame, table_idx: int, key: str, hot_keys: Sequence[HotKey]
) -> DataFrame:
    # The partition id spreads duplicate rows across buckets. Unlike a random number, it is stable
    # across task retries, so a retry can't drop or duplicate rows.
    row_hash = xxhash64(*df.columns, spark_partition_id())
    first_salt = pmod(
        row_hash,
        _salt_bucket_count(key, [hot for hot in hot_keys if hot.table == table_idx]),
    )
    num_replicas = _salt_bucket_count(
        key, [hot for hot in hot_keys if hot.table != table_idx]
    )
    salts = sequence(_SALT, col(_SALT) + num_replicas - 1)
    return df.withColumn(_SALT, first_salt.cast("int")).withColumn(
        _SALT, explode(salts)
    )


def _salt_bucket_count(key: str, hot_keys: Sequence[HotKey]) -> Column:
    if not hot_keys:
        return lit(1)
    bucket_counts = create_map(
        *(lit(entry) for hot in hot_keys for entry in (hot.value, hot.parts))
    )
    return coalesce(try_element_at(bucket_counts, key), lit(1))
