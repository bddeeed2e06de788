"""Incremental loading: high-water marks, upserts and latest-record merges."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from tallyhouse.functions.columns import all_not_null
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.key_filter import anti_join_with_key_filter


def list_batch_numbers(dfs: Iterable[DataFrame]) -> list[int]:
    """Return the distinct ``etl_nr`` values in ascending order, one per required run."""
    batch_numbers = union_all(df.select("etl_nr") for df in dfs).distinct()
    return sorted(row.etl_nr for row in batch_numbers.collect())


def filter_by_batch(df: DataFrame, etl_nr: int) -> DataFrame:
    """Return the rows in batch ``etl_nr``."""
    return df.where(col("etl_nr") == etl_nr)


def high_water_mark(df: DataFrame, cursor_col: str) -> DataFrame:
    """Return one row whose ``mark`` is the maximum cursor value, or null if there is none."""
    return df.agg(F.max(cursor_col).alias("mark"))


def changed_since(source: DataFrame, target: DataFrame, cursor_col: str) -> DataFrame:
    """Return source rows strictly above the target's high-water mark, or all rows if it has none.

    The mark is collected first and compared as a literal, so predicate pushdown can skip old row
    groups.
    """
    watermark = (
        high_water_mark(target, cursor_col)
        .select(col("mark").cast("string"))
        .first()
        .mark
    )
    if watermark is None:
        return source
    return source.where(
        col(cursor_col) > lit(watermark).cast(target.schema[cursor_col].dataType)
    )


def upsert(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], strict: bool = False
) -> DataFrame:
    """Return all batch rows plus the target rows whose key is not in the batch.

    Null keys never match. With ``strict``, a null or duplicate batch key raises ``ValueError``.
    """
    if strict:
        key_counts = batch.groupBy(*keys).count()
        if invalid_key := key_counts.where(
            ~all_not_null(*keys) | (col("count") > 1)
        ).first():
            raise ValueError(f"the batch has a null or repeated key: {invalid_key}")
    return anti_join_with_key_filter(target, batch, keys).unionByName(batch)


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the maximum row per key, comparing ``order_by`` and then the other columns in order.

    Nulls sort lowest. All columns are compared, so the result doesn't depend on row order. Partial
    aggregation means each task emits one row per key, even when keys are skewed.
    """
    sort_cols = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    max_rows = df.groupBy(*keys).agg(F.max(struct(*sort_cols)).alias("_row"))
    return max_rows.select(
        [name if name in keys else f"_row.{name}" for name in df.columns]
    )


def count_rows_per_side(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each distinct row with its count in each input as ``before_cnt`` and ``after_cnt``."""
    sides = {"before_cnt": before, "after_cnt": after}
    tagged = union_all(df.withColumn(name, lit(1)) for name, df in sides.items())
    return tagged.groupBy(before.columns).agg(
        *(count(name).alias(name) for name in sides)
    )


def net_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each distinct row whose count changed, with the difference as ``change_cnt``."""
    count_delta = col("after_cnt") - col("before_cnt")
    changed = count_rows_per_side(before, after).where(count_delta != 0)
    return changed.select(*before.columns, count_delta.alias("change_cnt"))
