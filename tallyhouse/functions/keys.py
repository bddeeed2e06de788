"""String business keys, and deterministic hash keys that other systems can reproduce."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    conv,
    isnull,
    lit,
    md5,
    substring,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import ColumnOrName, as_column, all_not_null

# Null placeholder and separator used to build the surrogate key hash input. Do not change either:
# persisted keys depend on both.
NULL_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"
PART_SEPARATOR = "-"


def _cast_to_string(part: ColumnOrName) -> Column:
    return as_column(part).cast("string")


def concat_key(*parts: ColumnOrName) -> Column:
    """Concatenate key parts; null if any part is null. Note that (1, '23') and (12, '3') collide."""
    return concat(*map(_cast_to_string, parts))


def record_id(*parts: ColumnOrName, separator: str = "-") -> Column:
    """Concatenate key parts with a separator; null if any part is null."""
    return when(
        all_not_null(*parts), concat_ws(separator, *map(_cast_to_string, parts))
    )


def format_key(parts: Mapping[str, ColumnOrName]) -> Column:
    """Format a human-readable key, e.g. ``ORDER_ID=101|PROD=A``; null if any part is null."""
    labelled_parts = [
        concat_key(lit(f"{label}="), part) for label, part in parts.items()
    ]
    return record_id(*labelled_parts, separator="|")


def surrogate_key(*parts: ColumnOrName) -> Column:
    """Return the 32-character MD5 hex digest of the key parts; never null."""
    string_parts = [
        coalesce(_cast_to_string(part), lit(NULL_PLACEHOLDER)) for part in parts
    ]
    return md5(concat_ws(PART_SEPARATOR, *string_parts))


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Compute a 64-bit hash for row comparison, treating null as distinct from any value."""
    # Spark's hash skips nulls, so include null flags to distinguish which columns are null.
    return xxhash64(lit(seed), *columns, *map(isnull, columns))


def numeric_key(digest: ColumnOrName) -> Column:
    """Convert the first 60 bits of a hex digest to a bigint, which is always non-negative."""
    return conv(substring(digest, 1, 15), 16, 10).cast("long")
