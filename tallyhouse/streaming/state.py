"""State tables that micro-batches can use without full scans or rewrites."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, collect_set, lit, pmod, shiftright
from pyspark.sql.types import IntegerType, StructType

from tallyhouse.operators.incremental import get_max_row_per_key
from tallyhouse.operators.key_filter import semi_join_with_key_filter
from tallyhouse.session import estimated_bytes
from tallyhouse.sources.schemas import BIGINT, schema_of
from tallyhouse.sources.tables import Warehouse

_NUM_BUCKETS = 1 << 16
# Ranges of 64 consecutive IDs share a bucket, so a micro-batch's new IDs span few buckets.
_RUN_BITS = 6


class BucketedStore:
    """A table bucketed on the ID column ``key`` and sorted by bucket for key lookups.

    Lookups push a bucket predicate down to the scan, so Parquet skips non-matching row groups.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        key: str,
        schema: StructType | None = None,
    ):
        self.key = key
        self.table = warehouse.table(
            name, schema and schema_of(*schema, bucket=IntegerType())
        )

    def append(self, df: DataFrame, load_nr: int) -> None:
        """Append rows, skipping load numbers that are already committed."""
        self.table.append(self._sorted(df), load_nr)

    def derive(self, build_fn: Callable[..., DataFrame], *sources: DataFrame) -> None:
        """Materialize ``build_fn(*sources)`` unless already built from the same source files."""
        files = [sorted(df.inputFiles()) for df in sources]
        sizes = [estimated_bytes(df) for df in sources]
        fingerprint = zlib.crc32(repr((files, sizes)).encode()) if all(files) else None
        if not self.table.has_load(fingerprint):
            self.table.replace(self._sorted(build_fn(*sources)), fingerprint)

    def matching(self, batch_df: DataFrame) -> DataFrame:
        """Return stored rows whose key appears in ``batch_df``, using null-safe equality."""
        buckets = batch_df.agg(collect_set(self._bucket())).first()[0]
        buckets_sql = ", ".join(map(str, buckets)) or "NULL"
        candidates_df = (
            self.table.read().where(f"bucket IN ({buckets_sql})").drop("bucket")
        )
        return semi_join_with_key_filter(
            candidates_df, batch_df, [self.key], nulls_match=True
        )

    def _bucket(self) -> Column:
        range_index = coalesce(shiftright(self.key, _RUN_BITS), lit(-1))
        return pmod(range_index, _NUM_BUCKETS).cast("int")

    def _sorted(self, df: DataFrame) -> DataFrame:
        bucketed_df = df.withColumn("bucket", self._bucket())
        return bucketed_df.hint("rebalance", "bucket").sortWithinPartitions("bucket")


class UpsertStore:
    """A merge-on-read table with one current row per key. Updates append only changed rows."""

    def __init__(
        self, warehouse: Warehouse, name: str, schema: StructType, keys: Sequence[str]
    ):
        self.keys = list(keys)
        self.table = warehouse.table(name, schema_of(*schema, increment=BIGINT))

    def update(self, df: DataFrame, load_nr: int) -> None:
        """Upsert rows by appending them as the latest version of their keys."""
        self.table.append(df.withColumn("increment", lit(load_nr)), load_nr)

    def read(self) -> DataFrame:
        """Return each key's row from the latest micro-batch that updated it."""
        return self._latest().drop("increment")

    def drop_outdated(self) -> None:
        """Compact the table to the latest row per key. Run this while the stream is stopped."""
        self.table.replace(self._latest())

    def _latest(self) -> DataFrame:
        return get_max_row_per_key(self.table.read(), self.keys, ["increment"])
