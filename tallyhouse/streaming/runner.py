"""Helpers for reading input tables as file streams and running streaming queries on new data."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tallyhouse.sources.files import file_size
from tallyhouse.sources.inputs import Feed, scan_table, table_path
from tallyhouse.sources.scratch import cached
from tallyhouse.sources.tables import Table, Warehouse

# Load number of the initial snapshot, written before a table's stream starts.
INITIAL_LOAD_NR = 0

# Target micro-batches per table. More are used if a batch would exceed the file limit.
_TARGET_MICRO_BATCHES = 3
_MAX_FILES_PER_TRIGGER = 1000
_MAX_BYTES_PER_SPLIT = 1 << 27


def stream_table(
    warehouse: Warehouse, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    """Stream an input table with a bounded number of files per trigger.

    Directories are read in place, and each writer's checkpoint tracks the files it has processed.
    A single file can't span micro-batches, so a single-file table is split into several files on
    first use. Such a table can't grow, and raises ``ValueError`` if it has changed since the split.
    """
    spark = warehouse.spark
    path = table_path(data_dir, name)
    df = scan_table(spark, data_dir, name, schema)
    file_bytes = file_size(spark, path)
    splits_table = warehouse.table(f"{name}_pieces", schema)
    if splits_table.exists() and not splits_table.has_load(file_bytes):
        raise ValueError(
            f"{path} has changed; only a table that is a folder can take new files"
        )
    if file_bytes is not None:
        df = _get_or_create_splits(df, splits_table, file_bytes)
        path = f"{splits_table.path}/{df.inputFiles()[0].split('/')[-2]}"
    files_per_trigger = min(
        math.ceil(len(df.inputFiles()) / _TARGET_MICRO_BATCHES), _MAX_FILES_PER_TRIGGER
    )
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max(files_per_trigger, 1))
        .parquet(path)
    )


def stream_feed(warehouse: Warehouse, data_dir: str, feed: Feed) -> DataFrame:
    """Stream a feed's initial snapshot."""
    return stream_table(warehouse, data_dir, feed.table_name, feed.schema)


def stream_deliveries(warehouse: Warehouse, data_dir: str, feed: Feed) -> DataFrame:
    """Stream a feed's incremental deliveries."""
    return stream_table(
        warehouse, data_dir, feed.delivery_table_name, feed.delivery_schema
    )


def create_batch_writer(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    load_fn: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Create a checkpointed writer that calls ``load_fn(batch_df, load_nr)`` per micro-batch.

    On restart, Spark replays the unfinished micro-batch with the same batch ID. Tables skip load
    numbers they have already committed, which gives exactly-once semantics. The checkpoint
    directory and the tables must be kept or reset together.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so Spark commits its state even if the load is skipped. This also
        # provides size statistics, so joins with stored tables can broadcast a small batch.
        with cached(batch_df):
            load_fn(batch_df, INITIAL_LOAD_NR + 1 + batch_id)

    checkpoint_path = warehouse.path(f"stream_progress/{name}")
    return stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_path
    )


def run_available_now(writers: Sequence[DataStreamWriter]) -> None:
    """Resume the writers from their checkpoints, process all available data, and stop."""
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def _get_or_create_splits(
    df: DataFrame, splits_table: Table, file_bytes: int
) -> DataFrame:
    """Split ``df`` once, using the source file size as the load number to detect changes."""
    num_splits = max(
        math.ceil(file_bytes / _MAX_BYTES_PER_SPLIT), _TARGET_MICRO_BATCHES
    )
    splits_table.replace(
        df.repartition(num_splits, xxhash64(*df.columns)), load_nr=file_bytes
    )
    return splits_table.read()
