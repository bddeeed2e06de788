"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import COMPACT_PARQUET, remove

Materializer = Callable[[DataFrame], DataFrame]


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path that is shared by all executors and survives executor loss."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back.

    This truncates the lineage, so executor loss doesn't trigger upstream recomputation. It also
    gives Spark accurate size statistics for deciding whether to use a broadcast join.
    """
    return _write_and_reload(rows, scratch_folder(rows.sparkSession, purpose))


@contextmanager
def working_copies(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose files are deleted when the context exits."""
    scratch_dir = scratch_folder(spark, purpose)
    try:
        yield lambda rows: _write_and_reload(rows, f"{scratch_dir}/{uuid.uuid4().hex}")
    finally:
        remove(spark, scratch_dir)


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.options(**COMPACT_PARQUET).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def reused(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame lazily and unpersist it when the context exits."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``reused``, but populate the cache eagerly so that Spark knows the DataFrame's size.

    Intended for streaming micro-batches, which have a short lineage and must leave no files behind.
    """
    with reused(rows):
        rows.write.format("noop").mode("append").save()
        yield rows
