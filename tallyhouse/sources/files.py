"""File utilities using the Hadoop FileSystem API, so they work wherever Spark can write."""

from __future__ import annotations

from pyspark.sql import SparkSession

# These columns repeat enough for Parquet to choose dictionary encoding, but too little to benefit.
_NO_DICTIONARY_COLUMNS = (
    "order_id",
    "order_created_ts",
    "payment_ts",
    "fct_order_sk",
    "payment_amount",
    "total_amount",
    "updated_ts",
)

# Parquet v2 delta-encodes increasing IDs, timestamps and keys, leaving far less data to compress.
COMPACT_PARQUET = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    **{f"parquet.enable.dictionary#{name}": "false" for name in _NO_DICTIONARY_COLUMNS},
}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, glob_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(glob_path) or ()
    )


def file_size(spark: SparkSession, path: str) -> int | None:
    """Return the file size in bytes, or None if the path is a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return status.getLen() if status.isFile() else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def remove(spark: SparkSession, path: str) -> None:
    """Delete a file or directory. Callers must only pass paths they wrote in the current run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.delete(hadoop_path, True) and fs.exists(hadoop_path):
        raise OSError(f"could not remove {path}")
