"""Corpus table readers and the key used to join results back to documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct, xxhash64

# Composite key: doc_id alone is nullable and not unique. Rows with equal keys are interchangeable.
DOC_KEY = ("doc_id", "text_hash")

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 1 << 22


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a size.

    Each task holds several off-heap copies of a batch, which takes hundreds of megabytes at Spark's
    default size. The setting persists for the session and does not affect results.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.

    Also applies ``limit_arrow_batch_size`` to the session.
    """
    limit_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items to exclude from training data: ``item_id`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def text_column() -> Column:
    """Cast ``text`` to string, since an all-null column may have ``NullType``."""
    return col("text").cast("string")


def select_with_doc_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select each document's ``DOC_KEY``, followed by ``columns``."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return docs.select(doc_id, xxhash64(text_column()).alias("text_hash"), *columns)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each document's ``DOC_KEY`` and ``text``."""
    return select_with_doc_key(docs, text_column().alias("text"))


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select each document's ``DOC_KEY`` and a ``row`` struct of all its original columns."""
    return select_with_doc_key(docs, struct("*").alias("row"))


def corpus_sort_key(*tiebreakers: Column | str) -> Column:
    """Build a struct that sorts by id (nulls last), then text hash, then ``tiebreakers``."""
    return struct(isnull("doc_id").alias("no_id"), *DOC_KEY, *tiebreakers)
