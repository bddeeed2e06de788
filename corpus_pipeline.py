"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes a session, the previous stage's output and the input directory. All stages except
the last preserve the input columns, regardless of their names, and empty input gives empty output.
Each stage's output is materialized in the shared scratch directory, so losing an executor does not
recompute completed stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallyhouse.llm.corpus import read_benchmark, read_documents, limit_arrow_batch_size
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.pii import redact_pii
from tallyhouse.llm.quality import drop_low_quality
from tallyhouse.llm.tokenization import encode_documents
from tallyhouse.llm.vocabulary import load_vocabulary
from tallyhouse.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a blocked source.

    Null and empty texts are dropped. Documents without a source are evaluated individually, and
    duplicate rows get the same result.
    """
    limit_arrow_batch_size(spark)
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles.

    Each group keeps a single row with the smallest id, even if that row has exact duplicates.
    Texts with no words are always kept.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item.

    Shorter items must match in full. Null and empty texts are kept, and duplicate rows get the
    same result.
    """
    limit_arrow_batch_size(spark)
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and recompute ``n_chars``. All rows are kept, and null texts stay null."""
    limit_arrow_batch_size(spark)
    return redact_pii(docs).withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ``ids`` (null for null text) and verify the decode round trip."""
    limit_arrow_batch_size(spark)
    return encode_documents(docs, load_vocabulary())


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir`` and return the retained documents' token ids."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
