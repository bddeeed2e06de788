"""Report jobs that run one operator on a data directory's corpus and return a row per document."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    equal_null,
    lit,
    nullif,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from tallyhouse.llm import pii, secret_scan
from tallyhouse.llm.chunk_dedup import remove_repeated_chunks
from tallyhouse.llm.corpus import read_benchmark, read_documents
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.language import identify_languages, train_language_filters
from tallyhouse.llm.near_duplicates import SimilarityConfig, near_duplicate_classes
from tallyhouse.llm.quality import assess_quality
from tallyhouse.llm.suffix_dedup import remove_repeated_substrings
from tallyhouse.llm.tokenization import encode_documents
from tallyhouse.llm.vocabulary import load_vocabulary


def token_report(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Tokenize every document and check that its token ids decode to the original text."""
    return encode_documents(
        read_documents(spark, data_dir), load_vocabulary(model_path)
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents transitively at 85% Jaccard similarity of their four-word shingles."""
    config = SimilarityConfig(shingle_words=4, threshold=Fraction(85, 100))
    return near_duplicate_classes(read_documents(spark, data_dir), config)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    contamination = find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _hash_string_array(sort_array(col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        (col("n_hit") > 0).alias("contaminated"),
    )


def repeated_chunk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removals from keep-first deduplication of content-defined chunks."""
    return _build_removal_report(
        remove_repeated_chunks(read_documents(spark, data_dir))
    )


def repeated_substring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removals from dropping all copies of repeated 400-byte substrings.

    ``n_repeated_words`` counts the words in repeated passages of over 50 words, removed or not.
    """
    docs = read_documents(spark, data_dir)
    deduplicated = remove_repeated_substrings(
        docs, min_bytes=400, keep_first=False, passage_words=51
    )
    return _build_removal_report(deduplicated, "n_repeated_words")


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train language identification on a 75% split and predict the language of every document."""
    docs = read_documents(spark, data_dir)
    held_out = equal_null(crc32(col("doc_id").cast("string")) % 4, lit(2))
    predictions = identify_languages(
        docs, train_language_filters(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list each document's secrets, with a model trained on the corpus itself."""
    docs = read_documents(spark, data_dir)
    model = secret_scan.train_randomness_model(secret_scan.build_training_samples(docs))
    kinds = [rule.kind for rule in secret_scan.SECRET_PATTERNS]
    doc_findings = secret_scan.find_secrets(docs, model)
    return _build_finding_report(
        doc_findings, kinds, lambda kind_rank, start: array(start, kind_rank)
    )


def pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list each document's PII findings."""
    kinds = [recognizer.kind for recognizer in pii.RECOGNIZERS if recognizer.base]
    doc_findings = pii.find_pii(read_documents(spark, data_dir))
    return _build_finding_report(
        doc_findings, kinds, lambda kind_rank, start: array(kind_rank, start)
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it passes the document and host rules."""
    return assess_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "host",
        "host_failure_rate",
    )


def _hash_string_array(strings: Column) -> Column:
    return sha2(array_join(strings, ","), 256)


def _build_removal_report(deduplicated: DataFrame, *extra_columns: str) -> DataFrame:
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2(coalesce("kept", lit(b"")), 256).alias("kept_sha256"),
        *extra_columns,
    )


def _build_finding_report(
    doc_findings: DataFrame,
    kinds: Sequence[str],
    sort_key_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Count base findings by kind and list findings sorted by ``sort_key_fn(kind_rank, start)``."""

    def to_sortable_label(finding: Column) -> Column:
        kind_rank = nullif(array_position(lit(list(kinds)), finding.kind), lit(0))
        sort_key = sort_key_fn(coalesce(kind_rank, lit(len(kinds) + 1)), finding.start)
        label = concat_ws(":", finding.kind, finding.start, finding.end)
        return struct(sort_key.alias("place"), label.alias("label"))

    def build_sorted_labels(findings: Column | str) -> Column:
        return sort_array(transform(findings, to_sortable_label)).label

    def count_findings(kind: str) -> Column:
        return (
            size(F.filter(base_findings, lambda f: f.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_findings = F.filter("findings", lambda finding: finding.base)
    return doc_findings.select(
        "doc_id",
        *map(count_findings, kinds),
        _hash_string_array(build_sorted_labels(base_findings)).alias("base_sha256"),
        array_join(build_sorted_labels("findings"), ",").alias("spans"),
    )
