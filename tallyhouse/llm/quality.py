"""Rule-based document quality filtering and host blocking.

A host with a high failure rate is blocked, including its passing documents. Each host's rate is
shrunk towards the mean across hosts with an empirical beta prior, so that a few failing documents
don't block a small host.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    lower,
    nullif,
    regexp_extract,
    struct,
    trim,
    var_samp,
)

from tallyhouse.llm.arrays import (
    CONTINUATION_BYTES,
    Spans,
    TextBlock,
    block_slices,
    byte_class,
    combine,
    hash_spans,
    offsets_to_parent_indices,
    run_start_mask,
    segment_sums,
    build_shingles,
)
from tallyhouse.llm.corpus import text_column
from tallyhouse.llm.screening import prefiltered_anti_join
from tallyhouse.operators.salting import find_hot_keys, salted_join
from tallyhouse.sources.scratch import materialize

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)
REPEAT_WINDOW_WORDS = 5

_SYMBOLS = byte_class(b"#*$%&|<>")
# Bounds on the prior's weight, in documents: at least that of a uniform prior, and finite.
_PRIOR_WEIGHT_BOUNDS = (2.0, 1e6)
# Blocked hosts outside the top N hold too small a share of the rows to cause skew.
_LARGEST_BLOCKED_HOSTS = 1000


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for failing a document and for blocking a host."""

    min_words: int = 10
    max_repeat_word_pct: int = 20
    max_symbols_per_100_words: int = 10
    max_dup_line_pct: int = 30
    max_host_failure_rate: float = 0.5

    def base_failed(self, metrics: Column) -> Column:
        """Return whether a text is too short or has too many words in repeated n-grams."""
        is_repetitive = (
            100 * metrics.n_repeat_words > self.max_repeat_word_pct * metrics.n_words
        )
        return (metrics.n_words < self.min_words) | is_repetitive

    def failed(self, metrics: Column) -> Column:
        """Return whether a text fails a base rule or has too many symbols or duplicate lines."""
        return (
            self.base_failed(metrics)
            | (
                100 * metrics.n_symbols
                > self.max_symbols_per_100_words * metrics.n_words
            )
            | (100 * metrics.n_dup_lines > self.max_dup_line_pct * metrics.n_lines)
        )


class BetaPrior(NamedTuple):
    """A beta prior on host failure rates, as pseudo-counts of failing and passing documents."""

    alpha: float
    beta: float


def assess_quality(
    docs: DataFrame, source_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics for each document and apply the document and host rules.

    ``source_col`` names the column with a URL, domain or source name. Returns ``doc_id``, the
    ``QUALITY_METRICS``, ``base_failed``, ``failed``, ``host``, ``host_failure_rate``,
    ``host_blocked`` and ``kept``.

    A null or empty text has no words and fails; long texts are not truncated. A document without a
    source has no host, so only the document rules apply. Duplicate rows each count and each get a
    result. A value exactly at a threshold passes. Other columns are ignored, and empty input gives
    empty output.
    """
    metrics = col("measures")
    doc_metrics = docs.select(
        "doc_id",
        extract_host(docs[source_col]).alias("host"),
        compute_quality_metrics(text_column()).alias("measures"),
    ).select(
        "doc_id",
        "measures.*",
        rules.base_failed(metrics).alias("base_failed"),
        rules.failed(metrics).alias("failed"),
        "host",
    )
    doc_metrics = materialize(doc_metrics, "text-measures")
    hosts = assess_hosts(doc_metrics, rules).select(
        "host", "host_failure_rate", "host_blocked"
    )
    assessed = _join_host_assessments(doc_metrics, hosts).fillna(
        {"host_blocked": False}
    )
    return assessed.withColumn("kept", ~col("failed") & ~col("host_blocked"))


def drop_low_quality(
    docs: DataFrame, source_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that ``assess_quality`` marks as ``kept``, preserving all columns.

    Metrics are computed twice, which is cheaper than shuffling the texts to join them to their
    results. The largest blocked hosts are removed with an ``isin`` filter, and only rows that may
    belong to another blocked host go through the anti join.
    """

    def apply_rules(df: DataFrame) -> DataFrame:
        doc_metrics = df.withColumn(
            "measures", compute_quality_metrics(col("row.text").cast("string"))
        )
        return doc_metrics.withColumn("failed", rules.failed(col("measures")))

    docs_with_host = docs.select(
        extract_host(docs[source_col]).alias("host"), struct("*").alias("row")
    )
    blocked = (
        assess_hosts(apply_rules(docs_with_host), rules)
        .where("host_blocked")
        .select("host", "n_docs")
    )
    blocked = materialize(blocked, "blocked-hosts")
    top_blocked = [
        row.host for row in blocked.orderBy(desc("n_docs")).take(_LARGEST_BLOCKED_HOSTS)
    ]
    remaining = docs_with_host.where(isnull("host") | ~col("host").isin(top_blocked))
    allowed = prefiltered_anti_join(remaining, blocked.select("host"), ["host"])
    return apply_rules(allowed).where(~col("failed")).select("row.*")


def assess_hosts(
    doc_results: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate ``failed`` by ``host`` into a smoothed failure rate and a blocked flag."""
    by_host = doc_results.where(isnotnull("host")).groupBy("host")
    counts = by_host.agg(
        count("*").alias("n_docs"), count_if("failed").alias("n_failed")
    )
    counts = materialize(counts, "host-counts")
    prior = fit_beta_prior(counts)
    rate = (col("n_failed") + prior.alpha) / (col("n_docs") + prior.alpha + prior.beta)
    return counts.withColumns(
        {"host_failure_rate": rate, "host_blocked": rate > rules.max_host_failure_rate}
    )


def _join_host_assessments(doc_metrics: DataFrame, hosts: DataFrame) -> DataFrame:
    """Left join on ``host``, salting hot keys. Null hosts count as one key and never match."""
    filled = doc_metrics.fillna({"host": ""})
    joined = salted_join(
        [filled, hosts], "host", find_hot_keys([filled], "host"), last_optional=True
    )
    columns = dict.fromkeys([*doc_metrics.columns, *hosts.columns])
    return joined.withColumn("host", nullif("host", lit(""))).select(*columns)


def fit_beta_prior(counts: DataFrame) -> BetaPrior:
    """Fit a beta prior to per-host ``n_failed`` and ``n_docs`` using the method of moments.

    Hosts are weighted equally so the largest don't dominate, and sampling variance is subtracted.
    Falls back to a uniform prior when the data is insufficient or degenerate.
    """
    rate = col("n_failed") / col("n_docs")
    mean, variance, sampling_factor = counts.agg(
        avg(rate), var_samp(rate), avg(1 / col("n_docs"))
    ).first()
    if variance is None or sampling_factor == 1 or mean in (0, 1):
        return BetaPrior(1.0, 1.0)
    correlation = (variance / (mean * (1 - mean)) - sampling_factor) / (
        1 - sampling_factor
    )
    min_weight, max_weight = _PRIOR_WEIGHT_BOUNDS
    weight = (
        min(max(1 / correlation - 1, min_weight), max_weight)
        if correlation > 0
        else max_weight
    )
    return BetaPrior(mean * weight, (1 - mean) * weight)


def extract_host(source: Column) -> Column:
    """Extract the lowercase host, without ``www.``, from a URL or bare name. Null if absent."""
    pattern = (
        r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]*)"
    )
    host = regexp_extract(lower(source.cast("string")), pattern, 1)
    return nullif(trim(host), lit(""))


def compute_quality_metrics(text: Column) -> Column:
    """Return a struct of ``QUALITY_METRICS`` for the full text, split on ASCII whitespace.

    ``word_chars`` counts the code points in words and ``n_symbols`` the characters ``#*$%&|<>``.
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by any 5-gram that occurs twice or more in the text.
    """

    @arrow_udf(f"struct<{', '.join(f'{name}: long' for name in QUALITY_METRICS)}>")
    def compute_metrics_udf(texts: pa.Array) -> pa.Array:
        blocks = (TextBlock.of(texts[row_slice]) for row_slice in block_slices(texts))
        return pa.concat_arrays([_compute_block_metrics(block) for block in blocks])

    # Otherwise Spark would push filters on the metrics, and the UDF's cost, down into every branch.
    return compute_metrics_udf.asNondeterministic()(text)


def _compute_block_metrics(block: TextBlock) -> pa.StructArray:
    words = block.words()
    word_bytes = segment_sums(words.ends - words.starts, words.offsets)
    n_lines, n_distinct_lines = _count_lines(block, words)
    columns = (
        np.diff(words.offsets),
        word_bytes - block.count(CONTINUATION_BYTES),
        block.count(_SYMBOLS),
        n_lines - n_distinct_lines,
        _count_repeated_words(block, words),
        n_lines,
    )
    return pa.StructArray.from_arrays(columns, QUALITY_METRICS)


def _count_lines(block: TextBlock, words: Spans) -> tuple[np.ndarray, np.ndarray]:
    lines = block.lines()
    has_words = np.diff(np.searchsorted(words.starts, lines.ends), prepend=0) > 0
    text_indices = offsets_to_parent_indices(lines.offsets)[has_words]
    hashes = hash_spans(block.raw, lines.starts[has_words], lines.ends[has_words])
    _, distinct_indices = np.unique(combine(hashes, text_indices), return_index=True)
    n_texts = len(block.offsets) - 1
    return np.bincount(text_indices, minlength=n_texts), np.bincount(
        text_indices[distinct_indices], minlength=n_texts
    )


def _count_repeated_words(block: TextBlock, words: Spans) -> np.ndarray:
    word_hashes = hash_spans(block.raw, words.starts, words.ends)
    shingles = build_shingles(word_hashes, words.offsets, REPEAT_WINDOW_WORDS)
    keys = combine(shingles.hashes, shingles.owners)
    sorted_keys = np.sort(keys)
    is_repeated = pc.is_in(keys, pa.array(sorted_keys[~run_start_mask(sorted_keys)]))
    repeat_starts = shingles.firsts[is_repeated.to_numpy(zero_copy_only=False)]
    covered = np.zeros(len(word_hashes), np.bool_)
    for offset in range(REPEAT_WINDOW_WORDS):
        covered[repeat_starts + offset] = True
    return segment_sums(covered, words.offsets)
