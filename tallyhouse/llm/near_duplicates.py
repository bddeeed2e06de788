"""Near-duplicate detection based on the Jaccard similarity of word shingle sets.

Shingles, texts and sets are identified by 64-bit hashes. Barring collisions, matching is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, when, xxhash64

from tallyhouse.llm.arrays import (
    TextBlock,
    hash_spans,
    split_batches,
    to_list_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
    run_start_mask,
    segment_sums,
    build_shingles,
)
from tallyhouse.llm.corpus import (
    DOC_KEY,
    corpus_sort_key,
    select_with_doc_key,
    select_keyed_rows,
    select_keyed_texts,
)
from tallyhouse.llm.screening import prefiltered_anti_join, matching
from tallyhouse.llm.set_join import min_overlap, similarity_self_join
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import Materializer, materialize, working_copies

# Prefilter sample rate, as a multiple of the largest fraction of unshared shingles a match allows.
_PREFILTER_MARGIN = 1.5


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size and minimum Jaccard similarity for linking two texts as near duplicates.

    ``cell_sets`` and ``small_up_to`` are passed to ``similarity_self_join`` and only affect how
    the work is partitioned.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)
    cell_sets: int = 512
    small_up_to: int | None = None


def near_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates and return ``n_shingles``, ``component_id`` and ``n_links`` per row.

    Texts are split on ASCII whitespace and A-Z is lowercased. A text shorter than the shingle size
    yields one shingle. ``component_id`` is the smallest id in the document's connected component,
    including its own, and ``n_links`` is the number of other rows it links to directly.

    A null or blank text has no shingles and no links. The threshold is inclusive. Duplicate rows
    count as copies and each get a result. Rows with a null id link normally, and ``component_id``
    is null only if every id in the cluster is null. Long texts are not truncated, other columns
    are ignored, and empty input gives empty output.
    """
    component = when(col("n_links") > 0, col("first.doc_id")).otherwise(col("doc_id"))
    with working_copies(docs.sparkSession, "near-duplicates") as materializer:
        doc_keys = materializer(select_with_doc_key(docs))
        clusters = _cluster_texts(
            docs, doc_keys, config, materializer, count_links=True
        )
        clusters = lookup_join(doc_keys, clusters, ["text_hash"])
        clusters = clusters.select(
            "doc_id", "n_shingles", component.alias("component_id"), "n_links"
        )
        return materialize(clusters, "near-duplicate-classes")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per ``near_duplicate_classes`` cluster, preserving all columns.

    The row with the smallest id is kept, with ties broken by smallest text hash, then row hash.
    Links aren't counted here, so texts that link to the hub of a large group don't need pairwise
    comparison.
    """
    with working_copies(docs.sparkSession, "near-duplicates") as materializer:
        clusters = _cluster_texts(
            docs, select_with_doc_key(docs), config, materializer, count_links=False
        )
        linked = clusters.where(col("n_links") > 0).select("text_hash", "first")
        linked = materialize(linked, "linked-texts")
    canonical_keys = linked.where(col("text_hash") == col("first.text_hash")).select(
        "first.*"
    )
    keyed_rows = select_keyed_rows(docs)
    canonical = matching(keyed_rows, canonical_keys, DOC_KEY).groupBy(*DOC_KEY)
    canonical = canonical.agg(
        min_by("row", xxhash64(col("row").cast("string"))).alias("row")
    )
    return (
        prefiltered_anti_join(keyed_rows, linked.drop("first"), ["text_hash"])
        .unionByName(canonical)
        .select("row.*")
    )


def _cluster_texts(
    docs: DataFrame,
    doc_keys: DataFrame,
    config: SimilarityConfig,
    materializer: Materializer,
    count_links: bool,
) -> DataFrame:
    """Return ``n_shingles``, ``n_links`` and the cluster's ``first`` document per distinct text."""
    texts = doc_keys.groupBy("text_hash").agg(
        count("*").alias("copies"), F.min(corpus_sort_key()).alias("first")
    )
    texts = materializer(texts.join(_prefilter_texts(docs, config), "text_hash"))
    candidate_keys = texts.where("may_link").select("first.doc_id", "text_hash")
    shingled = materializer(
        _with_tokens(
            matching(select_keyed_texts(docs), candidate_keys, DOC_KEY), config
        )
    )

    members = texts.join(shingled.select("text_hash", "set_id").distinct(), "text_hash")
    sets = members.groupBy("set_id").agg(
        F.sum("copies").alias("copies"), F.min("first").alias("first")
    )
    tokens = shingled.select("set_id", "tokens").dropDuplicates(["set_id"])
    clusters = _cluster_sets(
        materializer(tokens.join(sets, "set_id")), config, materializer, count_links
    )

    clustered = lookup_join(
        members.select("text_hash", "n_shingles", "set_id"), clusters, ["set_id"]
    )
    exact_duplicate_links = when(col("n_shingles") > 0, col("copies") - 1).otherwise(0)
    pruned = texts.where(~col("may_link")).withColumn("n_links", exact_duplicate_links)
    columns = ["text_hash", "n_shingles", "n_links", "first"]
    return clustered.select(columns).unionByName(pruned.select(columns))


def _cluster_sets(
    sets: DataFrame,
    config: SimilarityConfig,
    materializer: Materializer,
    count_links: bool,
) -> DataFrame:
    """Return the per-row ``n_links`` and the cluster's ``first`` document for each distinct set."""
    join_options = config.cell_sets, config.small_up_to, count_links
    links = materializer(
        similarity_self_join(
            sets.drop("first"), config.threshold, materializer, *join_options
        )
    )
    # Assign each set to its smallest root so distributed connected components only runs on roots.
    linked = links.groupBy("set_id").agg(
        F.min("root").alias("node"), F.sum("links").alias("links")
    )
    root_edges = links.join(linked, "set_id").select("root", "node").toDF("a", "b")
    linked = lookup_join(linked, connected_components(root_edges), ["node"], "left")
    labelled = sets.join(linked, "set_id", "left").select(
        "set_id",
        "first",
        coalesce("component", "node", "set_id").alias("label"),
        (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
    )
    labelled = materializer(labelled)
    canonical_keys = labelled.groupBy("label").agg(F.min("first").alias("first"))
    return lookup_join(labelled.drop("first"), canonical_keys, ["label"]).drop("label")


def _prefilter_texts(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each distinct text's ``n_shingles`` and whether it ``may_link`` to a different text.

    Only shingles in a fixed part of the hash range are shuffled, so their counts are exact.
    A text with too many unshared shingles in this sample cannot reach the threshold with any other.
    """
    sample_rate = min(_PREFILTER_MARGIN * (1 - config.threshold), 1)

    def sample_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            tokens, offsets = build_shingle_sets(batch["text"], config.shingle_words)
            is_sampled = (tokens & 0xFFFF) <= sample_rate * 0xFFFF
            # Emit the text hash as a sentinel so every text has a row, even if nothing is sampled.
            row_indices = np.append(
                offsets_to_parent_indices(offsets)[is_sampled], np.arange(len(batch))
            )
            text_hashes = batch["text_hash"].to_numpy()
            yield pa.record_batch(
                {
                    "token": np.append(tokens[is_sampled], text_hashes),
                    "text_hash": text_hashes[row_indices],
                    "n_shingles": np.diff(offsets)[row_indices],
                }
            )

    sampled = select_keyed_texts(docs).mapInArrow(
        sample_shingles, "token long, text_hash long, n_shingles long"
    )
    is_sentinel = col("token") == col("text_hash")
    tokens = sampled.groupBy("token").agg(
        F.min("text_hash").alias("text_hash"),
        F.max("text_hash").alias("other"),
        F.max(when(is_sentinel, col("n_shingles"))).alias("n_shingles"),
    )
    texts = tokens.where(col("text_hash") == col("other")).groupBy("text_hash")
    texts = texts.agg(
        F.max("n_shingles").alias("n_shingles"), (count("*") - 1).alias("private")
    )
    size = col("n_shingles")
    may_link = (size > 0) & (
        size - col("private") >= min_overlap(size, config.threshold)
    )
    return texts.select("text_hash", "n_shingles", may_link.alias("may_link"))


def _with_tokens(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            tokens, offsets = build_shingle_sets(batch["text"], config.shingle_words)
            columns = [
                batch["text_hash"],
                segment_sums(tokens, offsets),
                to_list_array(tokens, offsets),
            ]
            yield pa.record_batch(columns, ["text_hash", "set_id", "tokens"])

    return texts.mapInArrow(
        shingle_batches, "text_hash long, set_id long, tokens array<long>"
    )


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    block = TextBlock.of(texts).lower()
    words = block.words()
    word_hashes = hash_spans(block.raw, words.starts, words.ends)
    # Zero-pad short texts to the length of one shingle.
    word_counts = np.diff(words.offsets)
    padding = np.where(word_counts > 0, np.maximum(shingle_words - word_counts, 0), 0)
    word_hashes = np.insert(word_hashes, np.repeat(words.offsets[1:], padding), 0)
    hashes, _, text_indices = build_shingles(
        word_hashes, sizes_to_offsets(word_counts + padding), shingle_words
    )

    tokens = hashes.view(np.int64)
    offsets = sizes_to_offsets(np.bincount(text_indices, minlength=len(texts)))
    for start, end in pairwise(offsets.tolist()):
        tokens[start:end].sort()
    distinct_mask = run_start_mask(tokens) | run_start_mask(text_indices)
    return tokens[distinct_mask], sizes_to_offsets(segment_sums(distinct_mask, offsets))
