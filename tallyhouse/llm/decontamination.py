"""Benchmark decontamination as a prefix-filtered containment join (Xiao et al., WWW 2008).

Each benchmark window is a set of shingles at known offsets. Any document span that contains the
window also contains its rarest shingle, so only that prefix is used as the join key. The shingle's
offset determines a single candidate span, which is bounds-checked and then verified word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    arrow_udf,
    asc_nulls_first,
    bit_or,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    rank,
    sequence,
    shiftright,
    sort_array,
    transform,
    when,
    zip_with,
)

from tallyhouse.llm.arrays import (
    Shingles,
    Spans,
    TextBlock,
    byte_class,
    hash_spans,
    split_batches,
    to_list_array,
    sizes_to_offsets,
    build_shingles,
)
from tallyhouse.llm.corpus import (
    DOC_KEY,
    select_with_doc_key,
    select_keyed_rows,
    select_keyed_texts,
    text_column,
)
from tallyhouse.llm.screening import prefiltered_anti_join
from tallyhouse.llm.spans import merge_spans, empty_spans, total_length
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize, working_copies

# A word is a run of digits, letters and non-ASCII characters. A-Z is lowercased beforehand.
_WORD_BYTES = byte_class(
    [*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)]
)
_MAX_FILTER_BYTES = 1 << 23


@dataclass(frozen=True)
class OverlapConfig:
    """A match is ``window_words`` consecutive item words, up to ``max_changed_words`` substituted.

    A shorter item forms a single window and must match exactly. ``shingle_words`` tunes candidate
    generation and does not affect the results.
    """

    window_words: int = 10
    max_changed_words: int = 0
    shingle_words: int = 3

    def __post_init__(self) -> None:
        if not 0 < self.prefix_size <= self.window_words - self.shingle_words + 1:
            raise ValueError(
                "a window must keep one shingle whichever of its words are changed"
            )

    @property
    def prefix_size(self) -> int:
        """One more than the maximum number of shingles that substitutions can invalidate."""
        return self.max_changed_words * self.shingle_words + 1


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Find matches of ``benchmark`` (``item_id``, ``text``) windows in each document's full text.

    Returns ``doc_id``, ``n_words``, the merged matches as ``spans`` of word positions, their
    total length ``n_hit``, and the sorted distinct ``item_ids``.

    Documents and items with null or empty text have no words and never match. Items with a null id
    still match but are omitted from ``item_ids``. Duplicate items count once; duplicate documents
    and documents with a null id each get a row. Other columns are ignored. An empty benchmark
    leaves all documents clean, and empty ``docs`` produces no rows.
    """
    hits = _find_occurrences(docs, benchmark, config)
    items_by_doc = hits.groupBy(*DOC_KEY).agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    doc_matches = lookup_join(
        merge_spans(hits), items_by_doc, DOC_KEY, nulls_match=True
    )
    word_counts = select_with_doc_key(docs, _word_count(text_column()).alias("n_words"))
    spans = coalesce("spans", empty_spans())
    return lookup_join(
        word_counts, doc_matches, DOC_KEY, "left", nulls_match=True
    ).select(
        "doc_id",
        "n_words",
        spans.alias("spans"),
        total_length(spans).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the documents with no ``find_contamination`` matches, preserving all columns."""
    contaminated_keys = (
        _find_occurrences(docs, benchmark, config).select(*DOC_KEY).distinct()
    )
    return prefiltered_anti_join(
        select_keyed_rows(docs), contaminated_keys, DOC_KEY
    ).select("row.*")


def _find_occurrences(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return the ``DOC_KEY``, ``start``, ``end`` and ``item_id`` of every verified match."""
    texts = select_keyed_texts(docs)
    with working_copies(docs.sparkSession, "benchmark") as store:
        windows = store(_build_benchmark_windows(benchmark, config))
        prefixes = store(_select_rarest_shingles(windows, texts, config))
        candidates = _build_postings(texts, _TokenFilter.of(prefixes), config).join(
            prefixes, "token"
        )
        hits = (
            _verify_candidates(candidates, config)
            .join(windows, "window")
            .drop("window")
        )
        return materialize(hits, "benchmark-hits")


def _verify_candidates(candidates: DataFrame, config: OverlapConfig) -> DataFrame:
    """Keep candidates whose aligned window is within the document bounds and matches its words."""
    size = F.size("window")
    window_start = col("lead") - col("offset")
    in_bounds = (window_start >= 0) & (window_start + size <= F.size("context"))
    mismatches = zip_with(
        F.slice("context", window_start + 1, size), "window", lambda a, b: a != b
    )
    max_mismatches = when(
        size == config.window_words, config.max_changed_words
    ).otherwise(0)
    matches = candidates.where(
        when(in_bounds, F.size(array_remove(mismatches, False)) <= max_mismatches)
    )
    start = col("position") - col("offset")
    return matches.select(
        *DOC_KEY, start.alias("start"), (start + size).alias("end"), "window"
    )


def _build_benchmark_windows(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return distinct (``item_id``, ``window``) pairs, where ``window`` is an array of words."""

    @arrow_udf("array<string>")
    def split_words(texts: pa.Array) -> pa.Array:
        block, words = _tokenize_words(texts)
        return to_list_array(
            pa.array(_extract_word_bytes(block, words, slice(None)), pa.string()),
            words.offsets,
        )

    items = benchmark.select("item_id", split_words(text_column()).alias("words"))
    starts = sequence(
        lit(1), greatest(F.size("words") - config.window_words + 1, lit(1))
    )
    windows = transform(
        starts, lambda start: F.slice("words", start, config.window_words)
    )
    item_windows = items.select("item_id", explode(windows).alias("window"))
    return item_windows.where(F.size("window") > 0).distinct()


def _select_rarest_shingles(
    windows: DataFrame, texts: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Select each window's shingles with the lowest corpus frequency, with their window offsets."""
    width = least(F.size("window"), lit(config.shingle_words))
    distinct_windows = windows.select("window", width.alias("width")).distinct()
    tokens = _shingle_tokens(array_join("window", " "), col("width"))
    shingles = distinct_windows.select(
        "window", "width", posexplode(tokens).alias("offset", "token")
    )
    counts = _count_corpus_tokens(texts, _TokenFilter.of(shingles))
    by_rarity = Window.partitionBy("window").orderBy(
        asc_nulls_first("count"), "token", "offset"
    )
    ranked = shingles.join(counts, "token", "left").withColumn(
        "rank", rank().over(by_rarity)
    )
    return ranked.where(col("rank") <= config.prefix_size).select(shingles.columns)


class _TokenFilter(NamedTuple):
    """A bounded-size bitmap for token membership tests, with a low false positive rate."""

    bits: np.ndarray
    widths: list[int]

    @classmethod
    def of(cls, shingles: DataFrame) -> _TokenFilter:
        count, widths = shingles.agg(F.count("*"), collect_set("width")).first()
        n_bytes = min(1 << (128 * count + 7).bit_length(), _MAX_FILTER_BYTES)
        word_index = shiftright("token", 6).bitwiseAND(n_bytes // 8 - 1).alias("word")
        bit_mask = expr("shiftleft(1L, cast(token & 63 AS int))")
        bitmap_words = (
            shingles.groupBy(word_index).agg(bit_or(bit_mask).alias("bits")).toArrow()
        )
        bits = np.zeros(n_bytes // 8, np.int64)
        bits[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()
        return cls(bits, widths)

    def passing(self, block: TextBlock, words: Spans) -> Iterator[Shingles]:
        word_hashes = hash_spans(block.raw, words.starts, words.ends)
        for width in self.widths:
            hashes, first_words, rows = build_shingles(
                word_hashes, words.offsets, width
            )
            tokens = hashes.view(np.int64)
            in_filter = (
                self.bits[(tokens >> 6) & (len(self.bits) - 1)] >> (tokens & 63) & 1
            )
            matches = np.flatnonzero(in_filter)
            yield Shingles(tokens[matches], first_words[matches], rows[matches])


def _count_corpus_tokens(texts: DataFrame, token_filter: _TokenFilter) -> DataFrame:
    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            for shingles in token_filter.passing(*_tokenize_words(batch["text"])):
                token_counts = np.unique(shingles.hashes, return_counts=True)
                yield pa.record_batch(list(token_counts), ["token", "count"])

    partial_counts = texts.select("text").mapInArrow(
        count_tokens, "token long, count long"
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def _build_postings(
    texts: DataFrame, token_filter: _TokenFilter, config: OverlapConfig
) -> DataFrame:
    """Build a posting for each token occurrence that passes the filter.

    ``context`` contains the surrounding words, ``lead`` of which precede the token.
    """

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            block, words = _tokenize_words(batch["text"])
            for tokens, first_words, rows in token_filter.passing(block, words):
                starts = np.maximum(
                    first_words - config.window_words + 1, words.offsets[rows]
                )
                ends = np.minimum(
                    first_words + config.window_words, words.offsets[rows + 1]
                )
                contexts = [
                    _extract_word_bytes(block, words, slice(*bounds))
                    for bounds in zip(starts, ends)
                ]
                yield pa.record_batch(
                    {
                        **{name: batch[name].take(rows) for name in DOC_KEY},
                        "token": tokens,
                        "position": first_words - words.offsets[rows],
                        "lead": (first_words - starts).astype(np.int32),
                        "context": pa.array(contexts, pa.list_(pa.string())),
                    }
                )

    return texts.mapInArrow(
        emit_postings,
        "doc_id long, text_hash long, token long, position long, lead int, context array<string>",
    )


def _tokenize_words(texts: pa.Array) -> tuple[TextBlock, Spans]:
    block = TextBlock.of(texts).lower()
    return block, block.words(_WORD_BYTES)


def _extract_word_bytes(
    block: TextBlock, words: Spans, word_slice: slice
) -> list[bytes]:
    bounds = zip(words.starts[word_slice].tolist(), words.ends[word_slice].tolist())
    return [block.raw[start:end] for start, end in bounds]


def _word_count(text: Column) -> Column:
    @arrow_udf("long")
    def word_count(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate(
                [np.diff(_tokenize_words(b["text"])[1].offsets) for b in batches]
            )
        )

    return word_count(text)


def _shingle_tokens(text: Column, width: Column) -> Column:
    @arrow_udf("array<long>")
    def shingle_tokens(texts: pa.Array, widths: pa.Array) -> pa.Array:
        block, words = _tokenize_words(texts)
        word_hashes = hash_spans(block.raw, words.starts, words.ends)
        widths = widths.to_numpy()
        offsets = sizes_to_offsets(np.diff(words.offsets) - widths + 1)
        tokens = np.zeros(offsets[-1], np.uint64)
        for width in np.unique(widths).tolist():
            hashes, _, rows = build_shingles(word_hashes, words.offsets, width)
            tokens[np.repeat(widths, np.diff(offsets)) == width] = hashes[
                widths[rows] == width
            ]
        return to_list_array(tokens.view(np.int64), offsets)

    return shingle_tokens(text, width)
