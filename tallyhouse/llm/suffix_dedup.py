"""Exact deduplication of long substrings using suffix arrays and longest previous factors.

A suffix array of the whole corpus would not fit on one machine, so suffixes are partitioned into
buckets such that any two with the same first ``min_bytes`` bytes share a bucket:

* Those bytes are the suffix's *window*. Its *anchor* (minimizer) is the position in the first half
  with the lowest hash. The bucket key is the hash of the half window starting at the anchor.
* Consecutive windows usually share an anchor and are shuffled together as one *segment*.
* A segment that is alone in its bucket has no matches, so its text is never shuffled. Identical
  segments are deduplicated to their first occurrence, so a million copies cost the same as two.
* Buckets that are still oversized are split using longer shared substrings of their windows.

A bounded-size suffix array is then built for each bucket. The same algorithm finds repeated word
sequences by encoding each text as a sequence of word hashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    TextBlock,
    hash_spans,
    split_batches,
    sliding_integer_view,
    mix64,
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_start_mask,
)
from tallyhouse.llm.corpus import DOC_KEY, select_keyed_texts
from tallyhouse.llm.screening import matching, split_by_key_bitmap
from tallyhouse.llm.spans import (
    select_duplicate_spans,
    remove_spans,
    find_first_occurrences,
    merge_spans,
    filter_repeated_spans,
    total_length,
)
from tallyhouse.llm.suffix_arrays import (
    longest_next_factors,
    longest_previous_factors,
    build_suffix_array,
)
from tallyhouse.operators.joins import lookup_join, union_all
from tallyhouse.sources.scratch import Materializer, working_copies

_SPAN_SCHEMA = "doc_id long, text_hash long, start long, end long"
_SEGMENT_SCHEMA = f"{_SPAN_SCHEMA}, anchor long, bucket long, digest long"
_SEGMENT_KEY = ("bucket", "digest")
_STRIPS_PER_DIVISION = 6
_BLOCK_BYTES = 1 << 17


class _WindowConfig(NamedTuple):
    """A sliding window of ``size`` symbols, each encoded by ``spell`` as ``symbol_bytes`` bytes.

    The encoded block's offsets and all search positions are measured in symbols.
    """

    size: int
    symbol_bytes: int = 1
    spell: Callable[[pa.Array], TextBlock] = TextBlock.of

    @property
    def anchor_choices(self) -> int:
        return self.size - self.size // 2 + 1


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    keep_first: bool = True,
    bucket_limit: int = 512,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also starts earlier in the corpus.

    Texts are compared as UTF-8 bytes and ordered by id. Matches may be in the same text and may
    overlap, but never span texts, and are all evaluated against the original input. With
    ``keep_first=False``, later occurrences count too, so every copy is removed. Buckets with more
    than ``bucket_limit`` segments are split, which bounds memory without affecting the result.
    Returns the same columns as ``remove_spans``.

    A repeated passage of many short words may still be too short to remove. ``passage_words`` adds
    the column ``n_repeated_words``: the number of input words in a sequence of that many words that
    repeats under the same rules, ignoring ASCII whitespace differences. No other column changes.

    Null and empty texts are preserved. Documents with a null id sort last, and texts with the same
    id are ordered by hash. Rows with the same id and text tie as the first occurrence and get the
    same result. Long texts are searched in full, other columns are ignored, and empty input
    produces empty output.
    """
    with working_copies(docs.sparkSession, "repeats") as store:

        def find_merged_repeats(window: _WindowConfig) -> DataFrame:
            with working_copies(docs.sparkSession, "stretches") as store_temp:
                spans = _find_repeated_windows(
                    docs, window, keep_first, store_temp, bucket_limit
                )
                return store(merge_spans(spans))

        if passage_words is None:
            return remove_spans(docs, find_merged_repeats(_byte_window(min_bytes)))
        windows = _byte_window(min_bytes), _word_window(passage_words)
        removals, passages = map(find_merged_repeats, windows)
        word_counts = passages.select(*DOC_KEY, total_length("spans").alias("words"))
        by_doc = union_all([removals, word_counts]).groupBy(*DOC_KEY)
        removals_with_counts = by_doc.agg(
            any_value("spans", True).alias("spans"),
            F.max("words").alias("n_repeated_words"),
        )
        return remove_spans(docs, removals_with_counts).fillna(0, "n_repeated_words")


def find_repeated_spans(
    docs: DataFrame,
    min_bytes: int,
    keep_first: bool,
    store: Materializer,
    bucket_limit: int = 512,
    known: DataFrame | None = None,
) -> DataFrame:
    """Return possibly overlapping spans that cover the repeated windows of ``min_bytes`` bytes.

    ``known`` holds spans already known to occur earlier in the corpus. Windows inside them cannot
    be first occurrences, so they are excluded from both the search and the result.
    """
    return _find_repeated_windows(
        docs, _byte_window(min_bytes), keep_first, store, bucket_limit, known
    )


def _byte_window(min_bytes: int) -> _WindowConfig:
    if min_bytes < 16:
        raise ValueError("min_bytes must be at least 16")
    return _WindowConfig(min_bytes)


def _word_window(passage_words: int) -> _WindowConfig:
    if passage_words < 2:
        raise ValueError("passage_words must be at least 2")
    return _WindowConfig(passage_words, 8, _hash_words)


def _hash_words(texts: pa.Array) -> TextBlock:
    """Encode each text as 64-bit word hashes, terminated by a zero instead of a line feed."""
    block = TextBlock.of(texts)
    starts, ends, offsets = block.words()
    hashes = np.insert(hash_spans(block.raw, starts, ends), offsets[1:], 0)
    return TextBlock(hashes.tobytes(), offsets + np.arange(len(offsets)))


def _find_repeated_windows(
    docs: DataFrame,
    window: _WindowConfig,
    keep_first: bool,
    store: Materializer,
    bucket_limit: int,
    known: DataFrame | None = None,
) -> DataFrame:
    texts = select_keyed_texts(docs)
    if known is not None:
        texts = _with_skip_ranges(texts, known, window.size, store)
    with working_copies(docs.sparkSession, "anchors") as store_temp:
        segments = filter_repeated_spans(
            store_temp(_build_segments(texts, window)), "bucket", store
        )
    strip_width = window.anchor_choices
    removals, segments_to_sort = [], []
    while True:
        first_occurrences = store(find_first_occurrences(segments, _SEGMENT_KEY))
        removals.append(
            select_duplicate_spans(
                segments, first_occurrences, _SEGMENT_KEY, keep_first
            )
        )
        bucket_sizes = first_occurrences.groupBy("bucket").agg(
            F.count("*").alias("crowd")
        )
        candidates = lookup_join(
            first_occurrences.drop("copies"),
            bucket_sizes.where(col("crowd") > 1),
            ["bucket"],
        )
        if "bytes" not in candidates.columns:
            candidates = _with_segment_bytes(candidates, docs, window, store)
        candidates = store(candidates)
        segments_to_sort.append(candidates.where(col("crowd") <= bucket_limit))
        segments_to_split = candidates.where(col("crowd") > bucket_limit)
        # The loop terminates: at width 1, a bucket's segments are identical and deduplicate to one.
        if segments_to_split.isEmpty():
            break
        strip_width = math.ceil(strip_width / _STRIPS_PER_DIVISION)
        segments = _split_segments(segments_to_split, strip_width, window)
    removals.append(
        _find_matching_windows(
            union_all(segments_to_sort), window, keep_first, bucket_limit
        )
    )
    return union_all(removals)


def _with_skip_ranges(
    texts: DataFrame, known: DataFrame, size: int, store: Materializer
) -> DataFrame:
    """Add ``skips``: the start position ranges of windows inside ``known`` spans, or null."""
    start_ranges = known.withColumn("end", col("end") - size + 1)
    skip_ranges = store(merge_spans(start_ranges.where(col("end") > col("start"))))
    candidates, unmatched = split_by_key_bitmap(texts, skip_ranges, DOC_KEY)
    joined = lookup_join(candidates, skip_ranges, DOC_KEY, "left", nulls_match=True)
    return union_all([joined, unmatched]).withColumnRenamed("spans", "skips")


def _window_starts(batch: pa.RecordBatch, block: TextBlock, size: int) -> np.ndarray:
    positions = concat_ranges(
        block.offsets[:-1], np.maximum(np.diff(block.offsets) - size, 0)
    )
    if "skips" not in batch.schema.names:
        return positions
    skip_ranges = batch["skips"].flatten()
    counts = batch["skips"].value_lengths().fill_null(0)
    starts = skip_ranges.field("start").to_numpy()
    ends = skip_ranges.field("end").to_numpy()
    keep_mask = np.ones(len(block.raw), np.bool_)
    keep_mask[
        concat_ranges(
            np.repeat(block.offsets[:-1], counts.to_numpy()) + starts, ends - starts
        )
    ] = False
    return positions[keep_mask[positions]]


def _build_segments(texts: DataFrame, window: _WindowConfig) -> DataFrame:
    """Group windows not in ``skips`` into segments. ``anchor`` is relative to the segment start."""
    size, symbol_bytes, encode = window

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BLOCK_BYTES):
            block = encode(batch["text"])
            positions = _window_starts(batch, block, size)
            anchors = _find_minimizers(block.raw, symbol_bytes, window.anchor_choices)[
                positions
            ]
            is_run_start = run_start_mask(anchors) | run_start_mask(
                positions - np.arange(len(positions))
            )
            starts = positions[is_run_start]
            ends = positions[np.roll(is_run_start, -1)] + size
            anchors = anchors[is_run_start].astype(np.int64)
            rows = np.searchsorted(block.offsets, starts, "right") - 1
            buckets = hash_spans(
                block.raw, anchors * symbol_bytes, (anchors + size // 2) * symbol_bytes
            )
            yield pa.record_batch(
                {
                    **{name: batch[name].take(rows) for name in DOC_KEY},
                    "start": starts - block.offsets[rows],
                    "end": ends - block.offsets[rows],
                    "anchor": anchors - starts,
                    "bucket": buckets.view(np.int64),
                    "digest": hash_spans(
                        block.raw, starts * symbol_bytes, ends * symbol_bytes
                    ).view(np.int64),
                }
            )

    return texts.mapInArrow(segment_batches, _SEGMENT_SCHEMA)


def _find_minimizers(raw: bytes, symbol_bytes: int, width: int) -> np.ndarray:
    """For each window of ``width`` positions, return the leftmost with the lowest 8-byte hash."""
    hashes = mix64(sliding_integer_view(raw, 8)[: len(raw) : symbol_bytes])
    packed_keys = hashes << 32 | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        packed_keys = np.minimum(packed_keys[:-step], packed_keys[step:])
        current_width += step
    return packed_keys.astype(np.uint32)


def _with_segment_bytes(
    segments: DataFrame, docs: DataFrame, window: _WindowConfig, store: Materializer
) -> DataFrame:
    """Add each segment's ``bytes``. A text is transferred once, regardless of its segment count."""
    fields = [name for name in segments.columns if name not in DOC_KEY]
    segments_by_doc = segments.groupBy(*DOC_KEY).agg(
        collect_list(struct(*fields)).alias("wanted")
    )
    texts = matching(select_keyed_texts(docs), store(segments_by_doc), DOC_KEY)

    def slice_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            block, spans = window.spell(batch["text"]), batch["wanted"].flatten()
            rows = offsets_to_parent_indices(
                sizes_to_offsets(batch["wanted"].value_lengths().to_numpy())
            )
            starts = (
                block.offsets[rows] + spans.field("start").to_numpy()
            ) * window.symbol_bytes
            ends = (
                block.offsets[rows] + spans.field("end").to_numpy()
            ) * window.symbol_bytes
            yield pa.record_batch(
                {
                    **{name: batch[name].take(rows) for name in DOC_KEY},
                    **{name: spans.field(name) for name in fields},
                    "bytes": [
                        block.raw[s:e] for s, e in zip(starts.tolist(), ends.tolist())
                    ],
                }
            )

    schema = ", ".join(
        [*(f"{name} long" for name in (*DOC_KEY, *fields)), "bytes binary"]
    )
    return texts.mapInArrow(slice_texts, schema)


def _split_segments(
    segments: DataFrame, width: int, window: _WindowConfig
) -> DataFrame:
    """Split segments by anchor offset into sub-segments (strips) with finer-grained bucket keys.

    All windows in a strip share a substring only ``width - 1`` symbols shorter than a window. Its
    position depends only on the window's content, so identical windows still share a bucket.
    """
    size = window.size
    symbol_bytes = window.symbol_bytes

    def slice_symbols(start: Column, count: Column | int) -> Column:
        return substring(
            "bytes", (start * symbol_bytes + 1).cast("int"), count * symbol_bytes
        )

    anchor = col("anchor")
    strip_offset = col("strip") * width
    last_anchor = anchor - (col("end") - col("start") - size)
    strip_ids = sequence(floor(last_anchor / width), floor(anchor / width))
    max_offset = least(anchor, strip_offset + width - 1)
    min_offset = greatest(last_anchor, strip_offset)
    strip_bytes = slice_symbols(anchor - max_offset, max_offset - min_offset + size)
    shared_bytes = slice_symbols(anchor - strip_offset, size - width + 1)
    return segments.withColumn("strip", explode(strip_ids)).select(
        *DOC_KEY,
        (col("start") + anchor - max_offset).alias("start"),
        (col("start") + anchor - min_offset + size).alias("end"),
        max_offset.alias("anchor"),
        xxhash64(shared_bytes, "strip").alias("bucket"),
        xxhash64(strip_bytes).alias("digest"),
        strip_bytes.alias("bytes"),
    )


def _find_matching_windows(
    segments: DataFrame,
    window: _WindowConfig,
    keep_first: bool,
    segments_per_array: int,
) -> DataFrame:
    """Build a suffix array per group of whole buckets and return the spans of repeated windows."""
    size = window.size
    symbol_bytes = window.symbol_bytes
    depth = size * symbol_bytes

    def find_matches(group: pa.Table) -> pa.Table:
        group = group.sort_by([(name, "ascending") for name in (*DOC_KEY, "start")])
        block = TextBlock.of(group["bytes"])
        window_counts = (np.diff(block.offsets) - 1) // symbol_bytes - size + 1
        byte_offsets = (
            concat_ranges(np.zeros_like(window_counts), window_counts) * symbol_bytes
        )
        suffixes = build_suffix_array(
            block.raw,
            np.repeat(block.offsets[:-1], window_counts) + byte_offsets,
            depth,
        )
        is_duplicate = longest_previous_factors(suffixes) >= depth
        if not keep_first:
            is_duplicate |= longest_next_factors(suffixes) >= depth
        rows = offsets_to_parent_indices(sizes_to_offsets(window_counts))[is_duplicate]
        positions = concat_ranges(group["start"].to_numpy(), window_counts)[
            is_duplicate
        ]
        is_run_start = run_start_mask(rows) | run_start_mask(
            positions - np.arange(len(positions))
        )
        spans = (
            group.select(DOC_KEY)
            .take(rows[is_run_start])
            .append_column("start", [positions[is_run_start]])
        )
        return spans.append_column("end", [positions[np.roll(is_run_start, -1)] + size])

    array_id = pmod("bucket", lit(segments.count() // segments_per_array + 1))
    # Duplicate document rows each produced a copy of the same segment.
    distinct_segments = segments.select(
        array_id.alias("array"), *DOC_KEY, "start", "bytes"
    ).distinct()
    return distinct_segments.groupBy("array").applyInArrow(find_matches, _SPAN_SCHEMA)
