"""Substring deduplication by content-defined chunking with a gear hash (Xia et al., ATC 2016).

Chunk boundaries are placed where the rolling hash falls below a threshold. They depend on content
rather than position, so a passage yields the same chunks regardless of earlier insertions.

Matching digests identify the interior of a duplicate span. Its edges share chunks with other text,
and a short duplicate may contain no complete chunk, so the remainder is searched byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import (
    CONTINUATION_BYTES,
    TextBlock,
    hash_spans,
    split_batches,
    mix64,
)
from tallyhouse.llm.corpus import DOC_KEY, select_keyed_texts
from tallyhouse.llm.spans import (
    select_duplicate_spans,
    remove_spans,
    find_first_occurrences,
    merge_spans,
    filter_repeated_spans,
)
from tallyhouse.llm.suffix_dedup import find_repeated_spans
from tallyhouse.operators.joins import union_all
from tallyhouse.sources.scratch import working_copies

# The hash shifts by one bit per byte, so 16 bits give a rolling window of 16 bytes.
_HASH_BITS = 16
_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)


@dataclass(frozen=True)
class ChunkSizes:
    """Minimum, target and maximum chunk sizes in bytes. A text's final chunk may be smaller."""

    least: int = 24
    usual: int = 48
    most: int = 192

    def __post_init__(self) -> None:
        if not 4 <= self.least < self.usual <= self.most:
            raise ValueError("chunk sizes must satisfy 4 <= least < usual <= most")


def remove_repeated_chunks(
    docs: DataFrame,
    sizes: ChunkSizes = ChunkSizes(),
    min_match_bytes: int = 96,
    keep_first: bool = True,
) -> DataFrame:
    """Remove substrings that occur earlier in the same document or in one with a smaller id.

    Duplicates of at least ``min_match_bytes`` (which must be 16 or more) are removed in full.
    Shorter ones are kept so common phrases are not stripped from sentences, unless an entire text
    duplicates another. If ``keep_first`` is false, the first occurrence is also removed. ``sizes``
    does not affect the result. Returns the columns of ``remove_spans``, with spans in bytes.
    Multi-byte characters are never split, so a partially matched character is kept.

    Null and empty texts are unchanged. Null ids sort last, and ties on id are broken by text hash.
    Rows with the same id and text tie for first occurrence and get the same result. Long texts are
    chunked in full, other columns are ignored, and empty input gives empty output.
    """
    if min_match_bytes < 16:
        raise ValueError("min_run_bytes must be at least 16")
    with working_copies(docs.sparkSession, "repeats") as materialize:
        with working_copies(docs.sparkSession, "chunks") as materialize_temp:
            chunks = materialize_temp(
                content_defined_chunks(docs, sizes, min_match_bytes - 1)
            )
            chunks = filter_repeated_spans(chunks, "digest", materialize_temp)
            first_spans = materialize(find_first_occurrences(chunks, ["digest"]))
            duplicate_spans = materialize(
                select_duplicate_spans(chunks, first_spans, ["digest"], keep_first=True)
            )
        remaining_spans = find_repeated_spans(
            docs, min_match_bytes, keep_first, materialize, known=duplicate_spans
        )
        spans_to_remove = union_all(
            [duplicate_spans, remaining_spans]
            if keep_first
            else [duplicate_spans, remaining_spans, first_spans]
        )
        return remove_spans(docs, merge_spans(spans_to_remove), whole_characters=True)


def content_defined_chunks(
    docs: DataFrame, sizes: ChunkSizes = ChunkSizes(), overlap: int = 0
) -> DataFrame:
    """Return one row per chunk, with ``DOC_KEY``, ``start``, ``end`` and a 64-bit ``digest``.

    Each chunk is extended by the next ``overlap`` bytes of its text. Chunks that are then fully
    contained in the previous chunk are dropped.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            block = TextBlock.of(batch["text"])
            starts, ends = _find_chunk_boundaries(block, sizes)
            rows = np.searchsorted(block.offsets, starts, "right") - 1
            ends = np.minimum(ends + overlap, block.offsets[rows + 1] - 1)
            keep_mask = (ends - starts > overlap) | (starts == block.offsets[rows])
            starts, ends, rows = starts[keep_mask], ends[keep_mask], rows[keep_mask]
            yield pa.record_batch(
                {
                    **{name: batch[name].take(rows) for name in DOC_KEY},
                    "start": starts - block.offsets[rows],
                    "end": ends - block.offsets[rows],
                    "digest": hash_spans(block.raw, starts, ends).view(np.int64),
                }
            )

    schema = "doc_id long, text_hash long, start long, end long, digest long"
    return select_keyed_texts(docs).mapInArrow(chunk_batches, schema)


def gear_hashes(raw: bytes) -> np.ndarray:
    """Compute the rolling hash ``hash = (hash << 1) + gear[byte]`` at each byte.

    The recurrence is linear, so each vectorized pass can double the window size.
    """
    hashes = _GEAR_TABLE[np.frombuffer(raw, np.uint8)]
    window_size = 1
    while window_size < _HASH_BITS:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


def _find_chunk_boundaries(
    block: TextBlock, sizes: ChunkSizes
) -> tuple[np.ndarray, np.ndarray]:
    is_continuation = block.flags(CONTINUATION_BYTES)
    below_threshold = gear_hashes(block.raw) <= ((1 << _HASH_BITS) - 1) // (
        sizes.usual - sizes.least
    )
    candidates = np.flatnonzero(below_threshold[:-1] & ~is_continuation[1:]) + 1
    candidate_ranges = pairwise(np.searchsorted(candidates, block.offsets).tolist())
    min_size = sizes.least
    max_size = sizes.most
    starts = []
    ends = []
    for (start, next_start), (lo, hi) in zip(
        pairwise(block.offsets.tolist()), candidate_ranges
    ):
        text_end, boundaries = next_start - 1, [start]
        for candidate in [*candidates[lo:hi].tolist(), text_end]:
            while candidate - start > max_size:
                start += max_size
                while is_continuation[start] and start - boundaries[-1] > max_size - 3:
                    start -= 1
                boundaries.append(start)
            if candidate - start >= min_size or start < candidate == text_end:
                boundaries.append(start := candidate)
        starts += boundaries[:-1]
        ends += boundaries[1:]
    return np.array(starts, np.int64), np.array(ends, np.int64)
