"""Find, merge and remove duplicate spans in documents.

A span DataFrame has the ``DOC_KEY`` columns, ``start`` and an exclusive ``end``.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    make_valid_utf8,
    octet_length,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from tallyhouse.llm.corpus import DOC_KEY, corpus_sort_key, select_keyed_texts
from tallyhouse.llm.screening import matching, split_by_key_bitmap
from tallyhouse.operators.joins import lookup_join, find_duplicate_keys
from tallyhouse.sources.scratch import Materializer, materialize

SPAN_COLUMNS = (*DOC_KEY, "start", "end")


def filter_repeated_spans(spans: DataFrame, key: str, store: Materializer) -> DataFrame:
    """Keep spans whose ``key`` occurs more than once, which prunes most spans early."""
    return store(matching(spans, store(find_duplicate_keys(spans, key)), [key]))


def find_first_occurrences(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's first span in corpus order, with its occurrence count as ``copies``."""
    extra_columns = [
        name for name in spans.columns if name not in (*keys, *DOC_KEY, "start")
    ]
    first_occurrences = spans.groupBy(*keys).agg(
        count("*").alias("copies"),
        F.min(corpus_sort_key("start", *extra_columns)).alias("first"),
    )
    return first_occurrences.select(*keys, "copies", "first.*").drop("no_id")


def select_duplicate_spans(
    spans: DataFrame,
    first_occurrences: DataFrame,
    keys: Sequence[str],
    keep_first: bool,
) -> DataFrame:
    """Return spans with duplicate keys, excluding first occurrences if ``keep_first`` is set."""
    duplicate_keys = first_occurrences.where(col("copies") > 1).select(
        *keys, corpus_sort_key("start").alias("first")
    )
    duplicates = lookup_join(spans.select(*keys, *SPAN_COLUMNS), duplicate_keys, keys)
    if keep_first:
        duplicates = duplicates.where(corpus_sort_key("start") != col("first"))
    return duplicates.select(*SPAN_COLUMNS)


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans into one sorted ``spans`` array per document."""
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    # Duplicate rows yield identical spans, so a document's length bounds its distinct span count.
    with_gaps = (
        spans.select(*SPAN_COLUMNS)
        .distinct()
        .withColumn("gap", col("start") > prev_max_end)
    )
    runs = with_gaps.withColumn("run", count_if("gap").over(doc_window)).groupBy(
        *DOC_KEY, "run"
    )
    runs = runs.agg(F.min("start").alias("start"), F.max("end").alias("end"))
    sorted_spans = sort_array(collect_list(struct("start", "end")))
    return runs.groupBy(*DOC_KEY).agg(sorted_spans.alias("spans"))


def empty_spans() -> Column:
    """Return an empty array of spans."""
    return array().cast("array<struct<start: long, end: long>>")


def total_length(spans: Column | str) -> Column:
    """Return the total length of the spans in an array."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )


def remove_spans(
    docs: DataFrame, removals: DataFrame, whole_characters: bool = False
) -> DataFrame:
    """Remove the byte ranges returned by ``merge_spans`` from each document's text.

    The ranges are materialized eagerly, so their upstream data can be released afterwards.
    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``spans``, the remaining bytes as ``kept``, and
    their decoded form as ``text``, with partially removed characters replaced by U+FFFD.
    ``whole_characters`` narrows the ranges so that no character is split. Any extra columns of
    ``removals`` are appended, and are null for documents absent from ``removals``.
    """

    @arrow_udf("binary")
    def remove_ranges_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_remove_byte_ranges, texts.to_pylist(), spans.to_pylist()), pa.binary()
        )

    removals = materialize(removals, "removals")
    candidates, unmatched = split_by_key_bitmap(
        select_keyed_texts(docs), removals, DOC_KEY
    )
    raw = col("text").cast("binary")
    joined = lookup_join(candidates, removals, DOC_KEY, "left", nulls_match=True)
    if whole_characters:
        joined = joined.withColumn("spans", _align_to_char_boundaries("spans", raw))
    joined = joined.withColumn("kept", remove_ranges_udf(raw, "spans"))
    spans = coalesce("spans", empty_spans())
    extra_columns = [
        name for name in removals.columns if name not in (*DOC_KEY, "spans")
    ]
    return joined.unionByName(
        unmatched.withColumn("kept", raw), allowMissingColumns=True
    ).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        total_length(spans).alias("n_removed"),
        spans.alias("spans"),
        "kept",
        make_valid_utf8(col("kept").cast("string")).alias("text"),
        *extra_columns,
    )


def _align_to_char_boundaries(spans: Column | str, raw: Column) -> Column:
    def find_boundary(position: Column, step: int) -> Column:
        # A UTF-8 character has at most three continuation bytes.
        offsets = [position + step * distance for distance in range(3)]
        byte_values = [
            substring(raw, (offset + 1).cast("int"), 1) for offset in offsets
        ]
        is_char_start = [
            ~value.between(lit(b"\x80"), lit(b"\xbf")) for value in byte_values
        ]
        return coalesce(*map(when, is_char_start, offsets), position + step * 3)

    def align_span(span: Column) -> Column:
        return struct(
            find_boundary(span.start, 1).alias("start"),
            find_boundary(span.end, -1).alias("end"),
        )

    return transform(spans, align_span)


def _remove_byte_ranges(raw: bytes | None, spans: list[dict] | None) -> bytes | None:
    if not spans:
        return raw
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(raw)]
    return b"".join(raw[start:end] for start, end in zip(starts, ends))
