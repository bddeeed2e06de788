"""Language identification using bit-sliced Bloom filters of n-grams, one per language.

Slot ``i`` of every filter is stored in one row of bits, so a few probes and a bitwise AND find all
languages whose filter contains an n-gram. A text is assigned the language with the highest n-gram
match rate after correcting for each filter's false positive rate.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, struct

from tallyhouse.llm.arrays import (
    TextBlock,
    block_slices,
    split_batches,
    sliding_integer_view,
)
from tallyhouse.llm.corpus import text_column
from tallyhouse.sources.scratch import working_copies

UNDETERMINED = "und"
MAX_LANGUAGES = 512

# An n-gram is four bytes of lowercased UTF-8, with non-letter ASCII replaced by spaces.
_NGRAM_BYTES = 4
_BLANK_NGRAM = 0x20202020
_LETTERS_ONLY = bytes(
    v if v >= 0x80 or chr(v).isalpha() else ord(" ") for v in range(256)
)
# Odd multipliers, one per probe, for multiply-shift hashing.
_HASH_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
_SLOT_BITS = 18
# Exclude an n-gram from a language if another language uses it more than this many times as often.
# This keeps quotations and mislabelled texts out of the filter.
_DOMINANCE_RATIO = 8
_COUNT_BLOCK_BYTES = 1 << 23
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


class LanguageFilters(NamedTuple):
    """Bit-sliced Bloom filters. Language ``j`` uses bit ``j % 8`` of ``slices[j // 8, slot]``."""

    languages: list[str]
    slices: np.ndarray
    false_positive_rates: np.ndarray


def train_language_filters(
    docs: DataFrame, ngrams_per_language: int = 50_000
) -> LanguageFilters:
    """Train the filters on all documents with non-null ``text`` and ``lang``.

    An n-gram needs a relative frequency of at least ``1 / ngrams_per_language`` in its language,
    which bounds the data collected to the driver. Raises ``ValueError`` if there are more than
    ``MAX_LANGUAGES`` labels.
    """
    labelled = docs.select(
        col("lang").cast("string"), text_column().alias("text")
    ).dropna()
    counts = labelled.mapInArrow(_count_ngrams, "lang string, gram long, count long")
    with working_copies(docs.sparkSession, "gram-counts") as store:
        counts = store(
            counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
        )
        totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
        languages = sorted(row.lang for row in totals.take(MAX_LANGUAGES + 1))
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"the documents have more than {MAX_LANGUAGES} languages")
        rate = col("count") / col("total")
        frequent = counts.join(broadcast(totals), "lang").where(
            rate * ngrams_per_language >= 1
        )
        return _build_bit_sliced_filters(
            languages,
            _drop_dominated_ngrams(frequent.withColumn("rate", rate)).toArrow(),
        )


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Predict each document's language from its full text: ``doc_id``, ``lang_pred``, ``score``.

    ``score`` is the estimated fraction of the text's n-grams in the predicted language's filter.
    Ties are broken by language sort order. The result is ``und`` with score 0 if the text is null
    or has no letters, or if no languages were trained. Each row is scored regardless of its id, and
    other columns are ignored. Empty input produces no rows. No shuffle is required.
    """
    prediction = predict_language(text_column(), filters).alias("guess")
    return docs.select("doc_id", prediction).select("doc_id", "guess.*")


def predict_language(text: Column, filters: LanguageFilters) -> Column:
    """Return a struct column of ``lang_pred`` and ``score``. See ``identify_languages``."""
    if not filters.languages:
        return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))

    @arrow_udf("struct<lang_pred: string, score: double>")
    def predict_batch(texts: pa.Array) -> pa.Array:
        match_rates = np.vstack(
            [_compute_match_rates(texts[rows], filters) for rows in block_slices(texts)]
        )
        has_letter = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False)
        labels = pc.if_else(
            has_letter, pc.take(filters.languages, match_rates.argmax(1)), UNDETERMINED
        )
        scores = pc.if_else(has_letter, match_rates.max(1), 0.0)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])

    return predict_batch(text)


def _extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram at every byte position, and each text's offset into that array."""
    # Pad so that even a single letter yields n-grams, and only blank n-grams separate texts.
    padded = pc.binary_replace_slice(
        pc.utf8_lower(texts), 0, 0, " " * (_NGRAM_BYTES - 1)
    )
    block = TextBlock.of(padded)
    raw = block.raw.translate(_LETTERS_ONLY) + b" " * _NGRAM_BYTES
    return (
        sliding_integer_view(raw, _NGRAM_BYTES)[: len(block.raw)].copy(),
        block.offsets,
    )


def _hash_to_slots(ngrams: np.ndarray) -> Iterator[np.ndarray]:
    return (
        (ngrams * np.uint32(multiplier)) >> (32 - _SLOT_BITS)
        for multiplier in _HASH_MULTIPLIERS
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _COUNT_BLOCK_BYTES):
        for lang in pc.unique(batch["lang"]):
            ngrams, _ = _extract_ngrams(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            )
            ngrams, counts = np.unique(ngrams, return_counts=True)
            non_blank = ngrams != _BLANK_NGRAM
            columns = [
                pa.repeat(lang, non_blank.sum()),
                ngrams[non_blank].astype(np.int64),
                counts[non_blank],
            ]
            yield pa.record_batch(columns, ["lang", "gram", "count"])


def _drop_dominated_ngrams(rates: DataFrame) -> DataFrame:
    max_rate = F.max("rate").over(Window.partitionBy("gram"))
    retained = rates.withColumn("top", max_rate).where(
        col("rate") * _DOMINANCE_RATIO >= col("top")
    )
    return retained.select("lang", "gram")


def _build_bit_sliced_filters(
    languages: list[str], ngrams: pa.Table
) -> LanguageFilters:
    bits = np.zeros((len(languages), 1 << _SLOT_BITS), np.bool_)
    lang_indices = pc.index_in(
        ngrams["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    for slots in _hash_to_slots(ngrams["gram"].to_numpy().astype(np.uint32)):
        bits[lang_indices, slots] = True
    slices = np.packbits(bits, axis=0, bitorder="little")
    return LanguageFilters(
        languages, slices, bits.mean(axis=1) ** len(_HASH_MULTIPLIERS)
    )


def _compute_match_rates(texts: pa.Array, filters: LanguageFilters) -> np.ndarray:
    """Compute the n-gram match rate per text and language, corrected for false positives."""
    ngrams, offsets = _extract_ngrams(texts)
    is_blank = ngrams == _BLANK_NGRAM
    probes = [slots.astype(np.intp) for slots in _hash_to_slots(ngrams)]
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, np.diff(offsets))
    hits = []
    for filter_slice in filters.slices:
        masks = np.bitwise_and.reduce([filter_slice[slots] for slots in probes])
        masks[is_blank] = 0
        # A histogram of the masks gives the popcount of every bit position in one pass.
        histogram = np.bincount(bin_offsets + masks, minlength=256 * len(texts))
        hits.append(histogram.reshape(-1, 256) @ _BITS_OF_BYTE)
    ngram_counts = np.diff(offsets) - np.diff(
        np.searchsorted(np.flatnonzero(is_blank), offsets)
    )
    observed_rates = (
        np.hstack(hits)[:, : len(filters.languages)]
        / np.maximum(ngram_counts, 1)[:, None]
    )
    false_positive_rates = filters.false_positive_rates
    return np.clip(
        (observed_rates - false_positive_rates) / (1 - false_positive_rates), 0, 1
    )
