"""SentencePiece encoding and decoding, using a max-plus parallel scan for long documents.

A document is split into chunks at arbitrary character offsets. Each chunk yields a small transfer
matrix from the pieces that may span its left boundary to those that may span its right. The product
of a document's matrices determines the piece at every boundary, so each chunk can then be encoded
independently. No single task has to search a very large document, and the token ids match those of
a sequential encoder.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    flatten,
    length,
    lit,
    sequence,
    sort_array,
    struct,
    xxhash64,
)
from sentencepiece import SentencePieceProcessor

from tallyhouse.functions.columns import all_not_null
from tallyhouse.llm.arrays import split_batches, to_list_array
from tallyhouse.llm.corpus import DOC_KEY, select_keyed_texts
from tallyhouse.llm.lattice import Lattice, find_best_states
from tallyhouse.llm.merges import NO_PIECE
from tallyhouse.llm.vocabulary import Vocabulary

_DOCUMENT_SCHEMA = "document struct<doc_id: long, text_hash: long>"
_CHUNK_SCHEMA = f"{_DOCUMENT_SCHEMA}, number long"
_STATES_TYPE = "array<array<long>>"
# Each distinct word is encoded once per block, so larger blocks reuse more work.
_BLOCK_BYTES = 1 << 20
_DECODE_BATCH_SIZE = 256


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, chunk_chars: int = 1 << 14
) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``n_tokens``, ``ids`` and ``round_trip``.

    ``round_trip`` indicates whether decoding the ids reproduces the original text.
    ``chunk_chars`` controls parallelism and does not affect the ids. A text that fits in one chunk
    has known boundary states and is encoded in its input partition; only longer texts are shuffled.

    Null text yields null ids, and empty text yields an empty array. Every input row produces an
    output row regardless of its id, and duplicate rows get identical results. Ties between unigram
    paths are broken arbitrarily. Other columns are ignored, and empty input returns no rows.
    """
    if chunk_chars < 4 * vocabulary.longest_piece:
        raise ValueError(
            "a chunk must be at least four times as long as the longest piece"
        )
    texts = select_keyed_texts(docs)
    is_long = coalesce(length("text"), lit(0)) > chunk_chars
    encoded_short = texts.where(~is_long).mapInArrow(
        partial(_encode_whole_texts, vocabulary),
        "doc_id long, ids array<int>, round_trip boolean",
    )
    long_texts = texts.where(is_long).select(struct(*DOC_KEY).alias("document"), "text")
    encoded = encoded_short.unionByName(_scan(long_texts, vocabulary, chunk_chars))
    n_tokens = array_size("ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", n_tokens, "ids", "round_trip")


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text, returning null for a null array.

    Control pieces and null ids are skipped, and invalid UTF-8 is replaced with U+FFFD. An
    out-of-vocabulary id raises an error. SentencePiece cannot distinguish U+2581 from a space.
    """

    @arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        batches = (
            id_lists.slice(i, _DECODE_BATCH_SIZE)
            for i in range(0, len(id_lists), _DECODE_BATCH_SIZE)
        )
        return pa.concat_arrays(
            [_decode_token_ids(batch, vocabulary) for batch in batches]
        )

    return decode_udf(ids)


def _scan(texts: DataFrame, vocabulary: Vocabulary, chunk_chars: int) -> DataFrame:
    chunks = texts.mapInArrow(
        partial(_split_into_chunks, vocabulary, chunk_chars),
        f"{_CHUNK_SCHEMA}, text string, start long, end long",
    )
    # The join below implies this filter. Applying it here lets both branches reuse one shuffle.
    chunks = chunks.where(all_not_null("document", "number"))
    # Grouping distributes the chunks across the cluster and deduplicates those of duplicate rows.
    content_aggs = (first(name).alias(name) for name in ("text", "start", "end"))
    chunks = chunks.groupBy("document", "number").agg(
        count("*").alias("copies"), *content_aggs
    )
    matrices = chunks.mapInArrow(
        partial(_compute_transfer_matrices, vocabulary),
        f"{_CHUNK_SCHEMA}, entries {_STATES_TYPE}, exits {_STATES_TYPE}, weights array<double>",
    )
    boundaries = matrices.groupBy("document").applyInArrow(
        _resolve_chunk_boundaries,
        f"{_CHUNK_SCHEMA}, before long, first long, last long",
    )
    encoded_chunks = chunks.join(boundaries, ["document", "number"]).mapInArrow(
        partial(_encode_chunks, vocabulary),
        f"{_CHUNK_SCHEMA}, copies long, ids array<int>",
    )
    ordered_ids = sort_array(collect_list(struct("number", "ids"))).ids
    encoded_docs = encoded_chunks.groupBy("document", "copies").agg(
        flatten(ordered_ids).alias("ids")
    )
    round_trip = xxhash64(decode("ids", vocabulary)) == col("document.text_hash")
    with_duplicates = encoded_docs.withColumn(
        "copy", explode(sequence(lit(1), "copies"))
    )
    return with_duplicates.select(
        "document.doc_id", "ids", round_trip.alias("round_trip")
    )


def _build_normalizer(vocabulary: Vocabulary) -> Callable[[str], str]:
    return SentencePieceProcessor(model_proto=vocabulary.serialized).normalize


def _encode_whole_texts(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lattice = Lattice(vocabulary)
    normalize = _build_normalizer(vocabulary)
    for batch in split_batches(batches, _BLOCK_BYTES):
        texts = [normalize(text or "") for text in batch["text"].to_pylist()]
        ids = to_list_array(*lattice.best_paths(texts, [NO_PIECE] * len(texts)))
        ids = pc.if_else(batch["text"].is_valid(), ids, None)
        round_trip = pc.fill_null(
            pc.equal(_decode_token_ids(ids, vocabulary), batch["text"]), True
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": ids, "round_trip": round_trip}
        )


def _split_into_chunks(
    vocabulary: Vocabulary, chunk_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split normalized texts evenly into chunks, each ``text[start:end]`` plus overlap on both sides."""
    normalize = _build_normalizer(vocabulary)
    overlap = vocabulary.longest_piece
    for batch in batches:
        for document, raw_text in zip(batch["document"], batch["text"]):
            text = normalize(raw_text.as_py())
            num_chunks = max(math.ceil(len(text) / chunk_chars), 1)
            boundaries = np.arange(num_chunks + 1) * len(text) // num_chunks
            slice_starts = np.maximum(boundaries[:-1] - overlap, 0)
            yield pa.record_batch(
                {
                    "document": pa.repeat(document, num_chunks),
                    "number": np.arange(num_chunks),
                    "text": [
                        text[start : end + overlap]
                        for start, end in zip(slice_starts, boundaries[1:])
                    ],
                    "start": boundaries[:-1] - slice_starts,
                    "end": boundaries[1:] - slice_starts,
                }
            )


def _compute_transfer_matrices(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lattice = Lattice(vocabulary)
    for batch in split_batches(batches):
        chunks = list(
            zip(*(batch[name].to_pylist() for name in ("text", "start", "end")))
        )
        transfers = {chunk: lattice.transfer(*chunk) for chunk in set(chunks)}
        entries, exits, weights = zip(*(transfers[chunk] for chunk in chunks))
        yield pa.record_batch(
            {
                "document": batch["document"],
                "number": batch["number"],
                "entries": pa.array(entries, pa.list_(pa.list_(pa.int64()))),
                "exits": pa.array(exits, pa.list_(pa.list_(pa.int64()))),
                "weights": [matrix.ravel() for matrix in weights],
            }
        )


def _resolve_chunk_boundaries(chunks: pa.Table) -> pa.Table:
    """Return each chunk's span to encode (``first`` to ``last``) and preceding piece (``before``)."""
    chunks = chunks.sort_by("number")
    entries, exits, weights = (
        chunks[name].to_pylist() for name in ("entries", "exits", "weights")
    )
    matrices = [
        np.reshape(flat, (len(states), -1)) for flat, states in zip(weights, entries)
    ]
    state_pairs = list(pairwise(find_best_states(matrices)))
    prev_pieces, _, starts = zip(
        *(states[i] for states, (i, _) in zip(entries, state_pairs))
    )
    _, _, ends = zip(*(states[j] for states, (_, j) in zip(exits, state_pairs)))
    keys = {name: chunks[name] for name in ("document", "number")}
    return pa.table({**keys, "before": prev_pieces, "first": starts, "last": ends})


def _encode_chunks(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lattice = Lattice(vocabulary)
    for batch in split_batches(batches, _BLOCK_BYTES):
        spans = zip(*(batch[name].to_pylist() for name in ("text", "first", "last")))
        texts = [text[start:end] for text, start, end in spans]
        ids = to_list_array(*lattice.best_paths(texts, batch["before"].to_numpy()))
        yield batch.select(["document", "number", "copies"]).append_column("ids", ids)


def _decode_token_ids(id_lists: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    """Decode id lists to text, stripping the dummy prefix space from the first non-empty piece."""
    ids = id_lists.flatten()
    surfaces = vocabulary.surfaces
    has_dummy_prefix = vocabulary.padded
    non_empty = pc.fill_null(pc.greater(pc.binary_length(surfaces).take(ids), 0), False)
    row_indices = pc.list_parent_indices(id_lists).filter(non_empty).to_numpy()
    ids = ids.filter(non_empty)
    offsets = np.searchsorted(row_indices, np.arange(len(id_lists) + 1))
    joined = pc.binary_join(
        to_list_array(surfaces.take(ids), offsets), pa.scalar(b"", surfaces.type)
    )
    prefix_flags = has_dummy_prefix.take(
        ids.take(pa.array(offsets[:-1], mask=np.diff(offsets) == 0))
    ).to_pylist()
    stripped = (
        raw[bool(has_prefix) :]
        for raw, has_prefix in zip(joined.to_pylist(), prefix_flags)
    )
    texts = [raw.decode(errors="replace") for raw in stripped]
    return pc.if_else(id_lists.is_valid(), pa.array(texts, pa.string()), None)
