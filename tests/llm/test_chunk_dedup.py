"""Test content-defined chunking and passage deduplication against sequential references."""

from collections import Counter
from itertools import accumulate
from string import ascii_lowercase

import pytest

from tallyhouse.llm.chunk_dedup import (
    ChunkSizes,
    content_defined_chunks,
    gear_hashes,
    remove_repeated_chunks,
)
from tests.llm.corpora import (
    documents,
    replace_random_words,
    generate_edge_case_rows,
    generate_text,
    find_true_spans,
)
from tests.support import to_multiset

GEAR_TABLE = [int(gear_hashes(bytes([value]))[0]) for value in range(256)]


def chunk_sequentially(text, sizes=ChunkSizes()):
    raw = (text or "").encode()
    rolling_hash = 0
    start = 0
    chunks = []
    for end, byte in enumerate(raw, 1):
        rolling_hash = (2 * rolling_hash + GEAR_TABLE[byte]) % 65536
        next_char_bytes = raw[end : end + 4].decode(errors="ignore")[:1].encode()
        if end < len(raw) and raw[end] & 0xC0 == 0x80:
            continue
        is_cut_point = (
            rolling_hash <= 65535 // (sizes.usual - sizes.least)
            and end - start >= sizes.least
        )
        if (
            is_cut_point
            or end == len(raw)
            or end + len(next_char_bytes) - start > sizes.most
        ):
            chunks.append((start, end))
            start = end
    return chunks


def find_repeats_brute_force(texts, keep_first, width=96):
    encoded = [text.encode() for text in texts]
    windows = [
        [raw[i : i + width] for i in range(max(len(raw) - width, 0) + 1)]
        for raw in encoded
    ]
    counts = Counter(w for doc_windows in windows for w in doc_windows)
    seen = set()
    expected = {}
    for doc_id, raw in enumerate(encoded):
        flags = [False] * len(raw)
        for start, window in enumerate(windows[doc_id]):
            if window in seen if keep_first else counts[window] > 1:
                flags[start : start + width] = [True] * len(window)
            seen.add(window)
        bounds = list(
            accumulate((len(char.encode()) for char in texts[doc_id]), initial=0)
        )
        span_offsets = [
            [pos for pos in bounds if start <= pos <= end]
            for start, end in find_true_spans(flags)
        ]
        expected[doc_id] = [(offsets[0], offsets[-1]) for offsets in span_offsets]
    return expected


def collect_removed_spans(spark, texts, keep_first=True):
    deduped_df = remove_repeated_chunks(
        documents(spark, list(enumerate(texts))), keep_first=keep_first
    )
    return {row.doc_id: list(map(tuple, row.spans)) for row in deduped_df.collect()}


def test_chunks_match_sequential_chunker(spark, chance):
    rows = [
        *generate_edge_case_rows(chance),
        (1, "a" * 1000),
        (2, "x" + "\N{GRINNING FACE}" * 300),
    ]
    chunks_df = content_defined_chunks(documents(spark, rows))
    assert to_multiset(chunks_df, "doc_id", "start", "end") == Counter(
        (doc_id, *bounds)
        for doc_id, text in rows
        for bounds in chunk_sequentially(text)
    )


@pytest.mark.parametrize("keep_first", [True, False])
def test_removed_spans_match_brute_force(spark, chance, keep_first):
    passages = [generate_text(chance, chance.randrange(5, 80)) for _ in range(25)]
    texts = [
        " ".join([generate_text(chance, 9), *chance.choices(passages, k=3)])
        for _ in range(30)
    ]
    texts += [texts[0], replace_random_words(chance, texts[1], 3), "ab" * 400]
    assert collect_removed_spans(spark, texts, keep_first) == find_repeats_brute_force(
        texts, keep_first
    )


def test_fully_removes_repeats_of_at_least_min_length_across_chunk_boundaries(
    spark, chance
):
    passages = [
        "".join(chance.choices(ascii_lowercase, k=size)) for size in range(90, 200)
    ]
    texts = [f"({passage})" for passage in passages] + [
        f"<<<{passage}>" for passage in passages
    ]
    expected = [[] for _ in passages] + [
        [(3, 3 + len(p))] * (len(p) >= 96) for p in passages
    ]
    assert collect_removed_spans(spark, texts) == dict(enumerate(expected))


@pytest.mark.parametrize("keep_first", [True, False])
def test_removes_short_text_only_if_exact_duplicate(spark, keep_first):
    short_text = "kato mire suna lope dami rena kasu tolo pemi"
    full_span = [(0, len(short_text))]
    texts = [short_text, short_text, f"{short_text} nada", short_text[:-5], "", ""]
    expected = [[] if keep_first else full_span, full_span, [], [], [], []]
    assert collect_removed_spans(spark, texts, keep_first) == dict(enumerate(expected))


def test_preserves_partially_matched_multibyte_characters(spark, chance):
    passage = generate_text(chance, 20)
    # The characters on either side of the passage differ only in their outermost byte.
    texts = [f"\U0001f600{passage}\U0001f600", f"\U0005f600{passage}\U0001f601"]
    assert collect_removed_spans(spark, texts) == {
        0: [],
        1: [(4, 4 + len(passage.encode()))],
    }


def test_removes_shifted_passages_and_preserves_other_rows(spark, chance):
    passages = [generate_text(chance, 51) for _ in range(300)]
    texts = [
        f"{generate_text(chance, chance.randrange(30))} {p} {generate_text(chance, 9)}"
        for p in passages * 2
    ]
    unchanged_rows = [*generate_edge_case_rows(chance), *enumerate(texts[:300])]
    shifted_texts = dict(enumerate(texts[300:], 1000))
    deduped_rows = remove_repeated_chunks(
        documents(spark, [*unchanged_rows, *shifted_texts.items()])
    ).collect()
    assert Counter(
        (r.doc_id, r.text) for r in deduped_rows if not r.n_removed
    ) == Counter(unchanged_rows)
    for row in (row for row in deduped_rows if row.n_removed):
        ((start, end),), raw = row.spans, shifted_texts[row.doc_id].encode()
        assert row.text == (raw[:start] + raw[end:]).decode()
        assert (row.n_bytes, row.n_removed) == (len(raw), end - start)


def test_empty_input(spark):
    assert remove_repeated_chunks(documents(spark, [])).isEmpty()
