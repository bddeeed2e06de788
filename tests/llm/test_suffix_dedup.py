"""Tests for substring deduplication against a brute-force sliding-window reference."""

import hashlib
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.corpus import read_documents
from tallyhouse.llm.reports import repeated_substring_report
from tallyhouse.llm.suffix_arrays import (
    longest_next_factors,
    longest_previous_factors,
    build_suffix_array,
)
from tallyhouse.llm.suffix_dedup import remove_repeated_substrings
from tests.llm.corpora import (
    documents,
    replace_random_words,
    generate_edge_case_rows,
    generate_text,
    find_true_spans,
)
from tests.support import to_multiset


def deduplicate_brute_force(texts, size, keep_first):
    """Yield the removed spans and remaining bytes of each text. Texts must be in corpus order."""
    encoded_texts = [(text or "").encode() for text in texts]
    windows = [
        [hash(raw[i : i + size]) for i in range(len(raw) - size + 1)]
        for raw in encoded_texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    seen = set()
    for raw, doc_windows in zip(encoded_texts, windows):
        removed = np.zeros(len(raw), bool)
        for start, window in enumerate(doc_windows):
            if window in seen if keep_first else counts[window] > 1:
                removed[start : start + size] = True
            seen.add(window)
        yield find_true_spans(removed.tolist()), np.frombuffer(raw, np.uint8)[
            ~removed
        ].tobytes()


def count_repeated_words(texts, size, keep_first):
    """Yield the number of words in each text covered by a repeated n-gram of ``size`` words."""
    tokenized = [tuple((text or "").encode().split()) for text in texts]
    windows = [
        [words[i : i + size] for i in range(len(words) - size + 1)]
        for words in tokenized
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    seen = set()
    for words, doc_windows in zip(tokenized, windows):
        repeated = np.zeros(len(words), bool)
        for start, window in enumerate(doc_windows):
            if window in seen if keep_first else counts[window] > 1:
                repeated[start : start + size] = True
            seen.add(window)
        yield int(repeated.sum())


@settings(deadline=None, database=None)
@given(st.text("ab\0", min_size=6, max_size=80), st.integers(1, 6))
def test_longest_factors_match_pairwise_suffix_comparison(text, depth):
    starts = np.arange(len(text) - depth + 1)
    suffixes = build_suffix_array(text.encode(), starts, depth)

    def max_lcp(start, other_starts):
        prefixes = (
            [text[start : start + depth], text[other:]] for other in other_starts
        )
        return max(map(len, map(commonprefix, prefixes)), default=0)

    assert list(longest_previous_factors(suffixes)) == [
        max_lcp(i, starts[:i]) for i in starts
    ]
    assert list(longest_next_factors(suffixes)) == [
        max_lcp(i, starts[i + 1 :]) for i in starts
    ]


@pytest.mark.parametrize(
    ("size", "keep_first", "bucket_limit"),
    [(400, True, 512), (61, True, 3), (24, False, 3)],
)
def test_removed_spans_match_brute_force(spark, chance, size, keep_first, bucket_limit):
    def generate_letters(count, alphabet="abcdefgh"):
        return "".join(chance.choices(alphabet, k=count))

    passage, at_min, below_min, split_text = generate_text(chance, 90), *map(
        generate_letters, (size, size - 1, size)
    )
    texts = [
        f"{generate_letters(chance.randrange(30), 'ab')}{passage}{generate_letters(9, 'ab')}"
        for _ in range(40)
    ]
    texts += [replace_random_words(chance, passage, 1) for _ in range(10)]
    texts += [
        f"1{at_min}2",
        f"3{at_min}4",
        f"1{below_min}2",
        f"3{below_min}4",
        at_min + "5" + at_min,
    ]
    texts += [
        "z" * (size + 1),
        "y" * size,
        "wx" * size,
        generate_letters(3000, "aaaaaaab"),
        None,
        "",
    ]
    chance.shuffle(texts)
    texts += [split_text[: size // 2], split_text[size // 2 :], split_text]
    docs = documents(spark, list(enumerate(texts)))
    deduped_df = remove_repeated_substrings(
        docs, size, keep_first, bucket_limit
    ).orderBy("doc_id")
    assert [
        (tuple(map(tuple, row.spans)), row.kept or b"") for row in deduped_df.collect()
    ] == list(deduplicate_brute_force(texts, size, keep_first))


@pytest.mark.parametrize(
    ("size", "keep_first", "bucket_limit"),
    [(51, False, 512), (20, True, 3), (2, False, 3)],
)
def test_repeated_word_counts_match_brute_force(
    spark, chance, size, keep_first, bucket_limit
):
    def generate_letters(count, alphabet="ab"):
        return " ".join(chance.choices(alphabet, k=count))

    passage, at_min, below_min = (
        generate_text(chance, count) for count in (120, size, size - 1)
    )
    halves = [generate_text(chance, size // 2), generate_text(chance, size - size // 2)]
    texts = [
        f"{generate_letters(chance.randrange(30))} {passage} {generate_letters(9)}"
        for _ in range(40)
    ]
    texts += [replace_random_words(chance, passage, 1) for _ in range(10)]
    texts += [f"1 {at_min} 2", f"3 {at_min} 4", f"5 {below_min} 6", f"7 {below_min} 8"]
    texts += [
        "z " * (size + 1),
        "y " * size,
        "w x " * size,
        generate_letters(3000, "aaaaaaab"),
        None,
        " ",
    ]
    chance.shuffle(texts)
    texts += [*halves, " ".join(halves)]
    docs = documents(spark, list(enumerate(texts)))
    deduped_df = remove_repeated_substrings(
        docs, 400, keep_first, bucket_limit, passage_words=size
    )
    rows = deduped_df.orderBy("doc_id").collect()
    counts = list(count_repeated_words(texts, size, keep_first))
    assert [row.n_repeated_words for row in rows] == counts
    assert [(tuple(map(tuple, row.spans)), row.kept or b"") for row in rows] == list(
        deduplicate_brute_force(texts, 400, keep_first)
    )


def test_report_counts_repeated_passages_too_short_to_remove(spark, tmp_path):
    at_min = [f"a{i}" for i in range(51)]
    below_min = [f"b{i}" for i in range(50)]
    texts = [
        " ".join(["one", *at_min, "two"]),
        " \n".join(["three", *at_min]),
        " ".join(["four", *below_min, "five"]),
        " ".join(["six", *below_min, "seven"]),
    ]
    documents(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report = repeated_substring_report(spark, str(tmp_path))
    expected = [(0, 0, 51), (1, 0, 51), (2, 0, 0), (3, 0, 0)]
    assert to_multiset(report, "doc_id", "n_removed", "n_repeated_words") == Counter(
        expected
    )


def test_preserves_edge_case_rows_and_orders_null_ids_last(spark, chance):
    edge_rows = generate_edge_case_rows(chance)
    shared_text = generate_text(chance, 100)
    duplicates = [(None, shared_text + "ñ"), (5, shared_text + "é")]
    deduped_df = remove_repeated_substrings(documents(spark, [*edge_rows, *duplicates]))
    expected = [*edge_rows, (5, shared_text + "é"), (None, "\N{REPLACEMENT CHARACTER}")]
    assert to_multiset(deduped_df, "doc_id", "text") == Counter(expected)


def test_report_removes_all_occurrences_including_duplicate_rows(
    spark, chance, test_data, tmp_path
):
    sample = (
        read_documents(spark, str(test_data / "sf0.001"))
        .select("doc_id", "text")
        .collect()
    )
    rows = [*generate_edge_case_rows(chance), *map(tuple, sample)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = Counter()
    counts = count_repeated_words([t for _, t in rows], 51, False)
    for (doc_id, text), (spans, remaining) in zip(
        rows, deduplicate_brute_force([t for _, t in rows], 400, False)
    ):
        size = len((text or "").encode())
        digest = hashlib.sha256(remaining).hexdigest()
        expected[
            doc_id, size, size - len(remaining), len(spans), digest, next(counts)
        ] += 1
    assert to_multiset(repeated_substring_report(spark, str(tmp_path))) == expected


def test_no_documents(spark):
    assert remove_repeated_substrings(documents(spark, [])).isEmpty()


def test_no_documents_with_passage_counting(spark):
    assert remove_repeated_substrings(documents(spark, []), passage_words=51).isEmpty()
