"""Test benchmark contamination detection against a brute-force sliding-window comparison."""

import re
from collections import Counter

import pytest

from tallyhouse.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from tallyhouse.llm.reports import contamination_report
from tallyhouse.llm.sql import BENCHMARK_HITS
from tests.llm.corpora import (
    documents,
    generate_edge_case_rows,
    generate_text,
    find_true_spans,
)
from tests.support import assert_matches_sql, to_multiset, create_df

ITEM_SCHEMA = "item_id bigint, text string"


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_contamination_brute_force(text, items, config):
    words = split_words(text)
    size = config.window_words
    hit_mask = [False] * len(words)
    matched_ids = set()
    for item_id, item in ((item_id, split_words(item)) for item_id, item in items):
        if not set(item) & set(words):
            continue
        max_mismatches = config.max_changed_words if len(item) >= size else 0
        for window in {
            tuple(item[i : i + size]) for i in range(max(len(item) - size + 1, 1))
        }:
            for start in range(len(words) - len(window) + 1):
                if (
                    sum(a != b for a, b in zip(window, words[start : start + size]))
                    <= max_mismatches
                ):
                    hit_mask[start : start + len(window)] = [True] * len(window)
                    matched_ids.add(item_id)
    return (
        len(words),
        find_true_spans(hit_mask),
        sum(hit_mask),
        tuple(sorted(matched_ids - {None})),
    )


@pytest.mark.parametrize(
    "overlap", [OverlapConfig(), OverlapConfig(8, max_changed_words=1, shingle_words=2)]
)
def test_contamination_matches_brute_force(spark, chance, overlap):
    def generate_small_vocab_text(n_words):
        return "".join(chance.choices(["a ", "A, ", "b-", "b\n"], k=n_words))

    items = [
        (n, generate_small_vocab_text(chance.choice([7, 9, 10, 11, 14])))
        for n in range(12)
    ]
    items += [
        items[0],
        (3, "É x"),
        (20, "Lone"),
        (21, None),
        (22, " !"),
        (None, "no id"),
    ]
    texts = [generate_small_vocab_text(chance.randrange(40)) for _ in range(80)]
    texts += ["é x", "É_X", "É", "x lone lone", "alone", "NO ID", items[5][1]]
    rows = [
        *generate_edge_case_rows(chance),
        *enumerate(texts),
        (83, texts[83]),
        (None, texts[83]),
    ]
    contamination_df = find_contamination(
        documents(spark, rows), create_df(spark, ITEM_SCHEMA, items), overlap
    )
    assert Counter(
        (doc_id, n_words, tuple(map(tuple, spans)), n_hit, tuple(item_ids))
        for doc_id, n_words, spans, n_hit, item_ids in contamination_df.collect()
    ) == Counter(
        (doc_id, *find_contamination_brute_force(text, items, overlap))
        for doc_id, text in rows
    )


def test_drops_only_contaminated_rows_with_duplicate_ids(spark, chance):
    item = generate_text(chance, 12)
    nine_words = " ".join(item.split()[:9])
    clean_rows = [*generate_edge_case_rows(chance), (1, nine_words)]
    contaminated_rows = [
        (1, f"{generate_text(chance, 80_000)} {item}"),
        (None, item),
        (None, item),
    ]
    clean_df = drop_contaminated(
        documents(spark, clean_rows + contaminated_rows),
        create_df(spark, ITEM_SCHEMA, [(1, item)]),
    )
    assert to_multiset(clean_df) == to_multiset(documents(spark, clean_rows))


def test_report_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        contamination_report(spark, sample_dir), BENCHMARK_HITS, sample_dir
    )


def test_empty_tables(spark):
    assert find_contamination(
        documents(spark, []), create_df(spark, ITEM_SCHEMA, [(1, "a")])
    ).isEmpty()
    contamination_df = find_contamination(
        documents(spark, [(1, "a")]), create_df(spark, ITEM_SCHEMA, [])
    )
    assert list(map(tuple, contamination_df.collect())) == [(1, 1, [], 0, [])]


def test_rejects_tolerance_that_could_leave_no_matching_shingle():
    with pytest.raises(ValueError):
        OverlapConfig(max_changed_words=3)
