"""Tests that key filter false positives never change join or merge results."""

from collections import Counter

import pytest

from tallyhouse.operators import key_filter
from tallyhouse.operators.key_filter import (
    anti_join_with_key_filter,
    prefilter_by_keys,
    semi_join_with_key_filter,
)
from tallyhouse.plans.loads.refresh import fact_incremental_refresh
from tallyhouse.sources.schemas import BIGINT, TEXT, schema_of
from tests.support import to_multiset, create_df, settings

KEY_VALUE_SCHEMA = schema_of(k=BIGINT, v=TEXT)
STORED_ROWS = [(key, value) for key in (None, *range(400)) for value in "aab"]
LOOKUP_KEYS = [None, 0, *range(200)]


@pytest.fixture(autouse=True)
def overfull_filter(spark, monkeypatch):
    """Enable the filter for all table sizes and shrink it to two words to force false positives."""
    monkeypatch.setattr(key_filter, "_BLOCK_BITS", 1)
    monkeypatch.setattr(key_filter, "_WORDS", ["_word_0"])
    with settings(spark, {key_filter.FILTER_MIN_BYTES_SETTING: 0}):
        yield


@pytest.mark.parametrize("nulls_match", [False, True])
def test_semi_and_anti_joins_are_exact_with_mismatched_key_types(spark, nulls_match):
    df = create_df(spark, KEY_VALUE_SCHEMA, STORED_ROWS)
    keys_df = create_df(spark, "k int", [(key,) for key in LOOKUP_KEYS])
    expected = Counter(
        r
        for r in STORED_ROWS
        if r[0] in LOOKUP_KEYS and (nulls_match or r[0] is not None)
    )
    assert (
        to_multiset(semi_join_with_key_filter(df, keys_df, ["k"], nulls_match))
        == expected
    )
    assert to_multiset(anti_join_with_key_filter(df, keys_df, ["k"])) == Counter(
        r for r in STORED_ROWS if r[0] not in LOOKUP_KEYS[1:]
    )

    candidates = to_multiset(prefilter_by_keys(df, keys_df, ["k"], nulls_match))
    candidate_keys = {key for key, _ in candidates}
    assert (
        expected
        < candidates
        == Counter(row for row in STORED_ROWS if row[0] in candidate_keys)
    )


@pytest.mark.parametrize("nulls_match", [False, True])
def test_merge_preserves_false_positive_rows_and_files(spark, warehouse, nulls_match):
    table = warehouse.table("t", KEY_VALUE_SCHEMA, ["k"], nulls_match)
    unmatched_rows = [(key, "a") for key in range(400, 600)]
    upserts = [(key, "new") for key in LOOKUP_KEYS]
    for rows in (STORED_ROWS, unmatched_rows):
        table.append(create_df(spark, KEY_VALUE_SCHEMA, rows).coalesce(1))
    table.merge(
        create_df(spark, KEY_VALUE_SCHEMA, upserts),
        delete=create_df(spark, KEY_VALUE_SCHEMA, [(399, "x")]),
    )
    matched_keys = {*LOOKUP_KEYS, 399} - (set() if nulls_match else {None})
    rewritten = Counter(
        [*upserts, *(row for row in STORED_ROWS if row[0] not in matched_keys)]
    )
    assert to_multiset(table.read_last_write()) == rewritten
    assert to_multiset(table.read()) == rewritten + Counter(unmatched_rows)
