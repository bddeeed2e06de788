"""Tests comparing the generic operators with brute-force Python reference implementations."""

import random
from collections import Counter
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from tallyhouse.operators import ordered, sampling
from tallyhouse.operators.clipping import sigma_clip
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.itemsets import find_frequent_itemsets
from tallyhouse.operators.salting import HotKey, salted_join
from tallyhouse.operators.sketches import (
    bitmap_difference,
    build_id_bitmap,
    filter_by_bitmap,
)
from tallyhouse.operators.temporal import as_of_join, sessionize
from tests.support import to_multiset, create_df

START_TS = datetime(2025, 1, 1)


@pytest.fixture
def chance():
    return random.Random(7)


@pytest.mark.parametrize("keys", [["k"], []])
def test_sliced_window_scan_matches_reference(spark, chance, keys):
    rows = [
        (
            chance.choice([1, 1, None, chance.randrange(200)]),
            seq,
            chance.choice([None, None, 1, -4]),
        )
        for seq in range(900)
    ]
    window = ordered.SlicedWindow.of(
        create_df(spark, "k bigint, at bigint, v bigint", rows), keys, ["at"]
    )
    scanned = window.scan(
        nr=ordered.row_number(),
        so_far=ordered.running_sum("v"),
        total=ordered.group_sum("v"),
        before=ordered.lag_value("v"),
        after=ordered.lead_value("v"),
        known=ordered.last_non_null("v"),
    )

    expected = []
    for key, seq, value in rows:
        group = [row for row in rows if not keys or row[0] == key]
        values, row_num = [row[2] for row in group], group.index((key, seq, value)) + 1
        prefix, non_null = (
            [v for v in frame if v is not None] for frame in (values[:row_num], values)
        )
        sums = sum(prefix) if prefix else None, sum(non_null) if non_null else None
        lag_lead = [None, *values][row_num - 1], [*values, None][row_num]
        expected.append(
            (key, seq, value, row_num, *sums, *lag_lead, [None, *prefix][-1])
        )
    assert to_multiset(scanned.rows) == Counter(expected)


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_matches_brute_force_search(spark, chance, forward):
    def generate_rows(count):
        times = [None, *(START_TS + timedelta(hours=hour) for hour in range(40))]
        return [
            (chance.choice([1, 1, 2, None]), chance.choice(times), n)
            for n in range(count)
        ]

    rows = generate_rows(200)
    events = generate_rows(60)
    joined = as_of_join(
        create_df(spark, "k bigint, at timestamp_ntz, id bigint", rows),
        create_df(spark, "k bigint, event_at timestamp_ntz, v bigint", events),
        *(["k"], "at", "event_at", forward),
    )

    def find_nearest_event(key, ts):
        candidates = [
            (event_ts, value)
            for event_key, event_ts, value in events
            if key
            and ts
            and event_ts
            and event_key == key
            and (event_ts >= ts if forward else event_ts <= ts)
        ]
        return min(
            candidates,
            key=lambda event: (abs(event[0] - ts), -event[1]),
            default=(None, None),
        )

    assert to_multiset(joined) == Counter(
        (key, ts, n, *find_nearest_event(key, ts)) for key, ts, n in rows
    )


def test_sessionize_splits_only_when_gap_is_exceeded(spark):
    gap = timedelta(minutes=30)
    epsilon = timedelta(microseconds=1)
    times = [
        START_TS - epsilon,
        START_TS + gap - epsilon,
        START_TS + gap - epsilon,
        START_TS + 2 * gap,
    ]
    events = create_df(
        spark, "k bigint, at timestamp_ntz", [(1, time) for time in [*times, None]]
    )
    expected = [(1, times[0], times[1], 3), (1, times[3], times[3], 1)]
    assert to_multiset(sessionize(events, ["k"], "at", 30)) == Counter(expected)


@pytest.mark.parametrize("hot_table", [0, 1, 2])
def test_salted_left_join_matches_unsalted_join_for_any_skewed_side(spark, hot_table):
    keys = [[1, 1, 2, 3, None], [1, 1, 1, 2, 2, 4, None], [1, 1, 3, None]]
    first, second, third = tables = [
        create_df(
            spark,
            f"k bigint, v{n} bigint",
            [(key, i % 2) for i, key in enumerate(column)],
        )
        for n, column in enumerate(keys)
    ]
    hot_keys = [HotKey(1, hot_table, parts=7), HotKey(2, table=1, parts=3)]
    expected = first.join(second, "k").join(third, "k", "left")
    assert to_multiset(
        salted_join(tables, "k", hot_keys, last_optional=True)
    ) == to_multiset(expected)


def test_connected_components_on_chain_star_and_isolated_pairs(spark, chance):
    chain = chance.sample(range(-150, 150), 300)
    edges = list(zip(chain, chain[1:])) + [(1000, leaf) for leaf in range(1001, 1200)]
    edges += [
        (2000, 2001),
        (2001, 2000),
        (3000, 3000),
        (None, 2000),
        (2**63 - 1, -(2**63)),
    ]
    components = {}
    for node, label in connected_components(
        create_df(spark, "a bigint, b bigint", edges)
    ).collect():
        components.setdefault(label, []).append(node)
    expected = [chain, range(1000, 1200), [2000, 2001], [2**63 - 1, -(2**63)]]
    assert sorted(map(sorted, components.values())) == sorted(map(sorted, expected))


def test_sigma_clip_matches_exact_arithmetic_reference(spark, chance):
    max_value = 9_999_999_999
    groups = {
        "exactly three deviations": [0] * 9 + [max_value],
        "just beyond": [0] * 10 + [-max_value],
        "one hides the next": [100] * 40 + [3**power for power in range(6, 21)],
        "large and close": [max_value] * 30 + [max_value - 1],
        "constant": [5, 5],
        None: [int(chance.paretovariate(1) * -50) for _ in range(300)],
    }

    def compute_clipped_stats(values):
        inliers, iterations = values, 0
        while iterations < 10:
            mean = Fraction(sum(inliers), len(inliers))
            variance = sum((value - mean) ** 2 for value in inliers) / len(inliers)
            remaining = [
                value for value in inliers if (value - mean) ** 2 <= 9 * variance
            ]
            if remaining == inliers:
                break
            inliers, iterations = remaining, iterations + 1
        return (
            len(values),
            len(inliers),
            sum(inliers),
            min(inliers),
            max(inliers),
            iterations,
        )

    df = create_df(
        spark, "k string, v bigint", [(k, v) for k, vs in groups.items() for v in vs]
    )
    expected = {key: compute_clipped_stats(values) for key, values in groups.items()}
    assert expected["one hides the next"][-1] == 10
    assert {
        row[0]: row[1:] for row in sigma_clip(df, ["k"], col("v")).collect()
    } == expected


def test_frequent_itemsets_match_brute_force_counts(spark, chance):
    baskets = [
        set(chance.choices("aaabbcdefg", k=chance.randint(1, 7))) for _ in range(60)
    ]
    rows = [(n, item) for n, basket in enumerate(baskets) for item in basket]
    rows += [*rows[:20], (None, "a"), (0, None)]
    subset_counts = Counter(
        subset
        for b in baskets
        for size in range(2, 8)
        for subset in combinations(sorted(b), size)
    )
    itemsets = find_frequent_itemsets(
        create_df(spark, "b bigint, i string", rows), "b", "i", Fraction(1, 15)
    )
    assert {
        tuple(items): (count, support) for items, count, support in itemsets.collect()
    } == {
        subset: (count, count / 60)
        for subset, count in subset_counts.items()
        if count >= 4
    }


def test_frequent_itemsets_handle_basket_with_all_frequent_items(spark):
    adjacent_pairs = [(item, (item + 1) % 1500) for item in range(1500)]
    baskets = [*adjacent_pairs, (7, 8), range(1500)]
    rows = [(n, item) for n, basket in enumerate(baskets) for item in basket]
    itemsets = find_frequent_itemsets(
        create_df(spark, "b bigint, i bigint", rows), "b", "i", Fraction(0), 3
    )
    assert [tuple(row[:2]) for row in itemsets.collect()] == [([7, 8], 3)]


def test_frequent_itemsets_handle_large_baskets_with_subsets_just_below_min_support(
    spark,
):
    def mine_itemsets(large_baskets):
        counts = Counter(item for basket in large_baskets for item in basket)
        singletons = [
            [item] for item, count in counts.items() for _ in range(3 - count)
        ]
        rows = [
            (n, item)
            for n, basket in enumerate([*large_baskets, *singletons])
            for item in basket
        ]
        itemsets = find_frequent_itemsets(
            create_df(spark, "b bigint, i bigint", rows), "b", "i", Fraction(0), 3
        )
        return [tuple(row[:2]) for row in itemsets.collect()]

    assert mine_itemsets([range(600), range(600, 1200)]) == []
    assert mine_itemsets([range(40), range(40), range(40, 191), (3, 4)]) == [
        ([3, 4], 3)
    ]


def test_bitmap_is_exact_at_word_boundaries_and_for_negative_ids(spark):
    known_ids = [0, 63, 64, -1, -64, 2**63 - 1, None]
    unknown_ids = [1, 62, 65, 127, -2, -63, -65, -(2**63)]
    bitmap = build_id_bitmap(
        create_df(spark, "id bigint", [[value] for value in known_ids]), "id"
    )
    probe_df = create_df(
        spark, "id bigint", [[value] for value in known_ids + unknown_ids]
    )
    missing_bitmap = bitmap_difference(build_id_bitmap(probe_df, "id"), bitmap)
    assert to_multiset(filter_by_bitmap(probe_df, "id", missing_bitmap)) == Counter(
        (value,) for value in unknown_ids
    )


def test_duplicate_index_is_contiguous_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(sampling, "_COPIES_PER_CHUNK", 4)
    counts = {"a": 1, "b": 4, "c": 5, None: 12}
    df = create_df(
        spark, "v string", [[v] for v, count in counts.items() for _ in range(count)]
    )
    expected = Counter(
        (v, index) for v, count in counts.items() for index in range(count)
    )
    assert to_multiset(sampling.with_duplicate_index(df)) == expected
