"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from collections import Counter
from fractions import Fraction

import pytest

from tallyhouse.llm import set_join
from tallyhouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tallyhouse.llm.reports import near_duplicate_report
from tallyhouse.llm.set_join import choose_size_boundary, similarity_self_join
from tallyhouse.llm.sql import NEAR_DUPLICATE_CLASSES
from tallyhouse.llm.tiles import tile_links
from tallyhouse.sources.scratch import working_copies
from tests.llm.corpora import (
    documents,
    replace_random_words,
    generate_edge_case_rows,
    generate_text,
)
from tests.support import assert_matches_sql, to_multiset, create_df


def cluster_brute_force(rows, config):
    size, sets = config.shingle_words, []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - size + 1, 1))
        sets.append({tuple(words[start : start + size]) for start in starts} - {()})

    def is_similar(a, b):
        overlap = len(a & b)
        return overlap and overlap >= config.threshold * (len(a) + len(b) - overlap)

    neighbors = [
        {j for j, b in enumerate(sets) if i != j and is_similar(a, b)}
        for i, a in enumerate(sets)
    ]
    for row_index, (doc_id, _) in enumerate(rows):
        visited, frontier = set(), {row_index}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbors[i] for i in frontier)) - visited
        component = min({rows[i][0] for i in visited} - {None}, default=None)
        yield doc_id, len(sets[row_index]), component, len(neighbors[row_index])


def generate_near_duplicates(rng):
    """Generate near-duplicates around the threshold, a chain, tiny sets and a shared passage."""
    texts = []
    for n_words, n_copies in ((14, 8), (40, 10), (120, 50), (2500, 3)):
        original = generate_text(rng, n_words)
        texts += [
            replace_random_words(rng, original, rng.randrange(4))
            for _ in range(n_copies)
        ]
        texts += [
            original,
            original.upper(),
            f" {original}\n",
            f"{original} {generate_text(rng, 2)}",
        ]
    chain_words = generate_text(rng, 200).split()
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 140, 4)]
    texts += [" ".join(chain_words[:length]) for length in range(1, 45)]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(1, 30))) for _ in range(60)]
    passage = generate_text(rng, 60)
    texts += [
        f"{generate_text(rng, rng.randrange(1, 14))} {passage}" for _ in range(30)
    ]
    rng.shuffle(texts)
    return [
        *generate_edge_case_rows(rng),
        *enumerate(texts),
        (None, passage),
        (7, passage),
    ]


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(4, Fraction(85, 100), cell_sets=4, small_up_to=25),
        SimilarityConfig(2, Fraction(3, 5), cell_sets=16, small_up_to=0),
    ],
    ids=["boundary by cost", "small cells", "only lists"],
)
def test_clusters_and_link_counts_match_brute_force(spark, chance, similarity):
    rows = generate_near_duplicates(chance)
    clusters_df = near_duplicate_classes(documents(spark, rows), similarity)
    assert to_multiset(clusters_df) == Counter(cluster_brute_force(rows, similarity))


def test_keeps_one_row_per_cluster(spark, chance):
    edge_cases = generate_edge_case_rows(chance)
    original = generate_text(chance, 200)
    duplicates = [
        (9, original),
        (None, original),
        (4, replace_random_words(chance, original, 1)),
        (3, original),
    ]
    deduped_df = drop_near_duplicates(
        documents(spark, [*edge_cases, *duplicates, (-2, "")])
    )
    assert to_multiset(deduped_df) == to_multiset(
        documents(spark, [*set(edge_cases), (3, original), (-2, "")])
    )


def test_keeps_lowest_id_per_cluster_without_link_counts(spark, chance):
    rows = list(enumerate(text for _, text in generate_near_duplicates(chance)))
    config = SimilarityConfig(cell_sets=4)
    expected_ids = {
        (component,) for _, _, component, _ in cluster_brute_force(rows, config)
    }
    deduped_df = drop_near_duplicates(documents(spark, rows), config)
    assert to_multiset(deduped_df, "doc_id") == Counter(expected_ids)


@pytest.mark.parametrize(("count_links", "changed"), [(True, 5), (False, 10)])
def test_skips_pairwise_comparison_for_cluster_around_hub(
    spark, chance, monkeypatch, count_links, changed
):
    """Each near-duplicate is exactly at the maximum radius from the hub. Outliers match nothing."""
    original = range(90)

    def make_variant(set_id, n_changes):
        unique_tokens = range(100 * set_id, 100 * set_id + n_changes)
        return (
            set_id,
            1,
            [*chance.sample(original, len(original) - n_changes), *unique_tokens],
        )

    cluster = [
        make_variant(0, 0),
        *(make_variant(set_id, changed) for set_id in range(1, 400)),
    ]
    outliers = [make_variant(set_id, 15) for set_id in range(400, 410)]
    sets_df = create_df(
        spark, "set_id long, copies long, tokens array<long>", [*cluster, *outliers]
    )
    compared_ids = set()

    def spy_tile_links(sets_df, assignments_df, threshold):
        compared_ids.update(
            row.set_id for row in assignments_df.where("guest OR mingles").collect()
        )
        return tile_links(sets_df, assignments_df, threshold)

    monkeypatch.setattr(set_join, "tile_links", spy_tile_links)
    with working_copies(spark, "family") as store:
        links_df = similarity_self_join(
            sets_df, Fraction(4, 5), store, 16, 0, count_links
        )
        assert to_multiset(links_df) == Counter(
            (set_id, 0, 399) for set_id in range(400)
        )
    assert compared_ids <= {set_id for set_id, _, _ in outliers}


def test_size_boundary_increases_with_posting_list_length(spark):
    def compute_boundary(entries):
        rows = [
            (5 * length, list(range(length)), entries) for length in (2, 3, 10, 40, 500)
        ]
        return choose_size_boundary(
            create_df(spark, "size long, prefix array<long>, entries long", rows)
        )

    assert [compute_boundary(entries) for entries in (0, 20_000, 10**9)] == [
        15,
        50,
        200,
    ]


def test_report_matches_reference_sql(cluster_like_spark, sample_dir):
    report_df = near_duplicate_report(cluster_like_spark, sample_dir)
    assert_matches_sql(report_df, NEAR_DUPLICATE_CLASSES, sample_dir)


def test_empty_input(spark):
    assert near_duplicate_classes(documents(spark, [])).isEmpty()
