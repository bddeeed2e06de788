"""Exact, size-aware Jaccard similarity self-join (Deng et al., 2018).

Candidates come from prefix filtering: with tokens globally ordered rarest first, two similar sets
share at least two prefix tokens. Small sets are indexed by every two-token subset of their prefix,
and one shared subset makes a candidate pair. Large sets would have too many subsets, so their
prefix tokens go into an inverted index, and two shared posting lists make a candidate pair. The
size boundary between small and large sets minimizes the estimated cost.

Candidate set pairs are never materialized. Sets are partitioned into bounded-size *cells* by their
longest posting list, the lists determine which cells to compare, and each task verifies a *host*
cell against its candidate sets (*guests*) in a single matrix.

A posting list too long for one cell usually holds near duplicates. Its sets are first compared with
the most representative one, the *pivot* (``hub``). Those close to the pivot form a *clique*
(``circle``) whose links are implied by that distance, so its members need no pairwise comparison.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    avg,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tallyhouse.llm.screening import matching, split_by_key_bitmap
from tallyhouse.llm.tiles import diff_against_reference, assign_tiles, tile_links
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import Materializer

_SUBSET_SIZE = 2
# Tokens in fewer sets than this are treated as equally rare, so their counts need not be joined.
_COMMON_TOKEN_THRESHOLD = 8
# Longest prefix considered for the size boundary. At this length a set has about 2,000 subsets.
_MAX_ENUMERATED_PREFIX_LENGTH = 64
# Comparing this many posting list entries in a task costs about as much as shuffling one row.
_ENTRIES_PER_ROW = 256
# When sizing cells, a set weighs one unit per this many tokens, rounded up.
_TOKENS_PER_WEIGHT_UNIT = 2048


def similarity_self_join(
    sets: DataFrame,
    threshold: Fraction,
    store: Materializer,
    cell_sets: int = 512,
    small_up_to: int | None = None,
    count_links: bool = True,
) -> DataFrame:
    """Self-join distinct, non-empty ``sets`` (``set_id``, ``copies``, ``tokens``) by similarity.

    Two sets are linked if their Jaccard similarity is at least ``threshold``, which must exceed
    1/2. Returns one or more rows of ``set_id``, ``root`` and ``links`` for each linked set. A set's
    ``links`` sum to the total ``copies`` of its matches, and the set-to-root edges have the same
    connected components as the links. With ``count_links=False``, a clique can include every set
    linked to its pivot; the edges are still exact, but ``links`` may be overcounted.

    ``cell_sets`` limits the sets per cell, and ``small_up_to`` overrides the maximum size of a
    small set. Neither affects the links. ``sets`` is read several times, so materialize it first.
    """
    if not Fraction(1, 2) < threshold <= 1:
        raise ValueError("the threshold must be above 0.5 and at most 1")
    prefixes = store(build_prefixes(sets, threshold, store))
    if small_up_to is None:
        small_up_to = choose_size_boundary(prefixes)
    postings = store(_prune_postings(_build_postings(prefixes, threshold, small_up_to)))
    primary_lists = store(
        _assign_primary_lists(postings, _select_pivots(postings, prefixes, cell_sets))
    )

    in_clique = (
        _is_within_clique_radius(threshold)
        if count_links
        else _is_similar_to_pivot(threshold)
    )
    cliques = _diff_against_pivots(sets, primary_lists, cell_sets).where(in_clique)
    cliques = store(cliques.select("set_id", "copies", col("host").alias("circle")))

    cell_members = store(_assign_cells(primary_lists, cliques, cell_sets))
    hosts = cell_members.select("set_id", col("cell").alias("host"), "settled")
    candidates = _find_candidate_cell_pairs(postings, cell_members).join(
        cell_members, "cell"
    )
    tile_assignments = assign_tiles(
        hosts, store(candidates.select("host", "set_id", "places")), cell_sets
    )
    return tile_links(sets, tile_assignments, threshold).unionByName(
        _build_clique_links(cliques)
    )


def build_prefixes(
    sets: DataFrame, threshold: Fraction, store: Materializer
) -> DataFrame:
    """Return each set's ``size``, ``prefix`` and the estimated ``entries`` in its posting lists."""
    set_tokens = sets.select("set_id", explode("tokens").alias("token"))
    common_counts = (
        set_tokens.groupBy("token")
        .count()
        .where(col("count") >= _COMMON_TOKEN_THRESHOLD)
    )
    set_tokens = matching(set_tokens, store(common_counts), ["token"])
    by_frequency = sort_array(collect_list(struct("count", "token")))
    sets = sets.join(
        set_tokens.groupBy("set_id").agg(by_frequency.alias("common")), "set_id", "left"
    )

    size = F.size("tokens").cast("long")
    prefix_length = least(
        size, size - min_overlap(size, threshold) + _SUBSET_SIZE
    ).cast("int")
    common_tokens = coalesce("common.token", array())
    ordered_tokens = concat(
        sort_array(array_except("tokens", common_tokens)), common_tokens
    )
    n_common = greatest(
        prefix_length - F.size("tokens") + F.size(common_tokens), lit(0)
    )
    n_entries = aggregate(
        F.slice("common.count", 1, n_common), size * 0, lambda acc, x: acc + x
    )
    return sets.select(
        "set_id",
        size.alias("size"),
        F.slice(ordered_tokens, 1, prefix_length).alias("prefix"),
        coalesce(n_entries, lit(0)).alias("entries"),
    )


def min_overlap(size: Column, threshold: Fraction) -> Column:
    """Return the minimum token overlap a set of this size needs to reach ``threshold``."""
    ceil_numerator = size * threshold.numerator + threshold.denominator - 1
    return call_function("div", ceil_numerator, lit(threshold.denominator))


def choose_size_boundary(prefixes: DataFrame) -> int:
    """Return the size cutoff at which subset enumeration saves the most over posting list scans."""
    length = F.size("prefix")
    saving = length + col("entries") / _ENTRIES_PER_ROW - length * (length - 1) / 2
    by_length = prefixes.where(length <= _MAX_ENUMERATED_PREFIX_LENGTH).groupBy(length)
    length_stats = sorted(by_length.agg(F.max("size"), F.sum(saving)).collect())
    cumulative_savings = accumulate(
        (saved for _, _, saved in length_stats), initial=0.0
    )
    return max(zip(cumulative_savings, [0, *(size for _, size, _ in length_stats)]))[1]


def _build_postings(
    prefixes: DataFrame, threshold: Fraction, small_up_to: int
) -> DataFrame:
    """Build one posting per set and index ``key``. ``evidence`` is the key's token count.

    The later the first shared tokens appear in a set, the smaller the possible overlap. For this
    positional filter, ``largest_partner`` is the largest set size that a posting may need to match.
    """
    prefix, size = col("prefix"), col("size")
    max_overlap = least(size, size - col("position") + _SUBSET_SIZE - 1)
    scaled_size_sum = max_overlap * (threshold.numerator + threshold.denominator)
    max_match_size = (
        call_function("div", scaled_size_sum, lit(threshold.numerator)) - size
    )

    def make_entry(key: Column, position: Column) -> Column:
        return struct(key.alias("key"), position.alias("position"))

    def build_subsets_ending_at(second: Column, position: Column) -> Column:
        preceding = F.slice(prefix, 1, position)
        return transform(
            preceding, lambda first: make_entry(xxhash64(first, second), position)
        )

    def explode_postings(
        condition: Column, entries: Column, n_key_tokens: int
    ) -> DataFrame:
        exploded = prefixes.where(condition).select("set_id", "size", inline(entries))
        extra_columns = {
            "largest_partner": max_match_size,
            "evidence": lit(n_key_tokens),
        }
        return exploded.withColumns(extra_columns).drop("position")

    subsets = flatten(transform(prefix, build_subsets_ending_at))
    # Small sets near the size boundary can match large sets, so index them by token as well.
    can_match_large = size >= min_overlap(lit(small_up_to + 1).cast("long"), threshold)
    token_postings = explode_postings(can_match_large, transform(prefix, make_entry), 1)
    return explode_postings(size <= small_up_to, subsets, _SUBSET_SIZE).unionByName(
        token_postings
    )


def _prune_postings(postings: DataFrame) -> DataFrame:
    """Keep postings whose list may contain a match, adding its ``length`` and ``mean_size``."""
    list_stats = postings.groupBy("key").agg(
        count("*").alias("length"),
        F.min("size").alias("least"),
        avg("size").alias("mean_size"),
    )
    shared_postings = lookup_join(
        postings, list_stats.where(col("length") > 1), ["key"]
    )
    return shared_postings.where(col("largest_partner") >= col("least")).drop("least")


def _select_pivots(
    postings: DataFrame, prefixes: DataFrame, cell_sets: int
) -> DataFrame:
    """Select each long list's pivot: the typical-size set whose rarest tokens are most frequent."""
    long_lists = postings.where(col("length") > cell_sets)
    candidates = long_lists.join(prefixes.select("set_id", "entries"), "set_id")
    score = col("entries") / greatest("size", "mean_size")
    pivot = F.max(struct(score, "set_id")).set_id
    return candidates.groupBy(col("key").alias("home")).agg(pivot.alias("hub"))


def _assign_primary_lists(postings: DataFrame, pivots: DataFrame) -> DataFrame:
    """Return each set's longest list (``home``), optional pivot (``hub``) and weight (``places``)."""
    primary_lists = postings.groupBy("set_id").agg(
        F.max(struct("length", "key")).key.alias("home"),
        ceil(F.max("size") / _TOKENS_PER_WEIGHT_UNIT).alias("places"),
    )
    return lookup_join(primary_lists, pivots, ["home"], "left")


def _diff_against_pivots(
    sets: DataFrame, primary_lists: DataFrame, cell_sets: int
) -> DataFrame:
    candidates = primary_lists.where(isnotnull("hub")).select(
        col("hub").alias("host"), "set_id", "places"
    )
    pivots = candidates.select(
        "host", col("host").alias("set_id"), lit(True).alias("settled")
    )
    filtered_sets, _ = split_by_key_bitmap(
        sets, candidates.select("set_id").union(pivots.select("set_id")), ["set_id"]
    )
    return diff_against_reference(
        filtered_sets, assign_tiles(pivots.distinct(), candidates, cell_sets)
    )


def _is_similar_to_pivot(threshold: Fraction) -> Column:
    union_size = col("shared") + col("missing") + col("extra")
    return col("shared") * threshold.denominator >= union_size * threshold.numerator


def _is_within_clique_radius(threshold: Fraction) -> Column:
    """Check whether a set's distance from its pivot is at most half of what the threshold allows.

    The intersection of two sets is at least the pivot minus their missing tokens, and their union
    is at most the pivot plus their extra tokens. Any two sets that pass are therefore linked.
    """
    distance = (
        col("missing") * threshold.denominator + col("extra") * threshold.numerator
    )
    pivot_size = col("shared") + col("missing")
    return 2 * distance <= pivot_size * (threshold.denominator - threshold.numerator)


def _build_clique_links(cliques: DataFrame) -> DataFrame:
    totals = cliques.groupBy("circle").agg(F.sum("copies").alias("total"))
    links = lookup_join(cliques, totals, ["circle"]).select(
        "set_id",
        col("circle").alias("root"),
        (col("total") - col("copies")).alias("links"),
    )
    return links.where(col("links") > 0)


def _assign_cells(
    primary_lists: DataFrame, cliques: DataFrame, cell_sets: int
) -> DataFrame:
    """Assign each set to a ``cell``, grouping by clique if it has one, otherwise by primary list.

    A group whose total weight (``crowd``) is too large for one cell is split across several. A
    clique's cells are marked ``settled`` and share a ``party`` id, so they are not compared with
    each other. Every other cell has its own ``party`` id.
    """
    primary_lists = primary_lists.join(cliques.drop("copies"), "set_id", "left")
    primary_lists = primary_lists.withColumn("home", coalesce("circle", "home"))
    group_weights = primary_lists.groupBy("home").agg(F.sum("places").alias("crowd"))
    salt = pmod("set_id", ceil(col("crowd") / cell_sets))
    cell_id = xxhash64("home", salt, "circle")
    return lookup_join(primary_lists, group_weights, ["home"]).select(
        "set_id",
        "places",
        "crowd",
        cell_id.alias("cell"),
        coalesce("circle", cell_id).alias("party"),
        isnotnull("circle").alias("settled"),
    )


def _find_candidate_cell_pairs(
    postings: DataFrame, cell_members: DataFrame
) -> DataFrame:
    """Find candidate cell pairs across ``party`` ids. The larger group's cell is the ``host``."""
    rank = struct("crowd", "party").alias("rank")
    cell_postings = postings.join(cell_members, "set_id").groupBy(
        "key", "evidence", rank, "cell"
    )
    cell_postings = cell_postings.agg(
        F.min("size").alias("least"), F.max("largest_partner").alias("most")
    )
    # Exclude each list's top-ranked cells from the guest side so the join never pairs them up.
    max_ranks = cell_postings.groupBy("key").agg(F.max("rank").alias("top"))
    lower_ranked = lookup_join(
        cell_postings,
        max_ranks,
        ["key"],
        "left_semi",
        condition=col("rank") < col("top"),
    )
    is_candidate = (
        (col("host.rank") > col("guest.rank"))
        & (col("host.most") >= col("guest.least"))
        & (col("guest.most") >= col("host.least"))
    )
    joined = (
        cell_postings.alias("host")
        .join(lower_ranked.alias("guest"), ["key", "evidence"])
        .where(is_candidate)
    )
    by_pair = joined.groupBy(
        col("host.cell").alias("host"), col("guest.cell").alias("cell")
    )
    pair_overlaps = by_pair.agg(F.sum("evidence").alias("evidence"))
    return pair_overlaps.where(col("evidence") >= _SUBSET_SIZE).drop("evidence")
