"""Compare sets in bounded-size tiles without materializing candidate pairs.

A tile holds the sets of one *host* cell and some of its candidate sets (flagged ``guest``). A cell
with many candidates is replicated across several tiles, indexed by the ``sitting`` column.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    flatten_lists,
    offsets_to_parent_indices,
    run_start_mask,
)
from tallyhouse.operators.joins import lookup_join, union_all

_MATRIX_COLUMNS = 4096


def assign_tiles(hosts: DataFrame, candidates: DataFrame, max_weight: int) -> DataFrame:
    """Hash-partition each cell's candidates into tiles of up to roughly ``max_weight`` each.

    Both inputs have ``host`` and ``set_id``, and candidates also have a weight (``places``). Host
    sets marked ``settled`` need no comparison with each other, so they only get a tile if their
    cell has candidates.
    """
    tile_counts = candidates.groupBy("host").agg(
        ceil(F.sum("places") / max_weight).alias("sittings")
    )
    tile_index = explode(sequence(lit(0), coalesce("sittings", lit(1)) - 1))
    hosts = lookup_join(hosts, tile_counts, ["host"], "left")
    hosts = hosts.where(isnotnull("sittings") | ~col("settled"))
    hosts = hosts.withColumn("sitting", tile_index).withColumns(
        {"guest": lit(False), "mingles": (col("sitting") == 0) & ~col("settled")}
    )
    candidates = lookup_join(candidates, tile_counts, ["host"]).withColumns(
        {"sitting": pmod(xxhash64("set_id"), "sittings"), "guest": lit(True)}
    )
    return union_all([hosts, candidates]).select(
        "host", "sitting", "set_id", "guest", "mingles"
    )


def tile_links(
    sets: DataFrame, tile_assignments: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each linked set's ``set_id``, component ``root`` and ``links`` within each tile."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile, sizes, overlaps = _compare_tile(tile)
        n_hosts = len(overlaps)
        union_sizes = sizes[:n_hosts, None] + sizes - overlaps
        adjacency = np.zeros((len(tile), len(tile)), np.bool_)
        adjacency[:n_hosts] = (
            overlaps * threshold.denominator >= union_sizes * threshold.numerator
        )
        if not tile["mingles"][0].as_py():
            adjacency[:, :n_hosts] = False
        adjacency |= adjacency.T
        np.fill_diagonal(adjacency, False)
        set_ids = tile["set_id"].to_numpy()
        copies = tile["copies"].to_numpy()
        columns = {
            "set_id": set_ids,
            "root": set_ids[_find_component_roots(adjacency)],
            "links": adjacency @ copies,
        }
        return pa.table(columns).filter(adjacency.any(axis=1))

    return _group_by_tile(sets, tile_assignments).applyInArrow(
        verify_tile, "set_id long, root long, links long"
    )


def diff_against_reference(sets: DataFrame, tile_assignments: DataFrame) -> DataFrame:
    """Count each candidate's ``shared``, ``missing`` and ``extra`` tokens against a reference set.

    Each host cell must contain exactly one set, which serves as the reference.
    """

    def diff_tile(tile: pa.Table) -> pa.Table:
        tile, sizes, (shared,) = _compare_tile(tile)
        passthrough_columns = {
            name: tile[name] for name in ("host", "set_id", "copies")
        }
        counts = {
            "shared": shared,
            "missing": sizes[0] - shared,
            "extra": sizes - shared,
        }
        return pa.table(passthrough_columns | counts).slice(1)

    schema = (
        "host long, set_id long, copies long, shared long, missing long, extra long"
    )
    return _group_by_tile(sets, tile_assignments).applyInArrow(diff_tile, schema)


def _group_by_tile(sets: DataFrame, tile_assignments: DataFrame) -> GroupedData:
    return tile_assignments.join(sets, "set_id").groupBy("host", "sitting")


def _compare_tile(tile: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return the tile sorted with hosts first, its set sizes and the host-by-set overlap matrix."""
    tile = tile.sort_by([("guest", "ascending"), ("set_id", "ascending")])
    tokens, offsets = flatten_lists(tile["tokens"])
    n_hosts = len(tile) - int(tile["guest"].to_numpy().sum())
    return tile, np.diff(offsets), _count_overlaps(tokens, offsets, n_hosts)


def _count_overlaps(
    tokens: np.ndarray, offsets: np.ndarray, n_hosts: int
) -> np.ndarray:
    """Count the tokens that each of the first ``n_hosts`` sets shares with every other set."""
    order = np.argsort(tokens, kind="stable")
    set_indices = offsets_to_parent_indices(offsets)[order]
    is_run_start = run_start_mask(tokens[order])
    run_lengths = np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))
    is_shared_with_host = np.repeat(
        (run_lengths > 1) & (set_indices[is_run_start] < n_hosts), run_lengths
    )
    set_indices = set_indices[is_shared_with_host]
    token_indices = np.cumsum(is_run_start[is_shared_with_host]) - 1

    overlaps = np.zeros((n_hosts, len(offsets) - 1), np.int64)
    chunk_starts = np.flatnonzero(run_start_mask(token_indices // _MATRIX_COLUMNS))
    for rows, columns in zip(
        np.split(set_indices, chunk_starts)[1:],
        np.split(token_indices, chunk_starts)[1:],
    ):
        incidence = np.zeros(
            (len(offsets) - 1, columns[-1] - columns[0] + 1), np.float32
        )
        incidence[rows, columns - columns[0]] = 1
        overlaps += (incidence[:n_hosts] @ incidence.T).astype(np.int64)
    return overlaps


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's connected component. ``adjacency`` must be symmetric."""
    roots = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
