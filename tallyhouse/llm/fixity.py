"""Fixity audits of replicated WARC archives using Merkle trees.

A leaf hashes one record's stored bytes with their offset and length. An internal node hashes
consecutive children in offset order. Replicas with matching roots are identical. Otherwise, only
the children of mismatched nodes are compared, down to the corrupted records.

Each tree level is a table of ``replica``, ``archive``, ``node``, the ``offset`` and ``length`` of
the node's byte range, and its ``digest``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    concat_ws,
    floor,
    lit,
    map_filter,
    map_from_entries,
    map_keys,
    map_values,
    sha2,
    sort_array,
    struct,
    unhex,
)

from tallyhouse.llm.warc import map_rows, open_archive
from tallyhouse.operators.joins import union_all
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.scratch import materialize

FANOUT = 32
# Reserved replica name for the expected digests recorded in the index.
INDEX = "index"

_READ_BYTES = 1 << 22
_BYTES_PER_TASK = 1 << 28


def audit_replicas(index: DataFrame, replicas: Mapping[str, str]) -> DataFrame:
    """Check ``replicas`` (name to directory) of the archives listed in ``index`` for corruption.

    Returns one row per record that is corrupted or missing in any replica: ``archive``, ``number``,
    ``offset``, ``length``, and the sorted names of the ``damaged`` and ``intact`` replicas.
    Trailing bytes after an archive's last record are reported as an extra record of length 0. If an
    archive is missing, all its records count as missing. Index rows are deduplicated, and rows with
    a null are skipped. The result is empty if the index is empty or all replicas are intact.
    """
    if INDEX in replicas:
        raise ValueError(f"a replica can't be named {INDEX!r}")
    ranges = _build_byte_ranges(index)
    leaves = {
        INDEX: ranges,
        **{name: hash_ranges(ranges, path) for name, path in replicas.items()},
    }
    levels = build_merkle_trees(
        union_all(df.withColumn("replica", lit(name)) for name, df in leaves.items())
    )

    def filter_replicas(matches_index: bool) -> Column:
        filtered_digests = map_filter(
            "digests",
            lambda name, d: (name != INDEX)
            & ((d == col("digests")[INDEX]) == matches_index),
        )
        return sort_array(map_keys(filtered_digests))

    return find_mismatched_leaves(levels).select(
        "archive",
        col("node").alias("number"),
        "offset",
        "length",
        filter_replicas(matches_index=False).alias("damaged"),
        filter_replicas(matches_index=True).alias("intact"),
    )


def hash_ranges(ranges: DataFrame, replica_dir: str) -> DataFrame:
    """Recompute each byte range's ``sha256`` from the archives in ``replica_dir``.

    Reads are by offset, so a large archive can be split across tasks and a corrupted record never
    prevents later records from being checked.
    """

    def hash_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for archive, archive_ranges in groupby(rows, lambda row: row["archive"]):
            yield from _hash_archive(f"{replica_dir}/{archive}", archive_ranges)

    total_bytes = ranges.agg(F.sum("length")).first()[0] or 0
    n_partitions = max(
        total_bytes // _BYTES_PER_TASK, shuffle_partitions(ranges.sparkSession)
    )
    offset_bucket = floor(col("offset") / _BYTES_PER_TASK)
    partitioned = ranges.drop("sha256").repartition(
        n_partitions, "archive", offset_bucket
    )
    return map_rows(
        partitioned.sortWithinPartitions("archive", "offset"),
        hash_partition,
        ranges.schema.toDDL(),
    )


def build_merkle_trees(leaves: DataFrame) -> list[DataFrame]:
    """Build a tree per replica and archive, as one materialized table per level, leaves first."""
    hash_input = concat_ws(":", lit("leaf"), "offset", "length", F.hex("sha256"))
    leaf_level = leaves.select(
        "replica",
        "archive",
        col("number").alias("node"),
        "offset",
        "length",
        unhex(sha2(hash_input, 256)).alias("digest"),
    )
    levels = [materialize(leaf_level, "merkle-leaves")]
    max_node_id = levels[0].agg(F.max("node")).first()[0]
    while max_node_id:
        levels.append(materialize(_build_parent_level(levels[-1]), "merkle-nodes"))
        max_node_id //= FANOUT
    return levels


def find_mismatched_leaves(levels: list[DataFrame]) -> DataFrame:
    """Traverse top-down and return leaves that differ across replicas, with their ``digests``."""
    mismatched = None
    for nodes in reversed(levels):
        if mismatched is not None:
            parents = mismatched.select("archive", col("node").alias("parent"))
            children = nodes.withColumn("parent", _parent_node_id())
            nodes = children.join(parents, parents.columns, "left_semi")
        node_digests = nodes.groupBy("archive", "node", "offset", "length").agg(
            map_from_entries(collect_list(struct("replica", "digest"))).alias("digests")
        )
        mismatched = node_digests.where(
            F.size(array_distinct(map_values("digests"))) > 1
        )
    return mismatched


def _parent_node_id() -> Column:
    return floor(col("node") / FANOUT)


def _build_parent_level(children: DataFrame) -> DataFrame:
    ordered_digests = sort_array(
        collect_list(struct("node", F.hex("digest").alias("hex")))
    ).hex
    parents = children.groupBy(
        "replica", "archive", _parent_node_id().alias("parent")
    ).agg(
        F.min("offset").alias("offset"),
        F.sum("length").alias("length"),
        unhex(sha2(concat_ws(":", lit("node"), ordered_digests), 256)).alias("digest"),
    )
    return parents.withColumnRenamed("parent", "node")


def _build_byte_ranges(index: DataFrame) -> DataFrame:
    """Return each record's byte range, plus a zero-length sentinel at the end of each archive."""
    records = (
        index.select("archive", "number", "offset", "length", "sha256")
        .dropna()
        .distinct()
    )
    sentinels = records.groupBy("archive").agg(
        (F.max("number") + 1).alias("number"),
        F.max(col("offset") + col("length")).alias("offset"),
        lit(0).cast("long").alias("length"),
        lit(hashlib.sha256().digest()).alias("sha256"),
    )
    return materialize(records.unionByName(sentinels), "archive-ranges")


def _hash_archive(uri: str, ranges: Iterable[dict]) -> Iterator[dict]:
    try:
        file = open_archive(uri)
    except FileNotFoundError:
        yield from ({**row, "sha256": hashlib.sha256().digest()} for row in ranges)
        return
    with file:
        size = file.size()
        for row in ranges:
            end = min(row["offset"] + row["length"], size) if row["length"] else size
            digest = hashlib.sha256()
            for start in range(row["offset"], end, _READ_BYTES):
                digest.update(file.read_at(min(_READ_BYTES, end - start), start))
            yield {**row, "sha256": digest.digest()}
