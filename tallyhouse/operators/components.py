"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node linked to another by ``edges`` (``a``, ``b``).

    Each component is labelled with one of its node ids. In each step, every node is relabelled to
    the node with the lowest hash among itself and its neighbours, and nodes with the same label are
    merged. The graph shrinks by a constant factor in expectation, so the number of steps is
    logarithmic in the length of the longest path.
    """
    edges = _materialize_edges(edges)
    label_mappings = []
    while not edges.isEmpty():
        mapping = _relabel_nodes(edges, step=len(label_mappings))
        label_mappings.append(mapping)
        for endpoint in ("a", "b"):
            joined = lookup_join(
                edges, mapping.withColumnRenamed("node", endpoint), [endpoint]
            )
            edges = joined.drop(endpoint).withColumnRenamed("component", endpoint)
        edges = _materialize_edges(edges)

    # Compose the mappings in reverse, smallest first, so each step's nodes are processed only once.
    labels = label_mappings.pop() if label_mappings else edges.toDF("node", "component")
    for mapping in reversed(label_mappings):
        composed = lookup_join(
            mapping, labels.toDF("component", "final"), ["component"], "left"
        )
        labels = composed.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def _materialize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.where(col("a") != col("b"))
    undirected = non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(undirected.distinct(), "edges")


def _relabel_nodes(edges: DataFrame, step: int) -> DataFrame:
    def hash_node(node_col: str):
        return xxhash64(lit(step), node_col)

    min_endpoint = when(hash_node("a") < hash_node("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("name")
    )
    return candidates.groupBy("node").agg(
        min_by("name", hash_node("name")).alias("component")
    )
