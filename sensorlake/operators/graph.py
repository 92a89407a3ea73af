"""Connected components for graphs of any size and diameter."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from sensorlake.operators.skew import join_group_totals
from sensorlake.sources.storage import discard, materialize

# Number of Arrow batches of edges a task contracts at a time, which bounds its memory usage.
_BATCHES_PER_CONTRACTION = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with the minimum node ID of its ``component``.

    Node IDs must be non-null strings or integers. Alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), so long chains converge
    in few iterations. Each iteration first contracts the edges within each partition, which
    resolves most local structure in one step.
    """
    src, dst = edges.columns
    edges = _contract_partitions(
        edges.select(greatest(src, dst).alias("node"), least(src, dst).alias("parent"))
    )
    while True:
        parents = (
            edges.union(edges.select("parent", "parent"))
            .groupBy("node")
            .agg(F.min("parent").alias("component"), F.max("parent").alias("other"))
        )
        if not parents.where(col("component") != col("other")).count():
            return parents.drop("other")
        prev_edges = edges
        edges = _contract_partitions(_small_star(_large_star(edges)))
        discard(prev_edges)


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum node reachable from each node in ``range(n_nodes)`` via in-memory edges."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots


def _get_min_parents(edges: DataFrame) -> DataFrame:
    """Return each node's minimum parent, with a sort-merge join hint.

    Edges compress so well that Spark would otherwise broadcast all of them in every iteration.
    """
    return edges.groupBy("node").agg(F.min("parent").alias("least")).hint("merge")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node to its parent's minimum parent."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    return join_group_totals(edges, grandparents, ["parent"], "left").select(
        "node", coalesce("least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return (
        join_group_totals(edges, _get_min_parents(edges), ["node"])
        .select(child.alias("node"), col("least").alias("parent"))
        .distinct()
    )


def _contract_partitions(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.hint("rebalance", "node").mapInPandas(_contract_edges, edges.schema)
    )


def _contract_edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Contract each chunk of edges so that nodes point to their local component's minimum node."""
    while chunk := list(islice(batches, _BATCHES_PER_CONTRACTION)):
        codes, node_ids = pd.factorize(pd.concat(chunk).to_numpy().ravel(), sort=True)
        roots = find_component_roots(len(node_ids), codes[::2], codes[1::2])
        has_children = np.bincount(roots, minlength=len(node_ids)) > 1
        yield pd.DataFrame({"node": node_ids, "parent": node_ids[roots]})[~has_children]
