"""Near-duplicate detection for embeddings using a forest of random-projection spill trees.

Each tree recursively partitions the vectors of a label with random hyperplanes. A vector near a
hyperplane is assigned to both sides, so similar vectors are rarely separated in one tree and almost
never in all of them. Within each leaf, sketches quantized to four bits per dimension prune pairs
that cannot match. The remaining candidates are verified against the full vectors, and the
resulting links are grouped into connected components.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import inf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from sensorlake.llm import vector_sketches
from sensorlake.llm.arrays import chunk_by_size, counts_to_offsets, splitmix64
from sensorlake.llm.groups import with_connected_components
from sensorlake.operators.graph import find_component_roots
from sensorlake.operators.skew import join_group_totals, with_chunks
from sensorlake.session import eager_shuffle_cleanup
from sensorlake.sources.storage import discard, materialize

_VALUES_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class SpillForestConfig:
    """Similarity threshold and search parameters for the spill forest.

    ``spill`` is the overlap on each side of a hyperplane, in units of the distance at
    ``min_cosine``. With the defaults, each level separates 1.3% of the pairs at the threshold, so
    eight trees miss one in ten million such pairs at depth 5, and one in 25,000 at depth 25.
    Oversized leaves are split again up to ``refinements`` times. Any that remain oversized are
    compared exhaustively in chunks.
    """

    min_cosine: float = 0.98
    n_trees: int = 8
    leaf_size: int = 512
    spill: float = 0.5
    refinements: int = 3
    seed: int = 0

    @property
    def radius(self) -> float:
        """Maximum Euclidean distance between linked unit vectors."""
        return sqrt(2 - 2 * self.min_cosine)


def find_near_duplicates(
    vectors: DataFrame, config: SpillForestConfig = SpillForestConfig()
) -> DataFrame:
    """Find near-duplicates among rows of ``vec_id``, ``embedding`` and ``label``.

    Rows are linked if they have the same label, the same vector dimension, and a double-precision
    cosine similarity of at least ``config.min_cosine``. A row is never linked if its label is null,
    or if its vector is null, empty, all zeros, or contains a null or non-finite value.

    Returns ``vec_id``, ``n_links`` (number of other directly linked rows, including exact
    duplicates), ``component_id`` (the minimum id in the connected component) and ``kept`` (whether
    that is the row's own id). A row with a null id is linked like any other, but never determines
    a component id and is never kept.
    """
    with eager_shuffle_cleanup(vectors.sparkSession):
        points = materialize(_get_distinct_points(vectors))
        leaves = _assign_leaves(points, config)
        clusters = materialize(_build_candidate_clusters(leaves, config))
        discard(leaves)
        matches = materialize(_compare_within_leaves(points, clusters, config))
        discard(clusters)
    edges = matches.filter(col("point") != col("root")).select("point", "root")
    neighbour_counts = matches.groupBy("point").agg(F.sum("partners").alias("partners"))
    n_links = col("copies") - 1 + coalesce("partners", lit(0))
    results = with_connected_components(points, "point", edges).join(
        neighbour_counts, "point", "left"
    )
    results = results.select("digest", n_links.alias("n_links"), "component_id")

    keyed_rows = vectors.select("vec_id", _vector_join_key())
    joined = join_group_totals(
        keyed_rows, results.filter(col("n_links") > 0), ["digest"], "left"
    )
    component_id = coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (col("vec_id") == component_id).eqNullSafe(True).alias("kept"),
    )


def _get_distinct_points(vectors: DataFrame) -> DataFrame:
    """Deduplicate vectors per label, drop invalid ones, and assign each a ``point`` id."""
    return (
        vectors.filter(col("label").isNotNull())
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
        .withColumns(
            {"norm": _norm("embedding"), "point": monotonically_increasing_id()}
        )
        .filter((col("norm") > 0) & (col("norm") < inf))
        .select("*", _vector_join_key())
    )


def _vector_join_key() -> Column:
    """Hash the label and vector into a 128-bit key, so results join back without the vectors."""
    hash_inputs = col("label").isNull(), "label", size("embedding"), "embedding"
    return array(*(xxhash64(lit(salt), *hash_inputs) for salt in range(2))).alias(
        "digest"
    )


def _norm(vector_col: str) -> Column:
    doubles = col(vector_col).cast("array<double>")
    return F.sqrt(aggregate(doubles, lit(0.0), lambda acc, x: acc + x * x))


def _assign_leaves(points: DataFrame, config: SpillForestConfig) -> DataFrame:
    """Build the forest and return one row per ``point`` and leaf ``node``, with its ``sketch``."""
    roots = points.withColumn(
        "node", xxhash64(lit(config.seed), "label", size("embedding"))
    )
    leaves = materialize(
        _route_to_subtrees(
            roots, _compute_splits(roots, config), config, config.n_trees
        )
    )
    for _ in range(config.refinements):
        oversized = _find_oversized_leaves(leaves, config)
        members = join_group_totals(leaves, oversized, ["node"], "left_semi").join(
            points, "point"
        )
        splits = materialize(_compute_splits(members, config).filter(col("depth") > 0))
        if not splits.count():
            break
        unchanged = leaves.join(splits, "node", "left_anti")
        reassigned = _route_to_subtrees(members, splits, config, 1)
        previous_leaves = leaves
        leaves = materialize(unchanged.unionByName(reassigned))
        discard(previous_leaves)
    return leaves


def _find_oversized_leaves(leaves: DataFrame, config: SpillForestConfig) -> DataFrame:
    return leaves.groupBy("node").count().filter(col("count") > 4 * config.leaf_size)


def _compute_splits(members: DataFrame, config: SpillForestConfig) -> DataFrame:
    """Compute each node's ``centre`` and the ``depth`` at which even splits reach ``leaf_size``.

    A node gets depth zero if its variance is so low that most vectors would spill to both sides.
    """
    values = members.select(
        "node", "norm", posexplode("embedding").alias("axis", "value")
    )
    means = values.groupBy("node", "axis").agg(
        avg(col("value") / col("norm")).alias("mean"), count("*").alias("size")
    )
    nodes = means.groupBy("node").agg(
        sort_array(collect_list(struct("axis", "mean")))["mean"].alias("centre"),
        F.max("size").alias("size"),
    )
    is_splittable = 1 - _norm("centre") ** 2 > (2 * config.radius) ** 2
    depth = greatest(ceil(log2(col("size") / config.leaf_size)), lit(0))
    return nodes.select(
        "node", "centre", when(is_splittable, depth).otherwise(0).alias("depth")
    )


def _route_to_subtrees(
    members: DataFrame, splits: DataFrame, config: SpillForestConfig, n_trees: int
) -> DataFrame:
    """Route each node's members down ``n_trees`` subtrees with hyperplanes through its centroid.

    A node's hyperplane and child ids are derived from its own id, so the trees are never stored.
    """
    margin = config.spill * config.radius
    output_cols = ["point", "node", "sketch"]

    def route_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        points = batch["point"].to_numpy()
        depths = batch["depth"].to_numpy()
        unit_vectors = (
            _to_matrix(batch["embedding"]) / batch["norm"].to_numpy()[:, None]
        )
        centred = unit_vectors - _to_matrix(batch["centre"])
        sketches = vector_sketches.sketch(unit_vectors)
        yield batch.select(["point", "node"]).append_column("sketch", sketches).filter(
            depths == 0
        )
        row_idx = np.flatnonzero(depths)
        nodes = splitmix64(batch["node"].to_numpy()[row_idx], n_trees).ravel()
        row_idx = row_idx.repeat(n_trees)
        for level in range(1, depths.max() + 1):
            unique_nodes, node_idx = np.unique(nodes, return_inverse=True)
            random_words = splitmix64(unique_nodes, 2 + centred.shape[1])
            directions = (random_words[:, 2:] / 2.0**64 - 0.5) * sqrt(12)
            projections = np.einsum("ij,ij->i", centred[row_idx], directions[node_idx])
            side, entry_idx = np.nonzero([projections <= margin, projections > -margin])
            row_idx = row_idx[entry_idx]
            nodes = random_words[node_idx[entry_idx], side].view(np.int64)
            is_leaf = depths[row_idx] == level
            yield pa.record_batch(
                [
                    points[row_idx[is_leaf]],
                    nodes[is_leaf],
                    sketches.take(row_idx[is_leaf]),
                ],
                output_cols,
            )
            row_idx = row_idx[~is_leaf]
            nodes = nodes[~is_leaf]

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["embedding"].value_lengths().to_numpy()
            for chunk in chunk_by_size(lengths, _VALUES_PER_BATCH):
                for length in np.unique(lengths[chunk]):
                    for leaves in route_batch(
                        batch[chunk].filter(lengths[chunk] == length)
                    ):
                        yield pa.record_batch(leaves.columns, output_cols)

    joined = join_group_totals(members, splits, ["node"])
    joined = joined.select("point", "node", "embedding", "norm", "centre", "depth")
    return joined.mapInArrow(route_partition, "point long, node long, sketch binary")


def _build_candidate_clusters(
    leaves: DataFrame, config: SpillForestConfig
) -> DataFrame:
    """Use sketches to prune each leaf to clusters of candidate matches, without losing any link.

    A cluster's ``node`` is a hash of its members, so a cluster found by several trees is verified
    only once. Oversized leaves don't fit in a single task and are passed through unpruned.
    """

    def prune_leaf(leaf: pa.Table) -> pa.Table:
        points = leaf["point"].to_numpy()
        pairs = vector_sketches.find_candidate_pairs(
            leaf["sketch"].combine_chunks(), config.radius
        )
        roots = find_component_roots(len(points), *pairs)
        hashes = np.zeros(len(points), np.int64)
        np.add.at(hashes, roots, splitmix64(points, 1).ravel().view(np.int64))
        return pa.table({"point": points, "node": hashes[roots]}).filter(
            np.bincount(roots)[roots] > 1
        )

    oversized = materialize(_find_oversized_leaves(leaves, config))
    small_leaves, large_leaves = (
        leaves.join(oversized, "node", how) for how in ("left_anti", "left_semi")
    )
    clusters = small_leaves.groupBy("node").applyInArrow(
        prune_leaf, "point long, node long"
    )
    return clusters.distinct().unionByName(large_leaves.drop("sketch"))


def _compare_within_leaves(
    points: DataFrame, leaves: DataFrame, config: SpillForestConfig
) -> DataFrame:
    """Compare the full vectors for every pair of chunks in each leaf.

    For each chunk pair, returns every linked ``point`` with its number of matching rows
    (``partners``) and its local component ``root``.
    """
    chunked = with_chunks(leaves, ["node"], "point", 2 * config.leaf_size)
    assignments = sort_array(collect_list(struct("node", "n_chunks", "chunk")))
    members = points.join(
        chunked.groupBy("point").agg(assignments.alias("places")), "point"
    )
    point_cols = ["label", "point", "copies", "embedding", "norm"]
    chunk_pairs = (
        members.select(
            *point_cols, col("places.node").alias("leaves"), inline("places")
        )
        .withColumn("other", explode(sequence(lit(0), col("n_chunks") - 1)))
        .withColumns(
            {"low": least("chunk", "other"), "high": greatest("chunk", "other")}
        )
        .drop("n_chunks", "other")
    )
    return chunk_pairs.groupBy("label", "node", "low", "high").applyInArrow(
        lambda chunk_pair: _compare_chunk_pair(chunk_pair, config.min_cosine),
        "point long, root long, partners long",
    )


def _compare_chunk_pair(chunk_pair: pa.Table, min_cosine: float) -> pa.Table:
    chunk_pair = chunk_pair.sort_by("point").combine_chunks().to_batches()[0]
    points, copy_counts, norms, chunks = (
        chunk_pair[name].to_numpy() for name in ("point", "copies", "norm", "chunk")
    )
    leaf_id, low, high = (
        chunk_pair[name][0].as_py() for name in ("node", "low", "high")
    )
    vectors = _to_matrix(chunk_pair["embedding"])
    left = np.flatnonzero(chunks == low)
    right = np.flatnonzero(chunks == high)
    is_match = (
        vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        >= min_cosine
    )
    i, j = np.nonzero(np.triu(is_match, 1) if low == high else is_match)
    src, dst = _deduplicate_pairs(left[i], right[j], chunk_pair["leaves"], leaf_id)

    neighbour_counts = np.bincount(
        src, copy_counts[dst], len(chunk_pair)
    ) + np.bincount(dst, copy_counts[src], len(chunk_pair))
    roots = points[find_component_roots(len(chunk_pair), src, dst)]
    results = pa.table(
        {"point": points, "root": roots, "partners": neighbour_counts.astype(np.int64)}
    )
    return results.filter(neighbour_counts > 0)


def _deduplicate_pairs(
    src: np.ndarray, dst: np.ndarray, leaves: pa.ListArray, leaf_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that also share a leaf with a lower id, so each link is counted only once."""
    counts = leaves.value_lengths().to_numpy()
    unique_leaves, leaf_idx = np.unique(
        leaves.flatten().to_numpy(), return_inverse=True
    )
    in_lower_leaf = np.zeros((len(leaves), len(unique_leaves)), bool)
    in_lower_leaf[np.arange(len(leaves)).repeat(counts), leaf_idx] = (
        unique_leaves[leaf_idx] < leaf_id
    )
    offsets = counts_to_offsets(counts)[:-1]
    for position in range(counts.max()):
        probe_idx = leaf_idx[offsets + np.minimum(position, counts - 1)]
        is_new = ~in_lower_leaf[dst, probe_idx[src]]
        src, dst = src[is_new], dst[is_new]
    return src, dst


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
