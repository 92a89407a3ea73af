"""Test spill forest near-duplicate detection against a brute-force pairwise comparison."""

import numpy as np
import pytest

from sensorlake.llm import embedding_dedup, queries
from sensorlake.llm.corpus import read_table
from sensorlake.llm.embedding_dedup import SpillForestConfig
from tests.compare import rows
from tests.llm.builders import find_connected_components, table, with_clashes


def brute_force_dedup(vectors):
    ids, values, labels = map(np.array, zip(*vectors))
    unit_vectors = values / np.linalg.norm(values, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    component_ids = find_connected_components(ids, ids[np.argwhere(adjacency)])
    return [
        (n, count - 1, component_ids[n], component_ids[n] == n)
        for n, count in zip(ids, adjacency.sum(axis=1))
    ]


@pytest.mark.parametrize(
    "forest",
    [SpillForestConfig(), SpillForestConfig(leaf_size=24)],
    ids=["shallow", "deep"],
)
def test_finds_each_near_duplicate_pair_once_with_skewed_clusters(spark, forest):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(400, 32))[
        np.r_[np.arange(1000) % 400, np.zeros(500, int)]
    ]
    values = (centres + rng.normal(0, 0.135, centres.shape)).astype(np.float32).tolist()
    vectors = [
        (n, value, int(n % 7 == 0)) for n, value in enumerate(values + values[:50])
    ]
    expected = brute_force_dedup(vectors)
    assert 300 < sum(is_representative for *_, is_representative in expected) < 1000
    assert (
        rows(embedding_dedup.find_near_duplicates(table("embeddings", vectors), forest))
        == expected
    )


def test_handles_edge_case_embeddings(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
    ] * 2
    singletons = [
        *((n, value, 0) for n, value in enumerate(invalid_vectors)),
        (20, [1.0]),
        (21, [1.0]),
    ]
    singletons += [(22, [1.0, 0.0], 1), (23, [1.0, 0.0, 0.0], 0)]
    duplicates = [(30, [1.0, 0.0], 0)] * 2 + [
        (31, [3e38, -0.0], 0),
        (None, [1e-40, 0], 0),
    ]
    result_df = embedding_dedup.find_near_duplicates(
        with_clashes(table("embeddings", singletons + duplicates))
    )
    assert rows(result_df) == [
        *((n, 0, n, True) for n, *_ in singletons),
        *((n, 3, 30, n == 30) for n, *_ in duplicates),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(embedding_dedup.find_near_duplicates(table("embeddings", []))) == []


def test_report_matches_brute_force_on_full_table(spark, data_dir):
    expected = brute_force_dedup(rows(read_table(spark, data_dir, "embeddings")))
    assert rows(queries.find_embedding_components(spark, data_dir)) == expected
