"""Tests for sketch-based candidate pair selection against exact vector distances."""

import numpy as np
import pytest

from sensorlake.llm.vector_sketches import find_candidate_pairs, sketch


def normalize_rows(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("dimensions", [1, 2, 7, 64, 301])
@pytest.mark.parametrize("distance", [0.0, 0.2, 1.0])
def test_candidates_include_all_pairs_within_distance(dimensions, distance):
    rng = np.random.default_rng(dimensions)
    centres = normalize_rows(rng.standard_t(2, size=(30, dimensions))).repeat(4, axis=0)
    perturbed = centres + rng.normal(
        0, distance / np.sqrt(2 * dimensions), centres.shape
    )
    unit_vectors = normalize_rows(perturbed)
    is_close = np.triu(
        np.linalg.norm(unit_vectors[:, None] - unit_vectors, axis=2) <= distance, 1
    )
    assert is_close.any()
    assert set(zip(*np.nonzero(is_close))) <= set(
        zip(*find_candidate_pairs(sketch(unit_vectors), distance))
    )


def test_four_bit_quantization_prunes_unrelated_vectors():
    sketches = sketch(normalize_rows(np.random.default_rng(1).normal(size=(500, 64))))
    assert {len(data) for data in sketches.to_pylist()} == {8 + 32}
    assert not len(find_candidate_pairs(sketches, 0.2)[0])
