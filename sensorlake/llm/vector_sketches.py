"""Quantized vector sketches, about 1/8 the original size, that give lower bounds on distance.

A sketch stores each component quantized to 16 levels, plus the norm of the quantization error. By
the triangle inequality, the distance between two vectors is at least their quantized distance
minus both errors. Sketches can therefore prune distant pairs with no false negatives.
"""

import numpy as np
import pyarrow as pa

_MIDDLE_LEVEL = 7.5
_HEADER_BYTES = 8
_ROUNDING_SLACK = 1e-6


def sketch(unit_vectors: np.ndarray) -> pa.Array:
    """Encode each unit vector as its scale, quantization error and packed 4-bit codes."""
    scale = (np.abs(unit_vectors).max(axis=1, keepdims=True) / _MIDDLE_LEVEL).astype(
        np.float32
    )
    codes = np.rint(unit_vectors / scale + _MIDDLE_LEVEL).astype(np.uint8)
    error = np.linalg.norm(
        unit_vectors - (codes - _MIDDLE_LEVEL) * scale, axis=1, keepdims=True
    )
    # Dropping an unpaired last component can only reduce distances, so the bound still holds.
    packed = codes[:, :-1:2] << 4 | codes[:, 1::2]
    data = np.hstack(
        [np.hstack([scale, error.astype(np.float32)]).view(np.uint8), packed]
    )
    encoded = pa.Array.from_buffers(
        pa.binary(data.shape[1]), len(data), [None, pa.py_buffer(data)]
    )
    return encoded.cast(pa.binary())


def find_candidate_pairs(
    sketches: pa.Array, max_distance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs ``a < b`` whose vectors may be within ``max_distance``.

    All sketches must have the same size.
    """
    data = np.frombuffer(b"".join(sketches.to_pylist()), np.uint8).reshape(
        len(sketches), -1
    )
    header = data[:, :_HEADER_BYTES]
    packed = data[:, _HEADER_BYTES:]
    scale, error = header.copy().view(np.float32).astype(np.float64).T
    decoded = (np.hstack([packed >> 4, packed & 15]) - _MIDDLE_LEVEL) * scale[:, None]
    radius = error + max_distance / 2 + _ROUNDING_SLACK
    # Square and rearrange |x - y| <= r + s to test all pairs with one matrix multiplication.
    bias = ((decoded**2).sum(axis=1) - radius**2) / 2
    ones = np.ones(len(bias))
    left, right = (
        np.column_stack([decoded, radius, *extra_cols])
        for extra_cols in ((-bias, ones), (ones, -bias))
    )
    a, b = np.divmod(np.flatnonzero(left @ right.T >= 0), len(bias))
    return a[a < b], b[a < b]
