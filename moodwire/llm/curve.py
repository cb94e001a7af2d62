"""Locality-preserving sort keys that tend to cluster documents with similar tokens.

Each document's tokens are feature-hashed into a vector, which is reduced to a few dimensions by
random projection. The key is that point's Hilbert curve index, so nearby keys mean nearby points.
"""

import numpy as np
import pyarrow as pa

DIMENSIONS = 6
BITS_PER_DIMENSION = 8

_BUCKET_BITS = 10
_GOLDEN_MULTIPLIER = np.uint32(0x9E3779B1)
# Scale factor for the tanh approximation of the standard normal CDF.
_NORMAL_SLOPE = 0.85


def compute_curve_keys(ids: pa.ListArray, seed: int = 0) -> np.ndarray:
    """Compute the Hilbert key for each list of token ids."""
    n_rows, n_buckets = len(ids), 1 << _BUCKET_BITS
    bucket_ids = (
        ids.flatten().to_numpy().view(np.uint32) * _GOLDEN_MULTIPLIER
        >> 32 - _BUCKET_BITS
    )
    flat_indices = (
        np.repeat(np.arange(n_rows) * n_buckets, ids.value_lengths().to_numpy())
        + bucket_ids
    )
    counts = np.bincount(flat_indices, minlength=n_rows * n_buckets).reshape(
        n_rows, n_buckets
    )
    # The square root downweights frequent tokens. Rounding to integers keeps the sums exact, so
    # results do not depend on batching.
    vectors = np.rint(4 * np.sqrt(counts))
    projection = np.random.default_rng(seed).choice(
        [-1.0, 1.0], (n_buckets, DIMENSIONS)
    )
    norms = np.sqrt(np.maximum(np.einsum("ij,ij->i", vectors, vectors), 1))
    unit_coords = 0.5 + 0.5 * np.tanh(
        _NORMAL_SLOPE * (vectors @ projection) / norms[:, None]
    )
    grid_size = 1 << BITS_PER_DIMENSION
    return compute_hilbert_keys(
        np.minimum(unit_coords * grid_size, grid_size - 1).astype(np.int64),
        BITS_PER_DIMENSION,
    )


def compute_hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert curve index for each row of coordinates in ``[0, 2 ** bits)``.

    Follows Skilling, "Programming the Hilbert Curve" (2004): undo the reflections and swaps at
    each level, interleave the bits, and decode them as a Gray code.
    """
    axes = coords.T.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = axis >> level & 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(coords), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys
