"""Shifted Hilbert curve indices for random projections of unit vectors."""

import numpy as np

# Number of grid axes and bits per axis. The resulting keys fit in a signed 64-bit integer.
AXES = 12
BITS = 5

# Maximum shift of a curve, as a fraction of the grid range that the vectors occupy.
MAX_SHIFT = 0.25


class HilbertCurves:
    """Independently projected and shifted curves, so that neighbours separated on one stay close on another."""

    def __init__(self, dimension: int, count: int, seed: int):
        rng = np.random.default_rng(seed)
        num_axes = min(AXES, dimension)
        # Scale so that a random unit vector's projected coordinates have unit variance.
        self._projections = np.linalg.qr(
            rng.standard_normal((count, dimension, num_axes))
        ).Q * np.sqrt(dimension)
        self._shifts = rng.uniform(0, MAX_SHIFT, (count, num_axes))

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return Hilbert keys with one row per unit vector and one column per curve."""
        keys = []
        for projection, shift in zip(self._projections, self._shifts, strict=True):
            # This logistic function approximates the normal CDF, so coordinates spread uniformly over the grid.
            quantiles = 1 / (1 + np.exp(-1.702 * unit_vectors @ projection))
            cells = ((quantiles + shift) / (1 + MAX_SHIFT) * 2**BITS).astype(np.int64)
            keys.append(hilbert_index(cells, BITS))
        return np.column_stack(keys)


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates (Skilling, "Programming the Hilbert Curve", 2004)."""
    axes = cells.T.copy()
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            invert_mask = (axis >> level & 1) * low_bits_mask
            swap_mask = (axes[0] ^ axis) & low_bits_mask & ~invert_mask
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    index = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            # The interleaved bits form a Gray code, so XOR each bit with the previously decoded bit.
            index = index << 1 | (axis >> level ^ index) & 1
    return index
