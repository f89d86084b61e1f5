"""Order vectors along several shifted Hilbert curves.

Each curve uses its own random projection and a randomly shifted grid, so vectors separated by a
cell boundary on one curve stay close on another (Liao, Lopez and Leutenegger, "High Dimensional
Similarity Search with Space Filling Curves", 2001).
"""

from dataclasses import dataclass

import numpy as np

# Keys have AXES * AXIS_BITS = 48 bits, so they are exactly representable as doubles.
AXES = 8
AXIS_BITS = 6
MAX_SHIFT = 0.25


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each grid point. The first dimension of `points` is the axis.

    Uses the algorithm from Skilling, "Programming the Hilbert Curve" (2004).
    """
    axes = points.astype(np.int32)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            invert_mask = (axis >> level & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & (low_mask ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    keys = np.zeros(axes.shape[1:], np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


@dataclass(frozen=True)
class Curves:
    """A `centre`, projections indexed by (axis, curve, dimension), and shifts by (axis, curve)."""

    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_curves: int, seed: int) -> "Curves":
        """Generate `num_curves` random curves, centred and scaled to a sample of unit vectors."""
        rng = np.random.default_rng(seed)
        dim = sample.shape[1]
        bases = np.linalg.qr(rng.standard_normal((num_curves, max(dim, AXES), AXES))).Q
        directions = bases[:, :dim].transpose(2, 0, 1)
        stddevs = np.maximum((directions @ sample.T).std(axis=2, keepdims=True), 1e-9)
        shifts = rng.uniform(0, MAX_SHIFT, (AXES, num_curves, 1))
        return cls(sample.mean(axis=0), directions / stddevs, shifts)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the Hilbert keys of the unit vectors, indexed by (curve, vector)."""
        # Map normally distributed coordinates to an approximately uniform distribution on [0, 1].
        uniform = (1 + np.tanh(0.85 * self.projections @ (vectors - self.centre).T)) / 2
        grid = (uniform + self.shifts) / (1 + MAX_SHIFT) * (1 << AXIS_BITS)
        return hilbert_keys(grid, AXIS_BITS)
