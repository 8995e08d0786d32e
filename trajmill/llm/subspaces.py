"""Geometry for the subspace pigeonhole join: a random rotation, blocks of dimensions, and a grid per block."""

import math
from statistics import NormalDist

import numpy as np

# Coordinates are quantized to multiples of 1 / SCALE. Their dot products are exact in double precision, so all
# tasks agree on whether a pair is within a block's distance threshold, regardless of summation order.
SCALE = 1 << 20


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero finite rows in double precision, without overflow or underflow."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    scaled = np.ldexp(vectors.astype(np.float64), -exponents)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


class Subspaces:
    """Blocks of randomly rotated dimensions, each with a squared distance threshold proportional to its size.

    Unit vectors with cosine similarity of at least c have a squared distance of at most 2 - 2c. The per-block
    squared distances sum to the total, so at least one block is within its threshold.
    """

    def __init__(
        self, dims: int, min_cosine: float, block_dims: int, seed: int
    ) -> None:
        rotation, _ = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((dims, dims))
        )
        self.min_cosine = min_cosine
        self.rotation = np.rint(rotation * SCALE)
        self.blocks = np.array_split(np.arange(dims), math.ceil(dims / block_dims))
        rounding_margin = 4 * dims
        self.radii = [
            SCALE * math.sqrt((2 - 2 * min_cosine) * len(axes) / dims) + rounding_margin
            for axes in self.blocks
        ]
        self.coordinate_spread = NormalDist(0, SCALE / math.sqrt(dims))

    def project(self, unit_vectors: np.ndarray) -> list[np.ndarray]:
        """Project unit vectors onto each block's subspace."""
        rotated = np.rint(np.rint(unit_vectors * SCALE) @ self.rotation / SCALE)
        return [np.ascontiguousarray(rotated[:, axes]) for axes in self.blocks]

    def within_budget(
        self, block: int, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a boolean matrix of candidate pairs: left and right points within the block's distance threshold."""
        partial_sq_dists = (-2 * left) @ right.T
        partial_sq_dists += (right * right).sum(axis=1)
        return partial_sq_dists <= math.ceil(self.radii[block] ** 2) - (
            left * left
        ).sum(axis=1, keepdims=True)

    def place(
        self, block: int, points: np.ndarray, grid_bits: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign each point to its home cell and all lower-numbered cells in range, on a grid of 2**grid_bits cells.

        Returns point indices, cell IDs, and whether each cell is the point's home cell. Any two points within
        the distance threshold are therefore co-located in the lower-numbered of their two home cells.
        """
        n_points, n_axes = points.shape
        indices = np.arange(n_points)
        cells = np.zeros(n_points, np.int64)
        sq_dists = np.zeros(n_points)
        home_cells = np.zeros(n_points, np.int64)
        for axis in range(min(grid_bits, n_axes)):
            n_bins = 1 << len(range(axis, grid_bits, n_axes))
            bin_edges = np.rint(
                [self.coordinate_spread.inv_cdf(i / n_bins) for i in range(1, n_bins)]
            )
            home_cells = home_cells * n_bins + np.searchsorted(
                bin_edges, points[:, axis]
            )
            coords = points[indices, axis, None]
            axis_dists = coords - np.clip(
                coords, [-np.inf, *bin_edges], [*bin_edges, np.inf]
            )
            total_sq_dists = sq_dists[:, None] + axis_dists * axis_dists
            in_range, bins = np.nonzero(
                total_sq_dists <= math.ceil(self.radii[block] ** 2)
            )
            indices = indices[in_range]
            cells = cells[in_range] * n_bins + bins
            sq_dists = total_sq_dists[in_range, bins]
        mask = cells <= home_cells[indices]
        return indices[mask], cells[mask], (cells == home_cells[indices])[mask]
