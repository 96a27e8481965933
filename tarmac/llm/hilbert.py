"""Hilbert curve keys for points on an integer grid, vectorised over points."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position of each grid cell along the Hilbert curve.

    ``cells`` holds one point per row with coordinates in [0, 2**bits);
    dimensions times bits must not exceed 63. Cells that follow each other
    along the curve share a face of the grid.
    """
    axes = cells.astype(np.int64).T.copy()
    dims = len(axes)
    if dims * bits > 63:
        raise ValueError("dimensions times bits must not exceed 63")
    # Undo the rotations and reflections of each level, from coarse to fine.
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for d in range(dims):
            upper = (axes[d] >> level) & 1 == 1
            swap = np.where(upper, 0, (axes[0] ^ axes[d]) & low)
            axes[0] ^= np.where(upper, low, swap)
            axes[d] ^= swap
    # The path index is the Gray-code rank of the levels' corner numbers.
    for d in range(1, dims):
        axes[d] ^= axes[d - 1]
    flips = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    axes ^= flips
    keys = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for d in range(dims):
            keys = (keys << 1) | ((axes[d] >> level) & 1)
    return keys


def grid_cells(points: np.ndarray, bits: int, spread: float = 3.0) -> np.ndarray:
    """Cells of roughly standard-normal coordinates; values beyond ``spread`` share the outer cells."""
    scaled = (np.clip(points, -spread, spread) + spread) / (2 * spread)
    return np.minimum((scaled * (1 << bits)).astype(np.int64), (1 << bits) - 1)
