"""Hilbert curve positions of points, in numpy."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of each row of cell numbers below ``2 ** bits``; fits 62 bits in all.

    Undoes, from the coarsest bit down, the reflections and axis exchanges of
    the nested curves, then turns the Gray code of each level into its rank.
    """
    axes = list(cells.T.astype(np.int64))
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i, axis in enumerate(axes):
            high = (axis >> level) & 1 == 1
            swap = np.where(high, 0, (axes[0] ^ axis) & low)
            axes[0] = np.where(high, axes[0] ^ low, axes[0] ^ swap)
            axes[i] = axes[i] ^ swap if i else axes[0]
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flip = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    key = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | ((axis ^ flip) >> level) & 1
    return key


def curve_keys(vectors: np.ndarray, curves: int, axes: int, bits: int) -> np.ndarray:
    """One key per curve for each unit vector.

    Every curve has its own random directions and its own shift of the grid, both
    fixed by the curve's number and the vectors' length, so that the points a
    cell border parts on one curve stay close on another.
    """
    length = vectors.shape[1]
    axes = min(axes, length)
    out = np.empty((len(vectors), curves), np.int64)
    for curve in range(curves):
        rng = np.random.default_rng([curve, length])
        directions, _ = np.linalg.qr(rng.normal(size=(length, axes)))
        place = vectors @ directions * np.sqrt(length) / 6 + 0.5 + rng.uniform(-0.08, 0.08, axes)
        out[:, curve] = hilbert_keys(np.clip(place * 2**bits, 0, 2**bits - 1).astype(np.int64), bits)
    return out
