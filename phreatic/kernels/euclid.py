"""Pairwise Euclidean distances between two blocks of series."""

import numpy as np


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances between the rows of ``left`` and ``right``; exactly 0 for equal rows."""
    squared_norm_sums = np.square(left).sum(axis=1)[:, None] + np.square(right).sum(
        axis=1
    )
    squared_dists = squared_norm_sums - 2 * (left @ right.T)
    squared_dists[squared_dists < 16 * np.finfo(float).eps * squared_norm_sums] = 0
    return squared_dists
