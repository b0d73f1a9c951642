"""Exact Jaccard similarity within a bounded block of sets, and pivot-based rules for inferring cross-block links."""

import numpy as np
import pandas as pd

from phreatic.llm.arrays import owners, count_values

_MATRIX_COLUMNS = 4096


def count_intersections(elements: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the number of distinct elements shared by each pair of lists, given the concatenated lists and lengths."""
    pairs, _ = count_values(pd.factorize(elements)[0] << 32 | owners(counts))
    codes, rows = pairs >> 32, pairs & 0xFFFFFFFF
    sizes = np.bincount(rows, minlength=len(counts))
    is_shared = np.bincount(codes) > 1
    rows = rows[is_shared[codes]]
    columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    shared = np.zeros((len(counts), len(counts)))
    n_columns = is_shared.sum()
    for start in range(0, n_columns, _MATRIX_COLUMNS):
        chunk = slice(*np.searchsorted(columns, [start, start + _MATRIX_COLUMNS]))
        incidence = np.zeros(
            (len(counts), min(_MATRIX_COLUMNS, n_columns - start)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        shared += incidence @ incidence.T
    np.fill_diagonal(shared, sizes)
    return shared


def jaccard_adjacency(shared: np.ndarray, threshold: float) -> np.ndarray:
    """Return a mask of the set pairs with Jaccard similarity >= ``threshold``, given ``count_intersections`` output."""
    sizes = shared.diagonal()
    return shared >= threshold * (sizes[:, None] + sizes - shared) - 1e-9


def min_reachable_ids(adjacency: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return the minimum id in each set's connected component."""
    while not np.array_equal(
        ids, next_ids := np.where(adjacency, ids, ids[:, None]).min(axis=1)
    ):
        ids = next_ids
    return ids


def component_around(shared: np.ndarray, pivot: int, threshold: float) -> np.ndarray:
    """Return a mask of the sets in the same connected component as ``pivot``."""
    roots = min_reachable_ids(
        jaccard_adjacency(shared, threshold), np.arange(len(shared))
    )
    return roots == roots[pivot]


def clique_around(shared: np.ndarray, pivot: int, threshold: float) -> np.ndarray:
    """Return a mask of the sets close enough to ``pivot`` that any two of them are linked, even across blocks.

    The intersection of two sets is at least the pivot's size minus the elements each is missing, and their union is
    at most the pivot's size plus the elements each adds. The threshold leaves some slack between these bounds, and
    each set may use half of it.
    """
    pivot_size = shared[pivot, pivot]
    n_missing = pivot_size - shared[pivot]
    n_added = shared.diagonal() - shared[pivot]
    return n_missing + threshold * n_added <= (1 - threshold) * pivot_size / 2
