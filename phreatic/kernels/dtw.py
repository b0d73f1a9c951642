"""Vectorised dynamic time warping (DTW) for batches of equal-length series pairs.

The cost of a pair is the minimum sum of squared differences along an unconstrained warping path; its
square root is the DTW distance. Cells on one anti-diagonal of the cost matrix are independent of each
other, so each step computes a whole anti-diagonal for a whole chunk of pairs.

Given a cost limit per pair, a cell is pruned once its cost plus a lower bound on the remaining path exceeds the limit.
A pair with no active cells is abandoned early, and rows and columns with no active cell in any pair are skipped. This
prefilter runs in single precision with a margin for rounding error; exact costs are computed only for the few pairs
that pass.
"""

from collections.abc import Iterator

import numpy as np

# Number of cells per anti-diagonal of a chunk that fit in the CPU cache.
_CPU_CACHE_CELLS = 32_768
# Maximum number of cells whose traceback moves are held in memory at once.
_MAX_TRACEBACK_CELLS = 32_000_000
# Number of anti-diagonals between pruning checks.
_PRUNING_STRIDE = 32
# Relative tolerance added to limits, so that rounding error cannot prune a valid result.
_ROUNDING_TOLERANCE = 1e-9


def _chunk_slices(n_pairs: int, chunk_size: int) -> Iterator[slice]:
    chunk_size = max(chunk_size, 1)
    return (slice(start, start + chunk_size) for start in range(0, n_pairs, chunk_size))


def _compute_dtw(
    left: np.ndarray,
    right: np.ndarray,
    limits: np.ndarray | None = None,
    moves: np.ndarray | None = None,
) -> np.ndarray:
    """Return the DTW cost of each pair of corresponding rows, or infinity where it exceeds ``limits``.

    If ``moves`` is given, it is filled in place for traceback: ``moves[:, i + j, i]`` records whether the best
    predecessor of cell ``(i, j)`` is the diagonal one and, if not, whether it is ``(i - 1, j)``.
    """
    n_pairs, length = left.shape
    prefix_limits = (
        None if limits is None else limits - _suffix_lower_bounds(left, right)
    )
    left, right_rev = np.ascontiguousarray(left.T), np.ascontiguousarray(right.T[::-1])
    prev2, prev1, current = np.full((3, length + 1, n_pairs), np.inf, left.dtype)
    prev1[1] = (left[0] - right_rev[-1]) ** 2
    costs, active_pairs, scratch = (
        np.full(n_pairs, np.inf),
        np.arange(n_pairs),
        np.empty_like(left),
    )
    first_row = first_column = 0
    for diagonal in range(1, 2 * length - 1):
        low = max(first_row, diagonal - length + 1)
        high = min(diagonal - first_column + 1, length)
        cost_above = prev1[low:high]
        cost_left = prev1[low + 1 : high + 1]
        cost_diag = prev2[low:high]
        cells = np.minimum(cost_above, cost_left, out=current[low + 1 : high + 1])
        if moves is not None:
            np.less_equal(cost_diag, cells, out=moves[0, diagonal, low:high])
            np.less_equal(cost_above, cost_left, out=moves[1, diagonal, low:high])
        np.minimum(cells, cost_diag, out=cells)
        shift = length - 1 - diagonal
        diff = np.subtract(
            left[low:high],
            right_rev[shift + low : shift + high],
            out=scratch[: high - low],
        )
        cells += np.square(diff, out=diff)
        prev2, prev1, current = prev1, current, prev2
        if (
            prefix_limits is None
            or diagonal % _PRUNING_STRIDE
            or diagonal == 2 * length - 2
        ):
            continue

        # Every warping path crosses at least one of any two consecutive anti-diagonals.
        min_costs = np.minimum(prev2[low : high + 1], prev1[low : high + 1])
        within_limit = (
            min_costs <= prefix_limits[length - 2 - diagonal // 2, active_pairs]
        )
        active_rows, is_active = low - 1 + np.flatnonzero(
            within_limit.any(axis=1)
        ), within_limit.any(axis=0)
        if not len(active_rows):
            return costs
        first_row = max(first_row, active_rows[0])
        first_column = max(first_column, diagonal - 1 - active_rows[-1])
        for array in (prev2, prev1, current):
            array[: first_row + 1] = array[diagonal - first_column + 2 :] = np.inf
        current[:] = np.inf
        if moves is None and is_active.mean() < 0.75:
            filtered = (
                array.compress(is_active, axis=1)
                for array in (left, right_rev, prev2, prev1, current, scratch)
            )
            active_pairs, (left, right_rev, prev2, prev1, current, scratch) = (
                active_pairs[is_active],
                filtered,
            )
    costs[active_pairs] = prev1[length]
    return costs if limits is None else np.where(costs <= limits, costs, np.inf)


def _suffix_lower_bounds(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return, in row ``k``, a lower bound on each pair's path cost in the last ``k + 1`` matrix rows and columns."""
    left_rev = np.ascontiguousarray(left.T[::-1])
    right_rev = np.ascontiguousarray(right.T[::-1])
    left_gap = left_rev - left_rev.clip(
        np.minimum.accumulate(right_rev), np.maximum.accumulate(right_rev)
    )
    right_gap = right_rev - right_rev.clip(
        np.minimum.accumulate(left_rev), np.maximum.accumulate(left_rev)
    )
    return np.minimum(left_gap**2, right_gap**2).cumsum(axis=0)


def compute_pair_costs(
    left: np.ndarray,
    right: np.ndarray,
    left_rows: np.ndarray,
    right_rows: np.ndarray,
    limits: np.ndarray | None = None,
) -> np.ndarray:
    """Return the cost of ``left[left_rows[p]]`` against ``right[right_rows[p]]``, or infinity above ``limits[p]``."""
    costs = np.full(len(left_rows), np.inf)
    candidates = np.arange(len(left_rows))
    length = left.shape[1]
    if limits is not None:
        candidates = np.flatnonzero(
            _prefilter_pairs(left, right, left_rows, right_rows, limits)
        )
    for chunk in _chunk_slices(len(candidates), _CPU_CACHE_CELLS // length):
        costs[candidates[chunk]] = _compute_dtw(
            left[left_rows[candidates[chunk]]], right[right_rows[candidates[chunk]]]
        )
    return costs if limits is None else np.where(costs <= limits, costs, np.inf)


def _prefilter_pairs(
    left: np.ndarray,
    right: np.ndarray,
    left_rows: np.ndarray,
    right_rows: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Return a mask of the pairs whose cost may be within their limit, with no false negatives.

    With values scaled to at most 1, each difference along a path has an absolute error of at most twice the float32
    epsilon, and each addition has a relative error of at most the same amount.
    """
    scale = max(np.abs(left).max(initial=1), np.abs(right).max(initial=1))
    n_steps = 2 * left.shape[1]
    eps = float(np.finfo(np.float32).eps)
    mask = np.empty(len(limits), bool)
    relaxed_limits = (np.sqrt(limits) / scale + 2 * eps * n_steps**0.5) ** 2 * (
        1 + 4 * eps * n_steps
    )
    left, right, relaxed_limits = (
        values.astype(np.float32)
        for values in (left / scale, right / scale, relaxed_limits)
    )
    for chunk in _chunk_slices(len(limits), 4 * _CPU_CACHE_CELLS // left.shape[1]):
        mask[chunk] = np.isfinite(
            _compute_dtw(
                left[left_rows[chunk]], right[right_rows[chunk]], relaxed_limits[chunk]
            )
        )
    return mask


def compute_lower_bounds(series: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute a lower bound on the cost of every series (rows) against every centroid, in linear time.

    Counting from either end, a path must match position ``i`` of one series with a position up to
    ``i`` of the other, which costs at least its distance from the range of those values.
    """
    lower_bounds = np.zeros((len(series), len(centroids)))
    half = series.shape[1] // 2
    for direction in (1, -1):
        series_half = series[:, ::direction][:, :half]
        low = np.minimum.accumulate(series_half, axis=1)
        high = np.maximum.accumulate(series_half, axis=1)
        for column, centroid in enumerate(centroids[:, ::direction][:, :half]):
            series_gap = series_half - series_half.clip(
                np.minimum.accumulate(centroid), np.maximum.accumulate(centroid)
            )
            centroid_gap = centroid - np.clip(centroid, low, high)
            lower_bounds[:, column] += np.minimum(
                series_gap**2, centroid_gap**2
            ).sum(axis=1)
    return lower_bounds


def compute_candidate_costs(
    series: np.ndarray,
    centroids: np.ndarray,
    group_ids: np.ndarray,
    margin: float,
    guesses: np.ndarray | None = None,
) -> np.ndarray:
    """Compute the cost of every series (rows) against its candidate nearest centroids; other entries are infinity.

    The nearest centroid is searched separately in each group of centroids that share a value in ``group_ids``. A series
    is first compared with its initial guess for each group, taken from ``guesses`` or, by default, the centroid with
    the smallest lower bound. Any other centroid is skipped or abandoned early once its distance is guaranteed to exceed
    that of the guess by more than ``margin``.
    """
    lower_bounds = compute_lower_bounds(series, centroids)
    costs = np.full(lower_bounds.shape, np.inf)
    groups, group_index = np.unique(group_ids, return_inverse=True)
    if guesses is None:
        guesses = np.stack(
            [
                np.where(group_ids == group, lower_bounds, np.inf).argmin(axis=1)
                for group in groups
            ],
            axis=1,
        )
    rows = np.repeat(np.arange(len(series)), len(groups))
    columns = guesses.ravel()
    costs[rows, columns] = compute_pair_costs(series, centroids, rows, columns)
    limits = np.empty(guesses.shape)
    limits[rows, group_index[columns]] = (
        np.sqrt(costs[rows, columns]) + margin
    ) ** 2 * (1 + _ROUNDING_TOLERANCE)
    rows, columns = np.nonzero(
        np.isinf(costs) & (lower_bounds <= limits[:, group_index])
    )
    costs[rows, columns] = compute_pair_costs(
        series, centroids, rows, columns, limits[rows, group_index[columns]]
    )
    return costs


def sum_aligned_values(
    series: np.ndarray,
    centroids: np.ndarray,
    series_rows: np.ndarray,
    centroid_rows: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Align series to their centroids, then sum and count the values aligned to each centroid position.

    Return the sums, the counts and the cost of each pair. Dividing the sums by the counts gives the next iteration of
    DTW barycentre averaging (Petitjean et al., 2011).
    """
    length = series.shape[1]
    sums = np.zeros(centroids.size)
    counts = np.zeros(centroids.size)
    costs = np.empty(len(series_rows))
    chunk_size = max(
        1,
        min(
            len(series_rows),
            _CPU_CACHE_CELLS // length,
            _MAX_TRACEBACK_CELLS // length**2,
        ),
    )
    moves = np.empty((2, 2 * length - 1, length, chunk_size), dtype=bool)
    for chunk in _chunk_slices(len(series_rows), chunk_size):
        members = series[series_rows[chunk]]
        centroid_ids = centroid_rows[chunk]
        costs[chunk] = _compute_dtw(
            members, centroids[centroid_ids], moves=moves[..., : len(members)]
        )
        active_pairs = np.arange(len(members))
        i = j = np.full(len(members), length - 1)
        flat_indices, values = [], []
        while len(active_pairs):
            flat_indices.append(centroid_ids[active_pairs] * length + j)
            values.append(members[active_pairs, i])
            unfinished = i + j > 0
            active_pairs = active_pairs[unfinished]
            i = i[unfinished]
            j = j[unfinished]
            from_diagonal, from_above = moves[:, i + j, i, active_pairs]
            i = i - (from_diagonal | from_above)
            j = j - (from_diagonal | ~from_above)
        sums += np.bincount(
            np.concatenate(flat_indices), np.concatenate(values), centroids.size
        )
        counts += np.bincount(np.concatenate(flat_indices), minlength=centroids.size)
    return sums.reshape(centroids.shape), counts.reshape(centroids.shape), costs
