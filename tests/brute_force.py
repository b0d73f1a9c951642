"""Brute-force reference implementations of the numerical methods, written from their definitions."""

import math
from collections.abc import Sequence
from functools import cache

import numpy as np


def dtw_distance(left: Sequence[float], right: Sequence[float]) -> float:
    """Compute the dynamic time warping distance with the standard recurrence, one cell at a time."""
    previous_row = [0.0] + [math.inf] * len(right)
    for x in left:
        current_row = [math.inf]
        for j, y in enumerate(right):
            current_row.append(
                (x - y) ** 2 + min(previous_row[j], previous_row[j + 1], current_row[j])
            )
        previous_row = current_row
    return math.sqrt(previous_row[-1])


def silhouette_values(
    vectors: Sequence[Sequence[float]], labels: Sequence
) -> list[float]:
    """Return each vector's Euclidean silhouette coefficient, or 0 for a singleton cluster."""
    scores = []
    for i, (vector, label) in enumerate(zip(vectors, labels)):
        distances: dict[object, list[float]] = {}
        for j, (other, other_label) in enumerate(zip(vectors, labels)):
            if j != i:
                distances.setdefault(other_label, []).append(math.dist(vector, other))
        means = {
            cluster: float(np.mean(cluster_distances))
            for cluster, cluster_distances in distances.items()
        }
        intra = means.pop(label, None)
        other = min(means.values())
        scores.append(
            0.0
            if intra is None or intra == other
            else (other - intra) / max(intra, other)
        )
    return scores


@cache
def _local_regression_weights(
    length: int, position: int, span: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices nearest to ``position`` and their weights in the tricube-weighted linear fit at that point."""
    neighbors = np.argsort(np.abs(np.arange(length) - position), kind="stable")[:span]
    bandwidth = np.abs(neighbors - position).max() + max(span - length, 0) // 2
    weights = (1 - (np.abs(neighbors - position) / bandwidth) ** 3) ** 3
    design = np.column_stack([np.ones(len(neighbors)), neighbors - position])
    return (
        neighbors,
        np.linalg.solve(design.T * weights @ design, design.T * weights)[0],
    )


def _loess_estimate(values: np.ndarray, position: int, span: int) -> float:
    neighbors, weights = _local_regression_weights(len(values), position, span)
    return weights @ values[neighbors]


def weekly_stl(values: Sequence[float]) -> tuple[np.ndarray, np.ndarray]:
    """Return the trend and seasonal components of a weekly STL decomposition, using one LOESS fit per point."""
    values, trend = np.array(values), np.zeros(len(values))
    for _ in range(5):
        cycles = np.zeros(len(values) + 14)
        for weekday in range(7):
            subseries = (values - trend)[weekday::7]
            cycles[weekday::7] = [
                _loess_estimate(subseries, week, 7)
                for week in range(-1, len(subseries) + 1)
            ]
        low_pass = cycles
        for width in (7, 7, 3):
            low_pass = np.array(
                [
                    low_pass[start : start + width].mean()
                    for start in range(len(low_pass) - width + 1)
                ]
            )
        seasonal = cycles[7:-7] - [
            _loess_estimate(low_pass, day, 9) for day in range(len(values))
        ]
        trend = np.array(
            [_loess_estimate(values - seasonal, day, 15) for day in range(len(values))]
        )
    return trend, seasonal


def fill_linearly(values: Sequence[float | None]) -> list[float | None]:
    """Linearly interpolate interior nulls and forward-fill trailing nulls. Leading nulls are left unchanged."""
    non_null_indices = [i for i, value in enumerate(values) if value is not None]
    filled = list(values)
    for start, end in zip(non_null_indices, [*non_null_indices[1:], len(values)]):
        slope = (
            (values[end] - values[start]) / (end - start) if end < len(values) else 0
        )
        for i in range(start + 1, end):
            filled[i] = values[start] + slope * (i - start)
    return filled


def fill_seasonally(values: Sequence[float | None]) -> list[float | None]:
    """Interpolate the deseasonalized series, then add the weekly seasonal component back."""
    start = next(i for i, value in enumerate(values) if value is not None)
    series = values[start:]
    seasonal = (
        weekly_stl(fill_linearly(series))[1]
        if len(series) >= 14
        else np.zeros(len(series))
    )
    deseasonalized = fill_linearly(
        [
            None if value is None else value - offset
            for value, offset in zip(series, seasonal)
        ]
    )
    return [None] * start + [
        float(value + offset) for value, offset in zip(deseasonalized, seasonal)
    ]


def impute(values: tuple, is_protected: bool) -> list:
    """Impute a series seasonally. Return all nulls if it has no values, or is unprotected and at least 70% null."""
    n_missing = values.count(None)
    if n_missing == len(values) or (
        not is_protected and 10 * n_missing >= 7 * len(values)
    ):
        return [None] * len(values)
    return fill_seasonally(values)


def trailing_mean(
    values: Sequence[float | None], window: int = 15
) -> list[float | None]:
    """Return the rolling mean over each day and the preceding ``window - 1`` days, ignoring nulls."""
    windows = (
        [v for v in values[max(0, end - window) : end] if v is not None]
        for end in range(1, len(values) + 1)
    )
    return [sum(non_null) / len(non_null) if non_null else None for non_null in windows]
