"""Seasonal-trend decomposition using LOESS (STL; Cleveland et al., 1990) for daily series."""

import math

import numpy as np


def interpolate(values: np.ndarray) -> np.ndarray:
    """Linearly interpolate NaNs and forward-fill trailing ones. The series must not start with NaN."""
    observed = np.flatnonzero(~np.isnan(values))
    return (
        np.interp(np.arange(len(values)), observed, values[observed])
        if len(observed)
        else values
    )


class Stl:
    """STL with local linear fits and no robustness iterations; the trend and low-pass spans follow the paper."""

    def __init__(self, period: int = 7, seasonal_span: int = 7, passes: int = 5):
        if period < 2 or seasonal_span < 3 or seasonal_span % 2 == 0:
            raise ValueError(
                "the period must be at least 2 and the seasonal span odd and at least 3"
            )
        self.period = period
        self.passes = passes
        self.seasonal_span = seasonal_span
        self.trend_span = math.ceil(1.5 * period / (1 - 1.5 / seasonal_span)) | 1
        self.low_pass_span = (period + 1) | 1
        self.min_length = 2 * period
        moving_average = np.full(period, 1 / period)
        self._low_pass = np.convolve(
            np.convolve(moving_average, moving_average), np.full(3, 1 / 3)
        )
        self._weights: dict[tuple[int, int], np.ndarray] = {}

    def decompose(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the trend and seasonal components of a gap-free series of at least ``min_length`` days."""
        period, trend = self.period, np.zeros(len(values))
        cycles = np.empty(len(values) + 2 * period)
        for _ in range(self.passes):
            detrended = values - trend
            for phase in range(period):
                cycles[phase::period] = self._loess(
                    detrended[phase::period], self.seasonal_span
                )
            low_pass = self._loess(
                np.convolve(cycles, self._low_pass, "valid"), self.low_pass_span
            )
            seasonal = cycles[period:-period] - low_pass[1:-1]
            trend = self._loess(values - seasonal, self.trend_span)[1:-1]
        return trend, seasonal

    def fill(self, values: np.ndarray) -> np.ndarray:
        """Impute NaNs by interpolating the deseasonalised series and adding the seasonal component back.

        The series must not start with NaN.
        """
        interpolated = interpolate(values)
        if len(values) < self.min_length:
            return interpolated
        _, seasonal = self.decompose(interpolated)
        return np.where(
            np.isnan(values), seasonal + interpolate(values - seasonal), values
        )

    def _loess(self, values: np.ndarray, span: int) -> np.ndarray:
        """Evaluate a local linear regression at every point and one step beyond either end.

        On a regular grid the fit is a convolution, except near the two ends, whose weights mirror each other.
        """
        size = min(span, len(values))
        if (size, span) not in self._weights:
            self._weights[size, span] = _compute_loess_weights(size, span)
        weights = self._weights[size, span]
        if len(values) <= span:
            return weights @ values
        edge_weights = weights[: span // 2 + 1]
        interior = np.convolve(values, weights[span // 2 + 1], "valid")
        return np.concatenate(
            [
                edge_weights @ values[:span],
                interior,
                edge_weights[::-1, ::-1] @ values[-span:],
            ]
        )


def _compute_loess_weights(size: int, span: int) -> np.ndarray:
    """Return a matrix whose row ``i + 1`` maps ``size`` consecutive values to their tricube-weighted fit at ``i``."""
    offsets = np.arange(size) - np.arange(-1, size + 1)[:, None]
    bandwidth = np.abs(offsets).max(axis=1, keepdims=True) + (span - size) // 2
    weights = (1 - (np.abs(offsets) / bandwidth) ** 3) ** 3
    weights /= weights.sum(axis=1, keepdims=True)
    mean_offset = (weights * offsets).sum(axis=1, keepdims=True)
    variance = (weights * (offsets - mean_offset) ** 2).sum(axis=1, keepdims=True)
    return weights * (
        1
        - mean_offset
        * (offsets - mean_offset)
        / np.where(variance > 0, variance, np.inf)
    )
