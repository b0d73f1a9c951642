"""Maximum a posteriori (MAP) fit of a piecewise-linear trend plus yearly seasonality (Taylor and Letham, 2018)."""

import numpy as np

DAYS_PER_YEAR = 365.25
N_HARMONICS = 10
MAX_CHANGEPOINTS = 25
# Changepoints are limited to this initial fraction of the history, so the final slope is estimated from enough days.
CHANGEPOINT_RANGE = 0.8

# Prior scales for values scaled to 0..1: normal for the linear trend and seasonality, Laplace for the changepoints.
_TREND_PRIOR_SCALE = 5.0
_CHANGEPOINT_PRIOR_SCALE = 0.05
_SEASONALITY_PRIOR_SCALE = 10.0
# With under a year of data, seasonality cannot be separated from trend, and a weak prior would extrapolate wildly.
_PARTIAL_YEAR_SEASONALITY_PRIOR_SCALE = 0.02

_MAX_ITERATIONS = 20
_CONVERGENCE_TOLERANCE = 1e-4
_EPSILON = 1e-10


def fit_and_predict(
    days: np.ndarray, values: np.ndarray, prediction_days: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit two or more ``values`` on ascending ``days``; return trend and yearly seasonality on ``prediction_days``."""
    span = days[-1] - days[0]
    n_eligible_days = int(len(days) * CHANGEPOINT_RANGE)
    n_changepoints = min(MAX_CHANGEPOINTS, n_eligible_days - 1)
    changepoints = days[
        np.linspace(0, n_eligible_days - 1, n_changepoints + 1).round().astype(int)[1:]
    ]
    harmonics = np.arange(1, N_HARMONICS + 1)

    def trend_terms(t: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                np.ones(len(t)),
                (t - days[0]) / span,
                np.maximum(t[:, None] - changepoints, 0) / span,
            ]
        )

    def yearly_terms(t: np.ndarray) -> np.ndarray:
        fourier = (
            np.exp(2j * np.pi * t / DAYS_PER_YEAR)[:, None]
            .repeat(N_HARMONICS, axis=1)
            .cumprod(axis=1)
        )
        return np.hstack([fourier.real, fourier.imag])

    season_scales = np.where(
        span >= int(DAYS_PER_YEAR),
        _SEASONALITY_PRIOR_SCALE,
        _PARTIAL_YEAR_SEASONALITY_PRIOR_SCALE / harmonics**2,
    )
    prior_scales = np.concatenate(
        [
            [_TREND_PRIOR_SCALE] * 2,
            [_CHANGEPOINT_PRIOR_SCALE] * n_changepoints,
            season_scales,
            season_scales,
        ]
    )
    # Min-max scaling, rather than scaling by magnitude, keeps the priors meaningful for levels far above sea level.
    y_min = values.min()
    y_range = np.ptp(values) or 1.0
    design = np.hstack([trend_terms(days), yearly_terms(days)])
    weights = y_range * _fit_map_estimate(
        design, (values - y_min) / y_range, prior_scales, slice(2, 2 + n_changepoints)
    )
    return (
        y_min + trend_terms(prediction_days) @ weights[: 2 + n_changepoints],
        yearly_terms(prediction_days) @ weights[2 + n_changepoints :],
    )


def _fit_map_estimate(
    design: np.ndarray,
    target: np.ndarray,
    prior_scales: np.ndarray,
    laplace_terms: slice,
) -> np.ndarray:
    """Alternate ridge regression with updates of the noise variance and the penalties approximating Laplace priors."""
    gram = design.T @ design
    moments = design.T @ target
    penalties = 1 / prior_scales**2
    noise_variance = target.var()
    fitted = target
    for iteration in range(_MAX_ITERATIONS):
        weights = np.linalg.solve(
            gram + np.diag((noise_variance + _EPSILON) * penalties), moments
        )
        fitted, previous_fitted = design @ weights, fitted
        if (
            iteration
            and np.abs(fitted - previous_fitted).max() < _CONVERGENCE_TOLERANCE
        ):
            break
        noise_variance = np.mean((target - fitted) ** 2)
        penalties[laplace_terms] = 1 / (
            prior_scales[laplace_terms] * (np.abs(weights[laplace_terms]) + _EPSILON)
        )
    return weights
