"""Tests for forecast coverage, data leakage and holdout accuracy."""

import numpy as np
import pytest
from phreatic.operators.forecasting import score_forecasts
from phreatic.queries.shared_sql import TEST_FILTER, WEATHER_PANEL_CTE
from phreatic.queries.weather_sql import WEATHER_FEATURES
from phreatic.sources.tables import read_table
from phreatic.stations import PROTECTED_VARIABLES, RAIN_VARIABLES
from tests.brute_force import impute, trailing_mean
from tests.support import (
    assert_same_rows,
    make_df,
    query_series,
    query_training_series,
)


def expected_smoothed_values(variable: str, values) -> list:
    return list(values) if variable in RAIN_VARIABLES else trailing_mean(values)


@pytest.fixture(scope="module")
def histories(odd_dir) -> dict[tuple, dict]:
    """Return the imputed, smoothed training values of each series, keyed by date."""
    return {
        key: dict(
            zip(
                dates,
                expected_smoothed_values(
                    key[1], impute(values, key[1] in PROTECTED_VARIABLES)
                ),
            )
        )
        for key, (dates, values) in query_training_series(odd_dir).items()
    }


@pytest.fixture(scope="module")
def actuals(odd_dir) -> dict[tuple, dict]:
    """Return the smoothed test values of each series, keyed by date."""
    series = query_series(
        odd_dir,
        f"WITH {WEATHER_PANEL_CTE} SELECT * FROM weather_long WHERE {TEST_FILTER}",
    )
    return {
        key: dict(zip(dates, expected_smoothed_values(key[1], values)))
        for key, (dates, values) in series.items()
    }


def test_score_forecasts_ranks_errors_and_excludes_zero_actuals_from_mape(spark):
    pairs_by_variable = {
        "wind": [(2, 1), (4, 7), (None, 1)],
        "heat": [(10, 11), (0, 3)],
        "dry": [(0, 0)],
    }
    rows = [
        ("m", variable, *pair)
        for variable, pairs in pairs_by_variable.items()
        for pair in pairs
    ]
    scores_df = score_forecasts(
        make_df(spark, "id string, variable string, actual double, yhat double", rows),
        "id",
    )
    expected = [
        ("m", "heat", 2, 1, 2.0, 5.0, 5**0.5, 10.0, 1),
        ("m", "wind", 2, 0, 2.0, 5.0, 5**0.5, 62.5, 2),
        ("m", "dry", 1, 1, 0.0, 0.0, 0.0, None, 3),
    ]
    assert_same_rows(scores_df, expected)
