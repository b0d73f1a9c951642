"""Tests for the global water level model fitted across all wells."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from phreatic.plans.level_model import solve_ridge
from tests.support import make_df


def test_solve_ridge_from_gram_matrix_matches_spark_ml(spark):
    rng = np.random.default_rng(1)
    features = rng.normal(2, 1, (60, 4)) * [1, 100, 0, 0.01]
    weights = rng.uniform(0.1, 1, 60)
    target = features @ [1, 0.02, 5, -30] + rng.normal(size=60)
    train_df = make_df(
        spark,
        "inputs array<double>, label double, weight double",
        zip(features.tolist(), target, weights),
    )
    regression = LinearRegression(weightCol="weight", solver="normal", regParam=0.3)
    model = regression.fit(train_df.withColumn("features", array_to_vector("inputs")))
    augmented_matrix = np.column_stack([np.ones(60), features, target])
    assert solve_ridge(
        augmented_matrix.T * weights @ augmented_matrix, 0.3
    ) == pytest.approx([model.intercept, *model.coefficients])
