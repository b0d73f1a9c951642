"""Tests that Python operators process batches of a few megabytes, regardless of partition size."""

import pytest

from phreatic.kernels.arrays import to_vectors
from phreatic.operators.seasonal import decompose_series, impute_series
from phreatic.session import BATCH_BYTES, BATCH_SETTING


@pytest.fixture(autouse=True)
def default_batch_size(spark) -> None:
    spark.conf.unset(BATCH_SETTING)


@pytest.fixture
def crowded_task(spark, monkeypatch):
    """Return 10 MB of series in a single partition and make oversized batches raise MemoryError."""

    def to_vectors_with_size_check(column):
        if column.nbytes > 1.5 * BATCH_BYTES:
            raise MemoryError(f"a batch of {column.nbytes} bytes")
        return to_vectors(column)

    monkeypatch.setattr(
        "phreatic.operators.seasonal.to_vectors", to_vectors_with_size_check
    )
    values_expr = "transform(sequence(1, 5000), at -> if(at = 9, null, double(id + at))) AS values"
    return spark.range(250, numPartitions=1).selectExpr(
        "id", "'a' AS variable", "date'2010-01-01' first_day", values_expr
    )


def test_impute_series_respects_batch_size_limit(crowded_task):
    assert (
        impute_series(crowded_task, (), 0.5).groupBy().sum("n_filled").first()[0] == 250
    )


def test_decompose_series_respects_batch_size_limit(crowded_task):
    assert (
        decompose_series(crowded_task, "id").filter("abs(remainder) < 1e-6").count()
        == 250 * 5000
    )
