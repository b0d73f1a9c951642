"""Approximate profiles of the raw logger feed.

Sketches are built per partition and then merged, so the rows of a well or month are never shuffled to a single task.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    count,
    percentile_approx,
    posexplode,
    trunc,
    when,
    xxhash64,
)

from phreatic.operators.readings import validate_logger_rows, get_valid_logger_rows

# The rank error of a quantile is at most a well's reading count divided by this value.
_QUANTILE_ACCURACY = 2000
# Relative standard deviation of the distinct counts.
_APPROX_COUNT_RSD = 0.01


def estimate_level_quantiles(
    rows: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the exact count, min and max and the approximate ``quantiles`` of each well's numeric readings."""
    estimates = percentile_approx("level", list(quantiles.values()), _QUANTILE_ACCURACY)
    return (
        validate_logger_rows(rows)
        .groupBy("well_id")
        .agg(
            count("level").alias("n_values"),
            F.min("level").alias("min_level"),
            F.max("level").alias("max_level"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
        .filter(col("n_values") > 0)
    )


def estimate_monthly_coverage(rows: DataFrame) -> DataFrame:
    """Return each month's exact valid row count and approximate distinct counts of wells, well days and readings."""
    distinct_keys = {
        "n_wells": ["well_id"],
        "n_well_days": ["well_id", "ds"],
        "n_readings": ["well_id", "fecha"],
    }
    hashes = array(*[xxhash64(*columns) for columns in distinct_keys.values()])
    return (
        get_valid_logger_rows(rows)
        .select(
            trunc("ds", "month").alias("month_start"),
            posexplode(hashes).alias("measure", "identity"),
        )
        .groupBy("month_start", "measure")
        .agg(
            count("*").alias("n_rows"),
            approx_count_distinct("identity", _APPROX_COUNT_RSD).alias("estimate"),
        )
        .groupBy("month_start", "n_rows")
        .agg(
            *[
                F.max(when(col("measure") == index, col("estimate"))).alias(name)
                for index, name in enumerate(distinct_keys)
            ]
        )
    )
