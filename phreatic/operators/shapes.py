"""Standardise (z-score) series over the dates that all stations share."""

from dataclasses import dataclass
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    get,
    lit,
    posexplode,
    sort_array,
    stddev_pop,
    struct,
    transform,
    when,
)

from phreatic.frames import materialize, spread
from phreatic.functions.parsing import finite_or_null
from phreatic.operators.series import count_leading_nulls, explode_series
from phreatic.session import limit_batches

# A standard deviation below this indicates a stuck sensor, so the series is treated as constant.
_MIN_STDDEV = 1e-9


@dataclass(frozen=True)
class StandardisedSeries:
    """A materialised DataFrame of ``count`` rows, each with a ``key`` and its z-scores ``z`` aligned to ``dates``."""

    vectors: DataFrame
    key: str
    dates: list[date]
    count: int


def compute_date_coverage(series: DataFrame) -> DataFrame:
    """Count the series with (``n_present``) and without (``n_absent``) a value on each observed date.

    Series without any value are not counted. ``series`` is read twice, so materialise it first.
    """
    n_series = series.select(F.count(count_leading_nulls("values"))).scalar()
    return (
        explode_series(series, [], "first_day", value="values")
        .filter(col("value").isNotNull())
        .groupBy("ds")
        .agg(F.count("*").alias("n_present"))
        .withColumn("n_absent", n_series - col("n_present"))
    )


def standardise(
    series: DataFrame, key: str, segment_days: int = 1
) -> StandardisedSeries:
    """Standardise a materialised table with one series per station; the result is empty if no date is shared.

    Every ``segment_days`` shared dates are averaged into one point. Points are then centred and divided by
    their population standard deviation; a constant series becomes all zeros.
    """
    limit_batches(series.sparkSession)
    # Safe to collect and broadcast: this has one row per date, regardless of the number of stations.
    shared_dates = (
        compute_date_coverage(series)
        .filter(col("n_absent") == 0)
        .toArrow()
        .sort_by("ds")
    )
    dates = shared_dates["ds"].to_pylist()
    segments = pa.table(
        {"ds": shared_dates["ds"], "segment": np.arange(len(dates)) // segment_days}
    )
    daily_df = explode_series(series, [key], "first_day", value="values").filter(
        col("value").isNotNull()
    )
    stats_df = (
        spread(
            daily_df.join(
                broadcast(series.sparkSession.createDataFrame(segments)), "ds"
            ),
            key,
        )
        .groupBy(key, "segment")
        .agg(avg("value").alias("value"))
        .groupBy(key)
        .agg(
            sort_array(collect_list(struct("segment", "value")))["value"].alias(
                "values"
            ),
            avg("value").alias("mean"),
            stddev_pop("value").alias("deviation"),
        )
    )
    mean = col("mean")
    stddev = finite_or_null("deviation")
    z = transform(
        "values",
        lambda value: when(stddev >= _MIN_STDDEV, (value - mean) / stddev).otherwise(
            0.0
        ),
    )
    n_series = shared_dates["n_present"][0].as_py() if dates else 0
    return StandardisedSeries(
        materialize(stats_df.select(key, z.alias("z"))),
        key,
        dates[::segment_days],
        n_series,
    )


def explode_with_cluster_means(
    standardised: StandardisedSeries, labels_df: DataFrame, label: str
) -> DataFrame:
    """Return one row per station and date, with its ``z`` and its cluster's ``group_size`` and ``group_mean``."""
    daily_df = (
        standardised.vectors.join(
            labels_df.select(standardised.key, label), standardised.key
        )
        .select(standardised.key, label, posexplode("z").alias("position", "z"))
        .withColumn("ds", get(lit(standardised.dates).cast("array<date>"), "position"))
    )
    cluster_stats_df = daily_df.groupBy(label, "ds").agg(
        F.count("*").alias("group_size"), avg("z").alias("group_mean")
    )
    # Broadcast the stats (one row per cluster and date) to avoid a skewed shuffle join on large clusters.
    joined_df = daily_df.join(broadcast(cluster_stats_df), [label, "ds"])
    return joined_df.select(
        standardised.key, "ds", "z", label, "group_size", "group_mean"
    )
