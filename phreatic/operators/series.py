"""Series tables: one row per station and ``variable``, with an array of daily ``values`` starting at ``first_day``.

Models need a whole series at a time. Storing each series in one row lets regular Arrow batches carry
hundreds at once, and lets several models be chained without another shuffle or sort.
"""

from collections.abc import Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_position,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    exists,
    first,
    greatest,
    inline,
    lit,
    nullifzero,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from phreatic.kernels.arrays import from_vectors, to_vectors


def to_series(panel: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Collect each of a panel's ``columns`` into one series per station; array size is bounded by the date range."""
    sorted_days = sort_array(collect_list(struct("ds", *columns)))
    collected_df = panel.groupBy(key).agg(
        F.min("ds").alias("first_day"), sorted_days.alias("days")
    )
    structs = [
        struct(lit(name).alias("variable"), col("days")[name].alias("values"))
        for name in columns
    ]
    return collected_df.select(key, "first_day", inline(F.array(*structs)))


def explode_series(
    series: DataFrame, keys: Sequence[str], start: Column | str, **arrays: Column | str
) -> DataFrame:
    """Explode ``arrays`` to one row per day from ``start``, one column each; shorter arrays are padded with nulls."""
    aliased = [
        (col(array) if isinstance(array, str) else array).alias(name)
        for name, array in arrays.items()
    ]
    return series.select(
        "*", posexplode(arrays_zip(*aliased)).alias("_offset", "_day")
    ).select(*keys, date_add(start, "_offset").alias("ds"), "_day.*")


def to_panel(series: DataFrame, key: str, variables: Sequence[str]) -> DataFrame:
    """Convert a series table back to a daily panel; the inverse of ``to_series``."""
    columns = [
        first(when(col("variable") == name, col("values")), True).alias(name)
        for name in variables
    ]
    pivoted_df = series.groupBy(key).agg(
        F.min("first_day").alias("first_day"), *columns
    )
    return explode_series(
        pivoted_df, [key], "first_day", **{name: name for name in variables}
    )


def count_non_null(values: Column | str) -> Column:
    """Count the non-null values of a series."""
    return size(array_compact(values)).cast("bigint")


def count_leading_nulls(values: Column | str) -> Column:
    """Count the nulls before a series' first non-null value; returns null if there is no such value."""
    first_position = array_position(
        transform(values, lambda value: value.isNotNull()), True
    )
    return (nullifzero(first_position) - 1).cast("int")


def trim_leading_nulls(series: DataFrame, *aligned_columns: str) -> DataFrame:
    """Trim leading nulls from ``values``, slice ``aligned_columns`` to match, and drop empty or all-null series."""
    trimmed = {
        name: F.slice(name, col("_skipped") + 1, size(name))
        for name in ("values", *aligned_columns)
    }
    return (
        series.filter(exists("values", lambda value: value.isNotNull()))
        .withColumn("_skipped", count_leading_nulls("values"))
        .withColumns({**trimmed, "first_day": date_add("first_day", "_skipped")})
        .drop("_skipped")
    )


def between(start: date | Column, end: date | Column) -> Column:
    """Slice a series' ``values`` to the dates from ``start`` to ``end``, inclusive."""
    start_offset = greatest(datediff(lit(start), "first_day"), lit(0))
    n_days = greatest(datediff(lit(end), "first_day") + 1 - start_offset, lit(0))
    return F.slice("values", start_offset + 1, n_days)


def split_holdout(
    series: DataFrame,
    train_start: date | Column,
    train_end: date | Column,
    test_end: date | Column,
) -> DataFrame:
    """Keep the training days in ``values`` and move the test days to ``held_out``, which no model reads.

    Series without a training day are dropped.
    """
    updates = {
        "values": between(train_start, train_end),
        "held_out": between(date_add(lit(train_end), 1), test_end),
        "first_day": greatest("first_day", lit(train_start)),
    }
    return series.withColumns(updates).filter(size("values") > 0)


def series_mean(values: Column | str) -> Column:
    """Return the mean of a series' non-null values, or null if it has none."""

    def add(acc: Column, value: Column) -> Column:
        return acc + coalesce(value, lit(0.0))

    return try_divide(aggregate(values, lit(0.0), add), count_non_null(values))


def trailing_means(values: Column | str, window: int) -> Column:
    """Compute a series' rolling mean over the trailing ``window`` days, ignoring nulls."""

    def compute_rolling_mean(vector: np.ndarray) -> np.ndarray:
        padded = np.concatenate([np.full(window, np.nan), vector])
        sums, counts = (
            np.convolve(array, np.ones(window), "valid")[1:]
            for array in (np.nan_to_num(padded), ~np.isnan(padded))
        )
        return sums / np.where(counts > 0, counts, np.nan)

    # Use a UDF: Spark's array functions are interpreted element by element and take longer than the forecast itself.
    @arrow_udf("array<double>")
    def rolling_mean_udf(column: pa.Array) -> pa.Array:
        return from_vectors(
            [compute_rolling_mean(vector) for vector in to_vectors(column)]
        )

    return rolling_mean_udf(values)
