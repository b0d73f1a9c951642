"""Linear interpolation and trailing means, implemented as window functions over a panel."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    bool_and,
    coalesce,
    col,
    count,
    datediff,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from phreatic.operators.panel import station_window, cumulative_window, to_long


def interpolate(panel: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Linearly interpolate interior nulls, forward-fill trailing nulls and count the filled values in ``n_filled``.

    Nulls before a station's first value are left unchanged.
    """

    def interpolate_column(name: str) -> Column:
        value = f"`{name}`"
        day = f"if(`{name}` is null, null, ds)"
        prev_value, prev_day = (
            expr(f"last({x}) ignore nulls").over(cumulative_window(key))
            for x in (value, day)
        )
        # Unlike an unbounded-following window frame, lead() runs in linear time and needs no second sort.
        next_value, next_day = (
            expr(f"lead({x}) ignore nulls").over(station_window(key))
            for x in (value, day)
        )
        slope = (next_value - prev_value) / datediff(next_day, prev_day)
        return coalesce(
            col(name), prev_value + slope * datediff("ds", prev_day), prev_value
        )

    filled_columns = {f"_filled_{name}": interpolate_column(name) for name in columns}
    was_filled = [
        (isnull(name) & isnotnull(filled_name)).cast("int")
        for filled_name, name in zip(filled_columns, columns)
    ]
    return (
        panel.withColumns(filled_columns)
        .withColumn("n_filled", sum(was_filled, lit(0)))
        .withColumns(
            {
                name: col(filled_name)
                for filled_name, name in zip(filled_columns, columns)
            }
        )
        .drop(*filled_columns)
    )


def trailing_mean(key: str, column: str, window: int, min_values: int = 1) -> Column:
    """Return the mean of the non-null values in the last ``window`` days, or null with fewer than ``min_values``."""
    trailing_window = station_window(key).rowsBetween(1 - window, 0)
    mean = avg(column).over(trailing_window)
    return (
        mean
        if min_values <= 1
        else when(count(column).over(trailing_window) >= min_values, mean)
    )


def smooth(
    panel: DataFrame, key: str, columns: Sequence[str], window: int, min_values: int = 1
) -> DataFrame:
    """Replace each of ``columns`` with its ``trailing_mean``, which also fills short gaps."""
    return panel.withColumns(
        {name: trailing_mean(key, name, window, min_values) for name in columns}
    )


def compare_smoothing(
    panel: DataFrame,
    key: str,
    smoothed_columns: Sequence[str],
    passthrough_columns: Sequence[str],
    window: int,
) -> DataFrame:
    """Return ``raw_value`` and ``smoothed`` per variable and day, for series with no nulls after smoothing."""
    columns = [*smoothed_columns, *passthrough_columns]

    def build_comparison(name: str) -> Column:
        is_complete = bool_and(isnotnull(name)).over(Window.partitionBy(key))
        return struct(
            col(f"_raw_{name}").alias("raw_value"),
            col(name).alias("smoothed"),
            is_complete.alias("is_complete"),
        )

    smoothed = smooth(
        panel.withColumns({f"_raw_{name}": col(name) for name in columns}),
        key,
        smoothed_columns,
        window,
    )
    return (
        to_long(
            smoothed.withColumns({name: build_comparison(name) for name in columns}),
            [key, "ds"],
            columns,
        )
        .filter("value.is_complete")
        .select(key, "variable", "ds", "value.raw_value", "value.smoothed")
    )
