"""Sparse panels for variables that are not declared in advance and differ between stations.

Processing uses long format: one ``value`` per station, ``variable`` and day ``ds``. In wide format, with one row per
day, declared variables are columns and the rest go in the ``other_variables`` map. This keeps names out of the schema,
so there can be any number of them, they can be arbitrary strings, and a station stores only the variables it measures.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    date_add,
    date_sub,
    datediff,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    map_concat,
    map_filter,
    map_from_entries,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from phreatic.functions.parsing import finite_or_null
from phreatic.operators.tiling import fan_out_join
from phreatic.stations import OTHER_VARIABLES


def pivot_with_sparse_map(
    values: DataFrame, keys: Sequence[str], variables: Sequence[str]
) -> DataFrame:
    """Pivot long-format ``values``, unique per key and variable, into ``variables`` columns and a map of the rest."""
    name = col("variable")
    pivot_columns = [
        F.max(when(name == variable, col("value"))).alias(variable)
        for variable in variables
    ]
    map_entries = collect_list(when(~name.isin(list(variables)), struct(name, "value")))
    return values.groupBy(*keys).agg(
        *pivot_columns, map_from_entries(sort_array(map_entries)).alias(OTHER_VARIABLES)
    )


def explode_sparse_map(rows: DataFrame, key: str) -> DataFrame:
    """Explode the ``other_variables`` map into long format, skipping rows with a null date."""
    return rows.filter(col("ds").isNotNull()).select(
        key, "ds", explode(OTHER_VARIABLES).alias("variable", "value")
    )


def pack_columns_into_map(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Move the non-null values of ``columns`` into the ``other_variables`` map, creating it if needed."""
    if not columns:
        return rows
    column_map = create_map(
        *[
            expr
            for name in columns
            for expr in (lit(name), col(f"`{name.replace('`', '``')}`"))
        ]
    )
    maps = [map_filter(column_map, lambda _, value: value.isNotNull())]
    if OTHER_VARIABLES in rows.columns:
        maps.append(
            coalesce(
                map_filter(OTHER_VARIABLES, lambda name, _: column_map[name].isNull()),
                create_map(),
            )
        )
    return rows.withColumn(OTHER_VARIABLES, map_concat(*maps)).drop(*columns)


def aggregate_daily_maps(rows: DataFrame, key: str) -> DataFrame:
    """Average the finite ``other_variables`` values into one map per station and day, omitting days with no entries."""
    means = (
        explode_sparse_map(rows, key)
        .groupBy(key, "ds", "variable")
        .agg(avg(finite_or_null("value")).alias("value"))
    )
    return pivot_with_sparse_map(means, [key, "ds"], [])


def build_sparse_series(
    values: DataFrame, calendars: DataFrame, key: str, start: date, end: date
) -> DataFrame:
    """Build a series table of daily means for only the station and variable pairs in long-format ``values``.

    Each series covers the days from ``start`` to ``end`` within its station's span from ``get_calendar_spans``. It is
    emitted even if all its values are null or out of range. The calendar bounds the series length, and stations with
    many variables are distributed across multiple tasks.
    """
    day = when(col("ds").between(start, end), col("ds")).alias("ds")
    means = values.groupBy(key, "variable", day).agg(
        avg(finite_or_null("value")).alias("value")
    )
    valid_entry = when(
        col("ds").isNotNull() & col("value").isNotNull(), struct("ds", "value")
    )
    observations = means.groupBy(key, "variable").agg(
        sort_array(collect_list(valid_entry)).alias("days")
    )
    spans = calendars.select(
        key, greatest("first_day", lit(start)), least("last_day", lit(end))
    )
    spans = spans.toDF(key, "first_day", "last_day").filter("first_day <= last_day")

    def nulls_between(earlier: Column, later: Column) -> Column:
        return array_repeat(lit(None).cast("double"), datediff(later, earlier) - 1)

    def previous_observed_day(index: Column) -> Column:
        return coalesce(get("days", index - 1)["ds"], date_sub("first_day", 1))

    def pad_with_nulls(observation: Column, index: Column) -> Column:
        return array_append(
            nulls_between(previous_observed_day(index), observation["ds"]),
            observation["value"],
        )

    trailing_nulls = nulls_between(
        previous_observed_day(size("days")), date_add("last_day", 1)
    )
    dense_values = concat(
        flatten(transform("days", pad_with_nulls)), trailing_nulls
    ).alias("values")
    return fan_out_join(spans, observations, key, "variable").select(
        key, "first_day", "variable", dense_values
    )
