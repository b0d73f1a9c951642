"""Order conversation turns without shuffling a very long conversation into a single task."""

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    call_function,
    coalesce,
    col,
    lag,
    lead,
    lit,
    zeroifnull,
)

TURNS_PER_CHUNK = 1024

RunningAggregate = tuple[
    Callable[[Column], Column], Callable[[Column, Column], Column], Column
]


def running_sum(value: Column) -> RunningAggregate:
    """Define a running sum of ``value`` for ``with_running_aggregates``."""
    return F.sum, operator.add, value


def running_xor(bits: Column) -> RunningAggregate:
    """Define a running bitwise XOR of ``bits`` for ``with_running_aggregates``."""
    return bit_xor, lambda left, right: left.bitwiseXOR(right), bits


def with_running_aggregates(
    df: DataFrame,
    order_by: Sequence[str],
    chunk_size: int = TURNS_PER_CHUNK,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running ``aggregates`` per conversation, up to and including the current row, and an ``is_last`` flag.

    Rows are sorted by ``order_by``, nulls first. Each window partition covers only ``chunk_size`` values of the first
    sort column, which must be an integer. Its results are combined with the aggregates of the preceding chunks.
    """
    df = df.withColumn(
        "_stretch",
        coalesce(call_function("div", order_by[0], lit(chunk_size)), lit(-(2**63))),
    )
    conv_window = Window.partitionBy("conv_id").orderBy("_stretch")
    chunk_window = Window.partitionBy("conv_id", "_stretch")
    preceding_chunks = conv_window.rowsBetween(Window.unboundedPreceding, -1)
    chunk_prefixes = df.groupBy("conv_id", "_stretch").agg(
        lag("_stretch").over(conv_window).isNotNull().alias("_resumes"),
        lead("_stretch").over(conv_window).isNotNull().alias("_goes_on"),
        *[
            agg_fn(agg_fn(value)).over(preceding_chunks).alias(f"_{name}")
            for name, (agg_fn, _, value) in aggregates.items()
        ],
    )
    running_window = chunk_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_last = lead("_stretch").over(
        chunk_window.orderBy(*order_by)
    ).isNull() & ~coalesce("_goes_on", lit(False))
    return df.join(
        chunk_prefixes.filter("_resumes OR _goes_on"), ["conv_id", "_stretch"], "left"
    ).select(
        *df.drop("_stretch").columns,
        *[
            combine_fn(
                agg_fn(value).over(running_window), zeroifnull(f"_{name}")
            ).alias(name)
            for name, (agg_fn, combine_fn, value) in aggregates.items()
        ],
        is_last.alias("is_last"),
    )


def clean_turns(turns: DataFrame, missing_role: str = "") -> DataFrame:
    """Select ``conv_id, turn, role, text``, dropping rows with a null ``conv_id`` and filling null roles and texts."""
    return turns.filter(col("conv_id").isNotNull()).select(
        col("conv_id").cast("bigint"),
        col("turn").cast("bigint"),
        coalesce("role", lit(missing_role)).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )


def number_turns(turns: DataFrame, chunk_size: int = TURNS_PER_CHUNK) -> DataFrame:
    """Add a 1-based ``position`` and an ``is_last`` flag to the output of ``clean_turns``.

    Turns are ordered by turn number, nulls first, then by role and text.
    """
    return with_running_aggregates(
        turns, ["turn", "role", "text"], chunk_size, position=running_sum(lit(1))
    )
