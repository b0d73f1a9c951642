"""Materialization and partitioning helpers that control how a DataFrame is computed without changing its rows."""

import math
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType

from phreatic.session import new_scratch_path, get_shared_folder

# Sorting this many daily rows takes about 100 MB per task.
ROWS_PER_TASK = 500_000

_CLEANUP_STACK: ContextVar[ExitStack | None] = ContextVar("releases", default=None)


@contextmanager
def without_scratch() -> Iterator[None]:
    """Make ``materialize`` and ``materialize_parquet`` cache results until the block exits instead of writing files.

    Intended for streaming micro-batches, whose plans are short and whose scratch files would accumulate indefinitely.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_CLEANUP_STACK.reset, _CLEANUP_STACK.set(cleanup_stack))
        yield


def _cache_frame(df: DataFrame) -> DataFrame:
    _CLEANUP_STACK.get().callback(df.unpersist)
    df.persist().write.format("noop").mode("append").save()
    return df.select("*")


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, so it is computed once and survives executor loss."""
    if _CLEANUP_STACK.get():
        return _cache_frame(df)
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_parquet(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Like ``materialize``, but write Parquet so the optimiser has accurate size statistics.

    Use it before joining a result whose size cannot be estimated from its input, so that a small result is
    broadcast and a large one never is. Also use it in loops, where a checkpoint's size estimate grows with every join.
    """
    if _CLEANUP_STACK.get():
        return _cache_frame(df)
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive ``columns`` through a generator, so that predicate pushdown does not evaluate them again."""
    return df.select(
        "*",
        inline(array(struct(*[value.alias(name) for name, value in columns.items()]))),
    )


def create_empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema that the optimiser can recognise as empty."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(*[lit(None).cast(field.dataType).alias(field.name) for field in fields])
        .limit(0)
    )


def spread(df: DataFrame, *keys: str | Column, n_rows: int = 0) -> DataFrame:
    """Hash-partition small but compute-intensive rows across all cores.

    Adaptive query execution sizes partitions by bytes and would coalesce such rows into a few tasks. Pass ``n_rows``,
    the number of rows that ``df`` has or expands to, to also limit each partition to about ``ROWS_PER_TASK`` rows.
    """
    return df.repartition(
        max(get_partition_count(df.sparkSession), math.ceil(n_rows / ROWS_PER_TASK)),
        *keys,
    )


def repartition_if_large(df: DataFrame, *keys: str | Column, n_rows: int) -> DataFrame:
    """Apply ``spread`` if ``n_rows`` exceeds ``ROWS_PER_TASK`` per core; otherwise rely on adaptive query execution."""
    is_large = n_rows > ROWS_PER_TASK * df.sparkSession.sparkContext.defaultParallelism
    return spread(df, *keys, n_rows=n_rows) if is_large else df


def get_partition_count(spark: SparkSession) -> int:
    """Return the minimum number of partitions that ``spread`` creates."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions", "1")),
    )
