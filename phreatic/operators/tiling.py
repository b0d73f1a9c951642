"""Salting and tiling utilities that bound the work per task regardless of key skew."""

import math
from collections.abc import Callable, Mapping
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from phreatic.frames import materialize, spread, get_partition_count

_TILE_COLUMNS = ["_tile_row", "_tile_column"]
# Salt at most N keys, to bound the broadcast size. Any remaining key holds at most 1/N of the rows.
_MAX_SKEWED_KEYS = 20_000
# This many tiles per key and partition balance the tasks; more would only replicate extra rows in the shuffle.
_TILES_PER_PARTITION = 64
# Maximum growth factor for each side of a tile, which bounds the rows that a join buffers in memory.
_MAX_TILE_GROWTH = 32
# Approximate number of left rows joined to a strip of right rows at a time.
_ROWS_PER_PACK = 16


def hash_salt(id_column: str, n_buckets: Column | int) -> Column:
    """Assign each row to one of ``n_buckets`` salt buckets. The salt is deterministic, so task retries are safe."""
    return pmod(xxhash64(id_column), lit(n_buckets))


def explode_salts(n_buckets: Column | int) -> Column:
    """Replicate each row once for each of ``n_buckets`` salt values."""
    return explode(sequence(lit(0).cast("bigint"), lit(n_buckets) - 1))


def salt_skewed_keys(
    rows: DataFrame, lookup: DataFrame, on: str, row_id: str, part_rows: int = 256
) -> tuple[DataFrame, DataFrame]:
    """Add a ``_part`` salt column to both sides of a join, so that joining on ``on`` and ``_part`` avoids skew.

    The ``rows`` of each key, including null, are split into buckets of about ``part_rows``, with ``lookup`` replicated to each.
    Skewed key hashes are broadcast, so rows are not shuffled before salting. ``on`` must have the same type on both sides.
    """
    key_hash = xxhash64(on)
    n_buckets = coalesce("_parts", lit(1))
    bucket_counts = rows.groupBy(key_hash.alias("_key")).agg(
        ceil(F.count("*") / part_rows).alias("_parts")
    )
    skewed_keys = broadcast(
        bucket_counts.where("_parts > 1")
        .orderBy(desc("_parts"), "_key")
        .limit(_MAX_SKEWED_KEYS)
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(skewed_keys, key_hash == col("_key"), "left")
            .withColumn("_part", salt)
            .drop("_key", "_parts")
        )

    return with_salt(rows, hash_salt(row_id, n_buckets)), with_salt(
        lookup, explode_salts(n_buckets)
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: list[str],
    left_id: str,
    right_id: str,
    deferred_columns: Mapping[str, Column] | None = None,
    tile: tuple[int, int] = (1024, 128),
    in_strips: bool = False,
) -> DataFrame:
    """Perform a many-to-many inner join, salting both sides so that no key can overload a task.

    Each key's rows are split on both sides into buckets of about ``tile`` rows, and every pair of left and right
    buckets (a tile) gets its own join key. Keys without skew have a single tile and are not replicated.
    Skew is measured from the keys alone and broadcast by key hash, so no row is shuffled before it is assigned a tile.
    Pass large right-side columns as expressions in ``deferred_columns``, which are evaluated
    after the shuffle. ``on`` must have the same types on both sides.

    Once a key has enough tiles for all tasks, they grow in size instead of number, which limits replication.
    With ``in_strips``, an enlarged tile still emits its pairs for about ``tile[1]`` right rows at a time. Use it
    for output that will be stored, since repeated values compress better when they are close together.
    """
    key_hash = xxhash64(*on)
    is_left = col("_is_left")
    keys = left.select(key_hash.alias("_key"), lit(True).alias("_is_left")).union(
        right.select(key_hash, lit(False))
    )
    bucket_counts = keys.groupBy("_key").agg(
        ceil(count_if(is_left) / tile[0]).alias("_rows"),
        ceil(count_if(~is_left) / tile[1]).alias("_columns"),
    )
    tile_grids = _grow_tiles(bucket_counts.where("_rows > 1 OR _columns > 1"))
    skewed_keys = broadcast(
        tile_grids.orderBy(desc(col("_rows") + col("_columns")), "_key").limit(
            _MAX_SKEWED_KEYS
        )
    )
    n_rows, n_columns, growth = (
        coalesce(name, lit(1)) for name in ("_rows", "_columns", "_growth")
    )

    def assign_tiles(
        df: DataFrame, row: Column, column: Column, batch_id: Column
    ) -> DataFrame:
        matched = df.join(skewed_keys, key_hash == col("_key"), "left").where(
            n_rows * n_columns > 0
        )
        return spread(
            _with_tile_columns(matched.withColumn("_pack", batch_id), row, column).drop(
                *skewed_keys.columns
            ),
            *on,
            *_TILE_COLUMNS,
        )

    def collect_batches(tiles: DataFrame, name: str) -> DataFrame:
        payload = struct(*tiles.drop(*on, *_TILE_COLUMNS, "_pack").columns)
        return tiles.groupBy(*on, *_TILE_COLUMNS, "_pack").agg(
            collect_list(payload).alias(name)
        )

    left_batch_id = hash_salt(
        left_id, n_rows * growth * math.ceil(tile[0] / _ROWS_PER_PACK)
    )
    right_batch_id = hash_salt(right_id, n_columns * growth)
    left_tiles = assign_tiles(
        left, hash_salt(left_id, n_rows), explode_salts(n_columns), left_batch_id
    )
    right_tiles = assign_tiles(
        right, explode_salts(n_rows), hash_salt(right_id, n_columns), right_batch_id
    ).withColumns(dict(deferred_columns or {}))
    if not in_strips:
        return left_tiles.join(right_tiles.hint("merge"), [*on, *_TILE_COLUMNS]).drop(
            *_TILE_COLUMNS, "_pack"
        )
    batch_pairs = collect_batches(right_tiles, "_right").join(
        collect_batches(left_tiles, "_left").hint("merge"), [*on, *_TILE_COLUMNS]
    )
    # Coalescing separates the explode from the join, which would otherwise buffer all pairs of a strip at once.
    return batch_pairs.coalesce(get_partition_count(left.sparkSession)).select(
        *on, inline("_left"), inline("_right")
    )


def _grow_tiles(skewed_keys: DataFrame) -> DataFrame:
    """Reduce ``_rows`` and ``_columns`` for keys with too many tiles, enlarging each side by up to ``_growth`` times."""
    excess_ratio = (
        col("_rows")
        * col("_columns")
        / (_TILES_PER_PARTITION * get_partition_count(skewed_keys.sparkSession))
    )
    growth = least(greatest(sqrt(excess_ratio), lit(1)), lit(_MAX_TILE_GROWTH))
    n_rows, n_columns = (ceil(col(name) / growth) for name in ("_rows", "_columns"))
    return skewed_keys.withColumns(
        {"_rows": n_rows, "_columns": n_columns, "_growth": ceil(growth)}
    )


def fan_out_join(
    rows: DataFrame, targets: DataFrame, on: str, target_id: str, part_rows: int = 256
) -> DataFrame:
    """Join each row of ``targets`` to all ``rows`` with the same value of ``on``.

    The output can be far larger than either input, which adaptive query execution cannot predict. The targets
    of each key are therefore salted into buckets of about ``part_rows``, each with its own join key.
    """
    salted_targets, replicated_rows = salt_skewed_keys(
        targets, rows, on, target_id, part_rows
    )
    return (
        spread(salted_targets, on, "_part")
        .join(replicated_rows.hint("merge"), [on, "_part"])
        .drop("_part")
    )


def map_tiles(
    left: DataFrame,
    right: DataFrame,
    left_id: str,
    right_id: str,
    grid_shape: tuple[int, int],
    summarise: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Split both tables into ``grid_shape`` buckets and apply ``summarise`` to every pair of left and right buckets.

    Use this to compute sums and minima over a distance matrix without materialising its cells as rows.
    """
    n_rows, n_columns = (max(count, 1) for count in grid_shape)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def summarise_tile(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        if not left_table.num_rows or not right_table.num_rows:
            return arrow_schema.empty_table()
        return summarise(left_table, right_table)

    left_tiles = spread(
        _with_tile_columns(left, hash_salt(left_id, n_rows), explode_salts(n_columns)),
        *_TILE_COLUMNS,
    )
    right_tiles = spread(
        _with_tile_columns(
            right, explode_salts(n_rows), hash_salt(right_id, n_columns)
        ),
        *_TILE_COLUMNS,
    )
    return (
        left_tiles.groupBy(*_TILE_COLUMNS)
        .cogroup(right_tiles.groupBy(*_TILE_COLUMNS))
        .applyInArrow(summarise_tile, schema)
    )


def map_own_tiles(
    rows: DataFrame,
    row_id: str,
    n_buckets: int,
    summarise: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Self-join variant of ``map_tiles`` for symmetric matrices, which processes each pair of buckets only once.

    For diagonal tiles, ``summarise`` receives the same table object as both arguments.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def summarise_tile(tile: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        if tile[0] == tile[1]:
            return summarise(table, table)
        left, right = (
            table.filter(pc.equal(table["_part"], bucket)) for bucket in tile
        )
        return (
            summarise(left, right)
            if left.num_rows and right.num_rows
            else arrow_schema.empty_table()
        )

    replicated = rows.select(
        "*",
        hash_salt(row_id, max(n_buckets, 1)).alias("_part"),
        explode_salts(max(n_buckets, 1)).alias("_to"),
    )
    tiles = _with_tile_columns(
        replicated, least("_part", "_to"), greatest("_part", "_to")
    )
    return (
        spread(tiles, *_TILE_COLUMNS)
        .groupBy(*_TILE_COLUMNS)
        .applyInArrow(summarise_tile, schema)
    )


def _with_tile_columns(df: DataFrame, row: Column, column: Column) -> DataFrame:
    return df.select("*", row.alias(_TILE_COLUMNS[0]), column.alias(_TILE_COLUMNS[1]))


def with_position(df: DataFrame, *order_by: str) -> DataFrame:
    """Add each row's zero-based ``position`` in the total order ``order_by``, avoiding a single-partition sort."""
    numbered = df.orderBy(*order_by).withColumns(
        {"_partition": spark_partition_id(), "_serial": monotonically_increasing_id()}
    )
    numbered = materialize(numbered)
    partition_stats = sorted(
        numbered.groupBy("_partition").agg(F.min("_serial"), F.count("*")).collect()
    )
    starts = accumulate((size for _, _, size in partition_stats), initial=0)
    offsets = {
        partition: start - first_id
        for (partition, first_id, _), start in zip(partition_stats, starts)
    }
    offset_array = lit(
        [offsets.get(partition, 0) for partition in range(max(offsets, default=0) + 1)]
    )
    return numbered.withColumn(
        "position", col("_serial") + get(offset_array, "_partition")
    ).drop("_partition", "_serial")
