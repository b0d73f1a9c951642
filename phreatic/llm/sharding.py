"""Partition rows into size-bounded shards with extendible hashing (Fagin et al., 1979), using only Spark SQL."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from phreatic.frames import create_empty_frame, materialize_parquet
from phreatic.llm.keys import unique_column_name

HASH_BITS = 62
# Each pass aggregates sizes by this many more hash bits, so a window partition holds at most 1,024 cells.
_BITS_PER_PASS = 10
_SHARDS_PER_TASK = 2


@dataclass(frozen=True)
class ShardDirectory:
    """A mapping from row hash prefixes to shards.

    ``buckets`` has the columns ``shard, depth, prefix, n_rows, n_bytes, oversized``. A shard id is a 1 bit followed
    by its ``depth`` prefix bits, so shard ``s`` splits into ``2s`` and ``2s + 1``. When a corpus grows, shards that
    remain within the size limit keep their ids and their rows.
    """

    buckets: DataFrame
    hash: Column

    def assign(self, df: DataFrame, shard_col: str = "shard") -> DataFrame:
        """Add or replace ``shard_col`` with each row's shard id, or null if its hash prefix has no shard.

        The join key is the hash prefix at the minimum bucket depth. The few buckets that share a key are
        distinguished by their remaining prefix bits.
        """
        min_depth = lit(self.buckets.agg(F.min("depth")).first()[0] or 0)
        bucket_col = unique_column_name(df, "bucket")
        join_key = _shift_right(col("prefix"), col("depth") - min_depth).alias("slot")
        directory = self.buckets.select(
            struct("shard", "depth", "prefix", join_key).alias(bucket_col)
        )
        bucket = col(bucket_col)
        join_condition = (_hash_prefix(self.hash, min_depth) == bucket.slot) & (
            _hash_prefix(self.hash, bucket.depth) == bucket.prefix
        )
        return (
            df.join(directory, join_condition, "left")
            .withColumn(shard_col, bucket.shard)
            .drop(bucket_col)
        )

    def write(
        self, df: DataFrame, output_dir: str, shard_col: str = "shard"
    ) -> DataFrame:
        """Write one Parquet file per shard to ``output_dir``, which must not exist, and read the result back.

        The task count scales with the shard count, and each task covers an equal range of the hash space, so the
        output per task does not grow with the table.
        """
        assigned = self.assign(df, shard_col)
        n_shards = self.buckets.count()
        n_tasks = max(
            n_shards // _SHARDS_PER_TASK,
            df.sparkSession.sparkContext.defaultParallelism,
        )
        shard = col(f"`{shard_col}`")
        hash_fraction = zeroifnull(shard / F.pow(2, length(F.bin(shard)) - 1) - 1)
        assigned.repartitionById(
            n_tasks, (hash_fraction * n_tasks).cast("int")
        ).write.partitionBy(shard_col).parquet(output_dir)
        return df.sparkSession.read.schema(assigned.schema).parquet(output_dir)


def build_shard_directory(
    df: DataFrame, key_columns: list[str], row_size: Column, limit: int = 16 << 20
) -> ShardDirectory:
    """Split the hash space of ``key_columns`` until each bucket's total ``row_size`` is at most ``limit`` bytes.

    Starting from a single bucket, only oversized buckets are split on their next hash bit. Each pass over the hashes
    and sizes resolves up to ten levels of splits, and the next pass reads only buckets that are still oversized.

    A single row, or rows with identical ``key_columns``, cannot be split: if they exceed the limit they get their
    own shard, marked ``oversized``. Nulls are hashed like other values and a null size counts as 0. A prefix with no
    rows has no shard, so empty input produces no shards.
    """
    row_hash = shiftrightunsigned(xxhash64(*key_columns), 64 - HASH_BITS)
    pending = materialize_parquet(
        df.select(
            row_hash.alias("hash"),
            coalesce(row_size.cast("bigint"), lit(0)).alias("size"),
        )
    )
    buckets = create_empty_frame(
        df.sparkSession, "depth int, prefix bigint, n_rows bigint, n_bytes bigint"
    )
    for min_depth in range(0, HASH_BITS, _BITS_PER_PASS):
        max_depth = min(min_depth + _BITS_PER_PASS, HASH_BITS)
        pending = pending.withColumn("cell", _hash_prefix(col("hash"), lit(max_depth)))
        cells = materialize_parquet(
            _resolve_bucket_depths(pending, min_depth, max_depth, limit)
        )
        prefix = _shift_right(col("cell"), max_depth - col("depth")).alias("prefix")
        resolved = cells.filter("depth IS NOT NULL").groupBy("depth", prefix)
        buckets = buckets.unionByName(
            resolved.agg(
                F.sum("n_rows").alias("n_rows"), F.sum("n_bytes").alias("n_bytes")
            )
        )
        unresolved = cells.filter("depth IS NULL")
        if unresolved.isEmpty():
            break
        pending = materialize_parquet(pending.join(unresolved, "cell", "left_semi"))
    shard = call_function("shiftleft", lit(1).cast("bigint"), col("depth")) + col(
        "prefix"
    )
    buckets = buckets.select(
        shard.alias("shard"), "*", (col("n_bytes") > limit).alias("oversized")
    )
    return ShardDirectory(materialize_parquet(buckets.hint("rebalance")), row_hash)


def _resolve_bucket_depths(
    pending: DataFrame, min_depth: int, max_depth: int, limit: int
) -> DataFrame:
    """For each ``cell`` of ``max_depth`` bits, find the first ``depth`` from ``min_depth`` that needs no split, if any."""
    cells = pending.groupBy("cell").agg(
        count("*").alias("n_rows"),
        F.sum("size").alias("n_bytes"),
        when(F.min("hash") == F.max("hash"), 1).otherwise(2).alias("hashes"),
    )
    cells = cells.withColumn(
        "origin", shiftright("cell", max_depth - min_depth)
    ).repartition("origin")
    levels = cells.withColumn(
        "depth", explode(sequence(lit(min_depth), lit(max_depth)))
    )
    levels = levels.withColumn(
        "prefix", _shift_right(col("cell"), max_depth - col("depth"))
    )
    bucket_window = Window.partitionBy("origin", "depth", "prefix")
    is_leaf = (F.sum("n_bytes").over(bucket_window) <= limit) | (
        F.sum("hashes").over(bucket_window) == 1
    )
    levels = levels.withColumn("depth", when(is_leaf, col("depth")))
    return levels.groupBy("origin", "cell", "n_rows", "n_bytes").agg(
        F.min("depth").alias("depth")
    )


def _hash_prefix(row_hash: Column, bits: Column) -> Column:
    return _shift_right(row_hash, HASH_BITS - bits)


def _shift_right(value: Column, bits: Column) -> Column:
    return call_function("shiftright", value, bits)
