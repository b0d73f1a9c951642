"""Joins and lookups that stay balanced under heavy key skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from phreatic.frames import materialize_parquet

ROWS_PER_SALT = 256
MAX_SALTS = 4096
MAX_HOT_KEYS = 20_000


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def deduplicate_by_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the greatest ``order_by`` value for each key.

    Duplicates are detected from the key column alone, so a table without duplicates is never shuffled.
    """
    non_null_df = df.filter(col(key).isNotNull())
    duplicate_keys = materialize_parquet(
        non_null_df.groupBy(key)
        .agg(count("*").alias("rows"))
        .filter("rows > 1")
        .select(key)
    )
    row = struct(*[col(f"`{column}`") for column in df.columns])
    max_row = max_by(row, struct(order_by, to_json(row))).alias("chosen")
    deduplicated_df = (
        non_null_df.join(duplicate_keys, key, "left_semi")
        .groupBy(key)
        .agg(max_row)
        .select("chosen.*")
    )
    return deduplicated_df.unionByName(
        non_null_df.join(duplicate_keys, key, "left_anti")
    )


def salted_join(
    df: DataFrame,
    groups: DataFrame,
    key: str | list[str],
    salt_by: str | Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``groups``, salting hot keys to spread large groups across tasks.

    ``groups`` must have one row per ``key``, with the group's row count in ``members``. Each large group is replicated
    once per salt, and its rows are assigned a salt by hashing ``salt_by``. Only the salt counts of the ``MAX_HOT_KEYS``
    largest groups are broadcast. Any group past that limit holds at most ``1 / MAX_HOT_KEYS`` of the rows and is
    joined on salt 0.
    """
    keys = [key] if isinstance(key, str) else key
    groups = materialize_parquet(groups)
    n_salts = least(floor(col("members") / ROWS_PER_SALT) + 1, lit(MAX_SALTS))
    hot_keys = (
        groups.filter(col("members") >= ROWS_PER_SALT)
        .orderBy(desc("members"), *keys)
        .limit(MAX_HOT_KEYS)
    )
    salted_df = df.join(
        broadcast(hot_keys.select(*keys, n_salts.alias("salt"))), keys, "left"
    )
    salted_df = salted_df.withColumn(
        "salt", pmod(xxhash64(salt_by), coalesce("salt", lit(1)))
    )
    replicated_groups = groups.withColumn(
        "salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_groups, [*keys, "salt"], how).drop("salt")
