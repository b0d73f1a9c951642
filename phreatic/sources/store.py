"""Versioned Parquet tables with atomic upserts by key."""

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col, isnull, lit
from pyspark.sql.types import StructType

from phreatic.frames import create_empty_frame
from phreatic.sources.files import create_marker, list_markers, get_total_bytes


class _Commit(NamedTuple):
    """A committed data folder covering versions ``first`` to ``last``, inclusive."""

    first: int
    last: int
    name: str


class KeyedStore:
    """A single-writer, merge-on-read table in which each write replaces all rows of the keys it contains.

    Each write goes to its own folder and becomes visible only once its commit marker exists, so a crash never
    leaves a key partially updated. Write cost is proportional to the changed rows: there is no folder per key
    and no rewrite of unchanged rows. When there are more than ``max_folders`` live folders, the recent ones are
    compacted into one to bound read cost. Nothing is ever deleted; ``obsolete_paths`` lists what a retention
    job may remove.

    ``one_row_per_key`` declares that keys are unique within each write. It does not affect results, but lets
    reads skip a scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
        max_folders: int = 32,
        one_row_per_key: bool = False,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.max_folders = max_folders
        self.one_row_per_key = one_row_per_key

    def version(self) -> int:
        """Return the latest committed version, or -1 before the first write."""
        return max((commit.last for commit in self._commits()), default=-1)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version() >= 0

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Upsert ``df``, replacing all existing rows of the keys it contains.

        A ``version`` that is already committed is skipped, so replaying a micro-batch is idempotent.
        """
        latest_version = self.version()
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            return
        self._write(
            df.select(*self.schema.names, lit(version).cast("bigint").alias("version")),
            version,
            version,
        )
        if len(live_commits := self._live_commits()) > self.max_folders:
            self._merge(live_commits)

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first write."""
        return self.read_with_versions().drop("version")

    def read_with_versions(self) -> DataFrame:
        """Return the current rows, each with the ``version`` that wrote it."""
        return self._current(self._live_commits())

    def history(self) -> DataFrame:
        """Return the current rows plus superseded rows not yet removed by compaction. Requires no join."""
        return self._scan(self._live_commits())

    def obsolete_paths(self) -> list[str]:
        """Return the commit markers and data folders superseded by compaction."""
        live_commits = self._live_commits()
        names = [
            commit.name for commit in self._commits() if commit not in live_commits
        ]
        return [
            f"{self.folder}/{subfolder}/{name}"
            for name in names
            for subfolder in ("commits", "data")
        ]

    def _write(self, df: DataFrame, first_version: int, last_version: int) -> None:
        name = f"{first_version:010d}-{last_version:010d}-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.folder}/data/{name}")
        create_marker(self.spark, f"{self.folder}/commits/{name}")

    def _merge(self, live_commits: Sequence[_Commit]) -> None:
        """Compact recent commits into one.

        Leading commits that are larger than all later ones combined are skipped to limit write amplification.
        """
        sizes = self._sizes(live_commits)
        start = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(live_commits) - 2,
        )
        self._write(
            self._current(live_commits[start:]),
            live_commits[start].first,
            live_commits[-1].last,
        )

    def _sizes(self, commits: Sequence[_Commit]) -> list[int]:
        return [
            get_total_bytes(self.spark, f"{self.folder}/data/{commit.name}")
            for commit in commits
        ]

    def _commits(self) -> list[_Commit]:
        names = list_markers(self.spark, f"{self.folder}/commits")
        return [_Commit(*map(int, name.split("-")[:2]), name) for name in names]

    def _live_commits(self) -> list[_Commit]:
        live_commits = []
        for commit in sorted(
            self._commits(), key=lambda commit: (commit.first, -commit.last)
        ):
            if not live_commits or commit.first > live_commits[-1].last:
                live_commits.append(commit)
        return live_commits

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        schema = StructType(list(self.schema)).add("version", "long")
        if not commits:
            return create_empty_frame(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *[f"{self.folder}/data/{commit.name}" for commit in commits]
        )

    def _current(self, commits: Sequence[_Commit]) -> DataFrame:
        if len(commits) <= 1:
            return self._scan(commits)
        if self.one_row_per_key:
            sizes = self._sizes(commits)
            # The join is only faster if the first or last commit, which it can avoid shuffling, holds most rows.
            if 2 * max(sizes[0], sizes[-1]) < sum(sizes):
                return self._current_in_one_scan(commits)
        # Rows in the last commit cannot have been superseded, so they bypass the join.
        older_df = self._scan(commits[:-1])
        last_commit_df = self._scan(commits[-1:])
        max_versions_df = (
            self._scan(commits[1:])
            .groupBy(*self.keys)
            .agg(F.max("version").alias("_newest"))
        )
        is_current = col("_newest").isNull() | (col("version") == col("_newest"))
        return (
            older_df.join(max_versions_df, self.keys, "left")
            .filter(is_current)
            .select(*older_df.columns)
            .union(last_commit_df)
        )

    def _current_in_one_scan(self, commits: Sequence[_Commit]) -> DataFrame:
        """Return the latest rows per key using a window instead of a join.

        As in the join, a key containing a null matches no other key, so its rows are never replaced.
        """
        df = self._scan(commits).withColumn(
            "_newest", F.max("version").over(Window.partitionBy(*self.keys))
        )
        has_null_key = array_contains(array(*map(isnull, self.keys)), True)
        return df.filter(has_null_key | (col("version") == col("_newest"))).drop(
            "_newest"
        )


def get_max_per_key(store: KeyedStore, key: str, column: str) -> DataFrame:
    """Return the maximum ``column`` value written for each ``key``, without scanning the store's full history.

    The result is cached in an auxiliary store with one row per station. Each call updates it incrementally from
    the versions written since the previous call.
    """
    schema = StructType([store.schema[key], store.schema[column]])
    max_store = KeyedStore(
        store.spark, f"{store.folder}/ledger-{column}", schema, [key]
    )
    cached_version = max_store.version()
    latest_version = store.version()
    if cached_version < latest_version:
        max_value = F.max(column).alias(column)
        updates_df = (
            store.history()
            .filter(col("version") > cached_version)
            .groupBy(key)
            .agg(max_value)
        )
        max_store.replace(
            updates_df.union(max_store.read().join(updates_df, key, "left_semi"))
            .groupBy(key)
            .agg(max_value),
            latest_version,
        )
    return max_store.read()
