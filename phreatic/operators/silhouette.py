"""Silhouette scores for labelled series, and selection of the number of clusters."""

import math
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_max,
    array_min,
    arrays_zip,
    avg,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    greatest,
    inline,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from phreatic.frames import materialize, get_partition_count
from phreatic.kernels.arrays import to_matrix
from phreatic.kernels.euclid import squared_distances
from phreatic.operators.shapes import StandardisedSeries
from phreatic.operators.tiling import (
    map_own_tiles,
    map_tiles,
    hash_salt,
    salt_skewed_keys,
)

# With this many landmarks per group, mean distances have an error of about one percent.
DEFAULT_LANDMARKS = 1000

# Maximum number of values on one side of a tile, counting its vectors and one sum per group.
_MAX_CELLS_PER_SIDE = 1 << 22
# Minimum rows per side, overriding the limit above. The row count also bounds the groups in a tile.
_MIN_TILE_ROWS = 2048
# Distances are computed in blocks of this many rows and columns so that they fit in the CPU cache.
_STRIP_ROWS = 384
_SAMPLE_BUCKETS = 64
_GROUP_KEYS = ["labelling", "label"]


def compute_silhouettes(
    series: StandardisedSeries,
    labels: DataFrame,
    landmarks: int | None = None,
    tile_rows: int | None = None,
) -> DataFrame:
    """Compute the Euclidean silhouette of each series under every labelling with at least two groups.

    ``labels`` has the station key, a ``labelling`` and a non-null ``label``. The result adds ``own_distance``
    (mean distance to the rest of the group, null for a singleton), ``other_distance`` (mean distance to the
    nearest other group) and ``silhouette``.

    Exact means require all pairwise distances. Identical series with identical labels are deduplicated and weighted.
    Each remaining distance is computed once and reused for both series and all labellings, so the cost is quadratic in
    the number of distinct series. ``landmarks`` samples at most that many members per group, which makes the cost linear
    and is still exact for groups up to that size. ``tile_rows`` overrides the tile size without affecting the result.
    """
    hashed_series = materialize(_with_profile_hash(series, labels, landmarks))
    scores = _compute_profile_silhouettes(
        hashed_series, landmarks is None, tile_rows
    ).drop("weight")
    members, scores = salt_skewed_keys(
        hashed_series.select(series.key, "profile"), scores, "profile", series.key, 4096
    )
    return members.join(scores, ["profile", "_part"]).drop("profile", "_part")


def _with_profile_hash(
    series: StandardisedSeries, labels: DataFrame, landmarks: int | None
) -> DataFrame:
    """Add each series' ``groups``, the groups it represents (``stands_for``) and a ``profile`` hash of both and ``z``."""
    key = series.key
    group = struct("labelling", "label")
    members = labels.select(key, "labelling", "label")
    if landmarks is None:
        memberships = members.groupBy(key).agg(
            sort_array(collect_list(group)).alias("groups")
        )
        memberships = memberships.withColumn("stands_for", col("groups"))
    else:
        sampled = _sample_per_group(
            members.join(series.vectors, key, "left_semi"), key, landmarks
        )
        combined = members.withColumn("drawn", lit(False)).union(
            sampled.withColumn("drawn", lit(True))
        )
        group_lists = [
            sort_array(collect_list(when(col("drawn") == is_sampled, group)))
            for is_sampled in (False, True)
        ]
        memberships = (
            combined.groupBy(key).agg(*group_lists).toDF(key, "groups", "stands_for")
        )
    hashes = [
        xxhash64(lit(seed), "z", "groups", size("groups"), "stands_for")
        for seed in range(2)
    ]
    return series.vectors.join(memberships, key).withColumn(
        "profile", concat_ws(":", *map(F.hex, hashes))
    )


def _sample_per_group(members: DataFrame, key: str, sample_size: int) -> DataFrame:
    """Keep the ``sample_size`` lowest-hash members of each group. A salted first pass avoids skew from large groups."""
    for salt in (hash_salt(key, _SAMPLE_BUCKETS), lit(0)):
        hash_window = Window.partitionBy("labelling", "label", salt).orderBy(
            xxhash64(key, lit(1)), key
        )
        members = (
            members.withColumn("draw", row_number().over(hash_window))
            .filter(col("draw") <= sample_size)
            .drop("draw")
        )
    return members


def _compute_profile_silhouettes(
    series: DataFrame, is_exact: bool, tile_rows: int | None
) -> DataFrame:
    """Compute silhouettes per ``profile`` and labelling, with the profile's series count as ``weight``."""
    profiles = materialize(
        series.groupBy("profile", "z", "groups", "stands_for").agg(
            count("*").alias("weight")
        )
    )
    is_landmark = size("stands_for") > 0
    is_first = col("pos") == 0
    stats = (
        count_if(is_first),
        count_if(is_first & is_landmark),
        F.max(size("z")),
        approx_count_distinct("col"),
    )
    n_profiles, n_landmarks, n_dims, n_groups = (
        profiles.select("z", "stands_for", posexplode("groups")).agg(*stats).first()
    )
    tile_rows = tile_rows or _choose_tile_rows(
        n_profiles, (n_dims or 1) + n_groups, get_partition_count(series.sparkSession)
    )

    group_types = {
        field.name: field.dataType.simpleString()
        for field in profiles.schema["groups"].dataType.elementType
    }
    element_types = group_types | {
        "own": "boolean",
        "total": "double",
        "size": "double",
    }
    schema = ", ".join(
        [
            "profile string, weight bigint",
            *[f"{name} array<{dtype}>" for name, dtype in element_types.items()],
        ]
    )
    if is_exact:
        tiles = map_own_tiles(
            profiles,
            "profile",
            math.ceil(n_profiles / tile_rows),
            _sum_distances_both_ways,
            schema,
        )
    else:
        grid_shape = math.ceil(n_profiles / tile_rows), math.ceil(
            n_landmarks / tile_rows
        )
        tiles = map_tiles(
            profiles,
            profiles.filter(is_landmark),
            "profile",
            "profile",
            grid_shape,
            _sum_distances_one_way,
            schema,
        )

    is_own_group = col("own")
    own_distance = col("own_distance")
    other_distance = col("other_distance")
    return (
        tiles.repartition("profile")
        .select("profile", "weight", inline(arrays_zip(*element_types)))
        .groupBy("profile", "weight", *_GROUP_KEYS, is_own_group)
        .agg(try_divide(F.sum("total"), F.sum("size")).alias("mean"))
        .groupBy("profile", "weight", "labelling")
        .agg(
            F.min(when(is_own_group, col("label"))).alias("label"),
            F.min(when(is_own_group, col("mean"))).alias("own_distance"),
            F.min(when(~is_own_group, col("mean"))).alias("other_distance"),
        )
        .filter(other_distance.isNotNull())
        .withColumn(
            "silhouette",
            zeroifnull(
                try_divide(
                    other_distance - own_distance,
                    greatest(own_distance, other_distance),
                )
            ),
        )
    )


def _choose_tile_rows(n_rows: int, cells_per_row: int, n_tasks: int) -> int:
    """Choose the largest tile size that memory and parallelism allow, since each vector is shuffled once per tile row."""
    return max(
        _MIN_TILE_ROWS,
        min(
            _MAX_CELLS_PER_SIDE // cells_per_row,
            math.ceil(n_rows / math.sqrt(8 * n_tasks)),
        ),
    )


def _sum_distances_one_way(ours: pa.Table, theirs: pa.Table) -> pa.Table:
    membership = _GroupMembership(theirs)
    return membership.report(
        ours, _weighted_distance_sums(ours, theirs, None, membership.weights)[0]
    )


def _sum_distances_both_ways(ours: pa.Table, theirs: pa.Table) -> pa.Table:
    if ours is theirs:
        return _sum_distances_one_way(ours, theirs)
    left_membership = _GroupMembership(ours)
    right_membership = _GroupMembership(theirs)
    left_sums, right_sums = _weighted_distance_sums(
        ours, theirs, left_membership.weights, right_membership.weights
    )
    return pa.concat_tables(
        [
            right_membership.report(ours, left_sums),
            left_membership.report(theirs, right_sums),
        ]
    )


def _weighted_distance_sums(
    ours: pa.Table,
    theirs: pa.Table,
    left_weights: np.ndarray | None,
    right_weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Multiply a tile's distance matrix by ``right_weights`` and its transpose by ``left_weights``, block by block."""
    left = to_matrix(ours["z"])
    right = to_matrix(theirs["z"])
    left_sums = np.zeros((len(left), right_weights.shape[1]))
    right_sums = (
        None if left_weights is None else np.zeros((len(right), left_weights.shape[1]))
    )
    for row_start, column_start in product(
        range(0, len(left), _STRIP_ROWS), range(0, len(right), _STRIP_ROWS)
    ):
        rows = slice(row_start, row_start + _STRIP_ROWS)
        columns = slice(column_start, column_start + _STRIP_ROWS)
        distances = np.sqrt(squared_distances(left[rows], right[columns]))
        left_sums[rows] += distances @ right_weights[columns]
        if right_sums is not None:
            right_sums[columns] += distances.T @ left_weights[rows]
    return left_sums, right_sums


class _GroupMembership:
    """The ``groups`` represented on one side of a tile, with a profile-by-group matrix of ``weights``."""

    def __init__(self, profiles: pa.Table):
        group_lists = profiles["stands_for"].combine_chunks()
        self._profiles = profiles["profile"]
        distinct = (
            pa.table(group_lists.flatten().flatten(), _GROUP_KEYS)
            .group_by(_GROUP_KEYS, use_threads=False)
            .aggregate([])
        )
        self.groups = distinct.sort_by([(name, "ascending") for name in _GROUP_KEYS])
        self.weights = self._holds(group_lists) * profiles["weight"].to_numpy()[
            :, None
        ].astype(float)

    def report(self, series: pa.Table, totals: np.ndarray) -> pa.Table:
        """Return the membership flag (``own``), ``total`` distance and ``size`` (excluding self) per profile and group."""
        sizes = np.tile(self.weights.sum(axis=0), (series.num_rows, 1))
        indices = (
            pc.index_in(series["profile"], self._profiles).fill_null(-1).to_numpy()
        )
        sizes[indices >= 0] -= self.weights[indices[indices >= 0]] > 0
        groups = self.groups.take(
            np.tile(np.arange(self.groups.num_rows), series.num_rows)
        )
        flat_columns = {name: groups[name].combine_chunks() for name in _GROUP_KEYS} | {
            "own": self._holds(series["groups"].combine_chunks()).ravel(),
            "total": totals.ravel(),
            "size": sizes.ravel(),
        }
        offsets = np.arange(series.num_rows + 1) * self.groups.num_rows
        list_columns = {
            name: pa.ListArray.from_arrays(offsets, values)
            for name, values in flat_columns.items()
        }
        return pa.table(
            {"profile": series["profile"], "weight": series["weight"], **list_columns}
        )

    def _holds(self, group_lists: pa.ListArray) -> np.ndarray:
        """Return a boolean matrix indicating which of the ``groups`` each list contains."""
        entries = pa.table(group_lists.flatten().flatten(), _GROUP_KEYS).append_column(
            "row", group_lists.value_parent_indices()
        )
        indexed_groups = self.groups.append_column(
            "column", pa.array(np.arange(self.groups.num_rows))
        )
        matches = entries.join(
            indexed_groups, _GROUP_KEYS, join_type="inner", use_threads=False
        )
        mask = np.zeros((len(group_lists), self.groups.num_rows), bool)
        mask[matches["row"].to_numpy(), matches["column"].to_numpy()] = True
        return mask


def score_cluster_counts(
    series: StandardisedSeries, assignments: DataFrame
) -> DataFrame:
    """Compute ``inertia`` and exact ``silhouette`` for each ``k`` from ``assign_clusters``, ranked by ``rank_ks``."""
    labels = assignments.select(
        series.key, col("k").alias("labelling"), col("cluster").alias("label")
    )
    profiles = _compute_profile_silhouettes(
        _with_profile_hash(series, labels, None), True, None
    )
    silhouettes = profiles.select(col("labelling").alias("k"), "weight", "silhouette")
    weighted_mean = zeroifnull(
        F.sum(col("weight") * col("silhouette")) / F.sum("weight")
    )
    metrics = (
        silhouettes.unionByName(
            assignments.select("k", "distance"), allowMissingColumns=True
        )
        .groupBy("k")
        .agg(
            avg(F.pow("distance", 2)).alias("inertia"),
            weighted_mean.alias("silhouette"),
        )
    )
    return materialize(rank_ks(metrics))


def rank_ks(metrics: DataFrame) -> DataFrame:
    """Score each ``k`` by high ``silhouette`` plus low ``inertia``, both min-max scaled over all k.

    ``is_best`` marks the highest ``score``, or the smallest k on a tie or if either metric is constant.
    """

    def min_max_scale(name: str) -> Column:
        low = array_min(col("tried")[name])
        high = array_max(col("tried")[name])
        return try_divide(col(name) - low, high - low)

    def with_all_candidates(df: DataFrame) -> DataFrame:
        return df.select(collect_list(struct(*df.columns)).alias("tried")).select(
            "tried", inline("tried")
        )

    score = min_max_scale("silhouette") + (1 - min_max_scale("inertia"))
    scored = (
        with_all_candidates(metrics.select("k", "inertia", "silhouette"))
        .withColumn("score", score)
        .drop("tried")
    )
    best = array_max(
        transform(
            "tried", lambda row: struct(row["score"], (-row["k"]).alias("minus_k"))
        )
    )
    return (
        with_all_candidates(scored)
        .withColumn("is_best", col("k") == -best["minus_k"])
        .drop("tried")
    )
