"""Compute centroids for labelled groups of series and assign each series to its nearest centroid.

The number of groups is unbounded, so centroids stay in a DataFrame and are never collected to the driver.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    count,
    least,
    min_by,
    posexplode,
    sort_array,
    struct,
)

from phreatic.frames import materialize, spread
from phreatic.kernels.arrays import to_matrix
from phreatic.kernels.dtw import sum_aligned_values, compute_candidate_costs
from phreatic.operators.shapes import StandardisedSeries
from phreatic.operators.tiling import (
    explode_salts,
    map_tiles,
    hash_salt,
    salt_skewed_keys,
)

# Distances within this tolerance are treated as ties.
_TIE_TOLERANCE = 1e-9
_ROWS_PER_PARTITION = 256
# Target rows per salted join key when joining group sizes onto their members.
_SIZE_ESTIMATE_ROWS = 16_384
_DBA_PARTIAL_SCHEMA = "group string, position bigint, size bigint, cost double, total double, weight double"


def _join_labels(
    standardised: StandardisedSeries, labels_df: DataFrame, label: str
) -> DataFrame:
    return standardised.vectors.join(
        labels_df.select(standardised.key, label).filter(col(label).isNotNull()),
        standardised.key,
    )


def _collect_by_position(column: str) -> Column:
    return sort_array(collect_list(struct("position", column)))[column]


def _compute_group_means(members: DataFrame, label: str) -> DataFrame:
    return (
        members.select(label, posexplode("z").alias("position", "value"))
        .groupBy(label, "position")
        .agg(count("*").alias("size"), avg("value").alias("value"))
        .groupBy(label, "size")
        .agg(_collect_by_position("value").alias("centroid"))
    )


def compute_mean_centroids(
    standardised: StandardisedSeries, labels_df: DataFrame, label: str
) -> DataFrame:
    """Return the group ``size`` and element-wise mean ``centroid`` for each non-null string ``label``."""
    return _compute_group_means(_join_labels(standardised, labels_df, label), label)


def assign_nearest_centroids(
    standardised: StandardisedSeries,
    centroids_df: DataFrame,
    label: str,
    part_rows: int = _ROWS_PER_PARTITION,
) -> DataFrame:
    """Return the ``label`` of each series' closest centroid as ``nearest``, with its DTW ``distance``.

    Ties are broken by the smallest label.
    """
    key = standardised.key
    centroids_df = materialize(
        centroids_df.select(col(label).alias("nearest"), "centroid")
    )

    def find_nearest_in_tile(series: pa.Table, candidates: pa.Table) -> pa.Table:
        candidate_groups = np.zeros(candidates.num_rows)
        costs = compute_candidate_costs(
            to_matrix(series["z"]),
            to_matrix(candidates["centroid"]),
            candidate_groups,
            2 * _TIE_TOLERANCE,
        )
        distances = np.sqrt(costs)
        series_idx, centroid_idx = np.nonzero(
            distances <= distances.min(axis=1, keepdims=True) + _TIE_TOLERANCE
        )
        arrays = [
            series[key].take(series_idx),
            candidates["nearest"].take(centroid_idx),
            distances[series_idx, centroid_idx],
        ]
        return pa.table(arrays, [key, "nearest", "distance"])

    grid_shape = (
        math.ceil(standardised.count / part_rows),
        math.ceil(centroids_df.count() / part_rows),
    )
    schema = f"{key} string, nearest string, distance double"
    return (
        map_tiles(
            standardised.vectors,
            centroids_df,
            key,
            "nearest",
            grid_shape,
            find_nearest_in_tile,
            schema,
        )
        .withColumn("least", F.min("distance").over(Window.partitionBy(key)))
        .filter(col("distance") <= col("least") + _TIE_TOLERANCE)
        .groupBy(key)
        .agg(
            F.min("nearest").alias("nearest"),
            min_by("distance", "nearest").alias("distance"),
        )
    )


def compute_barycenters(
    standardised: StandardisedSeries,
    labels_df: DataFrame,
    label: str,
    iterations: int = 4,
    part_rows: int = _ROWS_PER_PARTITION,
) -> DataFrame:
    """Refine each group's mean centroid with one or more iterations of DTW barycenter averaging (DBA).

    Adds ``start_cost`` and ``cost``, the mean squared DTW distance of the group's series to the initial mean and to
    the final ``centroid``. Large groups are salted into partitions of about ``part_rows`` series.
    """
    members = _join_labels(standardised, labels_df, label)
    means_df = materialize(_compute_group_means(members, label))
    n_salts = ceil(col("size") / part_rows)
    members, sizes_df = salt_skewed_keys(
        members,
        means_df.select(label, "size"),
        label,
        standardised.key,
        _SIZE_ESTIMATE_ROWS,
    )
    with_size_df = members.join(sizes_df, [label, "_part"])
    salted_df = materialize(
        with_size_df.select(
            col(label).alias("group"),
            hash_salt(standardised.key, n_salts).alias("part"),
            "z",
        )
    )

    def run_dba_step(centroids_df: DataFrame) -> DataFrame:
        """Return each group's ``cost`` under its current centroid, and its updated ``centroid``."""
        replicated_df = centroids_df.select(
            label, "centroid", explode_salts(n_salts).alias("copy")
        )
        return (
            spread(salted_df, "group", "part")
            .groupBy("group", "part")
            .cogroup(spread(replicated_df, label, "copy").groupBy(label, "copy"))
            .applyInArrow(_compute_dba_partials, _DBA_PARTIAL_SCHEMA)
            .groupBy(col("group").alias(label), "position")
            .agg(
                *[
                    F.sum(name).alias(name)
                    for name in ("size", "cost", "total", "weight")
                ]
            )
            .withColumn("value", col("total") / col("weight"))
            .groupBy(label, "size")
            .agg(
                (F.min("cost") / col("size")).alias("cost"),
                _collect_by_position("value").alias("centroid"),
            )
        )

    first_df = latest_df = materialize(run_dba_step(means_df))
    for _ in range(iterations - 1):
        latest_df = materialize(run_dba_step(latest_df))
    start_costs_df = first_df.select(label, col("cost").alias("start_cost"))
    result_df = (
        run_dba_step(latest_df)
        .drop("centroid")
        .join(latest_df.select(label, "centroid"), label)
        .join(start_costs_df, label)
    )
    # DBA never increases the cost, but floating-point rounding can, so cap it at the starting cost.
    return result_df.select(
        label,
        "size",
        "start_cost",
        least("cost", "start_cost").alias("cost"),
        "centroid",
    )


def _compute_dba_partials(members: pa.Table, own: pa.Table) -> pa.Table:
    """Compute one salted partition's partial aggregates for each position of its group's next centroid."""
    centroid = to_matrix(own["centroid"])
    series = to_matrix(members["z"]) if members.num_rows else centroid[:0]
    series_idx = np.arange(len(series))
    length = centroid.shape[1]
    sums, counts, costs = sum_aligned_values(
        series, centroid, series_idx, np.zeros_like(series_idx)
    )
    return pa.table(
        {
            "group": pa.repeat(own.column(0)[0], length),
            "position": np.arange(length),
            "size": np.full(length, len(series)),
            "cost": np.full(length, costs.sum()),
            "total": sums[0],
            "weight": counts[0],
        }
    )
