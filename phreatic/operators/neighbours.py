"""Approximate nearest neighbour search under dynamic time warping (DTW), in near-linear time.

Series are sorted along several random space-filling curves, and each ordering is split into equal-sized
blocks. Within a block, a cheap sketch selects candidates for each series, and DTW runs only on those pairs.
Equal-sized blocks avoid skew when a large share of the series are similar.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import arrow_udf, col, dense_rank, expr, posexplode

from phreatic.frames import materialize, spread
from phreatic.kernels.arrays import to_matrix
from phreatic.kernels.dtw import compute_pair_costs
from phreatic.kernels.euclid import squared_distances
from phreatic.operators.shapes import StandardisedSeries
from phreatic.operators.tiling import with_position

_Z_ORDER_DIMS = 8
_Z_ORDER_BITS = 7


def _compute_sketch(series: np.ndarray) -> np.ndarray:
    """Build a feature vector weighted towards the endpoints and extreme values, which warping preserves."""
    positions = np.arange(series.shape[1])
    weights = 0.1 + np.exp(
        -24 * np.minimum(positions, positions[::-1]) / len(positions)
    )
    return np.hstack(
        [series * weights, np.sort(series, axis=1) * weights]
    ) / np.linalg.norm(weights)


def _compute_z_order_codes(series: np.ndarray, n_curves: int, seed: int) -> np.ndarray:
    """Compute ``n_curves`` Z-order codes per series from random projections of its sketch."""
    sketch = _compute_sketch(series)
    rng = np.random.default_rng(seed)
    directions = rng.standard_normal((sketch.shape[1], n_curves * _Z_ORDER_DIMS))
    scaled = (
        np.arctan(sketch @ directions + rng.standard_normal(n_curves * _Z_ORDER_DIMS))
        / np.pi
        + 0.5
    )
    cells = (
        (scaled * 2**_Z_ORDER_BITS)
        .astype(np.int64)
        .reshape(len(series), n_curves, _Z_ORDER_DIMS)
    )
    axes = np.arange(_Z_ORDER_DIMS)
    return sum(
        (((cells >> bit) & 1) << (bit * _Z_ORDER_DIMS + axes)).sum(axis=2)
        for bit in range(_Z_ORDER_BITS)
    )


def find_similar_series(
    standardised: StandardisedSeries,
    k: int,
    seed: int,
    block_rows: int = 1024,
    n_candidates: int = 16,
) -> DataFrame:
    """Return ``k`` neighbours (``other_id``) per series, with their ``nearness`` rank and exact DTW ``distance``.

    One curve is added each time the number of series doubles. Increasing ``block_rows`` and ``n_candidates``
    improves recall; the result is exact when both cover all series.
    """
    if block_rows < 2 * (k + 1) or n_candidates < k:
        raise ValueError(
            "blocks and shortlists must be large enough to hold all neighbours"
        )
    key = standardised.key
    n_blocks = max(1, math.ceil(standardised.count / block_rows))
    n_curves = 1 if n_blocks == 1 else 1 + n_blocks.bit_length()

    @arrow_udf("array<bigint>")
    def z_order_udf(z: pa.Array) -> pa.Array:
        return pa.array(list(_compute_z_order_codes(to_matrix(z), n_curves, seed)))

    def search_block(block: pa.Table) -> pa.Table:
        block = block.sort_by(key)
        series = to_matrix(block["z"])
        sketch = _compute_sketch(series)
        sketch_distances = squared_distances(sketch, sketch)
        np.fill_diagonal(sketch_distances, np.inf)
        n_selected = min(n_candidates, len(series) - 1)
        left_idx = np.arange(len(series)).repeat(n_selected)
        right_idx = np.argpartition(sketch_distances, n_selected, axis=1)[
            :, :n_selected
        ].ravel()
        distances = np.sqrt(compute_pair_costs(series, series, left_idx, right_idx))
        arrays = [
            block[key].take(np.r_[left_idx, right_idx]),
            block[key].take(np.r_[right_idx, left_idx]),
            np.tile(distances, 2),
        ]
        return pa.table(arrays, [key, "other_id", "distance"])

    codes_df = materialize(
        standardised.vectors.select(
            key, posexplode(z_order_udf("z")).alias("curve", "code")
        )
    )
    block_id = expr(f"position * {n_blocks} div {max(standardised.count, 1)}")
    blocks_df = (
        with_position(codes_df, "curve", "code", key)
        .select(key, block_id.alias("block"))
        .join(standardised.vectors, key)
    )
    pairs_df = (
        spread(blocks_df, "block")
        .groupBy("block")
        .applyInArrow(search_block, f"{key} string, other_id string, distance double")
    )
    rank = dense_rank().over(Window.partitionBy(key).orderBy("distance", "other_id"))
    ranked_df = pairs_df.select(key, rank.alias("nearness"), "other_id", "distance")
    return ranked_df.filter(col("nearness") <= k).distinct()
