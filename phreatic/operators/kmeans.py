"""k-means with dynamic time warping (DTW) distance, fitted for several values of k at once.

Each pass streams the series through tasks that hold the current centroids and return partial sums per
centroid. All values of k share each pass, and only centroids and a fixed number of seed candidates are
collected to the driver.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    lit,
    log,
    pmod,
    rint,
    struct,
    transform,
    xxhash64,
)

from phreatic.frames import create_empty_frame, materialize, get_partition_count
from phreatic.kernels.arrays import from_vectors, to_matrix
from phreatic.kernels.dtw import (
    sum_aligned_values,
    compute_candidate_costs,
    compute_pair_costs,
)
from phreatic.kernels.euclid import squared_distances
from phreatic.operators.shapes import StandardisedSeries

# Values quantized to this step sum exactly, so results do not depend on row order or partitioning.
_QUANTIZATION_STEP = 2.0**-24
# Break DTW cost ties by Euclidean distance, favoring the centroid that needs less warping.
_TIE_BREAK_WEIGHT = 1e-20
_MIN_CANDIDATES = 32
# Over-relaxation factor for all averaging steps except the last. Any factor below 2 lowers the cost.
_STRIDE = 1.5
# Maximum number of partial sums merged by a single task or the driver.
_FAN_IN = 32


@dataclass(frozen=True)
class KMeansModels:
    """A matrix for each k with one centroid per row. It has fewer than k rows if fewer series are distinct."""

    centroids: dict[int, np.ndarray]

    @property
    def stacked(self) -> np.ndarray:
        """The centroids of all models, stacked vertically."""
        return np.vstack(list(self.centroids.values()))

    @property
    def owners(self) -> np.ndarray:
        """The k that each row of ``stacked`` belongs to."""
        return np.repeat(
            list(self.centroids), [len(rows) for rows in self.centroids.values()]
        )

    @property
    def first_rows(self) -> np.ndarray:
        """The row offset of each model in ``stacked``."""
        return np.cumsum([0, *map(len, self.centroids.values())])[:-1]

    def nearest(
        self, series: np.ndarray, hints: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest centroid's index in ``stacked`` and its cost, per series (rows) and model (columns).

        Good index ``hints`` allow early abandoning of most other centroids. Hints never change the result.
        """
        stacked, centroid_ks = self.stacked, self.owners
        costs = compute_candidate_costs(series, stacked, centroid_ks, 1e-6, hints)
        scores = costs + _TIE_BREAK_WEIGHT * squared_distances(series, stacked)
        nearest_idx = np.stack(
            [
                np.where(centroid_ks == k, scores, np.inf).argmin(axis=1)
                for k in self.centroids
            ],
            axis=1,
        )
        return nearest_idx, np.take_along_axis(costs, nearest_idx, axis=1)


def fit_kmeans(
    shapes: StandardisedSeries, ks: Iterable[int], seed: int
) -> KMeansModels:
    """Fit one model per k, with no empty clusters."""
    ks = list(ks)
    if not ks or not shapes.count:
        return KMeansModels({})
    candidates = _sample_seed_candidates(
        shapes, max(_MIN_CANDIDATES, 2 * max(ks)), seed
    )
    return refine_centroids(
        shapes, _select_initial_centroids(shapes, candidates, ks), candidates
    )


def refine_centroids(
    shapes: StandardisedSeries,
    initial_models: KMeansModels,
    candidates: np.ndarray,
    max_iterations: int = 10,
    tolerance: float = 0.001,
) -> KMeansModels:
    """Iterate from ``initial_models`` and return each model's last state that had no empty clusters.

    Each iteration assigns every series to its nearest centroid, then runs DTW barycenter averaging (DBA) until the
    guaranteed gain of another step falls below ``tolerance`` times the cost. A model has converged when reassignment
    requires no averaging step. The centroid of an empty cluster is replaced by one of the ``candidates``.
    """
    current, best, members, labelled_by = (
        initial_models,
        dict(initial_models.centroids),
        shapes.vectors,
        None,
    )
    for _ in range(max_iterations):
        members = materialize(_reassign_labels(members, labelled_by, current))
        labelled_by = current
        steps = _compute_dba_steps(members, current, current)
        valid = {
            k: rows
            for k, rows in current.centroids.items()
            if steps[k].has_members.all()
        }
        next_centroids = {
            k: _replace_empty_centroids(
                steps[k].averages[steps[k].has_members], candidates, len(rows)
            )
            for k, rows in current.centroids.items()
            if k not in valid
        }
        best, active = best | valid, valid
        while active := {
            k: steps[k].ahead
            for k in active
            if steps[k].gain > tolerance * steps[k].cost + _QUANTIZATION_STEP
        }:
            steps = _compute_dba_steps(members, current, KMeansModels(active))
            next_centroids |= {k: step.averages for k, step in steps.items()}
        if not next_centroids:
            return KMeansModels(best)
        current = KMeansModels(next_centroids)
    steps = _compute_dba_steps(
        _reassign_labels(members, labelled_by, current), current, current
    )
    return KMeansModels(
        best
        | {
            k: rows
            for k, rows in current.centroids.items()
            if steps[k].has_members.all()
        }
    )


def assign_clusters(shapes: StandardisedSeries, models: KMeansModels) -> DataFrame:
    """Return one row per ``k`` and series with its ``cluster``, that cluster's ``centroid`` and the ``distance``.

    Clusters are numbered from 0 by their smallest member key, so labels do not depend on initialization order.
    """
    key = shapes.key
    spark = shapes.vectors.sparkSession
    if not models.centroids:
        return create_empty_frame(
            spark,
            f"k int, {key} string, cluster bigint, distance double, centroid array<double>",
        )

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest_idx, costs = models.nearest(to_matrix(batch["z"]))
            keys = batch[key].take(
                np.arange(batch.num_rows).repeat(nearest_idx.shape[1])
            )
            yield pa.record_batch(
                {
                    key: keys,
                    "centroid_no": nearest_idx.ravel(),
                    "distance": np.sqrt(costs).ravel(),
                }
            )

    assignments = materialize(
        shapes.vectors.mapInArrow(
            assign_partition, f"{key} string, centroid_no bigint, distance double"
        )
    )
    # Safe to collect and broadcast: there is only one row per centroid.
    min_keys = dict(assignments.groupBy("centroid_no").agg(F.min(key)).collect())
    counters = {k: count() for k in models.centroids}
    centroid_order = np.array(sorted(min_keys, key=min_keys.get))
    centroid_ks = models.owners[centroid_order].astype(np.int32)
    clusters = {
        "centroid_no": centroid_order,
        "k": centroid_ks,
        "cluster": [next(counters[k]) for k in centroid_ks],
        "centroid": from_vectors(models.stacked[centroid_order]),
    }
    labelled = assignments.join(
        broadcast(spark.createDataFrame(pa.table(clusters))), "centroid_no"
    )
    return labelled.select("k", key, "cluster", "distance", "centroid")


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.rint(values / _QUANTIZATION_STEP) * _QUANTIZATION_STEP


def _sum_over_series(
    series: DataFrame, stats_fn: Callable[..., np.ndarray]
) -> np.ndarray:
    """Tree-aggregate the flattened sum of ``stats_fn`` over all batches, passing it each column as a matrix."""

    def sum_partitions(df: DataFrame, batch_fn: Callable[..., np.ndarray]) -> DataFrame:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = sum(batch_fn(*map(to_matrix, batch.columns)) for batch in batches)
            if np.ndim(total):
                yield pa.record_batch({"total": from_vectors([np.ravel(total)])})

        return df.mapInArrow(sum_partition, "total array<double>")

    partials = sum_partitions(series, stats_fn)
    n_partials = get_partition_count(series.sparkSession)
    while n_partials > _FAN_IN:
        n_partials = math.ceil(n_partials / _FAN_IN)
        partials = sum_partitions(
            partials.repartition(n_partials), lambda totals: totals.sum(axis=0)
        )
    return to_matrix(partials.toArrow()["total"]).sum(axis=0)


def _reassign_labels(
    members: DataFrame, labelled_by: KMeansModels | None, models: KMeansModels
) -> DataFrame:
    """Return each series' ``z`` and ``labels``, the index of its nearest centroid within each model.

    The previously assigned centroid is tried first. It is usually still the nearest, so its cost is a tight bound.
    """

    @arrow_udf("array<bigint>")
    def predict_labels(z: pa.Array, previous_labels: pa.Array) -> pa.Array:
        hints = labelled_by and _labels_to_centroid_indices(
            to_matrix(previous_labels), labelled_by, models
        )
        return pa.array(
            (models.nearest(to_matrix(z), hints)[0] - models.first_rows).tolist()
        )

    return members.select(
        "z", predict_labels("z", "labels" if labelled_by else lit(0)).alias("labels")
    )


def _labels_to_centroid_indices(
    labels: np.ndarray, labelled_by: KMeansModels, models: KMeansModels
) -> np.ndarray:
    """Convert ``labels`` assigned by an earlier state of the models to row indices in ``models.stacked``."""
    return (
        labels[:, [list(labelled_by.centroids).index(k) for k in models.centroids]]
        + models.first_rows
    )


@dataclass(frozen=True)
class _DBAStep:
    """A model's ``cost``, cluster ``averages``, their guaranteed ``gain``, and over-relaxed centroids (``ahead``)."""

    has_members: np.ndarray
    cost: float
    gain: float
    averages: np.ndarray
    ahead: np.ndarray


def _compute_dba_steps(
    members: DataFrame, labelled_by: KMeansModels, models: KMeansModels
) -> dict[int, _DBAStep]:
    """Run one DTW barycenter averaging pass for each of ``models``, using the assignments from ``labelled_by``."""
    stacked = models.stacked
    centroid_ks = models.owners

    def compute_batch_stats(series: np.ndarray, labels: np.ndarray) -> np.ndarray:
        centroid_idx = _labels_to_centroid_indices(labels, labelled_by, models).ravel()
        series_idx = np.arange(len(series)).repeat(len(models.centroids))
        sums, counts, costs = sum_aligned_values(
            _quantize(series), stacked, series_idx, centroid_idx
        )
        return np.column_stack(
            [np.bincount(centroid_idx, _quantize(costs), len(stacked)), sums, counts]
        )

    totals = _sum_over_series(members, compute_batch_stats).reshape(len(stacked), -1)
    sums, counts = np.hsplit(totals[:, 1:], 2)
    averages = sums / np.maximum(counts, 1)
    gains = (counts * (averages - stacked) ** 2).sum(axis=1)
    over_relaxed = stacked + _STRIDE * (averages - stacked)
    masks_by_k = {k: centroid_ks == k for k in models.centroids}
    return {
        k: _DBAStep(
            counts[mask, 0] > 0,
            totals[mask, 0].sum(),
            gains[mask].sum(),
            averages[mask],
            over_relaxed[mask],
        )
        for k, mask in masks_by_k.items()
    }


def _sample_seed_candidates(
    shapes: StandardisedSeries, n_per_round: int, seed: int
) -> np.ndarray:
    """Sample distinct series as candidate initial centroids, as in k-means|| (Bahmani et al., 2012).

    Samples ``n_per_round`` series uniformly, then as many again weighted by their cost against the first
    sample, which picks up rare shapes. Station id hashes serve as deterministic random numbers.
    """
    fingerprint = xxhash64(
        transform("z", lambda value: rint(value / _QUANTIZATION_STEP).cast("bigint"))
    )
    hashed_series = struct(xxhash64(shapes.key, lit(seed)).alias("ticket"), "z")
    distinct_df = (
        shapes.vectors.groupBy(fingerprint)
        .agg(F.min(hashed_series).alias("drawn"))
        .select("drawn.*")
    )
    uniform_sample = distinct_df.orderBy("ticket").limit(n_per_round).toArrow()
    uniform_model = KMeansModels({n_per_round: to_matrix(uniform_sample["z"])})
    if uniform_sample.num_rows < n_per_round:
        return uniform_model.stacked

    @arrow_udf("double")
    def compute_cost(z: pa.Array) -> pa.Array:
        return pa.array(uniform_model.nearest(to_matrix(z))[1].ravel())

    uniform = (pmod("ticket", lit(2**40)) + 0.5) / 2**40
    remaining_df = distinct_df.filter(
        col("ticket") > uniform_sample["ticket"][-1].as_py()
    )
    weighted_sample = (
        remaining_df.withColumn("odds", compute_cost("z") / -log(uniform))
        .orderBy(desc("odds"), "ticket")
        .limit(n_per_round)
    )
    return np.vstack(
        [uniform_model.stacked, *[row.z for row in weighted_sample.collect()]]
    )


def _select_initial_centroids(
    shapes: StandardisedSeries, candidates: np.ndarray, ks: list[int]
) -> KMeansModels:
    """Select the most representative candidates for each k by greedy selection followed by swap refinement."""
    n = len(candidates)
    candidate_model = KMeansModels({n: candidates})
    series = shapes.vectors.select("z")
    weights = _sum_over_series(
        series,
        lambda z: np.bincount(candidate_model.nearest(z)[0].ravel(), minlength=n),
    )
    costs = np.zeros((n, n))
    pairs = np.triu_indices(n, 1)
    costs[pairs] = costs.T[pairs] = _quantize(
        compute_pair_costs(candidates, candidates, *pairs)
    )

    def find_best_candidate(selected: list[int]) -> int:
        totals = weights @ np.minimum(
            costs, costs[:, selected].min(axis=1, keepdims=True, initial=np.inf)
        )
        totals[selected] = np.inf
        return int(totals.argmin())

    def select_centroids(k: int) -> np.ndarray:
        selected: list[int] = []
        for _ in range(3 * k):
            retained = selected[1:] if len(selected) == k else selected
            selected = [*retained, find_best_candidate(retained)]
        return candidates[selected]

    return KMeansModels({k: select_centroids(min(k, n)) for k in ks})


def _replace_empty_centroids(
    centroids: np.ndarray, candidates: np.ndarray, n_clusters: int
) -> np.ndarray:
    """Replace the centroids of empty clusters with the candidates farthest from the remaining centroids."""
    while len(centroids) < n_clusters:
        _, costs = KMeansModels({n_clusters: centroids}).nearest(candidates)
        centroids = np.vstack([centroids, candidates[costs.argmax()]])
    return centroids
