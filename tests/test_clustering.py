"""Tests for time series clustering and similarity search, checked against brute-force pairwise results."""

from datetime import date
from itertools import combinations
from statistics import fmean

import numpy as np
import pytest

from phreatic.frames import materialize
from phreatic.kernels.dtw import sum_aligned_values, compute_pair_costs
from phreatic.operators.kmeans import (
    KMeansModels,
    assign_clusters,
    fit_kmeans,
    refine_centroids,
)
from phreatic.operators.neighbours import find_similar_series
from phreatic.operators.prototypes import compute_barycenters, assign_nearest_centroids
from phreatic.operators.series import to_series
from phreatic.operators.shapes import StandardisedSeries, standardise
from phreatic.operators.silhouette import rank_ks, compute_silhouettes
from phreatic.operators.tiling import map_own_tiles
from phreatic.plans.wells import WellPipeline
from phreatic.queries import clusters
from phreatic.queries.clusters_sql import SERIES_VECTORS, SILHOUETTE_BY_SYSTEM
from phreatic.queries.stores_sql import CONSOLIDATE_WELLS
from phreatic.settings import PreparationSettings
from tests.brute_force import dtw_distance, silhouette_values
from tests.support import as_rows, assert_same_rows, day, make_df, panel, run_sql


def make_shapes(
    spark, vectors: dict[str, list[float]], num_partitions: int = 3
) -> StandardisedSeries:
    df = make_df(spark, "id string, z array<double>", vectors.items()).repartition(
        num_partitions, "id"
    )
    return StandardisedSeries(materialize(df), "id", [], len(vectors))


def make_synthetic_clusters(
    n_per_cluster: int, length: int = 24
) -> dict[str, list[float]]:
    """Generate noisy, time-warped copies of four base shapes, with each ID prefixed by its shape name."""
    rng = np.random.default_rng(1)
    shape_fns = {
        "fall": np.negative,
        "hill": lambda t: 1 - 2 * t * t,
        "rise": np.positive,
        "wave": lambda t: np.cos(6 * t),
    }
    return {
        f"{name} {i}": list(
            shape_fn(np.linspace(0, 1, length) ** rng.uniform(0.7, 1.4) * 2 - 1)
            + rng.normal(0, 0.1, length)
        )
        for name, shape_fn in shape_fns.items()
        for i in range(n_per_cluster)
    }


def distance_matrix(vectors: dict[str, list[float]]) -> np.ndarray:
    matrix = np.array(list(vectors.values()))
    rows, columns = np.indices((len(matrix),) * 2)
    return np.sqrt(
        compute_pair_costs(matrix, matrix, rows.ravel(), columns.ravel())
    ).reshape(rows.shape)


def assert_labels_ordered_by_min_member(labels: dict[str, int]) -> None:
    ordered_labels = list(dict.fromkeys(labels[name] for name in sorted(labels)))
    assert ordered_labels == list(range(len(ordered_labels)))


def assert_clusters_are_tight(
    vectors: dict[str, list[float]], labels: dict[str, int]
) -> None:
    distances = distance_matrix(vectors)
    names = list(vectors)
    pairs = list(combinations(range(len(names)), 2))
    intra_cluster_mean = fmean(
        distances[i, j] for i, j in pairs if labels[names[i]] == labels[names[j]]
    )
    assert intra_cluster_mean < 0.6 * fmean(distances[pair] for pair in pairs)


@pytest.fixture(scope="module")
def vectors(data_dir) -> dict[str, list[float]]:
    return {well: z for well, _, _, z in as_rows(run_sql(data_dir, SERIES_VECTORS))}


@pytest.fixture(scope="module")
def systems(data_dir, vectors) -> dict[str, str | None]:
    system_by_well = dict(
        as_rows(
            run_sql(
                data_dir, f"SELECT DISTINCT well_id, system FROM ({CONSOLIDATE_WELLS})"
            )
        )
    )
    return {well: system_by_well[well] for well in vectors}


@pytest.fixture(scope="module")
def members(vectors, systems) -> dict[str, list[list[float]]]:
    return {
        system: [z for well, z in vectors.items() if systems[well] == system]
        for system in set(systems.values()) - {None}
    }


def test_standardise_uses_dates_common_to_all_non_empty_series(spark):
    levels_df = panel(
        spark, a=[9, 1, 5, 3], flat=[None, 4, None, 4, 7], blank=[None] * 3
    )
    shapes = standardise(to_series(levels_df, "id", ["value"]), "id")
    assert (shapes.dates, shapes.count) == ([day(1), day(3)], 2)
    assert_same_rows(shapes.vectors, [("a", [-1.0, 1.0]), ("flat", [0.0, 0.0])])


def test_standardise_downsamples_by_segment_days(spark):
    shapes = standardise(
        to_series(panel(spark, a=[1, 5, 0, 9, 7]), "id", ["value"]),
        "id",
        segment_days=3,
    )
    assert shapes.dates == [day(0), day(3)]
    assert_same_rows(shapes.vectors, [("a", [-1.0, 1.0])])


def test_kmeans_recovers_synthetic_clusters_regardless_of_partitioning(spark):
    series = make_synthetic_clusters(20)
    results = []
    for shapes in (
        make_shapes(spark, series, 1),
        make_shapes(spark, dict(reversed(series.items())), 5),
    ):
        results.append(
            sorted(assign_clusters(shapes, fit_kmeans(shapes, [4], seed=42)).collect())
        )
    assert results[0] == results[1]
    assert {(row.id.split()[0], row.cluster) for row in results[0]} == {
        ("fall", 0),
        ("hill", 1),
        ("rise", 2),
        ("wave", 3),
    }


def test_tree_aggregation_matches_direct_aggregation(spark, monkeypatch):
    shapes = make_shapes(spark, make_synthetic_clusters(4, length=6), 8)
    direct_models = fit_kmeans(shapes, [2], seed=42)
    monkeypatch.setattr("phreatic.operators.kmeans._FAN_IN", 3)
    np.testing.assert_array_equal(
        fit_kmeans(shapes, [2], seed=42).stacked, direct_models.stacked
    )


def test_cluster_count_is_capped_at_distinct_series_count(spark):
    series = {f"flat {i}": [0.0] * 4 for i in range(100)} | {
        "peak a": [0, 1, 0, 0],
        "peak b": [0, 0, 1, 0],
    }
    shapes = make_shapes(spark, series)
    sizes_df = (
        assign_clusters(shapes, fit_kmeans(shapes, [5], seed=42))
        .groupBy("cluster", "distance")
        .count()
    )
    assert_same_rows(sizes_df, [(0, 0.0, 100), (1, 0.0, 1), (2, 0.0, 1)])


def test_empty_cluster_centroid_is_reinitialised(spark):
    series = {"low a": [0.0], "low b": [1.0], "high a": [10.0], "high b": [11.0]}
    initial_models = KMeansModels({2: np.array([[5.0], [1000.0]])})
    models = refine_centroids(
        make_shapes(spark, series), initial_models, np.array(list(series.values()))
    )
    assert sorted(models.centroids[2].ravel()) == [0.5, 10.5]


def test_wells_are_assigned_to_nearest_centroid(spark, data_dir, vectors):
    rows = clusters.dtw_kmeans(spark, data_dir).collect()
    centroids = {row.cluster: row.centroid for row in rows}
    labels = {row.well_id: row.cluster for row in rows}
    assert len(centroids) == 5 and labels.keys() == vectors.keys()
    assert_labels_ordered_by_min_member(labels)
    for row in rows:
        distances = {
            cluster: dtw_distance(vectors[row.well_id], centroid)
            for cluster, centroid in centroids.items()
        }
        assert (
            row.distance
            == pytest.approx(distances[row.cluster])
            == min(distances.values())
        )
    global_mean = np.mean(list(vectors.values()), axis=0)
    assert fmean(row.distance**2 for row in rows) < 0.2 * fmean(
        dtw_distance(z, global_mean) ** 2 for z in vectors.values()
    )

    members_pdf = clusters.cluster_members(spark, data_dir).toPandas().sort_values("ds")
    for well, series in members_pdf.groupby("well_id"):
        cluster_vectors = [
            z for other, z in vectors.items() if labels[other] == labels[well]
        ]
        assert set(zip(series.cluster, series.cluster_size)) == {
            (labels[well], len(cluster_vectors))
        }
        assert np.allclose(
            [series.z, series.cluster_mean],
            [vectors[well], np.mean(cluster_vectors, axis=0)],
        )


def test_kmeans_centroids_are_near_convergence(spark, data_dir, vectors):
    rows = clusters.dtw_kmeans(spark, data_dir).collect()
    series = np.array([vectors[row.well_id] for row in rows])
    pairs = np.arange(len(rows)), np.array([row.cluster for row in rows])
    centroids = np.array(
        [
            centroid
            for _, centroid in sorted(
                {row.cluster: row.centroid for row in rows}.items()
            )
        ]
    )
    fitted_cost = compute_pair_costs(series, centroids, *pairs).sum()
    for _ in range(10):
        centroids = np.divide(*sum_aligned_values(series, centroids, *pairs)[:2])
    assert compute_pair_costs(series, centroids, *pairs).sum() > 0.98 * fitted_cost


def test_k_selection_uses_exact_silhouettes_for_large_clusters(spark):
    rng = np.random.default_rng(2)
    levels = np.repeat([[0, 1, 2, 3], [3, 0, 3, 0]], [2100, 100], axis=0) + rng.normal(
        0, 0.3, (2200, 4)
    )
    rows = [
        (str(well), day(offset), None, None, None, level)
        for (well, offset), level in np.ndenumerate(levels)
    ]
    pipeline = WellPipeline(
        make_df(spark, "well_days", rows),
        PreparationSettings(day(9), min_clusters=2, max_clusters=3),
    )
    shapes = dict(pipeline.shapes.vectors.collect())
    z = np.array(list(shapes.values()))
    distances = np.linalg.norm(z[:, None] - z, axis=2)
    for score in pipeline.cluster_scores.collect():
        labels = dict(
            pipeline.clusterings.where(f"k = {score.k}")
            .select("well_id", "cluster")
            .collect()
        )
        is_member = np.eye(score.k, dtype=bool)[[labels[well] for well in shapes]]
        mean_distances = distances @ is_member / (is_member.sum(axis=0) - is_member)
        intra_dist = mean_distances[is_member]
        nearest_dist = np.where(is_member, np.inf, mean_distances).min(axis=1)
        assert is_member.sum(axis=0).max() > 1000
        assert score.silhouette == pytest.approx(
            np.mean((nearest_dist - intra_dist) / np.maximum(intra_dist, nearest_dist)),
            abs=1e-9,
        )


def test_k_search_scores_every_k_and_flags_best(spark, data_dir, vectors):
    result = clusters.k_search(spark, data_dir).toPandas()
    for k, wells in result.groupby("k"):
        assert wells.cluster.nunique() == k
        assert_labels_ordered_by_min_member(dict(zip(wells.well_id, wells.cluster)))
        assert np.allclose(wells.inertia, (wells.distance**2).mean())
        assert np.allclose(
            wells.silhouette,
            fmean(
                silhouette_values(
                    [vectors[w] for w in wells.well_id], list(wells.cluster)
                )
            ),
        )
    metrics = result.groupby("k").first()
    score = (metrics.silhouette - metrics.silhouette.min()) / np.ptp(
        metrics.silhouette
    ) + (metrics.inertia.max() - metrics.inertia) / np.ptp(metrics.inertia)
    assert list(metrics.index) == list(range(2, 16)) and np.allclose(
        metrics.score, score
    )
    assert list(metrics.index[metrics.is_best]) == [score.idxmax()]


@pytest.mark.parametrize(
    ("inertias", "qualities", "scores", "best"),
    [
        ([10, 4, 2], [0.5, 0.4, 0.1], [1.0, 1.5, 1.0], 6),
        ([3, 2, 1], [1, 0.5, 0], [1.0] * 3, 5),
        ([3, 2, 1], [1] * 3, [None] * 3, 5),
    ],
)
def test_rank_ks_picks_smallest_k_for_ties_and_constant_metrics(
    spark, inertias, qualities, scores, best
):
    ranked_df = rank_ks(
        make_df(
            spark,
            "k int, inertia double, silhouette double",
            zip([5, 6, 7], inertias, qualities),
        )
    )
    assert_same_rows(
        ranked_df.select("k", "score", "is_best"),
        [(k, score, k == best) for k, score in zip([5, 6, 7], scores)],
    )


def test_cluster_wells_produces_tight_clusters(spark, data_dir, vectors):
    rows = clusters.cluster_wells(spark, data_dir).collect()
    labels = {row.well_id: row.cluster for row in rows if row.cluster is not None}
    assert {(row.n_clusters, row.n_dates) for row in rows} == {
        (len(set(labels.values())), 90)
    }
    assert 5 <= rows[0].n_clusters <= 14
    assert_labels_ordered_by_min_member(labels)
    assert_clusters_are_tight({well: vectors[well] for well in labels}, labels)


@pytest.mark.parametrize(
    ("starts", "expected"),
    [
        ({"a": 0, "b": 0}, [0, 0]),
        ({"a": 0, "b": 50}, [None, None]),
        ({"a": 0, "b": 0, "c": 2}, [0, 0, 1]),
    ],
    ids=[
        "two wells form one cluster",
        "no shared date",
        "k stays below the number of wells",
    ],
)
def test_cluster_labels_for_small_networks(spark, starts, expected):
    levels = [1.0, 2.0, 3.0, 4.0, 3.0, 1.0]
    rows = [
        (well, day(start + offset), None, None, None, level)
        for well, start in starts.items()
        for offset, level in enumerate(levels)
    ]
    pipeline = WellPipeline(
        make_df(spark, "well_days", [*rows, ("never read", day(3))]),
        PreparationSettings(date(2024, 12, 31)),
    )
    assert_same_rows(pipeline.labels(), [*zip(starts, expected), ("never read", None)])


def test_wells_are_assigned_to_nearest_system_mean(
    spark, data_dir, vectors, systems, members
):
    means = {system: np.mean(series, axis=0) for system, series in members.items()}
    nearest = {
        well: min((dtw_distance(z, mean), system) for system, mean in means.items())
        for well, z in vectors.items()
    }
    inertia = fmean(distance**2 for distance, _ in nearest.values())
    expected = [
        (well, systems[well], system, distance, inertia)
        for well, (distance, system) in nearest.items()
    ]
    assert_same_rows(clusters.dtw_assign(spark, data_dir), expected, 1e-7)


def test_centroid_ties_resolve_to_smallest_label_across_tiles(spark):
    centroids = [
        ("c", [0.0, 1.0]),
        ("b", [0.0, 1.0 + 1e-10]),
        ("a", [0.0, 1.1]),
        ("d", [5.0, 5.0]),
    ]
    shapes = make_shapes(spark, {"x": [0.0, 1.0], "y": [5.0, 4.0]})
    result_df = assign_nearest_centroids(
        shapes,
        make_df(spark, "name string, centroid array<double>", centroids),
        "name",
        part_rows=1,
    )
    assert_same_rows(result_df, [("x", "b", 0.0), ("y", "d", 1.0)])


def test_barycenters_have_lower_cost_than_arithmetic_mean(spark, data_dir, members):
    rows = clusters.dtw_barycenters(spark, data_dir).collect()
    assert {row.system: row.n_wells for row in rows} == {
        system: len(series) for system, series in members.items()
    }
    for row in rows:
        series = members[row.system]
        costs = [
            fmean(dtw_distance(z, centroid) ** 2 for z in series)
            for centroid in (np.mean(series, axis=0), row.centroid)
        ]
        assert [row.start_cost, row.cost] == pytest.approx(
            costs, abs=1e-7
        ) and row.cost <= row.start_cost
        assert len(series) > 1 or np.allclose(row.centroid, series[0])
    assert sum(row.n_wells * row.cost for row in rows) < 0.9 * sum(
        row.n_wells * row.start_cost for row in rows
    )


def test_barycenter_is_independent_of_chunk_size(spark):
    series = make_synthetic_clusters(3)
    shapes = make_shapes(spark, series)
    labels_df = make_df(
        spark, "id string, family string", [(name, "all") for name in series]
    )
    assert_same_rows(
        compute_barycenters(shapes, labels_df, "family", 1, part_rows=1),
        compute_barycenters(shapes, labels_df, "family", 1),
    )


def test_silhouettes_are_exact_across_tiles_and_labellings(spark):
    series = make_synthetic_clusters(6) | {
        "twin a": [1.0] * 24,
        "twin b": [1.0] * 24,
        "twin c": [1.0] * 24,
    }
    labellings = {
        1: [name[0] for name in series],
        2: [*"xy" * 12, "p", "p", "lone"],
        3: ["same"] * len(series),
    }
    rows = [
        (name, labelling_id, label)
        for labelling_id, labels in labellings.items()
        for name, label in zip(series, labels)
    ]
    result_df = compute_silhouettes(
        make_shapes(spark, series),
        make_df(spark, "id string, labelling int, label string", rows),
        tile_rows=7,
    )
    expected = [
        (name, labelling_id, value)
        for labelling_id in (1, 2)
        for name, value in zip(
            series, silhouette_values(list(series.values()), labellings[labelling_id])
        )
    ]
    assert_same_rows(result_df.select("id", "labelling", "silhouette"), expected)


def test_identical_series_are_deduplicated_before_tiling(spark, monkeypatch):
    series = make_synthetic_clusters(5) | {f"stuck {i}": [0.0] * 24 for i in range(400)}
    labels = [
        "fs"[i % 7 > 0] if name.startswith("stuck") else name[0]
        for i, name in enumerate(series)
    ]
    labels_df = make_df(
        spark,
        "id string, labelling int, label string",
        zip(series, [0] * len(series), labels),
    )
    tiled_row_counts = []

    def spy_map_own_tiles(df, *args):
        tiled_row_counts.append(df.count())
        return map_own_tiles(df, *args)

    monkeypatch.setattr(
        "phreatic.operators.silhouette.map_own_tiles", spy_map_own_tiles
    )
    monkeypatch.setattr("phreatic.operators.silhouette._STRIP_ROWS", 3)
    result_df = compute_silhouettes(
        make_shapes(spark, series), labels_df, tile_rows=8
    ).select("id", "label", "silhouette")
    assert_same_rows(
        result_df, zip(series, labels, silhouette_values(list(series.values()), labels))
    )
    assert tiled_row_counts == [22]


def test_landmark_sampling_approximates_mean_silhouette(spark):
    series = make_synthetic_clusters(150)
    labels = [name[0] for name in series]
    labels_df = make_df(
        spark,
        "id string, labelling int, label string",
        [(name, 0, name[0]) for name in series],
    )
    estimates_df = (
        compute_silhouettes(make_shapes(spark, series), labels_df, landmarks=60)
        .groupBy("label")
        .agg({"silhouette": "avg"})
    )
    exact = np.reshape(silhouette_values(list(series.values()), labels), (4, -1)).mean(
        axis=1
    )
    assert_same_rows(estimates_df, zip("fhrw", exact), tolerance=0.02)


def test_approx_silhouette_is_exact_for_small_systems(spark, odd_dir):
    exact = run_sql(
        odd_dir,
        f"SELECT system, count(*), avg(silhouette) FROM ({SILHOUETTE_BY_SYSTEM}) GROUP BY ALL",
    )
    assert_same_rows(clusters.approx_silhouette(spark, odd_dir), exact, 1e-7)


def assert_approx_nearest_neighbors(
    rows: list, series: dict[str, list[float]], k: int
) -> None:
    distances = distance_matrix(series)
    index_by_id = {name: i for i, name in enumerate(series)}
    assert sorted(row[:2] for row in rows) == sorted(
        (name, rank + 1) for name in series for rank in range(k)
    )
    assert len(
        {(row[0], row.other_id) for row in rows if row[0] != row.other_id}
    ) == len(rows)
    assert sorted(rows) == sorted(
        rows, key=lambda row: (row[0], row.distance, row.other_id)
    )
    assert [row.distance for row in rows] == pytest.approx(
        [distances[index_by_id[row[0]], index_by_id[row.other_id]] for row in rows],
        abs=1e-7,
    )
    assert (
        sum(row.distance for row in rows)
        <= 1.05 * np.sort(distances)[:, 1 : k + 1].sum()
    )


def test_similar_wells_returns_approx_nearest_neighbours(spark, data_dir, vectors):
    assert_approx_nearest_neighbors(
        clusters.similar_wells(spark, data_dir).collect(), vectors, 3
    )


def test_blocked_neighbour_search_handles_many_duplicate_series(spark):
    series = make_synthetic_clusters(100) | {
        f"stuck {i}": [0.0] * 24 for i in range(200)
    }
    assert_approx_nearest_neighbors(
        find_similar_series(
            make_shapes(spark, series), 3, seed=42, block_rows=64
        ).collect(),
        series,
        3,
    )


def test_neighbour_search_returns_all_other_series_when_fewer_than_k(spark):
    series = {"a": [0.0, 1.0], "b": [1.0, 0.0]}
    assert_approx_nearest_neighbors(
        find_similar_series(make_shapes(spark, series), 3, seed=42).collect(), series, 1
    )
    assert find_similar_series(make_shapes(spark, {"a": [0.0]}), 3, seed=42).isEmpty()
