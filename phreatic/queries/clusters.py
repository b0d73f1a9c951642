"""Similarity and clustering queries on well level time series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, lit, zeroifnull

from phreatic.frames import materialize
from phreatic.operators.kmeans import assign_clusters, fit_kmeans
from phreatic.operators.neighbours import find_similar_series
from phreatic.operators.panel import build_station_profiles
from phreatic.operators.prototypes import (
    compute_barycenters,
    compute_mean_centroids,
    assign_nearest_centroids,
)
from phreatic.operators.series import to_series
from phreatic.operators.shapes import (
    StandardisedSeries,
    compute_date_coverage,
    explode_with_cluster_means,
    standardise,
)
from phreatic.operators.silhouette import (
    DEFAULT_LANDMARKS,
    score_cluster_counts,
    compute_silhouettes,
)
from phreatic.queries.defaults import PREPARATION
from phreatic.queries.wells import build_well_pipeline
from phreatic.session import new_scratch_path
from phreatic.sources.tables import read_table, write_table

N_CLUSTERS = 5
SEARCHED_KS = range(2, 16)
N_SIMILAR = 3


def _load_interpolated_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        to_series(
            build_well_pipeline(spark, data_dir).interpolated_levels(),
            "well_id",
            ["level"],
        )
    )


def _load_standardised_series(spark: SparkSession, data_dir: str) -> StandardisedSeries:
    return standardise(_load_interpolated_series(spark, data_dir), "well_id")


def _load_well_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    profiles = build_station_profiles(
        read_table(spark, data_dir, "well_days"), "well_id", ["system"]
    )
    return materialize(
        profiles.filter(col("system").isNotNull()).select("well_id", "system")
    )


def _compute_system_silhouettes(
    spark: SparkSession, data_dir: str, landmarks: int | None
) -> DataFrame:
    labels = (
        _load_well_systems(spark, data_dir)
        .toDF("well_id", "label")
        .withColumn("labelling", lit("system"))
    )
    silhouettes = compute_silhouettes(
        _load_standardised_series(spark, data_dir), labels, landmarks
    )
    return silhouettes.drop("labelling").withColumnRenamed("label", "system")


def _fit_and_assign_clusters(series: StandardisedSeries) -> DataFrame:
    return assign_clusters(
        series, fit_kmeans(series, [N_CLUSTERS], PREPARATION.seed)
    ).drop("k")


def common_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the wells present and absent per date after interpolation; standardisation uses dates with none absent."""
    coverage = compute_date_coverage(
        _load_interpolated_series(spark, data_dir)
    ).withColumnRenamed("n_present", "n_wells")
    return coverage.withColumn("is_common", col("n_absent") == 0)


def series_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each well's linearly interpolated, standardised levels over the common dates."""
    series = _load_standardised_series(spark, data_dir)
    first_day = lit(min(series.dates, default=None)).cast("date")
    n_dates = lit(len(series.dates)).cast("bigint")
    return series.vectors.select(
        "well_id", first_day.alias("first_day"), n_dates.alias("n_dates"), "z"
    )


def dtw_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each well to the system with the nearest mean centroid by dynamic time warping (DTW) distance."""
    series = _load_standardised_series(spark, data_dir)
    well_systems = _load_well_systems(spark, data_dir)
    assignments = materialize(
        assign_nearest_centroids(
            series, compute_mean_centroids(series, well_systems, "system"), "system"
        )
    )
    inertia = assignments.select(avg(F.pow("distance", 2))).scalar()
    return assignments.join(well_systems, "well_id", "left").select(
        "well_id",
        "system",
        col("nearest").alias("nearest_system"),
        "distance",
        inertia.alias("inertia"),
    )


def dtw_barycenters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the DTW barycenter of each system's standardised series."""
    barycenters = compute_barycenters(
        _load_standardised_series(spark, data_dir),
        _load_well_systems(spark, data_dir),
        "system",
    )
    return barycenters.withColumnRenamed("size", "n_wells")


def dtw_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run DTW k-means with ``N_CLUSTERS`` clusters and return each well's cluster, centroid and distance to it."""
    return _fit_and_assign_clusters(_load_standardised_series(spark, data_dir))


def k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cluster assignments and exact scores for each k in ``SEARCHED_KS``, flagging the best k."""
    series = _load_standardised_series(spark, data_dir)
    models = fit_kmeans(
        series, [k for k in SEARCHED_KS if k < series.count], PREPARATION.seed
    )
    assignments = assign_clusters(series, models).drop("centroid")
    scores_by_k = score_cluster_counts(series, assignments)
    return assignments.join(broadcast(scores_by_k), "k")


def silhouette_by_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each well's exact silhouette with systems as clusters; see ``approx_silhouette`` for large networks."""
    silhouettes = materialize(
        _compute_system_silhouettes(spark, data_dir, landmarks=None)
    )
    return silhouettes.withColumn(
        "mean_silhouette", silhouettes.select(avg("silhouette")).scalar()
    )


def approx_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each system's mean silhouette in time linear in the number of wells."""
    by_system = _compute_system_silhouettes(spark, data_dir, DEFAULT_LANDMARKS).groupBy(
        "system"
    )
    return by_system.agg(
        count("*").alias("n_wells"), avg("silhouette").alias("mean_silhouette")
    )


def cluster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each standardised series with the daily mean of its ``dtw_kmeans`` cluster, for inspection."""
    series = _load_standardised_series(spark, data_dir)
    daily_values = explode_with_cluster_means(
        series, _fit_and_assign_clusters(series), "cluster"
    )
    return daily_values.withColumnsRenamed(
        {"group_size": "cluster_size", "group_mean": "cluster_mean"}
    )


def similar_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each well's ``N_SIMILAR`` approximate nearest neighbours by level series."""
    return find_similar_series(
        _load_standardised_series(spark, data_dir), N_SIMILAR, PREPARATION.seed
    )


def cluster_wells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each imputed well's cluster for the best-scoring k, and write the scores of every k evaluated."""
    pipeline = build_well_pipeline(spark, data_dir)
    write_table(
        pipeline.cluster_scores, output_dir or new_scratch_path(spark), "cluster_scores"
    )
    labels = materialize(pipeline.labels())
    n_clusters = labels.select(zeroifnull(F.max("cluster") + 1).cast("int")).scalar()
    return labels.withColumns(
        {
            "n_clusters": n_clusters,
            "n_dates": lit(len(pipeline.shapes.dates)).cast("bigint"),
        }
    )
