"""Well preparation pipeline: trim, impute and cluster."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, size

from phreatic.frames import materialize
from phreatic.operators.forecasting import explode_forecasts, forecast_series
from phreatic.operators.kmeans import assign_clusters, fit_kmeans
from phreatic.operators.levels import build_daily_levels
from phreatic.operators.outages import truncate_after_gap
from phreatic.operators.panel import history_start, build_station_profiles
from phreatic.operators.seasonal import imputation_log, impute_series
from phreatic.operators.series import split_holdout, explode_series, to_series
from phreatic.operators.shapes import StandardisedSeries, standardise
from phreatic.operators.silhouette import score_cluster_counts
from phreatic.operators.smoothing import interpolate
from phreatic.settings import PreparationSettings


@dataclass(frozen=True)
class WellPipeline:
    """The datasets derived from landed or consolidated well ``rows``.

    Expensive stages are cached properties, materialized once to the shared folder; methods only size and build
    query plans. Imputation and clustering use all retained days, including those in the test window.
    """

    rows: DataFrame
    settings: PreparationSettings

    def recent_levels(self) -> DataFrame:
        """Return the daily level panel within ``history_length`` days of the network's latest date."""
        return build_daily_levels(
            self.rows, start=history_start(self.rows, self.settings.history_length)
        )

    def trimmed_levels(self) -> DataFrame:
        """Return ``recent_levels`` after each well's last gap of more than ``max_gap`` days."""
        return truncate_after_gap(
            self.recent_levels(), "well_id", "level", self.settings.max_gap
        )

    def interpolated_levels(self) -> DataFrame:
        """Return ``trimmed_levels`` with gaps linearly interpolated, a cheaper alternative to ``imputed``."""
        return interpolate(self.trimmed_levels(), "well_id", ["level"])

    def attributes(self) -> DataFrame:
        """Return each well's system and reference level from its first day, even if trimming drops that day."""
        return build_station_profiles(
            self.rows, "well_id", ["system", "reference_level"]
        ).drop("first_day", "last_day")

    @cached_property
    def imputed(self) -> DataFrame:
        """The series table of ``trimmed_levels``, imputed by seasonal decomposition; sparse wells have no values."""
        series = to_series(self.trimmed_levels(), "well_id", ["level"])
        return materialize(
            impute_series(series, protected=(), sparse_share=self.settings.sparse_share)
        )

    @cached_property
    def shapes(self) -> StandardisedSeries:
        """The standardised series of the imputed wells that have at least one level."""
        return standardise(self.imputed, "well_id", self.settings.segment_days)

    @cached_property
    def clusterings(self) -> DataFrame:
        """Cluster assignments for each candidate k, clamped because the silhouette needs 2 to n - 1 clusters."""
        requested_ks = range(self.settings.min_clusters, self.settings.max_clusters + 1)
        ks = sorted({max(min(k, self.shapes.count - 1), 1) for k in requested_ks})
        return assign_clusters(
            self.shapes, fit_kmeans(self.shapes, ks, self.settings.seed)
        )

    @cached_property
    def cluster_scores(self) -> DataFrame:
        """Inertia, silhouette and score for each candidate k, with ``is_best`` marking the selected one."""
        return score_cluster_counts(self.shapes, self.clusterings)

    def labels(self) -> DataFrame:
        """Return each imputed well's ``cluster`` for the best k, or null if it has no standardised series."""
        best_k = self.cluster_scores.filter("is_best").select("k").scalar()
        best_labels = self.clusterings.filter(col("k") == best_k).select(
            "well_id", "cluster"
        )
        return self.imputed.select("well_id").join(best_labels, "well_id", "left")

    def spans(self) -> DataFrame:
        """Return each imputed well's ``first_day`` and ``last_day``."""
        last_day = date_add("first_day", size("values") - 1)
        return self.imputed.select("well_id", "first_day", last_day.alias("last_day"))

    def panel(self) -> DataFrame:
        """Return the prepared panel: each well's imputed daily level with its attributes and cluster."""
        wells = self.imputed.join(
            self.labels().join(self.attributes(), "well_id"), "well_id"
        )
        daily_rows = explode_series(
            wells,
            ["well_id", "system", "reference_level", "cluster"],
            "first_day",
            level="values",
        )
        return daily_rows.select(
            "well_id", "ds", "system", "reference_level", "level", "cluster"
        )

    def forecast(self) -> DataFrame:
        """Forecast each well's test days from its unimputed training levels, returning ``yhat`` and ``actual``."""
        settings = self.settings
        levels = self.trimmed_levels().filter(
            col("ds").between(settings.train_start, settings.test_end)
        )
        series = to_series(levels, "well_id", ["level"])
        split_series = split_holdout(
            series, settings.train_start, settings.train_end, settings.test_end
        )
        forecasts = forecast_series(split_series, settings.test_start, size("held_out"))
        return explode_forecasts(
            forecasts, "well_id", settings.test_start, "held_out"
        ).drop("variable")

    def imputation_log(self) -> DataFrame:
        """Return each well's dates with a missing level and how imputation handled them."""
        return imputation_log(self.imputed, "well_id")

    def reports(self) -> dict[str, DataFrame]:
        """Return the diagnostic tables for the prepared panel, keyed by table name."""
        return {
            "well_imputation_log": self.imputation_log(),
            "cluster_scores": self.cluster_scores,
        }
