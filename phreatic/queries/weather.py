"""Queries on daily weather data: null profiling, imputation, smoothing and feature engineering."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from phreatic.frames import materialize, spread
from phreatic.operators import seasonal, smoothing, sparsity
from phreatic.operators.features import DERIVED_FEATURES, add_weather_features
from phreatic.operators.panel import compute_daily_means, build_daily_panel
from phreatic.operators.series import to_series
from phreatic.plans.weather import WeatherBranch
from phreatic.queries.defaults import PREPARATION
from phreatic.session import new_scratch_path
from phreatic.sources.tables import read_table, write_table, write_tables
from phreatic.stations import (
    STATION_KINDS,
    OPTIONAL_VARIABLES,
    PROTECTED_VARIABLES,
    RAIN_VARIABLES,
    SMOOTHED_VARIABLES,
    WEATHER_VARIABLES,
    StationKind,
)

# The imputation backtest holds out these days of each month, in series with at least MIN_BACKTEST_VALUES values.
BACKTEST_HOLDOUT_DAYS = (10, 11, 12)
MIN_BACKTEST_VALUES = 100


def build_weather_pipeline(spark: SparkSession, data_dir: str) -> WeatherBranch:
    """Build the weather pipeline from the landed rows in ``data_dir``."""
    return WeatherBranch(read_table(spark, data_dir, "meteo_days"), PREPARATION)


def daily_weather(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Load the daily weather panel without imputation, optionally filtered to a date range."""
    return build_daily_panel(
        read_table(spark, data_dir, "meteo_days"),
        "meteo_id",
        WEATHER_VARIABLES,
        start,
        end,
    )


def load_weather_series(
    spark: SparkSession, data_dir: str, start: date, end: date
) -> DataFrame:
    """Return the output of ``daily_weather`` as a series table, repartitioned for model fitting."""
    series = to_series(
        daily_weather(spark, data_dir, start, end), "meteo_id", WEATHER_VARIABLES
    )
    return spread(series, "meteo_id", "variable")


def _load_training_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_weather_series(
        spark, data_dir, PREPARATION.train_start, PREPARATION.train_end
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of missing days per station and measurement, for wells and weather stations."""

    def profile_nulls(kind: StationKind) -> DataFrame:
        landed_rows = read_table(spark, data_dir, kind.landed_table).withColumnRenamed(
            kind.key, "station_id"
        )
        null_counts = sparsity.profile_station_nulls(
            compute_daily_means(landed_rows, "station_id", kind.measures),
            "station_id",
            kind.measures,
        )
        return null_counts.select(lit(kind.name).alias("station_type"), "*")

    return reduce(DataFrame.union, map(profile_nulls, STATION_KINDS))


def drop_sparse_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the daily weather without variables that are sparse across the network, and return the null profile."""
    daily_means = compute_daily_means(
        read_table(spark, data_dir, "meteo_days"), "meteo_id", WEATHER_VARIABLES
    )
    profile = materialize(
        sparsity.profile_network_nulls(
            daily_means,
            "meteo_id",
            WEATHER_VARIABLES,
            PROTECTED_VARIABLES,
            PREPARATION.sparse_share,
        )
    )
    pruned = sparsity.drop_sparse_columns(daily_weather(spark, data_dir), profile)
    write_table(pruned, output_dir or new_scratch_path(spark), "daily_weather")
    return profile


def mask_sparse_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily weather with each optional variable set to null at stations where it is sparse."""
    return sparsity.mask_sparse_series(
        daily_weather(spark, data_dir),
        "meteo_id",
        OPTIONAL_VARIABLES,
        PREPARATION.sparse_share,
    )


def interpolate_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in the daily weather by linear interpolation."""
    return smoothing.interpolate(
        daily_weather(spark, data_dir), "meteo_id", WEATHER_VARIABLES
    )


def smooth_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth every daily weather variable except rain with a trailing moving average."""
    return smoothing.smooth(
        daily_weather(spark, data_dir),
        "meteo_id",
        SMOOTHED_VARIABLES,
        PREPARATION.smoothing_window,
    )


def raw_vs_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and smoothed values over the training window, to inspect the effect of smoothing."""
    panel = daily_weather(
        spark, data_dir, PREPARATION.train_start, PREPARATION.train_end
    )
    return smoothing.compare_smoothing(
        panel,
        "meteo_id",
        SMOOTHED_VARIABLES,
        RAIN_VARIABLES,
        PREPARATION.smoothing_window,
    )


def weather_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive rain, evaporation and seasonal features per station and day from the observed weather."""
    return add_weather_features(daily_weather(spark, data_dir), "meteo_id").select(
        "meteo_id", "ds", *DERIVED_FEATURES
    )


def imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing training dates per station and variable, and how many would be imputed."""
    panel = daily_weather(
        spark, data_dir, PREPARATION.train_start, PREPARATION.train_end
    )
    series = to_series(panel, "meteo_id", WEATHER_VARIABLES)
    return seasonal.imputation_log(
        seasonal.audit_series(series, PROTECTED_VARIABLES, PREPARATION.sparse_share),
        "meteo_id",
    )


def stl_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each training series into trend, weekly seasonal and residual components."""
    return seasonal.decompose_series(_load_training_series(spark, data_dir), "meteo_id")


def imputation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate linear and seasonal imputation on held-out training values."""
    return seasonal.backtest_imputation(
        _load_training_series(spark, data_dir),
        "meteo_id",
        BACKTEST_HOLDOUT_DAYS,
        MIN_BACKTEST_VALUES,
    )


def impute_weather(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mask sparse optional variables in the training window, impute other gaps seasonally, and write the log."""
    pipeline = build_weather_pipeline(spark, data_dir)
    write_table(
        pipeline.imputation_log(),
        output_dir or new_scratch_path(spark),
        "weather_imputation_log",
    )
    return seasonal.explode_imputed_series(pipeline.imputed, "meteo_id")


def prepare_weather(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return imputed, smoothed history followed by forecasts, with features, and write the logs and metrics."""
    pipeline = build_weather_pipeline(spark, data_dir)
    write_tables(pipeline.reports(), output_dir or new_scratch_path(spark))
    return pipeline.panel()
