"""Diagnostics on which wells and days reach the feature tables, without clustering or writing those tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    greatest,
    lit,
    when,
    zeroifnull,
)

from phreatic.frames import materialize_parquet
from phreatic.functions.calendar import split_label
from phreatic.operators.catalog import get_stations_by_kind
from phreatic.operators.matching import attach_weather
from phreatic.operators.panel import get_calendar_spans, history_start
from phreatic.operators.proximity import locate
from phreatic.operators.series import to_panel
from phreatic.plans.features import assign_stations
from phreatic.plans.weather import WeatherBranch
from phreatic.plans.wells import WellPipeline
from phreatic.session import run_in_parallel
from phreatic.stations import WELLS

_STAGE_COUNT_COLUMNS = [
    "n_calendar",
    "n_recent",
    "n_kept",
    "n_matched",
    "n_train",
    "n_test",
]


def get_station_assignment(
    catalog: DataFrame, wells: WellPipeline, weather: WeatherBranch
) -> DataFrame:
    """Return each well's assigned weather station, with the distance and day count used to select it."""
    spans, series = run_in_parallel(catalog.sparkSession, wells.spans, weather.series)
    return assign_stations(catalog, spans, series, wells.settings.zone)


def trace_well_attrition(
    catalog: DataFrame, wells: WellPipeline, weather: WeatherBranch
) -> DataFrame:
    """Count the days remaining after each stage for every landed or cataloged well.

    ``outcome`` identifies the first stage that drops the well. ``n_train`` and ``n_test`` count only days with a
    non-null level. A well with both training and test days is ``ready``.
    """
    settings = wells.settings
    recent_start = greatest(
        "first_day", history_start(wells.rows, settings.history_length)
    )
    calendar_counts = get_calendar_spans(wells.rows, "well_id").select(
        "well_id",
        (datediff("last_day", "first_day") + 1).alias("n_calendar"),
        greatest(datediff("last_day", recent_start) + 1, lit(0)).alias("n_recent"),
    )
    retained_counts = wells.imputed.select("well_id", col("n_days").alias("n_kept"))

    assignment = materialize_parquet(
        get_station_assignment(catalog, wells, weather).select("well_id", "meteo_id")
    )
    daily_rows = attach_weather(
        wells.imputed, assignment, to_panel(weather.series(), "meteo_id", ["t_prom"])
    )
    split = when(col("level").isNotNull(), split_label(col("ds"), settings))
    matched_counts = daily_rows.groupBy("well_id").agg(
        count("*").alias("n_matched"),
        *[count_if(split == name).alias(f"n_{name}") for name in ("train", "test")],
    )

    attrition = (
        wells.rows.select("well_id")
        .union(get_stations_by_kind(catalog, WELLS).select("station_id"))
        .distinct()
    )
    for stage_df in (
        calendar_counts,
        retained_counts,
        locate(catalog, WELLS, settings.zone),
        matched_counts,
    ):
        attrition = attrition.join(stage_df, "well_id", "left")
    outcome = (
        when(col("n_calendar") == 0, "no_data")
        .when(col("n_recent") == 0, "too_old")
        .when(col("n_kept") == 0, "outage")
        .when(col("well_site").isNull(), "unlocated")
        .when(col("n_matched") == 0, "no_weather")
        .when(col("n_train") + col("n_test") == 0, "no_level")
        .when(col("n_train") == 0, "test_only")
        .when(col("n_test") == 0, "train_only")
        .otherwise("ready")
    )
    stage_counts = attrition.withColumns(
        {name: zeroifnull(name).cast("bigint") for name in _STAGE_COUNT_COLUMNS}
    )
    return stage_counts.select(
        "well_id", *_STAGE_COUNT_COLUMNS, outcome.alias("outcome")
    )
