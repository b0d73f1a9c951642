"""Preparation from sources with no predefined list of weather variables: raw sheets and per-station workbooks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_set,
    concat,
    inline,
    lit,
    map_entries,
    struct,
    when,
)

from phreatic.frames import materialize_parquet
from phreatic.functions.calendar import split_label
from phreatic.operators.readings import aggregate_weather_daily
from phreatic.operators.series import explode_series
from phreatic.operators.sparse import pivot_with_sparse_map
from phreatic.operators.tiling import fan_out_join
from phreatic.plans.consolidation import (
    consolidate_files,
    publish_consolidated,
    publish_staged,
)
from phreatic.plans.features import prepare_features, publish_split
from phreatic.plans.weather import WeatherBranch
from phreatic.plans.wells import WellPipeline
from phreatic.session import run_in_parallel
from phreatic.settings import PreparationSettings
from phreatic.sources.tables import open_table, write_table, write_tables
from phreatic.stations import OTHER_VARIABLES, WEATHER, WELLS


def prepare_from_sheets(
    catalog: DataFrame,
    well_rows: DataFrame,
    readings: DataFrame,
    folder: str,
    settings: PreparationSettings,
) -> DataFrame:
    """Write ``meteo_data`` and the feature tables with every variable found in the raw weather ``readings``.

    Returns one row per well, day and variable that has a training value at the well's station, with the prepared
    ``history`` on training days and the ``forecast`` on test days.
    """
    kind = settings.kinds[1]
    daily_weather = materialize_parquet(
        pivot_with_sparse_map(
            aggregate_weather_daily(readings), ["meteo_id", "ds"], kind.measures
        )
    )
    weather_rows = publish_consolidated(
        daily_weather.withColumn("system", lit(None).cast("string")), kind, folder
    )
    tables = prepare_features(catalog, well_rows, weather_rows, folder, settings)

    # The map holds only a station's own variables, but columns exist for every station and so need filtering.
    forecast_log, assignment = (
        open_table(daily_weather.sparkSession, folder, name)
        for name in ("forecast_log", "station_assignment")
    )
    trained_variable = when(
        (col("n_train") > 0) & col("variable").isin(tables.variables), col("variable")
    )
    station_variables = forecast_log.groupBy("meteo_id").agg(
        collect_set(trained_variable).alias("_trained")
    )
    well_variables = fan_out_join(
        station_variables,
        assignment.select("well_id", "meteo_id"),
        "meteo_id",
        "well_id",
    )
    rows = tables.train.union(tables.test).join(
        well_variables.select("well_id", "_trained"), "well_id"
    )
    column_entries = array(
        *[
            struct(lit(name).alias("key"), col(name).alias("value"))
            for name in tables.variables
        ]
    )
    entries = F.filter(
        column_entries, lambda entry: array_contains("_trained", entry["key"])
    )
    if OTHER_VARIABLES in rows.columns:
        entries = concat(entries, map_entries(OTHER_VARIABLES))
    return rows.select("*", inline(entries).alias("variable", "value")).select(
        "well_id",
        "ds",
        "variable",
        "split",
        "meteo_id",
        "level",
        when(col("split") == "train", col("value")).alias("history"),
        when(col("split") == "test", col("value")).alias("forecast"),
    )


def prepare_from_files(
    files: DataFrame, folder: str, settings: PreparationSettings
) -> DataFrame:
    """Consolidate and prepare per-station workbooks, and write ``prepared_series``, ``train`` and ``test``.

    These stations have no catalog, so wells are not joined to weather. Returns ``prepared_series``, with one row per
    station, day and variable in its files: the ``observed`` daily mean, the prepared ``value`` and ``was_imputed``.
    """
    staged = consolidate_files(files, folder)
    is_weather = col("station_type") == WEATHER.name
    well_rows, weather_rows = publish_staged(staged, folder)
    wells = WellPipeline(well_rows, settings)
    weather = WeatherBranch(weather_rows, settings)
    well_log, reports = run_in_parallel(
        files.sparkSession, wells.imputation_log, weather.reports
    )
    write_tables({"well_imputation_log": well_log, **reports}, folder)

    join_keys = ["meteo_id", "variable"]
    source_variables = (
        staged.filter(is_weather)
        .select(col("station_id").alias("meteo_id"), "variable")
        .distinct()
    )
    observed = concat("observed", "held_out").alias("observed")
    unsmoothed = weather.imputed.select(
        *join_keys, observed, col("values").alias("filled")
    ).join(source_variables, join_keys)
    weather_series = weather.series().join(unsmoothed, join_keys)

    def to_daily_rows(
        series: DataFrame, station_type: str, id_column: str
    ) -> DataFrame:
        array_columns = {"observed": "observed", "value": "values", "filled": "filled"}
        return explode_series(
            series, [id_column, "variable"], "first_day", **array_columns
        ).select(
            lit(station_type).alias("station_type"),
            col(id_column).alias("station_id"),
            "ds",
            "variable",
            split_label(col("ds"), settings).alias("split"),
            "observed",
            "value",
            (col("observed").isNull() & col("filled").isNotNull()).alias("was_imputed"),
        )

    levels = to_daily_rows(
        wells.imputed.withColumn("filled", col("values")), WELLS.name, WELLS.key
    )
    prepared = write_table(
        levels.union(to_daily_rows(weather_series, WEATHER.name, WEATHER.key)),
        folder,
        "prepared_series",
    )
    publish_split(prepared, folder)
    return prepared
