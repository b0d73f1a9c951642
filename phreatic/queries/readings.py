"""Queries on raw logger, manual and weather readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from phreatic.operators import readings
from phreatic.operators.catalog import enrich_with_catalog
from phreatic.operators.panel import to_wide
from phreatic.operators.sketches import (
    estimate_level_quantiles,
    estimate_monthly_coverage,
)
from phreatic.session import new_scratch_path
from phreatic.sources.tables import read_table, write_table, write_tables
from phreatic.stations import WEATHER, WELLS


def parse_manual_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the dates and levels of manual readings; non-``ok`` rows are also quarantined with their raw values."""
    raw = read_table(spark, data_dir, "manual_readings")
    validated = readings.validate_manual_rows(raw)
    invalid_rows = validated.filter(col("status") != "ok").select(
        *raw.columns, "status"
    )
    write_table(
        invalid_rows, output_dir or new_scratch_path(spark), "manual_quarantine"
    )
    return validated.select(
        "reading_id", "well_id", "ds", "manual_level", "reference_level", "status"
    )


def logger_daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean logger level per well and day."""
    return readings.aggregate_logger_daily(
        read_table(spark, data_dir, "logger_readings")
    )


def logger_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the parsed valid logger rows, quarantine the rest with a reason, and return the quarantined rows."""
    raw = read_table(spark, data_dir, "logger_readings")
    tables = {
        "logger_levels": readings.get_valid_logger_rows(raw),
        "logger_quarantine": readings.get_rejected_logger_rows(raw),
    }
    return write_tables(tables, output_dir or new_scratch_path(spark))[
        "logger_quarantine"
    ]


def merge_level_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine daily manual and logger levels for the wells in the catalog, enriched with catalog attributes."""
    daily_levels = readings.well_days(
        read_table(spark, data_dir, "manual_readings"),
        read_table(spark, data_dir, "logger_readings"),
    )
    return enrich_with_catalog(
        daily_levels, read_table(spark, data_dir, "station_catalog"), WELLS
    )


def weather_sheet_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each station's weather sheets to variable names and flag whether their headers are valid."""
    return readings.classify_weather_sheets(
        read_table(spark, data_dir, "meteo_readings")
    )


def weather_daily_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily means of every reported weather variable, in long format."""
    return readings.aggregate_weather_daily(
        read_table(spark, data_dir, "meteo_readings")
    )


def align_weather_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot daily means to one column per standard variable for the weather stations in the catalog."""
    weather_readings = readings.extract_weather_readings(
        read_table(spark, data_dir, "meteo_readings")
    )
    daily_means = to_wide(weather_readings, ["meteo_id", "ds"], WEATHER.measures)
    return enrich_with_catalog(
        daily_means, read_table(spark, data_dir, "station_catalog"), WEATHER
    )


def approx_level_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each well's raw logger levels, to help detect outliers."""
    return estimate_level_quantiles(
        read_table(spark, data_dir, "logger_readings"),
        {"p01": 0.01, "p50": 0.5, "p99": 0.99},
    )


def approx_network_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly counts of reporting wells, covered well-days and distinct logger readings."""
    return estimate_monthly_coverage(read_table(spark, data_dir, "logger_readings"))
