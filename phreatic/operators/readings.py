"""Parse, validate and aggregate raw logger, manual and weather readings into daily means.

Logger and manual validation supports both streaming and batch DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, to_date, when

from phreatic.frames import materialize_parquet, with_columns_no_pushdown
from phreatic.functions.labels import clean_label, sheet_variable
from phreatic.functions.parsing import (
    finite_or_null,
    has_text,
    parse_day,
    parse_locale_number,
    parse_number,
)
from phreatic.operators.panel import compute_daily_means
from phreatic.stations import WEATHER_DATE_HEADER, WEATHER_VALUE_HEADER, WELL_LEVELS

_SHEET_HEADER_COLUMNS = ["sheet", "date_header", "value_header"]


def validate_logger_rows(df: DataFrame) -> DataFrame:
    """Add each logger row's date ``ds``, numeric ``level`` and rejection ``reason`` (null if valid)."""
    reason = (
        when(col("fecha").isNull(), "no_date")
        .when(~has_text(col("nivel")), "blank")
        .when(col("level").isNull(), "not_a_number")
    )
    parsed_df = with_columns_no_pushdown(df, level=parse_number(col("nivel")))
    return parsed_df.withColumns({"ds": to_date("fecha"), "reason": reason})


def get_valid_logger_rows(df: DataFrame) -> DataFrame:
    """Return the logger rows that have both a date and a numeric ``level``."""
    return (
        validate_logger_rows(df).filter(col("reason").isNull()).drop("nivel", "reason")
    )


def get_rejected_logger_rows(df: DataFrame) -> DataFrame:
    """Return the logger rows that fail validation, with their original columns and the rejection ``reason``."""
    return (
        validate_logger_rows(df)
        .filter(col("reason").isNotNull())
        .select(*df.columns, "reason")
    )


def aggregate_logger_daily(df: DataFrame) -> DataFrame:
    """Compute the row count, valid row count and mean level per well and day."""
    return (
        validate_logger_rows(df.filter(col("fecha").isNotNull()))
        .groupBy("well_id", "ds")
        .agg(
            count("*").alias("n_rows"),
            count("level").alias("n_valid"),
            avg("level").alias("continue_level"),
        )
    )


def validate_manual_rows(df: DataFrame) -> DataFrame:
    """Add each manual reading's ``ds``, ``manual_level``, ``reference_level`` and ``status``."""
    status = (
        when(~has_text(col("fecha")), "no_date")
        .when(col("ds").isNull(), "bad_date")
        .when(
            has_text(col("cota_text")) & col("reference_level").isNull(),
            "bad_reference",
        )
        .otherwise("ok")
    )
    parsed_df = with_columns_no_pushdown(
        df,
        ds=parse_day(col("fecha")),
        manual_level=finite_or_null("nivel"),
        reference_level=coalesce(
            finite_or_null("cota_number"), parse_locale_number(col("cota_text"))
        ),
    )
    return parsed_df.withColumn("status", status)


def well_days(manual_df: DataFrame, logger_df: DataFrame) -> DataFrame:
    """Compute daily means of the valid manual readings and the logger readings, as separate columns.

    Unioning the two sources replaces a full outer join with a single aggregation.
    """
    valid_manual_df = validate_manual_rows(manual_df).filter(col("status") == "ok")
    union_df = valid_manual_df.select(
        "well_id", "ds", "reference_level", "manual_level"
    ).unionByName(
        validate_logger_rows(logger_df).select(
            "well_id", "ds", col("level").alias("continue_level")
        ),
        allowMissingColumns=True,
    )
    return compute_daily_means(union_df, "well_id", WELL_LEVELS)


def _has_weather_headers() -> Column:
    has_date = clean_label(col("date_header")).eqNullSafe(WEATHER_DATE_HEADER)
    return has_date & clean_label(col("value_header")).eqNullSafe(WEATHER_VALUE_HEADER)


def classify_weather_sheets(df: DataFrame) -> DataFrame:
    """Return each station's distinct sheets, with their ``label``, ``variable`` and ``usable`` flag."""
    return df.groupBy("meteo_id", *_SHEET_HEADER_COLUMNS).agg(
        clean_label(col("sheet")).alias("label"),
        sheet_variable(col("sheet")).alias("variable"),
        _has_weather_headers().alias("usable"),
        count("*").alias("n_rows"),
    )


def extract_weather_readings(df: DataFrame) -> DataFrame:
    """Return the dated rows of usable sheets, with their ``variable``, date ``ds`` and finite ``value``.

    Normalising names costs far more than a lookup, so each distinct sheet and header combination is normalised once.
    """
    lookup_df = df.groupBy(*_SHEET_HEADER_COLUMNS).agg(
        when(_has_weather_headers(), sheet_variable(col("sheet"))).alias("variable")
    )
    usable_df = df.filter(col("fecha").isNotNull()).join(
        materialize_parquet(lookup_df).dropna(), _SHEET_HEADER_COLUMNS
    )
    return usable_df.select(
        "meteo_id",
        "variable",
        to_date("fecha").alias("ds"),
        "fecha",
        finite_or_null("valor").alias("value"),
        "received_at",
    )


def aggregate_weather_daily(df: DataFrame) -> DataFrame:
    """Compute the value count and mean per station, variable and day; any variable is accepted."""
    grouped = extract_weather_readings(df).groupBy("meteo_id", "variable", "ds")
    return grouped.agg(count("value").alias("n_values"), avg("value").alias("value"))
