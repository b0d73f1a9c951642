"""Parse the sheets of published workbooks into validated daily rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_contains,
    array_except,
    array_intersect,
    avg,
    coalesce,
    col,
    collect_set,
    format_string,
    get,
    inline_outer,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from phreatic.frames import materialize_parquet
from phreatic.functions.cells import (
    cell_day,
    cell_locale_number,
    cell_number,
    header_position,
    is_filled,
)
from phreatic.functions.failures import FAILURE_TYPE, make_failure
from phreatic.functions.labels import clean_label, sheet_variable
from phreatic.stations import WEATHER_DATE_HEADER, WEATHER_VALUE_HEADER, WELL_LEVELS

# Sheet names and headers of a well workbook; they must match exactly.
MANUAL_SHEET = "Nivel Manual"
LOGGER_SHEET = "Nivel Continuo"
DATE_HEADER = "Fecha"
LEVEL_HEADER = "Nivel (msnm)"
HEIGHT_HEADER = "Cota Punto Referencia (msnm)"

VALIDATION_RESULT_SCHEMA = f"failure {FAILURE_TYPE}, n_days bigint, defect string, skipped_sheets array<string>, skipped_indexes array<int>"
# Defects that make a readable workbook invalid, in priority order. Only the first match is reported.
_DEFECT_TYPES = ["missing_header", "bad_date", "bad_number", "no_rows"]


@dataclass(frozen=True)
class ParsedWorkbooks:
    """Daily rows and validation results for a set of workbooks.

    ``verdicts`` has one row per workbook with ``failure`` (null if valid), ``n_days``, ``defect`` (set if invalid),
    ``skipped_sheets`` and ``skipped_indexes``. ``days`` also includes rows parsed from failed workbooks, so join it
    to the ``verdicts`` rows with no failure before using it.
    """

    days: DataFrame
    verdicts: DataFrame


def _with_clean_headers(sheets: DataFrame) -> DataFrame:
    return sheets.withColumn("labels", transform("headers", clean_label))


def classify_sheets(sheets: DataFrame) -> DataFrame:
    """Add each sheet's normalised headers as ``labels`` and its type as ``kind``.

    The kinds are ``manual``, ``logger``, ``broken`` (a well sheet missing a required header), ``weather``
    and ``ignored``.
    """

    def contains_all(column: str, *names: str) -> Column:
        return size(array_except(lit(list(names)), column)) == 0

    is_manual = col("sheet") == MANUAL_SHEET
    is_logger = col("sheet") == LOGGER_SHEET
    kind = (
        when(
            is_manual
            & contains_all("headers", DATE_HEADER, LEVEL_HEADER, HEIGHT_HEADER),
            "manual",
        )
        .when(is_logger & contains_all("headers", DATE_HEADER, LEVEL_HEADER), "logger")
        .when(is_manual | is_logger, "broken")
        .when(
            contains_all("labels", WEATHER_DATE_HEADER, WEATHER_VALUE_HEADER), "weather"
        )
        .otherwise("ignored")
    )
    return _with_clean_headers(sheets).withColumn("kind", kind)


def summarise_sheets(sheets: DataFrame, key: str) -> DataFrame:
    """Return one row per sheet of each readable workbook, with its ``headers``, ``n_rows`` and ``kind``."""
    row_counts = (
        sheets.filter(col("error").isNull())
        .groupBy(key, "sheet_index", "sheet", "headers")
        .agg(F.sum(size("rows")).alias("n_rows"))
    )
    return classify_sheets(row_counts).select(
        key,
        "sheet_index",
        "sheet",
        array_compact("headers").alias("headers"),
        "n_rows",
        "kind",
    )


def get_read_failure(sheets: DataFrame) -> Column:
    """Return a scanned file's download ``failure``, falling back to its read error, or null if it has neither."""
    read_failure = when(
        col("error").isNotNull(), make_failure("unreadable", col("error"))
    )
    return (
        coalesce("failure", read_failure)
        if "failure" in sheets.columns
        else read_failure
    )


def parse_well_workbooks(sheets: DataFrame, key: str) -> ParsedWorkbooks:
    """Parse well workbooks into daily ``reference_level``, ``manual_level`` and ``continue_level`` values.

    Only one of the two well sheets is required. A missing header or an unparsable cell fails the whole workbook.
    """
    is_manual = col("kind") == "manual"
    is_data_sheet = is_manual | (col("kind") == "logger")
    is_broken = col("kind") == "broken"
    header_failure = make_failure(
        "invalid", format_string("sheet '%s' lacks a required header", "sheet")
    )
    rows = extract_row_cells(
        classify_sheets(sheets),
        is_data_sheet,
        {
            "date": header_position(col("headers"), DATE_HEADER),
            "level": header_position(col("headers"), LEVEL_HEADER),
            "height": when(is_manual, header_position(col("headers"), HEIGHT_HEADER)),
        },
    ).withColumns(
        {
            "ds": cell_day(col("date_cell"), col("epoch")),
            "level": cell_number(col("level_cell")),
            "reference_level": cell_locale_number(col("height_cell")),
        }
    )
    readings = rows.withColumns(
        {
            "manual_level": when(is_manual, col("level")),
            "continue_level": when(~is_manual, col("level")),
            "skipped": _mark_skipped_sheet(is_data_sheet | is_broken),
            "defect": when(is_broken, "missing_header")
            .when(_is_unparsable("date", "ds"), "bad_date")
            .when(
                _is_unparsable("level", "level")
                | _is_unparsable("height", "reference_level"),
                "bad_number",
            ),
            "failure": coalesce(
                get_read_failure(sheets),
                when(is_broken, header_failure),
                _parse_failure("date", "ds"),
                _parse_failure("level", "level"),
                _parse_failure("height", "reference_level"),
            ),
        }
    )
    return _aggregate_readings(readings, key, [], WELL_LEVELS)


def parse_weather_workbooks(sheets: DataFrame, key: str) -> ParsedWorkbooks:
    """Parse weather workbooks into the daily mean ``value`` of each sheet's ``variable``.

    Sheets without the date and value headers are skipped. An unparsable cell fails the whole workbook.
    """
    is_data_sheet = array_contains("labels", WEATHER_DATE_HEADER) & array_contains(
        "labels", WEATHER_VALUE_HEADER
    )
    rows = extract_row_cells(
        _with_clean_headers(sheets).withColumn(
            "variable", sheet_variable(col("sheet"))
        ),
        is_data_sheet,
        {
            "date": header_position(col("labels"), WEATHER_DATE_HEADER),
            "value": header_position(col("labels"), WEATHER_VALUE_HEADER),
        },
    ).withColumns(
        {
            "ds": cell_day(col("date_cell"), col("epoch")),
            "value": cell_number(col("value_cell")),
        }
    )
    readings = rows.withColumns(
        {
            "skipped": _mark_skipped_sheet(is_data_sheet),
            "defect": when(_is_unparsable("date", "ds"), "bad_date").when(
                _is_unparsable("value", "value"), "bad_number"
            ),
            "failure": coalesce(
                get_read_failure(sheets),
                _parse_failure("date", "ds"),
                _parse_failure("value", "value"),
            ),
        }
    )
    return _aggregate_readings(readings, key, ["variable"], ["value"])


def extract_row_cells(
    sheets: DataFrame, is_data_sheet: Column, positions: dict[str, Column]
) -> DataFrame:
    """Explode data sheets into rows with one ``<name>_cell`` per position; other sheets yield one empty row.

    Positions are evaluated once per block of rows, before the block is exploded. A position of 0 or null
    yields a blank cell.
    """
    with_positions = sheets.withColumns(
        {f"{name}_position": position for name, position in positions.items()}
    )
    rows = with_positions.select("*", inline_outer(when(is_data_sheet, col("rows"))))
    return rows.withColumns(
        {
            f"{name}_cell": try_element_at("cells", f"{name}_position")
            for name in positions
        }
    )


def _mark_skipped_sheet(is_recognised: Column) -> Column:
    return when(
        col("sheet").isNotNull() & ~is_recognised.eqNullSafe(True),
        struct("sheet_index", "sheet"),
    )


def _is_unparsable(name: str, parsed_column: str) -> Column:
    return col(parsed_column).isNull() & is_filled(col(f"{name}_cell"))


def _parse_failure(name: str, parsed_column: str) -> Column:
    reason = format_string(f"sheet '%s' holds a {name} that cannot be parsed", "sheet")
    return when(_is_unparsable(name, parsed_column), make_failure("invalid", reason))


def _aggregate_readings(
    readings: DataFrame, key: str, dimensions: Sequence[str], measures: Sequence[str]
) -> ParsedWorkbooks:
    """Aggregate readings to daily means in a single pass, keeping failures and skipped sheets as grouping keys."""
    grouped = readings.groupBy(key, "ds", *dimensions, "failure", "defect", "skipped")
    daily_means = materialize_parquet(
        grouped.agg(*[avg(name).alias(name) for name in measures])
    )
    n_days = size(collect_set("ds")).cast("bigint")
    defects = array_append(collect_set("defect"), when(n_days == 0, "no_rows"))
    skipped = sort_array(collect_set("skipped"))
    validation_results = daily_means.groupBy(key).agg(
        coalesce(
            F.min("failure"), when(n_days == 0, make_failure("invalid", "no dated row"))
        ).alias("failure"),
        n_days.alias("n_days"),
        get(array_intersect(lit(_DEFECT_TYPES), defects), 0).alias("defect"),
        skipped["sheet"].alias("skipped_sheets"),
        skipped["sheet_index"].alias("skipped_indexes"),
    )
    return ParsedWorkbooks(
        daily_means.filter(col("ds").isNotNull()).drop("failure", "defect", "skipped"),
        validation_results,
    )
