"""Parse, validate and consolidate staged per-station workbooks, whose measurement columns vary by file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    exists,
    inline,
    struct,
    transform,
    try_element_at,
    when,
)

from phreatic.frames import spread
from phreatic.functions.cells import (
    cell_day,
    cell_number,
    cell_text,
    header_position,
    is_filled,
)
from phreatic.operators.panel import fill_calendar
from phreatic.operators.sheets import extract_row_cells
from phreatic.sources.workbooks import scan_sheets
from phreatic.stations import STATION_KINDS

# Any column not listed here is treated as a variable.
_METADATA_COLUMNS = ["ds", "system", "subsystem", *(kind.key for kind in STATION_KINDS)]


def parse_staged_files(files: DataFrame) -> DataFrame:
    """Parse the first sheet of each ``(file_path, body)`` into typed rows.

    Every file yields at least one row, so that files with no data can also be reported. Only
    ``wells/*.xlsx`` and ``meteo/*.xlsx`` have a ``station_type``; no other file is opened.
    """
    path = col("file_path")
    station_type = coalesce(
        *[
            when(path.startswith(f"{kind.name}/") & path.endswith(".xlsx"), kind.name)
            for kind in STATION_KINDS
        ]
    )
    candidates = files.select(
        "file_path",
        station_type.alias("station_type"),
        when(station_type.isNotNull(), col("body")).alias("body"),
    )
    id_position = coalesce(
        *[
            when(
                col("station_type") == kind.name,
                header_position(col("headers"), kind.key),
            )
            for kind in STATION_KINDS
        ]
    )
    blocks = scan_sheets(candidates, "file_path").filter(
        col("error").isNotNull() | (col("sheet_index") == 0)
    )
    positions = {
        name: header_position(col("headers"), name)
        for name in ("ds", "system", "reference_level")
    }
    layout_columns = {"variables": _variable_columns(), "has_ds": positions["ds"] > 0}
    rows = extract_row_cells(
        blocks.withColumns(layout_columns),
        col("has_ds"),
        {**positions, "id": id_position},
    )

    def parse_measurement(variable: Column) -> Column:
        cell = try_element_at("cells", variable["position"])
        return struct(
            variable["name"].alias("variable"),
            cell_number(cell).alias("value"),
            is_filled(cell).alias("is_filled"),
        )

    return rows.select(
        "file_path",
        "station_type",
        "error",
        "has_ds",
        "row_no",
        is_filled(col("ds_cell")).alias("has_date"),
        cell_day(col("ds_cell"), col("epoch")).alias("ds"),
        cell_text(col("id_cell")).alias("station_id"),
        cell_text(col("system_cell")).alias("system"),
        cell_number(col("reference_level_cell")).alias("reference_level"),
        transform("variables", parse_measurement).alias("measurements"),
    )


def _variable_columns() -> Column:
    columns = transform(
        "headers",
        lambda name, index: struct(name.alias("name"), (index + 1).alias("position")),
    )
    return F.filter(columns, lambda column: ~column["name"].isin(_METADATA_COLUMNS))


def validate_staged_files(rows: DataFrame) -> DataFrame:
    """Validate the output of ``parse_staged_files`` and return one row per file with its ``status``.

    Files that are ``ok`` also get ``n_rows``, ``first_day``, ``last_day`` and, from their earliest
    row, ``station_id``, ``system`` and ``reference_level``.
    """
    is_dated = col("ds").isNotNull()
    has_bad_number = exists(
        "measurements",
        lambda measurement: measurement["is_filled"] & measurement["value"].isNull(),
    )
    earliest = F.min(
        when(
            is_dated, struct("ds", "row_no", "station_id", "system", "reference_level")
        )
    )
    # Compute the flag first: the aggregation sorts its input, which is much smaller without the measurements.
    flagged = rows.withColumn(
        "has_bad_cell", when(is_dated, has_bad_number).otherwise(col("has_date"))
    )
    file_stats = flagged.groupBy("file_path", "station_type", "error", "has_ds").agg(
        bool_or("has_bad_cell").alias("has_bad_cell"),
        count("ds").alias("n_rows"),
        F.max("ds").alias("last_day"),
        earliest.alias("earliest"),
    )
    status = (
        when(col("station_type").isNull(), "ignored")
        .when(col("error").isNotNull(), "unreadable")
        .when(~col("has_ds"), "no_ds")
        .when(col("has_bad_cell"), "bad_cell")
        .when(col("n_rows") == 0, "empty")
        .when(col("earliest.station_id").isNull(), "no_id")
        .otherwise("ok")
    )
    column_mapping = {
        "n_rows": "n_rows",
        "first_day": "earliest.ds",
        "last_day": "last_day",
        "station_type": "station_type",
        "station_id": "earliest.station_id",
        "system": "earliest.system",
        "reference_level": "earliest.reference_level",
    }
    summary_columns = [
        when(col("status") == "ok", col(source)).alias(name)
        for name, source in column_mapping.items()
    ]
    return file_stats.withColumn("status", status).select(
        "file_path", "status", *summary_columns
    )


def consolidate_staged(rows: DataFrame, validation_results: DataFrame) -> DataFrame:
    """Return the daily mean ``value`` per valid file, variable and calendar day.

    The earliest row's reference level is used for all days. Measurements are counted eagerly to choose the partition
    count, then shuffled once by file. The gap-filled calendars need no further shuffle or sort.
    """
    values = rows.filter(col("ds").isNotNull()).select(
        "file_path", "ds", inline("measurements")
    )
    by_file = spread(values, "file_path", n_rows=values.count())
    daily_means = by_file.groupBy("file_path", "variable", "ds").agg(
        avg("value").alias("value")
    )
    value = when(
        col("variable") == "reference_level", col("reference_level")
    ).otherwise(col("value"))
    return (
        fill_calendar(daily_means, "file_path", "variable")
        .join(
            validation_results.filter(col("status") == "ok").hint("shuffle_hash"),
            "file_path",
        )
        .select(
            "file_path",
            "ds",
            "variable",
            "station_type",
            "station_id",
            "system",
            value.alias("value"),
        )
    )
