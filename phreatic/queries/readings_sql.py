"""Reference SQL for the queries in ``phreatic.queries.readings``, except the approximate ones."""

from phreatic.queries.shared_sql import (
    LOGGER_ROWS_CTE,
    MANUAL_ROWS_CTE,
    WEATHER_DOWNLOAD_CTE,
    WEATHER_ROWS_CTE,
    WELL_DOWNLOAD_CTE,
)

PARSE_MANUAL_READINGS = f"WITH {MANUAL_ROWS_CTE} SELECT * FROM manual_rows"

LOGGER_DAILY_MEAN = f"""
WITH {LOGGER_ROWS_CTE}
SELECT well_id, ds, count(*) AS n_rows, count(level) AS n_valid, avg(level) AS continue_level
FROM logger_rows WHERE ds IS NOT NULL GROUP BY ALL
"""

LOGGER_REJECTS = f"""
WITH {LOGGER_ROWS_CTE}
SELECT well_id, fecha, nivel, received_at,
       CASE WHEN fecha IS NULL THEN 'no_date'
            WHEN coalesce(trim(nivel, ' '), '') = '' THEN 'blank'
            ELSE 'not_a_number' END AS reason
FROM logger_rows WHERE fecha IS NULL OR level IS NULL
"""

MERGE_LEVEL_SOURCES = f"WITH {WELL_DOWNLOAD_CTE} SELECT * FROM well_download"

WEATHER_SHEET_VARIABLES = f"""
WITH {WEATHER_ROWS_CTE}
SELECT meteo_id, sheet, date_header, value_header, clean_sheet AS label, variable, usable, count(*) AS n_rows
FROM cleaned_rows GROUP BY ALL
"""

WEATHER_DAILY_LONG = f"""
WITH {WEATHER_ROWS_CTE}
SELECT meteo_id, variable, ds, count(value) AS n_values, avg(value) AS value FROM weather_rows GROUP BY ALL
"""

ALIGN_WEATHER_VARIABLES = f"WITH {WEATHER_DOWNLOAD_CTE} SELECT * FROM weather_download"
