"""CTEs and SQL fragments shared by the reference SQL modules."""

from collections.abc import Iterable

from phreatic.stations import WEATHER_VARIABLES


def render_each(
    template: str, names: Iterable[str] = WEATHER_VARIABLES, separator: str = ", "
) -> str:
    """Render ``template`` once per name, substituting the name for every ``@``, and join with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


TRAIN_FILTER = "ds BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'"
TEST_FILTER = "ds BETWEEN DATE '2025-01-01' AND DATE '2025-03-02'"
FINITE_TEMPLATE = "CASE WHEN isfinite(@) THEN @ END AS @"
FINITE_MEAN_TEMPLATE = "avg(@) FILTER (isfinite(@)) AS @"
CLEAN_LABEL_TEMPLATE = "replace(replace(replace(lower(strip_accents(@)), '-', ''), '  ', '_'), ' ', '_') AS clean_@"
CALENDAR_DAY_EXPR = (
    "unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY))::DATE AS ds"
)

STATIONS_CTE = """
stations AS (
    SELECT * FROM station_catalog
    WHERE entry_no IN (SELECT min(entry_no) FROM station_catalog GROUP BY station_type, station_id)
)"""

LOGGER_ROWS_CTE = r"""
logger_rows AS (
    SELECT *, fecha::DATE AS ds,
           CASE WHEN regexp_full_match(trim(nivel, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(TRY_CAST(nivel AS DOUBLE)) THEN TRY_CAST(nivel AS DOUBLE) END AS level
    FROM logger_readings
)"""

MANUAL_ROWS_CTE = r"""
manual_cells AS (
    SELECT *, nullif(trim(fecha, ' '), '') AS moment, nullif(trim(cota_text, ' '), '') AS height,
           replace(replace(height, '.', ''), ',', '.') AS plain_height
    FROM manual_readings
),
manual_rows AS (
    SELECT reading_id, well_id,
           CASE WHEN regexp_full_match(moment, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?')
                THEN TRY_CAST(left(moment, 10) AS DATE) END AS ds,
           CASE WHEN isfinite(nivel) THEN nivel END AS manual_level,
           CASE WHEN isfinite(cota_number) THEN cota_number
                WHEN regexp_full_match(plain_height, '[+-]?(\d+\.?\d*|\.\d+)')
                THEN TRY_CAST(plain_height AS DOUBLE) END AS reference_level,
           CASE WHEN moment IS NULL THEN 'no_date'
                WHEN ds IS NULL THEN 'bad_date'
                WHEN height IS NOT NULL AND reference_level IS NULL THEN 'bad_reference'
                ELSE 'ok' END AS status
    FROM manual_cells
)"""

WELL_DOWNLOAD_CTE = f"""{STATIONS_CTE}, {LOGGER_ROWS_CTE}, {MANUAL_ROWS_CTE},
by_hand AS (
    SELECT well_id, ds, avg(reference_level) AS reference_level, avg(manual_level) AS manual_level
    FROM manual_rows WHERE status = 'ok' GROUP BY ALL
),
by_logger AS (SELECT well_id, ds, avg(level) AS continue_level FROM logger_rows WHERE ds IS NOT NULL GROUP BY ALL),
well_download AS (
    SELECT well_id, ds, system, coalesce(subsystem, '') AS subsystem, reference_level, manual_level, continue_level
    FROM by_hand FULL JOIN by_logger USING (well_id, ds)
    JOIN stations ON station_type = 'wells' AND station_id = well_id
)"""

WEATHER_ROWS_CTE = f"""
cleaned_rows AS (
    SELECT *, {render_each(CLEAN_LABEL_TEMPLATE, ["sheet", "date_header", "value_header"])},
           replace(clean_sheet, 'meteorologia_', '') AS variable,
           coalesce(clean_date_header = 'fecha' AND clean_value_header = 'valor', false) AS usable
    FROM meteo_readings
),
weather_rows AS (
    SELECT meteo_id, variable, fecha::DATE AS ds, fecha, CASE WHEN isfinite(valor) THEN valor END AS value, received_at
    FROM cleaned_rows WHERE usable AND fecha IS NOT NULL
)"""

WEATHER_DOWNLOAD_CTE = f"""{STATIONS_CTE}, {WEATHER_ROWS_CTE},
weather_download AS (
    SELECT meteo_id, ds, system, {render_each("avg(value) FILTER (variable = '@') AS @")}
    FROM weather_rows JOIN stations ON station_type = 'meteo' AND station_id = meteo_id
    GROUP BY ALL
)"""

WELL_PANEL_CTE = f"""
well_means AS (
    SELECT well_id, ds, {render_each(FINITE_MEAN_TEMPLATE, ["manual_level", "continue_level"])}
    FROM well_days WHERE ds IS NOT NULL GROUP BY ALL
),
well_attributes AS (
    SELECT well_id, min(system) AS system, min(subsystem) AS subsystem,
           min(reference_level) FILTER (isfinite(reference_level)) AS reference_level
    FROM well_days JOIN (SELECT well_id, min(ds) AS ds FROM well_days GROUP BY ALL) USING (well_id, ds)
    GROUP BY ALL
),
well_panel AS (
    SELECT well_id, ds, system, subsystem, reference_level, manual_level, continue_level
    FROM (SELECT well_id, {CALENDAR_DAY_EXPR} FROM well_means GROUP BY well_id)
    JOIN well_attributes USING (well_id)
    LEFT JOIN well_means USING (well_id, ds)
),
levels AS (SELECT *, coalesce(manual_level, continue_level) AS level FROM well_panel),
recent AS (SELECT * FROM levels WHERE ds >= (SELECT max(ds) - 1826 FROM well_days))"""

WEATHER_PANEL_CTE = f"""
weather_means AS (SELECT meteo_id, ds, {render_each(FINITE_MEAN_TEMPLATE)} FROM meteo_days WHERE ds IS NOT NULL GROUP BY ALL),
weather AS (
    SELECT * FROM (SELECT meteo_id, {CALENDAR_DAY_EXPR} FROM weather_means GROUP BY meteo_id)
    LEFT JOIN weather_means USING (meteo_id, ds)
),
weather_long AS ({render_each("SELECT meteo_id, '@' AS variable, ds, @ AS value FROM weather", separator=" UNION ALL ")})"""


def build_gaps_cte(source_cte: str) -> str:
    """Build the ``gaps`` CTE, with one row per run of consecutive days with a null level in ``source_cte``."""
    return f"""
gaps AS (
    SELECT well_id, min(ds) AS gap_start, max(ds) AS gap_end, count(*) AS gap_length
    FROM (SELECT well_id, ds, ds - (row_number() OVER (PARTITION BY well_id ORDER BY ds))::INT AS island
          FROM {source_cte} WHERE level IS NULL)
    GROUP BY well_id, island
)"""


def build_linear_fill_expr(column: str, partition_key: str) -> str:
    """Build a SQL expression that linearly interpolates gaps in ``column`` and forward-fills trailing nulls."""
    over_prev = f"IGNORE NULLS) OVER (PARTITION BY {partition_key} ORDER BY ds ROWS UNBOUNDED PRECEDING)"
    over_next = f"IGNORE NULLS) OVER (PARTITION BY {partition_key} ORDER BY ds DESC ROWS UNBOUNDED PRECEDING)"
    value = f"last_value({column}"
    day = f"last_value(CASE WHEN {column} IS NOT NULL THEN ds END"
    weight = (
        f"(ds - {day} {over_prev}) / nullif({day} {over_next} - {day} {over_prev}, 0)"
    )
    return f"coalesce({value} {over_prev} + ({value} {over_next} - {value} {over_prev}) * {weight}, {value} {over_prev})"


FILLED_LEVELS_CTE = f"""{WELL_PANEL_CTE}, {build_gaps_cte("recent")},
trimmed AS (
    SELECT * FROM recent
    WHERE NOT EXISTS (SELECT 1 FROM gaps WHERE gaps.well_id = recent.well_id AND gap_length > 25 AND gap_end >= ds)
),
filled AS (SELECT well_id, ds, level AS observed, {build_linear_fill_expr("level", "well_id")} AS level FROM trimmed)"""
