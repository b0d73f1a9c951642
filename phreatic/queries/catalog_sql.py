"""Reference SQL for the queries in ``phreatic.queries.catalog``."""

from phreatic.queries.shared_sql import FINITE_TEMPLATE, STATIONS_CTE, render_each
from phreatic.stations import WELL_LEVELS

CATALOG_VALIDATION = """
WITH problems AS (
    SELECT entry_no, 'repeated' AS problem FROM station_catalog
    QUALIFY row_number() OVER (PARTITION BY station_type, station_id ORDER BY entry_no) > 1
    UNION ALL SELECT entry_no, 'no_url' FROM station_catalog WHERE coalesce(trim(url, ' '), '') = ''
    UNION ALL SELECT entry_no, 'no_system' FROM station_catalog WHERE coalesce(trim(system, ' '), '') = ''
    UNION ALL SELECT entry_no, 'no_coordinates' FROM station_catalog
    WHERE NOT coalesce(isfinite(utm_east) AND isfinite(utm_north), false)
    UNION ALL SELECT entry_no, 'out_of_range' FROM station_catalog
    WHERE isfinite(utm_east) AND isfinite(utm_north)
      AND NOT (utm_east BETWEEN 100000 AND 900000 AND utm_north BETWEEN 1000000 AND 10000000)
)
SELECT entry_no, problem, station_type, station_id FROM problems JOIN station_catalog USING (entry_no)
"""

STALE_STATIONS = f"""
WITH {STATIONS_CTE}
SELECT station_type, station_id, url, created_at::DATE AS landed_on, (DATE '2025-04-01' - landed_on)::INT AS age_days
FROM stations LEFT JOIN landing_manifest ON file_path = station_type || '/' || station_id || '.xlsx'
WHERE age_days IS NULL OR age_days > 15
"""

STATION_RECONCILIATION = """
WITH entries AS (SELECT station_type, station_id, count(*) AS n_entries FROM station_catalog GROUP BY ALL),
files AS (
    SELECT left(file_path, 5) AS station_type, file_path[7:-6] AS station_id, true AS has_file
    FROM landing_manifest WHERE file_path LIKE 'wells/%.xlsx' OR file_path LIKE 'meteo/%.xlsx'
),
landed AS (
    SELECT station_type, station_id, count(*) AS n_rows, count(DISTINCT ds) AS n_days, max(ds) AS last_day
    FROM (SELECT 'wells' AS station_type, well_id AS station_id, ds FROM well_days
          UNION ALL SELECT 'meteo', meteo_id, ds FROM meteo_days)
    GROUP BY ALL
)
SELECT station_type, station_id, coalesce(n_entries, 0) AS n_entries, coalesce(has_file, false) AS has_file,
       coalesce(n_rows, 0) AS n_rows, coalesce(n_days, 0) AS n_days, last_day
FROM entries FULL JOIN files USING (station_type, station_id) FULL JOIN landed USING (station_type, station_id)
"""

SELECT_STATIONS = f"""
WITH {STATIONS_CTE}
SELECT well_id, ds, system, {render_each(FINITE_TEMPLATE, WELL_LEVELS)} FROM well_days
WHERE well_id IN (
    SELECT station_id FROM stations WHERE station_type = 'wells' AND system IN ('Cuenca Orvalia', 'Vega Ñarupe')
)
"""
