"""Reference SQL for the queries in ``phreatic.queries.stores``."""

from phreatic.queries.shared_sql import (
    CALENDAR_DAY_EXPR,
    FINITE_TEMPLATE,
    WEATHER_DOWNLOAD_CTE,
    WEATHER_PANEL_CTE,
    WELL_DOWNLOAD_CTE,
    WELL_PANEL_CTE,
    render_each,
)
from phreatic.stations import WELL_LEVELS

CONSOLIDATE_WELLS = f"WITH {WELL_PANEL_CTE} SELECT * FROM well_panel"

CONSOLIDATE_WEATHER = f"""
WITH {WEATHER_PANEL_CTE},
systems AS (
    SELECT meteo_id, min(system) AS system
    FROM meteo_days JOIN (SELECT meteo_id, min(ds) AS ds FROM meteo_days GROUP BY ALL) USING (meteo_id, ds)
    GROUP BY ALL
)
SELECT meteo_id, ds, system, {render_each("@")} FROM weather JOIN systems USING (meteo_id)
"""

CONSOLIDATE_INCREMENTAL = f"""
WITH {WELL_PANEL_CTE}, {WELL_DOWNLOAD_CTE},
new_attributes AS (
    SELECT well_id, system, subsystem, reference_level FROM well_download
    QUALIFY ds = min(ds) OVER (PARTITION BY well_id)
)
SELECT *, false AS refreshed FROM well_panel WHERE well_id NOT IN (SELECT well_id FROM well_download)
UNION ALL
SELECT well_id, ds, system, subsystem, reference_level, manual_level, continue_level, true
FROM (SELECT well_id, {CALENDAR_DAY_EXPR} FROM well_download GROUP BY well_id)
JOIN new_attributes USING (well_id)
LEFT JOIN (SELECT well_id, ds, manual_level, continue_level FROM well_download) USING (well_id, ds)
"""

REFRESH_WELL_STORE = f"""
WITH {WELL_DOWNLOAD_CTE}
SELECT *, true AS refreshed FROM well_download
UNION ALL
SELECT well_id, ds, system, subsystem, {render_each(FINITE_TEMPLATE, WELL_LEVELS)}, false
FROM well_days WHERE well_id NOT IN (SELECT well_id FROM well_download)
"""

REFRESH_WEATHER_STORE = f"""
WITH {WEATHER_DOWNLOAD_CTE}
SELECT *, true AS refreshed FROM weather_download
UNION ALL
SELECT meteo_id, ds, system, {render_each(FINITE_TEMPLATE)}, false
FROM meteo_days WHERE meteo_id NOT IN (SELECT meteo_id FROM weather_download)
"""

REFRESH_CHANGES = f"""
WITH {WELL_PANEL_CTE}, {WELL_DOWNLOAD_CTE}
SELECT well_id,
       count(*) FILTER (old_level IS NULL AND new_level IS NOT NULL) AS n_added,
       count(*) FILTER (old_level IS NOT NULL AND new_level IS NULL) AS n_removed,
       count(*) FILTER (old_level IS NOT NULL AND new_level IS NOT NULL) AS n_kept,
       avg(new_level - old_level) AS mean_change, max(abs(new_level - old_level)) AS max_abs_change
FROM (SELECT well_id, ds, level AS old_level FROM levels)
FULL JOIN (SELECT well_id, ds, coalesce(manual_level, continue_level) AS new_level FROM well_download)
    USING (well_id, ds)
WHERE well_id IN (SELECT well_id FROM well_download)
GROUP BY well_id
"""

STACK_STATION_FEEDS = f"""
SELECT 'wells' AS station_type, well_id AS station_id, ds, system, subsystem, {render_each(FINITE_TEMPLATE, WELL_LEVELS)} FROM well_days
UNION ALL BY NAME
SELECT 'meteo' AS station_type, meteo_id AS station_id, ds, system, {render_each(FINITE_TEMPLATE)} FROM meteo_days
"""

EXPORT_STATION_WORKBOOKS = f"""
SELECT station_type, station_id, ds,
       rank() OVER (PARTITION BY station_type, station_id ORDER BY ds NULLS LAST) AS day_pos,
       {render_each("nullif(@, '') AS @", ["system", "subsystem"])}, {render_each("@", WELL_LEVELS)}, {render_each("@")}
FROM ({STACK_STATION_FEEDS})
"""
