"""Reference SQL for the queries in ``phreatic.queries.spatial``, using brute-force pairwise distances."""

from phreatic.queries.shared_sql import (
    STATIONS_CTE,
    WEATHER_PANEL_CTE,
    WELL_PANEL_CTE,
    render_each,
)

_POINTS_CTE = """
on_grid AS (
    SELECT *, 1 / (2 * 298.257223563e0 - 1) AS n, 0.9996e0 * 6378137 / (1 + n) * (1 + n ** 2 / 4 + n ** 4 / 64) AS unit,
           CASE WHEN utm_east BETWEEN 100000 AND 900000 AND utm_north BETWEEN 1000000 AND 10000000
                THEN (utm_north - 10000000) / unit END AS xi,
           CASE WHEN xi IS NOT NULL THEN (utm_east - 500000) / unit END AS eta,
           [n / 2 - 2 * n ** 2 / 3 + 37 * n ** 3 / 96 - n ** 4 / 360,
            n ** 2 / 48 + n ** 3 / 15 - 437 * n ** 4 / 1440,
            17 * n ** 3 / 480 - 37 * n ** 4 / 840,
            4397 * n ** 4 / 161280] AS beta
    FROM station_catalog
),
on_sphere AS (
    SELECT *, xi - list_sum([beta[j] * sin(2 * j * xi) * cosh(2 * j * eta) FOR j IN [1, 2, 3, 4]]) AS up,
           eta - list_sum([beta[j] * cos(2 * j * xi) * sinh(2 * j * eta) FOR j IN [1, 2, 3, 4]]) AS across
    FROM on_grid
),
points AS (
    SELECT entry_no, station_type, station_id,
           degrees(list_reduce(
               [0e0 FOR step IN range(8)],
               lambda phi, step: asin(tanh(
                   atanh(sin(up) / cosh(across)) + 2 * sqrt(n) / (1 + n) * atanh(2 * sqrt(n) / (1 + n) * sin(phi))
               ))
           )) AS latitude,
           degrees(atan(sinh(across) / cos(up))) - 69 AS longitude
    FROM on_sphere
)"""

_ARC_SUBQUERY = """
    SELECT *, sqrt((cos(u2) * sin(lon)) ** 2 + (cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(lon)) ** 2) AS sin_arc,
           sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(lon) AS cos_arc,
           atan2(sin_arc, cos_arc) AS arc,
           coalesce(cos(u1) * cos(u2) * sin(lon) / nullif(sin_arc, 0), 0) AS sin_az,
           1 - sin_az ** 2 AS cos2_az,
           coalesce(cos_arc - 2 * sin(u1) * sin(u2) / nullif(cos2_az, 0), 0) AS mid,
           1 / 298.257223563e0 AS f
    FROM guesses"""

_DISTANCES_CTE = f"""{STATIONS_CTE}, {_POINTS_CTE},
located AS (
    SELECT station_type, station_id, atan((1 - 1 / 298.257223563e0) * tan(radians(latitude))) AS u, longitude
    FROM points SEMI JOIN stations USING (entry_no) WHERE latitude IS NOT NULL
),
guesses AS (
    SELECT well.station_id AS well_id, meteo.station_id AS meteo_id, well.u AS u1, meteo.u AS u2,
           radians(meteo.longitude - well.longitude) AS apart, apart AS lon, 0 AS step
    FROM located AS well JOIN located AS meteo ON well.station_type = 'wells' AND meteo.station_type = 'meteo'
    UNION ALL
    SELECT well_id, meteo_id, u1, u2, apart,
           apart + (1 - c) * f * sin_az * (arc + c * sin_arc * (mid + c * cos_arc * (2 * mid ** 2 - 1))), step + 1
    FROM (SELECT *, f / 16 * cos2_az * (4 + f * (4 - 3 * cos2_az)) AS c FROM ({_ARC_SUBQUERY} WHERE step < 6))
),
distances AS (
    SELECT well_id, meteo_id,
           6378137 * (1 - f) * a * (arc - b * sin_arc * (mid + b / 4 * (
               cos_arc * (2 * mid ** 2 - 1) - b / 6 * mid * (4 * sin_arc ** 2 - 3) * (4 * mid ** 2 - 3)
           ))) AS distance
    FROM (SELECT *, cos2_az * (1 / (1 - f) ** 2 - 1) AS q,
                 1 + q / 16384 * (4096 + q * (-768 + q * (320 - 175 * q))) AS a,
                 q / 1024 * (256 + q * (-128 + q * (74 - 47 * q))) AS b
          FROM ({_ARC_SUBQUERY} WHERE step = 6))
)"""

_SCORED_PAIRS_CTE = f"""{_DISTANCES_CTE}, {WELL_PANEL_CTE}, {WEATHER_PANEL_CTE},
scored AS (
    SELECT well_id, meteo_id, distance, count(*) AS n_days, count(*) - count(t_prom) AS n_missing,
           distance * n_missing / (1 + (n_days - n_missing) ** 2) AS balance_ratio
    FROM distances JOIN well_panel USING (well_id) JOIN weather USING (meteo_id, ds)
    GROUP BY well_id, meteo_id, distance
),
best AS (
    SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY well_id ORDER BY balance_ratio, distance, meteo_id) = 1
)"""

UTM_TO_LATLON = f"WITH {_POINTS_CTE} SELECT * FROM points"

STATION_DISTANCES = f"WITH RECURSIVE {_DISTANCES_CTE} SELECT * FROM distances"

NEAREST_STATIONS = f"""
WITH RECURSIVE {_DISTANCES_CTE}
SELECT well_id, (row_number() OVER (PARTITION BY well_id ORDER BY distance, meteo_id))::INT AS nearness,
       meteo_id, distance
FROM distances QUALIFY nearness <= 3
"""

NEARBY_PAIR_COVERAGE = (
    f"WITH RECURSIVE {_SCORED_PAIRS_CTE} SELECT * FROM scored WHERE distance <= 10000"
)

BEST_STATION = f"WITH RECURSIVE {_SCORED_PAIRS_CTE} SELECT * FROM best"

MATCH_WEATHER = f"""
WITH RECURSIVE {_SCORED_PAIRS_CTE},
matched AS (
    SELECT *, [if(system > min(system) OVER (), 'system_' || system, NULL),
               if(meteo_id > min(meteo_id) OVER (), 'meteo_id_' || meteo_id, NULL)] AS indicators
    FROM levels JOIN best USING (well_id) JOIN weather USING (meteo_id, ds)
)
SELECT well_id, ds, meteo_id, reference_level, level, {render_each("@")},
       [name FOR name IN indicators IF name IS NOT NULL] AS dummies
FROM matched
"""
