"""Reference SQL for the queries in ``phreatic.queries.clusters``, except those that use dynamic time warping."""

from phreatic.queries.shared_sql import FILLED_LEVELS_CTE

_COVERAGE_CTE = f"""{FILLED_LEVELS_CTE},
covered AS (SELECT * FROM filled WHERE level IS NOT NULL),
coverage AS (
    SELECT ds, n_wells, n_absent, n_absent = 0 AS is_common
    FROM (SELECT ds, count(*) AS n_wells, (SELECT count(DISTINCT well_id) FROM covered) - count(*) AS n_absent
          FROM covered GROUP BY ds)
)"""

_VECTORS_CTE = f"""{_COVERAGE_CTE},
standardised AS (
    SELECT well_id, ds,
           if(stddev_pop(level) OVER well < 1e-9, 0, (level - avg(level) OVER well) / stddev_pop(level) OVER well) AS z
    FROM covered JOIN coverage USING (ds) WHERE is_common WINDOW well AS (PARTITION BY well_id)
),
vectors AS (
    SELECT well_id, min(ds) AS first_day, count(*) AS n_dates, list(z ORDER BY ds) AS z FROM standardised GROUP BY ALL
)"""

COMMON_DATES = f"WITH {_COVERAGE_CTE} SELECT * FROM coverage"

SERIES_VECTORS = f"WITH {_VECTORS_CTE} SELECT * FROM vectors"

SILHOUETTE_BY_SYSTEM = f"""
WITH {_VECTORS_CTE},
wells AS (SELECT well_id, system, z FROM vectors JOIN well_attributes USING (well_id) WHERE system IS NOT NULL),
means AS (
    SELECT well.well_id, well.system, other.system AS other_system, avg(list_distance(well.z, other.z)) AS distance
    FROM wells AS well JOIN wells AS other ON well.well_id <> other.well_id GROUP BY ALL
),
scored AS (
    SELECT well_id, system,
           min(distance) FILTER (other_system = system) AS own_distance,
           min(distance) FILTER (other_system <> system) AS other_distance,
           coalesce((other_distance - own_distance) / nullif(greatest(own_distance, other_distance), 0), 0)
               AS silhouette
    FROM means GROUP BY well_id, system HAVING other_distance IS NOT NULL
)
SELECT *, avg(silhouette) OVER () AS mean_silhouette FROM scored
"""
