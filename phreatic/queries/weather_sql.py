"""Reference SQL for the queries in ``phreatic.queries.weather``, excluding those that fit a model."""

from phreatic.queries.shared_sql import (
    TRAIN_FILTER,
    WEATHER_PANEL_CTE,
    WELL_PANEL_CTE,
    render_each,
    build_linear_fill_expr,
)
from phreatic.stations import OPTIONAL_VARIABLES, SMOOTHED_VARIABLES

NULL_PROFILE = f"""
WITH {WELL_PANEL_CTE}, {WEATHER_PANEL_CTE},
days AS (
    SELECT 'meteo' AS station_type, meteo_id AS station_id, variable, value FROM weather_long
    UNION ALL SELECT 'wells', well_id, 'manual_level', manual_level FROM well_panel
    UNION ALL SELECT 'wells', well_id, 'continue_level', continue_level FROM well_panel
)
SELECT station_type, station_id, variable, count(*) AS n_days, count(*) - count(value) AS n_missing,
       n_missing / n_days AS null_share
FROM days GROUP BY station_type, station_id, variable
"""

DROP_SPARSE_COLUMNS = f"""
WITH {WEATHER_PANEL_CTE}
SELECT variable, count(*) AS n_days, count(*) - count(value) AS n_missing, n_missing / n_days AS null_share,
       variable IN ('prec', 't_prom', 'evap', 'velvto') AS protected,
       NOT protected AND 10 * n_missing >= 7 * n_days AS dropped
FROM weather_long GROUP BY variable
"""

MASK_SPARSE_SERIES = f"""
WITH {WEATHER_PANEL_CTE},
sparse AS (
    SELECT meteo_id, {render_each("10 * count(@) <= 3 * count(*) AS no_@", OPTIONAL_VARIABLES)} FROM weather GROUP BY ALL
)
SELECT meteo_id, ds, prec, if(no_prec_1, NULL, prec_1) AS prec_1, t_prom, evap, velvto,
       if(no_hum_rel, NULL, hum_rel) AS hum_rel,
       {render_each("(no_@ AND weather.@ IS NOT NULL)::INT", OPTIONAL_VARIABLES, " + ")} AS n_masked
FROM weather JOIN sparse USING (meteo_id)
"""

INTERPOLATE_WEATHER = f"""
WITH {WEATHER_PANEL_CTE},
filled AS (SELECT *, {render_each(build_linear_fill_expr("@", "meteo_id") + " AS filled_@")} FROM weather)
SELECT meteo_id, ds, {render_each("filled_@ AS @")},
       {render_each("(filled.@ IS NULL AND filled_@ IS NOT NULL)::INT", separator=" + ")} AS n_filled
FROM filled
"""

SMOOTH_WEATHER = f"""
WITH {WEATHER_PANEL_CTE}
SELECT meteo_id, ds, prec, prec_1, {render_each("avg(@) OVER fortnight AS @", SMOOTHED_VARIABLES)}
FROM weather WINDOW fortnight AS (PARTITION BY meteo_id ORDER BY ds ROWS 14 PRECEDING)
"""

RAW_VS_SMOOTHED = f"""
WITH {WEATHER_PANEL_CTE},
compared AS (
    SELECT meteo_id, variable, ds, value AS raw_value,
           CASE WHEN variable IN ('prec', 'prec_1') THEN value
                ELSE avg(value) OVER (PARTITION BY meteo_id, variable ORDER BY ds ROWS 14 PRECEDING) END AS smoothed
    FROM weather_long WHERE {TRAIN_FILTER}
)
SELECT * FROM compared ANTI JOIN (SELECT * FROM compared WHERE smoothed IS NULL) USING (meteo_id, variable)
"""

WEATHER_FEATURES = f"""
WITH {WEATHER_PANEL_CTE},
spells AS (
    SELECT *, count(*) FILTER (prec IS NULL OR prec <> 0) OVER so_far AS spell,
           sum(evap) FILTER (prec > 0) OVER so_far AS wet_evaporation
    FROM weather WINDOW so_far AS (PARTITION BY meteo_id ORDER BY ds)
),
states AS (
    SELECT *, sum(prec) OVER (PARTITION BY meteo_id, spell ORDER BY ds) AS prec_acum,
           CASE WHEN prec > 0 AND evap IS NULL THEN NULL ELSE coalesce(wet_evaporation, 0) END AS evap_acum
    FROM spells
)
SELECT meteo_id, ds, prec_acum, evap_acum,
       prec_acum / nullif(evap_acum + 1e-6, 0) AS rel_prec_evap, evap / nullif(t_prom, 0) AS rel_t_evap,
       (month(ds) IN (12, 1, 2))::BIGINT AS summer, (month(ds) IN (3, 4, 5))::BIGINT AS fall,
       (month(ds) IN (6, 7, 8))::BIGINT AS winter, (month(ds) IN (9, 10, 11))::BIGINT AS spring,
       (month(ds) IN (12, 1, 2, 3))::BIGINT AS high_plateau
FROM states
"""

IMPUTATION_AUDIT = f"""
WITH {WEATHER_PANEL_CTE},
counted AS (
    SELECT meteo_id, variable, count(*) AS n_days, count(*) - count(value) AS n_missing,
           min(ds) FILTER (value IS NOT NULL) AS first_value_day,
           coalesce(list(ds ORDER BY ds) FILTER (value IS NULL), []) AS missing_dates,
           CASE WHEN n_missing = 0 THEN 'complete'
                WHEN variable IN ('prec_1', 'hum_rel') AND 10 * n_missing >= 7 * n_days THEN 'pruned'
                WHEN n_missing = n_days THEN 'empty'
                ELSE 'imputed' END AS status
    FROM weather_long WHERE {TRAIN_FILTER} GROUP BY meteo_id, variable
)
SELECT meteo_id, variable, n_days, n_missing,
       if(status = 'imputed', len([d FOR d IN missing_dates IF d > first_value_day]), 0) AS n_filled,
       status, missing_dates
FROM counted
"""
