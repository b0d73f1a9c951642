"""Reference SQL for the queries in ``phreatic.queries.forecasts``, except those that fit a model."""

from phreatic.queries.shared_sql import (
    TEST_FILTER,
    TRAIN_FILTER,
    WEATHER_PANEL_CTE,
    render_each,
)
from phreatic.stations import SMOOTHED_VARIABLES

FORECASTABLE_SERIES = f"""
WITH {WEATHER_PANEL_CTE}
SELECT meteo_id, variable,
       count(value) FILTER ({TRAIN_FILTER}) AS n_train,
       min(ds) FILTER ({TRAIN_FILTER} AND value IS NOT NULL) AS first_day,
       max(ds) FILTER ({TRAIN_FILTER} AND value IS NOT NULL) AS last_day,
       count(*) FILTER ({TEST_FILTER}) AS n_test_days,
       count(value) FILTER ({TEST_FILTER}) AS n_test,
       CASE WHEN n_train = 1 THEN 'too_short' WHEN n_test_days = 0 THEN 'no_test_days'
            WHEN n_test = 0 THEN 'unscorable' ELSE 'ready' END AS status
FROM weather_long GROUP BY meteo_id, variable HAVING n_train > 0
"""

BASELINE_FORECAST_METRICS = f"""
WITH {WEATHER_PANEL_CTE},
forecasts AS (
    SELECT meteo_id, variable, ds + 365 AS ds, if(variable IN ('prec', 'prec_1') AND value < 0, 0, value) AS yhat
    FROM weather_long WHERE value IS NOT NULL
),
errors AS (
    SELECT meteo_id, variable, count(*) AS n_days, count(*) FILTER (value = 0) AS n_zero,
           avg(abs(value - yhat)) AS mae, avg((value - yhat) ** 2) AS mse, sqrt(mse) AS rmse,
           100 * avg(abs((value - yhat) / nullif(value, 0))) AS wmape
    FROM weather_long JOIN forecasts USING (meteo_id, variable, ds)
    WHERE {TEST_FILTER} AND value IS NOT NULL GROUP BY meteo_id, variable
)
SELECT *, (row_number() OVER (PARTITION BY meteo_id ORDER BY round(wmape, 6) NULLS LAST, variable))::INT AS error_rank
FROM errors
"""

SPLICE_BASELINE_FORECAST = f"""
WITH {WEATHER_PANEL_CTE},
history AS (
    SELECT meteo_id, ds, 'history' AS kind, prec, prec_1, {render_each("avg(@) OVER fortnight AS @", SMOOTHED_VARIABLES)}
    FROM weather WHERE {TRAIN_FILTER} WINDOW fortnight AS (PARTITION BY meteo_id ORDER BY ds ROWS 14 PRECEDING)
)
SELECT * FROM history
UNION ALL
SELECT meteo_id, ds, 'forecast', 0, 0, {render_each("@", SMOOTHED_VARIABLES)}
FROM (SELECT meteo_id, ds FROM weather WHERE {TEST_FILTER} AND meteo_id IN (SELECT meteo_id FROM history))
LEFT JOIN (SELECT * REPLACE (ds + 365 AS ds) FROM history) USING (meteo_id, ds)
"""
