"""Reference SQL for the queries in ``phreatic.queries.ingestion`` that do not require parsing workbooks."""

from phreatic.queries.shared_sql import STATIONS_CTE

FETCH_SOURCES = f"""
WITH {STATIONS_CTE},
served AS (SELECT * FROM source_workbooks QUALIFY file_id = max(file_id) OVER (PARTITION BY url))
SELECT station_type, station_id, url,
       CASE WHEN body IS NULL THEN 'unreachable' WHEN response_seconds > 15 THEN 'timeout' ELSE 'fetched' END AS status,
       CASE WHEN status = 'fetched' THEN octet_length(body) END AS n_bytes,
       CASE WHEN status = 'fetched' THEN sha256(body) END AS sha256
FROM stations LEFT JOIN served USING (url)
"""
