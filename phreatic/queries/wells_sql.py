"""Reference SQL for the queries in ``phreatic.queries.wells``, excluding those that fit a model."""

from phreatic.queries.shared_sql import (
    FILLED_LEVELS_CTE,
    TEST_FILTER,
    TRAIN_FILTER,
    WELL_PANEL_CTE,
    build_gaps_cte,
)

_SPLIT_EXPR = (
    f"CASE WHEN {TRAIN_FILTER} THEN 'train' WHEN {TEST_FILTER} THEN 'test' END AS split"
)

MANUAL_LOGGER_AGREEMENT = f"""
WITH {WELL_PANEL_CTE}
SELECT well_id,
       count(manual_level) FILTER (continue_level IS NULL) AS n_manual_only,
       count(continue_level) FILTER (manual_level IS NULL) AS n_logger_only,
       count(manual_level) FILTER (continue_level IS NOT NULL) AS n_both,
       avg(manual_level - continue_level) AS bias,
       avg(abs(manual_level - continue_level)) AS mae,
       max(abs(manual_level - continue_level)) AS max_abs_diff
FROM well_means GROUP BY ALL
"""

ATTRIBUTE_CHANGES = f"""
WITH {WELL_PANEL_CTE},
compared AS (
    SELECT well_id, ds, kept.system, kept.reference_level,
           seen.system IS NOT NULL AND seen.system IS DISTINCT FROM kept.system AS other_system,
           isfinite(seen.reference_level) AND seen.reference_level IS DISTINCT FROM kept.reference_level AS other_height
    FROM well_days AS seen JOIN well_attributes AS kept USING (well_id)
    WHERE ds IS NOT NULL
)
SELECT well_id, system, reference_level,
       count(DISTINCT ds) FILTER (other_system) AS n_system_days,
       count(DISTINCT ds) FILTER (other_height) AS n_reference_days,
       min(ds) AS first_change
FROM compared WHERE other_system OR other_height GROUP BY ALL
"""

RECENT_WELL_LEVELS = f"""
WITH {WELL_PANEL_CTE}
SELECT well_id, ds, level,
       CASE WHEN manual_level IS NOT NULL THEN 'manual' WHEN level IS NOT NULL THEN 'logger' END AS level_source
FROM recent
"""

TRAIN_TEST_SPLIT = f"WITH {WELL_PANEL_CTE} SELECT well_id, ds, level, {_SPLIT_EXPR} FROM levels WHERE split IS NOT NULL"

NULL_RUNS = f"""
WITH {WELL_PANEL_CTE}, {build_gaps_cte("levels")},
numbered AS (SELECT *, row_number() OVER (PARTITION BY well_id ORDER BY gap_start) AS run_no FROM gaps)
SELECT well_id, ds, run_no, ds - gap_start + 1 AS run_pos, gap_length AS run_length, gap_length > 25 AS is_outage
FROM levels JOIN numbered USING (well_id) WHERE ds BETWEEN gap_start AND gap_end
"""

TRUNCATE_AFTER_GAP = f"""
WITH {WELL_PANEL_CTE}, {build_gaps_cte("levels")},
cuts AS (SELECT well_id, max(gap_end) AS cut_after FROM gaps WHERE gap_length > 25 GROUP BY ALL)
SELECT well_id, ds, level, cut_after FROM levels LEFT JOIN cuts USING (well_id)
WHERE cut_after IS NULL OR ds > cut_after
"""

GAP_LIMIT_SWEEP = f"""
WITH {WELL_PANEL_CTE}, {build_gaps_cte("recent")},
limits AS (SELECT unnest(range(1, 61))::INT AS max_days),
cuts AS (
    SELECT max_days, well_id, max(gap_end) AS cut_after FROM limits JOIN gaps ON gap_length > max_days GROUP BY ALL
),
wells AS (
    SELECT max_days, well_id, cut_after,
           count(*) FILTER (cut_after IS NULL OR ds > cut_after) AS n_days,
           count(*) FILTER ((cut_after IS NULL OR ds > cut_after) AND level IS NULL) AS n_nulls
    FROM (SELECT *, unnest(range(1, 61))::INT AS max_days FROM recent) LEFT JOIN cuts USING (max_days, well_id)
    GROUP BY ALL
)
SELECT max_days,
       count(*) FILTER (n_days > 0) AS n_wells_kept,
       count(cut_after) FILTER (n_days > 0) AS n_wells_cut,
       count(*) FILTER (n_days = 0) AS n_wells_lost,
       coalesce(sum(n_days), 0)::BIGINT AS n_days_kept,
       coalesce(sum(n_nulls), 0)::BIGINT AS n_null_days
FROM limits LEFT JOIN wells USING (max_days) GROUP BY ALL
"""

CLEAN_WELL_LEVELS = f"""
WITH {FILLED_LEVELS_CTE}
SELECT well_id, ds, level, observed IS NULL AND level IS NOT NULL AS was_filled, {_SPLIT_EXPR} FROM filled
"""

ONE_HOT_SYSTEMS = f"""
WITH {WELL_PANEL_CTE},
categorised AS (
    SELECT *, (SELECT list(DISTINCT system ORDER BY system) FROM well_attributes WHERE system IS NOT NULL) AS categories
    FROM well_panel
)
SELECT well_id, ds, system,
       coalesce([(system IS NOT DISTINCT FROM category)::BIGINT FOR category IN categories[2:]], []) AS indicators
FROM categorised
"""

WELL_IMPUTATION_AUDIT = f"""
WITH {FILLED_LEVELS_CTE},
counted AS (
    SELECT well_id, count(*) AS n_days, count(*) - count(observed) AS n_missing,
           count(level) - count(observed) AS n_fillable,
           coalesce(list(ds ORDER BY ds) FILTER (observed IS NULL), []) AS missing_dates,
           CASE WHEN n_missing = 0 THEN 'complete' WHEN 10 * n_missing >= 7 * n_days THEN 'pruned'
                ELSE 'imputed' END AS status
    FROM filled GROUP BY well_id
)
SELECT well_id, n_days, n_missing, if(status = 'imputed', n_fillable, 0) AS n_filled, status, missing_dates FROM counted
"""
