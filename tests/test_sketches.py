"""Tests that approximate statistics of the logger feed stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

from phreatic.operators.sketches import estimate_monthly_coverage
from phreatic.queries.readings import approx_level_quantiles, approx_network_coverage
from phreatic.queries.shared_sql import LOGGER_ROWS_CTE
from phreatic.sources.tables import read_table
from tests.support import as_rows, assert_same_rows, run_sql


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, any_dir):
    sql = f"""
        WITH {LOGGER_ROWS_CTE}
        SELECT well_id, list(level ORDER BY level) FROM logger_rows WHERE level NOTNULL GROUP BY 1
    """
    levels = dict(as_rows(run_sql(any_dir, sql)))
    rows = approx_level_quantiles(spark, any_dir).collect()
    assert_same_rows(
        [row[:4] for row in rows],
        [(well, len(values), values[0], values[-1]) for well, values in levels.items()],
    )
    for row in rows:
        tolerance = 0.002 * row.n_values + 1
        for quantile, estimate in zip((0.01, 0.5, 0.99), row[4:]):
            min_rank = bisect_left(levels[row.well_id], estimate) + 1
            max_rank = bisect_right(levels[row.well_id], estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * row.n_values
                <= max_rank + tolerance
            )


def test_monthly_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark, data_dir
):
    sql = f"""
        WITH {LOGGER_ROWS_CTE}
        SELECT date_trunc('month', ds)::DATE, count(*),
               count(DISTINCT well_id), count(DISTINCT (well_id, ds)), count(DISTINCT (well_id, fecha))
        FROM logger_rows WHERE ds NOTNULL AND level NOTNULL GROUP BY 1 ORDER BY 1
    """
    estimates = sorted(as_rows(approx_network_coverage(spark, data_dir)))
    for estimated, exact in zip(
        estimates, as_rows(run_sql(data_dir, sql)), strict=True
    ):
        assert estimated[:2] == exact[:2]
        assert all(
            abs(approx - count) <= max(2, 0.05 * count)
            for approx, count in zip(estimated[2:], exact[2:])
        )

    readings = read_table(spark, data_dir, "logger_readings")
    assert_same_rows(
        estimate_monthly_coverage(readings.union(readings)),
        [(month, 2 * n_rows, *rest) for month, n_rows, *rest in estimates],
    )
