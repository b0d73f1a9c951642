"""Helpers for building test inputs and comparing results."""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from phreatic.queries.shared_sql import TRAIN_FILTER, WEATHER_PANEL_CTE
from phreatic.sources.tables import SCHEMAS, table_path

FIRST_DAY = date(2024, 1, 1)


def day(offset: int) -> date:
    """Return the date ``offset`` days after ``FIRST_DAY``."""
    return FIRST_DAY + timedelta(days=int(offset))


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows; ``schema`` is a DDL string or the name of an input table."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from rows, filling omitted trailing values with null."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def panel(
    spark: SparkSession, **values_by_station: Sequence[float | None]
) -> DataFrame:
    """Build a daily panel with columns ``id``, ``ds`` and ``value``; every station starts on ``FIRST_DAY``."""
    rows = [
        (station_id, day(offset), value)
        for station_id, values in values_by_station.items()
        for offset, value in enumerate(values)
    ]
    return make_df(spark, "id string, ds date, value double", rows)


def collect_by_station(df: DataFrame, column: str, key: str = "id") -> dict[str, list]:
    """Collect a panel column into one list per station, ordered by date."""
    values_by_station: dict[str, list] = {}
    for row in sorted(df.collect(), key=lambda row: row.ds):
        values_by_station.setdefault(row[key], []).append(row[column])
    return values_by_station


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write every input table to ``data_dir`` as Parquet and return its path; omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            table_path(str(data_dir), table_name),
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dicts without using Spark."""
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            if Path(table_path(data_dir, table_name)).exists():
                connection.execute(
                    f"CREATE VIEW {table_name} AS SELECT * FROM '{table_path(data_dir, table_name)}'"
                )
        return pa.table(connection.sql(sql))


def as_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Convert a DataFrame, Arrow table or iterable of rows to a list of tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    if isinstance(table, pa.Table):
        return list(zip(*[column.to_pylist() for column in table.columns]))
    return [tuple(row) for row in table]


def query_series(data_dir: str, sql: str) -> dict[tuple, tuple[tuple, tuple]]:
    """Return ``(dates, values)`` per key from a query that selects the key columns, ``ds`` and a value."""
    points_by_key = defaultdict(list)
    for *key, ds, value in as_rows(run_sql(data_dir, f"{sql} ORDER BY ds")):
        points_by_key[tuple(key)].append((ds, value))
    return {key: tuple(zip(*points)) for key, points in points_by_key.items()}


def query_training_series(data_dir: str) -> dict[tuple, tuple[tuple, tuple]]:
    """Return the dates and daily values in the training window for each weather station and variable."""
    return query_series(
        data_dir,
        f"WITH {WEATHER_PANEL_CTE} SELECT * FROM weather_long WHERE {TRAIN_FILTER}",
    )


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both results have the same rows in any order; floats may differ by ``tolerance`` or rounding error."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) for value in row if not isinstance(value, (float, list))
        ]
        return exact_values, [
            float(f"{value:.9g}") if isinstance(value, float) else -math.inf
            for value in row
        ]

    def approx_equal(left, right) -> bool:
        if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
            return len(left) == len(right) and all(map(approx_equal, left, right))
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-11, abs_tol=tolerance)
        return left == right

    actual = sorted(as_rows(actual), key=sort_key)
    expected = sorted(as_rows(expected), key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert approx_equal(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(expected)


def assert_matches_sql(
    df: DataFrame, data_dir: str, sql: str, tolerance: float = 1e-9
) -> None:
    """Assert that ``df`` has the same columns and rows as ``sql`` run against the tables in ``data_dir``."""
    expected = run_sql(data_dir, sql)
    assert df.columns == expected.column_names
    assert_same_rows(df, expected, tolerance)
