"""Tests for reports and side output tables, using a station network small enough to verify by hand."""

import math
from datetime import date, datetime

import pytest

from phreatic.queries import catalog, clusters, ingestion, readings, weather, wells
from phreatic.sources.downloads import HttpSource
from tests.support import assert_same_rows, day, read_rows, write_tables

_ = None
NEW_YEAR = date(2025, 1, 1)


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write the input tables and return their directory. The invalid values are synthetic test data."""
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        station_catalog=[
            (1, "wells", "A", "https://example.org/a", "North", "N1", 5e5, 7e6),
            (2, "wells", "A", " ", _, _, 7e6, 5e5),
            (3, "meteo", "M", "https://example.org/m", "North", _, math.nan, 7e6),
        ],
        landing_manifest=[
            ("meteo/M.xlsx", datetime(2025, 3, 31), 1),
            ("wells/C.xlsx", _, 1),
            ("wells/A.csv", _, 1),
        ],
        well_days=[
            ("A", day(0), "Old", _, 10.0, 5.0, 4.0),
            ("A", day(1), "Old", _, 11.0, 2.0, 5.0),
            ("A", day(3), "New", _, _, _, 6.0),
            ("A", _, "New", _, _, 9.0, _),
            ("B", day(0), "Old", _, _, 1.0, math.nan),
        ],
        manual_readings=[
            (1, "A", "2024-01-02", 2.5, _, 12.0),
            (2, "A", "30/02/2024", 9.0),
        ],
        logger_readings=[
            ("A", datetime(2024, 1, 3, 8), "7"),
            ("A", datetime(2024, 1, 3, 9), "ERR"),
        ],
        meteo_days=[
            ("M", day(0), _, 3.0, _, 10.0),
            ("M", day(1), _, _, _, 20.0),
            ("M", NEW_YEAR, _, 8.0, _, 99.0),
        ],
    )


@pytest.mark.parametrize(
    ("query", "table", "columns", "expected"),
    [
        (
            readings.parse_manual_readings,
            "manual_quarantine",
            ["fecha", "status"],
            {("30/02/2024", "bad_date")},
        ),
        (readings.logger_rejects, "logger_levels", ["ds", "level"], {(day(2), 7.0)}),
        (wells.one_hot_systems, "indicator_names", ["name"], set()),
        (
            wells.impute_wells,
            "well_imputation_log",
            ["well_id", "n_missing"],
            {("A", 1), ("B", 0)},
        ),
        (clusters.cluster_wells, "cluster_scores", ["k", "is_best"], {(1, True)}),
    ],
)
def test_side_outputs_are_written_to_output_dir(
    spark, folder, tmp_path, query, table, columns, expected
):
    query(spark, folder, str(tmp_path))
    assert {
        tuple(row[name] for name in columns) for row in read_rows(str(tmp_path), table)
    } == expected


def test_drop_sparse_columns_keeps_only_protected_variables(spark, folder, tmp_path):
    weather.drop_sparse_columns(spark, folder, str(tmp_path))
    rows = read_rows(str(tmp_path), "daily_weather")
    assert len(rows) == 367 and list(rows[0]) == [
        "meteo_id",
        "ds",
        "prec",
        "t_prom",
        "evap",
        "velvto",
    ]


def test_only_stale_station_is_downloaded(spark, folder, tmp_path, monkeypatch):
    def echo_transport(url: str, timeout: float) -> bytes:
        return url.encode()

    monkeypatch.setattr(
        ingestion,
        "HttpSource",
        lambda: HttpSource(lambda: (echo_transport, echo_transport)),
    )
    fetched = ingestion.fetch_over_http(spark, folder, str(tmp_path))
    assert_same_rows(fetched.select("station_id", "status"), [("A", "fetched")])
    assert [row["body"] for row in read_rows(str(tmp_path), "downloads")] == [
        b"https://example.org/a"
    ]
