"""Tests for the station ingestion failure report."""

from phreatic.queries.ingestion import ingest_failures
from tests.support import assert_same_rows, write_tables
from tests.workbooks import LOGGER_HEADERS, build_workbook


def test_reports_most_severe_error_and_skipped_sheets_per_station(spark, tmp_path):
    # The malformed cells and corrupt files are synthetic test data.
    bad_cells = [LOGGER_HEADERS, [45000, "deep"], ["soon", 1]]
    bodies = {
        ("wells", "missing_header"): build_workbook(
            {"Nivel Continuo": bad_cells, "Nivel Manual": [LOGGER_HEADERS]}
        ),
        ("wells", "bad_date"): build_workbook(
            {"Nivel Continuo": bad_cells, "Notas": []}
        ),
        ("meteo", "bad_number"): build_workbook(
            {"Prec": [["Fecha", "Valor"], [45000, "wet"]]}
        ),
        ("wells", "no_rows"): build_workbook({"Nivel Continuo": [LOGGER_HEADERS]}),
        ("wells", "unreadable"): b"<html>",
        ("wells", "unreachable"): None,
        ("meteo", "sound"): build_workbook(
            {"Z": [[None, "Fecha"]], "Prec": [["Fecha", "Valor"], [45000, 1]], "A": []}
        ),
    }
    data_dir = write_tables(
        tmp_path,
        station_catalog=[
            (i, kind, name, name) for i, (kind, name) in enumerate(bodies)
        ],
        source_workbooks=[
            (i, name, None, 1.0, body)
            for i, ((_, name), body) in enumerate(bodies.items())
        ],
    )
    skipped_sheets = [
        ("wells", "bad_date", 1, "Notas"),
        ("meteo", "sound", 0, "Z"),
        ("meteo", "sound", 2, "A"),
    ]
    expected = [
        (kind, name, -1, None, name) for kind, name in bodies if name != "sound"
    ]
    assert_same_rows(
        ingest_failures(spark, data_dir),
        expected + [(*sheet, "skipped_sheet") for sheet in skipped_sheets],
    )
