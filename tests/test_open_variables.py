"""Tests for preparing variables with arbitrary names that are not declared in advance."""

from dataclasses import replace
from datetime import time

from phreatic.cli import main
from phreatic.sources.tables import read_table, write_table
from tests.support import assert_same_rows, day, read_rows
from tests.workbooks import to_excel_serial, build_workbook


def test_prepare_files_builds_train_and_test_series_from_workbooks(spark, tmp_path):
    files = {
        "wells/a.xlsx": ("well_id", "W", "manual_level", {364: 1, 366: 2}),
        "wells/b.xlsx": ("well_id", "W", "manual_level", {366: 4}),
        "wells/early.xlsx": ("well_id", "E", "continue_level", {-400: 5}),
        "meteo/m.xlsx": ("meteo_id", "M", "Snow depth", {363: 2, 365: 2, 366: 9}),
    }
    for path, (id_col, station, variable, values) in files.items():
        rows = [
            ["ds", id_col, variable],
            *(
                [to_excel_serial(day(offset)), station, value]
                for offset, value in values.items()
            ),
        ]
        (tmp_path / "staging" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "staging" / path).write_bytes(build_workbook({"Sheet": rows}))
    (tmp_path / "staging/wells/empty.xlsx").touch()
    output_dir = str(tmp_path / "output")
    main(
        [
            "prepare-files",
            str(tmp_path / "staging"),
            output_dir,
            "--train-end",
            "2024-12-31",
        ]
    )

    expected = [
        ("wells", "E", day(-400), "level", None, 5.0, 5.0, False),
        ("wells", "W", day(364), "level", "train", 1.0, 1.0, False),
        ("wells", "W", day(365), "level", "train", None, 2.0, True),
        ("wells", "W", day(366), "level", "test", 3.0, 3.0, False),
        ("meteo", "M", day(363), "Snow depth", "train", 2.0, 2.0, False),
        ("meteo", "M", day(364), "Snow depth", "train", None, 2.0, True),
        ("meteo", "M", day(365), "Snow depth", "train", 2.0, 2.0, False),
        ("meteo", "M", day(366), "Snow depth", "test", 9.0, 2.0, False),
    ]
    for table in ("prepared_series", "train", "test"):
        expected_rows = [
            row for row in expected if table in ("prepared_series", row[4])
        ]
        assert_same_rows(
            [row.values() for row in read_rows(output_dir, table)], expected_rows, 1e-6
        )
    assert read_rows(output_dir, "skipped_files") == [
        {"file_path": "wells/empty.xlsx", "status": "unreadable"}
    ]
