"""Tests for exporting one workbook per station and running against a workbook store."""

import os
import re
import time
from dataclasses import replace
from datetime import date

from phreatic.cli import main
from phreatic.sources.tables import read_table
from phreatic.stations import WELLS
from tests.support import day, write_tables
from tests.workbooks import read_workbook, to_excel_serial, build_workbook


def test_export_overwrites_exported_stations_and_preserves_other_files(
    spark, tmp_path, capsys
):
    (wells_dir := tmp_path / "out" / "wells").mkdir(parents=True)
    for name in ("12.xlsx", "closed.xlsx"):
        (wells_dir / name).write_bytes(b"earlier")
    input_dir = write_tables(
        tmp_path / "data",
        well_days=[("12", day(1), "S", None, None, 2.5), ("12", day(0))],
    )
    main(["export", input_dir, str(wells_dir.parent)])
    assert (
        "2 rows" in capsys.readouterr().out
        and (wells_dir / "closed.xlsx").read_bytes() == b"earlier"
    )
    expected = [
        list(WELLS.columns),
        ["12", to_excel_serial(day(0))],
        ["12", to_excel_serial(day(1)), "S", None, None, 2.5],
    ]
    assert read_workbook((wells_dir / "12.xlsx").read_bytes()) == read_workbook(
        build_workbook({"Sheet1": expected})
    )
