"""Tests for the number of rows per task when consolidating staged workbooks. All rows are synthetic test data."""

from phreatic import frames
from phreatic.operators.staging import (
    validate_staged_files,
    consolidate_staged,
    parse_staged_files,
)
from tests.support import assert_same_rows, day, make_df
from tests.workbooks import to_excel_serial, build_workbook

STAGED_SCHEMA = "file_path string, ds date, variable string, station_type string, station_id string, system string, value double"


def consolidate_sheets(spark, **sheets):
    files = [
        (f"wells/{name}.xlsx", build_workbook({"Sheet1": rows}))
        for name, rows in sheets.items()
    ]
    parsed_df = frames.materialize_parquet(
        parse_staged_files(make_df(spark, "staged_workbooks", files))
    )
    return consolidate_staged(
        parsed_df, frames.materialize(validate_staged_files(parsed_df))
    )


def test_no_shuffle_or_sort_after_filling_date_gaps(spark, capsys, monkeypatch):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 1)
    n_days = frames.get_partition_count(spark) + 3
    rows = [[to_excel_serial(day(2 * i)), "W", 1.0] for i in range(n_days)]
    result = consolidate_sheets(spark, long=[["ds", "well_id", "manual_level"], *rows])
    capsys.readouterr()
    result.explain()
    plan_after_fill, _, plan_before_fill = capsys.readouterr().out.partition(
        "Generate explode(sequence"
    )
    assert "Exchange" not in plan_after_fill and "Sort" not in plan_after_fill
    assert f", {n_days}), REPARTITION_BY_NUM" in plan_before_fill


def test_consolidation_handles_duplicate_dates_blank_cells_and_invalid_files(spark):
    header = ["ds", "well_id", "manual_level"]
    first_day = to_excel_serial(day(0))
    third_day = to_excel_serial(day(2))
    result = consolidate_sheets(
        spark,
        one=[
            header,
            [first_day, "W", 1.0],
            [first_day, "W", 3.0],
            [third_day, "W", None],
            [None, "W", 9.0],
        ],
        same_well=[header, [third_day, "W", 5.0]],
        bad_cell=[header, [first_day, "X", "ERR"]],
        no_id=[header, [first_day, None, 1.0]],
        empty=[header],
    )
    expected = [
        ("one", 0, 2.0),
        ("one", 1, None),
        ("one", 2, None),
        ("same_well", 2, 5.0),
    ]
    assert_same_rows(
        result.select("file_path", "ds", "station_id", "system", "value"),
        [
            (f"wells/{name}.xlsx", day(offset), "W", None, value)
            for name, offset, value in expected
        ],
    )
