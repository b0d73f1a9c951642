"""Tests for feature preparation, the end-to-end pipeline and the CLI."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow as pa
import pytest

from phreatic.cli import main
from phreatic.plans.end_to_end import EndToEnd
from phreatic.queries.defaults import INGESTION, PREPARATION
from phreatic.queries.weather import prepare_weather
from phreatic.queries.wells import prepare_wells
from phreatic.sources.downloads import MirrorSource
from phreatic.sources.tables import read_daily_table, read_table
from phreatic.stations import STATION_KINDS, WELLS
from tests.support import assert_same_rows, day, make_df, read_rows, write_tables
from tests.workbooks import build_logger_workbook, to_excel_serial, build_workbook


def write_small_network(folder: Path) -> str:
    """Write input tables for two wells and a weather station, each with ten days of existing data.

    One well has an unreachable URL; the other two stations have new workbooks.
    """
    days = [day(offset) for offset in range(360, 370)]
    stations = [
        ("wells", "refreshed", "w"),
        ("wells", "failing", "dead"),
        ("meteo", "M", "m"),
    ]
    weather_workbook = build_workbook(
        {
            name: [["Fecha", "Valor"], *([to_excel_serial(ds), 20] for ds in days)]
            for name in ("T Prom", "Presión")
        }
    )
    return write_tables(
        folder,
        station_catalog=[
            (i, *station, "S", None, 5e5, 7e6) for i, station in enumerate(stations)
        ],
        source_workbooks=[
            (1, "w", None, 1.0, build_logger_workbook(*((ds, 2.0) for ds in days[4:]))),
            (2, "m", None, 20.0, weather_workbook),
        ],
        well_days=[
            (well, ds, "S", None, None, 1.0)
            for well in ("refreshed", "failing")
            for ds in days
        ],
        meteo_days=[("M", ds, "S", 0.0, None, 10.0, 3.0) for ds in days],
    )


def test_run_resumes_after_completed_stages_and_next_run_is_incremental(
    spark, tmp_path, monkeypatch
):
    data_dir = write_small_network(tmp_path / "data")
    pipeline = EndToEnd(
        read_table(spark, data_dir, "station_catalog"),
        MirrorSource(read_table(spark, data_dir, "source_workbooks")),
        str(tmp_path / "work"),
        INGESTION,
        PREPARATION,
        {
            kind.name: read_table(spark, data_dir, kind.landed_table)
            for kind in STATION_KINDS
        },
    )

    def interrupt(_: EndToEnd) -> None:
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(EndToEnd, "consolidate", interrupt)
        pipeline.run()
    with monkeypatch.context() as patch:
        patch.setattr(EndToEnd, "refresh_stores", interrupt)
        main(
            [
                "run",
                data_dir,
                pipeline.folder,
                "--mirror",
                "--run-date",
                "2025-04-01",
                "--train-end",
                "2024-12-31",
            ]
        )
    feature_counts_df = (
        pipeline.run()
        .all_data.groupBy("well_id", "split", "level", "t_prom", "evap")
        .count()
    )
    expected = [
        ("failing", "train", 1.0, 20.0, None, 6),
        ("failing", "test", 1.0, 20.0, None, 4),
        ("refreshed", "train", 2.0, 20.0, None, 2),
        ("refreshed", "test", 2.0, 20.0, None, 4),
    ]
    assert_same_rows(feature_counts_df, expected)
    assert_same_rows(pipeline.run().all_data.select("presion").distinct(), [(20.0,)])

    with pytest.raises(ValueError, match="other settings"):
        replace(pipeline, preparation=replace(PREPARATION, horizon=7)).run()

    recovered_source = MirrorSource(
        make_df(
            spark,
            "source_workbooks",
            [(3, "dead", None, 1.0, build_logger_workbook((day(400), 7.0)))],
        )
    )
    next_pipeline = replace(
        pipeline,
        source=recovered_source,
        ingestion=replace(INGESTION, run_date=date(2025, 4, 2)),
    )
    next_pipeline.refresh_stores()
    next_pipeline.consolidate()
    well_counts_df = (
        read_daily_table(spark, next_pipeline.run_folder, "wells_data", WELLS)
        .groupBy("well_id", "continue_level")
        .count()
    )
    assert_same_rows(well_counts_df, [("refreshed", 2.0, 6), ("failing", 7.0, 1)])


def test_chained_cli_commands_propagate_undeclared_variable(spark, tmp_path, capsys):
    data_dir = write_small_network(tmp_path / "data")
    landing_dir = str(tmp_path / "landing")
    features_dir = str(tmp_path / "features")
    main(
        [
            "ingest",
            data_dir,
            landing_dir,
            "--mirror",
            "--run-date",
            "2025-04-01",
            "--timeout",
            "25",
        ]
    )
    main(["consolidate", landing_dir, data_dir])
    main(
        [
            "prepare",
            data_dir,
            features_dir,
            "--train-end",
            "2024-12-31",
            "--horizon",
            "1",
            "--zone",
            "19S",
            "--wide",
        ]
    )

    assert "2 training rows, 2 test rows" in capsys.readouterr().out
    wide_rows = read_rows(features_dir, "wide_features")
    assert {(row["well_id"], row["level"], row["presion"]) for row in wide_rows} == {
        ("refreshed", 2.0, 20.0)
    }
    assert "evap" not in wide_rows[0]


def test_cli_builds_train_and_test_tables_from_staging_folder(spark, tmp_path):
    data_dir = write_small_network(tmp_path / "data")
    features_dir = str(tmp_path / "features")
    cells_by_kind = {
        "wells": {"well_id": "failing", "manual_level": 4},
        "meteo": {"meteo_id": "M", "t_prom": 9, "snow": 2, "Odd name": 1, "level": 1},
    }
    for kind, cells in cells_by_kind.items():
        rows = [
            ["ds", *cells],
            *(
                [to_excel_serial(day(offset)), *cells.values()]
                for offset in range(363, 368)
            ),
        ]
        (tmp_path / "staging" / kind).mkdir(parents=True)
        (tmp_path / "staging" / kind / "one.xlsx").write_bytes(
            build_workbook({"Sheet": rows})
        )
    main(["consolidate-files", str(tmp_path / "staging"), data_dir])
    main(["prepare", data_dir, features_dir, "--train-end", "2024-12-31"])

    for table, n_days in (("train", 3), ("test", 2)):
        rows = read_rows(features_dir, table)
        actual = [
            (row["well_id"], row["level"], row["snow"], row["other_variables"])
            for row in rows
        ]
        assert_same_rows(
            actual,
            [("failing", 4.0, 2.0, [("Odd name", 1.0), ("level", 1.0)])] * n_days,
        )
    has_column = {
        row["variable"]: row["has_column"]
        for row in read_rows(features_dir, "weather_variables")
    }
    assert has_column == {
        "t_prom": True,
        "snow": True,
        "Odd name": False,
        "level": False,
    }
