"""Tests for ingestion against a per-station reference implementation, and for reruns and restarts."""

from dataclasses import dataclass, field, replace
from datetime import date

import pytest
from phreatic.plans.ingestion import (
    ingest,
    ingest_network,
    open_landing_store,
    build_landing_summary,
)
from phreatic.queries import ingestion
from phreatic.settings import IngestionSettings
from phreatic.sources.downloads import MirrorSource
from phreatic.sources.tables import read_table
from phreatic.stations import WEATHER, WELLS
from tests.ingestion_rules import (
    get_station_responses,
    clean,
    expected_download_error,
    expected_ingestion_results,
    get_headers,
)
from tests.odd_network import MARCH_DATES
from tests.support import assert_same_rows, day, make_df, read_rows
from tests.workbooks import (
    LOGGER_HEADERS,
    MANUAL_HEADERS,
    build_logger_workbook,
    read_workbook,
)

SETTINGS = IngestionSettings(date(2025, 4, 1))


def test_station_outcomes_match_reference(spark, any_dir):
    expected = [
        (
            entry["station_type"],
            entry["station_id"],
            status,
            n_attempts,
            len({ds for ds, _ in values}),
        )
        for entry, status, n_attempts, values in expected_ingestion_results(any_dir)
    ]
    assert_same_rows(ingestion.ingest_run(spark, any_dir), expected)


def test_ingest_wells_loads_daily_levels(spark, any_dir):
    level_columns = ("reference_level", "manual_level", "continue_level")
    expected = [
        (
            entry["station_id"],
            ds,
            entry["system"],
            entry["subsystem"] or "",
            *[values.get((ds, name)) for name in level_columns],
        )
        for entry, _, _, values in expected_ingestion_results(any_dir)
        if entry["station_type"] == "wells"
        for ds in {ds for ds, _ in values}
    ]
    assert_same_rows(ingestion.ingest_wells(spark, any_dir), expected)


def test_ingest_weather_loads_arbitrary_variables(spark, any_dir):
    expected = [
        (entry["station_id"], ds, variable, entry["system"], value)
        for entry, _, _, values in expected_ingestion_results(any_dir)
        if entry["station_type"] == "meteo"
        for (ds, variable), value in values.items()
    ]
    assert_same_rows(ingestion.ingest_weather(spark, any_dir), expected)


def test_retries_only_failed_downloads(spark, any_dir):
    expected = [
        (
            entry["station_type"],
            entry["station_id"],
            first_error,
            expected_download_error(response, 30),
            not expected_download_error(response, 30),
        )
        for entry, response in get_station_responses(any_dir)
        if (first_error := expected_download_error(response, 15))
    ]
    assert_same_rows(ingestion.retry_failed_stations(spark, any_dir), expected)


def test_workbook_scan_returns_every_data_cell(spark, any_dir):
    expected = [
        (
            file["file_id"],
            sheet_index,
            row,
            column,
            sheet_name,
            cells.get((1, column)),
            *((value, None) if isinstance(value, str) else (None, value)),
        )
        for file in read_rows(any_dir, "source_workbooks")
        for sheet_index, (sheet_name, cells) in enumerate(
            (read_workbook(file["body"]) or {}).items()
        )
        for (row, column), value in cells.items()
        if row > 1
    ]
    assert_same_rows(ingestion.workbook_scan(spark, any_dir), expected)


def test_sheets_are_classified_by_name_and_headers(spark, any_dir):
    def classify_sheet(sheet_name: str, headers: list[str]) -> str:
        if sheet_name == "Nivel Manual":
            return "manual" if set(headers) >= set(MANUAL_HEADERS) else "broken"
        if sheet_name == "Nivel Continuo":
            return "logger" if set(headers) >= set(LOGGER_HEADERS) else "broken"
        return (
            "weather" if set(map(clean, headers)) >= {"fecha", "valor"} else "ignored"
        )

    expected = []
    for file in read_rows(any_dir, "source_workbooks"):
        for sheet_index, (sheet_name, cells) in enumerate(
            (read_workbook(file["body"]) or {}).items()
        ):
            headers, n_rows = list(get_headers(cells).values()), len(
                {row for row, _ in cells if row > 1}
            )
            expected.append(
                (
                    file["file_id"],
                    sheet_index,
                    sheet_name,
                    headers,
                    n_rows,
                    classify_sheet(sheet_name, headers),
                )
            )
    assert_same_rows(ingestion.workbook_sheet_check(spark, any_dir), expected)


def test_failure_reasons_and_skipped_sheets_are_reported(spark, odd_dir, tmp_path):
    catalog_df = read_table(spark, odd_dir, "station_catalog")
    outcomes_df = ingest_network(
        catalog_df,
        ingestion.mirror(spark, odd_dir),
        str(tmp_path),
        SETTINGS,
        kinds=[WEATHER],
    )
    assert outcomes_df.filter("station_id = 'M.1'").first().skipped_sheets == ["Notas"]
    reasons = {
        row["station_id"]: row["reason"]
        for row in read_rows(str(tmp_path), "missing_stations")
    }
    assert reasons == {
        "M.2": "sheet 'Prec' holds a date that cannot be parsed",
        "late": "no dated row",
        "old": "nothing is published at the URL",
        "W 1": "BadZipFile: File is not a zip file",
    }


@dataclass
class RecordingSource:
    """Source wrapper that records the URLs of each fetch and raises InterruptedError after ``patience`` fetches."""

    source: MirrorSource
    patience: int = 99
    asked: list[set[str]] = field(default_factory=list)

    def fetch(self, urls, timeout, retries):
        if len(self.asked) == self.patience:
            raise InterruptedError
        self.asked.append({row.url for row in urls.collect()})
        return self.source.fetch(urls, timeout, retries)


def make_mirror_source(spark, **bodies: bytes) -> MirrorSource:
    rows = [(i, url, None, 1.0, body) for i, (url, body) in enumerate(bodies.items())]
    return MirrorSource(make_df(spark, "source_workbooks", rows))


def make_wells_catalog(spark, well_ids: str):
    return make_df(
        spark,
        "station_catalog",
        [(i, "wells", well_id, well_id) for i, well_id in enumerate(well_ids)],
    )


def test_later_run_overwrites_valid_wells_and_keeps_existing_data_for_failed_wells(
    spark, tmp_path
):
    catalog_df = make_wells_catalog(spark, "ab")
    folder = str(tmp_path)
    initial_workbook = build_logger_workbook((day(0), 1.0), (day(1), 1.0))
    ingest(
        WELLS,
        catalog_df,
        make_mirror_source(spark, a=initial_workbook, b=initial_workbook),
        folder,
        SETTINGS,
    )

    updated_source = make_mirror_source(
        spark,
        a=build_logger_workbook((day(1), 2.0)),
        b=build_logger_workbook((day(1), "broken")),
    )
    outcomes_df = ingest(
        WELLS,
        catalog_df,
        updated_source,
        folder,
        replace(SETTINGS, run_date=date(2025, 4, 17)),
    )

    assert_same_rows(
        outcomes_df.select("station_id", "status"), [("a", "landed"), ("b", "invalid")]
    )
    stored_df = (
        open_landing_store(spark, folder, WELLS)
        .read()
        .select("well_id", "ds", "continue_level")
    )
    assert_same_rows(
        stored_df, [("a", day(1), 2.0), ("b", day(0), 1.0), ("b", day(1), 1.0)]
    )
    assert_same_rows(
        build_landing_summary(spark, folder).select(
            "station_id", "n_days", "times_landed"
        ),
        [("a", 1, 2), ("b", 2, 1)],
    )


def test_restart_skips_already_ingested_stations(spark, tmp_path):
    well_ids = "abcdefgh"
    folder = str(tmp_path)
    settings = replace(SETTINGS, waves=2)
    catalog_df = make_wells_catalog(spark, well_ids)
    source = make_mirror_source(
        spark,
        **dict.fromkeys(well_ids, build_logger_workbook((day(0), 1.0), (day(2), None))),
    )
    interrupted_source = RecordingSource(source, patience=1)
    resumed_source = RecordingSource(source)
    noop_source = RecordingSource(source)

    with pytest.raises(InterruptedError):
        ingest(WELLS, catalog_df, interrupted_source, folder, settings)
    ingest(WELLS, catalog_df, resumed_source, folder, settings)
    version = open_landing_store(spark, folder, WELLS).version()
    ingest(WELLS, catalog_df, noop_source, folder, settings)

    assert (
        resumed_source.asked == [set(well_ids) - interrupted_source.asked[0]]
        and noop_source.asked == []
    )
    assert open_landing_store(spark, folder, WELLS).version() == version
    assert_same_rows(
        build_landing_summary(spark, folder),
        [("wells", well_id, 2, day(0), day(2), 1, 1) for well_id in well_ids],
    )


def test_staged_file_check_assigns_first_matching_status(spark, odd_dir):
    invalid_paths_by_status = {
        "ignored": ["wells/shouting.XLSX", "other/ok.xlsx"],
        "unreadable": ["wells/cut.xlsx"],
        "no_ds": ["wells/no ds.xlsx", "wells/nothing.xlsx"],
        "bad_cell": ["wells/bad date.xlsx", "wells/bad number.xlsx"],
        "empty": ["wells/empty.xlsx"],
        "no_id": ["meteo/wrong id.xlsx", "wells/blank id.xlsx"],
    }
    expected = [
        (path, status, None, None, None)
        for status, paths in invalid_paths_by_status.items()
        for path in paths
    ] + [
        ("wells/ok.xlsx", "ok", 3, MARCH_DATES[0], MARCH_DATES[3]),
        ("meteo/ok.xlsx", "ok", 1, MARCH_DATES[0], MARCH_DATES[0]),
        ("meteo/no variables.xlsx", "ok", 1, MARCH_DATES[0], MARCH_DATES[0]),
    ]
    assert_same_rows(ingestion.staged_file_check(spark, odd_dir), expected)
