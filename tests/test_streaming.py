"""Tests for streaming jobs, which are stopped and restarted after each batch of input files."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from phreatic.sources.store import KeyedStore
from phreatic.sources.tables import read_input_stream, table_path
from phreatic.streaming import weather, wells, workbooks
from tests.support import make_arrow_table, assert_same_rows, day, make_df
from tests.workbooks import build_logger_workbook


class Inbox:
    """A landing directory that serves as the streaming file source for one input table."""

    def __init__(self, spark, base_dir: Path, table: str):
        self.folder, self.table = base_dir / table, table
        self.folder.mkdir()
        self.stream = read_input_stream(spark, str(self.folder), table)

    def deliver(self, *rows: tuple) -> None:
        pq.write_table(
            make_arrow_table(self.table, rows),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )


def make_timestamp(day_offset: int, hour: int = 0) -> datetime:
    return datetime.combine(day(day_offset), time(hour))


@contextmanager
def out_of_reach(spark, files: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt the given Parquet files so that reading their rows fails.

    Everything except the footers, which hold the statistics, is zeroed out. On exit, restore the files and
    assert that nothing new was left in the shared checkpoint directory.
    """
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    original_contents = {file: file.read_bytes() for file in files}
    existing_paths = set(checkpoint_dir.glob("*/*"))
    for file, content in original_contents.items():
        footer_size = int.from_bytes(content[-8:-4], "little") + 8
        file.with_name(f".{file.name}.crc").unlink()
        file.write_bytes(bytes(len(content) - footer_size) + content[-footer_size:])
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert original_contents and set(checkpoint_dir.glob("*/*")) <= existing_paths


@pytest.fixture
def logger(spark, tmp_path) -> Inbox:
    return Inbox(spark, tmp_path, "logger_readings")


def test_batch_replay_after_write_is_idempotent(spark, logger, tmp_path, monkeypatch):
    original_replace = KeyedStore.replace

    def replace_then_fail(*args) -> None:
        original_replace(*args)
        raise InterruptedError

    logger.deliver(
        ("W", make_timestamp(0), "1", make_timestamp(1)),
        ("W", make_timestamp(0), "ERR", make_timestamp(1)),
        ("W", make_timestamp(5), "9", make_timestamp(6)),
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedStore, "replace", replace_then_fail)
        wells.start_daily_logger_levels_job(logger.stream, str(tmp_path)).catch_up()

    logger.deliver(
        ("W", make_timestamp(0, 23), "3", make_timestamp(400)),
        ("W", None, "3", make_timestamp(400)),
    )
    job = wells.start_daily_logger_levels_job(logger.stream, str(tmp_path))
    job.catch_up()
    assert_same_rows(
        job.table(), [("W", day(0), 2, 2.0, 1.0, 3.0), ("W", day(5), 1, 9.0, 9.0, 9.0)]
    )
    quarantine = spark.read.parquet(table_path(str(tmp_path), "quarantine"))
    assert_same_rows(
        quarantine.select("nivel", "reason"),
        [("ERR", "not_a_number"), ("3", "no_date")],
    )


def test_late_manual_reading_overrides_logger_reading(spark, logger, tmp_path):
    manual = Inbox(spark, tmp_path, "manual_readings")
    job = wells.start_merged_levels_job(manual.stream, logger.stream, str(tmp_path))
    logger.deliver(
        ("W", make_timestamp(0), "1", make_timestamp(1)),
        ("W", make_timestamp(1), "2", make_timestamp(1)),
    )
    job.catch_up()
    manual.deliver(
        (1, "W", "2024-01-01 08:00", 5.0, "no height"),
        (2, "W", "02/01/2024", 6.0),
        (3, "W", "2024-01-03", None),
    )
    job.catch_up()
    assert_same_rows(job.table(), [("W", day(0), 1, 1, 5.0), ("W", day(1), 0, 1, 2.0)])


def test_late_readings_split_and_retract_outages(logger, tmp_path):
    job = wells.start_logger_outages_job(
        logger.stream, str(tmp_path), until=day(12), max_gap=2
    )
    logger.deliver(
        *[
            (well, make_timestamp(offset), "1", make_timestamp(20))
            for well, offset in [("A", 0), ("A", 13), ("B", 8), ("B", 12)]
        ]
    )
    job.catch_up()
    assert_same_rows(
        job.table(),
        [("A", day(1), day(12), 12, True), ("B", day(9), day(11), 3, False)],
    )
    logger.deliver(
        ("A", make_timestamp(4), "1", make_timestamp(21)),
        ("B", make_timestamp(9), "1", make_timestamp(21)),
        ("never", make_timestamp(0), "ERR", make_timestamp(21)),
    )
    job.catch_up()
    assert_same_rows(
        job.table(), [("A", day(1), day(3), 3, False), ("A", day(5), day(12), 8, True)]
    )


def test_freshness_counts_late_and_future_dated_rows(logger, tmp_path):
    job = wells.start_logger_freshness_job(
        logger.stream, str(tmp_path), today=day(31), expiry_days=15
    )
    logger.deliver(
        ("A", make_timestamp(0, 23), "1", make_timestamp(16)),
        ("A", make_timestamp(1), None, make_timestamp(16, 23)),
        ("A", make_timestamp(3, 1), "", make_timestamp(3)),
        ("B", None, "1", make_timestamp(15)),
    )
    job.catch_up()
    assert_same_rows(
        job.table(),
        [("A", 3, day(3), day(16), 1, 1, False), ("B", 1, None, day(15), 0, 0, True)],
    )


def test_keeps_latest_received_reading_regardless_of_batch_order(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, "meteo_readings")
    sheet = ("M", "Meteorología - Evap", "Fecha", "Valor")
    job = weather.start_corrected_daily_weather_job(inbox.stream, str(tmp_path))
    inbox.deliver(
        (*sheet, make_timestamp(0, 1), 4.0, make_timestamp(9)),
        (*sheet, make_timestamp(0, 2), 1.0, make_timestamp(9)),
        (*sheet, make_timestamp(1), 7.0, make_timestamp(9)),
    )
    job.catch_up()
    inbox.deliver(
        (*sheet, make_timestamp(0, 1), 99.0, make_timestamp(2)),
        (*sheet, make_timestamp(0, 2), 2.0, make_timestamp(9)),
        (*sheet, make_timestamp(1), None, make_timestamp(20)),
    )
    inbox.deliver((*sheet, make_timestamp(2), float("nan"), make_timestamp(20)))
    job.catch_up()
    inbox.deliver()
    job.catch_up()
    assert_same_rows(
        job.table(), [("M", "evap", day(0), 2, 3.0), ("M", "evap", day(1), 1, 7.0)]
    )


def test_late_weather_row_recomputes_subsequent_days(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, "meteo_days")
    job = weather.start_rain_state_job(inbox.stream, str(tmp_path))

    def make_row(day_offset: int, rain: float) -> tuple:
        return "M", day(day_offset), None, rain, None, None, 5.0

    inbox.deliver(make_row(1, 0.0), make_row(2, 0.0), make_row(4, 1.0))
    job.catch_up()
    inbox.deliver(make_row(1, 6.0), make_row(0, 0.0))
    job.catch_up()
    expected = zip([0.0, 3.0, 3.0, None, 1.0], [0.0, 5.0, 5.0, 5.0, 10.0])
    assert_same_rows(
        job.table(),
        [("M", day(offset), *state) for offset, state in enumerate(expected)],
    )


def test_only_newer_valid_workbook_replaces_well_data(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, "source_workbooks")
    catalog = make_df(
        spark,
        "station_catalog",
        [(1, "wells", "A", "a"), (2, "wells", "B", "b"), (3, "wells", "B twin", "b")],
    )
    job = workbooks.start_latest_well_workbooks_job(
        inbox.stream, catalog, str(tmp_path)
    )

    def make_workbook_row(file_id: int, url: str, level: object) -> tuple:
        return file_id, url, None, 99.0, build_logger_workbook((day(file_id), level))

    inbox.deliver(
        make_workbook_row(5, "a", 5.0),
        make_workbook_row(1, "b", 1.0),
        make_workbook_row(9, "unlisted", "bad"),
    )
    job.catch_up()
    inbox.deliver(make_workbook_row(6, "a", "bad"))
    job.catch_up()
    inbox.deliver(make_workbook_row(4, "a", 4.0), make_workbook_row(2, "b", 2.0))
    with out_of_reach(spark, tmp_path.glob("well_levels/data/0000000000-*/*.parquet")):
        job.catch_up()
    expected = [
        (well, day(file_id), file_id, None, None, float(file_id))
        for well, file_id in [("A", 5), ("B", 2), ("B twin", 2)]
    ]
    assert_same_rows(job.table(), expected)
    assert_same_rows(
        workbooks.get_workbook_quarantine_store(spark, str(tmp_path))
        .read()
        .drop("reason"),
        [(6, "a", "invalid")],
    )


def test_new_days_resume_from_stored_state_without_scanning_history(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, "meteo_days")
    job = weather.start_rain_state_job(inbox.stream, str(tmp_path))
    inbox.deliver(
        *[("M", day(offset), None, 1.0, None, None, 2.0) for offset in range(400)]
    )
    job.catch_up()
    inbox.deliver(("M", day(400), None, 7.0), ("M", day(401), None, 8.0))
    job.catch_up()
    inbox.deliver(
        ("M", day(402), None, 0.0), ("M", day(404), None, 3.0, None, None, 1.0)
    )
    with out_of_reach(spark, tmp_path.glob("rain_state/data/0000000000-*/*.parquet")):
        job.catch_up()
    inbox.deliver(("M", day(406), None, 0.0))
    job.catch_up()
    expected = zip(
        [1.0, 7.0, 8.0, 8.0, None, 3.0, None, 0.0],
        [800.0, None, None, 800.0, 800.0, 801.0, 801.0, 801.0],
    )
    recent_df = job.table().filter(f"ds >= '{day(399)}'")
    assert_same_rows(
        recent_df,
        [("M", day(offset), *state) for offset, state in enumerate(expected, 399)],
    )


def test_very_late_reading_scans_only_affected_month(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, "meteo_readings")
    sheet = ("M", "Evap", "Fecha", "Valor")
    job = weather.start_corrected_daily_weather_job(inbox.stream, str(tmp_path))
    for offsets in ([0], range(40, 300)):
        inbox.deliver(
            *[
                (*sheet, make_timestamp(offset), 1.0, make_timestamp(500))
                for offset in offsets
            ]
        )
        job.catch_up()
    inbox.deliver(
        (*sheet, make_timestamp(0, 5), 3.0, make_timestamp(501)),
        (*sheet, make_timestamp(400), 5.0, make_timestamp(501)),
    )
    with out_of_reach(spark, tmp_path.glob("readings/data/0000000001-*/*.parquet")):
        job.catch_up()
    assert_same_rows(
        job.table().filter("value > 1"),
        [("M", "evap", day(0), 2, 2.0), ("M", "evap", day(400), 1, 5.0)],
    )
