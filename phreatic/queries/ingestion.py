"""Queries that download, parse and ingest workbooks."""

from pyspark.sql import DataFrame, SparkSession

from phreatic.frames import materialize
from phreatic.operators.catalog import STATION_KEY, deduplicate_catalog
from phreatic.operators.sheets import summarise_sheets
from phreatic.operators.staging import validate_staged_files, parse_staged_files
from phreatic.plans.downloading import archive_workbooks, retry_failed_downloads
from phreatic.plans.ingestion import (
    build_failure_report,
    ingest,
    ingest_network,
    open_landing_store,
)
from phreatic.queries.catalog import stale_stations
from phreatic.queries.defaults import INGESTION
from phreatic.session import new_scratch_path
from phreatic.sources.downloads import HttpSource, MirrorSource
from phreatic.sources.tables import read_table, write_table
from phreatic.sources.workbooks import scan_sheets, sheet_cells, unreadable_files
from phreatic.stations import WEATHER, WELLS, StationKind


def mirror(spark: SparkSession, data_dir: str) -> MirrorSource:
    """Return a source that serves workbooks from ``data_dir`` instead of the publishers' servers."""
    return MirrorSource(read_table(spark, data_dir, "source_workbooks"))


def _ingest_kind(
    spark: SparkSession, data_dir: str, kind: StationKind, output_dir: str | None
) -> DataFrame:
    catalog, manifest = (
        read_table(spark, data_dir, name)
        for name in ("station_catalog", "landing_manifest")
    )
    folder = output_dir or new_scratch_path(spark)
    ingest(kind, catalog, mirror(spark, data_dir), folder, INGESTION, manifest)
    return open_landing_store(spark, folder, kind).read().drop("landed_on")


def ingest_wells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fetch, validate and land every stale well, and return the landed daily levels."""
    return _ingest_kind(spark, data_dir, WELLS, output_dir)


def ingest_weather(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fetch, validate and land every stale weather station, and return the landed daily values by variable."""
    return _ingest_kind(spark, data_dir, WEATHER, output_dir)


def _ingest_all_kinds(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    catalog, manifest = (
        read_table(spark, data_dir, name)
        for name in ("station_catalog", "landing_manifest")
    )
    return ingest_network(catalog, mirror(spark, data_dir), folder, INGESTION, manifest)


def ingest_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest wells, then weather stations, and return each station's status and number of passes."""
    outcomes = _ingest_all_kinds(spark, data_dir, output_dir or new_scratch_path(spark))
    return outcomes.select(*STATION_KEY, "status", "passes", "n_days")


def ingest_failures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest as in ``ingest_run``, then write and return a report of station failure reasons and skipped sheets."""
    folder = output_dir or new_scratch_path(spark)
    return write_table(
        build_failure_report(_ingest_all_kinds(spark, data_dir, folder)),
        folder,
        "ingest_failures",
    )


def fetch_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the raw file at every catalog URL and return each station's status, file size and checksum."""
    stations = deduplicate_catalog(read_table(spark, data_dir, "station_catalog"))
    folder = output_dir or new_scratch_path(spark)
    return archive_workbooks(stations, mirror(spark, data_dir), folder, INGESTION).drop(
        "reason"
    )


def fetch_over_http(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Download the workbooks for ``stale_stations`` from the publishers' servers and archive them."""
    folder = output_dir or new_scratch_path(spark)
    return archive_workbooks(
        stale_stations(spark, data_dir), HttpSource(), folder, INGESTION
    )


def retry_failed_stations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the stations whose first download failed and whether a retry with a longer timeout succeeded."""
    stations = deduplicate_catalog(read_table(spark, data_dir, "station_catalog"))
    return retry_failed_downloads(
        stations,
        mirror(spark, data_dir),
        output_dir or new_scratch_path(spark),
        INGESTION,
    )


def workbook_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the non-empty cells of all source workbooks, and record unreadable files with a reason."""
    files = read_table(spark, data_dir, "source_workbooks").select("file_id", "body")
    sheets = materialize(scan_sheets(files, "file_id"))
    write_table(
        unreadable_files(sheets, "file_id"),
        output_dir or new_scratch_path(spark),
        "unreadable_files",
    )
    return sheet_cells(sheets, "file_id")


def workbook_sheet_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how ingestion would parse each source sheet, to detect renamed sheets and headers."""
    files = read_table(spark, data_dir, "source_workbooks").select("file_id", "body")
    return summarise_sheets(scan_sheets(files, "file_id"), "file_id")


def staged_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each staged file for consolidation and report why any are unusable."""
    validated = validate_staged_files(
        parse_staged_files(read_table(spark, data_dir, "staged_workbooks"))
    )
    return validated.select("file_path", "status", "n_rows", "first_day", "last_day")
