"""Standalone download jobs for archiving workbooks and checking publisher availability."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, sha2

from phreatic.frames import materialize
from phreatic.operators.catalog import STATION_KEY
from phreatic.operators.sheets import get_read_failure
from phreatic.operators.tiling import salt_skewed_keys
from phreatic.settings import IngestionSettings
from phreatic.sources.downloads import WorkbookSource
from phreatic.sources.tables import write_table
from phreatic.sources.workbooks import scan_sheets


def join_responses(stations: DataFrame, responses: DataFrame) -> DataFrame:
    """Left join ``responses`` to ``stations`` on ``url``. The join is null-safe, so null URLs match too."""
    stations, responses = salt_skewed_keys(stations, responses, "url", "station_id")
    responses = responses.withColumnsRenamed({"url": "_asked", "_part": "_copy"})
    join_condition = col("url").eqNullSafe(col("_asked")) & (
        col("_part") == col("_copy")
    )
    return stations.join(responses, join_condition, "left").drop(
        "_asked", "_part", "_copy"
    )


def archive_workbooks(
    stations: DataFrame,
    source: WorkbookSource,
    folder: str,
    settings: IngestionSettings,
) -> DataFrame:
    """Fetch each URL once, write the bytes to the ``downloads`` table and return download metadata per station.

    ``status`` is ``fetched``, ``unreachable`` or ``timeout``.
    """
    downloads = write_table(
        source.fetch(stations, settings.timeout, settings.retries), folder, "downloads"
    )
    metadata = downloads.select(
        "url",
        coalesce("failure.status", lit("fetched")).alias("status"),
        length("body").cast("bigint").alias("n_bytes"),
        sha2("body", 256).alias("sha256"),
        "failure.reason",
    )
    return join_responses(stations.select(*STATION_KEY, "url"), metadata)


def retry_failed_downloads(
    stations: DataFrame,
    source: WorkbookSource,
    folder: str,
    settings: IngestionSettings,
) -> DataFrame:
    """Download all stations, then retry those without a readable workbook using ``retry_timeout``.

    Returns the retried stations with the errors from both passes. The ``first_pass_failures`` table is the input
    to the second pass, and ``missing_stations`` lists the stations that failed both.
    """

    def attempt_download(
        pending: DataFrame, timeout: float, error_column: str
    ) -> DataFrame:
        sheets = scan_sheets(source.fetch(pending, timeout, settings.retries), "url")
        errors = sheets.select(
            "url", get_read_failure(sheets)["status"].alias(error_column)
        ).distinct()
        return join_responses(pending, errors)

    first_pass = attempt_download(
        stations.select(*STATION_KEY, "url"), settings.timeout, "first_error"
    )
    failures = write_table(
        first_pass.filter(col("first_error").isNotNull()), folder, "first_pass_failures"
    )
    second_pass = materialize(
        attempt_download(failures, settings.retry_timeout, "second_error")
    )
    write_table(
        second_pass.filter(col("second_error").isNotNull()), folder, "missing_stations"
    )
    return second_pass.select(
        *STATION_KEY,
        "first_error",
        "second_error",
        col("second_error").isNull().alias("recovered")
    )
