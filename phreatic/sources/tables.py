"""Named Parquet tables. The table ``name`` in a folder is stored at ``<folder>/<name>.parquet``.

A new version is written to a staging folder and swapped in with two moves. Markers under ``_switching/<name>`` track
the swap's progress, so after a crash at any point readers still get a complete version and the next writer resumes it.
"""

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from phreatic.session import run_in_parallel
from phreatic.sources.files import (
    create_marker,
    exists,
    is_write_complete,
    list_markers,
    move_folder,
    rename,
)
from phreatic.stations import WEATHER, WELLS, StationKind

SCHEMAS = {
    "station_catalog": (
        "entry_no bigint, station_type string, station_id string, url string, "
        "system string, subsystem string, utm_east double, utm_north double"
    ),
    "catalog_files": "file_path string, station_type string, body string",
    "landing_manifest": "file_path string, created_at timestamp_ntz, n_bytes bigint",
    "source_workbooks": (
        "file_id bigint, url string, published_at timestamp_ntz, response_seconds double, body binary"
    ),
    "staged_workbooks": "file_path string, body binary",
    "logger_readings": "well_id string, fecha timestamp_ntz, nivel string, received_at timestamp_ntz",
    "manual_readings": (
        "reading_id bigint, well_id string, fecha string, nivel double, "
        "cota_text string, cota_number double, remark string, received_at timestamp_ntz"
    ),
    "meteo_readings": (
        "meteo_id string, sheet string, date_header string, value_header string, "
        "fecha timestamp_ntz, valor double, received_at timestamp_ntz"
    ),
    WELLS.landed_table: WELLS.schema,
    WEATHER.landed_table: WEATHER.schema,
}

# Swap stages: the staged version is fully written, then the previous version is fully moved out of the table path.
_WHOLE, _CLEARED = "whole", "cleared"


def table_path(folder: str, name: str) -> str:
    """Return the path of the table ``name`` in ``folder``."""
    return f"{folder}/{name}.parquet"


def open_table(
    spark: SparkSession, folder: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read the latest complete version of a table, even if its swap was interrupted. Nothing is written."""
    reader = spark.read.schema(schema) if schema else spark.read
    pending_swap = _Switch.pending(spark, folder, name)
    return reader.parquet(
        *(pending_swap.new_files() if pending_swap else [table_path(folder, name)])
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the input tables with its declared schema."""
    return open_table(spark, folder, name, SCHEMAS[name])


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether ``folder`` contains a complete version of the table ``name``."""
    return _Switch.pending(spark, folder, name) is not None or is_write_complete(
        spark, table_path(folder, name)
    )


def read_input_stream(
    spark: SparkSession, input_path: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the Parquet files that arrive in ``input_path`` with the declared schema of the table ``name``."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(maxFilesPerTrigger=files_per_batch)
        .parquet(input_path)
    )


def read_daily_table(
    spark: SparkSession, folder: str, name: str, kind: StationKind
) -> DataFrame:
    """Read a landed or consolidated table with the declared schema of its station kind.

    Raises ``ValueError`` if the stored table is missing a column, which would otherwise be silently read as null.
    """
    require_columns(open_table(spark, folder, name), kind, f"table {name} in {folder}")
    return open_table(spark, folder, name, kind.schema)


def require_columns(df: DataFrame, kind: StationKind, description: str) -> None:
    """Raise ``ValueError`` if ``df`` is missing any column required by the station kind."""
    if missing := [column for column in kind.columns if column not in df.columns]:
        raise ValueError(f"{description} lacks the columns {', '.join(missing)}")


def write_table(frame: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``frame`` as the table ``name`` and return a DataFrame that reads the written table.

    Rows are staged and swapped in only once fully written, so a failed write leaves the existing table intact.
    The previous version is kept under ``_replaced`` in the folder. Concurrent writers to a table are not supported.
    """
    spark = frame.sparkSession
    publish_table(spark, folder, name, frame.write.parquet)
    return spark.read.schema(frame.schema).parquet(table_path(folder, name))


def publish_table(
    spark: SparkSession, folder: str, name: str, write_fn: Callable[[str], None]
) -> None:
    """Call ``write_fn`` to write Parquet files to a staging folder, then swap that folder in as the table ``name``."""
    swap = _Switch(spark, folder, name, f"{name}-{uuid.uuid4().hex}")
    write_fn(swap.draft)
    # Recover only after writing, because ``write_fn`` may read the version that an earlier run left mid-swap.
    recover_table(spark, folder, name)
    swap.mark(_WHOLE)
    swap.finish()


def recover_table(spark: SparkSession, folder: str, name: str) -> None:
    """Complete any interrupted swap so that external readers also find the table at its path."""
    if pending_swap := _Switch.pending(spark, folder, name):
        pending_swap.finish()


def write_tables(
    dfs_by_name: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write independent tables in parallel and return DataFrames that read them, keyed by table name."""
    spark = next(iter(dfs_by_name.values())).sparkSession
    write_tasks = [
        partial(write_table, df, folder, name) for name, df in dfs_by_name.items()
    ]
    return dict(zip(dfs_by_name, run_in_parallel(spark, *write_tasks)))


@dataclass(frozen=True)
class _Switch:
    """A resumable swap that replaces a table with a staged ``version``. Every step is idempotent."""

    spark: SparkSession
    folder: str
    name: str
    version: str

    @classmethod
    def pending(cls, spark: SparkSession, folder: str, name: str) -> "_Switch | None":
        markers = list_markers(spark, f"{folder}/_switching/{name}")
        return (
            cls(spark, folder, name, markers[0].rpartition(".")[0]) if markers else None
        )

    @property
    def draft(self) -> str:
        return f"{self.folder}/draft-{self.version}"

    def mark(self, stage: str) -> None:
        create_marker(self.spark, self._marker(stage))

    def finish(self) -> None:
        target_path = table_path(self.folder, self.name)
        backup_path = f"{self.folder}/_replaced/{self.version}"
        if not self._has_reached(_CLEARED):
            move_folder(self.spark, target_path, backup_path)
            self.mark(_CLEARED)
        move_folder(self.spark, self.draft, target_path)
        # Order matters: if only the _WHOLE marker remained, recovery would move the new version out of the table path.
        for stage in filter(self._has_reached, (_WHOLE, _CLEARED)):
            rename(self.spark, self._marker(stage), f"{backup_path}.{stage}")

    def new_files(self) -> list[str]:
        """Return the new version's data files, which may be split between the staging folder and the table path."""
        locations = (
            [self.draft, table_path(self.folder, self.name)]
            if self._has_reached(_CLEARED)
            else [self.draft]
        )
        paths_by_name = {
            name: f"{location}/{name}"
            for location in locations
            for name in list_markers(self.spark, location)
        }
        return [
            path
            for name, path in paths_by_name.items()
            if not name.startswith(("_", "."))
        ]

    def _marker(self, stage: str) -> str:
        return f"{self.folder}/_switching/{self.name}/{self.version}.{stage}"

    def _has_reached(self, stage: str) -> bool:
        return exists(self.spark, self._marker(stage))
