"""Parse manually maintained YAML station catalogs into a typed DataFrame."""

import math
import sys
from collections.abc import Iterator

import pyarrow as pa
import yaml
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit, substring_index
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from phreatic.frames import spread
from phreatic.sources.files import exists
from phreatic.stations import STATION_KINDS

_TEXT_FIELDS = ("station_id", "url", "system", "subsystem")
_NUMBER_FIELDS = ("utm_east", "utm_north")
_SCAN_SCHEMA = (
    "file_path string, entry_pos int, station_type string, station_id string, url string, "
    "system string, subsystem string, utm_east double, utm_north double, problem string"
)


def _parse_text(value: object) -> str | None:
    return None if value is None or isinstance(value, (list, dict, set)) else str(value)


def _parse_number(value: object) -> float | None:
    is_number = type(value) in (int, float) and abs(value) <= sys.float_info.max
    return float(value) if is_number and math.isfinite(value) else None


def _parse_entry(position: int, item: object) -> dict:
    fields = item if isinstance(item, dict) else {}
    entry = {name: _parse_text(fields.get(name)) for name in _TEXT_FIELDS}
    entry |= {name: _parse_number(fields.get(name)) for name in _NUMBER_FIELDS}
    return entry | {
        "entry_pos": position,
        "problem": "no_id" if entry["station_id"] is None else None,
    }


def _parse_entries(body: str | None) -> list[dict]:
    try:
        items = yaml.load(body or "", getattr(yaml, "CSafeLoader", yaml.SafeLoader))
    except (yaml.YAMLError, ValueError, LookupError, AttributeError, RecursionError):
        return [{"problem": "malformed"}]
    if items is None or items == []:
        return [{"problem": "empty"}]
    if not isinstance(items, list):
        return [{"problem": "not_a_list"}]
    return [
        _parse_entry(position, item) for position, item in enumerate(items, start=1)
    ]


def scan_catalogs(files: DataFrame) -> DataFrame:
    """Parse ``(file_path, station_type, body)`` rows into one row per catalog entry.

    An invalid file produces a single error row instead. ``problem`` is null for valid entries and
    otherwise ``no_id``, ``empty``, ``malformed`` or ``not_a_list``.
    """
    schema = StructType.fromDDL(_SCAN_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                file | entry
                for file in batch.to_pylist()
                for entry in _parse_entries(file["body"])
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return spread(
        files.select("file_path", "station_type", "body"), "file_path"
    ).mapInArrow(parse_batches, schema)


def get_valid_entries(scanned: DataFrame) -> DataFrame:
    """Return the ``scan_catalogs`` entries that have a station ID, filling a null subsystem with ``''``."""
    return (
        scanned.where(col("problem").isNull()).drop("problem").fillna({"subsystem": ""})
    )


def get_rejected_entries(scanned: DataFrame) -> DataFrame:
    """Return the invalid files (null ``entry_pos``) and invalid entries from ``scan_catalogs``."""
    return scanned.where(col("problem").isNotNull()).select(
        "file_path", "entry_pos", "problem"
    )


def read_yaml_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``wells.yaml`` and ``meteo.yaml`` from ``folder``. ``entry_no`` preserves the order within each file."""
    station_types = [kind.name for kind in STATION_KINDS]
    paths = [
        path for name in station_types if exists(spark, path := f"{folder}/{name}.yaml")
    ]
    if not paths:
        raise FileNotFoundError(f"{folder} holds no station list")
    files = spark.read.text(paths, wholetext=True).select(
        col("_metadata.file_name").alias("file_path"),
        substring_index("_metadata.file_name", ".", 1).alias("station_type"),
        col("value").alias("body"),
    )
    type_index = array_position(lit(station_types), col("station_type"))
    return scan_catalogs(files).withColumn(
        "entry_no", (col("entry_pos") - 1) * len(station_types) + type_index
    )
