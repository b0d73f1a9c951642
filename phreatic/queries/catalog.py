"""Queries on the station catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from phreatic.operators.catalog import (
    STATION_KEY,
    validate_catalog,
    deduplicate_catalog,
    is_stale,
    reconcile_stations,
    filter_rows_by_station,
    with_landing_age,
)
from phreatic.frames import materialize
from phreatic.operators.panel import nullify_non_finite
from phreatic.queries.defaults import RUN_DATE, STALE_AFTER_DAYS
from phreatic.session import new_scratch_path
from phreatic.sources.catalogs import (
    get_rejected_entries,
    scan_catalogs,
    get_valid_entries,
)
from phreatic.sources.tables import read_table, write_table
from phreatic.stations import STATION_KINDS, WELLS

SELECTED_SYSTEMS = ("Cuenca Orvalia", "Vega Ñarupe")


def catalog_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the stations in the YAML catalog files, writing invalid files and entries to ``catalog_rejects``."""
    scanned = materialize(scan_catalogs(read_table(spark, data_dir, "catalog_files")))
    write_table(
        get_rejected_entries(scanned),
        output_dir or new_scratch_path(spark),
        "catalog_rejects",
    )
    return get_valid_entries(scanned)


def catalog_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected YAML catalog files and entries, each with the problem to fix."""
    return get_rejected_entries(
        scan_catalogs(read_table(spark, data_dir, "catalog_files"))
    )


def catalog_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog entries that would break fetching or station matching, one row per problem."""
    return validate_catalog(read_table(spark, data_dir, "station_catalog"))


def stale_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations that must be fetched again because their landed file is missing or expired."""
    stations = deduplicate_catalog(read_table(spark, data_dir, "station_catalog"))
    stations_with_age = with_landing_age(
        stations, read_table(spark, data_dir, "landing_manifest"), RUN_DATE
    )
    return stations_with_age.filter(is_stale(STALE_AFTER_DAYS)).select(
        *STATION_KEY, "url", "landed_on", "age_days"
    )


def station_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the catalog, the manifest and the landed rows to find stations missing from any of them."""
    return reconcile_stations(
        read_table(spark, data_dir, "station_catalog"),
        read_table(spark, data_dir, "landing_manifest"),
        [
            (kind, read_table(spark, data_dir, kind.landed_table))
            for kind in STATION_KINDS
        ],
    )


def select_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed rows of the wells whose catalog system is in ``SELECTED_SYSTEMS``."""
    rows = nullify_non_finite(
        read_table(spark, data_dir, "well_days").drop("subsystem")
    )
    catalog = read_table(spark, data_dir, "station_catalog")
    return filter_rows_by_station(
        rows, catalog, WELLS, col("system").isin(*SELECTED_SYSTEMS)
    )
