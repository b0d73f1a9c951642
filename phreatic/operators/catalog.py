"""Station catalog deduplication, validation, freshness checks and reconciliation."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    datediff,
    explode,
    lit,
    regexp_extract,
    to_date,
    when,
    zeroifnull,
)

from phreatic.functions.geodesy import inside_zone
from phreatic.functions.parsing import finite_or_null, has_text
from phreatic.stations import STATION_KINDS, StationKind

STATION_KEY = ["station_type", "station_id"]

_LANDED_FILE_PATTERN = (
    rf"(?s)^({'|'.join(kind.name for kind in STATION_KINDS)})/(.*)\.xlsx\z"
)


def deduplicate_catalog(catalog: DataFrame) -> DataFrame:
    """Keep the entry with the lowest ``entry_no`` for each station."""
    row_number = F.row_number().over(
        Window.partitionBy(*STATION_KEY).orderBy("entry_no")
    )
    return (
        catalog.withColumn("_place", row_number)
        .filter(col("_place") == 1)
        .drop("_place")
    )


def get_stations_by_kind(catalog: DataFrame, kind: StationKind) -> DataFrame:
    """Return the deduplicated entries for one station kind, filling null subsystems with ``''``."""
    return deduplicate_catalog(catalog.filter(col("station_type") == kind.name)).fillna(
        {"subsystem": ""}
    )


def enrich_with_catalog(
    daily_df: DataFrame, catalog: DataFrame, kind: StationKind
) -> DataFrame:
    """Add each station's system and subsystem to daily rows, dropping rows of stations not in the catalog."""
    station_attributes = get_stations_by_kind(catalog, kind).select(
        col("station_id").alias(kind.key), "system", "subsystem"
    )
    return daily_df.join(station_attributes, kind.key).select(*kind.columns)


def filter_rows_by_station(
    df: DataFrame, catalog: DataFrame, kind: StationKind, condition: Column
) -> DataFrame:
    """Keep the rows of stations whose catalog entry satisfies ``condition``."""
    station_keys = (
        get_stations_by_kind(catalog, kind)
        .filter(condition)
        .select(col("station_id").alias(kind.key))
    )
    return df.join(station_keys, kind.key, "left_semi")


def validate_catalog(catalog: DataFrame) -> DataFrame:
    """Return one row per entry and ``problem`` that would break fetching or station matching."""
    first_entries = catalog.groupBy(*STATION_KEY).agg(
        F.min("entry_no").alias("first_no")
    )
    has_coordinates = (
        finite_or_null("utm_east").isNotNull() & finite_or_null("utm_north").isNotNull()
    )
    checks = {
        "repeated": col("entry_no") > col("first_no"),
        "no_url": ~has_text(col("url")),
        "no_system": ~has_text(col("system")),
        "no_coordinates": ~has_coordinates,
        "out_of_range": has_coordinates
        & ~inside_zone(col("utm_east"), col("utm_north")),
    }
    problems = array_compact(
        array(*[when(condition, name) for name, condition in checks.items()])
    )
    return catalog.join(first_entries, STATION_KEY).select(
        "entry_no", explode(problems).alias("problem"), *STATION_KEY
    )


def with_landing_age(
    stations: DataFrame,
    manifest: DataFrame | None,
    run_date: date,
    landings: DataFrame | None = None,
) -> DataFrame:
    """Add each station's latest landing date (``landed_on``) and its ``age_days``; both are null if unknown.

    The date is the later of the ``manifest`` date for the file ``<station_type>/<station_id>.xlsx``
    and the station's date in ``landings`` (``station_type``, ``station_id``, ``landed_on``).
    """
    file_path = concat("station_type", lit("/"), "station_id", lit(".xlsx")).alias(
        "file_path"
    )
    landing_dfs = []
    if manifest is not None:
        landing_dfs.append(
            manifest.select("file_path", to_date("created_at").alias("landed_on"))
        )
    if landings is not None:
        landing_dfs.append(landings.select(file_path, "landed_on"))
    if landing_dfs:
        latest = (
            reduce(DataFrame.union, landing_dfs)
            .groupBy("file_path")
            .agg(F.max("landed_on").alias("landed_on"))
        )
        with_dates = (
            stations.select("*", file_path)
            .join(latest, "file_path", "left")
            .drop("file_path")
        )
    else:
        with_dates = stations.withColumn("landed_on", lit(None).cast("date"))
    return with_dates.withColumn("age_days", datediff(lit(run_date), "landed_on"))


def is_stale(expiry_days: int) -> Column:
    """Match ``with_landing_age`` rows whose data never landed or landed more than ``expiry_days`` ago."""
    return col("age_days").isNull() | (col("age_days") > expiry_days)


def reconcile_stations(
    catalog: DataFrame,
    manifest: DataFrame,
    landed: Sequence[tuple[StationKind, DataFrame]],
) -> DataFrame:
    """Return one row per station in the catalog, manifest or landed data, summarizing each source's coverage."""
    source_dfs = [
        catalog.select(*STATION_KEY, "entry_no"),
        manifest.filter(col("file_path").rlike(_LANDED_FILE_PATTERN)).select(
            regexp_extract("file_path", _LANDED_FILE_PATTERN, 1).alias("station_type"),
            regexp_extract("file_path", _LANDED_FILE_PATTERN, 2).alias("station_id"),
            "file_path",
        ),
    ]
    for kind, df in landed:
        daily_counts = df.groupBy(col(kind.key).alias("station_id"), "ds").agg(
            count("*").alias("n_rows")
        )
        source_dfs.append(daily_counts.withColumn("station_type", lit(kind.name)))
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        source_dfs,
    )
    return combined_df.groupBy(*STATION_KEY).agg(
        count("entry_no").alias("n_entries"),
        (count("file_path") > 0).alias("has_file"),
        zeroifnull(F.sum("n_rows")).alias("n_rows"),
        count("ds").alias("n_days"),
        F.max("ds").alias("last_day"),
    )
