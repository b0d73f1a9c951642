"""Ingestion stage: download the cataloged workbooks and land each station's daily rows.

An ingestion folder contains a ``<type>/landed`` store and the latest run's ``<type>/outcomes`` for each
station type, plus a network-wide ``missing_stations`` table. Landed rows record their landing date, so
an interrupted run is safe to restart: the stations it already landed count as fresh.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    lit,
    size,
    struct,
    when,
)

from phreatic.frames import create_empty_frame, materialize
from phreatic.operators.catalog import (
    STATION_KEY,
    is_stale,
    get_stations_by_kind,
    with_landing_age,
)
from phreatic.operators.sheets import (
    VALIDATION_RESULT_SCHEMA,
    parse_weather_workbooks,
    parse_well_workbooks,
)
from phreatic.operators.sparse import pivot_with_sparse_map
from phreatic.operators.tiling import fan_out_join, hash_salt
from phreatic.plans.downloading import join_responses
from phreatic.settings import IngestionSettings
from phreatic.sources.downloads import WorkbookSource
from phreatic.sources.store import KeyedStore, get_max_per_key
from phreatic.sources.tables import write_table
from phreatic.sources.workbooks import scan_sheets
from phreatic.stations import STATION_KINDS, WEATHER, WELL_LEVELS, WELLS, StationKind

_PARSERS = {WELLS.name: parse_well_workbooks, WEATHER.name: parse_weather_workbooks}
# Weather data lands in long format (one row per variable), so a new sheet requires no schema change.
_LANDED_SCHEMAS = {
    WELLS.name: WELLS.schema,
    WEATHER.name: "meteo_id string, ds date, variable string, system string, value double",
}
_LANDED_VALUE_COLUMNS = {WELLS.name: WELL_LEVELS, WEATHER.name: ("value",)}


def open_landing_store(
    spark: SparkSession, folder: str, kind: StationKind
) -> KeyedStore:
    """Open the store of landed rows for one station kind. Each row includes its ``landed_on`` date."""
    return KeyedStore(
        spark,
        f"{folder}/{kind.name}/landed",
        f"{_LANDED_SCHEMAS[kind.name]}, landed_on date",
        [kind.key],
    )


def read_landed_rows(
    store: KeyedStore, kind: StationKind, since_version: int = 0
) -> DataFrame:
    """Read the current rows of a landing store with the columns of ``kind``, as consolidation expects."""
    rows = store.read_with_versions().filter(col("version") >= since_version)
    if "variable" in rows.columns:
        rows = pivot_with_sparse_map(
            rows, [kind.key, "ds", *kind.attributes], kind.measures
        )
    return rows.select(*kind.columns)


def ingest(
    kind: StationKind,
    catalog: DataFrame,
    source: WorkbookSource,
    folder: str,
    settings: IngestionSettings,
    manifest: DataFrame | None = None,
) -> DataFrame:
    """Ingest the stale stations of one kind, retry the failures and return one outcome per station.

    ``status`` is ``fresh``, ``landed``, ``unreachable``, ``timeout``, ``unreadable`` or ``invalid``; failures
    have a ``reason``. A failed station keeps its existing rows. ``manifest`` lists externally landed files,
    which also count towards freshness.
    """
    store = open_landing_store(catalog.sparkSession, folder, kind)
    stations = _init_station_state(kind, catalog, manifest, store, settings.run_date)

    def ingest_batch(pending: DataFrame, timeout: float) -> DataFrame:
        if pending.isEmpty():
            return pending
        # Stations may share a URL, so workbooks are fetched, parsed and aggregated to daily rows per URL.
        parsed = _PARSERS[kind.name](
            scan_sheets(source.fetch(pending, timeout, settings.retries), "url"), "url"
        )
        attempted = materialize(
            join_responses(
                pending.drop(*parsed.verdicts.drop("url").columns), parsed.verdicts
            )
        )
        succeeded = attempted.filter(col("failure").isNull()).withColumnRenamed(
            "station_id", kind.key
        )
        if not succeeded.isEmpty():
            store.replace(
                fan_out_join(
                    parsed.days,
                    succeeded.withColumn("landed_on", lit(settings.run_date)),
                    "url",
                    kind.key,
                )
            )
        return attempted.withColumn("passes", col("passes") + 1)

    needs_refresh = is_stale(settings.expiry_days)
    batch_id = hash_salt("url", settings.waves)
    batches = [
        ingest_batch(stations.filter(needs_refresh & (batch_id == i)), settings.timeout)
        for i in range(settings.waves)
    ]
    first_pass = reduce(DataFrame.union, batches)
    second_pass = ingest_batch(
        first_pass.filter(col("failure").isNotNull()), settings.retry_timeout
    )
    final_state = (
        stations.filter(~needs_refresh)
        .union(first_pass.filter(col("failure").isNull()))
        .union(second_pass)
    )
    return write_table(
        _build_outcomes(final_state), f"{folder}/{kind.name}", "outcomes"
    )


def _init_station_state(
    kind: StationKind,
    catalog: DataFrame,
    manifest: DataFrame | None,
    store: KeyedStore,
    run_date: date,
) -> DataFrame:
    """Return each station's catalog entry and landing age, with zero ``passes`` and null validation results."""
    latest_landings = get_max_per_key(store, kind.key, "landed_on").select(
        lit(kind.name).alias("station_type"),
        col(kind.key).alias("station_id"),
        "landed_on",
    )
    state = with_landing_age(
        get_stations_by_kind(catalog, kind), manifest, run_date, latest_landings
    ).withColumn("passes", lit(0))
    return materialize(
        state.unionByName(
            create_empty_frame(store.spark, VALIDATION_RESULT_SCHEMA),
            allowMissingColumns=True,
        )
    )


def _build_outcomes(stations: DataFrame) -> DataFrame:
    has_landed = col("failure").isNull() & (col("passes") > 0)
    return stations.select(
        *STATION_KEY,
        coalesce("failure.status", when(has_landed, "landed"), lit("fresh")).alias(
            "status"
        ),
        "passes",
        when(has_landed, col("n_days")).otherwise(0).alias("n_days"),
        "url",
        "failure.reason",
        when(col("failure.status") == "invalid", col("defect")).alias("defect"),
        "skipped_sheets",
        "skipped_indexes",
    )


def ingest_network(
    catalog: DataFrame,
    source: WorkbookSource,
    folder: str,
    settings: IngestionSettings,
    manifest: DataFrame | None = None,
    kinds: Sequence[StationKind] = STATION_KINDS,
) -> DataFrame:
    """Run ``ingest`` for each of ``kinds`` sequentially, write ``missing_stations`` and return all outcomes."""
    outcomes = reduce(
        DataFrame.union,
        [ingest(kind, catalog, source, folder, settings, manifest) for kind in kinds],
    )
    missing = outcomes.filter(~col("status").isin("fresh", "landed"))
    write_table(
        missing.select(*STATION_KEY, "url", "status", "reason"),
        folder,
        "missing_stations",
    )
    return outcomes


def build_failure_report(outcomes: DataFrame) -> DataFrame:
    """Return one row per failed station (``sheet_index`` -1) and per skipped sheet, each with a ``reason`` code."""
    failed_stations = outcomes.filter(~col("status").isin("fresh", "landed")).select(
        *STATION_KEY, lit(-1), lit(None).cast("string"), coalesce("defect", "status")
    )
    sheet_columns = inline(arrays_zip("skipped_indexes", "skipped_sheets"))
    skipped_sheets = outcomes.select(*STATION_KEY, sheet_columns, lit("skipped_sheet"))
    return failed_stations.union(skipped_sheets).toDF(
        *STATION_KEY, "sheet_index", "sheet", "reason"
    )


def build_landing_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each landed station's day and value counts and how many times it landed since the last snapshot."""

    def summarise(kind: StationKind) -> DataFrame:
        n_values = reduce(
            lambda left, right: left + right,
            map(count, _LANDED_VALUE_COLUMNS[kind.name]),
        )
        landing_stats = struct(
            "version",
            size(collect_set("ds")).cast("bigint").alias("n_days"),
            F.min("ds").alias("first_day"),
            F.max("ds").alias("last_day"),
            n_values.alias("n_values"),
        )
        return (
            open_landing_store(spark, folder, kind)
            .history()
            .groupBy(col(kind.key).alias("station_id"), "version")
            .agg(landing_stats.alias("landing"))
            .groupBy("station_id")
            .agg(
                F.max("landing").alias("latest"),
                count("*").cast("int").alias("times_landed"),
            )
            .select(
                lit(kind.name).alias("station_type"),
                "station_id",
                "latest.*",
                "times_landed",
            )
            .drop("version")
        )

    return reduce(DataFrame.union, map(summarise, STATION_KINDS))
