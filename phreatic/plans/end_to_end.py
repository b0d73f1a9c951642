"""End-to-end pipeline that runs ingestion, consolidation and preparation in order.

The work folder persists the station stores across runs and has one subfolder per run date under
``runs``. Stages exchange data only through written tables and create a completion marker when they
finish, so a restarted run skips the completed stages.
"""

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from phreatic.frames import create_empty_frame
from phreatic.plans.consolidation import open_station_store, publish_consolidated
from phreatic.plans.features import FeatureTables, prepare_features
from phreatic.plans.ingestion import (
    ingest_network,
    read_landed_rows,
    open_landing_store,
)
from phreatic.session import run_in_parallel
from phreatic.settings import IngestionSettings, PreparationSettings
from phreatic.sources.downloads import WorkbookSource
from phreatic.sources.files import create_marker, exists, list_markers
from phreatic.sources.store import KeyedStore
from phreatic.sources.tables import has_table, read_daily_table
from phreatic.stations import StationKind


@dataclass(frozen=True)
class EndToEnd:
    """A single pipeline run, from published workbooks to feature tables.

    ``initial_rows`` maps each station type to the rows used to seed a new store, and ``manifest``
    records when those rows were landed.
    """

    catalog: DataFrame
    source: WorkbookSource
    folder: str
    ingestion: IngestionSettings
    preparation: PreparationSettings
    initial_rows: Mapping[str, DataFrame] = field(default_factory=dict)
    manifest: DataFrame | None = None

    @property
    def spark(self) -> SparkSession:
        return self.catalog.sparkSession

    @property
    def run_folder(self) -> str:
        return f"{self.folder}/runs/{self.ingestion.run_date}"

    def run(self) -> FeatureTables:
        """Run the stages that have not finished yet and return the feature tables."""
        self._require_same_settings()
        stages = {
            "ingest": self.refresh_stores,
            "consolidate": self.consolidate,
            "prepare": self.prepare,
        }
        for name, stage in stages.items():
            marker = f"{self.run_folder}/finished/{name}"
            if not exists(self.spark, marker):
                stage()
                create_marker(self.spark, marker)
        return FeatureTables.read(self.spark, self.run_folder)

    def refresh_stores(self) -> None:
        """Ingest the stale stations and replace their rows in the station stores."""
        ingestion_folder = f"{self.folder}/ingestion"
        ingest_network(
            self.catalog, self.source, ingestion_folder, self.ingestion, self.manifest
        )

        def refresh_store(kind: StationKind) -> None:
            landing_store = open_landing_store(self.spark, ingestion_folder, kind)
            store = self._store(kind)
            # Version n of a station store includes the first n landing commits, regardless of which run wrote them.
            store.replace(
                read_landed_rows(landing_store, kind, since_version=store.version()),
                landing_store.version() + 1,
            )

        run_in_parallel(
            self.spark,
            *[partial(refresh_store, kind) for kind in self.preparation.kinds],
        )

    def consolidate(self) -> None:
        """Write ``wells_data`` and ``meteo_data`` from the station stores."""

        def publish(kind: StationKind) -> None:
            publish_consolidated(self._store(kind).read(), kind, self.run_folder)

        run_in_parallel(
            self.spark, *[partial(publish, kind) for kind in self.preparation.kinds]
        )

    def prepare(self) -> None:
        """Write the feature tables from the consolidated tables."""

        def read_consolidated(kind: StationKind) -> DataFrame:
            if not has_table(self.spark, self.run_folder, kind.consolidated_table):
                return create_empty_frame(self.spark, kind.schema)
            return read_daily_table(
                self.spark, self.run_folder, kind.consolidated_table, kind
            )

        prepare_features(
            self.catalog,
            *map(read_consolidated, self.preparation.kinds),
            self.run_folder,
            self.preparation,
        )

    def _require_same_settings(self) -> None:
        """Raise if the run was started with different settings, since its completed stages cannot be reused."""
        folder = f"{self.run_folder}/settings"
        digest = hashlib.sha256(repr(self.preparation).encode()).hexdigest()
        stored_digests = list_markers(self.spark, folder)
        if not stored_digests:
            create_marker(self.spark, f"{folder}/{digest}")
        elif stored_digests != [digest]:
            raise ValueError(
                f"{self.run_folder} was started with other settings; prepare from it into a new folder"
            )

    def _store(self, kind: StationKind) -> KeyedStore:
        initial_df = create_empty_frame(self.spark, kind.schema)
        if kind.name in self.initial_rows:
            initial_df = initial_df.unionByName(
                self.initial_rows[kind.name], allowMissingColumns=True
            )
        return open_station_store(initial_df, kind, f"{self.folder}/stores/{kind.name}")
