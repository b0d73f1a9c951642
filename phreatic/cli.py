"""Command-line interface. Run ``python -m phreatic <command> --help`` for details on each command."""

import argparse
from collections.abc import Sequence
from dataclasses import MISSING, fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from phreatic.frames import materialize
from phreatic.plans.consolidation import (
    consolidate_files,
    publish_consolidated,
    publish_staged,
    run_consolidation,
)
from phreatic.plans.end_to_end import EndToEnd
from phreatic.plans.features import FeatureTables, run_preparation
from phreatic.plans.ingestion import (
    ingest_network,
    read_landed_rows,
    open_landing_store,
)
from phreatic.plans.level_model import LevelSettings, train_and_predict
from phreatic.plans.open_variables import prepare_from_files
from phreatic.plans.station_files import export_workbooks, run_on_store
from phreatic.plans.wide_export import export_wide
from phreatic.session import build_session
from phreatic.settings import IngestionSettings, PreparationSettings, UtmZone
from phreatic.sources.catalogs import (
    read_yaml_catalog,
    get_rejected_entries,
    get_valid_entries,
)
from phreatic.sources.downloads import HttpSource, MirrorSource, WorkbookSource
from phreatic.sources.folders import read_folder
from phreatic.sources.tables import has_table, read_table, write_table
from phreatic.stations import STATION_KINDS, WEATHER, StationKind


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in the active Spark session, creating a session if needed."""
    options = _build_parser().parse_args(argv)
    options.run(SparkSession.getActiveSession() or build_session(), options)


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fetch the stale stations' workbooks and land their daily rows."""
    results = ingest_network(
        _load_catalog(spark, options),
        _create_workbook_source(spark, options),
        options.output,
        _settings(IngestionSettings, options),
        _read_optional_table(spark, options, "landing_manifest"),
        _get_station_kinds(options),
    )
    results.groupBy("station_type", "status").count().orderBy(
        "station_type", "status"
    ).show()


def _consolidate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Consolidate landed rows, from an ingestion folder or Parquet tables, into gap-free daily series."""
    for kind in _get_station_kinds(options):
        kind = kind.measuring(options.variables) if kind == WEATHER else kind
        store = open_landing_store(spark, options.input, kind)
        if store.exists():
            kind = kind.opened() if kind.name == WEATHER.name else kind
            table = publish_consolidated(
                read_landed_rows(store, kind), kind, options.output
            )
        else:
            table = run_consolidation(spark, kind, options.input, options.output)
        print(f"{kind.consolidated_table}: {table.count()} rows")


def _consolidate_files(spark: SparkSession, options: argparse.Namespace) -> None:
    """Consolidate the per-station workbooks under wells/ and meteo/ of a folder."""
    staged = consolidate_files(read_folder(spark, options.input), options.output)
    publish_staged(staged, options.output)
    print(f"staged: {staged.count()} rows")


def _prepare(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build the feature tables from consolidated or landed rows."""
    settings = _settings(PreparationSettings, options)
    tables = run_preparation(
        spark, options.input, options.output, settings, _load_catalog(spark, options)
    )
    _report_prepared_tables(tables, options.output, options)


def _prepare_files(spark: SparkSession, options: argparse.Namespace) -> None:
    """Turn the per-station workbooks of a folder into training and test series; needs no catalog."""
    settings = _settings(PreparationSettings, options)
    prepared = prepare_from_files(
        read_folder(spark, options.input), options.output, settings
    )
    print(f"prepared_series: {prepared.count()} rows")


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest, consolidate and prepare; a rerun skips completed stages."""
    landed_tables = {
        kind.name: _read_optional_table(spark, options, kind.landed_table)
        for kind in STATION_KINDS
    }
    pipeline = EndToEnd(
        _load_catalog(spark, options),
        _create_workbook_source(spark, options),
        options.output,
        _settings(IngestionSettings, options),
        _settings(PreparationSettings, options),
        {name: df for name, df in landed_tables.items() if df is not None},
        _read_optional_table(spark, options, "landing_manifest"),
    )
    _report_prepared_tables(pipeline.run(), pipeline.run_folder, options)


def _run_store(spark: SparkSession, options: argparse.Namespace) -> None:
    """Land the missing and expired stations as workbooks in a store, then consolidate all its workbooks."""
    settings = _settings(IngestionSettings, options)
    staged = run_on_store(
        _load_catalog(spark, options),
        _create_workbook_source(spark, options),
        options.output,
        settings,
    )
    print(f"staged: {staged.count()} rows")


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export landed rows as one workbook per station."""
    landed_tables = [
        (kind, read_table(spark, options.input, kind.landed_table))
        for kind in _get_station_kinds(options)
    ]
    print(
        f"{options.output}: {export_workbooks(landed_tables, options.output).count()} rows"
    )


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fit one level model to a folder's training table, and predict and score its test table."""
    tables = FeatureTables.read(spark, options.input)
    settings = _settings(LevelSettings, options)
    print(
        f"level_predictions: {train_and_predict(tables, options.output, settings).count()} rows"
    )


def _report_prepared_tables(
    tables: FeatureTables, folder: str, options: argparse.Namespace
) -> None:
    if options.wide:
        export_wide(tables, folder)
    print(
        f"{folder}: {tables.train.count()} training rows, {tables.test.count()} test rows"
    )


def _load_catalog(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load the input folder's ``station_catalog`` table, falling back to its ``wells.yaml`` and ``meteo.yaml``."""
    if has_table(spark, options.input, "station_catalog"):
        return read_table(spark, options.input, "station_catalog")
    entries = materialize(read_yaml_catalog(spark, options.input))
    write_table(get_rejected_entries(entries), options.output, "catalog_rejects")
    return get_valid_entries(entries)


def _read_optional_table(
    spark: SparkSession, options: argparse.Namespace, name: str
) -> DataFrame | None:
    return (
        read_table(spark, options.input, name)
        if has_table(spark, options.input, name)
        else None
    )


def _create_workbook_source(
    spark: SparkSession, options: argparse.Namespace
) -> WorkbookSource:
    return (
        MirrorSource(read_table(spark, options.input, "source_workbooks"))
        if options.mirror
        else HttpSource()
    )


def _get_station_kinds(options: argparse.Namespace) -> list[StationKind]:
    return [kind for kind in STATION_KINDS if options.station_type in (None, kind.name)]


def _settings[Settings](
    settings_class: type[Settings], options: argparse.Namespace
) -> Settings:
    return settings_class(
        **{field.name: getattr(options, field.name) for field in fields(settings_class)}
    )


def _names(text: str) -> tuple[str, ...]:
    return tuple(text.split(","))


def _build_parser() -> argparse.ArgumentParser:
    value_parsers = {
        date: date.fromisoformat,
        UtmZone: UtmZone.parse,
        tuple[str, ...]: _names,
    }
    parser = argparse.ArgumentParser(
        prog="phreatic", description="Daily feature tables from station readings."
    )
    commands = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler, *settings_classes: type
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        command.add_argument("input", help="folder to read from")
        command.add_argument("output", help="folder to write to")
        for settings_class in settings_classes:
            group = command.add_argument_group(
                settings_class.__name__, settings_class.__doc__.replace("``", "")
            )
            for field in fields(settings_class):
                is_required = field.default is MISSING
                default = (
                    ",".join(field.default)
                    if isinstance(field.default, tuple)
                    else field.default
                )
                group.add_argument(
                    f"--{field.name.replace('_', '-')}",
                    type=value_parsers.get(field.type, field.type),
                    required=is_required,
                    default=default,
                    help="yyyy-mm-dd" if is_required else "default: %(default)s",
                )
        return command

    ingest = add_command("ingest", _ingest, IngestionSettings)
    consolidate = add_command("consolidate", _consolidate)
    consolidate.add_argument(
        "--variables",
        type=_names,
        default=",".join(WEATHER.measures),
        help="default: %(default)s",
    )
    add_command("consolidate-files", _consolidate_files)
    prepare = add_command("prepare", _prepare, PreparationSettings)
    add_command("prepare-files", _prepare_files, PreparationSettings)
    run = add_command("run", _run, IngestionSettings, PreparationSettings)
    run_store = add_command("run-store", _run_store, IngestionSettings)
    export = add_command("export", _export)
    add_command("train", _train, LevelSettings)
    for command in (ingest, consolidate, export):
        command.add_argument(
            "--station-type",
            choices=[kind.name for kind in STATION_KINDS],
            help="default: both",
        )
    for command in (ingest, run, run_store):
        command.add_argument(
            "--mirror",
            action="store_true",
            help="read the table source_workbooks, not the web",
        )
    for command in (prepare, run):
        command.add_argument(
            "--wide",
            action="store_true",
            help="also write one 0/1 column per indicator",
        )
    return parser
