"""Streaming ingestion of published well workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from phreatic.frames import materialize
from phreatic.operators.catalog import get_stations_by_kind
from phreatic.operators.sheets import parse_well_workbooks
from phreatic.operators.tiling import fan_out_join
from phreatic.sources.store import KeyedStore, get_max_per_key
from phreatic.sources.workbooks import scan_sheets
from phreatic.stations import WELLS
from phreatic.streaming.jobs import StreamingJob, for_each_new_batch

_LEVELS_SCHEMA = "well_id string, ds date, file_id bigint, reference_level double, manual_level double, continue_level double"
_QUARANTINE_SCHEMA = "file_id bigint, url string, status string, reason string"


def get_workbook_quarantine_store(spark: SparkSession, folder: str) -> KeyedStore:
    """Return the store in ``folder`` of files rejected by ``start_latest_well_workbooks_job``, with their reasons."""
    return KeyedStore(spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA, ["file_id"])


def start_latest_well_workbooks_job(
    workbooks_df: DataFrame, catalog_df: DataFrame, folder: str
) -> StreamingJob:
    """Maintain each well's daily levels from the valid file with the highest ``file_id`` at its URL.

    Invalid files are quarantined. Neither they nor late-arriving older files overwrite valid data.
    """
    spark = workbooks_df.sparkSession
    store = KeyedStore(spark, f"{folder}/well_levels", _LEVELS_SCHEMA, ["well_id"])
    wells_df = get_stations_by_kind(catalog_df, WELLS).select(
        col("station_id").alias("well_id"), "url"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        files_df = batch_df.join(wells_df, "url", "left_semi").select(
            struct("file_id", "url").alias("file"), "body"
        )
        parsed = parse_well_workbooks(scan_sheets(files_df, "file"), "file")
        validation_df = parsed.verdicts.select("file.*", "failure.*")
        get_workbook_quarantine_store(spark, folder).replace(
            validation_df.filter(col("status").isNotNull()), batch_id
        )

        latest_files_df = (
            validation_df.filter(col("status").isNull())
            .groupBy("url")
            .agg(F.max("file_id").alias("file_id"))
        )
        stored_ids_df = get_max_per_key(store, "well_id", "file_id").withColumnRenamed(
            "file_id", "held_id"
        )
        updated_wells_df = materialize(
            wells_df.join(latest_files_df, "url")
            .join(stored_ids_df, "well_id", "left")
            .filter(col("held_id").isNull() | (col("file_id") > col("held_id")))
        )
        daily_df = parsed.days.withColumn("file_id", col("file.file_id"))
        store.replace(
            fan_out_join(daily_df, updated_wells_df, "file_id", "well_id"), batch_id
        )

    return StreamingJob(
        [for_each_new_batch(workbooks_df, store, process_batch)], store.read
    )
