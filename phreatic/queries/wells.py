"""Queries on daily well levels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, sequence

from phreatic.frames import materialize, spread
from phreatic.functions.calendar import split_label
from phreatic.operators import outages
from phreatic.operators.encoding import add_indicator_vector, indicator_names
from phreatic.operators.levels import (
    detect_attribute_drift,
    build_daily_levels,
    compare_level_sources,
)
from phreatic.operators.panel import build_station_profiles
from phreatic.operators.seasonal import explode_imputed_series
from phreatic.plans.features import publish_split
from phreatic.plans.wells import WellPipeline
from phreatic.queries.defaults import PREPARATION
from phreatic.session import new_scratch_path
from phreatic.sources.tables import read_table, write_table, write_tables

MAX_GAP_LIMIT = 60


def build_well_pipeline(spark: SparkSession, data_dir: str) -> WellPipeline:
    """Build the well pipeline from the ingested ``well_days`` table in ``data_dir``."""
    return WellPipeline(read_table(spark, data_dir, "well_days"), PREPARATION)


def manual_logger_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each well's manual and logger levels, since preparation coalesces them into one series."""
    return compare_level_sources(read_table(spark, data_dir, "well_days"))


def attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find wells whose system or reference level changes over time, which consolidation would hide."""
    return detect_attribute_drift(read_table(spark, data_dir, "well_days"))


def recent_well_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one level per well and day for the last five years, preferring manual over logger readings."""
    return build_well_pipeline(spark, data_dir).recent_levels()


def train_test_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the daily levels as train and test tables, sorted by date within each well, and return their union."""
    levels = build_daily_levels(
        read_table(spark, data_dir, "well_days"),
        PREPARATION.train_start,
        PREPARATION.test_end,
    )
    labelled = levels.select(
        "well_id", "ds", "level", split_label(col("ds"), PREPARATION).alias("split")
    )
    ordered = materialize(labelled.sortWithinPartitions("well_id", "ds"))
    train, test = publish_split(ordered, output_dir or new_scratch_path(spark))
    return train.union(test)


def null_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day with a null level and its position in the null run, flagging runs too long to fill as outages."""
    runs = outages.find_null_runs(
        build_daily_levels(read_table(spark, data_dir, "well_days")), "well_id", "level"
    )
    return runs.withColumn("is_outage", col("run_length") > PREPARATION.max_gap)


def truncate_after_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each well's daily levels since its last outage."""
    levels = build_daily_levels(read_table(spark, data_dir, "well_days")).drop(
        "level_source"
    )
    return outages.truncate_after_gap(levels, "well_id", "level", PREPARATION.max_gap)


def gap_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much recent history is retained at each maximum gap threshold."""
    sweep_results = outages.sweep_gap_limits(
        build_well_pipeline(spark, data_dir).recent_levels(),
        "well_id",
        "level",
        MAX_GAP_LIMIT,
    )
    return sweep_results.withColumnsRenamed(
        {"n_kept": "n_wells_kept", "n_cut": "n_wells_cut", "n_lost": "n_wells_lost"}
    )


def clean_well_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recent levels since each well's last outage, linearly interpolated and labelled as train or test."""
    levels = build_well_pipeline(spark, data_dir).interpolated_levels()
    was_filled = col("n_filled") > 0
    split = split_label(col("ds"), PREPARATION)
    return levels.select(
        "well_id", "ds", "level", was_filled.alias("was_filled"), split.alias("split")
    )


def one_hot_systems(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode the system for each well and day, and write the indicator names in vector order."""
    wells = materialize(
        build_station_profiles(
            read_table(spark, data_dir, "well_days"), "well_id", ["system"]
        )
    )
    names = write_table(
        indicator_names(wells, ["system"]),
        output_dir or new_scratch_path(spark),
        "indicator_names",
    )
    encoded = add_indicator_vector(wells, "system", names)
    days = explode(sequence("first_day", "last_day"))
    return spread(encoded, "well_id").select(
        "well_id", days.alias("ds"), "system", "indicators"
    )


def impute_wells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute recent levels since each well's last outage by seasonal decomposition, and write the imputation log."""
    pipeline = build_well_pipeline(spark, data_dir)
    write_table(
        pipeline.imputation_log(),
        output_dir or new_scratch_path(spark),
        "well_imputation_log",
    )
    return (
        explode_imputed_series(pipeline.imputed, "well_id")
        .drop("variable")
        .withColumnRenamed("value", "level")
    )


def well_imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing dates and imputation status for each well in ``impute_wells``."""
    return build_well_pipeline(spark, data_dir).imputation_log().drop("variable")


def prepare_wells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the truncated, imputed and clustered well panel, and write the imputation log and k search results."""
    pipeline = build_well_pipeline(spark, data_dir)
    write_tables(pipeline.reports(), output_dir or new_scratch_path(spark))
    return pipeline.panel()
