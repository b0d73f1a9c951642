"""Daily well levels merged from manual and logger readings, with related data quality checks."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    expr,
    lit,
    shiftright,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from phreatic.operators.panel import (
    compute_daily_means,
    build_daily_panel,
    nullify_non_finite,
    build_station_profiles,
)
from phreatic.stations import WELLS


def coalesce_level(
    manual_col: str = "manual_level", logger_col: str = "continue_level"
) -> Column:
    """Return the manual level, falling back to the logger level when it is null."""
    return coalesce(manual_col, logger_col)


def build_daily_levels(
    readings: DataFrame,
    start: date | Column | None = None,
    end: date | Column | None = None,
) -> DataFrame:
    """Build a daily panel of each well's ``level`` and its ``level_source``."""
    source = when(col("manual_level").isNotNull(), "manual").when(
        col("continue_level").isNotNull(), "logger"
    )
    panel = build_daily_panel(readings, "well_id", WELLS.measures, start, end)
    return panel.select(
        "well_id", "ds", coalesce_level().alias("level"), source.alias("level_source")
    )


def compare_level_sources(readings: DataFrame) -> DataFrame:
    """Summarize, per well, the days covered by each source and the manual-minus-logger differences."""
    manual = col("manual_level")
    logger = col("continue_level")
    return (
        compute_daily_means(readings, "well_id", WELLS.measures)
        .groupBy("well_id")
        .agg(
            count_if(manual.isNotNull() & logger.isNull()).alias("n_manual_only"),
            count_if(manual.isNull() & logger.isNotNull()).alias("n_logger_only"),
            count(manual - logger).alias("n_both"),
            avg(manual - logger).alias("bias"),
            avg(F.abs(manual - logger)).alias("mae"),
            F.max(F.abs(manual - logger)).alias("max_abs_diff"),
        )
    )


def count_level_changes(stored_df: DataFrame, downloaded_df: DataFrame) -> DataFrame:
    """Summarize, per well in ``downloaded_df``, the daily levels that an overwrite would add, remove or change."""
    rename_map = {"manual_level": "old_manual", "continue_level": "old_logger"}
    old_df = stored_df.select("well_id", "ds", *rename_map).withColumnsRenamed(
        rename_map
    )
    new_df = downloaded_df.select(
        "well_id", "ds", *WELLS.measures, lit(1.0).alias("downloaded")
    )
    combined_df = old_df.unionByName(new_df, allowMissingColumns=True)
    old_level = coalesce_level("old_manual", "old_logger")
    new_level = coalesce_level()
    return (
        compute_daily_means(
            combined_df,
            "well_id",
            [*rename_map.values(), *WELLS.measures, "downloaded"],
        )
        .groupBy("well_id")
        .agg(
            count_if(old_level.isNull() & new_level.isNotNull()).alias("n_added"),
            count_if(old_level.isNotNull() & new_level.isNull()).alias("n_removed"),
            count(new_level - old_level).alias("n_kept"),
            avg(new_level - old_level).alias("mean_change"),
            F.max(F.abs(new_level - old_level)).alias("max_abs_change"),
            count("downloaded").alias("n_downloaded"),
        )
        .filter(col("n_downloaded") > 0)
        .drop("n_downloaded")
    )


def detect_attribute_drift(readings: DataFrame) -> DataFrame:
    """Find wells whose system or reference level differs on any day from the value kept by consolidation.

    Attributes rarely change, so each combination's days are shuffled as 64-day bitmaps instead of individual rows.
    """
    count_aliases = {"system": "n_system_days", "reference_level": "n_reference_days"}
    day_bitmaps = (
        nullify_non_finite(readings.filter(col("ds").isNotNull()))
        .groupBy(
            "well_id", shiftright(unix_date("ds"), 6).alias("word"), *count_aliases
        )
        .agg(
            F.min("ds").alias("since"),
            expr("bit_or(shiftleft(1L, pmod(unix_date(ds), 64)))").alias("days"),
        )
        .select(
            "well_id", "word", "since", "days", struct(*count_aliases).alias("seen")
        )
    )
    differs = {
        name: col("seen")[name].isNotNull() & ~equal_null(col("seen")[name], name)
        for name in count_aliases
    }
    day_counts = [
        bit_count(bit_or(when(differs[name], col("days")))).alias(alias)
        for name, alias in count_aliases.items()
    ]
    return (
        day_bitmaps.join(
            build_station_profiles(readings, "well_id", list(count_aliases)), "well_id"
        )
        .filter(differs["system"] | differs["reference_level"])
        .groupBy("well_id", *count_aliases, "word")
        .agg(*day_counts, F.min("since").alias("since"))
        .groupBy("well_id", *count_aliases)
        .agg(
            *[
                zeroifnull(F.sum(alias)).alias(alias)
                for alias in count_aliases.values()
            ],
            F.min("since").alias("first_change")
        )
    )
