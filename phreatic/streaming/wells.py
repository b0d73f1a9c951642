"""Streaming jobs for logger and manual well readings."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    get,
    inline,
    lit,
    sort_array,
    struct,
    to_date,
    transform,
)

from phreatic.operators.readings import (
    get_rejected_logger_rows,
    validate_manual_rows,
    get_valid_logger_rows,
)
from phreatic.sources.tables import table_path
from phreatic.streaming.jobs import StreamingJob, upsert


def start_daily_logger_levels_job(logger_df: DataFrame, folder: str) -> StreamingJob:
    """Maintain the count, mean, min and max of valid readings per well and day; invalid rows go to ``quarantine``."""
    daily_groups = get_valid_logger_rows(logger_df).groupBy("well_id", "ds")
    levels_df = daily_groups.agg(
        count("*").alias("n_valid"),
        avg("level").alias("continue_level"),
        F.min("level").alias("min_level"),
        F.max("level").alias("max_level"),
    )
    job = upsert(levels_df, f"{folder}/daily_levels", ["well_id", "ds"])
    quarantine_writer = (
        get_rejected_logger_rows(logger_df)
        .writeStream.format("parquet")
        .options(
            path=table_path(folder, "quarantine"),
            checkpointLocation=f"{folder}/quarantine_checkpoint",
        )
    )
    return StreamingJob([*job.writers, quarantine_writer], job.table)


def start_merged_levels_job(
    manual_df: DataFrame, logger_df: DataFrame, folder: str
) -> StreamingJob:
    """Maintain ``level`` per well and day: the mean of manual readings, however late, else the logger mean."""
    manual_levels_df = (
        validate_manual_rows(manual_df).select("well_id", "ds", "manual_level").dropna()
    )
    logger_levels_df = get_valid_logger_rows(logger_df).select(
        "well_id", "ds", col("level").alias("continue_level")
    )
    daily_groups = manual_levels_df.unionByName(
        logger_levels_df, allowMissingColumns=True
    ).groupBy("well_id", "ds")
    levels_df = daily_groups.agg(
        count("manual_level").alias("n_manual"),
        count("continue_level").alias("n_logger"),
        coalesce(avg("manual_level"), avg("continue_level")).alias("level"),
    )
    return upsert(levels_df, f"{folder}/merged_levels", ["well_id", "ds"])


def start_logger_outages_job(
    logger_df: DataFrame, folder: str, until: date, max_gap: int
) -> StreamingJob:
    """Track gaps of more than ``max_gap`` days without valid readings, from a well's first reading up to ``until``.

    The state per well is its set of observed dates, so it is bounded by the date range. A well's outages are
    stored in a single row, so gaps filled by late readings disappear with the next upsert.
    """

    def build_gap_after(day: Column, index: Column) -> Column:
        next_observed_day = get("days", index + 1)
        last_day = coalesce(date_sub(next_observed_day, 1), lit(until))
        return struct(
            date_add(day, 1).alias("first_day"),
            last_day.alias("last_day"),
            datediff(last_day, day).cast("bigint").alias("n_days"),
            next_observed_day.isNull().alias("is_open"),
        )

    valid_df = get_valid_logger_rows(logger_df).filter(col("ds") <= until)
    observed_days_df = valid_df.groupBy("well_id").agg(
        sort_array(collect_set("ds")).alias("days")
    )
    outages = F.filter(
        transform("days", build_gap_after), lambda gap: gap["n_days"] > max_gap
    )
    job = upsert(
        observed_days_df.select("well_id", outages.alias("outages")),
        f"{folder}/outages",
        ["well_id"],
    )
    return StreamingJob(
        job.writers, lambda: job.table().select("well_id", inline("outages"))
    )


def start_logger_freshness_job(
    logger_df: DataFrame, folder: str, today: date, expiry_days: int
) -> StreamingJob:
    """Maintain data freshness and late-arrival metrics per well.

    A well that stops reporting triggers no updates, so ``is_stale`` is computed at read time.
    """
    measured_on = to_date("fecha")
    received_on = to_date("received_at")
    freshness_df = logger_df.groupBy("well_id").agg(
        count("*").alias("n_rows"),
        F.max(measured_on).alias("last_day"),
        F.max(received_on).alias("last_received_on"),
        count_if(datediff(received_on, measured_on) > expiry_days).alias("n_late"),
        count_if(col("fecha") > col("received_at")).alias("n_ahead"),
    )
    job = upsert(freshness_df, f"{folder}/freshness", ["well_id"])
    is_stale = datediff(lit(today), "last_received_on") > expiry_days
    return StreamingJob(
        job.writers, lambda: job.table().withColumn("is_stale", is_stale)
    )
