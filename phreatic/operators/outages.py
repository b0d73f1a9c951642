"""Detect runs of missing days in a panel and truncate station histories at long gaps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    desc,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from phreatic.operators.panel import station_window, cumulative_window


def _consecutive_null_days(key: str, column: str) -> Column:
    """Count the consecutive days ``column`` has been null, including the current day; 0 on an observed day."""
    last_observed = F.max(when(col(column).isNotNull(), col("ds"))).over(
        cumulative_window(key)
    )
    before_start = date_sub(F.min("ds").over(cumulative_window(key)), 1)
    return datediff("ds", coalesce(last_observed, before_start))


def find_null_runs(panel: DataFrame, key: str, column: str) -> DataFrame:
    """Return one row per null day, with its run's ``run_no`` and ``run_length`` and its position ``run_pos``."""
    return (
        panel.select(
            key,
            "ds",
            _consecutive_null_days(key, column).cast("bigint").alias("run_pos"),
        )
        .filter(col("run_pos") > 0)
        .withColumn(
            "run_no", count_if(col("run_pos") == 1).over(cumulative_window(key))
        )
        .withColumn(
            "run_length", F.max("run_pos").over(Window.partitionBy(key, "run_no"))
        )
        .select(key, "ds", "run_no", "run_pos", "run_length")
    )


def truncate_after_gap(
    panel: DataFrame, key: str, column: str, max_gap: int
) -> DataFrame:
    """Drop each station's last null run longer than ``max_gap`` days and everything before it.

    ``cut_after`` is the last day dropped, or null if the station was not truncated.
    """
    long_gap_date = when(col("_missing") > max_gap, col("ds"))
    return (
        panel.withColumn("_missing", _consecutive_null_days(key, column))
        .withColumn("cut_after", F.max(long_gap_date).over(Window.partitionBy(key)))
        .filter(col("cut_after").isNull() | (col("ds") > col("cut_after")))
        .drop("_missing")
    )


def sweep_gap_limits(
    panel: DataFrame, key: str, column: str, max_limit: int
) -> DataFrame:
    """Summarise what ``truncate_after_gap`` would keep for each limit from 1 to ``max_limit``, in one pass.

    A station is truncated at a run exactly when the limit is below that run's length and at least the length of
    every later run. Each station therefore contributes one row per limit rather than one per limit and day.
    The full panel is sorted once; only rows that end a run or a station's calendar are re-sorted in descending order.
    """
    key_window = Window.partitionBy(key)
    later_window = key_window.orderBy(desc("ds")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_null = col(column).isNull()
    is_last = col("null_follows").isNull()
    daily_df = panel.select(
        key,
        "ds",
        _consecutive_null_days(key, column).alias("run"),
        count(lit(1)).over(cumulative_window(key)).alias("days_so_far"),
        count_if(is_null).over(cumulative_window(key)).alias("nulls_so_far"),
        lead(is_null).over(station_window(key)).alias("null_follows"),
    )
    boundaries_df = daily_df.filter(
        is_last | ((col("run") > 0) & ~col("null_follows"))
    ).withColumns(
        {
            "longest_later": coalesce(F.max("run").over(later_window), lit(0)),
            "longest": F.max("run").over(key_window),
            "days_later": F.max("days_so_far").over(key_window) - col("days_so_far"),
            "nulls_later": F.max("nulls_so_far").over(key_window) - col("nulls_so_far"),
        }
    )

    def build_outcome(
        low: Column, high: Column, is_truncated: bool, n_days: Column, n_nulls: Column
    ) -> Column:
        return struct(
            greatest(low, lit(1)).alias("low"),
            least(high, lit(max_limit)).alias("high"),
            lit(is_truncated).alias("is_cut"),
            n_days.alias("n_days"),
            n_nulls.alias("n_nulls"),
        )

    truncated = build_outcome(
        col("longest_later"),
        col("run") - 1,
        True,
        col("days_later"),
        col("nulls_later"),
    )
    untruncated_high = when(is_last, max_limit).otherwise(0)
    untruncated = build_outcome(
        col("longest"), untruncated_high, False, col("days_so_far"), col("nulls_so_far")
    )
    outcomes_df = (
        boundaries_df.select(inline(array(truncated, untruncated)))
        .filter(col("low") <= col("high"))
        .select(
            explode(sequence("low", "high")).alias("max_days"),
            "is_cut",
            "n_days",
            "n_nulls",
        )
    )
    limits_df = panel.sparkSession.range(1, max_limit + 1, numPartitions=1).select(
        col("id").cast("int").alias("max_days")
    )
    return (
        outcomes_df.unionByName(limits_df, allowMissingColumns=True)
        .groupBy("max_days")
        .agg(
            count_if(col("n_days") > 0).alias("n_kept"),
            count_if(col("is_cut") & (col("n_days") > 0)).alias("n_cut"),
            count_if(col("n_days") == 0).alias("n_lost"),
            zeroifnull(F.sum("n_days")).alias("n_days_kept"),
            zeroifnull(F.sum("n_nulls")).alias("n_null_days"),
        )
    )
