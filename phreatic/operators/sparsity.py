"""Profile null rates per variable, and drop or mask variables that are mostly null."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, isnull, lit, when

from phreatic.operators.panel import to_long


def profile_station_nulls(
    daily_rows: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the calendar length ``n_days``, ``n_missing`` and ``null_share`` per station and variable.

    ``daily_rows`` has at most one row per station and day; days without a row count as missing.
    """
    n_days = (datediff(F.max("ds"), F.min("ds")) + 1).cast("bigint")
    counts = daily_rows.groupBy(key).agg(
        n_days.alias("n_days"),
        *[(n_days - count(name)).alias(name) for name in columns],
    )
    return (
        to_long(counts, [key, "n_days"], columns)
        .select(key, "variable", "n_days", col("value").alias("n_missing"))
        .withColumn("null_share", col("n_missing") / col("n_days"))
    )


def profile_network_nulls(
    daily_rows: DataFrame,
    key: str,
    columns: Sequence[str],
    protected: Collection[str],
    null_threshold: float,
) -> DataFrame:
    """Profile nulls across all stations, flagging unprotected variables at or above ``null_threshold`` as ``dropped``."""
    return (
        profile_station_nulls(daily_rows, key, columns)
        .groupBy("variable")
        .agg(F.sum("n_days").alias("n_days"), F.sum("n_missing").alias("n_missing"))
        .withColumn("null_share", col("n_missing") / col("n_days"))
        .withColumn("protected", col("variable").isin(list(protected)))
        .withColumn(
            "dropped", ~col("protected") & (col("null_share") >= null_threshold)
        )
    )


def drop_sparse_columns(panel: DataFrame, profile: DataFrame) -> DataFrame:
    """Drop the columns that ``profile_network_nulls`` flagged as ``dropped``."""
    return panel.drop(
        *[
            row.variable
            for row in profile.filter("dropped").select("variable").collect()
        ]
    )


def mask_sparse_series(
    panel: DataFrame, key: str, columns: Sequence[str], null_threshold: float
) -> DataFrame:
    """Null out a column at stations where its null rate reaches ``null_threshold``; count masked values in ``n_masked``."""
    by_station = Window.partitionBy(key)
    flags = {
        f"_sparse_{name}": avg(isnull(name).cast("int")).over(by_station)
        >= null_threshold
        for name in columns
    }
    was_masked = [
        (col(flag) & col(name).isNotNull()).cast("int")
        for flag, name in zip(flags, columns)
    ]
    return (
        panel.withColumns(flags)
        .withColumn("n_masked", sum(was_masked, lit(0)))
        .withColumns(
            {name: when(~col(flag), col(name)) for flag, name in zip(flags, columns)}
        )
        .drop(*flags)
    )
