"""Build daily panels with no missing dates from landed rows."""

from collections.abc import Sequence
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    get,
    greatest,
    inline,
    isnull,
    lead,
    least,
    lit,
    pmod,
    sequence,
    struct,
    unix_date,
    when,
)

from phreatic.frames import repartition_if_large
from phreatic.functions.parsing import finite_or_null
from phreatic.operators.sparse import aggregate_daily_maps
from phreatic.sources.files import get_total_bytes
from phreatic.stations import StationKind

# With more means per row than this, the generated aggregation code grows too large to run fast.
_MEANS_PER_BLOCK = 18
# Inputs within these file count and size limits are too small to justify extra jobs to count their days.
_SMALL_FILES, _SMALL_BYTES = 32, 1 << 20


def station_window(key: str | list[str]) -> WindowSpec:
    """Return a per-station window ordered by date. All panel operators use it, so they share one shuffle."""
    return Window.partitionBy(key).orderBy("ds")


def cumulative_window(key: str) -> WindowSpec:
    """Return a window over each station's rows up to and including the current day."""
    return station_window(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in every double column."""
    return df.withColumns(
        {name: finite_or_null(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def compute_daily_means(df: DataFrame, key: str, measures: Sequence[str]) -> DataFrame:
    """Average each measure's finite values per station and day, ignoring rows with a null date."""
    means = [avg(finite_or_null(measure)).alias(measure) for measure in measures]
    return df.filter(col("ds").isNotNull()).groupBy(key, "ds").agg(*means)


def fill_calendar(daily_df: DataFrame, *keys: str) -> DataFrame:
    """Add a row of nulls for each missing day between the first and last date of a station or series.

    Each row is exploded to cover the missing days that follow it, which avoids joining a calendar table.
    """
    n_missing = coalesce(
        datediff(lead("ds").over(station_window(list(keys))), "ds") - 1, lit(0)
    )
    value_columns = [name for name in daily_df.columns if name not in (*keys, "ds")]
    return (
        daily_df.withColumn("_missing", n_missing)
        .withColumn("_offset", explode(sequence(lit(0), "_missing")))
        .select(
            *keys,
            date_add("ds", "_offset").alias("ds"),
            *[
                when(col("_offset") == 0, col(name)).alias(name)
                for name in value_columns
            ],
        )
    )


def build_daily_panel(
    df: DataFrame,
    key: str,
    measures: Sequence[str],
    start: date | Column | None = None,
    end: date | Column | None = None,
) -> DataFrame:
    """Compute daily means over each station's full calendar, limited to the days from ``start`` to ``end``.

    Measures are read only within the date range. For other rows only the key and date are read, to detect calendars
    that extend into the range; their dates are clamped to the day just outside it, so they aggregate before the shuffle.

    Days are shuffled in blocks, so shuffle size does not reflect how many rows later stages will sort. Calendar days
    are therefore counted eagerly, and a large panel is repartitioned according to that count.
    """
    clamped_date = col("ds")
    in_range = col("ds").isNotNull()
    if start is not None:
        clamped_date = greatest(clamped_date, date_sub(lit(start), 1))
        in_range = in_range & (col("ds") >= start)
    if end is not None:
        clamped_date = least(clamped_date, date_add(lit(end), 1))
        in_range = in_range & (col("ds") <= end)
    dated_df = nullify_non_finite(df.filter(in_range).select(key, "ds", *measures))
    if start is not None or end is not None:
        out_of_range_df = df.filter(col("ds").isNotNull() & ~in_range).select(
            key, clamped_date.alias("ds")
        )
        dated_df = dated_df.unionByName(out_of_range_df, allowMissingColumns=True)
    blocks_df = _compute_block_means(dated_df, key, measures)
    if not _is_small_input(df):
        blocks_df = repartition_if_large(
            blocks_df, key, n_rows=_count_calendar_days(df, key)
        )
    return _explode_blocks(blocks_df, key, measures).filter(in_range)


def _is_small_input(df: DataFrame) -> bool:
    files = df.inputFiles()
    sizes = (get_total_bytes(df.sparkSession, unquote(file)) for file in files)
    return 0 < len(files) <= _SMALL_FILES and sum(sizes) <= _SMALL_BYTES


def _count_calendar_days(df: DataFrame, key: str) -> int:
    """Return the total number of calendar days across all stations."""
    return (
        get_calendar_spans(df, key)
        .agg(F.sum(datediff("last_day", "first_day") + 1))
        .first()[0]
        or 0
    )


def _compute_block_means(df: DataFrame, key: str, measures: Sequence[str]) -> DataFrame:
    """Compute daily means as one row per station and block of consecutive days, with an array per measure.

    Landed data is mostly at daily grain already, so grouping by day would send every row through both shuffles.
    """
    days_per_block = max(1, _MEANS_PER_BLOCK // len(measures))

    def build_means_array(measure: str) -> Column:
        avg_exprs = ", ".join(
            f"avg(`{measure}`) filter (where _place = {offset})"
            for offset in range(days_per_block)
        )
        return expr(f"array({avg_exprs})").alias(measure)

    return (
        df.withColumn("_place", pmod(unix_date("ds"), lit(days_per_block)))
        .groupBy(key, date_sub("ds", "_place").alias("_block"))
        .agg(
            F.min("ds").alias("_since"),
            F.max("ds").alias("_until"),
            *map(build_means_array, measures),
        )
    )


def _explode_blocks(
    blocks_df: DataFrame, key: str, measures: Sequence[str]
) -> DataFrame:
    """Explode blocks to one row per day, including any missing days before the next block's first date."""
    block_end = date_sub(
        lead("_since").over(Window.partitionBy(key).orderBy("_block")), 1
    )
    return (
        blocks_df.withColumn("_until", coalesce(block_end, "_until"))
        .withColumn(
            "_place",
            explode(
                sequence(datediff("_since", "_block"), datediff("_until", "_block"))
            ),
        )
        .select(
            key,
            date_add("_block", "_place").alias("ds"),
            *[get(name, "_place").alias(name) for name in measures],
        )
    )


def history_start(df: DataFrame, history_length: int) -> Column:
    """Return the date ``history_length`` days before the table's latest date, as a scalar subquery."""
    return df.select(date_sub(F.max("ds"), history_length)).scalar()


def get_calendar_spans(df: DataFrame, key: str) -> DataFrame:
    """Return each station's ``first_day`` and ``last_day``."""
    dated_df = df.filter(col("ds").isNotNull())
    return dated_df.groupBy(key).agg(
        F.min("ds").alias("first_day"), F.max("ds").alias("last_day")
    )


def build_station_profiles(
    df: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Return each station's calendar span and each attribute's minimum on its first day (null if absent)."""
    dated_df = nullify_non_finite(df.select(key, "ds", *attributes)).filter(
        col("ds").isNotNull()
    )
    # A station has few distinct attribute combinations, so hash-aggregating them first avoids sorting its daily rows.
    combinations_df = dated_df.groupBy(key, *attributes).agg(
        F.min("ds").alias("since"), F.max("ds").alias("until")
    )

    def min_on_first_day(name: str) -> Column:
        return F.min(struct("since", isnull(name), name))[name].alias(name)

    return combinations_df.groupBy(key).agg(
        F.min("since").alias("first_day"),
        F.max("until").alias("last_day"),
        *map(min_on_first_day, attributes),
    )


def consolidate(df: DataFrame, kind: StationKind) -> DataFrame:
    """Build the daily panel of ``kind``'s measures, with each station's first-day attributes on every row."""
    panel = build_daily_panel(df, kind.key, kind.measures)
    panel = panel.join(
        build_station_profiles(df, kind.key, kind.attributes), kind.key, "left"
    )
    if kind.is_open:
        panel = panel.join(aggregate_daily_maps(df, kind.key), [kind.key, "ds"], "left")
    return panel.select(*kind.columns)


def to_long(panel: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` into ``variable`` and ``value``, preserving the panel's partitioning."""
    structs = [
        struct(lit(name).alias("variable"), col(name).alias("value"))
        for name in columns
    ]
    return panel.select(*keys, inline(array(*structs)))


def to_wide(
    long_df: DataFrame, keys: Sequence[str], variables: Sequence[str]
) -> DataFrame:
    """Pivot to one row per key with each variable's mean ``value``; keys with none of ``variables`` are kept."""
    means = [
        avg(when(col("variable") == name, col("value"))).alias(name)
        for name in variables
    ]
    return long_df.groupBy(*keys).agg(*means)


def union_feeds(feeds: Sequence[tuple[StationKind, DataFrame]]) -> DataFrame:
    """Union the feeds of several station kinds by column name, filling missing columns with null."""
    union_df = None
    for kind, df in feeds:
        tagged_df = df.select(
            lit(kind.name).alias("station_type"), "*"
        ).withColumnRenamed(kind.key, "station_id")
        union_df = (
            tagged_df
            if union_df is None
            else union_df.unionByName(tagged_df, allowMissingColumns=True)
        )
    return nullify_non_finite(union_df)
