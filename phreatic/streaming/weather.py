"""Streaming jobs for weather readings and daily weather rows."""

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    date_sub,
    expr,
    last,
    least,
    lit,
    struct,
    trunc,
    when,
    zeroifnull,
)

from phreatic.frames import materialize
from phreatic.operators.features import add_rain_state
from phreatic.operators.panel import (
    compute_daily_means,
    fill_calendar,
    cumulative_window,
)
from phreatic.operators.readings import extract_weather_readings
from phreatic.sources.store import KeyedStore, get_max_per_key
from phreatic.streaming.jobs import StreamingJob, for_each_new_batch

_DAILY_KEY_COLUMNS = ["meteo_id", "variable", "ds"]
_LOG_SCHEMA = (
    "batch_id bigint, meteo_id string, variable string, ds date, "
    "fecha timestamp_ntz, value double, received_at timestamp_ntz"
)
_DAILY_SCHEMA = (
    "meteo_id string, variable string, ds date, n_readings bigint, value double"
)
_RAIN_SCHEMA = "meteo_id string, ds date, prec double, evap double, prec_acum double, evap_acum double, total double"


def start_corrected_daily_weather_job(
    readings_df: DataFrame, folder: str
) -> StreamingJob:
    """Maintain daily means per station and variable, with resent readings replacing earlier ones.

    Deduplication keeps the most recently received value, breaking ties by the greater value. Each deduplicated
    micro-batch is appended to a log, from which only the affected days are recomputed.
    """
    log_store = KeyedStore(
        readings_df.sparkSession, f"{folder}/readings", _LOG_SCHEMA, ["batch_id"]
    )
    daily_store = KeyedStore(
        readings_df.sparkSession,
        f"{folder}/daily_weather",
        _DAILY_SCHEMA,
        _DAILY_KEY_COLUMNS,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduplicated_df = _deduplicate_readings(
            extract_weather_readings(batch_df).dropna(subset="value")
        ).sortWithinPartitions("ds")
        log_store.replace(
            deduplicated_df.withColumn("batch_id", lit(batch_id).cast("bigint")),
            batch_id,
        )
        affected_keys_df = (
            log_store.history()
            .filter(col("batch_id") == batch_id)
            .select(*_DAILY_KEY_COLUMNS)
        )
        history_df = (
            log_store.history()
            .filter(_build_month_filter(affected_keys_df))
            .join(affected_keys_df, _DAILY_KEY_COLUMNS, "left_semi")
        )
        means_df = (
            _deduplicate_readings(history_df)
            .groupBy(*_DAILY_KEY_COLUMNS)
            .agg(count("*").alias("n_readings"), avg("value").alias("value"))
        )
        daily_store.replace(means_df, batch_id)

    return StreamingJob(
        [for_each_new_batch(readings_df, daily_store, process_batch)], daily_store.read
    )


def _build_month_filter(days_df: DataFrame) -> Column:
    """Build a predicate of literal date ranges for the months in ``days_df``, so Parquet pushdown skips the rest."""
    month = trunc("ds", "month")
    start_by_end: dict[date, date] = {}
    for start, end in sorted(
        days_df.select(month, add_months(month, 1)).distinct().collect()
    ):
        start_by_end[end] = start_by_end.pop(start, start)
    return reduce(
        or_,
        [
            (col("ds") >= start) & (col("ds") < end)
            for end, start in start_by_end.items()
        ],
        lit(False),
    )


def _deduplicate_readings(readings_df: DataFrame) -> DataFrame:
    latest_reading = F.max(struct("received_at", "value")).alias("winner")
    return (
        readings_df.groupBy(*_DAILY_KEY_COLUMNS, "fecha")
        .agg(latest_reading)
        .select(*_DAILY_KEY_COLUMNS, "fecha", "winner.*")
    )


def start_rain_state_job(weather_df: DataFrame, folder: str) -> StreamingJob:
    """Maintain ``prec_acum`` and ``evap_acum`` per station and day, as defined by ``add_rain_state``.

    Each micro-batch recomputes an affected station from the last stored day before its earliest update, and writes
    only new or changed days. The store keeps the running evaporation ``total`` to resume from, because
    ``evap_acum`` is null on some days.
    """
    keys = ["meteo_id", "ds"]
    store = KeyedStore(
        weather_df.sparkSession, f"{folder}/rain_state", _RAIN_SCHEMA, keys
    )
    state_struct = struct("prec", "evap", "prec_acum", "evap_acum", "total")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(
            batch_df.select(*keys, struct("prec", "evap").alias("revised"))
        )
        affected_stations_df = updates_df.groupBy("meteo_id").agg(
            date_sub(F.min("ds"), 1).alias("anchor")
        )
        affected_stations_df = affected_stations_df.join(
            get_max_per_key(store, "meteo_id", "ds"), "meteo_id", "left"
        )
        resume_dates_df = materialize(
            affected_stations_df.select(
                "meteo_id", least("anchor", "ds").alias("anchor")
            )
        )
        recent_df = store.read().filter(
            col("ds") >= lit(resume_dates_df.agg(F.min("anchor")).first()[0])
        )
        stored_df = recent_df.join(resume_dates_df, "meteo_id").filter("ds >= anchor")
        stored_df = stored_df.select(
            *keys,
            state_struct.alias("stored"),
            when(expr("ds = anchor"), state_struct).alias("carried"),
        )

        latest_values = {
            name: when(col("revised").isNotNull(), col("revised")[name]).otherwise(
                col("stored")[name]
            )
            for name in ("prec", "evap")
        }
        panel_df = fill_calendar(
            stored_df.join(updates_df, keys, "full").withColumns(latest_values),
            "meteo_id",
        )
        state_df = add_rain_state(
            panel_df, "meteo_id", col("carried.prec_acum"), col("carried.total")
        )
        state_df = state_df.withColumn(
            "total",
            zeroifnull(
                last("evap_acum", ignorenulls=True).over(cumulative_window("meteo_id"))
            ),
        )
        changed_df = state_df.filter(
            col("carried").isNull() & ~col("stored").eqNullSafe(state_struct)
        )
        store.replace(changed_df.sortWithinPartitions("ds"), batch_id)

    writer = for_each_new_batch(
        compute_daily_means(weather_df, "meteo_id", ["prec", "evap"]),
        store,
        process_batch,
    )
    return StreamingJob([writer], lambda: store.read().drop("prec", "evap", "total"))
