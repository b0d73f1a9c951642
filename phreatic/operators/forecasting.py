"""Per-series forecasting, error metrics and backtesting."""

from collections.abc import Collection, Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    avg,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    inline,
    lag,
    lit,
    row_number,
    size,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
    zip_with,
)

from phreatic.kernels.arrays import from_vectors, to_vectors
from phreatic.kernels.trend import fit_and_predict
from phreatic.operators.panel import station_window, to_long
from phreatic.operators.series import (
    count_non_null,
    split_holdout,
    series_mean,
    explode_series,
)

MIN_TRAINING_VALUES = 2
DAYS_PER_YEAR = 365

# Actuals below this magnitude are treated as zero and excluded from percentage errors.
_ZERO_TOLERANCE = 1e-9


def _predict_components(
    first_day: int, values: np.ndarray, start: int, n_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Predict the trend and yearly seasonality of one series; both are empty if it cannot be fitted."""
    observed_idx = np.flatnonzero(~np.isnan(values))
    empty_result = (np.empty(0), np.empty(0))
    if len(observed_idx) < MIN_TRAINING_VALUES or not n_days:
        return empty_result
    try:
        with np.errstate(all="ignore"):
            trend, yearly = fit_and_predict(
                first_day + observed_idx,
                values[observed_idx],
                start + np.arange(n_days),
            )
            return (
                (trend, yearly) if np.isfinite(trend + yearly).all() else empty_result
            )
    except np.linalg.LinAlgError:
        return empty_result


def forecast_series(
    series: DataFrame,
    start: date | Column,
    n_days: Column,
    non_negative: Collection[str] = (),
) -> DataFrame:
    """Fit each series' ``values`` and forecast ``n_days`` beginning at ``start``.

    Adds the arrays ``trend``, ``yearly`` and their sum ``yhat``, which is clipped at 0 for the
    ``non_negative`` variables. The arrays are empty unless ``forecast_status`` is ``fitted``. The other
    statuses are ``empty``, ``too_short``, ``no_days`` and ``failed``.
    """

    @arrow_udf("trend array<double>, yearly array<double>")
    def predict(
        first_days: pa.Array, values: pa.Array, starts: pa.Array, horizons: pa.Array
    ) -> pa.Array:
        components = map(
            _predict_components,
            first_days.to_pylist(),
            to_vectors(values),
            starts.to_pylist(),
            horizons.to_pylist(),
        )
        return pa.StructArray.from_arrays(
            map(from_vectors, zip(*components)), ["trend", "yearly"]
        )

    status = (
        when(col("n_train") == 0, "empty")
        .when(col("n_train") < MIN_TRAINING_VALUES, "too_short")
        .when(n_days == 0, "no_days")
        .when(size("trend") == 0, "failed")
        .otherwise("fitted")
    )
    prediction = predict(
        unix_date("first_day"), "values", unix_date(lit(start)), n_days
    )
    return (
        series.withColumns({"n_train": count_non_null("values"), "_fit": prediction})
        .withColumns({"trend": col("_fit.trend"), "yearly": col("_fit.yearly")})
        .withColumn(
            "yhat",
            zip_with(
                "trend",
                "yearly",
                lambda trend, yearly: clip(trend + yearly, non_negative),
            ),
        )
        .withColumn("forecast_status", status)
        .drop("_fit")
    )


def clip(forecast: Column, non_negative: Collection[str]) -> Column:
    """Clip a negative forecast to 0 if the row's ``variable`` is in ``non_negative``."""
    return when(
        col("variable").isin(list(non_negative)) & (forecast < 0), 0.0
    ).otherwise(forecast)


def explode_forecasts(
    forecasts: DataFrame,
    key: str,
    start: date | Column,
    actuals_col: str,
    *components: str
) -> DataFrame:
    """Return one row per fitted series and forecast day with ``actual``, the given ``components`` and ``yhat``."""
    arrays = {
        "actual": F.slice(actuals_col, 1, size("yhat")),
        **{name: name for name in (*components, "yhat")},
    }
    return explode_series(forecasts, [key, "variable"], lit(start), **arrays)


def lag_one_year(key: str, column: str) -> Column:
    """Lag a panel column by 365 days, giving the seasonal naive baseline that any fitted model should beat."""
    return lag(column, DAYS_PER_YEAR).over(station_window(key))


def baseline_forecast(
    panel: DataFrame,
    key: str,
    columns: Sequence[str],
    start: date,
    non_negative: Collection[str] = (),
) -> DataFrame:
    """Return each variable's ``actual`` from ``start`` onward, with its ``lag_one_year`` value as ``yhat``."""
    pairs = {
        name: struct(col(name).alias("actual"), lag_one_year(key, name).alias("yhat"))
        for name in columns
    }
    long_df = to_long(
        panel.withColumns(pairs).filter(col("ds") >= start), [key, "ds"], columns
    )
    return long_df.select(
        key,
        "variable",
        "ds",
        "value.actual",
        clip(col("value.yhat"), non_negative).alias("yhat"),
    )


def score_forecasts(
    daily_forecasts: DataFrame, key: str, rank_decimals: int | None = None
) -> DataFrame:
    """Compute error metrics per station and variable over days where both ``yhat`` and ``actual`` are non-null.

    ``wmape`` is the unweighted mean absolute percentage error over non-zero actuals. ``error_rank`` ranks a
    station's variables by ``wmape``, rounded to ``rank_decimals`` if given, with ties broken by name.
    """
    error = col("actual") - col("yhat")
    is_zero = F.abs("actual") < _ZERO_TOLERANCE
    rank_metric = (
        col("wmape") if rank_decimals is None else F.round("wmape", rank_decimals)
    )
    rank_window = Window.partitionBy(key).orderBy(
        rank_metric.asc_nulls_last(), "variable"
    )
    return (
        daily_forecasts.filter(error.isNotNull())
        .groupBy(key, "variable")
        .agg(
            count("*").alias("n_days"),
            count_if(is_zero).alias("n_zero"),
            avg(F.abs(error)).alias("mae"),
            avg(error * error).alias("mse"),
            sqrt(avg(error * error)).alias("rmse"),
            (100 * avg(when(~is_zero, F.abs(try_divide(error, "actual"))))).alias(
                "wmape"
            ),
        )
        .withColumn("error_rank", row_number().over(rank_window))
    )


def check_forecast_readiness(
    panel: DataFrame, key: str, columns: Sequence[str], train_end: date
) -> DataFrame:
    """Report train/test coverage and a readiness ``status`` for each series with at least one training value."""
    in_training = col("ds") <= train_end

    def summarize_coverage(name: str) -> Column:
        training_day = when(in_training & col(name).isNotNull(), col("ds"))
        return struct(
            lit(name).alias("variable"),
            count(training_day).alias("n_train"),
            F.min(training_day).alias("first_day"),
            F.max(training_day).alias("last_day"),
            count_if(~in_training).alias("n_test_days"),
            count(when(~in_training, col(name))).alias("n_test"),
        )

    status = (
        when(col("n_train") < MIN_TRAINING_VALUES, "too_short")
        .when(col("n_test_days") == 0, "no_test_days")
        .when(col("n_test") == 0, "unscorable")
        .otherwise("ready")
    )
    coverage = (
        panel.groupBy(key)
        .agg(array(*map(summarize_coverage, columns)).alias("offers"))
        .select(key, inline("offers"))
    )
    return coverage.filter(col("n_train") > 0).withColumn("status", status)


def backtest_forecasts(
    series: DataFrame,
    key: str,
    train_ends: Sequence[date],
    train_length: int,
    horizon: int,
    non_negative: Collection[str] = (),
) -> DataFrame:
    """Split, fit and score every series at each cutoff in ``train_ends``, in a single pass.

    ``mae`` is the forecast's mean absolute error; ``mean_mae`` is that of a baseline predicting the training mean.
    """
    train_end = col("train_end")
    folds = split_holdout(
        series.withColumn("train_end", explode(lit(list(train_ends)))),
        date_sub(train_end, train_length),
        train_end,
        date_add(train_end, horizon + 1),
    ).filter(
        (count_non_null("values") >= MIN_TRAINING_VALUES)
        & (count_non_null("held_out") > 0)
    )
    forecasts = forecast_series(
        folds, date_add(train_end, 1), size("held_out"), non_negative
    )

    def compute_mae(predicted: Column) -> Column:
        return series_mean(
            zip_with("held_out", predicted, lambda actual, yhat: F.abs(actual - yhat))
        )

    return forecasts.select(
        "train_end",
        key,
        "variable",
        "n_train",
        count_non_null("held_out").alias("n_test"),
        compute_mae(array_repeat(series_mean("values"), size("held_out"))).alias(
            "mean_mae"
        ),
        compute_mae(col("yhat")).alias("mae"),
    )
