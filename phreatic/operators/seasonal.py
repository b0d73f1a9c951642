"""Seasonal decomposition and seasonality-aware imputation for series tables."""

from collections.abc import Collection

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_repeat,
    arrow_udf,
    col,
    date_add,
    dayofmonth,
    lit,
    size,
    transform,
    when,
    zip_with,
)

from phreatic.kernels.arrays import from_vectors, to_vectors
from phreatic.kernels.stl import Stl, interpolate
from phreatic.operators.series import (
    count_non_null,
    count_leading_nulls,
    series_mean,
    explode_series,
    trim_leading_nulls,
)
from phreatic.session import limit_batches

DAYS_PER_WEEK = 7


def audit_series(
    series: DataFrame, protected: Collection[str], sparse_share: float
) -> DataFrame:
    """Add each series' planned imputation outcome: ``n_days``, ``n_missing``, ``n_filled`` and ``status``.

    The status is ``complete``, ``pruned`` (not in ``protected``, with a null ratio of at least ``sparse_share``),
    ``empty`` or ``imputed``.
    """
    n_days = col("n_days")
    n_missing = col("n_missing")
    status = (
        when(n_missing == 0, "complete")
        .when(
            ~col("variable").isin(list(protected))
            & (n_missing / n_days >= sparse_share),
            "pruned",
        )
        .when(n_missing == n_days, "empty")
        .otherwise("imputed")
    )
    return (
        series.withColumn("n_days", size("values").cast("bigint"))
        .withColumn("n_missing", n_days - count_non_null("values"))
        .withColumn("status", status)
        .withColumn(
            "n_filled",
            when(
                col("status") == "imputed", n_missing - count_leading_nulls("values")
            ).otherwise(0),
        )
        .withColumn("observed", col("values"))
    )


def impute_series(
    series: DataFrame,
    protected: Collection[str],
    sparse_share: float,
    period: int = DAYS_PER_WEEK,
) -> DataFrame:
    """Run ``audit_series`` and impute ``values``, keeping the originals in ``observed``.

    Imputation preserves observed values and leading nulls; pruned series become all null. A series whose
    imputation overflows is left unchanged, with the status ``failed``.
    """
    limit_batches(series.sparkSession)
    model = Stl(period)

    def impute_vector(values: np.ndarray) -> np.ndarray:
        if not len(values):
            return values
        start = np.isnan(values).argmin()
        with np.errstate(all="ignore"):
            filled = model.fill(values[start:])
        return (
            np.concatenate([values[:start], filled])
            if np.isfinite(filled).all()
            else values[:0]
        )

    @arrow_udf("array<double>")
    def impute_udf(values: pa.Array) -> pa.Array:
        return from_vectors([impute_vector(vector) for vector in to_vectors(values)])

    needs_imputation = col("status") == "imputed"
    has_failed = needs_imputation & (size("_filled") == 0)
    null_array = array_repeat(lit(None).cast("double"), size("values"))
    updates = {
        "values": when(col("status") == "pruned", null_array)
        .when(needs_imputation & ~has_failed, col("_filled"))
        .otherwise(col("values")),
        "n_filled": when(has_failed, 0).otherwise(col("n_filled")),
        "status": when(has_failed, "failed").otherwise(col("status")),
    }
    audited_df = audit_series(series, protected, sparse_share)
    return (
        audited_df.withColumn(
            "_filled", impute_udf(when(needs_imputation, col("values")))
        )
        .withColumns(updates)
        .drop("_filled")
    )


def imputation_log(audited_df: DataFrame, key: str) -> DataFrame:
    """Return one row per audited or imputed series, listing the dates with no observation in ``missing_dates``."""
    dates = transform(
        "observed",
        lambda value, offset: when(value.isNull(), date_add("first_day", offset)),
    )
    return audited_df.select(
        key,
        "variable",
        "n_days",
        "n_missing",
        "n_filled",
        "status",
        array_compact(dates).alias("missing_dates"),
    )


def explode_imputed_series(imputed_df: DataFrame, key: str) -> DataFrame:
    """Explode imputed series to one row per day, with its ``value`` and a ``was_imputed`` flag."""
    daily_df = explode_series(
        imputed_df,
        [key, "variable"],
        "first_day",
        value="values",
        observation="observed",
    )
    was_imputed = col("observation").isNull() & col("value").isNotNull()
    return daily_df.select(
        key, "ds", "variable", "value", was_imputed.alias("was_imputed")
    )


def decompose_series(
    series: DataFrame, key: str, period: int = DAYS_PER_WEEK
) -> DataFrame:
    """Decompose each day's linearly interpolated ``value`` into ``trend``, ``seasonal`` and ``remainder``.

    Leading nulls are trimmed, and series that are then shorter than two periods are dropped.
    """
    limit_batches(series.sparkSession)
    model = Stl(period)

    @arrow_udf("value array<double>, trend array<double>, seasonal array<double>")
    def decompose_udf(values: pa.Array) -> pa.Array:
        filled = [interpolate(vector) for vector in to_vectors(values)]
        trends, seasonals = zip(*map(model.decompose, filled))
        return pa.StructArray.from_arrays(
            map(from_vectors, (filled, trends, seasonals)),
            ["value", "trend", "seasonal"],
        )

    eligible_df = trim_leading_nulls(series).filter(size("values") >= model.min_length)
    components = {name: col("parts")[name] for name in ("value", "trend", "seasonal")}
    daily_df = explode_series(
        eligible_df.withColumn("parts", decompose_udf("values")),
        [key, "variable"],
        "first_day",
        **components,
    )
    return daily_df.withColumn(
        "remainder", col("value") - col("trend") - col("seasonal")
    )


def backtest_imputation(
    series: DataFrame,
    key: str,
    masked_days: Collection[int],
    min_values: int,
    period: int = DAYS_PER_WEEK,
) -> DataFrame:
    """Mask the values on ``masked_days`` of every month, impute them and compute the mean absolute error.

    Returns ``n_hidden``, ``mae_linear`` and ``mae_seasonal`` for series with at least ``min_values`` non-null values.
    """
    limit_batches(series.sparkSession)
    model = Stl(period)

    @arrow_udf("linear array<double>, seasonal array<double>")
    def impute_udf(values: pa.Array) -> pa.Array:
        vectors = to_vectors(values)
        imputations = [
            from_vectors([method(vector) for vector in vectors])
            for method in (interpolate, model.fill)
        ]
        return pa.StructArray.from_arrays(imputations, ["linear", "seasonal"])

    def is_masked(offset: Column) -> Column:
        return dayofmonth(date_add("first_day", offset)).isin(list(masked_days))

    def compute_mae(method: str) -> Column:
        errors = zip_with(
            "hidden",
            col("fills")[method],
            lambda actual, imputed: F.abs(actual - imputed),
        )
        return series_mean(errors).alias(f"mae_{method}")

    masked_df = series.filter(count_non_null("values") >= min_values).withColumns(
        {
            "hidden": transform(
                "values", lambda value, offset: when(is_masked(offset), value)
            ),
            "values": transform(
                "values", lambda value, offset: when(~is_masked(offset), value)
            ),
        }
    )
    return (
        trim_leading_nulls(masked_df, "hidden")
        .withColumn("n_hidden", count_non_null("hidden"))
        .filter(col("n_hidden") > 0)
        .withColumn("fills", impute_udf("values"))
        .select(
            key, "variable", "n_hidden", compute_mae("linear"), compute_mae("seasonal")
        )
    )
