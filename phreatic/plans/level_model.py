"""A global water level model for all wells, fitted on the training table and applied to the test table.

Well elevations differ by hundreds of metres, while the changes to predict are in centimetres. The target is therefore
the level change since a forecast *origin*, an earlier day with a known level. Test days use their well's last training
day as the origin. Training origins are spaced one horizon apart, so training matches the prediction task.

Fitting takes many passes over the training data, so each well's days are grouped once and serialized into one row
per split. In each pass, tasks compute partial sums of the moments for their wells, and only the totals are collected.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    pmod,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from phreatic.frames import spread, materialize_parquet
from phreatic.kernels.arrays import to_matrix
from phreatic.operators.features import DERIVED_FEATURES
from phreatic.operators.forecasting import DAYS_PER_YEAR, score_forecasts
from phreatic.plans.features import FeatureTables
from phreatic.session import limit_batches
from phreatic.sources.tables import open_table, write_table

# Window sizes, in days, of the trailing means that are compared with a well's level at the origin.
_TRAILING_WINDOW_DAYS = (3, 7, 15, 30, 60, 120)
# Half-width, in days, of the centred moving average used for the previous year's level.
_YEARLY_SMOOTHING_WINDOW = 10
# Sigma clipping: the standard deviations allowed around a feature's mean, and the number of passes that
# re-estimate both statistics from the clipped values.
_DEVIATIONS, _CLIPPING_PASSES = 3, 4
# A variance below this fraction of the mean square is treated as rounding error.
_ROUNDING_TOLERANCE = 1e-12
_CODEC = "lz4"
_PACKED_SCHEMA = pa.schema(
    {
        "well_id": pa.string(),
        "split": pa.string(),
        "n_days": pa.int64(),
        "n_bytes": pa.int64(),
        "packed": pa.binary(),
    }
)


@dataclass(frozen=True)
class LevelSettings:
    """Hyperparameters of the level model.

    Training origins are ``horizon`` days apart. ``ridge`` is the L2 penalty on the standardised coefficients.
    ``fits`` is the number of reweighting iterations. Each iteration downweights rows whose residual exceeds a
    threshold, which shrinks to ``tolerance`` metres, so that a few bad readings do not dominate the fit.
    """

    horizon: int = 61
    ridge: float = 0.02
    fits: int = 4
    tolerance: float = 0.03


@dataclass(frozen=True)
class LevelModel:
    """A fitted model with one row per ``input``: its ``coefficient`` and its clip bounds, ``low`` and ``high``.

    The ``constant`` input is always 1 (the intercept). Null inputs are treated as 0, implying no level change.
    """

    terms: pa.Table

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "LevelModel":
        """Load the model that ``write`` saved in ``folder``."""
        return cls(open_table(spark, folder, "level_model").toArrow().sort_by("input"))

    def write(self, spark: SparkSession, folder: str) -> None:
        """Save the model as the ``level_model`` table."""
        write_table(
            spark.createDataFrame(self.terms).coalesce(1), folder, "level_model"
        )

    def arranged(self, feature_names: Sequence[str]) -> list[np.ndarray]:
        """Return the coefficients, lower bounds and upper bounds, each ordered by ``feature_names``."""
        stored_names = self.terms["input"].to_pylist()
        terms = self.terms.take([stored_names.index(name) for name in feature_names])
        return [terms[name].to_numpy() for name in ("coefficient", "low", "high")]


def build_model_inputs(
    tables: FeatureTables, horizon: int
) -> tuple[DataFrame, list[str]]:
    """Return packed features for the training days with a level and their wells' test days, plus the feature names.

    There is one row per ``well_id`` and ``split``, with ``n_days`` days serialized in ``packed``. The features cover
    the origin level relative to its trailing means and to the previous year, the level change over the same period of
    that year, and the day's weather, season and cluster. No feature reads a test day's level.
    """
    limit_batches(tables.train.sparkSession)
    covariates = [*tables.variables, *DERIVED_FEATURES]
    is_training = col("split") == "train"
    rows = tables.train.where(col("level").isNotNull()).union(tables.test)
    n_rows, max_cluster = rows.agg(
        count("*"), F.max(when(is_training, col("cluster")))
    ).first()
    # Stagger the origins across wells so that the model does not confound seasonality with lead time.
    is_origin = (
        pmod(pmod(xxhash64("well_id"), lit(horizon)) + unix_date("ds"), lit(horizon))
        == 0
    )
    columns = (
        unix_date("ds"),
        col("level"),
        is_training,
        is_origin,
        col("cluster"),
        *map(col, covariates),
    )
    daily_rows = rows.select(
        "well_id", array(*[column.cast("double") for column in columns]).alias("facts")
    )

    def pack_features(well: pa.Table) -> pa.Table:
        well_id = well["well_id"][0].as_py()
        matrix = to_matrix(well["facts"])
        features_by_split = _build_origin_features(
            matrix[matrix[:, 0].argsort()].T, horizon
        )
        packed_rows = [
            (
                well_id,
                split,
                features.shape[1],
                features.nbytes,
                pa.compress(features.tobytes(), _CODEC, asbytes=True),
            )
            for split, features in features_by_split.items()
            if features.size
        ]
        return pa.Table.from_pylist(
            [dict(zip(_PACKED_SCHEMA.names, row)) for row in packed_rows],
            _PACKED_SCHEMA,
        )

    wells = (
        spread(daily_rows, "well_id", n_rows=n_rows)
        .groupBy("well_id")
        .applyInArrow(pack_features, from_arrow_schema(_PACKED_SCHEMA))
    )
    return wells, _get_feature_names(covariates, 1 + (max_cluster or 0))


def _build_origin_features(
    well_matrix: np.ndarray, horizon: int
) -> dict[str, np.ndarray]:
    """Build one matrix per split for ``_unpack_features``, covering the days that have an origin.

    ``well_matrix`` has one column per day of a single well, sorted by date.
    """
    day, level, train_flag, origin_flag, cluster, *covariates = well_matrix
    is_training = train_flag == 1
    index = np.arange(len(day))
    train_level = np.where(is_training, level, np.nan)
    relative_level = train_level - train_level[0]
    cum_sums = np.append(0, np.nancumsum(relative_level))
    cum_counts = np.append(0, np.cumsum(~np.isnan(relative_level)))

    def rolling_mean(start_offset: int, end_offset: int) -> np.ndarray:
        start = np.searchsorted(day, day + start_offset)
        stop = np.searchsorted(day, day + end_offset, "right")
        n_values = cum_counts[stop] - cum_counts[start]
        return (cum_sums[stop] - cum_sums[start]) / np.where(
            n_values > 0, n_values, np.nan
        )

    is_boundary = (index == 0) | (index == index[is_training].max(initial=0))
    candidate_origin = np.where(
        is_training & ((origin_flag == 1) | is_boundary), index, -1
    )
    previous_origin = np.append(-1, np.maximum.accumulate(candidate_origin)[:-1])
    origin = np.where(previous_origin >= 0, previous_origin, candidate_origin)

    trailing_means = {
        window: rolling_mean(1 - window, 0)[origin] for window in _TRAILING_WINDOW_DAYS
    }
    last_year_level = rolling_mean(
        -DAYS_PER_YEAR - _YEARLY_SMOOTHING_WINDOW,
        -DAYS_PER_YEAR + _YEARLY_SMOOTHING_WINDOW,
    )
    lead = (day - day[origin]) / horizon
    mean_diffs = [means - relative_level[origin] for means in trailing_means.values()]
    last_year_features = [
        np.isnan(last_year_level[origin]),
        last_year_level - last_year_level[origin],
    ]
    features = np.array(
        [
            lead,
            *last_year_features,
            *mean_diffs,
            trailing_means[15] - last_year_level[origin],
            *covariates,
        ]
    )
    matrix = np.vstack(
        [day, level, level[origin], cluster, np.where(np.isnan(features), 0, features)]
    )
    return {
        "train": matrix[:, is_training & (origin >= 0)],
        "test": matrix[:, ~is_training & (origin >= 0)],
    }


def _get_feature_names(covariates: Sequence[str], n_clusters: int) -> list[str]:
    """Return the feature names in the order that ``_unpack_features`` produces their values."""
    mean_names = [f"mean_{window}" for window in _TRAILING_WINDOW_DAYS]
    cluster_names = [f"cluster_{i}" for i in range(n_clusters)]
    drift_names = [
        *mean_names,
        *[f"{name}_in_first_year" for name in mean_names],
        "yearly_change",
        *covariates,
        *cluster_names,
    ]
    base_names = [
        "constant",
        *[f"gap_to_{name}" for name in mean_names],
        "movement_last_year",
    ]
    return [*base_names, "lead", *[f"lead_times_{name}" for name in drift_names]]


class _FeatureBatch(NamedTuple):
    """A batch of days from one well; ``values`` has one row per feature."""

    day: np.ndarray
    level: np.ndarray
    origin_level: np.ndarray
    values: np.ndarray

    @property
    def movement(self) -> np.ndarray:
        return self.level - self.origin_level

    def held(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return self.values.clip(low[:, None], high[:, None])


def _unpack_features(wells: pa.RecordBatch, n_inputs: int) -> Iterator[_FeatureBatch]:
    """Yield a feature batch per packed row, scaling drift terms by ``lead``, the elapsed fraction of the horizon."""
    for packed, n_days, n_bytes in zip(
        wells["packed"], wells["n_days"].to_pylist(), wells["n_bytes"].to_pylist()
    ):
        flat_values = np.frombuffer(pa.decompress(packed.as_buffer(), n_bytes, _CODEC))
        (
            day,
            level,
            origin_level,
            cluster,
            lead,
            is_first_year,
            last_year_change,
            *rest,
        ) = flat_values.reshape(-1, n_days)
        mean_diffs = np.array(rest[: len(_TRAILING_WINDOW_DAYS)])
        other_terms = rest[len(_TRAILING_WINDOW_DAYS) :]
        base_terms = [np.ones(len(day)), *mean_diffs, last_year_change, lead]
        drift_terms = [*mean_diffs, *(mean_diffs * is_first_year), *other_terms]
        cluster_one_hot = (
            cluster == np.arange(n_inputs - len(base_terms) - len(drift_terms))[:, None]
        )
        values = np.array([*base_terms, *drift_terms, *cluster_one_hot])
        values[len(base_terms) :] *= lead
        yield _FeatureBatch(day, level, origin_level, values)


def _sum_over_wells(
    wells: DataFrame, n_inputs: int, statistics: Callable[[_FeatureBatch], np.ndarray]
) -> np.ndarray:
    """Sum ``statistics`` over the rows from ``build_model_inputs`` into a flat array, empty if there are no rows."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            statistics(days)
            for batch in batches
            for days in _unpack_features(batch, n_inputs)
        )
        if np.ndim(total):
            yield pa.record_batch(
                {"place": np.arange(total.size), "total": total.ravel()}
            )

    partial_sums = wells.mapInArrow(sum_partition, "place bigint, total double")
    return (
        partial_sums.groupBy("place")
        .agg(F.sum("total").alias("total"))
        .toArrow()
        .sort_by("place")["total"]
        .to_numpy()
    )


def fit_level_model(
    train_df: DataFrame, feature_names: Sequence[str], settings: LevelSettings
) -> LevelModel:
    """Fit a ridge regression of the level change on the features, iteratively reweighted to approximate Huber loss.

    If the training levels never change, all coefficients are 0.
    """
    n_inputs = len(feature_names)
    aggregate = partial(_sum_over_wells, train_df, n_inputs)
    power_sums = aggregate(
        lambda days: np.array(
            [len(days.day), days.movement.sum(), days.movement @ days.movement]
        )
    )
    target_std = (
        np.sqrt(
            max(power_sums[2] / power_sums[0] - (power_sums[1] / power_sums[0]) ** 2, 0)
        )
        if len(power_sums)
        else 0
    )
    low, high = (
        _estimate_clip_bounds(train_df, n_inputs)
        if target_std
        else np.zeros((2, n_inputs))
    )
    low[0] = high[0] = 1

    coefficients = np.zeros(n_inputs)
    for tolerance in (
        np.geomspace(target_std, settings.tolerance, settings.fits)
        if target_std
        else []
    ):
        gram_matrix = aggregate(
            partial(_weighted_gram_matrix, coefficients, low, high, tolerance)
        )
        coefficients = solve_ridge(
            gram_matrix.reshape(n_inputs + 1, -1), settings.ridge * target_std
        )
    return LevelModel(
        pa.table(
            [list(feature_names), coefficients, low, high],
            ["input", "coefficient", "low", "high"],
        )
    )


def _weighted_gram_matrix(
    coefficients: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    tolerance: float,
    days: _FeatureBatch,
) -> np.ndarray:
    values = np.vstack([days.held(low, high), days.movement])
    values *= np.sqrt(
        tolerance
        / np.maximum(np.abs(values[-1] - coefficients @ values[:-1]), tolerance)
    )
    return values @ values.T


def solve_ridge(gram_matrix: np.ndarray, penalty: float) -> np.ndarray:
    """Solve for the intercept and coefficients, given the weighted Gram matrix of ``[1, features, target]``.

    ``penalty`` is equivalent to ``regParam`` in Spark's ``LinearRegression``. A zero-variance feature gets 0.
    """
    moments = gram_matrix / gram_matrix[0, 0]
    means = moments[0]
    covariances = moments - np.outer(means, means)
    has_variance = np.diag(covariances) > _ROUNDING_TOLERANCE * np.diag(moments)
    coefficients = np.zeros(len(means) - 1)
    active = np.flatnonzero(has_variance[:-1])
    if has_variance[-1]:
        scales = np.sqrt(covariances[active, active])
        ridge = penalty / np.sqrt(covariances[-1, -1])
        normal_matrix = covariances[np.ix_(active, active)] / np.outer(
            scales, scales
        ) + ridge * np.eye(len(active))
        coefficients[active] = (
            np.linalg.lstsq(normal_matrix, covariances[active, -1] / scales)[0] / scales
        )
    coefficients[0] = means[-1] - coefficients @ means[:-1]
    return coefficients


def _estimate_clip_bounds(
    wells: DataFrame, n_inputs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate per-feature clip bounds that include 0 and exclude outliers among the non-zero values.

    A high-leverage outlier would bias its coefficient without producing a large residual. The bounds use moments
    because, unlike approximate quantiles, they do not depend on row order.
    """

    def clipped_moments(
        low: np.ndarray, high: np.ndarray, days: _FeatureBatch
    ) -> np.ndarray:
        clipped = days.held(low, high)
        return np.array(
            [
                np.count_nonzero(clipped, axis=1),
                clipped.sum(axis=1),
                np.vecdot(clipped, clipped),
            ]
        )

    low, high = np.full(n_inputs, -np.inf), np.full(n_inputs, np.inf)
    for _ in range(_CLIPPING_PASSES):
        counts, *sums = _sum_over_wells(
            wells, n_inputs, partial(clipped_moments, low, high)
        ).reshape(3, -1)
        means, mean_squares = sums / np.maximum(counts, 1)
        margins = _DEVIATIONS * np.sqrt(np.maximum(mean_squares - means**2, 0))
        low, high = np.minimum(means - margins, 0), np.maximum(means + margins, 0)
    return low, high


def predict_levels(
    wells: DataFrame, feature_names: Sequence[str], model: LevelModel
) -> DataFrame:
    """Predict ``yhat`` for each day from ``build_model_inputs``, alongside ``actual`` and the origin's ``last_level``."""
    coefficients, low, high = model.arranged(feature_names)

    def predict_well(well_id: pa.Scalar, days: _FeatureBatch) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "well_id": pa.repeat(well_id, len(days.day)),
                "ds": pa.array(days.day.astype(np.int32)).cast(pa.date32()),
                "actual": pa.array(days.level, mask=np.isnan(days.level)),
                "last_level": days.origin_level,
                "yhat": days.origin_level + coefficients @ days.held(low, high),
            }
        )

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(
                predict_well,
                batch["well_id"],
                _unpack_features(batch, len(feature_names)),
            )

    return wells.mapInArrow(
        predict_partition,
        "well_id string, ds date, actual double, last_level double, yhat double",
    )


def train_and_predict(
    tables: FeatureTables, folder: str, settings: LevelSettings = LevelSettings()
) -> DataFrame:
    """Fit and save ``level_model``, reload it to predict the test days, and compute metrics per well.

    Writes ``level_predictions`` and ``level_metrics``, and returns the predictions.
    """
    spark, (rows, feature_names) = tables.train.sparkSession, build_model_inputs(
        tables, settings.horizon
    )
    rows = materialize_parquet(rows, "none")
    is_training = col("split") == "train"
    fit_level_model(rows.where(is_training), feature_names, settings).write(
        spark, folder
    )
    predicted = predict_levels(
        rows.where(~is_training), feature_names, LevelModel.read(spark, folder)
    )
    predictions = write_table(predicted, folder, "level_predictions")
    metrics = score_forecasts(
        predictions.withColumn("variable", lit("level")), "well_id"
    )
    write_table(metrics.drop("variable", "error_rank"), folder, "level_metrics")
    return predictions
