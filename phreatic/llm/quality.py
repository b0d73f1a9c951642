"""Document quality scoring with a support vector machine on naive Bayes features (Wang and Manning, 2012)."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from phreatic.frames import materialize, spread, materialize_parquet
from phreatic.llm.arrays import sizes_to_offsets, owners, find_run_starts
from phreatic.llm.memory import limit_batches
from phreatic.llm.ngrams import NgramHasher

# One of these folds is held out from training and used to calibrate the scores.
_CALIBRATION_FOLDS = 6
# Prior mean (slope, intercept) and precision of the calibration curve. The prior dominates when examples are few.
_DEFAULT_CALIBRATION = (6.0, 0.0)
_CALIBRATION_PRIOR_PRECISION = 0.05
_LOCAL_EPOCHS = 2
# Block updates are rounded to multiples of this step, so their sums are exact and independent of aggregation order.
_QUANTIZATION_STEP = 2.0**-30


@dataclass(frozen=True)
class QualitySettings:
    """Training settings for the quality classifier.

    N-grams are hashed into ``2 ** bits`` buckets, which bounds the model size. At most ``max_examples`` labelled
    documents are used, sampled by a hash of their ids. ``smoothing`` is added to each bucket's count in each class,
    and ``cost`` weights the hinge loss against L2 regularization. The examples are partitioned into blocks of about
    ``block_bytes`` of text. Training stops after ``max_rounds``, or once the duality gap relative to the objective
    is within ``tolerance``.
    """

    bits: int = 18
    max_examples: int = 30_000
    smoothing: float = 1.0
    cost: float = 1.0
    block_bytes: int = 16 << 20
    max_rounds: int = 10
    tolerance: float = 0.05


@dataclass(frozen=True)
class QualityModel:
    """A linear classifier with per-bucket log-count ratios and weights, a ``bias`` and a calibration ``curve``.

    A text's feature vector holds the ``ratios`` of its buckets, L2-normalized. ``gap`` is the relative duality gap,
    an upper bound on the fraction by which the objective could still decrease.
    """

    ratios: np.ndarray
    weights: np.ndarray
    bias: float = 0.0
    gap: float = 0.0
    curve: tuple[float, float] = _DEFAULT_CALIBRATION

    def margins(self, buckets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the signed margin of each text, given its distinct ``buckets`` concatenated at ``offsets``."""
        row_indices = owners(np.diff(offsets))
        features = self.ratios[buckets]
        n_texts = len(offsets) - 1
        norms = np.sqrt(np.bincount(row_indices, features * features, n_texts))
        return (
            np.bincount(row_indices, features * self.weights[buckets], n_texts)
            / np.where(norms, norms, 1)
            + self.bias
        )

    def score(self, text: str | Column) -> Column:
        """Return the estimated probability that a text is of good quality."""

        def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            hasher = NgramHasher(len(self.ratios).bit_length() - 1)
            for texts in batches:
                for buckets, offsets in hasher.indicators(texts):
                    probabilities = _sigmoid(
                        self.curve[0] * self.margins(buckets, offsets) + self.curve[1]
                    )
                    yield pa.array(np.where(np.diff(offsets), probabilities, 0.0))

        # Marked non-deterministic only to stop a filter on the result from evaluating the UDF twice.
        return arrow_udf(score_texts, "double").asNondeterministic()(text)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Fit the classifier on ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, quality``).

    Binary n-gram features are scaled by their log-count ratio between good and bad texts. A linear model with hinge
    loss is fitted to these vectors by dual coordinate descent (Hsieh et al., 2008), which runs on all blocks of
    examples in parallel (Lee and Roth, 2015). Texts and feature vectors are never collected to the driver.

    Labels with a null id, or a value other than 0 and 1, are ignored. Duplicate labelled texts become one example
    with the lowest of their labels. Texts are never truncated, and null or empty ones are skipped. With no
    examples, every text that contains a word scores 0.5. Other columns are ignored.
    """
    limit_batches(docs.sparkSession)
    examples = build_hashed_examples(docs, labels, settings)
    is_calibration = pmod("digest", lit(_CALIBRATION_FOLDS)) == 0
    train_examples = examples.where(~is_calibration)
    model = fit_linear_svm(
        train_examples, log_count_ratios(train_examples, settings), settings
    )
    return replace(
        model, curve=_fit_platt_scaling(model, examples.where(is_calibration))
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Return ``doc_id, score, predicted`` for every row, including duplicates.

    ``predicted`` is 1 if the score is at least ``threshold``. A text that is null or has no words scores 0. Empty
    input returns no rows, and other columns are ignored.
    """
    limit_batches(docs.sparkSession)
    scored = docs.select("doc_id", model.score("text").alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``threshold``, unchanged."""
    limit_batches(docs.sparkSession)
    return docs.where(model.score("text") >= threshold)


def build_hashed_examples(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings
) -> DataFrame:
    """Return ``block``, ``digest``, ``sign`` (1 if good, else -1) and 32-bit ``buckets`` for each distinct example.

    Each block's rows are co-located and sorted, so training rounds do not need to shuffle them.
    """

    def encode_buckets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = NgramHasher(settings.bits)
        for texts in batches:
            for buckets, offsets in hasher.indicators(texts):
                yield pa.array(
                    [
                        buckets[start:stop].tobytes()
                        for start, stop in pairwise(offsets)
                    ],
                    pa.binary(),
                )

    valid_labels = labels.where(col("quality").isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (2 * F.min("quality") - 1).cast("int").alias("sign")
    )
    matched_labels = doc_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = broadcast(
        matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
            settings.max_examples
        )
    )
    labelled_docs = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .where(col("text") != "")
    )
    unique_texts = materialize_parquet(
        labelled_docs.groupBy(xxhash64("text").alias("digest"), "text").agg(
            F.min("sign").alias("sign")
        )
    )
    # Apply max_examples again, since many texts may share a labelled id.
    text_sizes = unique_texts.select(
        "digest", octet_length("text").alias("bytes")
    ).orderBy("digest")
    max_digest, n_bytes = (
        text_sizes.limit(settings.max_examples)
        .agg(F.max("digest"), F.sum("bytes"))
        .first()
    )
    block = pmod(
        xxhash64("digest"), lit(math.ceil((n_bytes or 1) / settings.block_bytes))
    ).alias("block")
    partitioned = spread(
        unique_texts.where(col("digest") <= lit(max_digest)).select("*", block), "block"
    )
    partitioned = partitioned.sortWithinPartitions("block", "digest")
    buckets = arrow_udf(encode_buckets, "binary")("text").alias("buckets")
    return materialize(partitioned.select("block", "digest", "sign", buckets))


def _decode_buckets(examples: pa.RecordBatch | pa.Table) -> list[np.ndarray]:
    return [
        np.frombuffer(buckets.as_buffer(), np.int32) for buckets in examples["buckets"]
    ]


def _compute_margins(
    model: QualityModel, bucket_arrays: list[np.ndarray]
) -> np.ndarray:
    return model.margins(
        np.concatenate(bucket_arrays), sizes_to_offsets(list(map(len, bucket_arrays)))
    )


def log_count_ratios(examples: DataFrame, settings: QualitySettings) -> np.ndarray:
    """Return the log ratio of each bucket's relative frequency in good versus bad examples, or 0 if it is unseen."""
    n_buckets = 1 << settings.bits

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, n_buckets), np.int64)
        for batch in batches:
            for buckets, sign in zip(_decode_buckets(batch), batch["sign"].to_pylist()):
                counts[int(sign < 0), buckets] += 1
        seen = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch([seen, *counts[:, seen]], ["bucket", "good", "bad"])

    partial_counts = examples.mapInArrow(
        count_buckets, "bucket bigint, good bigint, bad bigint"
    )
    seen, good_counts, bad_counts = (
        column.to_numpy()
        for column in partial_counts.groupBy("bucket")
        .sum("good", "bad")
        .toArrow()
        .columns
    )
    frequencies = [
        (count + settings.smoothing) / (count.sum() + settings.smoothing * len(seen))
        for count in (good_counts, bad_counts)
    ]
    ratios = np.zeros(n_buckets)
    ratios[seen] = np.log(frequencies[0] / frequencies[1])
    return ratios


def fit_linear_svm(
    examples: DataFrame, ratios: np.ndarray, settings: QualitySettings
) -> QualityModel:
    """Fit an L2-regularized linear SVM to the output of ``build_hashed_examples``.

    The objective is half the squared norm of the weights and bias, plus ``cost`` times the hinge loss. In each
    round, every block optimizes the dual variables of its own examples independently. Spark sums the resulting
    weight updates, and a line search on the global dual objective picks the step size. The driver holds the weights
    and one dual variable per support vector.
    """
    model = best_model = QualityModel(ratios, np.zeros(len(ratios)))
    duals = pd.Series([], np.empty(0, np.int64), float)
    best_objective = math.inf
    dual_objective = 0.0
    for _ in range(settings.max_rounds + 1):
        loss, dual_updates, weight_updates = _compute_block_updates(
            examples, model, duals, settings.cost
        )
        weights = np.append(model.weights, model.bias)
        if (objective := weights @ weights / 2 + settings.cost * loss) < best_objective:
            best_model, best_objective = model, objective
        slope = dual_updates.sum() - weights @ weight_updates
        curvature = weight_updates @ weight_updates
        step_size = min(max(slope / curvature, 0), 1) if curvature else 1
        weights = weights + step_size * weight_updates
        duals = duals.add(step_size * dual_updates, fill_value=0)
        model = QualityModel(ratios, weights[:-1], float(weights[-1]))
        dual_objective = duals.sum() - weights @ weights / 2
        if best_objective - dual_objective <= settings.tolerance * best_objective:
            break
    return replace(
        best_model,
        gap=float(1 - dual_objective / best_objective) if best_objective else 0.0,
    )


def _compute_block_updates(
    examples: DataFrame, model: QualityModel, duals: pd.Series, cost: float
) -> tuple[float, pd.Series, np.ndarray]:
    """Return the hinge loss of ``model`` and the dual and weight updates, aggregated over all blocks."""

    def optimize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _regroup_batches_by_block(batches):
            yield from _run_coordinate_descent(block, model, duals, cost).to_batches()

    block_updates = examples.mapInArrow(
        optimize_blocks, "kind int, key bigint, value double"
    )
    totals = block_updates.groupBy("kind", "key").sum("value").toArrow().sort_by("key")
    kinds, keys, values = (column.to_numpy() for column in totals.columns)
    weight_updates = np.bincount(
        keys[kinds == 2], values[kinds == 2], len(model.ratios) + 1
    )
    return (
        values[kinds == 0].sum(),
        pd.Series(values[kinds == 1], keys[kinds == 1]),
        weight_updates,
    )


def _regroup_batches_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    def split_by_block(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        return [
            batch[start:stop]
            for start, stop in pairwise(
                [*find_run_starts(batch["block"].to_numpy()), len(batch)]
            )
        ]

    runs = (run for batch in batches for run in split_by_block(batch))
    return (
        pa.Table.from_batches(block_runs)
        for _, block_runs in groupby(runs, lambda run: run["block"][0])
    )


def _run_coordinate_descent(
    block: pa.Table, model: QualityModel, duals: pd.Series, cost: float
) -> pa.Table:
    """Optimize one block and return its hinge loss (kind 0), dual updates (1) and weight and bias updates (2)."""
    digests = block["digest"].to_numpy()
    signs = block["sign"].to_numpy()
    bucket_arrays = _decode_buckets(block)
    initial_duals = duals.reindex(digests, fill_value=0).to_numpy()
    initial_weights = np.append(model.weights, model.bias)
    local_duals = initial_duals.copy()
    weights = initial_weights.copy()
    rng = np.random.default_rng(0)
    violations = 1 - signs * _compute_margins(model, bucket_arrays)
    loss = np.maximum(violations, 0).sum(keepdims=True)
    for _ in range(_LOCAL_EPOCHS):
        for row in rng.permutation(
            np.flatnonzero((violations > 0) | (local_duals > 0))
        ).tolist():
            buckets = bucket_arrays[row].astype(np.intp)
            features = model.ratios[buckets]
            features /= math.sqrt(features @ features) or 1
            violations[row] = 1 - signs[row] * (
                weights[buckets] @ features + weights[-1]
            )
            if (
                step := min(
                    max(
                        local_duals[row] + violations[row] / (features @ features + 1),
                        0,
                    ),
                    cost,
                )
                - local_duals[row]
            ):
                local_duals[row] += step
                weights[buckets] += step * signs[row] * features
                weights[-1] += step * signs[row]

    def build_rows(kind: int, keys: np.ndarray, values: np.ndarray) -> pa.Table:
        columns = [
            np.full(len(keys), kind, np.int32),
            keys,
            np.rint(values / _QUANTIZATION_STEP) * _QUANTIZATION_STEP,
        ]
        return pa.table(columns, ["kind", "key", "value"]).filter(values != 0)

    weight_updates = build_rows(
        2, np.arange(len(initial_weights)), weights - initial_weights
    )
    return pa.concat_tables(
        [
            build_rows(0, np.arange(1), loss),
            build_rows(1, digests, local_duals - initial_duals),
            weight_updates,
        ]
    )


def _fit_platt_scaling(model: QualityModel, examples: DataFrame) -> tuple[float, float]:
    """Fit a logistic calibration curve to the margins of held-out examples (Platt, 1999) using Newton's method."""

    def add_margins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins = pa.array(_compute_margins(model, _decode_buckets(batch)))
            yield batch.select(["digest", "sign"]).append_column("margin", margins)

    scored = (
        examples.mapInArrow(add_margins, "digest bigint, sign int, margin double")
        .toArrow()
        .sort_by("digest")
    )
    is_good = scored["sign"].to_numpy() > 0
    design = np.stack([scored["margin"].to_numpy(), np.ones(len(is_good))], axis=1)
    coefficients = np.array(_DEFAULT_CALIBRATION)
    for _ in range(100):
        fitted = _sigmoid(design @ coefficients)
        hessian = design.T @ (
            design * (fitted * (1 - fitted))[:, None]
        ) + _CALIBRATION_PRIOR_PRECISION * np.eye(2)
        step = np.linalg.solve(
            hessian,
            (is_good - fitted) @ design
            - _CALIBRATION_PRIOR_PRECISION * (coefficients - _DEFAULT_CALIBRATION),
        )
        coefficients += step / max(np.abs(step).max(), 1)
    return float(coefficients[0]), float(coefficients[1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
