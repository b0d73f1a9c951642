"""Document toxicity scoring with a weighted k-nearest-neighbour (kNN) classifier."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    log,
    when,
    xxhash64,
)

from phreatic.frames import materialize_parquet
from phreatic.llm.arrays import (
    sizes_to_offsets,
    owners,
    find_run_starts,
    iter_text_slices,
    count_values,
)
from phreatic.llm.memory import limit_batches
from phreatic.llm.postings import BlockMaxIndex
from phreatic.llm.words import WordScanner, is_letter

STEM_LENGTHS = (3, 5, 7)
# Last vocabulary term, added once to every text with a match. Without it, 1 and 20 mentions normalise to the same vector.
_WILDCARD_TERM = 0
_INDEX_BLOCK_SIZE = 32
_PREFILTER_MASK = 0xFFFF
# Votes are weighted by cosine similarity to this power and smoothed with a prior: the toxic rate of unmatched examples.
_VOTE_EXPONENT = 2
_PRIOR_WEIGHT = 0.25


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters for fitting the classifier.

    At most ``max_examples`` labelled documents, sampled by id hash, are used for training, which bounds the model size.
    A term is selected if its odds ratio is at least ``min_odds_ratio`` in either direction and its G-statistic
    against the label is at least ``min_significance`` (19.5 is p = 0.00001). With few labels no term reaches that
    level, so the threshold is capped at half the statistic of the most significant term.
    """

    neighbours: int = 9
    max_examples: int = 50_000
    min_significance: float = 19.5
    min_odds_ratio: float = 10.0


@dataclass(frozen=True)
class ToxicityModel:
    """TF-IDF vectors of labelled examples in a block-max index, and the calibration curve that maps votes to scores."""

    terms: np.ndarray
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    unmatched_rate: float
    curve: tuple[float, float] = (0.0, 0.0)

    def assess(self, text: str | Column) -> Column:
        """Return a struct column with a text's toxicity ``score`` (0 to 1) and its nearest neighbours (``evidence``).

        A text that is null, empty or shares no term with any example gets empty evidence and the same score as
        training examples that have no neighbours.
        """

        def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            counter = _TermCounter(self.terms)
            for texts in batches:
                rows, terms, counts = counter.count(texts)
                sizes, neighbour_indices, cosines = self.nearest(
                    len(texts), rows, terms, _tf_idf(rows, terms, counts, self.idf)
                )
                scores = _sigmoid(
                    self.curve[0] * self.votes(sizes, neighbour_indices, cosines)
                    + self.curve[1]
                )
                neighbours = [
                    self.example_ids[neighbour_indices],
                    self.labels[neighbour_indices],
                    cosines,
                ]
                neighbours = pa.StructArray.from_arrays(
                    neighbours, ["example_id", "toxic", "cosine"]
                )
                evidence = pa.ListArray.from_arrays(sizes_to_offsets(sizes), neighbours)
                yield pa.StructArray.from_arrays(
                    [scores, evidence], ["score", "evidence"]
                )

        return_type = "struct<score: double, evidence: array<struct<example_id: bigint, toxic: int, cosine: double>>>"
        # Marked non-deterministic only to prevent a filter on the result from evaluating the UDF twice.
        return arrow_udf(score_texts, return_type).asNondeterministic()(text)

    def nearest(
        self,
        n_rows: int,
        rows: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        leave_out: bool = False,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's neighbour count, followed by the flattened neighbour indices and cosine similarities.

        With ``leave_out``, the vectors are the training examples and each is excluded from its own neighbours.
        """
        sizes = np.zeros(n_rows, np.int64)
        neighbour_indices = [np.empty(0, np.int64)]
        cosines = [np.empty(0)]
        offsets = np.searchsorted(rows, np.arange(n_rows + 1))
        for row in np.flatnonzero(np.diff(offsets)):
            row_slice = slice(offsets[row], offsets[row + 1])
            candidates, scores = self.index.top(
                terms[row_slice], weights[row_slice], self.neighbours + leave_out
            )
            selected = np.flatnonzero((candidates != row) | (not leave_out))[
                : self.neighbours
            ]
            sizes[row] = len(selected)
            neighbour_indices.append(candidates[selected])
            cosines.append(scores[selected])
        return sizes, np.concatenate(neighbour_indices), np.concatenate(cosines)

    def votes(
        self, sizes: np.ndarray, neighbour_indices: np.ndarray, cosines: np.ndarray
    ) -> np.ndarray:
        """Return the similarity-weighted fraction of each vector's neighbours that are toxic, smoothed with the prior."""
        rows = owners(sizes)
        weights = cosines**_VOTE_EXPONENT
        toxic_weight = (
            np.bincount(rows, weights * self.labels[neighbour_indices], len(sizes))
            + _PRIOR_WEIGHT * self.unmatched_rate
        )
        return toxic_weight / (np.bincount(rows, weights, len(sizes)) + _PRIOR_WEIGHT)


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a nearest-neighbour classifier on documents (``doc_id, text``) and labels (``doc_id, toxic``).

    Terms are words and their three-, five- and seven-letter prefixes. Abuse is usually a few words among hundreds, so
    cosine similarity over all terms would measure topic. Feature selection therefore keeps only discriminative terms
    (Yang and Pedersen, 1997), weighted by TF-IDF with document frequencies from all of ``docs``. Scores are
    calibrated by fitting a logistic curve to the examples' leave-one-out votes (Platt, 1999).

    Labels with a null id, or a value other than 0 or 1, are ignored. Labelled duplicates of a text are merged into one
    example, which is toxic if any of them is. With no examples, every text scores 0. Texts are never truncated. Ties
    between equally similar examples are broken by index order, which depends only on their texts. Extra columns are
    ignored.
    """
    limit_batches(docs.sparkSession)
    examples = _sample_labelled_examples(docs, labels, settings.max_examples)
    terms = np.append(_select_informative_terms(examples, settings), _WILDCARD_TERM)
    idf = _compute_idf(docs, terms)

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _TermCounter(terms)
        for batch in batches:
            rows, term_indices, counts = counter.count(batch["text"])
            offsets = np.searchsorted(rows, np.arange(batch.num_rows + 1))
            list_arrays = [
                pa.ListArray.from_arrays(offsets, values.astype(np.int32))
                for values in (term_indices, counts)
            ]
            yield batch.drop_columns("text").append_column(
                "terms", list_arrays[0]
            ).append_column("counts", list_arrays[1])

    schema = (
        "digest bigint, doc_id bigint, toxic int, terms array<int>, counts array<int>"
    )
    return _build_calibrated_model(
        examples.mapInArrow(count_terms, schema).toArrow(),
        terms,
        idf,
        settings.neighbours,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id, score, predicted, evidence`` for every row of ``docs``, including duplicates and null ids."""
    limit_batches(docs.sparkSession)
    scored = docs.select("doc_id", model.assess("text").alias("found")).select(
        "doc_id", "found.*"
    )
    return scored.select(
        "doc_id",
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "evidence",
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows of ``docs`` with a toxicity score below 0.5, unchanged."""
    limit_batches(docs.sparkSession)
    return docs.where(model.assess("text")["score"] < 0.5)


class _TermCounter:
    """Counts occurrences of a fixed vocabulary. A prefilter on the low hash bits skips the lookup for most words."""

    def __init__(self, terms: np.ndarray):
        self._scanner = WordScanner(is_letter)
        self._terms = pd.Index(terms)
        self._sieve = np.zeros(_PREFILTER_MASK + 1, bool)
        self._sieve[terms & _PREFILTER_MASK] = True

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse term counts as arrays of text indices, term indices and counts, sorted by text and term."""
        pairs = [np.empty(0, np.int64)]
        for text_slice in iter_text_slices(texts):
            rows, hashes = _extract_terms(self._scanner, texts[text_slice])
            candidates = np.flatnonzero(self._sieve.take(hashes & _PREFILTER_MASK))
            term_indices = self._terms.get_indexer(hashes[candidates])
            rows = (rows[candidates[term_indices >= 0]] + text_slice.start) << 32
            pairs += [
                rows | term_indices[term_indices >= 0],
                np.unique(rows) | len(self._terms) - 1,
            ]
        distinct_pairs, counts = count_values(np.concatenate(pairs))
        return distinct_pairs >> 32, distinct_pairs & 0xFFFFFFFF, counts


def _extract_terms(
    scanner: WordScanner, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word, and of each stem (prefix) shorter than its word."""
    words = scanner.scan(texts.to_pylist())
    indices_per_length = [
        np.flatnonzero(words.ends - words.starts > length) for length in STEM_LENGTHS
    ]
    word_indices = np.concatenate(indices_per_length)
    stem_lengths = np.repeat(STEM_LENGTHS, list(map(len, indices_per_length)))
    rows = words.texts
    stem_hashes = scanner.hash_spans(
        words.folded,
        words.starts[word_indices],
        words.starts[word_indices] + stem_lengths,
    )
    return np.concatenate([rows, rows[word_indices]]), np.concatenate(
        [words.hashes, stem_hashes]
    ).view(np.int64)


def _tf_idf(
    rows: np.ndarray, terms: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = (1 + np.log(counts)) * idf[terms]
    return weights / np.sqrt(np.bincount(rows, weights**2))[rows]


def _sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Return ``digest, doc_id, toxic, text`` for at most ``limit`` distinct labelled texts."""
    valid_labels = (
        labels.where(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    valid_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sample = valid_labels.orderBy(xxhash64("doc_id")).limit(limit)
    text = coalesce("text", lit(""))
    texts = docs.select(
        xxhash64(text).alias("digest"), col("doc_id").cast("bigint"), text.alias("text")
    )
    # Deduplicate by text so duplicates cannot dominate the vote, then reapply the limit as many texts may share an id.
    grouped_by_text = texts.join(broadcast(sample), "doc_id").groupBy("digest", "text")
    examples = materialize_parquet(
        grouped_by_text.agg(
            F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
        )
    )
    max_digest = (
        examples.select("digest")
        .orderBy("digest")
        .limit(limit)
        .agg(F.max("digest"))
        .first()[0]
    )
    return examples.where(col("digest") <= lit(max_digest)).select(
        "digest", "doc_id", "toxic", "text"
    )


def _select_informative_terms(
    examples: DataFrame, settings: ToxicitySettings
) -> np.ndarray:
    """Return the hashes of the terms most associated with the label, selected by odds ratio and G-test."""

    def count_examples_per_term(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scanner = WordScanner(is_letter)
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"], 1 << 19):
                rows, hashes = _extract_terms(scanner, batch["text"][text_slice])
                codes, terms = pd.factorize(hashes)
                pairs, _ = count_values(rows << 32 | codes)
                term_indices, is_toxic = (
                    pairs & 0xFFFFFFFF,
                    batch["toxic"][text_slice].to_numpy()[pairs >> 32] == 1,
                )
                counts = [
                    np.bincount(term_indices[mask], minlength=len(terms))
                    for mask in (is_toxic, ~is_toxic)
                ]
                yield pa.record_batch([terms, *counts], ["term", "toxic", "clean"])

    total, n_toxic = examples.agg(F.count("*"), count_if(col("toxic") == 1)).first()
    if not 0 < n_toxic < total:
        return np.empty(0, np.int64)
    counts = examples.select("toxic", "text").mapInArrow(
        count_examples_per_term, "term bigint, toxic bigint, clean bigint"
    )
    counts = counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )

    toxic = col("toxic")
    clean = col("clean")
    n_clean = total - n_toxic
    term_rate = (toxic + clean) / total
    contingency_cells = [
        (toxic, n_toxic * term_rate),
        (clean, n_clean * term_rate),
        (n_toxic - toxic, n_toxic * (1 - term_rate)),
        (n_clean - clean, n_clean * (1 - term_rate)),
    ]
    g_statistic = 2 * sum(
        when(observed > 0, observed * log(observed / expected)).otherwise(0)
        for observed, expected in contingency_cells
    )
    odds_ratio = (
        (toxic + 0.5)
        * (n_clean - clean + 0.5)
        / ((clean + 0.5) * (n_toxic - toxic + 0.5))
    )
    meets_odds_ratio = greatest(odds_ratio, 1 / odds_ratio) >= settings.min_odds_ratio
    candidates = materialize_parquet(
        counts.where(meets_odds_ratio).select("term", g_statistic.alias("significance"))
    )
    threshold = least(
        lit(settings.min_significance),
        candidates.select(F.max("significance") / 2).scalar(),
    )
    return np.sort(
        candidates.where(col("significance") >= threshold).toArrow()["term"].to_numpy()
    )


def _compute_idf(docs: DataFrame, terms: np.ndarray) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each term over the whole corpus."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _TermCounter(terms)
        totals = np.zeros(len(terms) + 1, np.int64)
        for batch in batches:
            totals[:-1] += np.bincount(
                counter.count(batch["text"])[1], minlength=len(terms)
            )
            totals[-1] += batch.num_rows
        yield pa.record_batch(
            [np.flatnonzero(totals), totals[totals > 0]], ["term", "documents"]
        )

    partial_counts = docs.select("text").mapInArrow(
        count_documents, "term bigint, documents bigint"
    )
    frequencies = np.zeros(len(terms) + 1)
    for term, doc_count in partial_counts.groupBy("term").sum("documents").collect():
        frequencies[term] = doc_count
    return 1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))


def _build_calibrated_model(
    examples: pa.Table, terms: np.ndarray, idf: np.ndarray, n_neighbours: int
) -> ToxicityModel:
    def vectorize(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        term_indices, counts = (
            table[name].combine_chunks() for name in ("terms", "counts")
        )
        rows = owners(term_indices.value_lengths().to_numpy())
        term_indices = term_indices.flatten().to_numpy().astype(np.int64)
        return (
            rows,
            term_indices,
            _tf_idf(rows, term_indices, counts.flatten().to_numpy(), idf),
        )

    # Sort examples by their highest-weighted term so similar ones share blocks, which keeps the block maxima tight.
    rows, term_indices, weights = vectorize(examples)
    max_weight_indices = np.lexsort((-weights, rows))[find_run_starts(rows)]
    top_terms = np.full(examples.num_rows, len(terms))
    top_terms[rows[max_weight_indices]] = term_indices[max_weight_indices]
    examples = examples.take(np.lexsort((examples["digest"].to_numpy(), top_terms)))

    rows, term_indices, weights = vectorize(examples)
    labels = examples["toxic"].to_numpy()
    index = BlockMaxIndex.build(
        term_indices, rows, weights, len(terms), _INDEX_BLOCK_SIZE
    )
    model = ToxicityModel(
        terms, idf, index, examples["doc_id"].to_numpy(), labels, n_neighbours, 0.0
    )
    neighbours = model.nearest(len(labels), rows, term_indices, weights, leave_out=True)
    unmatched_labels = labels[neighbours[0] == 0]
    model = replace(
        model, unmatched_rate=unmatched_labels.sum() / (len(unmatched_labels) + 1)
    )
    return replace(model, curve=_fit_platt_scaling(model.votes(*neighbours), labels))


def _fit_platt_scaling(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept of a logistic curve to Platt's smoothed targets using Newton's method."""
    if not len(labels):
        return 0.0, -np.inf
    n_toxic = labels.sum()
    targets = np.where(
        labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (len(labels) - n_toxic + 2)
    )
    design = np.stack([votes, np.ones(len(votes))], axis=1)
    coefficients = np.zeros(2)
    ridge = np.diag([1e-2, 1e-9])
    for _ in range(100):
        fitted = _sigmoid(design @ coefficients)
        hessian = design.T @ (design * (fitted * (1 - fitted))[:, None]) + ridge
        step = np.linalg.solve(
            hessian, (targets - fitted) @ design - ridge @ coefficients
        )
        coefficients += step / max(np.abs(step).max(), 1)
    return float(coefficients[0]), float(coefficients[1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
