"""Test the quality classifier. Positive examples are synthetic prose; negative ones are deliberately corrupted."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, expr

from phreatic.llm.ngrams import NgramHasher
from phreatic.llm.quality import (
    QualitySettings,
    fit_linear_svm,
    fit_quality_model,
    build_hashed_examples,
    filter_by_quality,
    log_count_ratios,
    score_quality,
)
from phreatic.llm.queries import quality_scores
from phreatic.llm.tables import read_corpus_table
from tests.llm.corpora import (
    documents,
    generate_text,
    add_conflicting_columns,
    generate_words,
)
from tests.support import make_df

LABELS_SCHEMA = "doc_id bigint, quality int"
SMALL_HASH_SETTINGS = QualitySettings(bits=12)


def make_document_text(doc_id: int) -> str:
    """Generate a document's text. Every third document is low quality: all caps or a pipe-separated menu."""
    if doc_id % 3:
        return generate_text(doc_id, 40)
    return (
        "!! ".join(generate_words(doc_id, 40)).upper()
        if doc_id % 2
        else " | ".join(generate_words(doc_id, 40))
    )


def get_hash_buckets(*texts: str | None) -> list[set[int]]:
    chunks = NgramHasher(30).indicators(pa.array(texts, pa.string()))
    return [
        set(text_buckets.tolist())
        for buckets, bounds in chunks
        for text_buckets in np.split(buckets, bounds[1:-1])
    ]


@pytest.fixture(scope="module")
def labelled(spark):
    docs = documents(
        spark, [(doc_id, make_document_text(doc_id)) for doc_id in range(90)]
    )
    return docs, make_df(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(90)]
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_quality_model(*labelled, SMALL_HASH_SETTINGS)


def test_ngram_hashes_are_independent_of_batching():
    texts = ["so so", None, "so it goes", "", " \n", "So\nit GOES", "so"]
    assert get_hash_buckets(*texts) == [get_hash_buckets(text)[0] for text in texts]
    # "so so" has one word unigram, one word bigram, two shape unigrams and one shape bigram.
    assert [
        len(buckets) for buckets in get_hash_buckets("so so", None, " \n", "so")
    ] == [5, 0, 0, 2]


def test_ratios_and_weights_match_dense_reference(labelled):
    settings = QualitySettings(
        bits=8, cost=0.3, block_bytes=15_000, max_rounds=25, tolerance=0.02
    )
    examples = build_hashed_examples(*labelled, settings)
    rows = examples.collect()
    signs = np.array([row.sign for row in rows])
    features = np.array(
        [np.isin(np.arange(256), np.frombuffer(row.buckets, np.int32)) for row in rows]
    )
    pos_counts = 1 + features[signs > 0].sum(axis=0)
    neg_counts = 1 + features[signs < 0].sum(axis=0)
    ratios = log_count_ratios(examples, settings)
    assert len({row.block for row in rows}) > 1
    np.testing.assert_allclose(
        ratios, np.log(pos_counts / pos_counts.sum() / (neg_counts / neg_counts.sum()))
    )

    scaled = (
        features * ratios / np.linalg.norm(features * ratios, axis=1, keepdims=True)
    )
    signed = signs[:, None] * np.column_stack([scaled, np.ones(len(rows))])
    duals = np.zeros(len(rows))
    kernel = signed @ signed.T
    for _ in range(20_000):
        duals = np.clip(duals + (1 - kernel @ duals) / kernel.trace(), 0, settings.cost)

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights / 2
            + settings.cost * np.maximum(1 - signed @ weights, 0).sum()
        )

    fitted = fit_linear_svm(examples, ratios, settings)
    assert fitted.gap <= settings.tolerance
    assert objective(np.append(fitted.weights, fitted.bias)) == pytest.approx(
        objective(duals @ signed), rel=0.021
    )


def test_classifies_unseen_texts(spark, model):
    unseen_df = add_conflicting_columns(
        documents(
            spark, [(doc_id, make_document_text(doc_id)) for doc_id in range(100, 160)]
        )
    )
    assert all(
        row.predicted == (row.doc_id % 3 > 0)
        for row in score_quality(unseen_df, model).collect()
    )
    filtered_df = filter_by_quality(unseen_df, model)
    assert filtered_df.columns == unseen_df.columns and filtered_df.count() == 40


def test_scores_edge_case_texts(spark, model):
    long_text = " ".join(["same old words"] * 400_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, make_document_text(1)),
        (4, long_text),
        (4, long_text),
        (5, f"{long_text} {make_document_text(3)}"),
    ]
    scored_rows = score_quality(documents(spark, rows), model).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert (
        len(scored_rows) == len(rows)
        and scores[1] == scores[2] == scores[3] == 0
        and scores[None] > 0.7
    )
    assert scores[5] < min(scores[4], 0.5)


def test_model_is_unaffected_by_invalid_labels_duplicates_and_partitioning(
    spark, labelled, model
):
    docs, labels = labelled
    noisy_docs = docs.union(
        documents(
            spark,
            [(1000 + i, make_document_text(3)) for i in range(50)] + [(900, None)],
        )
    )
    noisy_labels = [
        (None, 0),
        (1, None),
        (1, 7),
        (3, 1),
        (900, 1),
        (5000, 0),
        *[(1000 + i, 1) for i in range(50)],
    ]
    refitted_model = fit_quality_model(
        add_conflicting_columns(noisy_docs).repartition(7),
        labels.union(make_df(spark, LABELS_SCHEMA, noisy_labels)),
        SMALL_HASH_SETTINGS,
    )
    np.testing.assert_array_equal(refitted_model.weights, model.weights)
    assert refitted_model.curve == model.curve


def test_empty_training_set_gives_neutral_score(spark):
    empty_model = fit_quality_model(
        documents(spark, []), make_df(spark, LABELS_SCHEMA, []), SMALL_HASH_SETTINGS
    )
    assert score_quality(documents(spark, [(1, "a word")]), empty_model).first() == (
        1,
        0.5,
        0,
    )
    assert score_quality(documents(spark, []), empty_model).collect() == []


def test_held_out_recall_on_sample_corpus(spark, data_dir):
    scored_df = quality_scores(spark, data_dir)
    held_out_df = scored_df.filter("held_out").join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    recalls = dict(
        held_out_df.groupBy("quality")
        .agg(avg(expr("int(predicted = quality)")))
        .collect()
    )
    assert min(recalls[0], recalls[1]) >= 0.9
    assert scored_df.count() == read_corpus_table(spark, data_dir, "documents").count()
