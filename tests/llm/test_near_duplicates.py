"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from phreatic.frames import spread
from phreatic.llm.forest import compute_lsh_labels, choose_prefix_depths
from phreatic.llm.near_duplicates import (
    JaccardSettings,
    drop_near_duplicates,
    jaccard_classes,
)
from phreatic.llm.overlaps import clique_around, jaccard_adjacency
from phreatic.llm.queries import near_duplicate_classes
from tests.llm.corpora import (
    documents,
    generate_text,
    add_conflicting_columns,
    generate_words,
)
from tests.support import assert_same_rows, read_rows


def reference_duplicate_clusters(
    texts: dict[int, str | None],
) -> list[tuple[int, int, int]]:
    tokens = {
        doc_id: tuple((text or "").lower().split()) for doc_id, text in texts.items()
    }
    shingles = {
        doc_id: {words[i : i + 5] for i in range(max(len(words) - 4, 1))}
        for doc_id, words in tokens.items()
    }
    degrees = dict.fromkeys(texts, 0)
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for left, right in combinations(
        sorted(texts, key=lambda doc_id: len(shingles[doc_id])), 2
    ):
        sizes = len(shingles[left]), len(shingles[right])
        if 5 * sizes[0] >= 4 * sizes[1] and 9 * len(
            shingles[left] & shingles[right]
        ) >= 4 * sum(sizes):
            degrees[left], degrees[right] = degrees[left] + 1, degrees[right] + 1
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return [(doc_id, min(clusters[doc_id]), degrees[doc_id]) for doc_id in texts]


def test_finds_all_near_duplicate_pairs_in_sample_corpus(spark, data_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(data_dir, "documents")}
    assert_same_rows(
        near_duplicate_classes(spark, data_dir), reference_duplicate_clusters(texts)
    )


@pytest.mark.parametrize("blocks_per_key", [128, 2], ids=["whole nodes", "split nodes"])
def test_verifies_large_cluster_across_blocks(spark, monkeypatch, blocks_per_key):
    monkeypatch.setattr("phreatic.llm.near_duplicates._BLOCKS_PER_KEY", blocks_per_key)
    rng = random.Random(2)

    def make_near_duplicate(n_edits: int) -> str:
        words = generate_words("crowd", 120)
        for position in rng.sample(range(120), n_edits):
            words[position] = f"edit{rng.randrange(3)}"
        return " ".join(words)

    chain = [
        " ".join(generate_words("chain", 200)[shift : shift + 100])
        for shift in range(0, 100, 8)
    ]
    at_threshold = [
        generate_text("edge", 104),
        generate_text("edge", 84),
        generate_text("beyond", 104),
        generate_text("beyond", 83),
    ]
    texts = (
        [make_near_duplicate(rng.randrange(4)) for _ in range(150)]
        + chain
        + at_threshold
    )
    texts = dict(enumerate(rng.sample(texts, len(texts))))
    docs = documents(spark, texts.items())
    settings = JaccardSettings(block_texts=16)
    expected = reference_duplicate_clusters(texts)
    assert_same_rows(jaccard_classes(docs, settings), expected)
    deduplicated_rows = [
        (doc_id, texts[doc_id])
        for doc_id, min_doc_id, _ in expected
        if doc_id == min_doc_id
    ]
    assert_same_rows(drop_near_duplicates(docs, settings), deduplicated_rows)


def test_counts_dense_cluster_without_cross_block_comparisons(spark, monkeypatch):
    template = generate_words("template", 200)
    near_duplicates = [
        " ".join([*template[: n % 200], f"edit{n}", *template[n % 200 + 1 :]])
        for n in range(400)
    ]
    texts = dict(
        enumerate([" ".join(template[:150]), *near_duplicates, *near_duplicates[:30]])
    )
    shuffled_row_counts = []

    def counting_spread(df, *keys):
        shuffled_row_counts.append(df.count())
        return spread(df, *keys)

    monkeypatch.setattr("phreatic.llm.near_duplicates.spread", counting_spread)
    result_df = jaccard_classes(
        documents(spark, texts.items()), JaccardSettings(block_texts=16)
    )
    assert_same_rows(result_df, reference_duplicate_clusters(texts))
    assert sum(shuffled_row_counts) < 3 * len(near_duplicates)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.9])
def test_sets_near_pivot_form_a_clique(threshold):
    rng = np.random.default_rng(5)
    sets = (
        (np.arange(80) < 40)
        ^ (rng.random((900, 80)) < np.linspace(0, 0.2, 900)[:, None])
    ).astype(float)
    in_clique = clique_around(sets @ sets.T, 0, threshold)
    assert (
        50 < in_clique.sum() < 900
        and jaccard_adjacency(sets[in_clique] @ sets[in_clique].T, threshold).all()
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text("long", 100_000)
    texts = {
        -1: None,
        2: "",
        3: " ",
        4: "A  b",
        5: "a\nB",
        6: "a b c",
        7: long_text,
        8: f"{long_text} more",
    }
    docs = documents(spark, [*texts.items(), (7, long_text), (6, "a"), (None, "a b")])
    assert_same_rows(
        jaccard_classes(add_conflicting_columns(docs)),
        reference_duplicate_clusters(texts),
    )
    assert jaccard_classes(documents(spark, [])).collect() == []


@pytest.mark.parametrize("recall", [0.9, 0.99])
def test_prefix_depths_achieve_target_recall(recall):
    shingles = np.random.default_rng(3).integers(0, 2**64, (2000, 50), np.uint64)
    left_labels, right_labels = (
        compute_lsh_labels(part.ravel(), np.full(2000, 45), 8)
        for part in (shingles[:, :45], shingles[:, 5:])
    )
    shifts = 64 - 8 * np.array(choose_prefix_depths(left_labels, 0.8, recall))
    actual_recall = (left_labels >> shifts == right_labels >> shifts).any(axis=1).mean()
    assert actual_recall == pytest.approx(recall, abs=0.025)


def test_skewed_tree_keeps_max_prefix_depth():
    labels = np.random.default_rng(4).integers(0, 2**63, (2000, 8))
    labels[:, 0] &= 0xFF
    depths = choose_prefix_depths(labels, 0.8, 0.97)
    assert depths[0] == 8 and max(depths[1:]) < 7
    with pytest.raises(ValueError):
        choose_prefix_depths(labels[:, :1], 0.8, 0.99)
