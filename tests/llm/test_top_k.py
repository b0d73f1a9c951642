"""Test the pruned top-k inner product search against brute force."""

import math

import numpy as np
import pytest
from pyspark.errors import PySparkException

from phreatic.llm.queries import best_inner_products
from phreatic.llm.queries_sql import TOP_INNER_PRODUCTS_SQL
from phreatic.llm.top_k import search, top_inner_products
from phreatic.operators.tiling import map_tiles
from tests.llm.corpora import run_corpus_sql, add_conflicting_columns, write_corpus
from tests.support import assert_same_rows, make_df


def brute_force_top_k(queries: np.ndarray, items: np.ndarray, k: int) -> list[tuple]:
    scores = queries @ items.T
    top_indices = np.argsort(-scores, kind="stable")[:, :k]
    return [
        (row, rank + 1, int(item), scores[row, item].item())
        for (row, rank), item in np.ndenumerate(top_indices)
    ]


@pytest.mark.parametrize(
    "spread", [2, 300, 10**8], ids=["many ties", "small numbers", "beyond doubles"]
)
def test_pruned_search_matches_brute_force(spread):
    rng = np.random.default_rng(8)
    items = rng.integers(-spread, spread, (3000, 12)) // rng.integers(1, 9, (3000, 1))
    queries = np.vstack([items[:40], np.zeros((1, 12), int)])
    actual = zip(*search(queries, items, np.arange(3000), 5))
    assert list(actual) == [
        (row, item, score)
        for row, _, item, score in brute_force_top_k(queries, items, 5)
    ]


@pytest.mark.parametrize("centre", [0, 2], ids=["any direction", "long items win"])
def test_tile_results_merge_into_global_top_k(spark, centre):
    rng = np.random.default_rng(9)
    vectors = rng.normal(centre, size=(300, 6)) * rng.lognormal(0, 0.5, (300, 1))
    items_df = add_conflicting_columns(
        make_df(
            spark, "vec_id bigint, embedding array<double>", enumerate(vectors.tolist())
        )
    )
    top_k_df = top_inner_products(
        items_df.filter("vec_id < 30"), items_df, 3, tile=(8, 40)
    )
    assert_same_rows(top_k_df, brute_force_top_k(vectors[:30], vectors, 3))


def test_prunes_low_norm_tiles_once_top_k_is_final(spark, monkeypatch):
    rng = np.random.default_rng(10)
    vectors = rng.normal(2, size=(1600, 6)) * rng.lognormal(0, 0.5, (1600, 1))
    items_df = make_df(
        spark, "vec_id bigint, embedding array<double>", enumerate(vectors.tolist())
    )
    tile_counts = []

    def map_tiles_spy(left, right, left_id, right_id, parts, *args):
        tile_counts.append(parts[0] * parts[1])
        return map_tiles(left, right, left_id, right_id, parts, *args)

    monkeypatch.setattr("phreatic.llm.top_k.map_tiles", map_tiles_spy)
    top_k_df = top_inner_products(
        items_df.filter("vec_id < 40"), items_df, 3, tile=(8, 10)
    )
    assert_same_rows(top_k_df, brute_force_top_k(vectors[:40], vectors, 3))
    assert sum(tile_counts) < 0.1 * (40 / 8) * (1600 / 10)


def test_norm_banding_handles_ties_zero_vectors_and_negative_scores(spark):
    vectors = np.random.default_rng(11).integers(0, 3, (120, 3))
    vectors[:3] = [[0, 0, 0], [-2, -2, -2], [1, 0, 0]]
    items_df = make_df(
        spark, "vec_id bigint, embedding array<bigint>", enumerate(vectors.tolist())
    )
    top_k_df = top_inner_products(
        items_df.filter("vec_id < 8"), items_df, 7, tile=(8, 5)
    )
    assert_same_rows(top_k_df, brute_force_top_k(vectors[:8], vectors, 7))


def test_sample_vectors_match_reference_sql(spark, data_dir):
    assert_same_rows(
        best_inner_products(spark, data_dir),
        run_corpus_sql(data_dir, TOP_INNER_PRODUCTS_SQL),
    )


def test_handles_edge_case_rows(spark, tmp_path):
    invalid_rows = [
        (50, None),
        (100, [1.0, None]),
        (4, [math.nan, 1.0]),
        (5, [math.inf, 1.0]),
        (None, [1.0]),
    ]
    valid_rows = [
        (0, [1.0, -0.001]),
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (2, [1.0]),
        (3, []),
    ]
    top_k_df = best_inner_products(
        spark, write_corpus(tmp_path, embeddings=invalid_rows + valid_rows)
    )
    assert_same_rows(top_k_df, [(0, 1, 2, 65536), (0, 2, 1, 65280), (0, 3, 3, 0)])


def test_large_magnitude_vectors_raise_only_when_top_k_score_overflows(spark, tmp_path):
    vectors = [
        (0, [1.0, 0.0]),
        (1, [2e7, 0.0]),
        (2, [0.5, 1e30]),
        (3, [-1e30]),
        (4, []),
        (5, []),
        (6, []),
    ]
    top_k_df = best_inner_products(spark, write_corpus(tmp_path, embeddings=vectors))
    assert_same_rows(
        top_k_df,
        [
            (0, 1, 1, 65536 * 2 * 10**7),
            (0, 2, 2, 32768),
            (0, 3, 4, 0),
            (0, 4, 5, 0),
            (0, 5, 6, 0),
        ],
    )
    with pytest.raises(PySparkException, match="vectors 0 and 3 overflows"):
        best_inner_products(
            spark, write_corpus(tmp_path, embeddings=vectors[:4])
        ).collect()
