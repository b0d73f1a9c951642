"""Tests for word splitting and tokenization against reference implementations, and for the shared join helpers."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when
from tokenizers import Tokenizer

from phreatic.llm.bpe import BpeEncoder, read_tokenizer
from phreatic.llm.components import connected_components
from phreatic.llm.keys import salted_join, deduplicate_by_key
from phreatic.llm.words import WordScanner, is_visible
from tests.llm.corpora import documents
from tests.support import assert_same_rows, make_df

FRAGMENTS = [
    *" \n\t\r\xa0\x85\u2003\u3000\0aAbÉñ中😀1.,'",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
    max_size=6,
)


@pytest.fixture(scope="module")
def tokenizers() -> tuple[BpeEncoder, Tokenizer]:
    return BpeEncoder(read_tokenizer()), Tokenizer.from_str(read_tokenizer())


@settings(deadline=None, max_examples=300)
@given(texts=TEXTS)
def test_cached_word_encoding_matches_reference_tokenizer(tokenizers, texts):
    encoder, tokenizer = tokenizers
    token_ids, offsets = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [
        token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


@settings(deadline=None)
@given(TEXTS)
def test_word_scanner_matches_whitespace_split(texts):
    words = WordScanner(is_visible).scan(texts)
    spans = zip(
        words.texts,
        words.starts - words.origins[words.texts],
        words.ends - words.origins[words.texts],
    )
    actual = [texts[text_index][start:end] for text_index, start, end in spans]
    assert actual == [word for text in texts for word in (text or "").split()]
    lower_words = ["".join(char.lower()[0] for char in word) for word in actual]
    assert (
        len(set(zip(lower_words, words.hashes)))
        == len(set(lower_words))
        == len(set(words.hashes))
    )


def test_salted_join_spreads_skewed_key_across_partitions(spark):
    skewed_df = spark.range(30_000).select(
        "id", when(col("id") < 29_000, -1).otherwise(col("id")).alias("key")
    )
    counts_df = skewed_df.groupBy("key").agg(F.count("*").alias("members"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        joined_df = salted_join(skewed_df, counts_df, "key", "id")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        partition_sizes = [
            count
            for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 7_500
    assert_same_rows(
        joined_df.filter("id IN (0, 29999)"), [(-1, 0, 29_000), (29_999, 29_999, 1)]
    )


def test_deduplicate_by_key_keeps_one_row_per_non_null_id(spark):
    docs = documents(
        spark,
        [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c"), (3, "")],
    )
    assert_same_rows(
        deduplicate_by_key(docs, "doc_id", "text"), [(1, "b"), (2, None), (3, "")]
    )


def test_connected_components_resolves_long_chains(spark):
    chain = [step * 7 % 23 for step in range(23)]
    edges = [sorted(pair, reverse=True) for pair in zip(chain, chain[1:])] + [
        (101, 100),
        (101, 100),
        (102, 100),
    ]
    components_df = connected_components(
        make_df(spark, "node bigint, parent bigint", edges)
    )
    assert_same_rows(
        components_df, [(node, 0) for node in range(1, 23)] + [(101, 100), (102, 100)]
    )


def test_scans_32_mb_text_with_bounded_memory():
    sentence = "Words of several lengths, again. "
    n_repeats = 1_000_000
    scanner = WordScanner(is_visible)
    tracemalloc.start()
    hashes = scanner.scan([sentence * n_repeats]).hashes
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert np.array_equal(hashes, np.tile(scanner.scan([sentence]).hashes, n_repeats))
    assert peak_bytes < 20 * len(sentence) * n_repeats
