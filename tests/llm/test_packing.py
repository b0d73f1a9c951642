"""Test sequence packing: the bin-packing plan and the round trip between texts and packed sequences."""

import zlib
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from phreatic.llm.bpe import read_tokenizer
from phreatic.llm.packing import pack_documents
from phreatic.llm.packing_plan import (
    iter_integer_partitions,
    nonnegative_least_squares,
    plan_patterns,
)
from phreatic.llm.queries import packed_pieces
from tests.llm.corpora import documents, generate_text, add_conflicting_columns
from tests.support import read_rows


def encode_texts(texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(read_tokenizer())
    encoded = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 1] for encoding in encoded]


def test_nonnegative_least_squares_reaches_constrained_optimum():
    rng = np.random.default_rng(6)
    matrix = rng.random((30, 80))
    target = rng.normal(1, 2, 30)
    solution = nonnegative_least_squares(matrix, target)
    gradient = (target - matrix @ solution) @ matrix
    assert (
        solution.min() >= 0
        and gradient.max() < 1e-6
        and np.allclose(gradient[solution > 0], 0, atol=1e-6)
    )


def test_plan_packs_tighter_than_best_fit():
    assert list(iter_integer_partitions(5, 3, 5)) == [
        (5,),
        (4, 1),
        (3, 2),
        (3, 1, 1),
        (2, 2, 1),
    ]
    assert plan_patterns({4: 10**12, 3: 2 * 10**12}, 10) == {(4, 3, 3): 10**12}


@settings(deadline=None, max_examples=60, derandomize=True)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=7))
def test_plan_is_within_one_window_of_optimal(lengths):
    def count_windows(order: tuple[int, ...]) -> int:
        count = remaining = 0
        for length in order:
            count, remaining = (
                (count, remaining - length)
                if length <= remaining
                else (count + 1, 20 - length)
            )
        return count

    assert (
        0
        <= sum(plan_patterns(Counter(lengths), 20).values())
        - min(map(count_windows, permutations(lengths)))
        <= 1
    )


@settings(deadline=None, max_examples=60)
@given(
    st.dictionaries(st.integers(1, 30), st.integers(1, 10**9) | st.integers(1, 5)),
    st.integers(1, 3),
)
def test_plan_uses_each_piece_exactly_once(histogram, depth):
    patterns = plan_patterns(histogram, 30, depth)
    packed_counts = Counter()
    for pattern, count in patterns.items():
        assert sum(pattern) <= 30 and count > 0
        packed_counts.update(
            {length: count * pattern.count(length) for length in set(pattern)}
        )
    assert packed_counts == histogram


def test_packs_sample_corpus_losslessly_with_minimal_padding(spark, data_dir):
    docs = read_rows(data_dir, "documents")
    ids_by_doc = dict(
        zip(
            [doc["doc_id"] for doc in docs], encode_texts([doc["text"] for doc in docs])
        )
    )
    pieces = packed_pieces(spark, data_dir).collect()
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = np.array(ids_by_doc[piece.doc_id], "<u4")
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) == 2048
    )
    assert np.mean(list(sequence_lengths.values())) == pytest.approx(2048, rel=0.01)


def test_edge_case_rows_round_trip_through_sequences(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (None, "no id 😀"),
        (4, generate_text("long", 30_000)),
    ]
    unpacked = []
    for sequence in (
        pack_documents(add_conflicting_columns(documents(spark, rows)), window=300)
        .sequences(pad_id=7)
        .collect()
    ):
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert ids[sequence.n_tokens :] == [7] * (300 - sequence.n_tokens)
        unpacked += [
            (doc_id, start, *ids[offset : offset + length])
            for offset, doc_id, start, length in sequence.segments
        ]
    encoded_rows = zip(rows, encode_texts([text for _, text in rows]))
    expected = [
        (doc_id, start, *ids[start : start + 300])
        for (doc_id, _), ids in encoded_rows
        for start in range(0, len(ids), 300)
    ]
    assert Counter(unpacked) == Counter(expected)
    assert pack_documents(documents(spark, [])).sequences().collect() == []
