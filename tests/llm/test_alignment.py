"""Test tokenizer alignment against a reference that tokenizes each text in full. The texts are synthetic."""

import hashlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from phreatic.llm.alignment import align_tokenizers
from phreatic.llm.bpe import split_at_word_boundaries, read_tokenizer
from phreatic.llm.pieces import PieceEncoder, read_piece_model
from phreatic.llm.queries import token_alignment
from phreatic.llm.token_groups import PAIR_SHIFT, TokenGroups
from tests.llm.corpora import (
    documents,
    generate_text,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, read_rows

EDGE_CASE_TEXTS = [
    *[
        None,
        "",
        " ",
        "\n",
        "  two  spaces \n\n\tand tabs \r\n ",
        "it's 12345, isn't it?",
        "a\0b � é",
    ],
    *[
        "<|endoftext|> <s> </s> <unk> <0x41>",
        "日本語のテキスト 🙂🙂 ñandú",
        "a lossy ▁ sign",
        "=" * 3000,
        " " * 700,
    ],
]


@cache
def tokenizers() -> tuple[Tokenizer, SentencePieceProcessor, PieceEncoder]:
    bpe = Tokenizer.from_str(read_tokenizer())
    bpe.encode_special_tokens = True
    return (
        bpe,
        SentencePieceProcessor(model_proto=read_piece_model()),
        PieceEncoder(read_piece_model()),
    )


@cache
def piece_bytes(token: int) -> bytes:
    piece = tokenizers()[1].id_to_piece(token)
    return (
        bytes([int(piece[1:-1], 16)])
        if tokenizers()[1].is_byte(token)
        else piece.replace("▁", " ").encode()
    )


def reference_alignment_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    bpe, sp_processor, _ = tokenizers()
    b_ids = sp_processor.encode(text or "")
    if not text or b"".join(map(piece_bytes, b_ids)) != f" {text}".encode():
        return []
    encoded = bpe.encode(f" {text}", add_special_tokens=False)
    a_ends = dict(zip(accumulate(map(len, encoded.tokens)), encoded.ids))
    b_ends = dict(zip(accumulate(len(piece_bytes(token)) for token in b_ids), b_ids))
    groups = [([], [])]
    for end in sorted(a_ends | b_ends):
        for ids, ends in zip(groups[-1], (a_ends, b_ends)):
            ids += [ends[end]] if end in ends else []
        groups += [([], [])] if end in a_ends and end in b_ends else []
    return groups[:-1]


def reference_alignment_metrics(rows: list[tuple]) -> tuple[list[tuple], Counter]:
    groups = [reference_alignment_groups(text) for _, text in rows]
    links = [
        [pair for group in doc_groups for pair in product(*group)]
        for doc_groups in groups
    ]
    counts = Counter(pair for doc_links in links for pair in set(doc_links))
    max_counts = defaultdict(int)
    metrics = []
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    for (doc_id, _), doc_groups, pairs in zip(rows, groups, links):
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in doc_groups
        )
        sizes = (
            sum(len(a) for a, _ in doc_groups),
            sum(len(b) for _, b in doc_groups),
            len(doc_groups),
            len(pairs),
        )
        frequency_stats = sum(
            counts[pair] == max_counts[pair[0]] for pair in pairs
        ), sum(map(counts.get, pairs))
        metrics.append(
            (
                doc_id,
                *sizes,
                *frequency_stats,
                hashlib.sha256(serialized.encode()).hexdigest() if doc_groups else "",
            )
        )
    return metrics, counts


def test_edge_cases_and_duplicates_match_reference_with_and_without_broadcast(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(100 + i, "one text, often") for i in range(600)],
    ]
    rows += [
        (None, "no id"),
        (50, "twice"),
        (50, "twice"),
        (50, "same id"),
        (51, generate_text("long", 100_000)),
    ]
    expected, counts = reference_alignment_metrics(rows)
    alignment = align_tokenizers(add_conflicting_columns(documents(spark, rows)))
    assert_same_rows(alignment.measures(), expected)
    assert_same_rows(alignment.measures(broadcast_pairs=0), expected)
    assert {
        (row.a_id, row.b_id): row["count"] for row in alignment.pairs.collect()
    } == counts
    assert alignment.texts.count() == len({text for _, text in rows}) - 3


@pytest.mark.parametrize("n_documents", [0, 120])
def test_token_alignment_query_matches_reference(
    spark, data_dir, tmp_path, n_documents
):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_rows(data_dir, "documents")[:n_documents]
    ]
    assert_same_rows(
        token_alignment(spark, write_corpus(tmp_path, documents=rows)),
        reference_alignment_metrics(rows)[0],
    )


@settings(deadline=None, max_examples=200)
@given(st.text(" \n\t\r.,'abeéñ1日🙂 ", min_size=1, max_size=40))
def test_per_word_encoding_matches_full_text_encoding(text):
    _, sp_processor, encoder = tokenizers()
    parts, bounds = split_at_word_boundaries(
        pa.array([f" {text}"], pa.large_string()), 8
    )
    assert bounds.tolist() == [0, len(parts)]
    assert encoder.encode(parts)[0].tolist() == sp_processor.encode(text)


def test_counts_links_in_large_group_without_materializing_cross_product():
    a_ids = np.append(np.tile([1, 2], 500_000), 1)
    b_ids = np.full(1_000_001, 3)
    sizes = np.array([1_000_000, 1])
    links, counts = TokenGroups(np.array([0, 0]), a_ids, sizes, b_ids, sizes).links()
    assert links.tolist() == [1 << PAIR_SHIFT | 3, 2 << PAIR_SHIFT | 3]
    assert counts.tolist() == [5 * 10**11 + 1, 5 * 10**11]
