"""Test BM25 retrieval against brute-force scoring, and the detection of injected benchmark items."""

import math
from collections import Counter

import numpy as np
import pytest

from phreatic.llm.bm25 import K1, B, Bm25Index
from phreatic.llm.decontamination import (
    DecontaminationSettings,
    drop_contaminated,
    split_question_answer,
    with_leaks,
)
from phreatic.llm.queries import benchmark_leaks
from tests.llm.corpora import (
    documents,
    generate_text,
    add_conflicting_columns,
    generate_words,
)
from tests.support import assert_same_rows, make_df, read_rows

ITEMS_SCHEMA = "item_id bigint, question string, answer string"


@pytest.mark.parametrize("threshold", [0.2, 0.5, 0.9])
def test_wand_search_matches_brute_force_scoring(threshold):
    rng = np.random.default_rng(5)
    entries = [rng.zipf(1.3, rng.integers(1, 20)) % 300 for _ in range(90)]
    passages = [rng.zipf(1.3, 60) % 300 for _ in range(70)]
    doc_freq = Counter(term for entry in entries for term in set(entry))
    avg_length = np.mean(list(map(len, entries)))

    def bm25_score(entry: np.ndarray, passage: np.ndarray) -> float:
        norm = K1 * (1 - B + B * len(entry) / avg_length)
        return sum(
            math.log(1 + (90 - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5))
            * count
            * (K1 + 1)
            / (count + norm)
            for term, count in Counter(entry).items()
            if term in passage
        )

    index = Bm25Index.build(
        np.repeat(range(90), list(map(len, entries))),
        np.concatenate(entries),
        threshold,
    )
    rows, terms = np.nonzero([np.isin(index.terms, passage) for passage in passages])
    scores = {
        (p, e): bm25_score(entries[e], passages[p]) / bm25_score(entries[e], entries[e])
        for p, e in np.ndindex(70, 90)
    }
    expected = {pair: value for pair, value in scores.items() if value >= threshold}
    assert expected and {
        (p, e): value for p, e, value in index.search(rows, terms)
    } == pytest.approx(expected)


@pytest.mark.parametrize(
    "index_bytes", [1 << 20, 1500], ids=["one index", "several indexes"]
)
def test_detects_injected_items_at_any_position(spark, index_bytes):
    question = generate_text("question", 40)
    answer = generate_text("answer", 10)
    essay = generate_text("essay", 400)
    rows = [
        (1, question, answer),
        (1, question, answer),
        (2, essay, None),
        (3, None, ""),
        (4, "zork quux", None),
    ]
    rows.append((5, generate_text("riddle", 12), generate_text("solution", 48)))
    texts = {
        "shouted": f"{generate_text(1, 120)} {question.upper().replace(' ', '! ')}\n{answer} {generate_text(2, 90)}",
        "question only": f"{generate_text(3, 50_000)} {question}",
        "long item": f"{generate_text(4, 33)} {essay}",
        "short item": "Zork, quux.",
        "same words in another order": " ".join(
            reversed(generate_words("question", 40))
        ),
        "a short quotation": " ".join(generate_words("essay", 70)),
        "short question": generate_text("riddle", 12),
        "answer only": answer,
    }
    docs = make_df(spark, "name string, text string", texts.items())
    result_df = with_leaks(
        docs,
        make_df(spark, ITEMS_SCHEMA, rows),
        DecontaminationSettings(index_bytes=index_bytes),
    )
    leaks = result_df.selectExpr("name", "text", "inline(leaks)").selectExpr(
        "name",
        "item_id",
        "overlap",
        "question_overlap",
        "answer_overlap",
        "right(left(text, end), 4)",
        "start",
    )
    expected = [
        ("shouted", 1, 1.0, 1.0, 1.0, answer[-4:], len(generate_text(1, 120)) + 1),
        (
            "question only",
            1,
            0.8,
            1.0,
            0.0,
            question[-4:],
            len(generate_text(3, 50_000)) + 1,
        ),
        ("long item", 2, 1.0, 1.0, None, essay[-4:], len(generate_text(4, 33)) + 1),
        (
            "a short quotation",
            2,
            0.175,
            0.175,
            None,
            texts["a short quotation"][-4:],
            0,
        ),
        ("short item", 4, 1.0, 1.0, None, "quux", 0),
        ("short question", 5, 0.2, 1.0, 0.0, generate_text("riddle", 12)[-4:], 0),
    ]
    assert_same_rows(leaks, expected)


def test_flags_verbatim_spans_and_long_answers_regardless_of_item_length(spark):
    essay = [f"e{i}" for i in range(400)]
    answer = [f"a{i}" for i in range(24)]
    items = make_df(
        spark,
        ITEMS_SCHEMA,
        [
            (1, " ".join(essay), None),
            (2, generate_text("question", 100), " ".join(answer)),
        ],
    )
    quotes = [
        essay[:199],
        essay[42:74],
        essay[-32:],
        essay[42:73],
        answer,
        [*answer[:12], "um", *answer[12:]],
    ]
    docs = documents(
        spark,
        [
            (n, " ".join([generate_text(n, 70), *quote, generate_text(-n, 9)]))
            for n, quote in enumerate(quotes)
        ],
    )
    leaks = with_leaks(docs, items).selectExpr("doc_id", "inline(leaks)")
    expected = [
        (0, 1, 199 / 400, None),
        (1, 1, 0.08, None),
        (2, 1, 0.08, None),
        (4, 2, 0.0, 1.0),
        (5, 2, 0.0, 1.0),
    ]
    assert_same_rows(
        leaks.select("doc_id", "item_id", "question_overlap", "answer_overlap"),
        expected,
    )


def test_scores_do_not_depend_on_the_number_of_indexes(spark):
    questions = [
        generate_words("stem", 10) + generate_words(n, 15 + n) for n in range(12)
    ]
    items = make_df(
        spark,
        ITEMS_SCHEMA,
        [(n, " ".join(question), None) for n, question in enumerate(questions)],
    )
    docs = documents(
        spark, [(n, " ".join(question[:-5])) for n, question in enumerate(questions)]
    )
    single_index_leaks, multi_index_leaks = (
        with_leaks(docs, items, DecontaminationSettings(index_bytes=size))
        .selectExpr("doc_id", "inline(leaks)")
        .collect()
        for size in (1 << 20, 1000)
    )
    assert len(single_index_leaks) >= 12 and all(
        leak.score < 1 for leak in single_index_leaks
    )
    assert sorted(multi_index_leaks) == sorted(single_index_leaks)


def test_scans_corpus_once_with_multiple_indexes(spark, monkeypatch):
    monkeypatch.setattr("phreatic.llm.decontamination._WAITING_SLICES", 2)
    items = make_df(
        spark,
        ITEMS_SCHEMA,
        [(n, generate_text(("item", n), 30), None) for n in range(20)],
    )
    texts = [
        (
            n,
            f"{generate_text(('item', n + 1), 30)} {generate_text(n, 20_000)} {generate_text(('item', n), 30)}",
        )
        for n in range(19)
    ]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    docs = documents(spark, texts).repartition(1)
    result_df = with_leaks(
        docs.mapInArrow(count_rows, docs.schema),
        items,
        DecontaminationSettings(index_bytes=800),
    )
    assert dict(result_df.select("doc_id", "leaks.item_id").collect()) == {
        n: [n, n + 1] for n in range(19)
    }
    assert rows_read.value == len(texts) and not result_df.inputFiles()


def test_flags_sample_documents_containing_benchmark_items(spark, data_dir):
    items = [item["text"] for item in read_rows(data_dir, "benchmark")]
    expected = [
        (doc["doc_id"], any(item in doc["text"] for item in items))
        for doc in read_rows(data_dir, "documents")
    ]
    assert_same_rows(benchmark_leaks(spark, data_dir).drop("leaks"), expected)


def test_split_uses_last_sentence_as_answer(spark):
    benchmark = make_df(
        spark,
        "item_id bigint, text string",
        [(1, "A b. C?\nD e."), (2, "A b."), (3, None)],
    )
    assert_same_rows(
        split_question_answer(benchmark),
        [(1, "A b. C?\n", "D e."), (2, "A b.", ""), (3, None, None)],
    )


def test_handles_edge_case_rows(spark):
    clean_rows = [(1, None), (2, ""), (None, "no id"), (3, "twice"), (3, "twice")]
    docs = add_conflicting_columns(
        documents(spark, [*clean_rows, (None, generate_text("item", 20))])
    )
    items = make_df(spark, ITEMS_SCHEMA, [(None, generate_text("item", 20))])
    assert_same_rows(
        drop_contaminated(docs, add_conflicting_columns(items)),
        add_conflicting_columns(documents(spark, clean_rows)),
    )
    assert drop_contaminated(docs, items.limit(0)).count() == 6
    assert drop_contaminated(docs.limit(0), items).collect() == []
