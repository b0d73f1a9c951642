"""Tests for deduplicating lines, paragraphs and substrings."""

import random
from itertools import accumulate, groupby, pairwise

import pytest
from pyspark.sql.functions import col, when

from phreatic.llm.queries import repeated_passages
from phreatic.llm.repeats import SubstringDedupSettings, remove_duplicate_spans
from tests.llm.corpora import (
    documents,
    generate_text,
    add_conflicting_columns,
    generate_words,
)
from tests.support import assert_same_rows, read_rows

ALL_LINES_SETTINGS = SubstringDedupSettings(min_words=1, sure_words=None)


def remove_spans(text: str, spans: list) -> str:
    for span in reversed(spans):
        text = text[: span.start] + text[span.end :]
    return text


def test_keeps_first_occurrence_of_duplicate_lines(spark):
    rng = random.Random(1)
    formatters = [str, str.upper, lambda line: f" {line.replace(' ', '  ')}\r"]
    lines = [
        rng.choice(formatters)(generate_text(rng.randrange(120), 3)) for _ in range(300)
    ]
    texts = ["\n".join(lines[i : i + 6]) for i in range(0, 300, 6)]
    seen, expected = set(), []
    for text in texts:
        line_keys = [tuple(line.lower().split()) for line in text.split("\n")]
        expected.append([key for key in dict.fromkeys(line_keys) if key not in seen])
        seen.update(line_keys)
    for row in remove_duplicate_spans(
        documents(spark, enumerate(texts)), ALL_LINES_SETTINGS
    ).collect():
        assert [
            tuple(line.lower().split()) for line in row.text.split("\n") if line.strip()
        ] == expected[row.doc_id]
        assert remove_spans(texts[row.doc_id], row.removed) == row.text


def test_removes_only_the_duplicate_span_within_a_line(spark):
    texts = [
        f"{generate_text(-n - 1, 20 + n)} {generate_text(n % 20, 50)} {generate_text(n + 100, 9)}\nStock phrase."
        for n in range(60)
    ]
    for row in remove_duplicate_spans(documents(spark, enumerate(texts))).collect():
        if row.doc_id < 20:
            assert (row.text, row.removed) == (texts[row.doc_id], [])
            continue
        [span] = row.removed
        removed_text = texts[row.doc_id][span.start : span.end].strip()
        assert span.kept_in == row.doc_id % 20 and removed_text == generate_text(
            span.kept_in, 50
        )
        assert row.text == remove_spans(texts[row.doc_id], [span])


@pytest.mark.parametrize("sign", [1, -1], ids=["by id", "by rank"])
def test_removes_full_extent_of_duplicate_spans(spark, sign):
    rng = random.Random(2)
    source_words = [f"s{i}" for i in range(1500)]
    texts = [[] for _ in range(40)]
    for doc_id, text in enumerate(texts):
        for segment in range(3):
            start = rng.randrange(1400)
            text += [
                f"own{doc_id}.{segment}.{n}" for n in range(rng.choice([0, 1, 25]))
            ]
            text += source_words[start : start + rng.randrange(30, 100)]
    texts += [
        texts[0],
        [*generate_words("twice", 60), "and", *generate_words("twice", 60), "end"],
    ]

    def find_duplicate_positions(window_size: int) -> set[tuple[int, int]]:
        seen, positions = set(), set()
        for doc_id, text in list(enumerate(texts))[::sign]:
            for start in range(len(text) - window_size + 1):
                if (window := tuple(text[start : start + window_size])) in seen:
                    positions.update(
                        (doc_id, i) for i in range(start, start + window_size)
                    )
                seen.add(window)
        return positions

    docs = documents(spark, enumerate(map(" ".join, texts)))
    removed_positions = set()
    for row in remove_duplicate_spans(
        docs, rank=None if sign > 0 else -col("doc_id")
    ).collect():
        text = " ".join(texts[row.doc_id])
        assert row.text == remove_spans(text, row.removed)
        for span in row.removed:
            removed_positions.update(
                (row.doc_id, i)
                for i in range(
                    len(text[: span.start].split()), len(text[: span.end].split())
                )
            )
    assert (
        removed_positions
        == find_duplicate_positions(50)
        != find_duplicate_positions(32)
    )


def test_sample_corpus_matches_brute_force_dedup(spark, data_dir):
    first_seen, expected = {}, []
    for doc in sorted(read_rows(data_dir, "documents"), key=lambda doc: doc["doc_id"]):
        words, lower_words = doc["text"].split(), doc["text"].lower().split()
        line_spans = pairwise(
            accumulate(
                (len(line.split()) for line in doc["text"].split("\n")), initial=0
            )
        )
        duplicate_positions = set()
        for start, end in [*line_spans, *((i, i + 50) for i in range(len(words) - 49))]:
            if first_seen.setdefault(
                " ".join(lower_words[start:end]), (doc["doc_id"], end)
            ) <= (doc["doc_id"], start):
                duplicate_positions.update(range(start, end))
        runs = [
            (is_duplicate, list(run))
            for is_duplicate, run in groupby(
                range(len(words)), duplicate_positions.__contains__
            )
        ]
        retained_words = [
            words[i]
            for is_duplicate, run in runs
            if not is_duplicate or len(run) < 32
            for i in run
        ]
        expected.append((doc["doc_id"], retained_words))
    assert_same_rows(
        [
            (row.doc_id, row.text.split())
            for row in repeated_passages(spark, data_dir).collect()
        ],
        expected,
    )


def test_removes_consecutive_short_duplicate_lines_that_reach_min_words(spark):
    notice = "\n".join(generate_text(line, 6) for line in range(6))
    deduped_df = remove_duplicate_spans(
        documents(spark, [(1, f"😀 one\n{notice}"), (2, f"😀 two\n{notice}\nend")])
    )
    assert_same_rows(
        deduped_df.select("doc_id", "text", "removed.start"),
        [(1, f"😀 one\n{notice}", []), (2, "😀 two\nend", [6])],
    )


def test_paragraph_dedup_keeps_best_ranked_occurrence(spark):
    docs = documents(spark, [(1, "a\nb\n\nc"), (2, "A b\n \nc\nd"), (3, "c d")])
    deduped_df = remove_duplicate_spans(
        docs,
        SubstringDedupSettings("paragraph", 1, None),
        when(col("doc_id") < 3, -col("doc_id")),
    )
    assert_same_rows(
        deduped_df.drop("removed"), [(1, "c"), (2, "A b\n \nc\nd"), (3, "")]
    )


def test_handles_edge_case_rows(spark):
    long_text = " ".join(generate_words("long", 200_000))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n "),
        (4, long_text),
        (4, long_text),
        (5, long_text),
        (None, "no id"),
        (6, "ha " * 500),
    ]
    deduped_df = remove_duplicate_spans(add_conflicting_columns(documents(spark, rows)))
    assert deduped_df.select("rank", "`a.b`").distinct().collect() == [("rank", "a.b")]
    expected = [
        (1, None),
        (2, ""),
        (3, " \n "),
        (4, long_text),
        (5, ""),
        (6, " ".join(["ha"] * 50)),
    ]
    assert_same_rows(deduped_df.select("doc_id", "text"), expected)
    assert remove_duplicate_spans(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        SubstringDedupSettings(min_words=60)
