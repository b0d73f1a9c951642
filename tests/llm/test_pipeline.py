"""Test the pipeline stages from documents to packed sequences, and the queries on empty tables."""

import pytest

import corpus_pipeline
from phreatic.frames import materialize_parquet
from phreatic.llm import queries
from phreatic.llm.tables import read_corpus_table
from tests.llm.corpora import (
    documents,
    generate_text,
    add_conflicting_columns,
    generate_words,
    write_corpus,
)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    # "zilch" is a placeholder for an offensive word.
    texts = {
        doc_id: generate_text(doc_id, 80) + " zilch" * (doc_id < 15)
        for doc_id in range(60)
    }
    boilerplate = generate_text("notice", 60)
    texts |= {60: texts[20], 61: f"{texts[21]} more"}
    texts |= {
        62: f"{generate_text(62, 80)}\n{boilerplate}",
        63: f"{generate_text(63, 80)}\n{boilerplate}",
    }
    texts |= {
        64: f"{texts[22]}\n{texts[23]}",
        65: f"{generate_text(65, 80)} {generate_text('item', 25)}",
        66: None,
        67: "",
    }
    rows = [
        (doc_id, text, None, None, text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, None, int(doc_id < 15)) for doc_id in range(3, 50)]
    folder = write_corpus(
        tmp_path,
        documents=[*rows, rows[30]],
        labels=labels,
        benchmark=[(1, generate_text("item", 25))],
    )

    docs = add_conflicting_columns(read_corpus_table(spark, folder, "documents"))
    remaining_ids = set(texts)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(15), [60, 61, 67], [64], [65]]
    ):
        output_df, remaining_ids = materialize_parquet(
            stage(spark, docs, folder)
        ), remaining_ids.difference(dropped_ids)
        assert (
            output_df.dtypes == docs.dtypes
            and {row.doc_id for row in output_df.collect()} == remaining_ids
        )
        docs = output_df
    final_rows = docs.select("doc_id", "text", "n_chars", "removed").collect()
    changed_rows = [row for row in final_rows if row.text != texts[row.doc_id]]
    assert changed_rows == [
        (63, generate_text(63, 80), len(generate_text(63, 80)), "removed")
    ]
    assert sorted(
        piece.doc_id for piece in corpus_pipeline.run(spark, folder).collect()
    ) == sorted(remaining_ids)


def test_repeated_benchmark_item_is_fully_removed_before_packing(spark, tmp_path):
    items = [generate_text(("item", n), 50 + n) for n in range(10)]
    folder = write_corpus(tmp_path, benchmark=list(enumerate(items)))
    docs = documents(
        spark,
        [
            (n, f"{generate_text(n, 80)} {items[n % 10]} {generate_text(n + 100, 80)}")
            for n in range(20)
        ],
    )
    docs = docs.selectExpr("doc_id", "text", "length(text) AS n_chars")
    for _, stage in corpus_pipeline.STAGES[2:4]:
        docs = materialize_parquet(stage(spark, docs, folder))
    remaining_texts = {row.doc_id: row.text for row in docs.collect()}
    assert remaining_texts == {
        n: f"{generate_text(n, 80)} {generate_text(n + 100, 80)}" for n in range(10, 20)
    }


def test_drops_contaminated_document_after_item_prefix_is_deduplicated(spark, tmp_path):
    item = generate_words("item", 74)
    texts = [
        f"{generate_text(0, 80)} {' '.join(item[:50])}",
        f"{generate_text(1, 80)} {' '.join(item)}",
        generate_text(2, 80),
    ]
    folder = write_corpus(
        tmp_path, documents=list(enumerate(texts)), benchmark=[(1, " ".join(item))]
    )
    deduplicated_df = materialize_parquet(
        corpus_pipeline.without_repeats(
            spark, documents(spark, enumerate(texts)), folder
        )
    )
    assert (
        dict(deduplicated_df.collect())[1]
        == f"{generate_text(1, 80)} {' '.join(item[50:])}"
    )
    assert corpus_pipeline.without_leaks(spark, deduplicated_df, folder).collect() == [
        (2, texts[2])
    ]


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.document_shards,
        queries.archived_pages,
        queries.page_main_text,
        queries.best_inner_products,
    ],
)
def test_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
