"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus folder with the labels and the benchmark.
All stages but the last return the retained rows of ``docs`` with the same columns. Null text is treated as empty, extra
columns pass through, very long texts are evaluated without truncation, and empty input yields empty output. From the
second stage on, ids are unique and non-null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from phreatic.frames import materialize_parquet
from phreatic.llm.decontamination import drop_contaminated, split_question_answer
from phreatic.llm.keys import unique_column_name
from phreatic.llm.near_duplicates import drop_near_duplicates
from phreatic.llm.packing import pack_documents
from phreatic.llm.queries import build_piece_report, toxicity_model
from phreatic.llm.repeats import remove_duplicate_spans
from phreatic.llm.tables import read_corpus_table
from phreatic.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate spans, update ``n_chars`` if present, and drop documents that become empty."""
    removed_spans_col = unique_column_name(docs, "removed")
    has_removed_spans = size(removed_spans_col) > 0
    cleaned = remove_duplicate_spans(docs, name=removed_spans_col).filter(
        ~has_removed_spans | (col("text") != "")
    )
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn(
            "n_chars", when(has_removed_spans, length("text")).otherwise(col("n_chars"))
        )
    return cleaned.drop(removed_spans_col)


def without_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose current text, or original text in ``sf_dir``, quotes a benchmark item.

    The original is also checked because span deduplication can leave too little of a quotation to detect while
    keeping its answer.
    """
    benchmark_items = split_question_answer(
        read_corpus_table(spark, sf_dir, "benchmark")
    )
    return drop_contaminated(
        docs, benchmark_items, originals=read_corpus_table(spark, sf_dir, "documents")
    )


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into 2,048-token sequences and return the token ids and position of each piece."""
    return build_piece_report(pack_documents(docs))


STAGES = [
    ("toxicity", without_toxic),
    ("ngram_jaccard_join", without_near_duplicates),
    ("substring_dedup", without_repeats),
    ("benchmark_decontamination", without_leaks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output in the shared folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_parquet(stage(spark, docs, sf_dir))
    return docs
