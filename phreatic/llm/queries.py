"""Queries that run each operator with its default settings on the full tables of a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    crc32,
    floor,
    format_string,
    length,
    lit,
    octet_length,
    raise_error,
    sha2,
    size,
    struct,
    transform,
    when,
)

from phreatic.frames import materialize_parquet
from phreatic.llm.alignment import align_tokenizers
from phreatic.llm.decontamination import split_question_answer, with_leaks
from phreatic.llm.keys import salted_join
from phreatic.llm.near_duplicates import jaccard_classes
from phreatic.llm.packing import PackedCorpus, pack_documents
from phreatic.llm.quality import fit_quality_model, score_quality
from phreatic.llm.repeats import remove_duplicate_spans
from phreatic.llm.sharding import build_shard_directory
from phreatic.llm.style_tree import extract_main_text
from phreatic.llm.tables import read_corpus_table
from phreatic.llm.top_k import top_inner_products
from phreatic.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from phreatic.llm.warc_reader import read_warc
from phreatic.llm.warc_writer import PAGE_ID_FIELD, write_warc
from phreatic.session import new_scratch_path


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with duplicate passages removed, along with the offsets of the removed spans."""
    deduplicated = remove_duplicate_spans(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    removed_chars = aggregate(
        "removed", lit(0).cast("bigint"), lambda acc, span: acc + span.end - span.start
    )
    return deduplicated.select(
        "doc_id", "text", removed_chars.alias("removed_chars"), "removed"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and its number of direct matches."""
    return jaccard_classes(read_corpus_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document, listing the matched items with their position and coverage."""
    benchmark_items = split_question_answer(
        read_corpus_table(spark, data_dir, "benchmark")
    )
    docs_with_leaks = with_leaks(
        read_corpus_table(spark, data_dir, "documents"), benchmark_items
    )
    return docs_with_leaks.select(
        "doc_id", (size("leaks") > 0).alias("contaminated"), "leaks"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document piece in the packed training sequences of 2,048 tokens."""
    return build_piece_report(
        pack_documents(read_corpus_table(spark, data_dir, "documents"))
    ).drop("ids")


def build_piece_report(packed_corpus: PackedCorpus) -> DataFrame:
    """Return each piece with its placement, its token ``ids`` and their checksum."""
    placed_pieces = packed_corpus.pieces.withColumn("ids_crc32", crc32("ids")).join(
        packed_corpus.placements, "piece_id"
    )
    return placed_pieces.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and evidence, and whether its label was held out from training."""
    scored = score_toxicity(
        read_corpus_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", "evidence"
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity classifier on the labels that are not held out."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_toxicity_model(
        read_corpus_table(spark, data_dir, "documents"), train_labels
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality, and whether its label was held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = is_held_out(folds=4, fold=2)
    scored = score_quality(
        docs,
        fit_quality_model(
            docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
        ),
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def is_held_out(folds: int = 5, fold: int = 0) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``, whose labels are reserved for evaluating a classifier."""
    return crc32(col("doc_id").cast("string").cast("binary")) % folds == fold


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each document's byte-level BPE and SentencePiece tokens align, and how common the links are."""
    return align_tokenizers(read_corpus_table(spark, data_dir, "documents")).measures()


def document_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to shards of at most 16 MiB of text, then read back each document's shard assignment."""
    docs = read_corpus_table(spark, data_dir, "documents")
    text_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    directory = build_shard_directory(docs, ["doc_id", "text"], text_bytes)
    written = directory.write(docs, output_dir or new_scratch_path(spark)).select(
        "doc_id", text_bytes.alias("bytes"), "shard"
    )
    with_shard_stats = written.join(directory.buckets, "shard").withColumnRenamed(
        "n_bytes", "shard_bytes"
    )
    return with_shard_stats.select(
        "doc_id", "bytes", "shard", "depth", "prefix", "shard_bytes", "oversized"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, read them back, and return the size and digest of each resolved payload."""
    warc_dir = output_dir or new_scratch_path(spark)
    write_warc(read_corpus_table(spark, data_dir, "pages"), warc_dir)
    corrupt_record_error = raise_error(
        format_string("%s at byte %d of %s", "error", "offset", "path")
    )
    page_id = when(
        col("error").isNull(), col("fields")[PAGE_ID_FIELD.lower()].cast("bigint")
    ).otherwise(corrupt_record_error)
    payload_info = struct(
        page_id.alias("page_id"),
        length("payload").cast("bigint").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
    )
    response_id = coalesce("refers_to", "record_id").alias("response")
    response_payload = when(col("record_type") == "response", payload_info).alias(
        "stored"
    )
    records = materialize_parquet(
        read_warc(spark, warc_dir).select(
            page_id.alias("page_id"), "record_type", response_id, response_payload
        )
    )
    responses = records.groupBy("response").agg(
        F.max("stored").alias("stored"), count("*").alias("members")
    )
    resolved = salted_join(records.drop("stored"), responses, "response", "page_id")
    refers_to = when(col("record_type") == "revisit", col("stored.page_id")).alias(
        "refers_to"
    )
    return resolved.select(
        "page_id",
        "stored.payload_bytes",
        "stored.payload_digest",
        "record_type",
        refers_to,
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page, with site boilerplate removed."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each id divisible by 50, return the top five other vectors by inner product, with components quantized to 1/256."""

    def quantize(component: Column) -> Column:
        scaled = component.cast("double") * 256
        return when(F.abs(scaled) < float("inf"), floor(scaled))

    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", transform("embedding", quantize).alias("embedding")
    )
    return top_inner_products(
        vectors.filter(col("vec_id") % 50 == 0), vectors, 5, skip_own=True
    )
