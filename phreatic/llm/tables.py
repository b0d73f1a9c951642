"""Schemas and reader for the tables in a corpus folder."""

from pyspark.sql import DataFrame, SparkSession

from phreatic.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the corpus tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
