"""Test extendible-hash sharding against a reference that splits one bucket at a time."""

from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length

from phreatic.llm.queries import document_shards
from phreatic.llm.sharding import HASH_BITS, build_shard_directory
from tests.llm.corpora import documents, add_conflicting_columns
from tests.support import assert_same_rows, read_rows

IDENTITY_COLUMNS = ["doc_id", "text"]


def reference_shard_assignments(
    rows: list[tuple], max_bytes: int, shard: int = 1
) -> list[tuple]:
    """Return ``(doc_id, shard)`` pairs for ``(doc_id, hash, size)`` rows by recursively splitting oversized buckets."""
    if (
        sum(size for _, _, size in rows) <= max_bytes
        or len({row_hash for _, row_hash, _ in rows}) == 1
    ):
        return [(doc_id, shard) for doc_id, _, _ in rows]
    child_buckets = [
        [row for row in rows if row[1] >> HASH_BITS - shard.bit_length() & 1 == bit]
        for bit in (0, 1)
    ]
    return [
        assignment
        for bit in (0, 1)
        for assignment in reference_shard_assignments(
            child_buckets[bit], max_bytes, 2 * shard + bit
        )
    ]


def test_splits_only_oversized_buckets(spark):
    docs = documents(spark, [(doc_id, "x" * (doc_id % 60)) for doc_id in range(3000)])
    size_col = octet_length("text")
    directory = build_shard_directory(docs, IDENTITY_COLUMNS, size_col, limit=100)
    expected = reference_shard_assignments(
        docs.select("doc_id", directory.hash, size_col).collect(), 100
    )
    assert_same_rows(directory.assign(docs).select("doc_id", "shard"), expected)
    max_depth, max_bytes, n_rows = directory.buckets.agg(
        F.max("depth"), F.max("n_bytes"), F.sum("n_rows")
    ).first()
    assert max_depth > 10 and max_bytes <= 100 and n_rows == 3000
    plan = directory.assign(docs)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "NestedLoop"))


def test_edge_case_rows_round_trip(spark, tmp_path):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "é" * 100_000),
        *[(4, "copy")] * 30,
        (5, "a"),
        (5, "b"),
    ]
    docs = add_conflicting_columns(documents(spark, rows))
    directory = build_shard_directory(
        docs, IDENTITY_COLUMNS, octet_length("text"), limit=100
    )
    assert_same_rows(
        directory.write(docs, str(tmp_path / "shards")).drop("shard"), docs
    )
    assert_same_rows(
        directory.buckets.filter("oversized").select("n_rows", "n_bytes"),
        [(1, 200_000), (30, 120)],
    )
    assert (
        len(list(Path(tmp_path).glob("shards/*/*.parquet")))
        == directory.buckets.count()
    )
    empty_directory = build_shard_directory(docs.limit(0), IDENTITY_COLUMNS, lit(1))
    assert (
        empty_directory.write(docs.limit(0), str(tmp_path / "none")).collect()
        == empty_directory.buckets.collect()
        == []
    )


def test_write_parallelism_scales_with_shard_count(spark, tmp_path):
    docs = documents(spark, [(doc_id, "x" * 10) for doc_id in range(800)])
    build_shard_directory(
        docs, IDENTITY_COLUMNS, octet_length("text"), limit=100
    ).write(docs, str(tmp_path / "shards"))
    shards_per_task = Counter(
        file.name.split("-")[1] for file in tmp_path.glob("shards/*/*.parquet")
    )
    assert shards_per_task.total() > 100 and max(shards_per_task.values()) <= 4


def test_sharding_preserves_all_sample_documents(spark, data_dir):
    expected_sizes = [
        (doc["doc_id"], len(doc["text"].encode()))
        for doc in read_rows(data_dir, "documents")
    ]
    assert_same_rows(
        document_shards(spark, data_dir).select("doc_id", "bytes"), expected_sizes
    )
