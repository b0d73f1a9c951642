"""Tests for sharing binary values between Spark tasks through storage."""

import random
import uuid

import pyarrow as pa
import pytest

from phreatic.llm.memory import BATCH_BYTES
from phreatic.llm.shelf import CHUNK_SCHEMA, Shelf, serialize_to_chunks


def test_tasks_reassemble_chunked_values(spark, tmp_path, address):
    values = {0: b"", 2: b"short", 10: random.Random(1).randbytes(2 * BATCH_BYTES + 5)}
    chunks_df = spark.createDataFrame(
        pa.concat_tables(serialize_to_chunks(*entry) for entry in values.items()),
        CHUNK_SCHEMA,
    )
    store = Shelf.write(chunks_df.repartition(3), address(tmp_path / uuid.uuid4().hex))

    def read_all_parts(_):
        yield pa.record_batch(
            {"part": store.parts, "value": list(map(store.read, store.parts))}
        )

    assert (
        dict(
            spark.range(0, 1, 1, 1)
            .mapInArrow(read_all_parts, "part bigint, value binary")
            .collect()
        )
        == values
    )


def test_reading_missing_part_raises(tmp_path):
    with pytest.raises(FileNotFoundError):
        Shelf((0,), f"file:{tmp_path}").read(0)
