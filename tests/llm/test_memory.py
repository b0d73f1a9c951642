"""Test the size limit on Arrow batches passed to Python UDFs."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import lit, repeat

from phreatic.llm.memory import BATCH_BYTES, BATCH_SETTING, limit_batches


def test_limits_batch_size_without_splitting_texts(spark):
    def get_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch(
                {"n_bytes": [pc.sum(pc.binary_length(batch["text"])).as_py()]}
            )

    spark.conf.unset(BATCH_SETTING)
    limit_batches(spark)
    texts = spark.range(3, numPartitions=1).select(
        repeat(lit("x"), 2 * BATCH_BYTES).alias("text")
    )
    assert [
        row.n_bytes
        for row in texts.mapInArrow(get_batch_sizes, "n_bytes bigint").collect()
    ] == [2 * BATCH_BYTES] * 3


def test_preserves_batch_size_from_session_config(spark):
    spark.conf.set(BATCH_SETTING, "123456")
    limit_batches(spark)
    actual = spark.conf.get(BATCH_SETTING)
    spark.conf.unset(BATCH_SETTING)
    assert actual == "123456"
