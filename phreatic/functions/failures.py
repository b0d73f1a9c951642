"""Failures represented as column values, so that one bad station does not fail the whole job."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, struct

FAILURE_TYPE = "struct<status: string, reason: string>"


def make_failure(status: str, reason: str | Column) -> Column:
    """Build a failure struct with a machine-readable ``status`` and a human-readable ``reason``."""
    return struct(lit(status).alias("status"), lit(reason).alias("reason"))
