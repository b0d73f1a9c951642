"""Parallel WARC reader that splits archives into byte ranges and verifies record boundaries.

Within a single range, a real record is indistinguishable from one embedded in a payload. Each range therefore reports
candidate records, and those not reachable by following the record chain from the start of the file are rejected.
"""

import re
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, sequence
from pyspark.sql.pandas.types import from_arrow_schema

from phreatic.frames import spread, materialize_parquet
from phreatic.llm.warc_records import (
    GZIP_MAGIC,
    PLAIN_MAGIC,
    BufferedFileRange,
    WarcRecord,
    parse_record,
    extract_payload,
)
from phreatic.sources.folders import open_file_system

_CANDIDATE_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "successor": pa.int64(),
        "exit": pa.int64(),
    }
)
_COLUMN_TO_WARC_FIELD = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
    "refers_to": "warc-refers-to",
}
_RECORD_SCHEMA = pa.schema(
    {"path": pa.string(), "offset": pa.int64()}
    | dict.fromkeys(_COLUMN_TO_WARC_FIELD, pa.string())
    | {
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def read_warc(
    spark: SparkSession, folder: str, range_bytes: int = 4 << 20
) -> DataFrame:
    """Read all ``*.warc`` and ``*.warc.gz`` files under ``folder``. The latter must have one gzip member per record.

    Returns ``path, offset, record_type, record_id, url, refers_to``, all header ``fields`` keyed by lowercase name, and
    the ``payload``. A corrupt file yields one row with the ``error`` and offset where its record chain breaks, and the
    rest of the file is skipped. Empty files and folders yield no rows. Executors open the files through pyarrow.
    """
    listing = spark.read.load(
        folder,
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.{warc,warc.gz}",
    )
    files = materialize_parquet(
        listing.select(col("_metadata.file_path").alias("path"), "length").where(
            "length > 0"
        )
    )
    range_starts = explode(sequence(lit(0), col("length") - 1, lit(range_bytes))).alias(
        "offset"
    )
    ranges = files.select("path", range_starts).withColumn(
        "exit", col("offset") + range_bytes
    )
    candidates = materialize_parquet(
        spread(ranges, "path", "offset").mapInArrow(
            _find_candidates, from_arrow_schema(_CANDIDATE_SCHEMA)
        )
    )

    max_ranges_per_file = -(
        -(files.agg(F.max("length")).first()[0] or 0) // range_bytes
    )
    reachable = find_reachable_offsets(
        files.select("path", lit(0).cast("bigint").alias("offset")),
        candidates,
        max_ranges_per_file,
    )
    entries = (
        reachable.join(files, "path")
        .where("offset < length")
        .join(candidates, ["path", "offset"], "left")
    )
    # Materialize first, or Spark would reuse the join's partitioning, sized for these tiny rows, instead of repartitioning.
    entries = materialize_parquet(
        entries.select(
            "path", "offset", coalesce("exit", col("offset") + 1).alias("exit")
        )
    )
    return spread(entries, "path", "offset").mapInArrow(
        _read_record_chains, from_arrow_schema(_RECORD_SCHEMA)
    )


def find_reachable_offsets(
    reachable: DataFrame, links: DataFrame, max_hops: int
) -> DataFrame:
    """Expand the ``path, offset`` rows in ``reachable`` by following ``links`` (``offset`` to ``exit``) for ``max_hops``.

    Uses pointer jumping: each iteration follows one link from every reached offset, then doubles the span of the links.
    """
    links = links.select("path", "offset", "exit")
    for remaining in reversed(range(max_hops.bit_length())):
        next_offsets = reachable.join(links, ["path", "offset"]).select(
            "path", col("exit").alias("offset")
        )
        reachable = materialize_parquet(reachable.union(next_offsets))
        if remaining:
            next_links = links.toDF("path", "exit", "beyond")
            links = materialize_parquet(
                links.join(next_links, ["path", "exit"]).select(
                    "path", "offset", col("beyond").alias("exit")
                )
            )
    return reachable


def _read_file_ranges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, int, int, BufferedFileRange]]:
    for batch in batches:
        for path, start, end in zip(*batch.to_pydict().values()):
            file_system, location = open_file_system(path)
            with file_system.open_input_file(location) as file:
                yield path, start, end, BufferedFileRange(file, start, end)


def _find_candidates(ranges: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each offset that parses as a record, with its ``successor`` and the ``exit`` offset where its chain ends."""
    for path, start, end, file_range in _read_file_ranges(ranges):
        compressed = path.endswith(".gz")
        magic = GZIP_MAGIC if compressed else PLAIN_MAGIC
        successors, exits = {}, {}
        for match in re.finditer(
            re.escape(magic), file_range.read(start, end - start + len(magic) - 1)
        ):
            if record := parse_record(file_range, start + match.start(), compressed):
                successors[start + match.start()] = record.successor
        for offset, successor in reversed(successors.items()):
            exits[offset] = exits.get(successor, successor)
        columns = [
            [path] * len(exits),
            list(exits),
            [successors[offset] for offset in exits],
            list(exits.values()),
        ]
        yield pa.record_batch(columns, schema=_CANDIDATE_SCHEMA)


def _read_record_chains(entries: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read the records from each verified offset up to its exit offset."""

    def iter_records(
        path: str, offset: int, end: int, file_range: BufferedFileRange
    ) -> Iterator[dict]:
        while offset < end:
            record = parse_record(file_range, offset, path.endswith(".gz"))
            yield {
                "path": path,
                "offset": offset,
                **(_describe(record) if record else {"error": "no whole record"}),
            }
            offset = record.successor if record else end

    for entry in _read_file_ranges(entries):
        yield from (
            pa.RecordBatch.from_pylist(list(rows), _RECORD_SCHEMA)
            for rows in batched(iter_records(*entry), 1024)
        )


def _describe(record: WarcRecord) -> dict:
    header_columns = {
        column: record.fields.get(field)
        for column, field in _COLUMN_TO_WARC_FIELD.items()
    }
    return {
        **header_columns,
        "fields": record.fields,
        "payload": extract_payload(record),
    }
