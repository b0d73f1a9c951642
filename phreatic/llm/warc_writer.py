"""Write web pages to WARC files, deduplicating identical payloads."""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, length, lit, sha2, unhex

from phreatic.frames import materialize_parquet
from phreatic.llm.arrays import iter_text_slices
from phreatic.llm.keys import salted_join, deduplicate_by_key
from phreatic.llm.memory import limit_batches
from phreatic.llm.warc_records import format_record
from phreatic.sources.files import create_new_folder
from phreatic.sources.folders import open_file_system

PAGE_ID_FIELD = "Page-ID"
# The profile that the WARC standard defines for a revisit with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def write_warc(
    pages: DataFrame,
    folder: str,
    compress: bool = True,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per ``page_id, url, html`` row to a new ``folder`` and return ``name, n_records`` per file.

    The payload is the UTF-8 encoded html, and the ``Page-ID`` field holds the id. Among pages with identical payloads
    of at least ``min_revisit_bytes``, the lowest id gets a response record and the rest get revisit records that refer
    to it. Each task writes to a hidden temporary file and renames it, so a retry overwrites instead of appending.

    Null html is treated as empty, and a null url omits the target URI field. Rows with a null id are dropped, and
    duplicate ids keep the row with the greatest html. Long url and html values are never truncated. Empty input
    produces an empty folder. Other columns are ignored.
    """
    limit_batches(pages.sparkSession)
    pages = deduplicate_by_key(
        pages.select("page_id", "url", "html"), "page_id", "html"
    )
    payload = coalesce("html", lit("")).cast("binary")
    pages = pages.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("digest")
    )
    records = pages.join(_find_revisits(pages, min_revisit_bytes), "page_id", "left")
    folder_uri = create_new_folder(pages.sparkSession, folder)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    archive_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{folder_uri}#{warc_date}")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for part in iter_text_slices(batch["payload"])
            for row in batch[part].to_pylist()
        )
        if (first_row := next(rows, None)) is None:
            return
        file_system, root = open_file_system(folder_uri)
        name = f"part-{TaskContext.get().partitionId():06d}.warc{'.gz' * compress}"
        temp_path = f"{root}/_{uuid.uuid4().hex}.draft"
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as file:
            for n_records, row in enumerate(chain([first_row], rows), 1):
                file.write(
                    format_record(
                        *_build_page_record(row, archive_id, warc_date), compress
                    )
                )
        file_system.move(temp_path, f"{root}/{name}")
        yield pa.record_batch({"name": [name], "n_records": [n_records]})

    return materialize_parquet(
        records.mapInArrow(write_partition, "name string, n_records bigint")
    )


def _find_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Map the ``page_id`` of each duplicate payload to the ``original`` page that stores it."""
    digests = materialize_parquet(
        pages.filter(length("payload") >= min_revisit_bytes).select(
            "page_id", unhex("digest").alias("sum")
        )
    )
    groups = digests.groupBy("sum").agg(
        F.min("page_id").alias("original"), count("*").alias("members")
    )
    duplicates = salted_join(digests, groups.filter("members > 1"), "sum", "page_id")
    return materialize_parquet(
        duplicates.filter("page_id != original").select("page_id", "original")
    )


def _build_page_record(
    page: dict, archive_id: uuid.UUID, warc_date: str
) -> tuple[dict, bytes]:
    def make_record_id(page_id: int) -> str:
        return f"<{uuid.uuid5(archive_id, str(page_id)).urn}>"

    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    header = _HTTP_HEADER % len(page["payload"])
    if page["original"] is None:
        return fields, header + page["payload"]
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(page["original"]),
    }
    return fields | revisit_fields, header
