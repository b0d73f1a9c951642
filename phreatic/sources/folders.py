"""Paginated listing and distributed reading and writing of raw files in a folder.

A ``file:`` folder is mounted on every node, so tasks access it directly. Other schemes go through Spark's file
systems and therefore use the session's storage settings and credentials. Spark's file sources silently skip empty
files and names that start with ``_`` or ``.``, so the listing never relies on those sources.
"""

import os
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import suppress
from itertools import batched
from pathlib import Path

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat,
    left,
    length,
    lit,
    octet_length,
    raise_error,
    sha2,
    split,
    substr,
    timestamp_millis,
    transform,
    unix_millis,
    when,
    xxhash64,
)

from phreatic.frames import spread, materialize_parquet
from phreatic.session import limit_batches, new_scratch_path
from phreatic.sources.files import (
    ensure_folder,
    get_full_uri,
    publish_part_files,
    qualify_path,
    walk_files,
)

LISTING_PAGE_SIZE = 10_000

_FILES_PER_BATCH = 16
_LOCAL_SCHEME = "file:"
_LISTING_SCHEMA = pa.schema(
    {"path": pa.string(), "milliseconds": pa.int64(), "n_bytes": pa.int64()}
)


def open_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system for a Spark-style URI and the path within that file system."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def read_folder(
    spark: SparkSession,
    folder: str,
    filter_df: DataFrame | None = None,
    page_entries: int = LISTING_PAGE_SIZE,
) -> DataFrame:
    """Read every file under ``folder``, including empty and hidden ones, listing at most ``page_entries`` at a time.

    Returns ``file_path`` (relative to the folder), ``created_at``, ``n_bytes`` and ``body``. Files
    are opened only if ``body`` is used, so the same call can build a manifest of a landing folder. If ``filter_df``
    is given, the files are inner-joined to it on ``file_path`` and its other columns are appended.
    """
    uri = get_full_uri(spark, folder)
    root = qualify_path(spark, folder)
    if root.startswith(_LOCAL_SCHEME):
        files_df = _read_local_folder(
            spark, root.removeprefix(_LOCAL_SCHEME), filter_df, page_entries
        )
    else:
        files_df = _filter_files(
            _read_object_store_folder(spark, root, uri, page_entries), filter_df
        )
    created_at = (
        timestamp_millis("milliseconds").cast("timestamp_ntz").alias("created_at")
    )
    extra_columns = [] if filter_df is None else filter_df.drop("file_path").columns
    return files_df.select("file_path", created_at, "n_bytes", "body", *extra_columns)


def list_pages(
    root: str, parents: Iterable[str], page_entries: int
) -> Iterator[pa.RecordBatch]:
    """Yield the entries of mounted folders as ``file_path`` and ``is_folder``, holding at most one page in memory."""
    for parent in parents:
        with os.scandir(Path(root, parent)) as entries:
            rows = (
                (os.path.join(parent, entry.name), entry.is_dir())
                for entry in entries
                if _is_file_or_dir(entry)
            )
            for page in batched(rows, page_entries):
                yield pa.record_batch(list(zip(*page)), ["file_path", "is_folder"])


def _is_file_or_dir(entry: os.DirEntry) -> bool:
    return entry.is_file() or entry.is_dir()


def _filter_files(files_df: DataFrame, filter_df: DataFrame | None) -> DataFrame:
    """Join the files to ``filter_df`` on ``file_path``, if it is given.

    Spark estimates the files to be about as small as their paths, so without the hint it might broadcast their bodies.
    """
    return (
        files_df
        if filter_df is None
        else files_df.join(filter_df.hint("shuffle_hash"), "file_path")
    )


def _read_local_folder(
    spark: SparkSession, root: str, filter_df: DataFrame | None, page_entries: int
) -> DataFrame:
    """Read a mounted folder recursively.

    A single task lists each directory, so it collects only names. File metadata and bodies are read in parallel.
    """

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return list_pages(
            root,
            (path for batch in batches for path in batch["file_path"].to_pylist()),
            page_entries,
        )

    def stat_files(paths: pa.Array) -> pa.Array:
        stats = [Path(root, path).stat() for path in paths.to_pylist()]
        return pa.array(
            [
                {"milliseconds": stat.st_mtime_ns // 10**6, "n_bytes": stat.st_size}
                for stat in stats
            ]
        )

    def read_bodies(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for paths in batches:
            for chunk in batched(paths.to_pylist(), _FILES_PER_BATCH):
                yield pa.array(
                    [Path(root, path).read_bytes() for path in chunk], pa.binary()
                )

    schema = "file_path string, is_folder boolean"
    root_df = spark.sql("SELECT '' AS file_path")
    listing_df = level_df = materialize_parquet(
        root_df.mapInArrow(list_entries, schema)
    )
    while not (subfolders_df := level_df.filter("is_folder")).isEmpty():
        level_df = materialize_parquet(
            spread(subfolders_df, "file_path").mapInArrow(list_entries, schema)
        )
        listing_df = listing_df.union(level_df)
    metadata = arrow_udf(stat_files, "milliseconds bigint, n_bytes bigint")(
        "file_path"
    ).alias("facts")
    # Repartition by a hash of the path, or Spark would reuse the few partitions a join coalesced these tiny rows into.
    files_df = spread(
        _filter_files(
            listing_df.filter(~col("is_folder")).select("file_path"), filter_df
        ),
        xxhash64("file_path"),
    )
    metadata_df = files_df.select("*", metadata)
    return metadata_df.select(
        *files_df.columns,
        "facts.*",
        arrow_udf(read_bodies, "binary")("file_path").alias("body"),
    )


def _read_object_store_folder(
    spark: SparkSession, root: str, uri: str, page_entries: int
) -> DataFrame:
    """Read an object store folder, writing each page of its listing directly to the shared scratch folder.

    Bodies come directly from Spark's scan and are not shuffled. The listing supplies only the files that the scan
    skips. Hidden files are read with the executors' own credentials and get a null body if that fails.
    """
    listing_path = new_scratch_path(spark)
    entries = walk_files(spark, root)
    spark.createDataFrame(_LISTING_SCHEMA.empty_table()).write.parquet(listing_path)
    for page in batched(entries, page_entries):
        spark.createDataFrame(
            pa.table(list(zip(*page)), schema=_LISTING_SCHEMA)
        ).coalesce(1).write.parquet(listing_path, "append")

    def read_hidden_files(paths: pa.Array) -> pa.Array:
        def try_read_file(path: str) -> bytes | None:
            with suppress(OSError, pa.ArrowException):
                file_system, base_path = open_file_system(uri)
                with file_system.open_input_file(f"{base_path}/{path}") as file:
                    return file.read()
            return None

        return pa.array(
            [path and try_read_file(path) for path in paths.to_pylist()], pa.binary()
        )

    scanned_df = spark.read.load(root, "binaryFile", recursiveFileLookup=True)
    skipped_df = spark.read.parquet(listing_path).join(
        scanned_df.select("path"), "path", "left_anti"
    )
    relative_path = substr("path", lit(len(root) + 2)).alias("file_path")
    is_empty = col("n_bytes") == 0
    hidden_body = arrow_udf(read_hidden_files, "binary")(when(~is_empty, relative_path))
    body = when(is_empty, lit(b"")).otherwise(hidden_body).alias("body")
    recovered_df = spread(skipped_df, xxhash64("path")).select(
        relative_path, "milliseconds", "n_bytes", body
    )
    return recovered_df.union(
        scanned_df.select(
            relative_path, unix_millis("modificationTime"), "length", "content"
        )
    )


def file_name(text: Column, max_bytes: int = 200) -> Column:
    """Encode ``text`` as a collision-free file name of at most ``max_bytes`` bytes.

    Slashes, colons, percent signs and control characters are percent-encoded. Long names are truncated and
    suffixed with a hash.
    """

    def escape(character: Column) -> Column:
        is_unsafe = character.rlike(r"[%/\\:\p{Cntrl}]")
        return when(is_unsafe, concat(lit("%"), F.hex(character))).otherwise(character)

    escaped = array_join(transform(split(text, ""), escape), "")
    truncated = concat(
        left(escaped, lit((max_bytes - 66) // 4)), lit("%%"), sha2(text, 256)
    )
    return when(octet_length(escaped) <= max_bytes, escaped).otherwise(truncated)


def write_archives(files_df: DataFrame, folder: str) -> DataFrame:
    """Write each ``body``, a zip archive without a comment, to its ``file_path`` under ``folder``.

    Each file is written atomically and overwrites any existing file of the same name. No other file is modified.
    Returns the rows of the written files without the ``body`` column.
    """
    spark = files_df.sparkSession
    path = col("file_path")
    limit_batches(spark)
    path_error = raise_error(concat(lit("not a path within the folder: "), path))
    is_outside_folder = path.rlike(r"^/|(^|/)\.\.(/|\z)")
    validated_df = files_df.withColumn(
        "file_path", when(is_outside_folder, path_error).otherwise(path)
    )
    ensure_folder(spark, folder)
    if (root := qualify_path(spark, folder)).startswith(_LOCAL_SCHEME):
        return _write_local_archives(validated_df, root.removeprefix(_LOCAL_SCHEME))

    # Spark has no binary file sink. The text sink writes arbitrary bytes plus a line separator, so use the archive's
    # trailing zero byte as that separator. The driver then only renames the files, as Spark's own commit does.
    staged_df = materialize_parquet(validated_df.withColumn("part", sha2(path, 256)))
    trimmed_body = substr("body", lit(1), length("body") - 1).cast("string")
    writer = (
        staged_df.select("part", trimmed_body)
        .write.partitionBy("part")
        .options(compression="none", lineSep="\0")
    )
    publish_part_files(
        spark,
        root,
        writer.text,
        staged_df.select(concat(lit("part="), "part"), path).toLocalIterator(),
    )
    return staged_df.drop("body", "part")


def _write_local_archives(files_df: DataFrame, root: str) -> DataFrame:
    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, body in zip(batch["file_path"].to_pylist(), batch["body"]):
                target_path = Path(root, path)
                target_path.parent.mkdir(parents=True, exist_ok=True)
                temp_path = target_path.with_name(f"_{uuid.uuid4().hex}.draft")
                temp_path.write_bytes(body.as_buffer())
                temp_path.replace(target_path)
            yield batch.drop_columns("body")

    return materialize_parquet(
        files_df.mapInArrow(write_files, files_df.drop("body").schema)
    )
