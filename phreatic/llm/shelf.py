"""Shared storage for large binary blobs, such as indexes, that are written by some tasks and readable by any task."""

from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from phreatic.llm.memory import BATCH_BYTES
from phreatic.sources.files import list_markers, qualify_path

CHUNK_SCHEMA = "part bigint, offset bigint, chunk binary"


def serialize_to_chunks(part_id: int, blob: bytes) -> pa.Table:
    """Split one blob into rows matching ``CHUNK_SCHEMA``."""
    offsets = list(range(0, max(len(blob), 1), BATCH_BYTES))
    chunks = [blob[offset : offset + BATCH_BYTES] for offset in offsets]
    return pa.table(
        {"part": [part_id] * len(chunks), "offset": offsets, "chunk": chunks}
    )


@dataclass(frozen=True)
class Shelf:
    """A handle to stored blobs: the ids of the written ``parts`` and the ``folder`` that tasks read them from."""

    parts: tuple[int, ...]
    folder: str

    @classmethod
    def write(cls, chunks: DataFrame, path: str) -> "Shelf":
        """Write rows matching ``CHUNK_SCHEMA`` to ``path``, which must be a new directory with a unique name.

        Tasks read a mounted directory in place. For any other storage, Spark copies the directory once to each
        node's local disk, so only the session's credentials are needed.
        """
        spark = chunks.sparkSession
        chunks.write.partitionBy("part").parquet(path)
        path = qualify_path(spark, path)
        if not path.startswith("file:"):
            spark.sparkContext.addFile(path, recursive=True)
        partition_dirs = [
            name for name in list_markers(spark, path) if name.startswith("part=")
        ]
        return cls(
            tuple(sorted(int(name.removeprefix("part=")) for name in partition_dirs)),
            path,
        )

    def read(self, part_id: int) -> bytes:
        """Read one complete blob. An inaccessible part raises an error rather than returning empty bytes."""
        is_mounted = self.folder.startswith("file:")
        root = (
            self.folder.removeprefix("file:")
            if is_mounted
            else SparkFiles.get(Path(self.folder).name)
        )
        files = [
            file
            for file in Path(root, f"part={part_id}").iterdir()
            if file.suffix == ".parquet"
        ]
        chunks = pa.concat_tables(
            pq.ParquetFile(file).read(use_threads=False) for file in files
        )
        return b"".join(chunks.sort_by("offset")["chunk"].to_pylist())
