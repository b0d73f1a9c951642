"""File utilities for any Hadoop-compatible file system available to Spark."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import batched

from pyspark.sql import SparkSession

_PARALLEL_RENAMES = 32


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def get_total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def get_full_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified, percent-encoded URI of an existing file or directory."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.resolvePath(path).toUri().toASCIIString()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` in Spark's file path format, with a scheme and no trailing slash. It need not exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString().rstrip("/")


def walk_files(spark: SparkSession, folder: str) -> Iterator[tuple[str, int, int]]:
    """Lazily yield the path, modification time in milliseconds and size of every file under ``folder``."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    listings = [file_system.listStatusIterator(path)]
    while listings:
        if not listings[-1].hasNext():
            listings.pop()
        elif (status := listings[-1].next()).isDirectory():
            listings.append(file_system.listStatusIterator(status.getPath()))
        else:
            yield status.getPath().toString(), status.getModificationTime(), status.getLen()


def publish_part_files(
    spark: SparkSession,
    folder: str,
    write: Callable[[str], None],
    renames: Iterable[tuple[str, str]],
) -> None:
    """Call ``write`` on a new staging directory, then move each subdirectory's single part file into ``folder``.

    ``renames`` pairs each subdirectory with a target path relative to ``folder``. Existing files are overwritten.
    """
    file_system, root = _resolve_hadoop_path(spark, folder)
    hadoop = spark._jvm.org.apache.hadoop.fs
    make_path = hadoop.Path
    staging_dir = hadoop.Path(root, f"_draft-{uuid.uuid4().hex}")
    file_context = hadoop.FileContext.getFileContext(
        file_system.getUri(), file_system.getConf()
    )
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE

    def move_part_file(subdir: str, target_name: str) -> None:
        [part_file], target = file_system.listStatus(
            make_path(staging_dir, subdir)
        ), make_path(root, target_name)
        file_system.mkdirs(target.getParent())
        file_context.rename(part_file.getPath(), target, rename_options)

    write(staging_dir.toString())
    with ThreadPoolExecutor(_PARALLEL_RENAMES) as pool:
        for batch in batched(renames, 32 * _PARALLEL_RENAMES):
            list(pool.map(move_part_file, *zip(*batch)))
    file_system.delete(staging_dir, True)


def ensure_folder(spark: SparkSession, location: str) -> None:
    """Create a directory if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)


def create_new_folder(spark: SparkSession, location: str) -> str:
    """Create a directory and return its full URI. Raises ``FileExistsError`` if the path already exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if file_system.exists(path):
        raise FileExistsError(location)
    file_system.mkdirs(path)
    return get_full_uri(spark, location)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if ``target`` already exists."""
    file_system, path = _resolve_hadoop_path(spark, target)
    file_system.mkdirs(path.getParent())
    if file_system.exists(path) or not file_system.rename(
        _resolve_hadoop_path(spark, source)[1], path
    ):
        raise OSError(f"cannot rename {source} to {target}")


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move the directory ``source`` to ``target``, resuming a partial move if there is one.

    Directory renames are not atomic on object stores, so this is safe to retry after an interruption.
    """
    if not exists(spark, source):
        return
    if not exists(spark, target):
        rename(spark, source, target)
        return
    for name in sorted(
        set(list_markers(spark, source)) - set(list_markers(spark, target))
    ):
        rename(spark, f"{source}/{name}", f"{target}/{name}")


def is_write_complete(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a file, or a directory that contains data and no uncommitted write."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if not file_system.exists(path) or file_system.isFile(path):
        return file_system.exists(path)
    if file_system.exists(path.suffix("/_temporary")):
        return False
    entries = file_system.listStatusIterator(path)
    while entries.hasNext():
        if not entries.next().getPath().getName().startswith(("_", ".")):
            return True
    return False


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file. This is atomic, even on object stores."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.create(path, False).close()


def list_markers(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the marker or part files in ``folder``, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))
