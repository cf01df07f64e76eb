"""File utilities for any filesystem accessible to the Spark session."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote, urlsplit

from pyarrow import fs
from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Return an Arrow filesystem and the path within it.

    Intended for executor tasks, which have no SparkSession. `path` should come from `qualified_path`.
    """
    if urlsplit(path).scheme in ("", "file"):
        return fs.LocalFileSystem(), re.sub(r"^file:(//)?", "", path)
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe=":/@"))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing directory."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        filesystem.exists(hadoop_path)
        and filesystem.getFileStatus(hadoop_path).isDirectory()
    )


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().getPath()


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including scheme and host."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names directly inside `folder`, or an empty list if it does not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    return (
        [entry.getPath().getName() for entry in filesystem.listStatus(hadoop_path)]
        if filesystem.exists(hadoop_path)
        else []
    )


def require_safe_to_overwrite(spark: SparkSession, folder: str) -> None:
    """Raise `FileExistsError` if `folder` contains anything other than Spark output, to prevent data loss."""
    names = list_folder(spark, folder)
    if unexpected_names := [
        name
        for name in names
        if not (name.startswith(("part-", "_", ".")) or "=" in name)
    ]:
        raise FileExistsError(
            f"{folder} is not an earlier output: it holds {unexpected_names[0]}."
        )


def count_files(spark: SparkSession, folder: str) -> int:
    """Count files under `folder` recursively, excluding top-level markers such as `_SUCCESS`."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    return filesystem.getContentSummary(hadoop_path).getFileCount() - len(
        filesystem.globStatus(hadoop_path.suffix("/_*")) or ()
    )


def get_size_and_mtime(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return a file's size in bytes and modification time in epoch milliseconds."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    status = filesystem.getFileStatus(hadoop_path)
    return status.getLen(), status.getModificationTime()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary directory under `parent` and delete it on exit."""
    temp_dir = f"{parent}/scratch-{uuid.uuid4().hex}"
    filesystem, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    filesystem.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        filesystem.delete(hadoop_path, True)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting it if it exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str, max_bytes: int = 256 << 20) -> bytes:
    """Read an entire file, raising `ValueError` if it exceeds `max_bytes`."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if filesystem.getFileStatus(hadoop_path).getLen() > max_bytes:
        raise ValueError(f"{path} is larger than {max_bytes} bytes.")
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()
