"""Path and folder utilities for any file system that Spark supports."""

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"

# Some clusters disable the success marker, so jobs that rely on it enable it on each write.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def join(root: str, *parts: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([str(root).rstrip("/"), *parts])


def safe_join(root: str, name: str) -> str:
    """Append an untrusted file or folder name to `root`, rejecting path traversal."""
    if name in (None, "", ".", "..") or "/" in name or "\0" in name:
        raise ValueError(f"{name!r} is not a plain file or folder name")
    return join(root, name)


def literal(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists at `path`."""
    hadoop_fs, hadoop_path = _locate(spark, path)
    return hadoop_fs.exists(hadoop_path)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Check whether `folder` contains the success marker of a completed write."""
    return exists(spark, join(folder, SUCCESS_MARKER))


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> Iterator[str]:
    """Yield the paths under `folder` that match a glob pattern."""
    hadoop_fs, hadoop_path = _locate(spark, join(literal(folder), pattern))
    for status in hadoop_fs.globStatus(hadoop_path) or ():
        yield status.getPath().toString()


def names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the names in `folder` that match a glob, or an empty list if the folder is missing."""
    return [path.rsplit("/", 1)[1] for path in glob_paths(spark, folder, pattern)]


def list_data_files(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """Return the path and size of each file that Spark would read in `folder`, sorted by name."""
    hadoop_fs, hadoop_path = _locate(spark, join(literal(folder), "[^_.]*"))
    files = (
        status for status in hadoop_fs.globStatus(hadoop_path) or () if status.isFile()
    )
    return sorted((status.getPath().toString(), status.getLen()) for status in files)


def size_in_bytes(spark: SparkSession, paths: Iterable[str]) -> int:
    """Return the total size in bytes of the given files and folders."""
    resolved_paths = (_locate(spark, path) for path in paths)
    return sum(
        hadoop_fs.getContentSummary(hadoop_path).getLength()
        for hadoop_fs, hadoop_path in resolved_paths
    )


def make_temporary_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named folder under `parent` that is deleted when the application exits."""
    path = join(parent, f"{label}-{uuid.uuid4().hex}")
    hadoop_fs, hadoop_path = _locate(spark, path)
    hadoop_fs.mkdirs(hadoop_path)
    hadoop_fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def passing_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Yield a uniquely named temporary folder under `parent` and delete it on context exit."""
    path = make_temporary_folder(spark, parent, label)
    try:
        yield path
    finally:
        hadoop_fs, hadoop_path = _locate(spark, path)
        hadoop_fs.delete(hadoop_path, True)


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Return the absolute URI that tasks use to open `path` with Arrow."""
    hadoop_fs, hadoop_path = _locate(spark, path)
    return re.sub(
        r"\As3[an]:",
        "s3:",
        hadoop_fs.makeQualified(hadoop_path).toUri().toASCIIString(),
    )


@contextmanager
def new_file(system: fs.FileSystem, folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a temp file and rename it on success, so a failed task leaves no partial target file."""
    target_path = safe_join(folder, name)
    temp_path = join(folder, f".draft-{uuid.uuid4().hex}")
    with system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 16
    ) as stream:
        yield stream
    system.move(temp_path, target_path)
