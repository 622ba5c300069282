"""Intermediate tables in shared storage, and direct file I/O from tasks."""

import hashlib
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from briefsmith.errors import NoInputError
from briefsmith.runtime import filesystem, frames, scratch

_BUFFER_BYTES = 1 << 20


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame. Unlike a checkpoint, this gives the planner accurate size statistics."""
    return frames.save(df, scratch.create_scratch_folder(df.sparkSession, "table"))


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and delete its shuffle files.

    Spark only cleans up shuffle files on garbage collection, every 30 minutes by default. Until
    then, shuffled copies of the corpus would accumulate on disk.
    """
    checkpointed = scratch.checkpoint(df)
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed


def publish_manifest(manifest: DataFrame, path: str) -> DataFrame:
    """Write the next manifest version. The previous one stays current until the write completes."""
    spark = manifest.sparkSession
    versions = (
        int(name.partition("-")[2])
        for name in filesystem.names(spark, path, "manifest-*")
    )
    folder = filesystem.join(path, f"manifest-{max(versions, default=0) + 1:06d}")
    manifest.write.options(**filesystem.SUCCESS_MARKER_OPTIONS).parquet(folder)
    return read_latest_manifest(spark, path)


def read_latest_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest manifest version that has a success marker."""
    markers = list(
        filesystem.glob_paths(spark, path, f"manifest-*/{filesystem.SUCCESS_MARKER}")
    )
    if not markers:
        raise NoInputError(f"{path} has no complete manifest")
    return spark.read.parquet(filesystem.literal(max(markers).rpartition("/")[0]))


class DraftFile:
    """A temporary file that `commit` renames to a content-addressed name.

    As a result, a failed attempt leaves no partial file under a final name, retries are idempotent,
    and a new run never modifies a file listed in an earlier run's manifest.
    """

    def __init__(self, folder_uri: str):
        self._system, self._folder = fs.FileSystem.from_uri(folder_uri)
        self._system.create_dir(self._folder)
        self._path = filesystem.join(self._folder, f".draft-{uuid.uuid4().hex}")
        self._stream = self._system.open_output_stream(self._path, None, _BUFFER_BYTES)
        self._digest = hashlib.sha256()
        self.n_bytes = 0

    @property
    def sha256(self) -> str:
        """The hex digest of the bytes written so far."""
        return self._digest.hexdigest()

    def write(self, data: bytes) -> None:
        """Append bytes."""
        self._stream.write(data)
        self._digest.update(data)
        self.n_bytes += len(data)

    def commit(self, stem: str, suffix: str) -> str:
        """Close and rename the file, and return its final name."""
        self._stream.close()
        name = f"{stem}-{self.sha256[:12]}{suffix}"
        self._system.move(self._path, filesystem.safe_join(self._folder, name))
        return name


def open_file(folder_uri: str, name: str) -> pa.NativeFile:
    """Open a file under `folder_uri` for random-access reads."""
    arrow_fs, folder = fs.FileSystem.from_uri(folder_uri)
    return arrow_fs.open_input_file(filesystem.safe_join(folder, name))
