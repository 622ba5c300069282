"""Read and write knowledge documents as whole UTF-8 files in a single folder.

File names come from a DataFrame and each task opens its own files. The folder is never listed, so
it can hold any number of files. Empty files are distinguished from missing ones.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from briefsmith.runtime import filesystem, frames
from briefsmith.runtime.session import estimate_task_count

# Estimated cost of opening and reading one file, used to choose the number of partitions.
_ESTIMATED_DOCUMENT_BYTES = 64 << 10


def _read_text_file(arrow_fs: fs.FileSystem, folder: str, name: str) -> str | None:
    try:
        with arrow_fs.open_input_stream(
            filesystem.safe_join(folder, name), compression=None
        ) as stream:
            return stream.readall().decode(errors="replace")
    except FileNotFoundError:
        return None


def read_documents(manifest: DataFrame, folder: str) -> DataFrame:
    """Return each `source` in `manifest` with its file's `text`, or null if the file is missing."""
    uri = filesystem.to_arrow_uri(manifest.sparkSession, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, base_path = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for name in batch["source"].to_pylist():
                text = pa.array(
                    [_read_text_file(arrow_fs, base_path, name)], pa.string()
                )
                yield pa.record_batch({"source": [name], "text": text})

    sources = manifest.select("source")
    n_tasks = estimate_task_count(
        manifest.sparkSession, sources.count() * _ESTIMATED_DOCUMENT_BYTES
    )
    return sources.repartition(n_tasks).mapInArrow(
        read_partition, "source string, text string"
    )


def write_documents(documents: DataFrame, folder: str) -> None:
    """Write each non-null `text` to the file named in `source`."""
    uri = filesystem.to_arrow_uri(documents.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, base_path = fs.FileSystem.from_uri(uri)
        arrow_fs.create_dir(base_path)
        for batch in batches:
            for name, text in zip(batch["source"].to_pylist(), batch["text"]):
                with filesystem.new_file(arrow_fs, base_path, name) as stream:
                    stream.write(text.as_buffer())
        yield from ()

    non_null_docs = documents.filter(F.col("text").isNotNull()).select("source", "text")
    frames.force_evaluation(non_null_docs.mapInArrow(write_partition, "source string"))
