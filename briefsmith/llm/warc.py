"""Write pages to sharded WARC archives and read them back.

    archives/pages-RANGE-SEQUENCE-DIGEST.warc.gz   records in ascending order of `page_id`
    manifest-N/                                    a Parquet table with one row per archive

The same input produces byte-identical files on any cluster. Tasks write each file under a
temporary name and rename it when complete. Readers only see files listed in the latest manifest.
"""

import gzip
import io
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from briefsmith.llm import batches, groups, ranges
from briefsmith.llm.columns import long_id, utf8
from briefsmith.llm.storage import (
    DraftFile,
    read_latest_manifest,
    open_file,
    publish_manifest,
    stored,
)
from briefsmith.llm.warc_format import ArchiveError, Capture, RecordWriter, read_records
from briefsmith.runtime import filesystem
from briefsmith.runtime.session import estimate_task_count

FILE_BYTES = 16 << 20
RANGE_BYTES = 64 << 20
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_MANIFEST = (
    "file string, n_records bigint, n_bytes bigint, sha256 string,"
    " first_page_id bigint, last_page_id bigint"
)
_RECORDS = (
    "page_id bigint, url string, record_type string, record_id string, refers_to bigint,"
    " payload_bytes bigint, payload_digest string, payload binary, file string"
)
_HEADER_BYTES = 512


def _find_original_pages(digests: DataFrame, min_bytes: int) -> DataFrame:
    """Map each page with a duplicated payload to the first page that has that payload."""
    first_page = F.min(
        F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "url")
    )
    duplicates = groups.with_group_aggregates(
        digests.where(F.col("n_bytes") >= min_bytes),
        "digest",
        spread_by=F.struct("page_id", "url"),
        aggregates=[F.count("*").alias("n_pages"), first_page.alias("original")],
        then=lambda payload_stats: payload_stats.where("n_pages > 1"),
    )
    return duplicates.select("page_id", "url", "digest", "original")


def _compress_records(
    rows: Iterable[dict], writer: RecordWriter
) -> Iterator[tuple[int | None, bytes]]:
    """Compress sorted rows into WARC records. A marker row with `original` must precede its page."""
    for (page_id, url, _), page_rows in groupby(
        rows, itemgetter("page_id", "url", "digest")
    ):
        capture = Capture(page_id, url)
        original = None
        copy_counter = count()
        for row in page_rows:
            if row["original"]:
                original = Capture(row["original"]["page_id"], row["original"]["url"])
                continue
            copy_index = next(copy_counter)
            refers_to = None if original == capture and not copy_index else original
            yield page_id, writer.page(capture, row["payload"], refers_to, copy_index)


def _write_rolling_files(
    members: Iterator[tuple],
    folder_uri: str,
    range_no: int,
    writer: RecordWriter,
    file_bytes: int,
) -> Iterator[dict]:
    """Write gzip members, rolling over at `file_bytes`, and yield one manifest row per file."""
    page_id, member = next(members, (None, None))
    for sequence in count():
        if member is None:
            return
        stem = f"pages-{range_no:06d}-{sequence:05d}"
        temp_file = DraftFile(folder_uri)
        manifest_row = {"n_records": 0, "first_page_id": page_id}
        temp_file.write(writer.opening(stem))
        while member and (
            not manifest_row["n_records"]
            or temp_file.n_bytes + len(member) <= file_bytes
        ):
            temp_file.write(member)
            manifest_row |= {
                "n_records": manifest_row["n_records"] + 1,
                "last_page_id": page_id,
            }
            page_id, member = next(members, (None, None))
        name = temp_file.commit(stem, ".warc.gz")
        yield manifest_row | {
            "file": name,
            "n_bytes": temp_file.n_bytes,
            "sha256": temp_file.sha256,
        }


def write_archives(
    pages: DataFrame,
    path: str,
    date: str = UNKNOWN_DATE,
    file_bytes: int = FILE_BYTES,
    range_bytes: int = RANGE_BYTES,
    least_revisit_bytes: int = 0,
    level: int = 4,
) -> DataFrame:
    """Write one WARC record per row of `page_id`, `url` and `html`, and return the manifest.

    Each task writes about `range_bytes` of pages, in files of at most `file_bytes` after
    compression; only a single-record file can be larger. Payloads of at least `least_revisit_bytes`
    are deduplicated: the page with the smallest id, then url, becomes the response record and the
    others become revisit records.

    A null `html` is written as an empty payload and a null `url` reads back as null; characters
    that are invalid in a URI are percent-encoded. Rows with a null id are written first, without a
    page id, and become the response only if no other row qualifies. A duplicate row becomes a
    revisit of its first copy. Other columns are ignored, and empty input produces an empty manifest.
    Earlier files at `path` are left in place but are not listed in the new manifest.
    """
    folder_uri = filesystem.to_arrow_uri(
        pages.sparkSession, filesystem.join(path, "archives")
    )
    writer = RecordWriter(date, level)
    manifest_schema = to_arrow_schema(StructType.fromDDL(_MANIFEST))

    def write_partition(
        sorted_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = batches.pieces(sorted_batches, "payload")
        rows = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
        for range_no, range_rows in groupby(rows, itemgetter("range_no")):
            members = _compress_records(range_rows, writer)
            manifest_rows = _write_rolling_files(
                members, folder_uri, range_no, writer, file_bytes
            )
            yield pa.RecordBatch.from_pylist(list(manifest_rows), manifest_schema)

    url = F.make_valid_utf8(F.col("url").cast("string")).alias("url")
    captures = pages.select(long_id("page_id"), url, utf8("html").alias("payload"))
    captures = captures.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    digests = stored(
        captures.withColumn("n_bytes", F.octet_length("payload")).drop("payload")
    )
    sort_key = ranges.sort_position("page_id", "url", "digest")
    boundaries = ranges.sample_range_boundaries(
        digests, sort_key, F.col("n_bytes"), range_bytes
    )

    # Union and sort the markers with the pages, since a join would shuffle the payloads again.
    duplicate_markers = _find_original_pages(digests, least_revisit_bytes)
    with_markers = captures.unionByName(duplicate_markers, allowMissingColumns=True)
    tiebreakers = ("url", "digest", F.col("original").isNull())
    manifest = ranges.sort_into_ranges(
        with_markers, sort_key, boundaries, *tiebreakers
    ).mapInArrow(write_partition, _MANIFEST)
    return publish_manifest(manifest, path)


def _read_file(folder_uri: str, name: str, n_records: int) -> Iterator[dict]:
    n_read = 0
    try:
        with open_file(folder_uri, name) as file, gzip.GzipFile(
            fileobj=file, mode="rb"
        ) as stream:
            for n_read, record in enumerate(
                read_records(io.BufferedReader(stream)), start=1
            ):
                yield record._asdict() | {"file": name}
    except (ArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise ArchiveError(f"{name} is damaged: {error}") from error
    if n_read != n_records:
        raise ArchiveError(
            f"{name} holds {n_read} records, but the manifest lists {n_records}"
        )


def _batch_records(records: Iterable[dict]) -> Iterator[list[dict]]:
    chunk, n_bytes = [], 0
    for record in records:
        chunk.append(record)
        n_bytes += len(record["payload"] or b"") + _HEADER_BYTES
        if n_bytes >= batches.CHUNK_BYTES:
            yield chunk
            chunk, n_bytes = [], 0
    yield chunk


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the archives listed in the manifest at `path`, one row per response or revisit record.

    For a revisit, `payload` is null and `refers_to` is the page id of the original response.
    Digests are base32 SHA-1 without a prefix. A digest or record count mismatch fails the job.
    """
    folder_uri = filesystem.to_arrow_uri(spark, filesystem.join(path, "archives"))
    record_schema = to_arrow_schema(StructType.fromDDL(_RECORDS))

    def read_partition(
        manifest_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in chain.from_iterable(batch.to_pylist() for batch in manifest_batches):
            records = _read_file(folder_uri, row["file"], row["n_records"])
            for chunk in _batch_records(records):
                yield pa.RecordBatch.from_pylist(chunk, record_schema)

    manifest = read_latest_manifest(spark, path)
    n_files, n_bytes = manifest.agg(
        F.count("*"), F.zeroifnull(F.sum("n_bytes"))
    ).first()
    n_tasks = min(estimate_task_count(spark, n_bytes), max(n_files, 1))
    return (
        manifest.select("file", "n_records")
        .repartition(n_tasks)
        .mapInArrow(read_partition, _RECORDS)
    )
