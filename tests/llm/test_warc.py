import base64
import gzip
import hashlib
import os

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from briefsmith.llm import queries, warc
from briefsmith.llm.storage import DraftFile
from tests.helpers import make_df, in_order, read_table_rows, collect_sorted_rows
from tests.llm.cases import generate_text, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
RECORD_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)
SMALL_SIZE_LIMITS = {"file_bytes": 8000, "range_bytes": 40_000}


def make_pages_with_duplicates():
    return [
        (3 * n, f"http://a.test/{n}", generate_text(n if n % 3 else 0, 80))
        for n in range(300)
    ]


def reference_records(rows):
    first_id_by_payload, records = {}, []
    for page_id, _, html in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("revisit", first_id_by_payload[payload])
            if payload in first_id_by_payload
            else ("response", None)
        )
        first_id_by_payload.setdefault(payload, page_id)
        records.append((page_id, len(payload), digest, *type_and_ref))
    return in_order(records)


def test_edge_case_pages_round_trip(spark, tmp_path):
    fake_warc_record = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\né"
    rows = [
        *(
            (1, None, None),
            (2, "http://a.test/", ""),
            (3, "http://a.test/é x\r\nY: z", fake_warc_record),
        ),
        *((4, "http://b.test/", html) for html in ("twice", "twice", "once")),
        *(
            (None, "http://c.test/", "twice"),
            (None, "", "alone"),
            (5, "x", generate_text(1, 200_000)),
        ),
    ]
    warc.write_archives(
        with_conflicting_columns(make_df(spark, PAGES_SCHEMA, rows)), tmp_path
    )
    records = warc.read_archives(spark, tmp_path).collect()
    assert in_order(
        tuple(row[name] for name in RECORD_COLUMNS) for row in records
    ) == reference_records(rows)
    payloads = [
        row.payload.decode() for row in records if row.record_type == "response"
    ]
    assert sorted(payloads) == sorted({html or "" for *_, html in rows})
    urls = {row.page_id: row.url for row in records}
    assert (urls[1], urls[3]) == (None, "http://a.test/%C3%A9%20x%0D%0AY:%20z")

    type_by_id = {row.record_id: row.record_type for row in records}
    lines = (
        gzip.decompress(next(tmp_path.glob("archives/*")).read_bytes())
        .decode()
        .split("\r\n")
    )
    referenced_ids = [
        line.split()[1] for line in lines if line.startswith("WARC-Refers-To: ")
    ]
    assert (
        len(type_by_id) == len(rows)
        and [type_by_id[record_id] for record_id in referenced_ids] == ["response"] * 3
    )


def test_archives_are_sorted_rotated_and_independent_of_partitioning(spark, tmp_path):
    pages_df = make_df(spark, PAGES_SCHEMA, make_pages_with_duplicates())
    manifest = collect_sorted_rows(
        warc.write_archives(pages_df, tmp_path / "one", **SMALL_SIZE_LIMITS)
    )
    assert manifest == collect_sorted_rows(
        warc.write_archives(
            pages_df.repartition(7), tmp_path / "two", **SMALL_SIZE_LIMITS
        )
    )
    assert len({name.split("-")[1] for name, *_ in manifest}) > 2
    assert sorted(path.name for path in tmp_path.glob("one/archives/*")) == [
        row[0] for row in manifest
    ]
    for name, _, n_bytes, sha256, _, _ in manifest:
        content = (tmp_path / "one/archives" / name).read_bytes()
        assert (
            len(content) == n_bytes <= 8000
            and hashlib.sha256(content).hexdigest() == sha256
        )
    bounds = [page_id for row in manifest for page_id in row[-2:]]
    assert bounds == sorted(bounds)
    records_df = warc.read_archives(spark, tmp_path / "one")
    assert collect_sorted_rows(records_df, *RECORD_COLUMNS) == reference_records(
        make_pages_with_duplicates()
    )


@pytest.mark.parametrize("frequent_id", [None, 450])
def test_hot_key_pages_are_written_by_multiple_tasks(spark, tmp_path, frequent_id):
    hot_key_rows = [
        (frequent_id, f"http://b.test/{n}", generate_text(n % 250, 80))
        for n in range(400)
    ]
    rows = [*make_pages_with_duplicates(), *hot_key_rows]
    manifest = collect_sorted_rows(
        warc.write_archives(
            make_df(spark, PAGES_SCHEMA, rows), tmp_path, **SMALL_SIZE_LIMITS
        )
    )
    assert (
        len({row[0].split("-")[1] for row in manifest if frequent_id in row[-2:]}) > 3
    )
    bounds = [(page_id,) for row in manifest for page_id in row[-2:]]
    assert bounds == in_order(bounds)
    assert collect_sorted_rows(
        warc.read_archives(spark, tmp_path), *RECORD_COLUMNS
    ) == reference_records(rows)


def test_reads_only_files_in_manifest_and_detects_corruption(spark, tmp_path):
    warc.write_archives(make_df(spark, PAGES_SCHEMA, [(1, "u", "old")]), tmp_path)
    (manifest_entry,) = warc.write_archives(
        make_df(spark, PAGES_SCHEMA, [(2, "u", "new")]), tmp_path
    ).collect()
    assert collect_sorted_rows(warc.read_archives(spark, tmp_path), "page_id") == [(2,)]
    # Simulate corruption: change one payload byte while keeping the gzip checksum valid.
    path = tmp_path / "archives" / manifest_entry.file
    path.write_bytes(
        gzip.compress(gzip.decompress(path.read_bytes()).replace(b"new", b"now"))
    )
    with pytest.raises(PythonException, match="differs from its digest"):
        warc.read_archives(spark, tmp_path).collect()


def test_task_retry_does_not_drop_or_duplicate_records(spark, tmp_path, monkeypatch):
    class CrashingDraftFile(DraftFile):
        def write(self, data):
            if self.n_bytes > 3000 and TaskContext.get().attemptNumber() == 0:
                os._exit(1)
            super().write(data)

    monkeypatch.setattr(warc, "DraftFile", CrashingDraftFile)
    warc.write_archives(
        make_df(spark, PAGES_SCHEMA, make_pages_with_duplicates()),
        tmp_path,
        **SMALL_SIZE_LIMITS,
    )
    assert any(tmp_path.glob("archives/.draft-*"))
    assert collect_sorted_rows(
        warc.read_archives(spark, tmp_path), *RECORD_COLUMNS
    ) == reference_records(make_pages_with_duplicates())


def test_payloads_below_revisit_threshold_are_not_deduplicated(spark, tmp_path):
    rows = [
        (page_id, "u", html) for page_id, html in enumerate(["ab", "ab", "abc", "abc"])
    ]
    warc.write_archives(
        make_df(spark, PAGES_SCHEMA, rows), tmp_path, least_revisit_bytes=3
    )
    actual = collect_sorted_rows(
        warc.read_archives(spark, tmp_path), "page_id", "refers_to"
    )
    assert actual == [(0, None), (1, None), (2, None), (3, 2)]


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert (
        warc.write_archives(make_df(spark, PAGES_SCHEMA, []), tmp_path).collect() == []
    )
    assert warc.read_archives(spark, tmp_path).collect() == []


def test_sample_pages_are_all_archived(spark, sample_dir):
    rows = [tuple(row.values()) for row in read_table_rows(sample_dir, "pages")]
    assert collect_sorted_rows(
        queries.archive_pages(spark, sample_dir), *RECORD_COLUMNS
    ) == reference_records(rows)
