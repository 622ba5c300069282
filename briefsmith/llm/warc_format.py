"""Read and write WARC 1.1 records, one gzip member per record. Output is deterministic."""

import base64
import gzip
import hashlib
import string
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from briefsmith.errors import BriefsmithError

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLACEHOLDER_URL = "about:invalid"

_VERSION_LINE = "WARC/1.1"
_DOUBLE_CRLF = b"\r\n\r\n"


class ArchiveError(BriefsmithError):
    """An archive is cut short, or differs from its digests or its manifest."""


class Capture(NamedTuple):
    """Identifies the page a record belongs to. Either field may be None."""

    page_id: int | None
    url: str | None


class Record(NamedTuple):
    """A parsed page record. A revisit has the payload's size and digest, but not its content."""

    page_id: int | None
    url: str | None
    record_type: str
    record_id: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _escape_target_uri(capture: Capture) -> str:
    """Percent-encode any characters in the URL that could break a header line."""
    return (
        PLACEHOLDER_URL
        if capture.url is None
        else quote(capture.url, safe=string.punctuation)
    )


def _record_id(*key_parts) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, key_parts))).urn}>"


def _format_headers(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _DOUBLE_CRLF


def _parse_headers(header: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in header.decode().split("\r\n")[1:] if line)
    return {name.lower(): value.strip() for name, _, value in pairs}


class RecordWriter(NamedTuple):
    """Builds compressed WARC records. `date` is the capture time, e.g. 2024-01-31T12:00:00Z."""

    date: str
    level: int

    def _member(
        self, record_type: str, fields: Mapping[str, object], block: bytes
    ) -> bytes:
        block_fields = {
            "WARC-Block-Digest": _digest(block),
            "Content-Length": len(block),
        }
        header = _format_headers(
            _VERSION_LINE,
            {
                "WARC-Type": record_type,
                "WARC-Date": self.date,
                **fields,
                **block_fields,
            },
        )
        return gzip.compress(header + block + _DOUBLE_CRLF, self.level, mtime=0)

    def _id_of(self, capture: Capture, digest: str, copy: int) -> str:
        return _record_id(
            self.date, capture.page_id, _escape_target_uri(capture), digest, copy
        )

    def opening(self, stem: str) -> bytes:
        """Build the `warcinfo` record that starts each file."""
        fields = {
            "WARC-Record-ID": _record_id(self.date, stem),
            "Content-Type": "application/warc-fields",
        }
        block = b"software: briefsmith\r\nformat: WARC File Format 1.1\r\n"
        return self._member("warcinfo", fields, block)

    def page(
        self, capture: Capture, payload: bytes, original: Capture | None, copy: int
    ) -> bytes:
        """Build a response, or a revisit of `original`. `copy` distinguishes duplicate rows."""
        digest = _digest(payload)
        http_fields = {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": len(payload),
        }
        http_header = _format_headers("HTTP/1.1 200 OK", http_fields)
        fields = {
            "WARC-Record-ID": self._id_of(capture, digest, copy),
            "WARC-Target-URI": _escape_target_uri(capture),
            "WARC-Page-ID": capture.page_id,
            "WARC-Payload-Digest": digest,
            "Content-Type": "application/http; msgtype=response",
        }
        if original is None:
            return self._member("response", fields, http_header + payload)
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": self._id_of(original, digest, copy=0),
            "WARC-Refers-To-Target-URI": _escape_target_uri(original),
            "WARC-Refers-To-Date": self.date,
            "WARC-Refers-To-Page-ID": original.page_id,
        }
        return self._member("revisit", fields, http_header)


def _blocks(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    while header := stream.readline():
        while not header.endswith(_DOUBLE_CRLF) and (line := stream.readline()):
            header += line
        fields = _parse_headers(header)
        block = stream.read(int(fields.get("content-length", 0)))
        if (
            not header.startswith(_VERSION_LINE.encode())
            or stream.read(len(_DOUBLE_CRLF)) != _DOUBLE_CRLF
        ):
            raise ArchiveError("A record is malformed or cut short")
        if _digest(block) != fields.get("warc-block-digest"):
            raise ArchiveError(
                f"Record {fields.get('warc-record-id')} differs from its digest"
            )
        yield fields, block


def _parse_optional_int(value: str | None) -> int | None:
    return None if value is None else int(value)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield response and revisit records from an uncompressed stream, verifying their digests."""
    for fields, block in _blocks(stream):
        record_type = fields["warc-type"]
        if record_type not in ("response", "revisit"):
            continue
        http_header, _, payload = block.partition(_DOUBLE_CRLF)
        if (
            record_type == "response"
            and _digest(payload) != fields["warc-payload-digest"]
        ):
            raise ArchiveError(
                f"The payload of {fields['warc-record-id']} differs from its digest"
            )
        yield Record(
            page_id=_parse_optional_int(fields.get("warc-page-id")),
            url=(
                None
                if fields["warc-target-uri"] == PLACEHOLDER_URL
                else fields["warc-target-uri"]
            ),
            record_type=record_type,
            record_id=fields["warc-record-id"],
            refers_to=_parse_optional_int(fields.get("warc-refers-to-page-id")),
            payload_bytes=int(_parse_headers(http_header)["content-length"]),
            payload_digest=fields["warc-payload-digest"].removeprefix("sha1:"),
            payload=payload if record_type == "response" else None,
        )
