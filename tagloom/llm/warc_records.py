"""Serialize and parse WARC 1.1 response and revisit records."""

import hashlib
import string
import uuid
from base64 import b32encode
from collections.abc import Iterator, Mapping
from io import BytesIO
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa

RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_END = b"\r\n\r\n"


def render_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: Mapping | None = None,
) -> bytes:
    """Serialize a response record, or a revisit if ``original`` gives a page ID and URL to cite."""
    digest = _payload_digest(payload)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _render_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(
                original["page_id"], original["url"], digest
            ),
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _render_header("WARC/1.1", fields) + block + _RECORD_END


def parse_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield the response and revisit records of an uncompressed archive.

    Raises ``ValueError`` if a record is corrupt or truncated.
    """
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a record cannot start with {version[:40]!r}")
        fields = _parse_header_fields(stream)
        block = BytesIO(stream.read(int(fields["content-length"])))
        if stream.read(len(_RECORD_END)) != _RECORD_END:
            raise ValueError(f"record {fields['warc-record-id']} is cut off")
        if fields["warc-type"] in ("response", "revisit"):
            yield _build_record(fields, block)


def _build_record(fields: Mapping[str, str], block: BinaryIO) -> dict:
    block.readline()
    size = _parse_int(_parse_header_fields(block).get("content-length"))
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    payload = None
    if fields["warc-type"] == "response":
        payload, expected_digest = block.read(), digest
        size = len(payload)
        digest = _payload_digest(payload)
        if algorithm == "sha1" and digest != expected_digest:
            raise ValueError(
                f"record {fields['warc-record-id']} does not match its digest"
            )
    return {
        "page_id": _parse_int(fields.get("warc-page-id")),
        "url": fields["warc-target-uri"],
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "refers_to": _parse_int(fields.get("warc-refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _render_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    return f"{start_line}\r\n{''.join(lines)}\r\n".encode()


def _parse_header_fields(stream: BinaryIO) -> dict[str, str]:
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None


def _payload_digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload, usedforsecurity=False).digest()).decode()


def _escape_uri(url: str | None) -> str:
    """Percent-encode whitespace and control characters to prevent header injection."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _make_record_id(page_id: int | None, url: str | None, digest: str) -> str:
    """Build a deterministic ID so a revisit can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {digest}').urn}>"
