"""Serialise and parse individual WARC 1.1 records, including their headers and digests."""

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

GZIP_LEVEL = 3
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Extension fields, which the standard allows and other readers ignore.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"
PAYLOAD_LENGTH = "Payload-Length"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31


def sha1_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_warcinfo_record(name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of each file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(name, date),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        fields, b"software: tickloom\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(page: Mapping) -> bytes:
    """Build a ``response`` with the page's payload, or a ``revisit`` if it has an ``original``."""
    original = page["original"]
    digest = "sha1:" + base64.b32encode(page["sha1"]).decode()
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _page_record_id(page, digest, page["copy"]),
        "WARC-Date": page["date"],
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID: page["page_id"],
        PAYLOAD_LENGTH: page["size"],
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _page_record_id(original, digest, 0),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": original["date"],
            REFERS_TO_PAGE_ID: original["page_id"],
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["size"],
    }
    return _build_gzip_member(
        fields,
        _encode_headers("HTTP/1.1 200 OK", http_headers)
        + (b"" if original else page["payload"]),
    )


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, with lowercase names, and its content block.

    Raises ``ValueError`` if a record is corrupt.
    """
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        lines = iter(lambda: stream.readline().rstrip(b"\r\n").decode(), "")
        pairs = (line.split(":", 1) for line in lines)
        fields = {name.lower(): value.strip() for name, value in pairs}
        block = stream.read(int(fields["content-length"]))
        if (
            stream.read(4) != _BLANK_LINE
            or sha1_digest(block) != fields["warc-block-digest"]
        ):
            raise ValueError(f"record {fields['warc-record-id']} is damaged")
        yield fields, block


def extract_http_payload(block: bytes) -> bytes:
    return block.partition(_BLANK_LINE)[2]


def _encode_target_uri(url: str | None) -> str:
    """Percent-encode any characters in the URL that are unsafe in a header."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, key_parts))).urn}>"


def _page_record_id(page: Mapping, digest: str, duplicate_index: int) -> str:
    return _record_id(
        page["page_id"], page["url"], page["date"], digest, duplicate_index
    )


def _encode_headers(start_line: str, fields: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _build_gzip_member(fields: dict[str, object], block: bytes) -> bytes:
    """Compress a record as a standalone gzip member with no timestamp."""
    fields = fields | {
        "WARC-Block-Digest": sha1_digest(block),
        "Content-Length": len(block),
    }
    return zlib.compress(
        _encode_headers("WARC/1.1", fields) + block + _BLANK_LINE,
        GZIP_LEVEL,
        _GZIP_WBITS,
    )
