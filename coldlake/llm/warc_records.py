"""Serialize and parse WARC 1.1 records, one gzip member per record to allow byte-range reads."""

import gzip
import json
from base64 import b32encode
from hashlib import sha1
from string import punctuation
from typing import NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

_BLANK_LINE = b"\r\n\r\n"
_PLACEHOLDER_URL = "about:invalid"


class Page(NamedTuple):
    page_id: int | None
    url: str | None


class WarcRecord(NamedTuple):
    """A parsed record. A revisit has no payload, only the original payload's size and digest."""

    page_id: int | None
    url: str | None
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


RECORD_SCHEMA = """
    page_id long, url string, record_type string, refers_to long,
    payload_bytes long, payload_digest string, payload binary
"""


def serialize_record(
    page: Page, payload: bytes, date: str, original: Page | None = None
) -> bytes:
    """Serialize a response record with its payload, or a revisit record if ``original`` is given.

    Page ids are stored in extension fields, as are URLs that a header cannot hold verbatim.
    """
    digest = _payload_digest(payload)
    target_uri = _target_uri(page)
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block += b"Content-Length: %d%b%b" % (
        len(payload),
        _BLANK_LINE,
        b"" if original else payload,
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
        "Page-ID": page.page_id,
        "Page-URL": None if target_uri == page.url else json.dumps(page.url),
    }
    if original:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    header_lines = [
        f"{name}: {value}" for name, value in fields.items() if value is not None
    ]
    header = "\r\n".join(["WARC/1.1", *header_lines]).encode()
    return gzip.compress(
        _BLANK_LINE.join([header, block, b""]), compresslevel=4, mtime=0
    )


def unpacked_record(gzip_member: bytes) -> WarcRecord:
    """Parse ``serialize_record`` output, raising ``ValueError`` on a length or digest mismatch."""
    header, _, body = gzip.decompress(gzip_member).partition(_BLANK_LINE)
    fields = _parse_headers(header)
    length = int(fields["Content-Length"])
    if not header.startswith(b"WARC/") or body[length:] != _BLANK_LINE:
        raise ValueError("not exactly one WARC record")
    http_header, _, payload = body[:length].partition(_BLANK_LINE)
    is_response = fields["WARC-Type"] == "response"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if is_response and _payload_digest(payload) != digest:
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    return WarcRecord(
        page_id=json.loads(fields.get("Page-ID", "null")),
        url=(
            json.loads(fields["Page-URL"])
            if "Page-URL" in fields
            else fields["WARC-Target-URI"]
        ),
        record_type=fields["WARC-Type"],
        refers_to=json.loads(fields.get("Refers-To-Page-ID", "null")),
        payload_bytes=(
            len(payload)
            if is_response
            else int(_parse_headers(http_header)["Content-Length"])
        ),
        payload_digest=digest,
        payload=payload if is_response else None,
    )


def _parse_headers(header: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])


def _payload_digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def _target_uri(page: Page) -> str:
    return quote(page.url or _PLACEHOLDER_URL, safe=punctuation)


def _record_id(page: Page, digest: str, date: str) -> str:
    """Build a deterministic record id, so a revisit can derive its original's without a lookup."""
    return f"<{uuid5(NAMESPACE_URL, json.dumps([*page, digest, date])).urn}>"
