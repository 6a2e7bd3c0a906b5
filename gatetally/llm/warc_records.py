"""Encode and decode WARC 1.1 response and revisit records, each compressed as a separate gzip member."""

import zlib
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Non-alphanumeric characters allowed in a URI.
_URI_PUNCTUATION = "!#$%&'()*+,-./:;=?@[]_~"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"


class Capture(NamedTuple):
    """A record's identifiers, used in its own headers and in any revisit that references it."""

    record_id: str
    page_id: int | None
    url: str | None


class Record(NamedTuple):
    record_type: str
    page_id: int | None
    refers_to: int | None
    payload: bytes


def compress(content: bytes) -> bytes:
    return zlib.compress(content, wbits=_GZIP_WBITS)


def decompress(member: bytes) -> bytes:
    """Decompress one gzip member and verify its checksum."""
    return zlib.decompress(member, _GZIP_WBITS)


def encode_record(
    capture: Capture, date: str, payload: bytes, sha256: str, original: Capture | None
) -> bytes:
    """Serialize a response record or, if ``original`` is given, a revisit that references it and omits the payload."""
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": f"<{capture.record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(capture),
        "WARC-Payload-Digest": f"sha256:{sha256}",
        "Page-ID": capture.page_id,
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{original.record_id}>",
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    else:
        block += payload
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def decode_record(record: bytes) -> Record:
    """Parse a record serialized by :func:`encode_record`. Revisit records have an empty payload.

    Raises:
        ValueError: if the input is not exactly one complete record.
    """
    header_bytes, _, body = record.partition(_BLANK_LINE)
    version, *lines = header_bytes.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    if not version.startswith("WARC/") or len(body) != int(
        headers.get("Content-Length", -1)
    ) + len(_BLANK_LINE):
        raise ValueError("Not a whole WARC record")
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return Record(
        headers["WARC-Type"],
        page_id,
        refers_to,
        body[: -len(_BLANK_LINE)].partition(_BLANK_LINE)[2],
    )


def _target_uri(capture: Capture) -> str:
    """Percent-encode the URL for safe use in a header. The field is required, so fall back to the record ID."""
    return quote(capture.url, _URI_PUNCTUATION) if capture.url else capture.record_id
