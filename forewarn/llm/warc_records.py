"""Serialize and parse individual WARC records, and read the gzip members that contain them."""

import base64
import hashlib
import json
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

RESPONSE, REVISIT = "response", "revisit"
GZIP_WBITS = 16 + zlib.MAX_WBITS
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"
_CHUNK_BYTES = 1 << 15


def format_record(page: dict, warc_date: str) -> bytes:
    """Serialize a page (`page_id`, `url`, `payload`, `digest` and, for a revisit, `refers_to`) as a WARC record.

    Extension headers store the page IDs, plus the JSON-encoded URL if it is null or had to be escaped.
    """
    is_revisit = page["refers_to"] is not None
    url = page["url"]
    payload = page["payload"]
    http_headers = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block = http_headers if is_revisit else http_headers + payload
    target_uri = quote(url or "about:blank", safe="%/:?#[]@!$&'()*+,;=")
    headers = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _record_id(page["refers_to"], page["digest"]) if is_revisit else None
        ),
        "Page-ID": page["page_id"],
        "Refers-To-Page-ID": page["refers_to"],
        "Page-URL": None if url == target_uri else json.dumps(url),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_headers("WARC/1.1", headers) + block + _BLANK_LINE


def parse_record(record: bytes) -> dict:
    """Parse a WARC record of any type into a dict of the index's metadata columns plus `payload`.

    The payload is the raw body for an HTTP message and the whole content block otherwise. The digest is the declared
    SHA-1 in hex, or is computed from the payload if none is declared. A digest mismatch raises `ValueError`, unless
    the payload is truncated or chunked, because crawlers differ in what they hash in those cases.
    """
    headers, body = _parse_headers(record)
    length = int(headers.get("content-length", -1))
    if (
        not record.startswith(b"WARC/")
        or not 0 <= length <= len(body)
        or body[length:].strip()
    ):
        raise ValueError("a gzip member must hold exactly one WARC record")
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    http_headers, payload = (
        _parse_headers(body[:length]) if is_http else ({}, body[:length])
    )
    digest = _normalize_sha1(headers.get("warc-payload-digest", ""))
    size = len(payload)
    if headers["warc-type"] == REVISIT:
        payload, size = None, (
            int(declared)
            if (declared := http_headers.get("content-length", "")).isdecimal()
            else None
        )
    elif digest is None:
        digest = hashlib.sha1(payload).hexdigest()
    elif not (
        "warc-truncated" in headers
        or "transfer-encoding" in http_headers
        or hashlib.sha1(payload).hexdigest() == digest
    ):
        raise ValueError(
            f"the payload of record {headers['warc-record-id']} does not match its digest"
        )
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("page-id", "refers-to-page-id")
    )
    target_uri = headers.get("warc-target-uri", "").strip("<>") or None
    return {
        "page_id": page_id,
        "url": json.loads(headers["page-url"]) if "page-url" in headers else target_uri,
        "record_type": headers["warc-type"],
        "refers_to": refers_to,
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def iter_gzip_members(
    archive: BinaryIO, max_bytes: int
) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed contents of each gzip member.

    Raises `ValueError` if a member is truncated or decompresses to more than `max_bytes`.
    """
    offset, chunk = 0, b""
    while chunk := chunk or archive.read(_CHUNK_BYTES):
        decompressor = zlib.decompressobj(GZIP_WBITS)
        contents = bytearray()
        length = 0
        while not decompressor.eof:
            if not (chunk := chunk or archive.read(_CHUNK_BYTES)):
                raise ValueError(f"the record at offset {offset} is cut short")
            contents += decompressor.decompress(chunk)
            if len(contents) > max_bytes:
                raise ValueError(
                    f"the record at offset {offset} has over {max_bytes} bytes"
                )
            length = length + len(chunk) - len(decompressor.unused_data)
            chunk = decompressor.unused_data
        yield offset, length, bytes(contents)
        offset += length


def _format_headers(start_line: str, headers: dict) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    head, *body = re.split(rb"\r?\n\r?\n", message, maxsplit=1)
    pairs = (
        line.partition(":") for line in head.decode(errors="replace").split("\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in pairs}, b"".join(body)


def _normalize_sha1(digest: str) -> str | None:
    """Normalize a hex or Base32 SHA-1 digest to lowercase hex. Return None if it is not a SHA-1."""
    if match := re.fullmatch(
        "sha-?1:(?:([0-9a-f]{40})|([a-z2-7]{32}))", digest.lower()
    ):
        return match[1] or base64.b32decode(match[2], casefold=True).hex()
    return None


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{page_id}/{digest}').urn}>"
