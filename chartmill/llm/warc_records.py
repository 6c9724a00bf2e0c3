"""Serialize and parse individual WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from urllib.parse import quote

import pyarrow as pa

LINE_END = b"\r\n"
BLANK_LINE = 2 * LINE_END
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_no": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "date": pa.string(),
        "target_uri": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "http_head": pa.string(),
        "fields": pa.list_(pa.struct({"name": pa.string(), "value": pa.string()})),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)

_GZIP_WBITS_OFFSET = 16
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")
_HOST_AND_PATH = re.compile(r"(?:[^:/?#]+://(?:[^/?#@]*@)?([^/?#]*))?([^#]*)")
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")
_VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r\n")
_BASE32_SHA1 = re.compile(r"sha1:([A-Z2-7]{32})")


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _record_id(capture_key: str, role: str) -> str:
    """Derive a deterministic version 8 UUID (RFC 9562) from the capture key and the record's role."""
    digest = hashlib.sha256(f"{capture_key} {role}".encode()).hexdigest()
    return f"<urn:uuid:{digest[:8]}-{digest[8:12]}-8{digest[13:16]}-8{digest[17:20]}-{digest[20:32]}>"


def _target_uri(url: str | None) -> str:
    return _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url or "about:blank")


def _build_gzip_record(
    headers: Mapping[str, str], block: bytes, compression_level: int
) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    header_bytes = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}".encode()
    # Setting up the full window and tables would take longer than compressing a short record.
    window_bits, memory_level = (9, 3) if len(block) < 256 else (15, 8)
    compressor = zlib.compressobj(
        compression_level, zlib.DEFLATED, _GZIP_WBITS_OFFSET + window_bits, memory_level
    )
    return (
        compressor.compress(BLANK_LINE.join((header_bytes, block, b"")))
        + compressor.flush()
    )


def serialize_capture(page: Mapping, date: str, compression_level: int) -> bytes:
    """Serialize a page as response (or revisit), request and metadata records, each in its own gzip member.

    ``page`` must contain ``capture`` (the capture key), ``page_id``, ``url``, ``payload``, a hexadecimal ``sha1``
    and ``original``, which holds the original page's ``capture`` and ``url`` for a revisit and is None otherwise.
    """
    uri = _target_uri(page["url"])
    payload = page["payload"]
    original = page["original"]
    response_id = _record_id(page["capture"], "response")

    def build_headers(kind: str, record_id: str, mime_type: str) -> dict[str, str]:
        names = (
            "WARC-Type",
            "WARC-Record-ID",
            "WARC-Date",
            "WARC-Target-URI",
            "Content-Type",
        )
        return dict(zip(names, (kind, record_id, date, uri, mime_type), strict=True))

    def build_companion_record(kind: str, mime_type: str, block: str) -> bytes:
        headers = build_headers(kind, _record_id(page["capture"], kind), mime_type) | {
            "WARC-Concurrent-To": response_id
        }
        return _build_gzip_record(headers, block.encode(), compression_level)

    headers = build_headers(
        "revisit" if original else "response",
        response_id,
        "application/http; msgtype=response",
    )
    headers["WARC-Payload-Digest"] = f"sha1:{_base32(bytes.fromhex(page['sha1']))}"
    if original:
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(original["capture"], "response")
        headers["WARC-Refers-To-Target-URI"] = _target_uri(original["url"])
        headers["WARC-Refers-To-Date"] = date
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    host, path = _HOST_AND_PATH.match(uri).groups("")
    request = f"GET /{path.removeprefix('/')} HTTP/1.1\r\nHost: {host}\r\n\r\n"
    metadata = "" if page["page_id"] is None else f"page-id: {page['page_id']}\r\n"
    return (
        _build_gzip_record(
            headers,
            http_head.encode() + (b"" if original else payload),
            compression_level,
        )
        + build_companion_record(
            "request", "application/http; msgtype=request", request
        )
        + build_companion_record("metadata", "application/warc-fields", metadata)
    )


def _fields(data: bytes) -> list[tuple[str, str]]:
    lines = (
        line.partition(":")
        for line in _HEADER_CONTINUATION.sub(" ", data.decode(errors="replace")).split(
            "\n"
        )
    )
    return [(name.lower(), value.strip()) for name, colon, value in lines if colon]


def _read_block(chunks: Iterator[bytes], length: int) -> bytes:
    """Reassemble a block that was split on blank lines, joining chunks until they reach the declared length.

    A trailing CRLF is restored, because splitting consumes it as the first half of the following delimiter.
    """
    parts = []
    size = -len(BLANK_LINE)
    length_without_crlf = length - len(LINE_END)
    while size < length_without_crlf and (chunk := next(chunks, None)) is not None:
        parts.append(chunk)
        size += len(BLANK_LINE) + len(chunk)
    return BLANK_LINE.join(parts) + (LINE_END if size == length_without_crlf else b"")


def _content(headers: Mapping[str, str], block: bytes, with_payload: bool) -> dict:
    content_type = headers.get("content-type", "").lower()
    if content_type.startswith("application/warc-fields"):
        return {"fields": _fields(block)}
    content, payload = {}, block
    if content_type.startswith("application/http"):
        http_head, _, payload = block.partition(BLANK_LINE)
        content["http_head"] = http_head.decode(errors="replace")
    declared_digest = _BASE32_SHA1.fullmatch(headers.get("warc-payload-digest", ""))
    if headers.get("warc-type") == "revisit":
        return content | {"payload_digest": declared_digest and declared_digest[1]}
    if payload or headers.get("warc-type") != "request":
        digest = _base32(hashlib.sha1(payload, usedforsecurity=False).digest())
        content |= {"payload_bytes": len(payload), "payload_digest": digest}
        if with_payload:
            content["payload"] = payload
        if declared_digest and declared_digest[1] != digest:
            content["problem"] = "digest_mismatch"
    return content


def parse_records(chunks: Iterator[bytes], with_payloads: bool) -> Iterator[dict]:
    """Parse one archive, given as chunks split on blank lines, into ``RECORD_SCHEMA`` rows.

    Only ``Content-Length`` determines where a block ends, so a payload may itself look like WARC. Malformed data is
    reported in ``problem``, and parsing resumes at the next version line.
    """
    is_resyncing = False
    for chunk in chunks:
        version_match = _VERSION_LINE.search(chunk)
        if (
            chunk[: version_match.start() if version_match else None].strip()
            and not is_resyncing
        ):
            is_resyncing = True
            yield {"problem": "not_a_record"}
        if not version_match:
            continue
        fields = _fields(chunk[version_match.end() :])
        headers = dict(fields)
        record = {
            "record_id": headers.get("warc-record-id"),
            "record_type": headers.get("warc-type"),
            "date": headers.get("warc-date"),
            "target_uri": headers.get("warc-target-uri"),
            "concurrent_to": [
                value for name, value in fields if name == "warc-concurrent-to"
            ],
            "refers_to": headers.get("warc-refers-to"),
        }
        declared_length = headers.get("content-length", "")
        length = (
            int(declared_length)
            if declared_length.isdecimal() and len(declared_length) < 19
            else None
        )
        is_resyncing = (
            length is None or len(block := _read_block(chunks, length)) != length
        )
        yield record | (
            {"problem": "wrong_length"}
            if is_resyncing
            else _content(headers, block, with_payloads)
        )
