"""Serialise and parse WARC 1.1 records (ISO 28500) and chunked HTTP bodies (RFC 9112)."""

from __future__ import annotations

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping

from bellwether.runtime import register_module_by_value

register_module_by_value(__name__)

_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_CHUNKED_HEADER_PATTERN = re.compile(
    rb"^transfer-encoding:[^\r\n]*\bchunked[ \t]*\r?$", re.IGNORECASE | re.MULTILINE
)
_READ_BYTES = 2**20


class FormatError(ValueError):
    """Raised when a WARC archive or HTTP message is malformed."""


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in (*chunks, b""))


def extract_http_payload(message: bytes) -> bytes:
    """Return the body of an HTTP message with any chunk framing and trailers removed."""
    headers, separator, body = message.partition(b"\r\n\r\n")
    if not separator:
        raise FormatError("The HTTP header does not end.")
    if not _CHUNKED_HEADER_PATTERN.search(headers):
        return body
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(body, offset):
        start = size_match.end()
        size = int(size_match[1], 16)
        if not size:
            return b"".join(chunks)
        if body[start + size : start + size + 2] != b"\r\n":
            break
        chunks.append(body[start : start + size])
        offset = start + size + 2
    raise FormatError("A chunk is broken or the last one is missing.")


def segments(
    headers: Mapping[str, object], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Yield one serialised record, or a first segment and continuations if the block exceeds ``segment_bytes``.

    Headers whose value is ``None`` are omitted.
    """
    if len(block) <= segment_bytes:
        yield _serialise_record(headers, block)
        return
    yield _serialise_record(
        {**headers, "WARC-Segment-Number": 1}, block[:segment_bytes]
    )
    origin_id = headers["WARC-Record-ID"]
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<{uuid.uuid3(uuid.NAMESPACE_URL, f'{origin_id}#{segment_number}').urn}>",
            "WARC-Date": headers["WARC-Date"],
            "WARC-Target-URI": headers["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield _serialise_record(
            continuation_headers, block[start : start + segment_bytes]
        )


def iter_records(archive: io.BufferedReader) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(headers, block)`` for each record in a plain or gzipped archive, with lowercase header names.

    Only one record is held in memory at a time. Storage errors do not indicate corruption and propagate unchanged.
    """
    stream = gzip.open(archive) if archive.peek(2).startswith(b"\x1f\x8b") else archive
    try:
        while line := stream.readline():
            if line.startswith(b"WARC/"):
                headers = _read_headers(stream)
                yield headers, _read_block(stream, int(headers["content-length"]))
            elif line.strip():
                raise FormatError("A record does not start with its version.")
    except (EOFError, KeyError, ValueError, gzip.BadGzipFile, zlib.error) as error:
        raise FormatError(f"The archive is damaged: {error}") from error


def _serialise_record(headers: Mapping[str, object], block: bytes) -> bytes:
    fields = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{fields}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def _read_headers(stream: io.BufferedIOBase) -> dict[str, str]:
    headers, name = {}, ""
    while (line := stream.readline().decode(errors="replace")) not in ("\r\n", "\n"):
        if not line:
            raise EOFError("a header is cut off")
        if line[0] in " \t":
            headers[name] = f"{headers[name]} {line.strip()}".lstrip()
        else:
            name, value = line.split(":", 1)
            name = name.lower()
            headers[name] = value.strip()
    return headers


def _read_block(stream: io.BufferedIOBase, size: int) -> bytes:
    """Read ``size`` bytes incrementally, so a corrupt declared size cannot trigger a huge upfront allocation."""
    block = bytearray()
    while len(block) < size and (
        chunk := stream.read(min(size - len(block), _READ_BYTES))
    ):
        block += chunk
    if len(block) != size:
        raise EOFError("a block is cut off")
    return bytes(block)
