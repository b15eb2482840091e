"""Encode and parse WARC records (ISO 28500) and the HTTP messages they contain (RFC 9112)."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

_LINE_END, _HEAD_END = b"\r\n", b"\r\n\r\n"
_VERSION_PREFIX = b"WARC/1."
_GZIP_MAGIC, _GZIP_FRAMING = b"\x1f\x8b\x08", 31
_INFLATE_CHUNK_BYTES = 16 * 1024
_CHUNK_HEADER_PATTERN = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")

# Decompressing a truncated gzip member can overrun into later members. Recovery rescans this far back for them.
_LOOKBACK_BYTES = 4 * 1024 * 1024

# Spark cannot hold a larger value, so longer blocks are reported as corrupt.
_MAX_BLOCK_BYTES = 2**31 - 1

# An empty gzip member, which readers skip.
EMPTY_GZIP_MEMBER = zlib.compress(b"", 1, _GZIP_FRAMING)


class Record(NamedTuple):
    """A WARC record's header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes


def sha1_base32(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest commonly used in WARC, without the algorithm prefix."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def encode_record(
    fields: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Encode a record as a standalone gzip member, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return zlib.compress(
        header + _HEAD_END + block + _HEAD_END, compression_level, _GZIP_FRAMING
    )


def _parse_fields(header: bytes) -> dict[str, str]:
    unfolded = (
        header.replace(b"\r\n ", b" ").replace(b"\r\n\t", b" ").decode(errors="replace")
    )
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip(" \t") for name, _, value in pairs}


class _BufferedStream:
    """A buffered reader over byte chunks. ``ahead`` is the lookahead buffer of bytes not yet consumed."""

    def __init__(self, chunks: Iterable[bytes]) -> None:
        self._pieces = iter(chunks)
        self.ahead = bytearray()

    def has(self, size: int) -> bool:
        """Return whether at least ``size`` bytes remain, filling the buffer as needed."""
        while (
            len(self.ahead) < size and (chunk := next(self._pieces, None)) is not None
        ):
            self.ahead += chunk
        return len(self.ahead) >= size

    def has_at(self, marker: bytes, position: int = 0) -> bool:
        return self.has(position + len(marker)) and self.ahead.startswith(
            marker, position
        )

    def find(self, marker: bytes) -> int:
        search_start = 0
        while (index := self.ahead.find(marker, search_start)) < 0:
            search_start = max(0, len(self.ahead) - len(marker))
            if not self.has(len(self.ahead) + 1):
                break
        return index

    def skip(self, size: int) -> None:
        del self.ahead[:size]

    def skip_to_next(self, marker: bytes) -> None:
        """Consume at least one byte, then advance to the next marker or the end of the stream."""
        self.skip(1)
        while self.has(len(marker)) and marker not in self.ahead:
            self.skip(len(self.ahead) - len(marker) + 1)
        self.skip(self.ahead.find(marker) if marker in self.ahead else len(self.ahead))


def _inflate_member(stream: _BufferedStream) -> Iterator[bytes]:
    """Decompress the gzip member at the start of the stream. Corrupt data raises ``zlib.error``."""
    decompressor = zlib.decompressobj(_GZIP_FRAMING)
    position = 0
    while not decompressor.eof:
        if position > _LOOKBACK_BYTES:
            stream.skip(position - _LOOKBACK_BYTES)
            position = _LOOKBACK_BYTES
        if not stream.has(position + 1):
            raise zlib.error("The file ends inside a member")
        chunk = stream.ahead[position : position + _INFLATE_CHUNK_BYTES]
        position += len(chunk)
        yield decompressor.decompress(chunk)
    stream.skip(position - len(decompressor.unused_data))


def _split_records(stream: _BufferedStream) -> Iterator[Record | None]:
    while stream.has(1):
        header_end = stream.find(_HEAD_END) if stream.has_at(_VERSION_PREFIX) else -1
        fields = _parse_fields(stream.ahead[:header_end]) if header_end > 0 else {}
        length = parse_int64(fields.get("content-length"))
        block_start = header_end + len(_HEAD_END)
        if (
            length is not None
            and 0 <= length <= _MAX_BLOCK_BYTES
            and stream.has_at(_HEAD_END, block_start + length)
        ):
            yield Record(
                fields, bytes(stream.ahead[block_start : block_start + length])
            )
            stream.skip(block_start + length + len(_HEAD_END))
        else:
            yield None
            stream.skip_to_next(_VERSION_PREFIX)


def _read_member_records(stream: _BufferedStream) -> Iterator[Record | None]:
    """Yield the records of one gzip member, buffering each until the next is parsed or the checksum passes."""
    pending = []
    try:
        for record in _split_records(_BufferedStream(_inflate_member(stream))):
            if record:
                yield from pending
                pending.clear()
            pending.append(record)
    except zlib.error:
        pending = [None]
        stream.skip_to_next(_GZIP_MAGIC)
    yield from pending


def read_records(chunks: Iterable[bytes]) -> Iterator[Record | None]:
    """Yield the records of an uncompressed or gzipped file, given as arbitrarily split byte chunks.

    Memory usage scales with record size, not file size. Corrupt data yields None, and parsing
    resumes after it.
    """
    stream = _BufferedStream(chunks)
    if stream.has_at(_VERSION_PREFIX):
        yield from _split_records(stream)
    while stream.has(1):
        yield from _read_member_records(stream)


def parse_int64(text: str | None) -> int | None:
    """Parse a field value as a signed 64-bit integer, returning None if it is invalid or out of range."""
    number = int(text) if text and re.fullmatch(r"-?[0-9]{1,19}", text) else None
    return number if number is not None and -(2**63) <= number < 2**63 else None


def encode_chunks(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload using HTTP chunked transfer encoding."""
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def decode_chunks(body: bytes) -> bytes | None:
    """Decode a chunked body, returning None if it is malformed. Chunk extensions and trailers are ignored."""
    chunks, position = [], 0
    while header := _CHUNK_HEADER_PATTERN.match(body, position):
        end = header.end() + int(header[1], 16)
        if end == header.end():
            return b"".join(chunks)
        if not body.startswith(_LINE_END, end):
            break
        chunks.append(body[header.end() : end])
        position = end + len(_LINE_END)
    return None


def extract_http_payload(message: bytes) -> bytes | None:
    """Return an HTTP message's body with any chunked encoding removed, or None if the message is malformed."""
    header, separator, body = message.partition(_HEAD_END)
    if not separator:
        return None
    is_chunked = (
        _parse_fields(header).get("transfer-encoding", "").lower().endswith("chunked")
    )
    return decode_chunks(body) if is_chunked else body
