"""Read and write individual WARC records (ISO 28500) and parse the HTTP responses they contain."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

Headers = list[tuple[str, str]]

# Payloads that decompress beyond this size are reported as malformed, to protect worker memory.
MAX_PAYLOAD_BYTES = 2**28

_HEADER_END = re.compile(rb"\r?\n\r?\n")
_LINE_END = re.compile(r"\r?\n(?![ \t])")
_HEADER_FOLD = re.compile(r"[\r\n]+[ \t]*")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_CHARSET_SNIFF_BYTES = 1024


class MalformedRecord(ValueError):
    """Raised when a WARC record or its HTTP response cannot be parsed or decoded."""


@dataclass(frozen=True)
class Message:
    """A WARC record or HTTP response, consisting of a start line, headers and a body."""

    first_line: str
    headers: Headers
    body: bytes

    @classmethod
    def parse(cls, data: bytes, protocol: str) -> Message:
        """Parse a message whose first line starts with `protocol`, preserving duplicate headers."""
        header_end = _HEADER_END.search(data)
        if not header_end or not data.startswith(f"{protocol}/".encode()):
            raise MalformedRecord(f"no {protocol} header")
        first_line, *lines = _LINE_END.split(
            data[: header_end.start()].decode(errors="replace")
        )
        fields = (line.partition(":") for line in lines)
        headers = [
            (name.strip(), _HEADER_FOLD.sub(" ", value).strip())
            for name, _, value in fields
        ]
        return cls(first_line, headers, data[header_end.end() :])

    def get(self, name: str) -> str | None:
        """Return the value of the first header matching `name` (case-insensitive), or None."""
        name = name.lower()
        return next((value for key, value in self.headers if key.lower() == name), None)


def digest(data: bytes) -> str:
    """Return the digest of `data` in the `sha1:<base32>` format conventionally used by crawlers."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def verify_digest(declared_digest: str | None, data: bytes) -> bool | None:
    """Return whether a base32 or hex digest matches `data`, or None if it cannot be verified."""
    algorithm, _, expected = (declared_digest or "").lower().partition(":")
    algorithm = algorithm.replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    actual_base32 = base64.b32encode(actual).decode().lower().rstrip("=")
    return expected.rstrip("=") in (actual_base32, actual.hex())


def _content_length(record: Message) -> int:
    length = record.get("Content-Length") or ""
    if not re.fullmatch("[0-9]{1,18}", length):
        raise MalformedRecord("no content length")
    return int(length)


def parse_record(data: bytes) -> Message:
    """Parse a WARC record into a `Message` whose body is the content block."""
    record = Message.parse(data, "WARC")
    length = _content_length(record)
    if len(record.body) < length:
        raise MalformedRecord("block is cut off")
    return Message(record.first_line, record.headers, record.body[:length])


def write_record(headers: dict[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, setting `Content-Length` and omitting headers without a value."""
    all_headers = {**headers, "Content-Length": str(len(block))}
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in all_headers.items() if value
    )
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def split_records(archive: BinaryIO) -> Iterator[bytes]:
    """Yield records from an uncompressed stream, resuming at the next record after a corrupt one."""
    for line in archive:
        if not line.startswith(b"WARC/"):
            continue
        header_lines = [line]
        while header_lines[-1].strip(b"\r\n"):
            header_lines.append(archive.readline())
        try:
            length = _content_length(Message.parse(b"".join(header_lines), "WARC"))
        except MalformedRecord:
            length = 0
        yield b"".join([*header_lines, archive.read(min(length, 2**31)), b"\r\n\r\n"])


def _decode_chunked(body: bytes) -> bytes:
    stream, chunks = io.BytesIO(body), []
    while size_match := re.match(
        rb"[0-9A-Fa-f]{1,8}(?=\s*(?:;|\n))", stream.readline()
    ):
        if not int(size_match[0], 16):
            return b"".join(chunks)
        chunks.append(stream.read(int(size_match[0], 16)))
        stream.readline()
    # Some crawlers store the decoded body but keep the original Transfer-Encoding header.
    return b"".join(chunks) if chunks else body


def payload(response: Message) -> bytes:
    """Return the body with transfer encoding removed, which is what the payload digest covers."""
    is_chunked = "chunked" in (response.get("Transfer-Encoding") or "").lower()
    return _decode_chunked(response.body) if is_chunked else response.body


def _decompress(data: bytes, encoding: str) -> bytes:
    if encoding in ("", "identity") or not data:
        return data
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise MalformedRecord(f"unknown content coding {encoding}")
    # Auto-detect a zlib or gzip header, then fall back to raw deflate.
    for window_bits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(window_bits)
        try:
            content = decompressor.decompress(data, MAX_PAYLOAD_BYTES)
        except zlib.error:
            continue
        if decompressor.unconsumed_tail:
            raise MalformedRecord("payload is too large once decompressed")
        if content or decompressor.eof:
            return content
    raise MalformedRecord("payload cannot be decompressed")


def decode_payload(response: Message) -> str:
    """Decode the payload with the charset declared in its header or leading bytes, or as UTF-8."""
    content = _decompress(
        payload(response), (response.get("Content-Encoding") or "").lower()
    )
    declarations = f"{response.get('Content-Type')} {content[:_CHARSET_SNIFF_BYTES].decode('latin-1')}"
    charset_match = _CHARSET.search(declarations)
    try:
        text = content.decode(
            charset_match[1] if charset_match else "utf-8", errors="replace"
        )
    except (LookupError, ValueError):
        text = content.decode(errors="replace")
    return text.removeprefix("\N{BYTE ORDER MARK}")
