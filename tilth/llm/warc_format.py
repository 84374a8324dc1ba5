"""Encode and decode compressed web archives (WARC 1.1, ISO 28500), with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 14
_INFLATE_BYTES = 1 << 20
_HEADER_BYTES = 1 << 24
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


@dataclass(frozen=True)
class Record:
    """A WARC record parsed from one gzip member.

    Attributes:
        offset: The byte offset of the member in the compressed file.
        fields: The WARC header fields, with lowercase names.
        http: The HTTP header fields, with lowercase names, if the record contains an HTTP message.
        payload: The content after the headers, or None if the member could not be parsed.
        problem: The parsing or validation error, if any.
    """

    offset: int
    fields: dict[str, str] = field(default_factory=dict)
    http: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    problem: str | None = None


def compute_digest(content: bytes) -> str:
    """Compute the conventional WARC digest: Base32-encoded SHA-1 with an algorithm prefix."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def encode_record(fields: Mapping[str, object], block: bytes, level: int = 6) -> bytes:
    """Encode a record as a gzip member, adding the block's digest and length and omitting fields that are None."""
    fields = {
        **fields,
        "WARC-Block-Digest": compute_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    return (
        compressor.compress(_BLANK_LINE.join(["\r\n".join(lines).encode(), block, b""]))
        + compressor.flush()
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records sequentially from a seekable stream, holding only one in memory at a time.

    Each contiguous malformed region yields a single record with ``problem`` set, and reading resumes at the next
    valid member. Errors from the underlying stream are propagated.
    """
    reader = _GzipMemberReader(stream)
    in_corrupt_region = False
    while (offset := reader.next_offset()) is not None:
        try:
            fields, block = _split_record(reader.inflate())
        except (ValueError, zlib.error) as error:
            if not in_corrupt_region:
                yield Record(
                    offset,
                    problem=(
                        "damaged gzip member"
                        if isinstance(error, zlib.error)
                        else str(error)
                    ),
                )
            in_corrupt_region = True
            reader.skip_to_member_after(offset)
        else:
            in_corrupt_region = False
            yield _verify_record(offset, fields, block)


class _GzipMemberReader:
    """A cursor over concatenated gzip members."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._pending = b""

    def next_offset(self) -> int | None:
        self._pending = self._pending or self._stream.read(_READ_BYTES)
        return self._stream.tell() - len(self._pending) if self._pending else None

    def inflate(self) -> Iterator[bytes]:
        """Decompress the current member, yielding chunks of bounded size."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        while not decompressor.eof:
            compressed = self._pending or self._stream.read(_READ_BYTES)
            chunk = decompressor.decompress(compressed, _INFLATE_BYTES)
            if not compressed and not chunk:
                raise ValueError("truncated gzip member")
            self._pending = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            yield chunk

    def skip_to_member_after(self, offset: int) -> None:
        self._stream.seek(offset + 1)
        window = b""
        while _GZIP_MAGIC not in window and (chunk := self._stream.read(_READ_BYTES)):
            window = window[1 - len(_GZIP_MAGIC) :] + chunk
        self._pending = b"".join(window.partition(_GZIP_MAGIC)[1:])


def _split_record(chunks: Iterator[bytes]) -> tuple[dict[str, str], bytes]:
    """Split a member into header fields and block. Content-Length alone delimits the block; nothing past it is kept."""
    content = bytearray()
    for chunk in chunks:
        content += chunk
        if _BLANK_LINE in content or len(content) > _HEADER_BYTES:
            break
    header, separator, content = content.partition(_BLANK_LINE)
    fields = _parse_fields(header)
    if not (
        separator
        and header.startswith(b"WARC/")
        and fields.get("content-length", "").isdecimal()
    ):
        raise ValueError("no WARC header")

    length = int(fields["content-length"])
    for chunk in chunks:
        content += chunk
        if len(content) > length + len(_BLANK_LINE):
            break
    if content[length:] != _BLANK_LINE:
        raise ValueError("wrong Content-Length")
    return fields, bytes(memoryview(content)[:length])


def _parse_fields(header: bytes | bytearray) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _verify_record(offset: int, fields: dict[str, str], block: bytes) -> Record:
    http_headers, payload, problem = {}, block, None
    if fields.get("content-type", "").startswith("application/http"):
        header, _, payload = block.partition(_BLANK_LINE)
        http_headers = _parse_fields(header)
    # Revisit and truncated records do not contain the full payload, so their payload digest cannot be verified.
    has_full_payload = (
        fields.get("warc-type") != "revisit" and "warc-truncated" not in fields
    )
    if not _digest_matches(fields.get("warc-block-digest"), block):
        problem = "wrong block digest"
    elif has_full_payload and not _digest_matches(
        fields.get("warc-payload-digest"), payload
    ):
        problem = "wrong payload digest"
    return Record(offset, fields, http_headers, payload, problem)


def _digest_matches(declared: str | None, content: bytes) -> bool:
    """Return whether the declared digest (Base32 or hex) is absent or matches. Unknown algorithms never match."""
    if declared is None:
        return True
    algorithm, _, value = declared.lower().replace("-", "").partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return False
    actual = hashlib.new(algorithm, content).digest()
    return value.rstrip("=") in (
        base64.b32encode(actual).decode().lower().rstrip("="),
        actual.hex(),
    )
