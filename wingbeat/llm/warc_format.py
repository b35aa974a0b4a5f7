"""Serialize and parse individual WARC 1.1 (ISO 28500) records."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r\n")
_LINE_BREAK = re.compile(r"\r?\n")
_LINE_CONTINUATION = re.compile(r"\r?\n[ \t]+")


class Record(NamedTuple):
    """A parsed record: header fields by lowercase name, content block and completeness flag."""

    fields: dict[str, list[str]]
    block: bytes
    complete: bool

    def field(self, name: str) -> str | None:
        """Return the first value of a header field, or None if it is missing."""
        return self.fields.get(name, [None])[0]


def base32_sha1(data: bytes) -> str:
    """Return the SHA-1 digest in Base32, the encoding used in WARC archives."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_fields(fields: Mapping[str, object]) -> bytes:
    """Serialize fields as ``name: value`` lines, skipping None values."""
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return "".join(lines).encode()


def parse_fields(lines: bytes) -> dict[str, list[str]]:
    """Parse field lines into lists of values by lowercase name, joining continuation lines."""
    fields: dict[str, list[str]] = {}
    for line in _LINE_BREAK.split(
        _LINE_CONTINUATION.sub(" ", lines.decode(errors="replace"))
    ):
        name, colon, value = line.partition(":")
        if colon:
            fields.setdefault(name.strip().lower(), []).append(value.strip(" \t"))
    return fields


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding its block's length and digest to the header."""
    integrity_fields = {
        "WARC-Block-Digest": f"sha1:{base32_sha1(block)}",
        "Content-Length": len(block),
    }
    return (
        b"WARC/1.1\r\n"
        + format_fields({**fields, **integrity_fields})
        + b"\r\n"
        + block
        + BLANK_LINE
    )


def parse_records(paragraphs: Iterable[bytes]) -> Iterator[Record]:
    """Parse a file that was split on ``BLANK_LINE``, holding one record in memory at a time.

    A block is read by its declared length, so it may itself contain blank lines or whole records.
    Bytes outside any record are skipped up to the next version line.
    """
    chunks = (paragraph + BLANK_LINE for paragraph in paragraphs)
    remainder = b""
    while header := remainder or next(chunks, b""):
        version = _VERSION_LINE.search(header)
        remainder = b""
        if version is None:
            continue
        fields = parse_fields(header[version.end() :])
        declared_length = fields.get("content-length", [""])[0]
        if not declared_length.isdecimal():
            yield Record(fields, b"", False)
            continue
        length, data = int(declared_length), bytearray()
        while len(data) < length + len(BLANK_LINE) and (chunk := next(chunks, b"")):
            data += chunk
        remainder = bytes(data[length:])
        yield Record(fields, bytes(data[:length]), remainder.startswith(BLANK_LINE))
