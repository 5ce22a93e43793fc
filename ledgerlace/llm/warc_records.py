"""Parse and serialize WARC records (ISO 28500), uncompressed or as one gzip member per record."""

import gzip
import io
import re
import zlib
from collections.abc import Mapping
from typing import BinaryIO, NamedTuple

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"
MAX_HEADER_BYTES = 16 * 1024**2
# Real headers have a few dozen lines. Without a limit, every magic byte match in a payload of lines
# like "a: WARC/1.1" would trigger a scan to the end of the payload.
MAX_HEADER_LINES = 256

_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_HEADER_FIELD_PATTERN = re.compile(rb"([!#-'*+.0-9A-Z^-z|~-]+):(.*)\r\n")
_INFLATE_BYTES = 16 * 1024


class WarcRecord(NamedTuple):
    """A record's header fields, keyed by lower-case name, and its content block."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP header removed."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(BLANK_LINE)[2] if is_http else self.block


def format_record(
    fields: Mapping[str, object], block: bytes, compressed: bool
) -> bytes:
    """Serialize a record, omitting fields whose value is None."""
    header = {**fields, "Content-Length": len(block)}
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in header.items() if value is not None),
    ]
    record = b"".join(["\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE])
    return gzip.compress(record, compresslevel=1, mtime=0) if compressed else record


def find_record_end(
    file: BinaryIO, offset: int, size: int, compressed: bool
) -> int | None:
    """Return the end offset of the record at ``offset``, or None if no complete record starts there."""
    file.seek(offset)
    if compressed:
        member = _inflate(file)
        is_record = member and find_record_end(
            io.BytesIO(member), 0, len(member), False
        ) == len(member)
        return file.tell() if is_record else None
    fields = _read_header(file)
    if (
        fields is None
        or (end := file.tell() + int(fields["content-length"]) + len(BLANK_LINE)) > size
    ):
        return None
    file.seek(end - len(BLANK_LINE))
    return end if file.read(len(BLANK_LINE)) == BLANK_LINE else None


def read_record(file: BinaryIO, compressed: bool) -> WarcRecord:
    """Read the record at the current position and advance past it. The record must be valid."""
    if compressed:
        return read_record(io.BytesIO(_inflate(file)), False)
    fields = _read_header(file)
    block = file.read(int(fields["content-length"]))
    file.read(len(BLANK_LINE))
    return WarcRecord(fields, block)


def _read_header(file: BinaryIO) -> dict[str, str] | None:
    """Parse fields up to the blank line. Return None if malformed or missing a valid Content-Length."""
    if file.read(len(_VERSION_LINES[0])) not in _VERSION_LINES:
        return None
    fields, name = {}, None
    for _ in range(MAX_HEADER_LINES):
        if (line := file.readline(MAX_HEADER_BYTES)) == b"\r\n":
            return (
                fields
                if re.fullmatch("[0-9]{1,18}", fields.get("content-length", ""))
                else None
            )
        if match := _HEADER_FIELD_PATTERN.fullmatch(line):
            name = match[1].decode().lower()
            fields[name] = match[2].strip().decode(errors="replace")
        elif name and line.startswith((b" ", b"\t")):
            fields[name] += " " + line.strip().decode(errors="replace")
        else:
            break
    return None


def _inflate(file: BinaryIO) -> bytes | None:
    """Decompress the gzip member at the current position and advance past it. Return None if corrupt."""
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    chunks = []
    try:
        while not decompressor.eof and (data := file.read(_INFLATE_BYTES)):
            chunks.append(decompressor.decompress(data))
    except zlib.error:
        return None
    file.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    return b"".join(chunks) if decompressor.eof else None
