"""Reader for the legacy ARC web archive format, versions 1 and 2."""

import re
from collections.abc import Generator
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO

# Header fields by ARC version. Real files have spaces in URLs and content types, so matching is
# anchored on the date and the end of the line. The atomic group tries only the first date, which
# keeps matching linear on malformed lines that contain many numbers.
_LEADING_FIELDS = (
    rb"(?>(?P<url>.+?) (?P<address>\S+) (?P<date>\d{8,14}) )(?P<content_type>.*)"
)
_V2_FIELDS = rb" (?P<status>\S+) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>\S+) (?P<file>\S+)"
_LENGTH_FIELD = rb" (?P<length>\d{1,18})\r?\n"
_HEADER_PATTERNS = {
    1: re.compile(_LEADING_FIELDS + _LENGTH_FIELD),
    2: re.compile(_LEADING_FIELDS + _V2_FIELDS + _LENGTH_FIELD),
}

_FILEDESC_PREFIX = b"filedesc://"
_MAX_LINE_BYTES = 2**20
_CHUNK_BYTES = 2**24


@dataclass(frozen=True)
class ArcRecord:
    """An ARC record starting at byte `offset` of the decompressed file."""

    offset: int
    version: int
    fields: dict[str, bytes]
    block: bytes

    @property
    def is_description(self) -> bool:
        """Whether this is the version block that describes the file."""
        return self.fields["url"].startswith(_FILEDESC_PREFIX)

    @property
    def is_truncated(self) -> bool:
        """Whether the content block is shorter than its declared length."""
        return len(self.block) < int(self.fields["length"])

    @property
    def date(self) -> str | None:
        """The capture timestamp in ISO 8601 format, or None if it is invalid."""
        digits = self.fields["date"].decode().ljust(14, "0")
        try:
            return (
                datetime.fromisoformat(f"{digits[:8]}T{digits[8:]}").isoformat() + "Z"
            )
        except ValueError:
            return None


def read_arc(stream: BinaryIO) -> Generator[ArcRecord, None, int]:
    """Yield records from a decompressed stream of one or more concatenated ARC files.

    The version block determines the header format, which defaults to version 1. Blocks are read
    to their declared length regardless of content. If an expected header is missing, lines are
    skipped until the next header or EOF. Returns the number of bytes skipped.
    """
    version, offset, skipped_bytes = 1, 0, 0
    while line := stream.readline(_MAX_LINE_BYTES):
        is_version_block = line.startswith(_FILEDESC_PREFIX)
        header = _HEADER_PATTERNS[1 if is_version_block else version].fullmatch(line)
        if header:
            block = _read_up_to(stream, int(header["length"]))
            if is_version_block:
                version = 2 if block.startswith(b"2 ") else 1
            yield ArcRecord(offset, version, header.groupdict(), block)
            offset += len(block)
        elif line.strip():
            skipped_bytes += len(line)
        offset += len(line)
    return skipped_bytes


def _read_up_to(stream: BinaryIO, size: int) -> bytes:
    """Read up to `size` bytes in chunks, since a corrupt length may far exceed the file size."""
    chunks = []
    while size and (chunk := stream.read(min(size, _CHUNK_BYTES))):
        chunks.append(chunk)
        size -= len(chunk)
    return b"".join(chunks)
