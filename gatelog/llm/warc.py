"""Read and write WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

from gatelog.llm.gzip_members import GZIP_WBITS

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE = "application/http; msgtype=response"

_BLANK_LINE = re.compile(rb"\n\r?\n")


def labelled_digest(content: bytes) -> str:
    """Return the SHA-1 of `content` in the `sha1:<base32>` format used by WARC digest fields."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split a block into its HTTP headers (if any, including the blank line) and its payload."""
    blank_line = _BLANK_LINE.search(block) if block.startswith(b"HTTP/") else None
    header_end = blank_line.end() if blank_line else 0
    return block[:header_end], block[header_end:]


def pack_record(
    fields: Mapping[str, str | None], block: bytes, compression_level: int
) -> bytes:
    """Serialize a record as a standalone gzip member, omitting fields whose value is None."""
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    header = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n"
    return zlib.compress(
        b"".join([header.encode(), block, b"\r\n\r\n"]), compression_level, GZIP_WBITS
    )


def read_warc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's fields (keyed by lowercase name) and block from a decompressed stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a WARC record cannot start with {line[:40]!r}")
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        if len(block) < int(fields["content-length"]):
            raise ValueError(
                f"the WARC record {fields.get('warc-record-id')} is cut short"
            )
        yield fields, block
