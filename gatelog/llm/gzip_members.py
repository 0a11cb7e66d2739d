"""Decompress the valid members of a multi-member gzip file (e.g. one member per archive record)."""

import io
import zlib
from collections.abc import Iterable, Iterator
from contextlib import suppress
from typing import BinaryIO

GZIP_WBITS = 16 + zlib.MAX_WBITS

# The two gzip magic bytes, followed by the compression method byte for deflate.
_MAGIC = b"\x1f\x8b\x08"
# Decompression expands a chunk by at most about 1000x.
_CHUNK_BYTES = 16 * 1024
_MAX_BUFFERED_BYTES = 16 * 2**20


class ValidMemberReader(io.RawIOBase):
    """Decompressed stream of the members that pass their checksum, plus any truncated last member.

    The input must be seekable. Once the stream is fully read, `broken_bytes` is the number of input
    bytes outside any valid member. File system errors are raised, not treated as corruption.
    """

    def __init__(self, fileobj: BinaryIO):
        self.broken_bytes = fileobj.seek(0, io.SEEK_END)
        self._packed = fileobj
        self._pieces = self._sound_pieces()
        self._piece = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not (size := self._piece.readinto(buffer)):
            if (chunk := next(self._pieces, None)) is None:
                break
            self._piece = io.BytesIO(chunk)
        return size

    def _sound_pieces(self) -> Iterator[bytes]:
        end = search_offset = 0
        while (start := self._find_magic(search_offset)) is not None:
            try:
                chunks = self._checked(start)
            except (EOFError, zlib.error):
                search_offset = start + 1
            else:
                yield from chunks
                end = search_offset = self._packed.tell()
                self.broken_bytes -= end - start
        try:
            self._checked(end)
        except zlib.error:
            return
        except EOFError:
            with suppress(EOFError):
                yield from self._unpack(end)

    def _find_magic(self, offset: int) -> int | None:
        while True:
            self._packed.seek(offset)
            chunk = self._packed.read(_CHUNK_BYTES)
            if (index := chunk.find(_MAGIC)) >= 0:
                return offset + index
            if len(chunk) < _CHUNK_BYTES:
                return None
            offset += len(chunk) - len(_MAGIC) + 1

    def _checked(self, start: int) -> Iterable[bytes]:
        """Validate a member and return its content, decompressing again if too large to buffer."""
        buffered, size = [], 0
        for chunk in self._unpack(start):
            size += len(chunk)
            if size <= _MAX_BUFFERED_BYTES:
                buffered.append(chunk)
        return buffered if size <= _MAX_BUFFERED_BYTES else self._unpack(start)

    def _unpack(self, start: int) -> Iterator[bytes]:
        """Decompress the member at `start`, leaving the file positioned at the member's end."""
        self._packed.seek(start)
        decompressor = zlib.decompressobj(GZIP_WBITS)
        while not decompressor.eof:
            if not (chunk := self._packed.read(_CHUNK_BYTES)):
                raise EOFError
            yield decompressor.decompress(chunk)
        self._packed.seek(-len(decompressor.unused_data), io.SEEK_CUR)
