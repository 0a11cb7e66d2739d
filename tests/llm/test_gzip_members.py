"""The test files are generated from random bytes and deliberately corrupted."""

import gzip
import io
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gatelog.llm.gzip_members import ValidMemberReader

CONTENTS = [
    random.Random(size).randbytes(size).hex().encode() for size in (9, 0, 40_000, 300)
]
MEMBERS = [gzip.compress(content, mtime=0) for content in CONTENTS]


def decompress_members(compressed):
    reader = ValidMemberReader(io.BytesIO(compressed))
    return reader.read(), reader.broken_bytes


@settings(deadline=None)
@given(st.integers(0, len(MEMBERS) - 2), st.integers(0, 2**20), st.integers(1, 255))
def test_corrupt_byte_does_not_affect_other_members(index, offset, xor_mask):
    members = list(map(bytearray, MEMBERS))
    members[index][offset % len(members[index])] ^= xor_mask
    intact_content = b"".join(CONTENTS[:index] + CONTENTS[index + 1 :])
    assert decompress_members(b"".join(members)) in [
        (b"".join(CONTENTS), 0),
        (intact_content, len(members[index])),
    ]


@pytest.mark.parametrize("gap", range(16 * 1024 - 3, 16 * 1024 + 1))
def test_finds_next_member_after_gap(gap):
    assert decompress_members(MEMBERS[0] + bytes(gap) + MEMBERS[3]) == (
        CONTENTS[0] + CONTENTS[3],
        gap,
    )


def test_fully_reads_member_too_large_to_buffer():
    large_content = CONTENTS[3] * 40_000
    assert decompress_members(gzip.compress(large_content, 1) + MEMBERS[0]) == (
        large_content + CONTENTS[0],
        0,
    )


def test_truncated_file_returns_readable_prefix():
    content, broken_bytes = decompress_members(MEMBERS[2][:30_000])
    assert (
        len(content) > 50_000
        and CONTENTS[2].startswith(content)
        and broken_bytes == 30_000
    )
    assert decompress_members(b"") == (b"", 0)


def test_io_errors_are_not_treated_as_corruption():
    class FailingStream(io.BytesIO):
        def read(self, size):
            raise OSError("connection reset")

    with pytest.raises(OSError, match="connection reset"):
        ValidMemberReader(FailingStream(MEMBERS[0])).read()
