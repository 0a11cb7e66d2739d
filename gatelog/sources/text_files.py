"""List text files and read their lines on the executors.

Spark's text reader skips hidden files, ends a line at a lone carriage return, drops a leading
U+FEFF and cannot number lines. Logs must be read unmodified, so this module has its own reader.
"""

import posixpath
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileInfo, FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from gatelog.files import locate, open_file
from gatelog.operators.tasks import flat_map, spread
from gatelog.schema import RUN_KEY, schema_of
from gatelog.session import prepare_session
from gatelog.sinks.zone import Run

CHUNK_BYTES = 8 * 2**20

# Embedded line breaks are escaped as overlong encodings, which never occur in valid UTF-8.
_LINE_BREAK_ESCAPES = {b"\n": b"\xc0\x8a", b"\r": b"\xc0\x8d"}
_BLOCK_COLUMNS = ("path", "offset", "length", "lines_before")


def list_files(spark: SparkSession, folders: Mapping[Run, str]) -> DataFrame:
    """Recursively list files in the run folders, including hidden files. Skip missing folders."""

    def list_run_files(run: dict) -> Iterator[dict]:
        for rel_path, info in walk_files(run["run_dir"]):
            yield run | {
                "rel_path": rel_path,
                "size_bytes": info.size,
                "modified_at": info.mtime,
            }

    runs = build_run_folders_df(spark, folders)
    columns = (*runs.columns, "rel_path", "size_bytes", "modified_at")
    files = flat_map(runs, list_run_files, schema_of(columns))
    return files.withColumn("path", F.concat_ws("/", "run_dir", "rel_path"))


def build_run_folders_df(spark: SparkSession, folders: Mapping[Run, str]) -> DataFrame:
    """Build a DataFrame with one row per run and its folder in `run_dir`."""
    prepare_session(spark)
    rows = [run._asdict() | {"run_dir": path} for run, path in folders.items()]
    schema = to_arrow_schema(schema_of((*RUN_KEY, "run_dir")))
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def walk_files(folder: str) -> Iterator[tuple[str, FileInfo]]:
    """Yield each file's relative path and metadata, skipping Hadoop checksums. Runs in a task."""
    file_system, root = locate(folder)
    for info in file_system.get_file_info(
        FileSelector(root, allow_not_found=True, recursive=True)
    ):
        if info.is_file and not (
            info.base_name.startswith(".") and info.extension == "crc"
        ):
            yield posixpath.relpath(info.path, root), info


def iter_line_chunks(stream: BinaryIO, size: int = CHUNK_BYTES) -> Iterator[bytes]:
    """Iterate over a stream in chunks of `size` bytes, each extended to a line boundary."""
    return iter(lambda: stream.read(size - 1) + stream.readline(), b"")


def join_lines(lines: Iterable[bytes]) -> bytes:
    """Join lines, escaping embedded line breaks so that they round-trip through `read_blocks`."""
    for char, escaped in _LINE_BREAK_ESCAPES.items():
        lines = [line.replace(char, escaped) for line in lines]
    return b"\n".join([*lines, b""])


def read_blocks(blocks: DataFrame) -> DataFrame:
    """Expand each file block into one row per line, with `line_id` and `raw_line`.

    A block is `length` bytes starting at `offset` in `path`. It holds whole lines and is preceded
    by `lines_before` lines. Lines end in LF or CRLF. Other columns are repeated for each line.
    """
    passthrough_df = blocks.drop(*_BLOCK_COLUMNS)
    passthrough_columns = passthrough_df.columns

    def read_block(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        path, offset, bytes_left, line_no = (
            block[name][0].as_py() for name in _BLOCK_COLUMNS
        )
        with open_file(path, offset=offset) as stream:
            while bytes_left > 0:
                chunk = next(
                    iter_line_chunks(stream, min(bytes_left, CHUNK_BYTES)), b""
                )
                if not chunk:
                    raise EOFError(f"{path} is shorter than it was")
                lines = _split_lines(chunk)
                rows = block.select(passthrough_columns).take(
                    np.zeros(len(lines), np.int32)
                )
                rows = rows.append_column(
                    "line_id", pa.array(line_no + 1 + np.arange(len(lines)))
                )
                yield rows.append_column("raw_line", lines)
                bytes_left, line_no = bytes_left - len(chunk), line_no + len(lines)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                yield from read_block(batch.slice(row_index, 1))

    schema = passthrough_df.selectExpr(
        "*", "0L AS line_id", "binary(NULL) AS raw_line"
    ).schema
    lines = spread(blocks).mapInArrow(read_partition, schema.toNullable())
    return lines.withColumn("raw_line", F.col("raw_line").cast("string"))


def _split_lines(chunk: bytes) -> pa.Array:
    text = chunk.replace(b"\r\n", b"\n").removesuffix(b"\n")
    lines = pc.split_pattern(pa.array([text]), b"\n").flatten()
    for char, escaped in _LINE_BREAK_ESCAPES.items():
        if escaped in text:
            lines = pc.replace_substring(lines, escaped, char)
    return lines
