"""File and directory operations on any file system configured for Spark.

`Folder` handles only paths and small metadata files; the data itself is read and written in tasks.
"""

import io
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyarrow import NativeFile
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

_BUFFER_BYTES = 256 * 1024


class Folder:
    """Hadoop file system operations relative to a root directory. Never deletes files."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root_path = self._path_class(root)
        self._file_system = root_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.root = self._file_system.makeQualified(root_path).toString().rstrip("/")

    def path(self, relative_path: str) -> str:
        """Return the fully qualified path for Spark readers and writers."""
        return f"{self.root}/{relative_path}" if relative_path else self.root

    def exists(self, relative_path: str = "") -> bool:
        """Check whether a file or directory exists at the path."""
        return self._file_system.exists(self._hadoop_path(relative_path))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        matches = self._file_system.globStatus(self._hadoop_path(pattern)) or ()
        return sorted(self._relative(status) for status in matches)

    def move(self, source: str, target: str, into: "Folder | None" = None) -> None:
        """Rename `source` to `target`, which must not exist and is relative to `into` if given."""
        src_path = self._hadoop_path(source)
        dst_path = (into or self)._hadoop_path(target)
        if self._file_system.exists(dst_path):
            raise FileExistsError(dst_path.toString())
        self._file_system.mkdirs(dst_path.getParent())
        if not self._file_system.rename(src_path, dst_path):
            raise OSError(
                f"could not move {src_path.toString()} to {dst_path.toString()}"
            )

    def write_text(self, relative_path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._file_system.create(self._hadoop_path(relative_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, relative_path: str) -> str:
        """Read a small text file."""
        stream = self._file_system.open(self._hadoop_path(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _hadoop_path(self, relative_path: str) -> JavaObject:
        return self._path_class(self.path(relative_path))

    def _relative(self, status: JavaObject) -> str:
        return status.getPath().toString().removeprefix(f"{self.root}/")


# Python workers cannot access the JVM's file system API, so the functions below use PyArrow.


def locate(path: str) -> tuple[FileSystem, str]:
    """Resolve a full path to a PyArrow file system and the path within it."""
    return FileSystem.from_uri(quote(path, safe="/:@").replace("s3a://", "s3://", 1))


def file_size(path: str) -> int | None:
    """Return the size in bytes of the file at a full path, or None if it does not exist."""
    file_system, fs_path = locate(path)
    return file_system.get_file_info(fs_path).size


def open_file(path: str, unpack: bool = False, offset: int = 0) -> io.BufferedReader:
    """Open a full path for reading at `offset`. `unpack` decompresses by extension at offset 0."""
    file_system, fs_path = locate(path)
    if offset:
        stream = file_system.open_input_file(fs_path)
        stream.seek(offset)
    else:
        stream = file_system.open_input_stream(fs_path, "detect" if unpack else None)
    return io.BufferedReader(stream, _BUFFER_BYTES)


@contextmanager
def replacing_file(path: str) -> Iterator[NativeFile]:
    """Write to a hidden temporary file and rename it to `path` on success.

    This prevents failed or duplicate task attempts from exposing a partially written file.
    """
    file_system, fs_path = locate(path)
    parent_dir = posixpath.dirname(fs_path)
    temp_path = f"{parent_dir}/_attempt-{uuid.uuid4().hex}"
    file_system.create_dir(parent_dir)
    with file_system.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
        yield stream
    file_system.move(temp_path, fs_path)
