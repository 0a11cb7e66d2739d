"""Partitioned Parquet tables with partition-level overwrites."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import DateType, StringType, StructType

from gatelog.files import Folder
from gatelog.functions.paths import (
    escape_name,
    from_folder_name,
    to_folder_name,
    unescape_name,
)
from gatelog.session import prepare_session
from gatelog.sinks.swap import (
    FolderSwap,
    complete_pending_swap,
    get_pending_targets,
    was_published,
)
from gatelog.sources.tables import empty_dataframe

ROWS_PER_FILE = 5_000_000

# Values for all of a table's partition columns, or for a prefix of them.
Partition = tuple[Any, ...]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_METADATA_FILE = "_note.json"


class Table:
    """A Parquet table with Hive-style `column=value` partitions.

    Overwrites appear atomic to `read`, even if interrupted. A plain Parquet reader can miss a
    partition between its two renames or, after a crash at that point, until the job is rerun.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str],
    ):
        prepare_session(spark)
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.partition_by = tuple(partition_by)
        self._text_columns = [
            c for c in partition_by if schema[c].dataType == StringType()
        ]

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only `partitions` without listing the others.

        A missing table or partition is treated as empty.
        """
        requested = (
            [""] if partitions is None else sorted(set(map(self.subfolder, partitions)))
        )
        if get_pending_targets(self.folder):
            locations = {
                folder: [
                    path
                    for path in map(self.subfolder, found)
                    if _is_within(path, requested)
                ]
                for folder, found in self._partitions_by_folder().items()
            }
        else:
            locations = {self.folder: list(filter(self.folder.exists, requested))}
        dfs = [
            self._read_below(folder, paths)
            for folder, paths in locations.items()
            if paths
        ]
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else empty_dataframe(self.spark, self.schema)
        )

    def partitions(self) -> list[Row]:
        """List the existing partitions."""
        return [
            partition
            for found in self._partitions_by_folder().values()
            for partition in found
        ]

    def finish_swap(self) -> None:
        """Complete an interrupted overwrite. Only the table's writer may call this."""
        complete_pending_swap(self.folder)

    def replace(
        self,
        df: DataFrame,
        *,
        scope: Iterable[Partition] = (),
        name: str | None = None,
        notes: Mapping[Partition, Any] | None = None,
        rebalance: bool = True,
        rows_per_file: int = ROWS_PER_FILE,
    ) -> list[Row]:
        """Overwrite the partitions present in `df` and return them.

        `df` may be derived from the table itself. Partitions in `scope` are cleared if they
        receive no rows; if `scope` holds partition prefixes, folders are replaced at that level.
        A write with a `name` is committed at most once. `notes` holds metadata that is stored
        inside each partition, so it is committed and removed with the data. Disable `rebalance`
        if `df` is already distributed by partition.
        """
        if name and was_published(self.folder, name):
            self.finish_swap()
            return []
        scope = list(scope)
        swap = FolderSwap(self.folder, name)
        df = df.select(self.schema.names)
        if rebalance:
            df = df.hint("rebalance", *self.partition_by)
        df = df.withColumns(
            {column: to_folder_name(column) for column in self._text_columns}
        )
        writer = df.write.option("maxRecordsPerFile", rows_per_file)
        writer.partitionBy(*self.partition_by).parquet(swap.staging.root)

        scope_columns = (
            self.partition_by[: len(scope[0])] if scope else self.partition_by
        )
        written = self._partitions_in(swap.staging, scope_columns)
        targets = dict.fromkeys(map(self.subfolder, scope))
        for partition in written:
            subfolder = self.subfolder(partition)
            targets[subfolder] = subfolder
            if notes and notes.get(partition) is not None:
                swap.staging.write_text(
                    f"{subfolder}/{_METADATA_FILE}", json.dumps(notes[partition])
                )
        swap.publish(targets)
        return written

    def move_partitions(self, partitions: Iterable[Row], dest: "Table") -> None:
        """Move partitions to a table that has the same partition columns, in any order.

        Matching partitions in `dest` are replaced.
        """
        targets = {
            self.subfolder(partition): dest.subfolder(
                [partition[c] for c in dest.partition_by]
            )
            for partition in partitions
        }
        self.finish_swap()
        FolderSwap(dest.folder).publish(dict.fromkeys(targets.values()))
        for source, target in targets.items():
            self.folder.move(source, target, into=dest.folder)

    def note(self, partition: Partition) -> Any:
        """Return the metadata stored with a partition, or None."""
        subfolder = self.subfolder(partition)
        path = get_pending_targets(self.folder).get(subfolder, subfolder)
        has_metadata = path and self.folder.exists(f"{path}/{_METADATA_FILE}")
        return (
            json.loads(self.folder.read_text(f"{path}/{_METADATA_FILE}"))
            if has_metadata
            else None
        )

    def subfolder(self, partition: Partition) -> str:
        """Return a partition's path relative to the table root."""
        return "/".join(
            f"{column}={_NULL_PARTITION if value is None else escape_name(str(value))}"
            for column, value in zip(self.partition_by, partition)
        )

    def _read_below(self, folder: Folder, subfolders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("basePath", folder.root)
        decoded = {column: from_folder_name(column) for column in self._text_columns}
        df = reader.parquet(*map(folder.path, subfolders))
        return df.withColumns(decoded).select(self.schema.names)

    def _partitions_by_folder(self) -> dict[Folder, list[Row]]:
        """Group partitions by location: the table root or an interrupted swap's staging folder."""
        pending = get_pending_targets(self.folder)
        existing = self._partitions_in(self.folder, self.partition_by)
        by_folder = {
            self.folder: [
                p for p in existing if not _is_within(self.subfolder(p), pending)
            ]
        }
        for root in {
            path.removesuffix(target) for target, path in pending.items() if path
        }:
            staging = Folder(self.spark, self.folder.path(root))
            by_folder[staging] = self._partitions_in(staging, self.partition_by)
        return by_folder

    def _partitions_in(self, folder: Folder, columns: Sequence[str]) -> list[Row]:
        paths = folder.glob("/".join(f"{column}=*" for column in columns))
        return [Row(**dict(map(self._read_segment, path.split("/")))) for path in paths]

    def _read_segment(self, segment: str) -> tuple[str, Any]:
        column, raw_value = segment.split("=", 1)
        if raw_value == _NULL_PARTITION:
            return column, None
        if column in self._text_columns:
            return column, unescape_name(raw_value)
        is_date = self.schema[column].dataType == DateType()
        return column, date.fromisoformat(raw_value) if is_date else int(raw_value)


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write `df` as a table at `path` and read the table back."""
    table = Table(df.sparkSession, path, df.schema, partition_by)
    table.replace(df)
    return table.read()


def _is_within(path: str, folders: Iterable[str]) -> bool:
    return any(not folder or f"{path}/".startswith(f"{folder}/") for folder in folders)
