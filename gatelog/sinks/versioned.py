"""Merge-on-read keyed tables whose update cost is proportional to the batch size.

Batches are append-only. Readers merge the versions of each key, and compaction persists the merged
result when a rewrite is worthwhile.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from gatelog.sinks.table import Partition, Table

# Merges rows that have a `batch` column into one row per key. The result can be merged again.
MergeFunction = Callable[[DataFrame], DataFrame]


class VersionedTable:
    """A table with a folder per batch in each partition. Keys must not move between partitions."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge_fn: MergeFunction,
        partition_by: Sequence[str] = (),
    ):
        versioned_schema = StructType([*schema, StructField("batch", LongType())])
        self.versions = Table(spark, path, versioned_schema, (*partition_by, "batch"))
        self._columns = schema.names
        self._combine = merge_fn

    def read(self) -> DataFrame:
        """Read the table, merging versions into one row per key."""
        df = self.versions.read()
        return (self._combine(df) if self._uncompacted() else df).select(self._columns)

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append `df` as the next batch, or idempotently as `batch_id`. Its keys must be unique."""
        if batch_id is None:
            batch_id = 1 + max(
                (version.batch for version in self.versions.partitions()), default=-1
            )
            swap_name = None
        else:
            swap_name = f"batch-{batch_id}"
        batch_df = df.withColumn("batch", F.lit(batch_id).cast("long"))
        self.versions.replace(batch_df, name=swap_name, rebalance=False)

    def compact(self, partitions: Iterable[Partition] | None = None) -> None:
        """Rewrite each multi-batch partition as one batch, limited to `partitions` if given."""
        to_compact = self._uncompacted()
        to_compact &= to_compact if partitions is None else set(partitions)
        versions = [
            version
            for version in self.versions.partitions()
            if version[:-1] in to_compact
        ]
        if versions:
            latest_batch = F.lit(max(version.batch for version in versions)).cast(
                "long"
            )
            merged = self._combine(self.versions.read(versions)).withColumn(
                "batch", latest_batch
            )
            self.versions.replace(merged, scope=versions, rebalance=False)

    def _uncompacted(self) -> set[Partition]:
        batch_counts = Counter(version[:-1] for version in self.versions.partitions())
        return {partition for partition, count in batch_counts.items() if count > 1}
