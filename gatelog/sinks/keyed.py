"""Upserts into a table that holds one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatelog.sinks.table import Table


def first_per_key(
    df: DataFrame, key_columns: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Deduplicate on `key_columns`, keeping the first row according to `order_by`.

    Spark also applies the rank filter before the shuffle, so a hot key shuffles one row per task.
    """
    rank = F.row_number().over(Window.partitionBy(*key_columns).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def upsert(table: Table, updates: DataFrame, key_columns: Sequence[str]) -> None:
    """Upsert `updates` into `table` on `key_columns`, creating the table if it does not exist.

    Affected partitions are rewritten in full, so this suits batches that cover much of them;
    otherwise use a `VersionedTable`. Keys must be non-null, unique within `updates`, and never move
    between partitions. `updates` is evaluated more than once, so cache it if it is expensive.
    """
    partitions = updates.select(*table.partition_by).distinct().collect()
    if partitions:
        unchanged = table.read(partitions).join(
            updates.select(*key_columns), list(key_columns), "left_anti"
        )
        table.replace(unchanged.unionByName(updates), scope=partitions)
