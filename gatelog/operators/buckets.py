"""Repartitioning of rows into bounded-size buckets for date-partitioned writes."""

import math
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelog.session import session_settings

DailyRowCounts = Mapping[date | None, int]

# Log rows are over 20 times as large in memory as in Parquet.
BYTES_PER_SPLIT = 16 * 2**20

_BUCKET_RANGE_SCHEMA = pa.schema(
    {"event_date": pa.date32(), "_first": pa.int32(), "_parts": pa.int32()}
)


def count_rows_per_day(
    rows: DataFrame, *extra_cols: str
) -> dict[date | tuple | None, int]:
    """Count rows per event date, or per `(event_date, *extra_cols)` tuple if any are given.

    On a columnar table, only the grouping columns are read.
    """
    counts = rows.groupBy("event_date", *extra_cols).count().collect()
    return (
        {tuple(key): num_rows for *key, num_rows in counts}
        if extra_cols
        else dict(counts)
    )


def use_small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that reduces the input split size. Row groups are never split.

    A task that shuffles to more than 200 buckets buffers all its input rows to sort them by bucket,
    which takes gigabytes at the default split size. Splits are planned when a write or a stream
    starts, so that call must be inside the `with` block.
    """
    return session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(BYTES_PER_SPLIT)}
    )


def spread_by_day(
    rows: DataFrame,
    key: Sequence[str],
    rows_per_bucket: int,
    sizes: DailyRowCounts | None = None,
) -> DataFrame:
    """Repartition into one partition per `bucket`, co-locating rows with the same date and `key`.

    Large days are split by a hash of the key, and small days share a bucket as long as that leaves
    no core idle. More data therefore increases the task count rather than the task size. An
    aggregation or window whose key includes `bucket` needs no further shuffle.

    Pass the result of `count_rows_per_day` as `sizes` if it is already available. Write the output
    inside `use_small_splits` to bound the size of the map-side tasks as well.
    """
    spark = rows.sparkSession
    sizes = count_rows_per_day(rows) if sizes is None else sizes
    daily_counts = {
        day: num_rows for day, num_rows in sizes.items() if day and num_rows
    }
    capacity = min(
        rows_per_bucket,
        sum(daily_counts.values()) / spark.sparkContext.defaultParallelism,
    )
    bucket_ranges = []
    num_buckets = 0
    remaining_capacity = 0
    for day, num_rows in sorted(daily_counts.items()):
        num_parts = math.ceil(num_rows / rows_per_bucket)
        if num_rows > remaining_capacity:
            num_buckets = num_buckets + num_parts
            remaining_capacity = capacity
        remaining_capacity -= num_rows
        bucket_ranges.append(
            {"event_date": day, "_first": num_buckets - num_parts, "_parts": num_parts}
        )

    ranges_df = spark.createDataFrame(
        pa.Table.from_pylist(bucket_ranges, _BUCKET_RANGE_SCHEMA)
    )
    bucket = F.coalesce(
        F.col("_first") + F.pmod(F.xxhash64(*key), "_parts"), F.lit(0)
    ).cast("int")
    bucketed = rows.join(F.broadcast(ranges_df), "event_date", "left").withColumn(
        "bucket", bucket
    )
    return bucketed.drop("_first", "_parts").repartitionById(
        max(num_buckets, 1), "bucket"
    )
