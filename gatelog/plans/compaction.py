"""Rollup store maintenance: partition compaction and coarser rollups for long-term retention."""

import math
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelog.functions.measures import row_count, sum_columns
from gatelog.operators.rollup import select_group_columns, merge_rollup
from gatelog.plans.lake import rollup_table
from gatelog.schema import DIMENSIONS, MEASURES
from gatelog.session import cached, new_work_folder
from gatelog.sinks.table import ROWS_PER_FILE, Table, write_table
from gatelog.sources.tables import read_table

MONTHLY_DIMENSIONS = ("site", "vid", "cs_host", "sc_filter_result")


def segment_sharding(
    spark: SparkSession, tables_dir: str, rows_per_shard: int = ROWS_PER_FILE
) -> DataFrame:
    """Compact the rollup store into evenly sized shards and return daily before/after stats."""
    rollup = read_table(spark, tables_dir, "rollup_store")
    store = rollup_table(spark, new_work_folder(spark, "store"))
    compact(rollup, store, rows_per_shard)
    before = rollup.groupBy("event_date").agg(row_count("rows_before"))
    shard_count = F.ceil(F.count("*") / rows_per_shard).alias("shard_count")
    after = (
        store.read()
        .groupBy("event_date")
        .agg(row_count("rows_after"), shard_count, *sum_columns())
    )
    return before.join(after, "event_date")


def store_regrain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate the store by month and four dimensions, and write it partitioned by month."""
    rollup = read_table(spark, tables_dir, "rollup_store")
    daily = select_group_columns(
        rollup, "event_date", *MEASURES, dimensions=MONTHLY_DIMENSIONS
    )
    month_start = F.trunc("event_date", "month").alias("month_start")
    # Count distinct days with a day-of-month bitmask to avoid a second shuffle.
    active_days = F.bit_count(F.bit_or(F.expr("shiftleft(1L, day(event_date))")))
    monthly = daily.groupBy(month_start, *MONTHLY_DIMENSIONS).agg(
        *sum_columns(), active_days.cast("bigint").alias("active_days")
    )
    return write_table(monthly, new_work_folder(spark, "monthly-store"), "month_start")


def compact(
    rollup: DataFrame, store: Table, rows_per_shard: int = ROWS_PER_FILE
) -> None:
    """Re-aggregate `rollup` and write each date partition as files of roughly equal size.

    `rollup` may be read from `store` itself. Rows are assigned to shards by a hash of their
    dimensions, and each shard is written by a separate task.
    """
    with cached(merge_rollup(rollup)) as merged:
        rows_by_day = dict(merged.groupBy("event_date").count().collect())
        if not rows_by_day:
            return
        shard_counts = [
            math.ceil(num_rows / rows_per_shard) for num_rows in rows_by_day.values()
        ]
        day_index = (
            F.array_position(F.lit(list(rows_by_day)), F.col("event_date")).cast("int")
            - 1
        )
        shard_offset = F.get(
            F.lit(list(accumulate(shard_counts, initial=0))), day_index
        )
        shard_index = F.pmod(F.hash(*DIMENSIONS), F.get(F.lit(shard_counts), day_index))
        store.replace(
            merged.repartitionById(sum(shard_counts), shard_offset + shard_index),
            notes={(day,): store.note((day,)) for day in rows_by_day},
            rebalance=False,
            rows_per_file=0,
        )
