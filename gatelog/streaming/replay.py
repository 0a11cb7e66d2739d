"""Replay a stored table through a streaming job as a sequence of file deliveries.

Used to backfill a new job with historical data. The job processes one delivery, stops, and restarts
from its checkpoint for the next.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gatelog.files import Folder
from gatelog.session import (
    ROCKSDB,
    STATE_STORE_SETTING,
    is_local_session,
    run_concurrently,
    session_settings,
)
from gatelog.sources.spool import SPOOL_OPTIONS, parse_spool, encode_spool_line

# Takes a streaming DataFrame and returns the writers that make up the job.
StreamJob = Callable[[DataFrame], Sequence[DataStreamWriter]]

# Minimum number of deliveries. Large tables are split further, targeting ROWS_PER_DELIVERY each.
DELIVERIES = 2
ROWS_PER_DELIVERY = 1_000_000_000
# Batch size limit for line-based jobs, which cache each batch and do not depend on input order.
BYTES_PER_BATCH = 64 * 2**30

_JOIN_FORMAT_SETTING = "spark.sql.streaming.join.stateFormatVersion"


def run_available(
    spark: SparkSession, writers: Sequence[DataStreamWriter], checkpoints: str
) -> None:
    """Process all data that has arrived since the job's last run, then stop.

    The number of state partitions is fixed when a job first starts, and each costs one commit per
    batch. On a cluster it comes from `spark.sql.shuffle.partitions`; local mode uses one per core.
    """
    num_cores = str(spark.sparkContext.defaultParallelism)
    settings = (
        {"spark.sql.shuffle.partitions": num_cores} if is_local_session(spark) else {}
    )
    if spark.conf.get(STATE_STORE_SETTING) == ROCKSDB:
        # With format 3, new joins use one state store per partition instead of four. Existing
        # checkpoints keep their format.
        settings[_JOIN_FORMAT_SETTING] = spark.conf.get(_JOIN_FORMAT_SETTING, "3")
    queries = []
    try:
        with session_settings(spark, settings):
            for index, writer in enumerate(writers):
                writer = writer.option("checkpointLocation", f"{checkpoints}/{index}")
                queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def replay_runs(
    log_df: DataFrame, job: StreamJob, folder: str, deliveries: int = DELIVERIES
) -> None:
    """Stream log rows through a job as Parquet files, oldest runs first."""
    spark = log_df.sparkSession
    delivery_number = _assign_delivery_number(
        log_df, F.unix_date("run_date"), deliveries
    )
    _write_deliveries(
        log_df,
        delivery_number,
        "run_date",
        folder,
        lambda df, path: df.write.parquet(path),
    )
    reader = spark.readStream.schema(log_df.schema).option("recursiveFileLookup", True)
    _replay_deliveries(Folder(spark, folder), reader.parquet, job)


def replay_lines(
    lines: DataFrame,
    job: StreamJob,
    folder: str,
    deliveries: int = DELIVERIES,
    newest_first: bool = False,
) -> None:
    """Stream archived lines through a job as spool files, ordered by `line_id`."""
    spark = lines.sparkSession
    sort_key = F.col("line_id").cast("double") * (-1 if newest_first else 1)

    def write_spool(df: DataFrame, path: str) -> None:
        encoded_df = df.select(encode_spool_line(lines.columns).alias("value"))
        encoded_df.write.options(**SPOOL_OPTIONS).text(path)

    def read_spool_stream(path: str) -> DataFrame:
        reader = spark.readStream.option("maxBytesPerTrigger", BYTES_PER_BATCH)
        return parse_spool(reader.text(path, recursiveFileLookup=True), lines.columns)

    _write_deliveries(
        lines,
        _assign_delivery_number(lines, sort_key, deliveries),
        "line_id",
        folder,
        write_spool,
    )
    _replay_deliveries(Folder(spark, folder), read_spool_stream, job)


def _assign_delivery_number(df: DataFrame, sort_key: Column, deliveries: int) -> Column:
    """Split the range of `sort_key` into equal-width buckets, numbered from 1."""
    num_rows, low, high = (
        df.agg(F.count("*"), F.min(sort_key), F.max(sort_key)).fillna(0).collect()[0]
    )
    num_buckets = max(deliveries, math.ceil(num_rows / ROWS_PER_DELIVERY))
    return F.floor((sort_key - low) / (high - low + 1) * num_buckets) + 1


def _write_deliveries(
    df: DataFrame,
    delivery_number: Column,
    column: str,
    folder: str,
    write: Callable[[DataFrame, str], None],
) -> None:
    """Write each delivery, a range of `column` values, to its own staging directory.

    Range filters are pushed down to the scan, so rows are written without buffering. A single
    partitioned write would make every task buffer and sort all the rows it reads.
    """
    ranges = df.groupBy(delivery_number).agg(F.min(column), F.max(column)).collect()
    dfs_by_path = {
        f"{folder}/waiting/delivery={number}": df.filter(
            F.col(column).between(low, high)
        )
        for number, low, high in ranges
    }
    if dfs_by_path:
        run_concurrently(
            df.sparkSession,
            *(partial(write, dfs_by_path[path], path) for path in dfs_by_path),
        )


def _replay_deliveries(
    folder: Folder, read: Callable[[str], DataFrame], job: StreamJob
) -> None:
    staged_paths = {
        int(path.rpartition("=")[2]): path for path in folder.glob("waiting/delivery=*")
    }
    for number, path in sorted(staged_paths.items()):
        folder.move(path, f"inbox/{number}")
        run_available(
            folder.spark, job(read(folder.path("inbox"))), folder.path("checkpoints")
        )
