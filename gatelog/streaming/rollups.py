"""Streaming rollup maintenance, either by incremental appends or by rebuilding date partitions."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gatelog.functions.arrival import LOOKBACK_DAYS, is_timely
from gatelog.functions.measures import row_count, sum_columns
from gatelog.operators.buckets import use_small_splits
from gatelog.operators.rollup import merge_rollup, roll_up
from gatelog.plans.lake import import_store, rollup_table
from gatelog.schema import BYTE_COLUMNS, DIMENSIONS, ROLLUP_COLUMNS, schema_of
from gatelog.session import new_work_folder
from gatelog.sinks.table import Table
from gatelog.sinks.versioned import VersionedTable
from gatelog.sources.tables import read_table, read_text_table
from gatelog.sources.tsv import index_reject_reason, parse_tsv
from gatelog.streaming.batches import append_batch, batch_table
from gatelog.streaming.replay import DELIVERIES, replay_lines, replay_runs


def stream_daily_rollup(
    spark: SparkSession, tables_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Incrementally update the daily rollup from a stream of enriched rows and return it."""
    work_dir = new_work_folder(spark, "stream-rollup")
    store = live_rollup(spark, f"{work_dir}/store")
    job = partial(maintain_rollup, store=store, set_aside_path=f"{work_dir}/set-aside")
    with use_small_splits(spark):
        replay_runs(
            read_table(spark, tables_dir, "proxy_log"), job, work_dir, deliveries
        )
    return store.read()


def live_rollup(spark: SparkSession, path: str) -> VersionedTable:
    """Return a rollup store that merges appended batches by summing each group's rows."""
    return VersionedTable(
        spark, path, schema_of(ROLLUP_COLUMNS), merge_rollup, ["event_date"]
    )


def maintain_rollup(
    rows: DataFrame, store: VersionedTable, set_aside_path: str
) -> list[DataStreamWriter]:
    """Append a rollup of each batch's on-time rows to `store`; write the rest to `set_aside_path`.

    No aggregation state is kept: grouping keys are nearly unique, so it would hold a week of the
    log. Each date partition is compacted only once, after it leaves the lookback window and can no
    longer change.
    """

    def append_rollup(batch_df: DataFrame, batch_id: int) -> None:
        daily_stats = (
            batch_df.groupBy("event_date")
            .agg(F.count("*"), F.max("run_date"))
            .collect()
        )
        store.append(
            roll_up(
                batch_df, sizes={day: num_rows for day, num_rows, _ in daily_stats}
            ),
            batch_id,
        )
        if daily_stats:
            cutoff_date = max(run_date for *_, run_date in daily_stats) - timedelta(
                LOOKBACK_DAYS
            )
            store.compact(
                (day,) for day, _ in store.versions.partitions() if day < cutoff_date
            )

    on_time_df = rows.filter(is_timely()).withColumn(
        "event_date", F.to_date("datetime")
    )
    rollup_input_df = on_time_df.select(
        "run_date", "event_date", *DIMENSIONS, *BYTE_COLUMNS
    )
    return [
        rollup_input_df.writeStream.foreachBatch(append_rollup),
        rows.filter(~is_timely())
        .writeStream.format("parquet")
        .option("path", set_aside_path),
    ]


def stream_reindex_restart(
    spark: SparkSession, tables_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Rebuild rollup partitions as enriched lines arrive and return totals per day and site."""
    work_dir = new_work_folder(spark, "stream-reindex")
    lines = read_text_table(spark, tables_dir, "enriched_lines")
    store = import_store(rollup_table(spark, f"{work_dir}/store"), tables_dir)
    received_columns = (*lines.columns, "event_date")
    received = batch_table(
        spark, f"{work_dir}/received", received_columns, "event_date"
    )
    quarantine = batch_table(
        spark, f"{work_dir}/quarantine", (*lines.columns, "reason")
    )
    job = partial(
        rebuild_touched_days, received=received, store=store, quarantine=quarantine
    )
    replay_lines(lines, job, work_dir, deliveries)

    is_rebuilt = F.col("event_date").isin(
        list({p.event_date for p in received.partitions()})
    )
    grouped = store.read().groupBy("event_date", "site", is_rebuilt.alias("rebuilt"))
    return grouped.agg(row_count("store_rows"), *sum_columns())


def rebuild_touched_days(
    lines: DataFrame, received: Table, store: Table, quarantine: Table
) -> list[DataStreamWriter]:
    """Append valid TSV lines to `received` and fully recompute the rollup for each affected date.

    Stored totals are overwritten rather than incremented, so replaying a batch is idempotent.
    """

    def rebuild_partitions(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_tsv(batch_df, ["datetime"]).withColumns(
            {"reason": index_reject_reason(), "event_date": F.to_date("datetime")}
        )
        append_batch(quarantine, parsed_df.filter(F.isnotnull("reason")), batch_id)
        affected_partitions = append_batch(
            received, parsed_df.filter(F.isnull("reason")), batch_id
        )
        history_df = received.read(
            (partition.event_date,) for partition in affected_partitions
        )
        rollup_df = roll_up(parse_tsv(history_df, (*DIMENSIONS, *BYTE_COLUMNS)))
        with use_small_splits(received.spark):
            store.replace(rollup_df, rebalance=False)

    return [lines.writeStream.foreachBatch(rebuild_partitions)]
