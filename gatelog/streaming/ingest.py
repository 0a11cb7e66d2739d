"""Streaming ingestion into the lake and publishing to downstream consumers."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from gatelog.functions.arrival import FUTURE, IN_WINDOW, LATE, UNDATED, arrival_class
from gatelog.plans.daily_run import RunReport, isolate_failures, runs_of
from gatelog.plans.lake import QUARANTINE_COLUMNS, Lake
from gatelog.plans.landing import find_changed_deliveries, land_new_files
from gatelog.plans.load import enrich_lines
from gatelog.plans.quarantine import get_quarantined_lines
from gatelog.schema import ENRICHED_COLUMNS, FILE_KEY, POPULATED_COLUMNS
from gatelog.session import cached, run_concurrently, session_settings, new_work_folder
from gatelog.sinks.table import Table
from gatelog.sinks.topic import (
    Topic,
    decode_messages,
    deduplicate_messages,
    encode_messages,
)
from gatelog.sinks.zone import Run, TextZone
from gatelog.sources.deliveries import find_pending_files
from gatelog.sources.positional import is_record
from gatelog.sources.raw_zone import stream_raw_lines
from gatelog.sources.registry import proxy_source
from gatelog.sources.sites import Site, is_pending, read_sites
from gatelog.sources.tables import read_enriched_log, read_table, read_text_table
from gatelog.streaming.batches import append_batch, batch_table
from gatelog.streaming.replay import (
    DELIVERIES,
    replay_lines,
    replay_runs,
    run_available,
)

logger = logging.getLogger(__name__)

ROUTES = {IN_WINDOW: "main", LATE: "delta", FUTURE: "held", UNDATED: "quarantine"}

# A task falls back to a sort-based write once it has this many files open.
_CONCURRENT_WRITER_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": str(len(ROUTES) + 1)
}


def stream_file_ingest(
    spark: SparkSession, tables_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Parse and enrich raw proxy files exactly once as they arrive, and return the written log."""
    lake = Lake(spark, new_work_folder(spark, "stream-ingest"))
    users = read_table(spark, tables_dir, "proxy_users")
    job = partial(
        ingest_lines, sites=read_sites(spark, tables_dir), users=users, lake=lake
    )
    replay_lines(
        read_text_table(spark, tables_dir, "proxy_lines"), job, lake.root, deliveries
    )
    request_columns = (
        "datetime c_ip cs_username vid cs_host cs_method sc_status sc_bytes cs_bytes"
    )
    return (
        streamed_log(lake).read().select("line_id", *FILE_KEY, *request_columns.split())
    )


def streamed_log(lake: Lake) -> Table:
    """Return the enriched log table written by streaming ingestion, partitioned by event date."""
    columns = ("line_id", "run_date", "rel_path", "event_date", *ENRICHED_COLUMNS)
    return batch_table(
        lake.spark, lake.table_path("streamed-log"), columns, "event_date"
    )


def ingest_deliveries(
    path: str, sites: Sequence[Site], users: DataFrame, lake: Lake
) -> RunReport:
    """Land and ingest the files delivered to `path` since the last call.

    A run is reported as failed if its delivery is corrupt, which does not block other runs. It also
    fails if one of its files changed size after ingestion, as the stream reads each file only once.
    """
    spark, zone = lake.spark, lake.streamed_raw
    find_pending = partial(find_pending_files, spark, path)

    def land_runs(site_subset: Sequence[Site], run_dates: Sequence[date]) -> list[Run]:
        return land_new_files(
            find_pending(site_subset, run_dates), zone, runs_of(site_subset, run_dates)
        )

    all_run_dates = sorted(
        {run.run_date for run in TextZone(spark, path, "rawdata").runs()}
    )
    report = isolate_failures(land_runs, sites, [all_run_dates])
    writers = ingest_lines(stream_raw_lines(zone), sites, users, lake)
    run_available(spark, writers, f"{lake.root}/checkpoints/stream-ingest")
    for run, error in sorted(
        find_changed_deliveries(find_pending(sites, all_run_dates), zone).items()
    ):
        logger.error(
            "the stream is out of date for %s on %s: %s", run.site, run.run_date, error
        )
        report.failed.setdefault(run, error)
    return report


def ingest_lines(
    lines: DataFrame, sites: Sequence[Site], users: DataFrame, lake: Lake
) -> list[DataStreamWriter]:
    """Append records from pending files to the streamed log and quarantine invalid lines."""
    log_table = streamed_log(lake)
    quarantine = batch_table(
        lake.spark, lake.table_path("streamed-quarantine"), QUARANTINE_COLUMNS
    )

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(enrich_lines(batch_df, proxy_source(sites), users)) as enriched_df:
            run_concurrently(
                batch_df.sparkSession,
                lambda: append_batch(
                    log_table, enriched_df.filter(is_record()), batch_id
                ),
                lambda: append_batch(
                    quarantine, get_quarantined_lines(enriched_df), batch_id
                ),
            )

    return [lines.filter(is_pending(sites)).writeStream.foreachBatch(load_batch)]


def stream_late_routing(
    spark: SparkSession, tables_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Route every streaming row to the main log, the delta area, a holding area or quarantine."""
    work_dir = new_work_folder(spark, "stream-routing")
    log_df = read_enriched_log(spark, tables_dir)
    outputs = batch_table(
        spark, f"{work_dir}/outputs", (*log_df.columns, "route"), "route"
    )
    replay_runs(log_df, partial(route_rows, outputs=outputs), work_dir, deliveries)
    return outputs.read().select("uuid", "site", "run_date", "event_date", "route")


def route_rows(rows: DataFrame, outputs: Table) -> list[DataStreamWriter]:
    """Write each row to the partition for its route.

    No watermark is set, as it would drop the late rows that belong in the delta area. Each task
    keeps one file open per route, so it writes rows without buffering and sorting them.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Each streaming query has its own session, so this setting does not affect other writes.
        with session_settings(batch_df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
            append_batch(outputs, batch_df, batch_id)

    routed_df = rows.withColumn("route", arrival_class()).replace(
        ROUTES, subset="route"
    )
    return [routed_df.writeStream.foreachBatch(write_batch)]


def stream_topic_publish(
    spark: SparkSession, tables_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Stream enriched rows to a topic as JSON and return the deduplicated, decoded messages."""
    work_dir = new_work_folder(spark, "stream-topic")
    topic = Topic(folder=f"{work_dir}/topics")
    log_df = read_table(spark, tables_dir, "proxy_log")
    replay_runs(log_df, partial(publish_rows, topic=topic), work_dir, deliveries)
    return decode_messages(deduplicate_messages(topic.read(spark))).select(
        *POPULATED_COLUMNS
    )


def publish_rows(rows: DataFrame, topic: Topic) -> list[DataStreamWriter]:
    """Publish each row at least once; a redelivered message is identical to the first."""
    return [
        encode_messages(rows).writeStream.foreachBatch(
            lambda batch_df, _: topic.publish(batch_df)
        )
    ]
