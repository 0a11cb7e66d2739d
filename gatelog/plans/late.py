"""Handle late-arriving data: rows delivered after the last rebuild of their event date.

Late rows are moved to a delta area and then merged into the stored rollup, which is far cheaper
than rebuilding old partitions from the log.
"""

import logging
from collections import Counter
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from gatelog.functions.arrival import LOOKBACK_DAYS, is_late
from gatelog.functions.measures import row_count, traffic_totals
from gatelog.functions.times import date_folder, format_folder_date
from gatelog.operators.buckets import use_small_splits
from gatelog.operators.rollup import to_rollup_rows, merge_rollup
from gatelog.plans.lake import import_store, rollup_table
from gatelog.schema import BYTE_COLUMNS, DIMENSIONS, ENRICHED_COLUMNS, schema_of
from gatelog.session import run_concurrently, new_work_folder
from gatelog.sinks.table import Partition, Table
from gatelog.sources.segments import (
    get_indexed_days,
    read_segments,
    with_covering_segment,
)
from gatelog.sources.sites import lookup_by_site
from gatelog.sources.tables import read_enriched_log

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeReport:
    """Result of a delta merge: the merged days and the pending row count per unindexed day.

    `changed_days` lists days where an already merged delta was reloaded with different content.
    """

    merged_days: list[date]
    waiting_rows: dict[date, int]
    changed_days: list[date]


class _DeltaFolder(NamedTuple):
    day: date
    name: str
    partition: Partition
    rows: int
    checksum: str


def late_delta_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move late partitions from the log to a delta area and return per-folder totals for both."""
    df = read_enriched_log(spark, tables_dir)
    work_dir = new_work_folder(spark, "late-move")
    log = Table(spark, f"{work_dir}/enriched", df.schema, ["run_date", "event_date"])
    delta = Table(spark, f"{work_dir}/delta", df.schema, ["event_date", "run_date"])
    log.replace(df)
    move_late_folders(log, delta)
    log_df = log.read().withColumn("area", F.lit("enriched"))
    delta_df = delta.read().withColumn("area", F.lit("delta"))
    combined = log_df.unionByName(delta_df).withColumn(
        "date_folder", date_folder("event_date")
    )
    return combined.groupBy("area", "site", "run_date", "date_folder").agg(
        *traffic_totals()
    )


def late_delta_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overwrite each site's delta area with the late rows from its latest run with late data."""
    site_deltas = site_delta_areas(spark, new_work_folder(spark, "site-deltas"))
    replace_site_deltas(read_enriched_log(spark, tables_dir), site_deltas)
    folder = date_folder("datetime").alias("date_folder")
    return site_deltas.read().select("site", "run_date", folder, "uuid", "datetime")


def late_delta_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the log's late rows into days that are already indexed, and return the store."""
    log = read_enriched_log(spark, tables_dir)
    work_dir = new_work_folder(spark, "late-merge")
    store = rollup_table(spark, f"{work_dir}/store")
    delta = Table(spark, f"{work_dir}/delta", log.schema, ["event_date", "run_date"])
    run_concurrently(
        spark,
        lambda: import_store(store, tables_dir),
        lambda: delta.replace(log.filter(is_late())),
    )
    merge_deltas(delta, store, read_segments(spark, tables_dir))
    return store.read()


def delta_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan the delta merge: list each day with late rows and its segment interval, if any."""
    late_rows = read_enriched_log(spark, tables_dir).filter(is_late())
    daily_counts = late_rows.groupBy(
        F.lower("source").alias("data_source"), "event_date"
    ).agg(row_count("late_rows"), F.count_distinct("run_date").alias("run_count"))
    return with_covering_segment(daily_counts, read_segments(spark, tables_dir))


def move_late_folders(
    log: Table, delta: Table, lookback: int = LOOKBACK_DAYS
) -> list[Row]:
    """Move the log's late partitions into `delta`, alongside existing ones, and return them.

    No rows are read or copied. Each partition moves in a single rename, so every row is in
    exactly one of the two tables even if the job is interrupted.
    """
    late_partitions = [
        partition
        for partition in log.partitions()
        if partition.event_date
        and (partition.run_date - partition.event_date).days > lookback
    ]
    log.move_partitions(late_partitions, delta)
    return late_partitions


def site_delta_areas(spark: SparkSession, path: str) -> Table:
    """Return the table of per-site deltas, partitioned by site and date."""
    return Table(
        spark,
        path,
        schema_of(("run_date", *ENRICHED_COLUMNS, "date")),
        ["site", "date"],
    )


def replace_site_deltas(
    log: DataFrame, site_deltas: Table, lookback: int = LOOKBACK_DAYS
) -> None:
    """For each site with late rows, overwrite its delta with those from the latest run with any."""
    late_rows = log.filter(is_late(lookback))
    latest_runs = dict(late_rows.groupBy("site").agg(F.max("run_date")).collect())
    date_filter = F.col("run_date").isin(sorted(set(latest_runs.values())))
    df = late_rows.filter(
        date_filter & (F.col("run_date") == lookup_by_site(latest_runs, "date"))
    )
    df = df.withColumn("date", format_folder_date("datetime"))
    site_deltas.replace(df, scope=[(site,) for site in latest_runs])


def merge_deltas(
    delta: Table, store: Table, segments: DataFrame | None = None
) -> MergeReport:
    """Merge each delta folder of an indexed day into the store exactly once.

    A day is indexed if one of the catalog's `segments` covers it or, without a catalog, if the
    store has a partition for it. Each partition's metadata records the delta folders merged so far.
    Data and metadata are committed in the same rename, so the merge is idempotent and resumable.
    """
    store.finish_swap()
    folders = _list_delta_folders(delta)
    meta = {day: store.note((day,)) or {} for day in {folder.day for folder in folders}}
    unmerged = [folder for folder in folders if folder.name not in meta[folder.day]]
    changed = sorted(
        {f.day for f in folders if meta[f.day].get(f.name, f.checksum) != f.checksum}
    )

    late_rows = delta.read(folder.partition for folder in unmerged)
    indexed = (
        store.partitions()
        if segments is None
        else get_indexed_days(late_rows, segments).collect()
    )
    days = sorted(
        {folder.day for folder in unmerged} & {row.event_date for row in indexed}
    )
    pending_counts = Counter()
    for folder in unmerged:
        if folder.day in days:
            meta[folder.day][folder.name] = folder.checksum
        else:
            pending_counts[folder.day] += folder.rows

    if days:
        updates = to_rollup_rows(late_rows.filter(F.col("event_date").isin(days)))
        merged = merge_rollup(
            store.read((day,) for day in days).unionByName(updates), by_day=True
        )
        with use_small_splits(store.spark):
            store.replace(
                merged, notes={(day,): meta[day] for day in days}, rebalance=False
            )
    for day, num_rows in sorted(pending_counts.items()):
        logger.warning("%d late rows wait for %s, which is not indexed", num_rows, day)
    for day in changed:
        logger.warning(
            "late rows of %s changed after they were merged; backfill that day", day
        )
    return MergeReport(days, dict(pending_counts), changed)


def _list_delta_folders(delta: Table) -> list[_DeltaFolder]:
    """List the delta folders, each with a row count and a checksum of its rollup input columns."""
    row_hash = F.xxhash64(F.to_json(F.struct(*DIMENSIONS, *BYTE_COLUMNS))).cast(
        "decimal(20)"
    )
    stats = delta.read().groupBy(*delta.partition_by)
    stats = stats.agg(row_count(), F.sum(row_hash).cast("string").alias("checksum"))
    return [
        _DeltaFolder(
            row.event_date, delta.subfolder(row), row[:-2], row.cnt, row.checksum
        )
        for row in stats.collect()
    ]
