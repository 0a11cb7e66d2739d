"""The daily index job and its resumable backfill.

The job for day D reads runs D-6..D of all sites. For each event date in D-5..D with rows in those
runs, it overwrites the partition with the rollup of those rows. Other partitions are unchanged.
"""

import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelog.files import Folder
from gatelog.functions.arrival import EARLY_DAYS, LOOKBACK_DAYS
from gatelog.operators.buckets import (
    DailyRowCounts,
    count_rows_per_day,
    use_small_splits,
)
from gatelog.operators.rollup import roll_up
from gatelog.plans.lake import RunSizes, import_store, rollup_table
from gatelog.session import new_work_folder
from gatelog.sinks.table import ROWS_PER_FILE, Table
from gatelog.sources.tables import read_enriched_log

logger = logging.getLogger(__name__)

RUNS_PER_STEP = 14

# Row counts keyed by (event date, run date). Size scales with the date range, not the log volume.
ArrivalCounts = Mapping[tuple[date, date], int]

_BUILDS_SCHEMA = pa.schema({"event_date": pa.date32(), "built_by": pa.date32()})


@dataclass(frozen=True)
class IndexReport:
    """Result of an index job: the event dates rebuilt and the sites with no rows on its run date."""

    rebuilt_days: list[date]
    silent_sites: list[str]


def rolling_reindex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the index job for the log's latest run date, and return the full updated store."""
    log = read_enriched_log(spark, tables_dir)
    store = import_store(
        rollup_table(spark, new_work_folder(spark, "store")), tables_dir
    )
    latest_runs = get_latest_run_dates(log)
    if latest_runs:
        reindex(log, store, max(latest_runs.values()), expected_sites=list(latest_runs))
    return store.read()


def backfill_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill a store over all run dates, stopping halfway and resuming from the checkpoint."""
    log = read_enriched_log(spark, tables_dir)
    work_dir = new_work_folder(spark, "backfill")
    store = rollup_table(spark, f"{work_dir}/store", "built_by")
    start_date, end_date = get_run_date_range(log)
    if start_date:
        first_half_runs = (end_date - start_date).days // 2 + 1
        backfill(
            log,
            store,
            f"{work_dir}/progress",
            start_date,
            end_date,
            max_runs=first_half_runs,
        )
        backfill(log, store, f"{work_dir}/progress", start_date, end_date)
    return store.read()


def reindex(
    log: DataFrame,
    store: Table,
    run_date: date,
    lookback: int = LOOKBACK_DAYS,
    expected_sites: Sequence[str] = (),
) -> IndexReport:
    """Run the index job for one run date.

    A site with no rows for `run_date` is reported if it is expected or delivered earlier in the
    window, but does not block the job. A later job indexes its late-arriving rows if they are
    still within the lookback window.
    """
    recent_log = log.filter(
        F.col("run_date").between(_earliest_run_date(run_date, lookback), run_date)
    )
    latest_runs = get_latest_run_dates(recent_log)
    missing_sites = sorted(
        site
        for site in {*latest_runs, *expected_sites}
        if latest_runs.get(site) != run_date
    )
    if missing_sites:
        logger.warning("no rows in run %s from: %s", run_date, ", ".join(missing_sites))
    return IndexReport(rebuild_days(log, store, [run_date], lookback), missing_sites)


def backfill(
    log: DataFrame,
    store: Table,
    checkpoint_path: str,
    start_date: date,
    end_date: date,
    *,
    lookback: int = LOOKBACK_DAYS,
    runs_per_step: int = RUNS_PER_STEP,
    max_runs: int | None = None,
) -> list[date]:
    """Run the pending index jobs in `start_date`..`end_date`, and return their run dates.

    Run dates are recorded in `checkpoint_path` after their partitions are written. An interruption
    between the write and the checkpoint reruns that batch, which is idempotent. `max_runs` limits
    the number of run dates processed in this call.
    """
    checkpoint = Folder(store.spark, checkpoint_path)
    completed = set(checkpoint.glob("*"))
    pending = [
        day for day in days_between(start_date, end_date) if str(day) not in completed
    ][:max_runs]
    for batch in batched(pending, runs_per_step):
        rebuild_days(log, store, batch, lookback)
        for day in batch:
            checkpoint.write_text(str(day), "")
    return pending


def rebuild_days(
    log: DataFrame,
    store: Table,
    run_dates: Sequence[date],
    lookback: int = LOOKBACK_DAYS,
    rows_per_file: int = ROWS_PER_FILE,
    known_run_sizes: RunSizes | None = None,
) -> list[date]:
    """Apply the index jobs for `run_dates` to the store, and return the overwritten event dates.

    Log rows are counted before the rollup, except for runs in `known_run_sizes`, which reuse the
    counts from the preceding load.
    """
    if not run_dates:
        return []
    arrival_counts = _count_arrivals(log, run_dates, lookback, known_run_sizes)
    rows = select_rows_to_index(log, run_dates, lookback, arrival_counts)
    rollup = roll_up(
        rows, ["built_by"], _count_indexed_rows(arrival_counts, run_dates, lookback)
    )
    with use_small_splits(log.sparkSession):
        replaced_partitions = store.replace(
            rollup, rebalance=False, rows_per_file=rows_per_file
        )
    return [partition.event_date for partition in replaced_partitions]


def select_rows_to_index(
    log: DataFrame,
    run_dates: Sequence[date],
    lookback: int,
    arrival_counts: ArrivalCounts | None = None,
) -> DataFrame:
    """Return the input rows of each event date's last rebuild, with the job date as `built_by`.

    Each job overwrites the output of earlier ones, so only the last rebuild matters. Resolving it
    up front means each row is aggregated once rather than once per job that would read it.
    Pass the log's `arrival_counts`, if available, to avoid recomputing them.
    """
    candidates = _filter_candidate_rows(log, run_dates, lookback)
    if min(run_dates) == max(run_dates):
        return candidates.withColumn("built_by", F.lit(run_dates[0]))

    arrival_counts = (
        _count_arrivals(log, run_dates, lookback)
        if arrival_counts is None
        else arrival_counts
    )
    build_rows = [
        {"event_date": event_date, "built_by": job_date}
        for event_date, job_date in _get_latest_builds(
            arrival_counts, run_dates, lookback
        ).items()
    ]
    latest_builds = log.sparkSession.createDataFrame(
        pa.Table.from_pylist(build_rows, _BUILDS_SCHEMA)
    )
    in_job_window = F.datediff("built_by", "run_date").between(0, lookback + EARLY_DAYS)
    # Safe to broadcast: at most one row per calendar day in the range.
    return candidates.join(F.broadcast(latest_builds), "event_date").filter(
        in_job_window
    )


def read_index_input(log: Table, run_dates: Sequence[date], lookback: int) -> DataFrame:
    """Read only the run-date partitions of the lake's log that the given index jobs need."""
    windows = (
        days_between(_earliest_run_date(run_date, lookback), run_date)
        for run_date in run_dates
    )
    return log.read((day,) for window in windows for day in window)


def get_latest_run_dates(log: DataFrame) -> dict[str, date]:
    """Return the latest run date for each site."""
    return dict(log.groupBy("site").agg(F.max("run_date")).collect())


def get_run_date_range(log: DataFrame) -> tuple[date | None, date | None]:
    """Return the earliest and latest run dates, or (None, None) for an empty log."""
    return tuple(log.agg(F.min("run_date"), F.max("run_date")).collect()[0])


def days_between(start_date: date, end_date: date) -> list[date]:
    """Return all dates from `start_date` to `end_date`, inclusive."""
    return [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def _filter_candidate_rows(
    log: DataFrame, run_dates: Sequence[date], lookback: int
) -> DataFrame:
    start_date = min(run_dates)
    end_date = max(run_dates)
    return log.filter(
        F.col("run_date").between(_earliest_run_date(start_date, lookback), end_date)
        & F.col("event_date").between(start_date - timedelta(lookback), end_date)
    )


def _count_arrivals(
    log: DataFrame,
    run_dates: Sequence[date],
    lookback: int,
    known_run_sizes: RunSizes | None = None,
) -> ArrivalCounts:
    arrival_counts = Counter()
    if known_run_sizes:
        for run, daily_counts in known_run_sizes.items():
            arrival_counts.update(
                {(day, run.run_date): count for day, count in daily_counts.items()}
            )
        # `run_date` and `site` are partition columns in the lake, so these runs' files are pruned.
        known_run_keys = [f"{run.run_date}/{run.site}" for run in known_run_sizes]
        log = log.filter(~F.concat_ws("/", "run_date", "site").isin(known_run_keys))
    arrival_counts.update(
        count_rows_per_day(_filter_candidate_rows(log, run_dates, lookback), "run_date")
    )
    return arrival_counts


def _get_latest_builds(
    arrival_counts: ArrivalCounts, run_dates: Sequence[date], lookback: int
) -> dict[date, date]:
    """Map each rebuilt event date to the date of the latest job that reads rows for it."""
    return {
        event_date: job_date
        for job_date in sorted(run_dates)
        for event_date in days_between(job_date - timedelta(lookback), job_date)
        if any(
            (event_date, run_date) in arrival_counts
            for run_date in days_between(
                _earliest_run_date(job_date, lookback), job_date
            )
        )
    }


def _count_indexed_rows(
    arrival_counts: ArrivalCounts, run_dates: Sequence[date], lookback: int
) -> DailyRowCounts:
    """Count the rows that `select_rows_to_index` returns for each event date."""
    daily_counts = Counter()
    for event_date, job_date in _get_latest_builds(
        arrival_counts, run_dates, lookback
    ).items():
        for run_date in days_between(_earliest_run_date(job_date, lookback), job_date):
            daily_counts[event_date] += arrival_counts.get((event_date, run_date), 0)
    return daily_counts


def _earliest_run_date(run_date: date, lookback: int) -> date:
    return run_date - timedelta(lookback + EARLY_DAYS)
