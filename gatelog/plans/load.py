"""Load pipeline: parse raw lines, enrich the records, and write them to the lake by run."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelog.operators.enrich import (
    apply_case_rules,
    validate_case_rules,
    with_lineage,
    with_missing_columns,
    with_staff_ids,
)
from gatelog.plans.addresses import aggregate_ip_activity
from gatelog.plans.export import copy_runs, write_tsv
from gatelog.plans.lake import QUARANTINE_COLUMNS, Lake, RunSizes
from gatelog.plans.quarantine import quarantine_reason, get_quarantined_lines
from gatelog.schema import POPULATED_COLUMNS, RUN_KEY
from gatelog.session import cached, run_concurrently, new_work_folder
from gatelog.sinks.zone import Run
from gatelog.sources.positional import is_record
from gatelog.sources.raw_zone import read_landed_parts, read_raw_lines
from gatelog.sources.registry import LogSource, log_source
from gatelog.sources.sites import read_sites
from gatelog.sources.spool import restore_as_files
from gatelog.sources.tables import read_table, read_text_table
from gatelog.sources.text_files import list_files

# Columns returned by the proxy loads: those whose values are deterministic across reloads.
LOADED_COLUMNS = (
    "line_id",
    "run_date",
    *(c for c in POPULATED_COLUMNS if c != "insert_datetime"),
)


@dataclass(frozen=True)
class LoadSettings:
    """Load options, including which outputs to write besides the Parquet log and quarantine.

    `case_rules` overrides the source's rules. `output_files` sets the number of TSV write tasks;
    if unset, files are sized by data volume.
    """

    case_rules: Mapping[str, str] | None = None
    output_files: int | None = None
    write_tsv: bool = True
    write_keyed_copy: bool = False
    write_addresses: bool = False

    def __post_init__(self) -> None:
        validate_case_rules(self.case_rules or {})
        if self.write_keyed_copy and not self.write_tsv:
            raise ValueError("the keyed copy is made from the TSV files")


def proxy_enrich_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all sites' raw proxy logs into the enriched TSV log, and return the records."""
    source = log_source("proxy", read_sites(spark, tables_dir))
    lake = Lake(spark, new_work_folder(spark, "proxy-load"), numbered=True)
    lines = restore_as_files(
        read_text_table(spark, tables_dir, "proxy_lines"), f"{lake.root}/spool"
    )
    users = read_table(spark, tables_dir, "proxy_users")
    load_lines(
        lines,
        source,
        users,
        lake,
        LoadSettings(write_keyed_copy=True, write_addresses=True),
    )
    return lake.log.read().select(*LOADED_COLUMNS)


def access_log_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load web-server access logs into date-partitioned TSV files, and return the requests."""
    source = log_source("access")
    lake = replace(
        get_source_lake(spark, new_work_folder(spark, "access-load"), source),
        numbered=True,
    )
    lines = restore_as_files(
        read_text_table(spark, tables_dir, "access_lines"), f"{lake.root}/spool"
    )
    lines = lines.withColumns(
        {"site": F.col("web_server"), "rel_path": F.lit("access.log")}
    )
    users = read_table(spark, tables_dir, "proxy_users")
    load_lines(lines, source, users, lake)
    return lake.log.read().select(
        "line_id",
        F.col("site").alias("web_server"),
        *"run_date datetime c_ip cs_username vid cs_method cs_uri protocol".split(),
        *"sc_status sc_bytes cs_referer cs_user_agent".split(),
    )


def get_source_lake(spark: SparkSession, root: str, source: LogSource) -> Lake:
    """Return the lake at `root`, scoped to the given source."""
    return Lake(spark, root, source.name, source.columns)


def load_landed(
    lake: Lake,
    source: LogSource,
    users: DataFrame,
    sites: Sequence[str],
    run_date: date,
    settings: LoadSettings = LoadSettings(),
    output: Lake | None = None,
) -> list[Run]:
    """Load the sites' landed files for `run_date` into `output`, which defaults to `lake`."""
    lines = read_raw_lines(lake.raw, [Run(run_date, site) for site in sites])
    return list(load_lines(lines, source, users, output or lake, settings))


def get_loaded_parts(lake: Lake, runs: Iterable[Run]) -> DataFrame:
    """Return the parts of each run that had landed by the time its TSV files were written."""
    run_folders = lake.enriched.runs(runs)
    load_times = list_files(lake.spark, run_folders).groupBy(*RUN_KEY)
    load_times = load_times.agg(F.min("modified_at").alias("loaded_at"))
    parts = read_landed_parts(lake.raw, run_folders).join(load_times, list(RUN_KEY))
    return parts.filter("modified_at <= loaded_at").drop("loaded_at")


def load_lines(
    lines: DataFrame,
    source: LogSource,
    users: DataFrame,
    lake: Lake,
    settings: LoadSettings = LoadSettings(),
) -> RunSizes:
    """Load complete runs of raw lines, and return each run's record counts by event date.

    Only the runs present in `lines` are overwritten in each output. Undated records are written
    to a `date=null` partition, which no index job reads, and their raw lines are quarantined
    along with the rejected lines. The input is parsed once and cached for all outputs.
    """
    with cached(enrich_lines(lines, source, users, settings.case_rules)) as enriched:
        run_sizes = _compute_run_sizes(enriched)
        runs = list(run_sizes)
        records = enriched.filter(is_record())

        def export_tsv() -> None:
            write_tsv(
                records, lake.enriched, lake.columns, settings.output_files, scope=runs
            )
            if settings.write_keyed_copy:
                copy_runs(lake.enriched, lake.keyed_copy, runs)

        write_tasks = [
            lambda: lake.log.replace(records, scope=runs),
            lambda: lake.quarantine.replace(
                get_quarantined_lines(enriched), scope=runs
            ),
        ]
        if settings.write_tsv:
            write_tasks.append(export_tsv)
        if settings.write_addresses:
            write_tasks.append(
                lambda: lake.addresses.replace(
                    aggregate_ip_activity(records), scope=runs
                )
            )
        run_concurrently(lake.spark, *write_tasks)
    return run_sizes


def enrich_lines(
    lines: DataFrame,
    source: LogSource,
    users: DataFrame,
    case_rules: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return every line with its `kind`, quarantine columns and, for records, source columns.

    Usernames are looked up as logged, before case rules are applied. `raw_line` is retained only
    for quarantined lines.
    """
    parsed = source.parse(lines).withColumn("reason", quarantine_reason())
    parsed = parsed.withColumns(
        {
            "raw_line": F.when(F.isnotnull("reason"), F.col("raw_line")),
            "event_date": F.to_date("datetime"),
        }
    )
    enriched = with_staff_ids(parsed, users)
    enriched = apply_case_rules(
        enriched, source.case_rules if case_rules is None else case_rules
    )
    enriched = with_missing_columns(
        with_lineage(enriched, source.name, datetime.now(UTC)), source.columns
    )
    return enriched.select(
        *dict.fromkeys(("kind", "event_date", *QUARANTINE_COLUMNS, *source.columns))
    )


def _compute_run_sizes(enriched: DataFrame) -> RunSizes:
    """Count records by run and event date, including runs whose lines contain no records."""
    counts = (
        enriched.groupBy(*RUN_KEY, "event_date").agg(F.count_if(is_record())).collect()
    )
    run_sizes = {}
    for run_date, site, event_date, record_count in counts:
        daily_counts = run_sizes.setdefault(Run(run_date, site), {})
        if record_count:
            daily_counts[event_date] = record_count
    return run_sizes
