"""Command-line interface with one subcommand per job, intended to be called by a scheduler."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from gatelog.catalog import discover_queries
from gatelog.functions.arrival import LOOKBACK_DAYS
from gatelog.operators.enrich import parse_case_rules
from gatelog.plans import compaction, discovery, keyed_load, late, reindex, rollup, spec
from gatelog.plans.daily_run import DailyJob, runs_of, yesterday
from gatelog.plans.inventory import build_inventory
from gatelog.plans.lake import Lake, rollup_table
from gatelog.plans.landing import land, verify_landing
from gatelog.plans.load import (
    LoadSettings,
    get_source_lake,
    load_landed,
    get_loaded_parts,
)
from gatelog.session import build_session
from gatelog.sinks.table import ROWS_PER_FILE
from gatelog.sinks.topic import Topic
from gatelog.sinks.zone import Run
from gatelog.sources.deliveries import find_pending_files, mark_processed
from gatelog.sources.other_logs import read_source_settings
from gatelog.sources.raw_zone import read_raw_lines
from gatelog.sources.registry import ACCESS_SOURCE, LogSource, log_source
from gatelog.sources.sites import Site, read_sites
from gatelog.sources.specs import RollupSpec
from gatelog.sources.tables import read_table
from gatelog.sources.tsv import read_tsv_lines
from gatelog.streaming.ingest import ingest_deliveries

logger = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], int | None]

_OPTIONS = {
    "name": {"help": "the query to run"},
    "--tables": {"required": True, "help": "folder of the input tables"},
    "--lake": {"required": True, "help": "root folder of the lake"},
    "--deliveries": {
        "required": True,
        "help": "folder that holds SITE/rawdata/yyyy/MM/dd",
    },
    "--source": {"default": "proxy", "help": "kind of log (default: proxy)"},
    "--site": {"action": "append", "help": "only this site; may be repeated"},
    "--date": {"type": date.fromisoformat, "help": "run date (default: yesterday)"},
    "--through": {
        "type": date.fromisoformat,
        "help": "also the later run dates up to this one",
    },
    "--lookback": {
        "type": int,
        "default": LOOKBACK_DAYS,
        "help": "days that a row may be late",
    },
    "--by-device": {
        "action": "store_true",
        "help": "choose each file's layout by its name",
    },
    "--mark": {
        "action": "store_true",
        "help": "rename delivered files once they are loaded",
    },
    "--replace-day": {
        "action": "store_true",
        "help": "drop the day's files that came before",
    },
    "--index-spec": {
        "type": Path,
        "help": "JSON spec that gives the rows per rollup file",
    },
    "--case-rules": {
        "type": parse_case_rules,
        "help": "like cs_host:lower,cs_method:upper",
    },
    "--output-files": {"type": int, "help": "number of tasks that write TSV"},
    "--keyed-copy": {
        "action": "store_true",
        "help": "write a second copy for the keyed load",
    },
    "--addresses": {"action": "store_true", "help": "write the address side table"},
    "--into": {"help": "write to this lake instead"},
    "--no-table": {"action": "store_true", "help": "do not write the keyed table"},
    "--topic": {"help": "publish to the topic of this name"},
    "--servers": {
        "help": "Kafka servers; without them the topic is a folder in the lake"
    },
    "--progress": {
        "required": True,
        "help": "folder that records the finished run dates",
    },
    "--rows-per-shard": {
        "type": int,
        "default": ROWS_PER_FILE,
        "help": "target size of a file",
    },
    "--input": {
        "required": True,
        "nargs": "+",
        "help": "folders or patterns of TSV files",
    },
    "--store": {"required": True, "help": "folder of the rollup store"},
    "--quarantine": {"required": True, "help": "folder for this load's rejected lines"},
    "--spec": {
        "required": True,
        "type": Path,
        "help": "JSON file that describes the rollup",
    },
    "--data-source": {"help": "in place of the spec's"},
    "--interval": {"help": "in place of the spec's, like 2025-01-01/2025-01-07"},
    "--paths": {"help": "in place of the spec's, separated by commas"},
    "--delivered": {"required": True, "help": "Parquet listing of the delivered files"},
    "--copied": {"required": True, "help": "Parquet listing of the files in the lake"},
    "--output": {
        "help": "new folder for the result as Parquet; without it, rows are shown"
    },
}
_RUN_OPTIONS = "--lake --tables --source --site --date"
_LOAD_OPTIONS = (
    f"{_RUN_OPTIONS} --by-device --case-rules --output-files --keyed-copy --addresses"
)
_DEFAULTS = {"source": "proxy", "through": None, "by_device": False}
_COMMANDS: dict[str, tuple[Command, list[str]]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = ArgumentParser(prog="gatelog", description="Web-proxy log jobs on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command, date=yesterday(), **_DEFAULTS)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    return args.command(build_session(), args) or 0


def _register_command(name: str, options: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[name] = command, options.split()
        return command

    return register


@_register_command(
    "daily-run",
    f"--deliveries {_LOAD_OPTIONS} --through --lookback --mark --index-spec",
)
def _daily_run(spark: SparkSession, args: Namespace) -> int:
    """Land and load a day's files, and index them if they are proxy logs."""
    source, sites = _resolve_source_and_sites(spark, args)
    job = DailyJob(
        partial(find_pending_files, spark, args.deliveries),
        sites,
        source,
        read_table(spark, args.tables, "proxy_users"),
        get_source_lake(spark, args.lake, source),
        _build_load_settings(args),
        args.lookback,
        args.mark,
        _read_spec(args.index_spec).rows_per_file if args.index_spec else ROWS_PER_FILE,
    )
    run_job = job.catch_up if source.name == "proxy" else job.land_and_load
    return 1 if run_job(_run_dates(args)).failed else 0


@_register_command(
    "land", f"--deliveries {_RUN_OPTIONS} --through --replace-day --output"
)
def _land(spark: SparkSession, args: Namespace) -> None:
    """Copy pending files into the raw zone and verify the copies."""
    _, sites = _resolve_source_and_sites(spark, args)
    pending_files = find_pending_files(spark, args.deliveries, sites, _run_dates(args))
    zone = Lake(spark, args.lake, args.source).raw
    _write_or_show(
        verify_landing(zone, land(pending_files, zone, args.replace_day)), args.output
    )


@_register_command("mark-processed", f"{_RUN_OPTIONS} --through")
def _mark_processed(spark: SparkSession, args: Namespace) -> None:
    """Rename the delivered files that were landed and have been loaded since."""
    _, sites = _resolve_source_and_sites(spark, args)
    lake = Lake(spark, args.lake, args.source)
    runs = runs_of(sites, _run_dates(args))
    logger.info("%d files were marked", mark_processed(get_loaded_parts(lake, runs)))


@_register_command("load", f"{_LOAD_OPTIONS} --into")
def _load(spark: SparkSession, args: Namespace) -> None:
    """Parse and enrich files that are already in the raw zone."""
    source, sites = _resolve_source_and_sites(spark, args)
    load_landed(
        get_source_lake(spark, args.lake, source),
        source,
        read_table(spark, args.tables, "proxy_users"),
        [site.name for site in sites],
        args.date,
        _build_load_settings(args),
        output=get_source_lake(spark, args.into or args.lake, source),
    )


@_register_command(
    "direct-load", "--lake --tables --site --date --no-table --topic --servers"
)
def _direct_load(spark: SparkSession, args: Namespace) -> None:
    """Load landed proxy logs straight into the keyed table and a topic."""
    source, sites = _resolve_source_and_sites(spark, args)
    lake = Lake(spark, args.lake)
    keyed_load.load_direct(
        read_raw_lines(lake.raw, [Run(args.date, site.name) for site in sites]),
        source,
        read_table(spark, args.tables, "proxy_users"),
        lake.quarantine,
        table=None if args.no_table else keyed_load.direct_table(lake),
        topic=(
            Topic(args.topic, args.servers, f"{args.lake}/topics")
            if args.topic
            else None
        ),
    )


@_register_command("keyed-load", "--input --lake --quarantine")
def _keyed_load(spark: SparkSession, args: Namespace) -> None:
    """Upsert enriched TSV files into the keyed table."""
    table = keyed_load.bulk_table(Lake(spark, args.lake))
    keyed_load.bulk_load(read_tsv_lines(spark, args.input), table, args.quarantine)


@_register_command("compact-keyed", "--lake")
def _compact_keyed(spark: SparkSession, args: Namespace) -> None:
    """Compact the keyed table's loads into one to avoid a shuffle on read."""
    keyed_load.bulk_table(Lake(spark, args.lake)).compact()


@_register_command("reindex", "--lake --tables --date --lookback")
def _reindex(spark: SparkSession, args: Namespace) -> None:
    """Rebuild recent daily partitions of the rollup store and report sites with no data."""
    lake = Lake(spark, args.lake)
    sites = read_sites(spark, args.tables)
    log_df = reindex.read_index_input(lake.log, [args.date], args.lookback)
    reindex.reindex(
        log_df, lake.store, args.date, args.lookback, [site.name for site in sites]
    )


@_register_command("backfill", "--lake --progress --date --through --lookback")
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Replay the index job over a range of run dates, resuming where it stopped."""
    lake = Lake(spark, args.lake)
    dates = _run_dates(args)
    log_df = reindex.read_index_input(lake.log, dates, args.lookback)
    reindex.backfill(
        log_df, lake.store, args.progress, dates[0], dates[-1], lookback=args.lookback
    )


@_register_command("merge-late", "--lake --lookback")
def _merge_late(spark: SparkSession, args: Namespace) -> int:
    """Move late-arriving rows to the delta area and merge them into existing rollup partitions."""
    lake = Lake(spark, args.lake)
    late.move_late_folders(lake.log, lake.delta, args.lookback)
    return 1 if late.merge_deltas(lake.delta, lake.store).changed_days else 0


@_register_command("compact", "--lake --date --through --rows-per-shard")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact daily partitions of the rollup store into evenly sized shards."""
    store = Lake(spark, args.lake).store
    compaction.compact(
        store.read((day,) for day in _run_dates(args)), store, args.rows_per_shard
    )


@_register_command("index-tsv", "--input --store --quarantine")
def _index_tsv(spark: SparkSession, args: Namespace) -> None:
    """Aggregate enriched TSV files, including late-arriving rows, into a rollup store."""
    lines_df = read_tsv_lines(spark, args.input)
    rollup.index_tsv(lines_df, rollup_table(spark, args.store), args.quarantine)


@_register_command("index-spec", "--spec --store --data-source --interval --paths")
def _index_spec(spark: SparkSession, args: Namespace) -> None:
    """Run the rollup that a JSON spec describes."""
    rollup_spec = _read_spec(args.spec).overridden(
        args.data_source, args.interval, args.paths
    )
    spec.index_files(rollup_spec, spec.spec_store(spark, args.store))


@_register_command("stream-ingest", "--deliveries --lake --tables")
def _stream_ingest(spark: SparkSession, args: Namespace) -> int:
    """Parse and enrich the proxy files that have arrived since the last call."""
    lake = Lake(spark, args.lake)
    sites = read_sites(spark, args.tables)
    users_df = read_table(spark, args.tables, "proxy_users")
    return 1 if ingest_deliveries(args.deliveries, sites, users_df, lake).failed else 0


@_register_command("inventory", "--deliveries --lake --source --output")
def _inventory(spark: SparkSession, args: Namespace) -> None:
    """List the files at every stage, in the form of the file_listing table."""
    _write_or_show(
        build_inventory(Lake(spark, args.lake, args.source), args.deliveries),
        args.output,
    )


@_register_command("file-diff", "--delivered --copied --output")
def _file_diff(spark: SparkSession, args: Namespace) -> None:
    """Find the file names that one listing has and the other lacks."""
    delivered_df, copied_df = map(spark.read.parquet, (args.delivered, args.copied))
    _write_or_show(discovery.find_new_file_names(delivered_df, copied_df), args.output)


@_register_command("query", "name --tables --output")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a folder of input tables."""
    queries = discover_queries()
    if args.name not in queries:
        raise SystemExit(
            f"unknown query {args.name}; choose from: {', '.join(queries)}"
        )
    _write_or_show(queries[args.name](spark, args.tables), args.output)


def _resolve_source_and_sites(
    spark: SparkSession, args: Namespace
) -> tuple[LogSource, list[Site]]:
    """Resolve the log source and sites to process. Access logs accept any web server as a site."""
    is_built_in = args.source in ("proxy", ACCESS_SOURCE.name)
    configs = [] if is_built_in else read_source_settings(spark, args.tables)
    source_sites = [
        site for cfg in configs if cfg.name == args.source for site in cfg.sites
    ]
    known_sites = {
        site.name: site
        for site in (read_sites(spark, args.tables) if is_built_in else source_sites)
    }
    site_names = sorted(set(args.site or known_sites))
    unknown_sites = [name for name in site_names if name not in known_sites]
    if unknown_sites and args.source != ACCESS_SOURCE.name:
        raise SystemExit(f"no settings for site {', '.join(unknown_sites)}")
    sites = [known_sites.get(name, Site(name)) for name in site_names]
    return log_source(args.source, sites, configs, args.by_device), sites


def _read_spec(path: Path) -> RollupSpec:
    return RollupSpec.from_json(path.stem, path.read_text(encoding="utf-8"))


def _run_dates(args: Namespace) -> list[date]:
    if args.through and args.through < args.date:
        raise SystemExit(f"--through {args.through} is before --date {args.date}")
    return reindex.days_between(args.date, args.through or args.date)


def _build_load_settings(args: Namespace) -> LoadSettings:
    return LoadSettings(
        case_rules=args.case_rules,
        output_files=args.output_files,
        write_keyed_copy=args.keyed_copy,
        write_addresses=args.addresses,
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)
