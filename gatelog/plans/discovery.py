"""File listing queries that discover pending files and plan post-load cleanup."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelog.functions.paths import PROCESSED_SUFFIX, file_name
from gatelog.operators.lookup import join_lookup
from gatelog.schema import FILE_KEY
from gatelog.session import new_work_folder
from gatelog.sinks.table import write_table
from gatelog.sources.listing import (
    DELIVERED,
    ENRICHED,
    RAW,
    SOURCE_RUN_KEY,
    is_at_stage,
    read_listing,
)
from gatelog.sources.sites import Site, is_pending, lookup_by_site, read_sites

RENAME = "rename"
DELETE = "delete"

_ACTION_KEY = ["site", "run_date", "action_kind", "from_path"]


def incremental_file_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the names of delivered files that have not been copied to the lake yet."""
    listing = read_listing(spark, tables_dir)
    return find_new_file_names(
        listing.filter(is_at_stage(DELIVERED)), listing.filter(is_at_stage(RAW))
    )


def landing_files_pending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the delivered proxy files that have not been loaded yet."""
    sites = read_sites(spark, tables_dir)
    listing = read_listing(spark, tables_dir, "proxy")
    location = lookup_by_site({site.name: site.location for site in sites}, "string")
    return (
        listing.filter(is_at_stage(DELIVERED) & is_pending(sites))
        .groupBy(*FILE_KEY)
        .agg(
            file_name("rel_path").alias("file_name"),
            location.alias("site_location"),
            F.max("size_bytes").alias("size_bytes"),
            F.max("modified_at").alias("modified_at"),
        )
    )


def landing_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the delivered files to mark as processed and the raw copies to delete after a load."""
    listing = read_listing(spark, tables_dir)
    work_dir = new_work_folder(spark, "cleanup")
    planned = plan_cleanup_actions(listing, read_sites(spark, tables_dir))
    actions = write_table(planned, f"{work_dir}/actions", "action_kind")
    apply_actions_to_listing(listing, actions).write.parquet(f"{work_dir}/listing")
    return actions


def find_new_file_names(
    delivered: DataFrame, copied: DataFrame, group_cols: Sequence[str] = SOURCE_RUN_KEY
) -> DataFrame:
    """Return the distinct file names in `delivered` but not in `copied`, per `group_cols`."""
    name = file_name("rel_path").alias("file_name")
    incoming, existing = (
        listing.select(*group_cols, name) for listing in (delivered, copied)
    )
    return incoming.filter("file_name != ''").distinct().subtract(existing.distinct())


def plan_cleanup_actions(
    listing: DataFrame, sites: Sequence[Site], source: str = "proxy"
) -> DataFrame:
    """Plan cleanup actions for runs that have enriched output, without modifying any files.

    Renames include a `target_exists` flag so that callers can avoid overwriting a file.
    """
    run_key = ["site", "run_date"]
    files = listing.filter(
        (F.col("log_source") == source)
        & F.col("site").isin([site.name for site in sites])
    )
    loaded_runs = files.filter(is_at_stage(ENRICHED)).select(run_key).distinct()
    candidates = files.filter(
        is_at_stage(RAW) | (is_at_stage(DELIVERED) & is_pending(sites))
    )
    candidates = _with_action(candidates).select(_ACTION_KEY).distinct()

    is_rename = F.col("action_kind") == RENAME
    processed_path = F.concat("from_path", F.lit(PROCESSED_SUFFIX))
    delivered = files.filter(is_at_stage(DELIVERED)).select(
        *run_key, _full_path().alias("marked")
    )
    return (
        join_lookup(candidates, loaded_runs, run_key, "left_semi")
        .withColumn("marked", processed_path)
        .join(
            delivered.distinct().withColumn("taken", F.lit(True)),
            [*run_key, "marked"],
            "left",
        )
        .select(
            *_ACTION_KEY,
            F.when(is_rename, F.col("marked")).alias("to_path"),
            F.when(is_rename, F.isnotnull("taken")).alias("target_exists"),
        )
    )


def apply_actions_to_listing(
    listing: DataFrame, actions: DataFrame, source: str = "proxy"
) -> DataFrame:
    """Return the listing that would result from applying the cleanup actions."""
    planned = actions.select(
        *_ACTION_KEY, F.lit(source).alias("log_source"), F.lit(True).alias("due")
    )
    joined = _with_action(listing).join(planned, ["log_source", *_ACTION_KEY], "left")
    suffix = F.when(F.col("due"), PROCESSED_SUFFIX).otherwise("")
    remaining = joined.filter(F.isnull("due") | (F.col("action_kind") == RENAME))
    return remaining.withColumn("rel_path", F.concat("rel_path", suffix)).select(
        listing.columns
    )


def _with_action(listing: DataFrame) -> DataFrame:
    """Add each file's candidate cleanup action. Raw copies are deleted per run folder."""
    return listing.withColumns(
        {
            "action_kind": F.when(is_at_stage(RAW), DELETE).when(
                is_at_stage(DELIVERED), RENAME
            ),
            "from_path": F.when(is_at_stage(RAW), F.col("run_dir")).otherwise(
                _full_path()
            ),
        }
    )


def _full_path() -> Column:
    return F.concat_ws("/", "run_dir", "rel_path")
