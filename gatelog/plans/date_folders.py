"""File listing queries over the date folders of the enriched zone."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelog.functions.arrival import EARLY_DAYS, LOOKBACK_DAYS
from gatelog.functions.measures import row_count
from gatelog.functions.times import (
    DATE_FOLDER_FORMAT,
    day_interval,
    folder_date,
    interval_text,
)
from gatelog.sources.listing import ENRICHED, SOURCE_RUN_KEY, is_at_stage, read_listing

# Entries that are not date folders: job success markers, undated rows and listing error messages.
IGNORED_ENTRY_PATTERNS = ("_SUCCESS", "null", "No such file or directory")


def date_folder_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the date folders of the enriched zone with their dates, intervals and sizes."""
    entries = with_folder_entries(
        read_listing(spark, tables_dir).filter(is_at_stage(ENRICHED))
    )
    folder_key = (*SOURCE_RUN_KEY, "entry", "folder_date")
    return (
        entries.filter(~_is_ignored())
        .groupBy(*folder_key, "rel_path")
        .agg(F.max("size_bytes").alias("size_bytes"))
        .groupBy(*folder_key)
        .agg(
            day_interval(F.col("folder_date")).alias("day_interval"),
            row_count("file_count"),
            F.sum("size_bytes").alias("total_bytes"),
        )
    )


def reindex_manifest(
    spark: SparkSession, tables_dir: str, lookback: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return the interval and enriched input folders for each daily index job."""
    listing = read_listing(spark, tables_dir, "proxy").filter(is_at_stage(ENRICHED))
    index_dates = listing.selectExpr("run_date AS index_date").distinct()
    folders = (
        with_folder_entries(listing)
        .filter(~_is_ignored())
        .select("run_date", "entry", "folder_date")
    )
    rebuild_dates = F.explode(
        F.sequence("folder_date", F.date_add("folder_date", lookback))
    )
    interval = interval_text(
        F.date_sub("index_date", lookback), F.date_add("index_date", 1)
    )
    return (
        folders.distinct()
        .withColumn("index_date", rebuild_dates)
        .filter(F.datediff("index_date", "run_date").between(0, lookback + EARLY_DAYS))
        .join(
            F.broadcast(index_dates), "index_date", "left_semi"
        )  # Small: one row per day
        .select(
            "index_date",
            F.concat("entry", F.lit("/*")).alias("input_path"),
            "folder_date",
            interval.alias("index_interval"),
        )
        .distinct()
    )


def data_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the half-open event date range of each run's enriched output."""
    return get_event_date_ranges(
        read_listing(spark, tables_dir), today=F.date_add("run_date", 1)
    )


def get_event_date_ranges(listing: DataFrame, today: Column) -> DataFrame:
    """Return each run's folder date range, defaulting to `today` if it has no date folders."""
    start = F.coalesce(F.min("folder_date"), today)
    end = F.date_add(F.coalesce(F.max("folder_date"), today), 1)
    return (
        with_folder_entries(listing)
        .groupBy(*SOURCE_RUN_KEY)
        .agg(
            F.count_distinct("folder_date").alias("day_count"),
            start.alias("interval_start"),
            end.alias("interval_end"),
            interval_text(start, end).alias("interval_text"),
        )
    )


def with_folder_entries(listing: DataFrame) -> DataFrame:
    """Add each enriched file's top-level `entry` under its run folder, and its `folder_date`."""
    entry = F.concat_ws("/", "run_dir", F.substring_index("rel_path", "/", 1))
    entries = listing.withColumn("entry", F.when(is_at_stage(ENRICHED), entry))
    date_text = F.right("entry", F.lit(len(DATE_FOLDER_FORMAT)))
    return entries.withColumn("folder_date", folder_date(date_text))


def _is_ignored() -> Column:
    return F.col("entry").rlike("|".join(IGNORED_ENTRY_PATTERNS))
