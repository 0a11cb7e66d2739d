"""Scan the file system to build the file listing used by discovery and monitoring queries."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelog.functions.measures import sum_columns
from gatelog.plans.lake import Lake
from gatelog.schema import FILE_KEY
from gatelog.sinks.zone import TextZone
from gatelog.sources.listing import DELIVERED, ENRICHED, RAW
from gatelog.sources.raw_zone import read_landed_parts
from gatelog.sources.tables import TABLE_COLUMNS
from gatelog.sources.text_files import list_files


def build_inventory(lake: Lake, deliveries_path: str) -> DataFrame:
    """List a source's delivered, raw and enriched files. Only raw files have line counts."""
    parts_by_file = read_landed_parts(lake.raw).groupBy(*FILE_KEY, "run_dir")
    modified_at = F.max("modified_at").alias("modified_at")
    files_by_stage = {
        DELIVERED: list_files(
            lake.spark, TextZone(lake.spark, deliveries_path, "rawdata").runs()
        ),
        RAW: parts_by_file.agg(*sum_columns("size_bytes", "line_count"), modified_at),
        ENRICHED: list_files(lake.spark, lake.enriched.runs()),
    }
    listings = (
        files.withColumn("stage", F.lit(stage))
        for stage, files in files_by_stage.items()
    )
    listing = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), listings
    )
    listing = listing.withColumn("log_source", F.lit(lake.source))
    return listing.select(*TABLE_COLUMNS["file_listing"])
