"""File listing for each pipeline stage: delivered, copied to the data lake, and enriched."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelog.sources.tables import read_table

DELIVERED = "local"
RAW = "raw"
ENRICHED = "enriched"
STAGES = (DELIVERED, RAW, ENRICHED)

SOURCE_RUN_KEY = ("log_source", "site", "run_date")


def read_listing(
    spark: SparkSession, tables_dir: str, log_source: str | None = None
) -> DataFrame:
    """Read the file listing, optionally filtered by `log_source`."""
    listing = read_table(spark, tables_dir, "file_listing")
    return (
        listing
        if log_source is None
        else listing.filter(F.col("log_source") == log_source)
    )


def is_at_stage(stage: str) -> Column:
    """Return a predicate matching files at the given pipeline stage."""
    return F.col("stage") == stage
