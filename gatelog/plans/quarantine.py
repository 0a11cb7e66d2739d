"""Quarantine raw lines that cannot be loaded or have no valid timestamp, for later repair."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelog.plans.lake import QUARANTINE_COLUMNS, Lake
from gatelog.session import new_work_folder
from gatelog.sources.positional import (
    classify_lines,
    is_record,
    is_skipped,
    extract_named_fields,
)
from gatelog.sources.sites import read_sites, site_layout
from gatelog.sources.tables import read_text_table


def raw_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine every rejected or undated raw proxy line, and return the lines with reasons."""
    lines = read_text_table(spark, tables_dir, "proxy_lines")
    parsed = extract_named_fields(
        classify_lines(lines, site_layout(read_sites(spark, tables_dir))), []
    )
    quarantine = Lake(spark, new_work_folder(spark, "quarantine")).quarantine
    quarantine.replace(
        get_quarantined_lines(parsed.withColumn("reason", quarantine_reason()))
    )
    return quarantine.read()


def quarantine_reason() -> Column:
    """Return `kind` for rejected lines, `bad_time` for undated records, and null otherwise."""
    bad_time_reason = F.when(F.isnull("datetime"), "bad_time")
    return F.when(is_record(), bad_time_reason).when(~is_skipped(), F.col("kind"))


def get_quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines with a non-null `reason`, projected to the quarantine schema."""
    return parsed.filter(F.isnotnull("reason")).select(*QUARANTINE_COLUMNS)
