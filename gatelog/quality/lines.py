"""Data quality checks on the lines of raw and enriched files."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelog.functions.arrival import FUTURE, IN_WINDOW, LATE, UNDATED, arrival_class
from gatelog.functions.measures import most_frequent, row_count, sum_columns, total
from gatelog.functions.times import folder_date, parse_run_folder_date
from gatelog.operators.columns import with_column_once
from gatelog.operators.enrich import with_staff_ids
from gatelog.operators.lookup import join_lookup
from gatelog.schema import FILE_KEY
from gatelog.session import materialize
from gatelog.sources.layouts import PROXY_LAYOUTS
from gatelog.sources.positional import (
    classify_lines,
    is_record,
    is_skipped,
    layout_property,
    extract_named_fields,
)
from gatelog.sources.sites import Site, read_sites, site_layout
from gatelog.sources.tables import read_table, read_text_table
from gatelog.sources.tsv import parse_tsv


def layout_conformance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect schema drift by comparing each raw file's modal field count with its site's layout."""
    return summarize_field_counts(
        read_text_table(spark, tables_dir, "proxy_lines"), read_sites(spark, tables_dir)
    )


def drifted_file_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reparse drifted files with the layout matching their field count; count recovered lines."""
    lines = read_text_table(spark, tables_dir, "proxy_lines")
    return (
        extract_named_fields(
            reclassify_drifted_files(lines, read_sites(spark, tables_dir)), []
        )
        .groupBy(
            *FILE_KEY,
            layout_property(lambda layout: layout.name).alias("layout"),
            layout_property(lambda layout: layout.has_extra_field).alias("extra_field"),
        )
        .agg(
            F.count_if(is_record()).alias("record_lines"),
            F.count("datetime").alias("dated_lines"),
            F.count_if(~is_record() & ~is_skipped()).alias("rejected_lines"),
        )
    )


def reclassify_drifted_files(lines: DataFrame, sites: Sequence[Site]) -> DataFrame:
    """Reclassify the lines of drifted files. The field count uniquely identifies a layout."""
    field_counts = F.lit([len(layout.fields) for layout in PROXY_LAYOUTS])
    layout_index = (
        (F.array_position(field_counts, F.col("usual_fields")) - 1)
        .cast("int")
        .alias("fitting")
    )
    drifted_files = (
        summarize_field_counts(lines, sites)
        .filter("drifted")
        .select(*FILE_KEY, layout_index)
    )
    drifted_lines = join_lookup(
        lines, materialize(drifted_files.filter("fitting >= 0")), FILE_KEY, "inner"
    )
    return classify_lines(drifted_lines, F.col("fitting")).drop("fitting")


def summarize_field_counts(lines: DataFrame, sites: Sequence[Site]) -> DataFrame:
    """Return expected and modal field counts, plus line counts, for each file of a known site."""
    layout_index = site_layout(sites)
    group_cols = (*FILE_KEY, "layout", "fields_expected")
    modal_field_count = most_frequent("width", "data_lines")
    return (
        classify_lines(lines.filter(layout_index.isNotNull()), layout_index)
        .withColumn("layout", layout_property(lambda layout: layout.name))
        .groupBy(
            *group_cols, F.when(~is_skipped(), F.col("fields_found")).alias("width")
        )
        .agg(
            F.count_if(~is_skipped()).alias("data_lines"),
            F.count_if(is_record()).alias("record_lines"),
        )
        .groupBy(*group_cols)
        .agg(
            *sum_columns("data_lines", "record_lines"),
            modal_field_count.alias("usual_fields"),
            (modal_field_count != F.col("fields_expected"))
            .eqNullSafe(True)
            .alias("drifted"),
        )
    )


def load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each run's raw lines by outcome: skipped, rejected, or loaded (per arrival class)."""
    lines = read_text_table(spark, tables_dir, "proxy_lines")
    classified = classify_lines(lines, site_layout(read_sites(spark, tables_dir)))
    outcome = (
        F.when(is_skipped(), "skipped")
        .when(is_record(), arrival_class())
        .otherwise("rejected")
    )
    line_outcomes = extract_named_fields(classified, ["cs_username"]).select(
        "site", "run_date", "cs_username", outcome.alias("fate")
    )
    outcome_by_column = {
        "skipped": "skipped",
        "rejected": "rejected",
        "undated": UNDATED,
        "future": FUTURE,
        "in_window": IN_WINDOW,
        "late": LATE,
    }
    return (
        with_staff_ids(line_outcomes, read_table(spark, tables_dir, "proxy_users"))
        .groupBy("site", "run_date")
        .agg(
            row_count("line_count"),
            *(
                F.count_if(F.col("fate") == value).alias(name)
                for name, value in outcome_by_column.items()
            ),
            F.count("vid").alias("with_vid"),
        )
    )


def enriched_folder_scan(
    spark: SparkSession, tables_dir: str, source_root: str = "/lake/proxy"
) -> DataFrame:
    """Count files, lines, and malformed or misfiled lines in each enriched date partition."""
    return scan_enriched_folders(
        read_text_table(spark, tables_dir, "enriched_lines"), source_root
    )


def scan_enriched_folders(lines: DataFrame, source_root: str) -> DataFrame:
    """Validate TSV lines against the site and date encoded in their path under `source_root`."""
    pattern = rf"\A{re.escape(source_root)}/([^/]+)/enriched/([0-9/]{{10}})/date=([^/]+)/[^/]+\z"
    site, run_folder, date_text = (
        F.regexp_extract("tsv_path", pattern, n) for n in (1, 2, 3)
    )
    # Pre-aggregate so that each path is parsed a few times rather than once per line.
    line_counts = (
        parse_tsv(lines, ["site", "datetime"])
        .selectExpr(
            "tsv_path", "valid", "site AS own_site", "date(datetime) AS own_date"
        )
        .groupBy("tsv_path", "valid", "own_site", "own_date")
        .agg(row_count("lines"))
    )
    partition_values = F.struct(
        site.alias("site"),
        parse_run_folder_date(run_folder).alias("run_date"),
        folder_date(date_text).alias("folder_date"),
    )
    is_misfiled = F.expr(
        "valid AND NOT (own_site <=> site AND own_date <=> folder_date)"
    )
    return (
        with_column_once(line_counts, "folder", partition_values)
        .select("*", "folder.*")
        .filter(F.isnotnull("run_date"))
        .groupBy("site", "run_date", "folder_date")
        .agg(
            F.count_distinct("tsv_path").alias("file_count"),
            F.sum("lines").alias("line_count"),
            total(F.when(~F.col("valid"), F.col("lines"))).alias("invalid_lines"),
            total(F.when(is_misfiled, F.col("lines"))).alias("misfiled_lines"),
        )
    )
