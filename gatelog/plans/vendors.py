"""Parse logs from sites with mixed device layouts or the second vendor's format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelog.functions.urls import parse_url_components
from gatelog.operators.enrich import STANDARD_CASE_RULES, apply_case_rules
from gatelog.plans.lake import Lake
from gatelog.plans.quarantine import quarantine_reason, get_quarantined_lines
from gatelog.session import new_work_folder
from gatelog.sinks.table import Table
from gatelog.sources.layouts import SECOND_VENDOR_LAYOUT
from gatelog.sources.positional import (
    classify_lines,
    is_record,
    layout_property,
    extract_named_fields,
)
from gatelog.sources.sites import Site, device_layout, read_sites, site_layout
from gatelog.sources.spool import restore_as_files
from gatelog.sources.tables import read_text_table

# Maps the second vendor's field names to canonical column names.
CANONICAL_NAMES = {
    "s_action": "action",
    "sc_status": "sc_status",
    "sc_bytes": "bytes_in",
    "cs_bytes": "bytes_out",
    "cs_method": "cs_method",
    "cs_username": "src_user",
    "c_ip": "src_ip",
    "cs_host": "dst_host",
    "s_ip": "dst_ip",
    "cs_uri_port": "dst_port",
    "rs_content_type": "content_type",
    "cs_auth_group": "auth_group",
    "cs_categories": "category",
    "cs_user_agent": "cs_user_agent",
    "cs_uri": "cs_uri_path",
}


def vendor_canonical_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the second vendor's logs with canonical column names and parsed URL components."""
    sites_with_layout = [site for site in read_sites(spark, tables_dir) if site.layout]
    sites = [
        site
        for site in sites_with_layout
        if site.layout.name == SECOND_VENDOR_LAYOUT.name
    ]
    lake = Lake(spark, new_work_folder(spark, "vendor-load"))
    lines = read_text_table(spark, tables_dir, "proxy_lines")
    lines = lines.filter(F.col("site").isin([site.name for site in sites]))
    return load_second_vendor(
        restore_as_files(lines, f"{lake.root}/spool"), sites, lake.quarantine
    )


def device_layout_dispatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse each file with its device layout; `recovered` flags lines the site layout rejects."""
    sites = read_sites(spark, tables_dir)
    fields = ("c_ip", "cs_username", "cs_host", "sc_status", "sc_bytes", "cs_bytes")
    classified = classify_lines(
        read_text_table(spark, tables_dir, "proxy_lines"), device_layout(sites)
    )
    records = extract_named_fields(classified.filter(is_record()), fields)
    site_field_count = layout_property(
        lambda layout: len(layout.fields), layout_no=site_layout(sites)
    )
    return apply_case_rules(records, STANDARD_CASE_RULES).select(
        "line_id",
        "site",
        layout_property(lambda layout: layout.name).alias("layout"),
        layout_property(lambda layout: layout.has_extra_field).alias("extra_field"),
        "datetime",
        *fields,
        (F.col("fields_found") != site_field_count).alias("recovered"),
    )


def load_second_vendor(
    lines: DataFrame, sites: Sequence[Site], quarantine: Table
) -> DataFrame:
    """Parse layout V lines, quarantine invalid ones, and return records in the canonical schema."""
    parsed = extract_named_fields(
        classify_lines(lines, site_layout(sites)), [*CANONICAL_NAMES, "cs_url"]
    )
    runs = lines.select(*quarantine.partition_by).distinct().collect()
    rejected = get_quarantined_lines(parsed.withColumn("reason", quarantine_reason()))
    quarantine.replace(rejected, scope=runs)
    return parsed.filter(is_record()).select(
        "line_id",
        "site",
        "datetime",
        *(F.col(field).alias(name) for field, name in CANONICAL_NAMES.items()),
        *(
            component.alias(name)
            for name, component in parse_url_components("cs_url").items()
        ),
    )
