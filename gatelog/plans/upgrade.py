"""Upgrade stored data: migrate the TSV schema, refresh staff ids and add directory attributes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelog.operators.enrich import with_directory, with_staff_ids
from gatelog.plans.rollup import quarantine_tsv_lines
from gatelog.schema import ENRICHED_COLUMNS, LEGACY_ENRICHED_COLUMNS
from gatelog.session import run_concurrently, new_work_folder
from gatelog.sinks.table import Table
from gatelog.sources.tables import read_enriched_log, read_table, read_text_table
from gatelog.sources.tsv import split_tsv, width_reject_reason, replace_line_breaks


def enriched_width_upgrade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Migrate legacy 54-column TSV lines to the 68-column schema so they can be indexed."""
    work_dir = new_work_folder(spark, "width-upgrade")
    lines = read_text_table(spark, tables_dir, "enriched_lines")
    return upgrade_tsv(lines, f"{work_dir}/lines", f"{work_dir}/quarantine")


def user_lookup_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the log with current staff ids, and return the requests whose ids changed."""
    log = read_table(spark, tables_dir, "proxy_log")
    users = read_table(spark, tables_dir, "proxy_users")
    refreshed_table = Table(
        spark, new_work_folder(spark, "refreshed-log"), log.schema, ["run_date"]
    )
    # Skip the rebalance: the log is stored in load order, so it is already clustered by run.
    refreshed_table.replace(refresh_staff_ids(log, users), rebalance=False)
    return find_staff_id_changes(log, users)


def directory_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich each request with company, org unit and manager from the latest staff directory."""
    requests = read_enriched_log(spark, tables_dir).select(
        "uuid", "site", "datetime", "cs_username", "vid"
    )
    enriched = with_directory(
        requests, read_table(spark, tables_dir, "staff_directory")
    )
    directory_columns = ("in_directory", "company_name", "org_unit", "manager_vid")
    return enriched.select(*requests.columns, *directory_columns)


def upgrade_tsv(lines: DataFrame, output_path: str, quarantine_path: str) -> DataFrame:
    """Write legacy and current lines to a new folder as 68-column TSV, and return them.

    The result replaces `raw_line` with `tsv_line` and `upgraded`. Lines whose field count matches
    neither schema are quarantined.
    """
    parsed = split_tsv(lines)
    is_legacy = F.col("fields_found").eqNullSafe(len(LEGACY_ENRICHED_COLUMNS))
    legacy_fields = {
        name: f"fields[{i}]" for i, name in enumerate(LEGACY_ENRICHED_COLUMNS)
    }
    fields_sql = ", ".join(legacy_fields.get(name, "''") for name in ENRICHED_COLUMNS)
    upgraded_line = F.when(
        is_legacy, F.expr(rf"concat_ws('\t', {fields_sql})")
    ).otherwise(F.col("raw_line"))

    validated = parsed.withColumn("reason", F.when(~is_legacy, width_reject_reason()))
    valid_lines = validated.filter(F.isnull("reason")).select(
        *lines.drop("raw_line").columns,
        upgraded_line.alias("tsv_line"),
        is_legacy.alias("upgraded"),
    )
    run_concurrently(
        lines.sparkSession,
        lambda: valid_lines.select(replace_line_breaks(F.col("tsv_line"))).write.text(
            output_path
        ),
        lambda: quarantine_tsv_lines(
            validated.select(*lines.columns, "reason"), quarantine_path
        ),
    )
    return valid_lines


def refresh_staff_ids(log: DataFrame, users: DataFrame) -> DataFrame:
    """Return the log with `vid` and `vzeid` refreshed from the user lookup."""
    return with_staff_ids(log.drop("vid", "vzeid"), users).select(log.columns)


def find_staff_id_changes(log: DataFrame, users: DataFrame) -> DataFrame:
    """Return the old and new staff ids of each request changed by a refresh, deduplicated."""
    request_columns = ("uuid", "site", "run_date", "cs_username")
    old_ids = log.selectExpr(*request_columns, "vid AS old_vid", "vzeid AS old_vzeid")
    comparison = with_staff_ids(old_ids, users).selectExpr(
        *request_columns, "old_vid", "vid AS new_vid", "old_vzeid", "vzeid AS new_vzeid"
    )
    return comparison.filter(
        "NOT (old_vid <=> new_vid AND old_vzeid <=> new_vzeid)"
    ).distinct()
