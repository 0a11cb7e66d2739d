"""Load tables keyed by site and uuid, for point lookups of individual requests."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from gatelog.functions.text import LIST_SEPARATOR
from gatelog.operators.enrich import STANDARD_CASE_RULES
from gatelog.plans.lake import Lake
from gatelog.plans.load import LOADED_COLUMNS, enrich_lines
from gatelog.plans.quarantine import get_quarantined_lines
from gatelog.plans.rollup import quarantine_tsv_lines
from gatelog.schema import (
    ENRICHED_COLUMNS,
    FILE_KEY,
    LEGACY_ENRICHED_COLUMNS,
    RUN_KEY,
    schema_of,
)
from gatelog.session import cached, run_concurrently, new_work_folder
from gatelog.sinks.keyed import first_per_key, upsert
from gatelog.sinks.table import Table
from gatelog.sinks.topic import Topic, encode_messages
from gatelog.sinks.versioned import VersionedTable
from gatelog.sources.positional import is_record
from gatelog.sources.registry import LogSource, proxy_source
from gatelog.sources.sites import read_sites
from gatelog.sources.spool import restore_as_files
from gatelog.sources.tables import read_table, read_text_table
from gatelog.sources.tsv import validate_tsv, key_reject_reason

REQUEST_KEY = ("site", "uuid")

# The direct load also lowercases usernames, and preserves the case of virus names.
DIRECT_CASE_RULES = {
    "cs_username": "lower",
    **{
        name: rule for name, rule in STANDARD_CASE_RULES.items() if name != "x_virus_id"
    },
}


def proxy_direct_table_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load raw proxy logs directly into a keyed table and a topic, and return the table."""
    lake = Lake(spark, new_work_folder(spark, "direct-load"))
    lines = restore_as_files(
        read_text_table(spark, tables_dir, "proxy_lines"), f"{lake.root}/spool"
    )
    source = proxy_source(read_sites(spark, tables_dir))
    users = read_table(spark, tables_dir, "proxy_users")
    table = direct_table(lake)
    load_direct(
        lines,
        source,
        users,
        lake.quarantine,
        table,
        Topic(folder=f"{lake.root}/topics"),
    )
    return table.read().select(*LOADED_COLUMNS)


def keyed_bulk_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bulk-load the last enriched TSV line per key into a keyed table, and return the table."""
    lake = Lake(spark, new_work_folder(spark, "bulk-load"))
    table = bulk_table(lake)
    bulk_load(
        read_text_table(spark, tables_dir, "enriched_lines"),
        table,
        f"{lake.root}/quarantine",
    )
    return table.read().select(
        *REQUEST_KEY,
        *"datetime cs_username cs_host sc_bytes cs_bytes".split(),
        F.array_size("categories").alias("category_count"),
        F.get("categories", 0).alias("first_category"),
    )


def direct_table(lake: Lake) -> Table:
    """Return the direct load table. Each uuid derives from its run, so keys never change run."""
    schema = schema_of(("line_id", "run_date", *LEGACY_ENRICHED_COLUMNS))
    return Table(lake.spark, lake.table_path("direct"), schema, RUN_KEY)


def bulk_table(lake: Lake) -> VersionedTable:
    """Return the bulk load table, which also stores the category list as an array."""
    schema = schema_of(ENRICHED_COLUMNS).add("categories", ArrayType(StringType()))
    return VersionedTable(
        lake.spark, lake.table_path("keyed"), schema, _get_latest_by_batch
    )


def load_direct(
    lines: DataFrame,
    source: LogSource,
    users: DataFrame,
    quarantine: Table,
    table: Table | None = None,
    topic: Topic | None = None,
) -> None:
    """Enrich raw proxy lines, upsert them into `table` and publish them to `topic`.

    Both sinks are optional. Any set of complete files can be loaded, in any order and more
    than once.
    """
    source = replace(
        source, columns=LEGACY_ENRICHED_COLUMNS, case_rules=DIRECT_CASE_RULES
    )
    with cached(enrich_lines(lines, source, users)) as df:
        records = df.filter(is_record())
        writes = [
            lambda: upsert(
                quarantine, get_quarantined_lines(df), (*FILE_KEY, "line_id")
            )
        ]
        if table:
            writes.append(
                lambda: upsert(table, records.select(table.schema.names), REQUEST_KEY)
            )
        if topic:
            writes.append(
                lambda: topic.publish(encode_messages(records, source.columns))
            )
        run_concurrently(quarantine.spark, *writes)


def bulk_load(lines: DataFrame, table: VersionedTable, quarantine_path: str) -> None:
    """Deduplicate TSV lines by key, keeping the highest `line_id`, and upsert them into `table`."""
    with cached(validate_tsv(lines, key_reject_reason())) as parsed:
        valid_rows = parsed.filter(F.isnull("reason")).select(
            "line_id", *ENRICHED_COLUMNS
        )
        latest = first_per_key(valid_rows, REQUEST_KEY, F.desc("line_id"))
        latest = latest.withColumn(
            "categories", F.split("cs_categories", LIST_SEPARATOR)
        )
        run_concurrently(
            lines.sparkSession,
            lambda: table.append(latest),
            lambda: quarantine_tsv_lines(
                parsed.select(*lines.columns, "reason"), quarantine_path
            ),
        )


def _get_latest_by_batch(versions: DataFrame) -> DataFrame:
    return first_per_key(versions, REQUEST_KEY, F.desc("batch"))
