"""Readers for the input tables, each stored as `NAME.parquet` in one folder."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gatelog.functions.measures import all_not_null
from gatelog.schema import ENRICHED_COLUMNS, LINE_COLUMNS, ROLLUP_COLUMNS, schema_of
from gatelog.session import prepare_session

TABLE_COLUMNS = {
    "proxy_sites": (
        "site",
        "base_layout",
        "new_schema",
        "magic_space",
        "site_location",
    ),
    "proxy_lines": LINE_COLUMNS,
    "proxy_log": ("run_date", *ENRICHED_COLUMNS),
    "enriched_lines": ("line_id", "tsv_path", "raw_line"),
    "rollup_store": ROLLUP_COLUMNS,
    "proxy_users": ("cs_username", "vid", "vzeid", "updated_at"),
    "staff_directory": tuple(
        "vid snapshot_date company_name org_unit manager_vid staff_status".split()
    ),
    "file_listing": tuple(
        "run_dir rel_path log_source site stage run_date size_bytes line_count modified_at".split()
    ),
    "segment_dumps": (
        "dump_id",
        "data_source",
        "fetched_at",
        "http_status",
        "body_json",
    ),
    "index_specs": ("spec_name", "spec_json"),
    "access_lines": ("line_id", "web_server", "run_date", "raw_line"),
    "source_lines": (*LINE_COLUMNS, "log_source"),
    "source_settings": tuple("""
        log_source sites site_location field_delimiter field_names time_field time_form login_field
        bytes_field case_rules
        """.split()),
}

MAX_SETTINGS_ROWS = 10_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, treating naive timestamps as UTC."""
    prepare_session(spark)
    return spark.read.schema(schema_of(TABLE_COLUMNS[name])).parquet(
        f"{tables_dir}/{name}.parquet"
    )


def read_enriched_log(
    spark: SparkSession, tables_dir: str, *required: str
) -> DataFrame:
    """Read the enriched log, add `event_date` and drop rows where any `required` column is null."""
    log = read_table(spark, tables_dir, "proxy_log").withColumn(
        "event_date", F.to_date("datetime")
    )
    return log.filter(all_not_null(*required)) if required else log


def read_text_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table of raw text with enough partitions to parse it in parallel.

    Parsing costs far more than reading, so a table with too few partitions to utilize the cluster
    is first repartitioned by its id. A large table is never shuffled.
    """
    df = read_table(spark, tables_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    needs_repartition = df.rdd.getNumPartitions() <= parallelism // 2
    return (
        df.repartition(parallelism, TABLE_COLUMNS[name][0]) if needs_repartition else df
    )


def collect_settings(settings: DataFrame) -> list[Row]:
    """Collect a manually maintained settings table, raising ValueError if it is too large."""
    rows = settings.take(MAX_SETTINGS_ROWS + 1)
    if len(rows) > MAX_SETTINGS_ROWS:
        raise ValueError(f"a settings table may hold at most {MAX_SETTINGS_ROWS} rows")
    return rows


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    nulls = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(1).selectExpr(*nulls).filter("false")
