"""Build the rollup store from the enriched log or from enriched TSV files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelog.operators.buckets import count_rows_per_day, use_small_splits
from gatelog.operators.rollup import roll_up
from gatelog.plans.lake import rollup_table
from gatelog.schema import BYTE_COLUMNS, DIMENSIONS
from gatelog.session import cached, run_concurrently, new_work_folder
from gatelog.sinks.table import Table
from gatelog.sources.tables import read_enriched_log, read_text_table
from gatelog.sources.tsv import (
    TSV_REJECT_REASONS,
    index_reject_reason,
    validate_tsv,
    restore_as_tsv,
)

logger = logging.getLogger(__name__)


def daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the full daily rollup: request and byte totals grouped by day and 33 dimensions."""
    store = rollup_table(spark, new_work_folder(spark, "store"))
    index_log(read_enriched_log(spark, tables_dir), store)
    return store.read()


def tsv_index_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate enriched TSV files, roll them up by day, and return the written store."""
    work_dir = new_work_folder(spark, "tsv-index")
    lines = restore_as_tsv(
        read_text_table(spark, tables_dir, "enriched_lines"), f"{work_dir}/tsv"
    )
    store = rollup_table(spark, f"{work_dir}/store")
    index_tsv(lines, store, f"{work_dir}/quarantine")
    return store.read()


def index_log(log: DataFrame, store: Table) -> int:
    """Overwrite the rollup for each event date in `log`, and return the undated row count."""
    daily_counts = count_rows_per_day(log)
    with use_small_splits(log.sparkSession):
        store.replace(roll_up(log, sizes=daily_counts), rebalance=False)
    undated_count = daily_counts.get(None, 0)
    logger.info("%d undated rows are not in the rollup", undated_count)
    return undated_count


def index_tsv(lines: DataFrame, store: Table, quarantine_path: str) -> None:
    """Overwrite the rollup for each event date in the TSV lines, and quarantine invalid lines."""
    with cached(
        validate_tsv(
            lines, index_reject_reason(), (*DIMENSIONS, *BYTE_COLUMNS, "datetime")
        )
    ) as validated:
        rollup = roll_up(validated.withColumn("event_date", F.to_date("datetime")))
        run_concurrently(
            store.spark,
            lambda: store.replace(rollup, rebalance=False),
            lambda: quarantine_tsv_lines(
                validated.select(*lines.columns, "reason"), quarantine_path
            ),
        )


def quarantine_tsv_lines(validated: DataFrame, path: str) -> None:
    """Overwrite the quarantine table at `path` with the lines that have a non-null `reason`."""
    quarantine = Table(validated.sparkSession, path, validated.schema, ["reason"])
    quarantine.replace(
        validated.filter(F.isnotnull("reason")),
        scope=[(reason,) for reason in TSV_REJECT_REASONS],
    )
