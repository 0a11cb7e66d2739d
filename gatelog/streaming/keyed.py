"""Streaming jobs that maintain tables with one row per key, regardless of arrival order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gatelog.functions.arrival import EARLY_DAYS, lag_days
from gatelog.functions.measures import (
    all_not_null,
    row_count,
    first_and_last_seen,
    sum_columns,
)
from gatelog.functions.text import empty_to_null
from gatelog.operators.buckets import use_small_splits, spread_by_day
from gatelog.plans.keyed_load import REQUEST_KEY
from gatelog.schema import ENRICHED_COLUMNS, schema_of
from gatelog.session import cached, new_work_folder
from gatelog.sinks.keyed import first_per_key
from gatelog.sinks.table import Table
from gatelog.sinks.versioned import VersionedTable
from gatelog.sources.tables import read_enriched_log, read_text_table
from gatelog.sources.tsv import validate_tsv, key_reject_reason
from gatelog.streaming.batches import append_batch, batch_table, upsert_updates
from gatelog.streaming.replay import DELIVERIES, replay_lines, replay_runs

ADDRESS_OWNER_COLUMNS = (
    "site",
    "c_ip",
    "cs_username",
    "first_seen",
    "last_seen",
    "cnt",
)
VERSIONED_COLUMNS = ("line_id", *ENRICHED_COLUMNS, "version_count")

REQUESTS_PER_BUCKET = 150_000


def stream_keyed_upsert(
    spark: SparkSession, tables_dir: str, num_deliveries: int = DELIVERIES
) -> DataFrame:
    """Upsert a stream of out-of-order enriched lines into the keyed table and return its rows."""
    work_dir = new_work_folder(spark, "stream-upsert")
    lines = read_text_table(spark, tables_dir, "enriched_lines")
    table = streamed_keyed_table(spark, f"{work_dir}/table")
    quarantine = batch_table(
        spark, f"{work_dir}/quarantine", (*lines.columns, "reason")
    )
    job = partial(upsert_lines, table=table, quarantine=quarantine)
    replay_lines(lines, job, work_dir, num_deliveries, newest_first=True)
    columns = "line_id datetime cs_username cs_host cs_categories sc_bytes cs_bytes version_count"
    return table.read().select(*REQUEST_KEY, *columns.split())


def streamed_keyed_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the target table for `upsert_lines`. Compact it periodically, between job runs."""
    return VersionedTable(
        spark, path, schema_of(VERSIONED_COLUMNS), _get_latest_versions
    )


def upsert_lines(
    lines: DataFrame, table: VersionedTable, quarantine: Table
) -> list[DataStreamWriter]:
    """Upsert the TSV line with the highest `line_id` per key, and count each key's versions."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(validate_tsv(batch_df, key_reject_reason())) as validated_df:
            append_batch(
                quarantine, validated_df.filter(F.isnotnull("reason")), batch_id
            )
            versions = validated_df.filter(F.isnull("reason")).withColumn(
                "version_count", F.lit(1)
            )
            table.append(
                _get_latest_versions(versions.select(*VERSIONED_COLUMNS)), batch_id
            )

    return [lines.writeStream.foreachBatch(write_batch)]


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    counts_df = versions.groupBy(*REQUEST_KEY).agg(*sum_columns("version_count"))
    latest_df = first_per_key(
        versions.drop("version_count"), REQUEST_KEY, F.desc("line_id")
    )
    return latest_df.join(counts_df, list(REQUEST_KEY))


def stream_ip_owner(
    spark: SparkSession, tables_dir: str, num_deliveries: int = DELIVERIES
) -> DataFrame:
    """Stream the latest username for each client IP into a table and return its rows."""
    work_dir = new_work_folder(spark, "stream-owners")
    owners = Table(
        spark, f"{work_dir}/owners", schema_of(ADDRESS_OWNER_COLUMNS), ["site"]
    )
    log_df = read_enriched_log(spark, tables_dir).select(
        "run_date", "site", "c_ip", "cs_username", "datetime"
    )
    replay_runs(
        log_df, partial(track_address_owners, owners=owners), work_dir, num_deliveries
    )
    return owners.read()


def track_address_owners(rows: DataFrame, owners: Table) -> list[DataStreamWriter]:
    """Upsert the latest username per site and client IP. Streaming state is one row per key.

    Rows dated more than one day ahead are ignored; otherwise clock skew could block later updates
    for an IP.
    """
    address_key = ("site", "c_ip")
    latest_username = F.min(F.struct(-F.unix_micros("datetime"), "cs_username"))[
        "cs_username"
    ]
    latest_df = (
        rows.filter(all_not_null("c_ip", "cs_username") & (lag_days() >= -EARLY_DAYS))
        .groupBy(*address_key)
        .agg(latest_username.alias("cs_username"), *first_and_last_seen(), row_count())
    )
    return [upsert_updates(latest_df, owners, address_key)]


def stream_transaction_dedup(
    spark: SparkSession, tables_dir: str, num_deliveries: int = DELIVERIES
) -> DataFrame:
    """Deduplicate streamed requests and return unique and duplicate counts per site and day."""
    work_dir = new_work_folder(spark, "stream-dedup")
    log_df = read_enriched_log(spark, tables_dir)
    keys = ["site", "event_date"]
    clean = batch_table(
        spark, f"{work_dir}/clean", (*log_df.columns, "request_id"), "event_date"
    )
    received = batch_table(spark, f"{work_dir}/received", (*keys, "cnt"))
    job = partial(keep_new_requests, clean=clean, received=received)
    with use_small_splits(spark):
        replay_runs(log_df, job, work_dir, num_deliveries)

    unique_counts = clean.read().groupBy(keys).agg(row_count("request_count"))
    total_counts = received.read().groupBy(keys).agg(*sum_columns("cnt"))
    duplicate_expr = "cnt - request_count AS duplicate_rows"
    return unique_counts.join(total_counts, keys).selectExpr(
        *keys, "request_count", duplicate_expr
    )


def keep_new_requests(
    rows: DataFrame, clean: Table, received: Table
) -> list[DataStreamWriter]:
    """Append deduplicated requests to `clean` and daily counts including duplicates to `received`.

    Rows without an event time are dropped.

    Duplicates can arrive arbitrarily late, so streaming state could never be expired. Batches are
    deduplicated against `clean` instead. A duplicate has the same event time as the original, so
    only the date partitions present in the batch are read. Their keys are shuffled with the batch,
    so a single shuffle deduplicates within and across batches and partitions the rows for writing.
    """
    dedup_key = ["datetime", "site", "request_id"]
    request_id = F.coalesce(
        F.concat(F.lit("transaction:"), empty_to_null("x_bluecoat_transaction_uuid")),
        F.concat(F.lit("load:"), "uuid"),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(
            received, batch_df.groupBy("site", "event_date").agg(row_count()), batch_id
        )
        dates = received.read([(batch_id,)]).select("event_date").distinct().collect()
        seen_df = (
            clean.read(dates)
            .filter(F.col("batch") < batch_id)
            .select("event_date", *dedup_key)
        )
        combined_df = batch_df.withColumn("is_new", F.lit(True)).unionByName(
            seen_df.withColumn("is_new", F.lit(False)), allowMissingColumns=True
        )
        bucketed_df = spread_by_day(combined_df, dedup_key, REQUESTS_PER_BUCKET)
        deduped_df = first_per_key(
            bucketed_df, [*dedup_key, "bucket"], "is_new", "run_date", "uuid"
        )
        append_batch(clean, deduped_df.filter("is_new"), batch_id, by_day=True)

    requests_df = rows.filter(all_not_null("datetime")).withColumns(
        {"event_date": F.to_date("datetime"), "request_id": request_id}
    )
    return [requests_df.writeStream.foreachBatch(write_batch)]
