"""Streaming security alerts over enriched rows. Assumes runs arrive in order."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gatelog.functions.measures import (
    is_denied,
    is_virus_hit,
    all_not_null,
    row_count,
    first_and_last_seen,
)
from gatelog.functions.times import seconds_interval, time_bucket
from gatelog.operators.columns import with_column_once
from gatelog.schema import schema_of
from gatelog.session import new_work_folder
from gatelog.sinks.table import Table
from gatelog.sources.tables import read_enriched_log
from gatelog.streaming.batches import append_batch, batch_table, upsert_updates
from gatelog.streaming.replay import DELIVERIES, replay_runs
from gatelog.streaming.watermark import filter_and_watermark

BURST_WINDOW = "10 minutes"
BURST_SLIDE = "5 minutes"
BURST_DENIALS = 5
BURST_COLUMNS = ("c_ip", "window_start", "denied", "first_seen", "last_seen")

FOLLOWUP_SECONDS = 1800
FOLLOWUP_COLUMNS = tuple(
    "hit_uuid followup_uuid c_ip x_virus_id hit_time followup_time cs_host".split()
)


def stream_denial_bursts(
    spark: SparkSession, tables_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Return alerts for clients with at least five denied requests in a ten-minute window."""
    work_dir = new_work_folder(spark, "stream-bursts")
    schema = schema_of((*BURST_COLUMNS, "event_date"))
    alerts = Table(spark, f"{work_dir}/alerts", schema, ["event_date"])
    log_df = read_enriched_log(spark, tables_dir).select(
        "run_date", "datetime", "c_ip", "sc_filter_result"
    )
    replay_runs(
        log_df, partial(alert_on_denial_bursts, alerts=alerts), work_dir, deliveries
    )
    return alerts.read().select(*BURST_COLUMNS)


def alert_on_denial_bursts(rows: DataFrame, alerts: Table) -> list[DataStreamWriter]:
    """Upsert one alert per client and window, emitted immediately and updated as rows arrive.

    Waiting for the watermark to close the window would delay every alert by a week.
    """
    denials_df = filter_and_watermark(rows.filter(is_denied() & all_not_null("c_ip")))
    bursts_df = (
        denials_df.groupBy("c_ip", F.window("datetime", BURST_WINDOW, BURST_SLIDE))
        .agg(row_count("denied"), *first_and_last_seen())
        .filter(F.col("denied") >= BURST_DENIALS)
        .withColumn("window_start", F.col("window.start"))
        .select(*BURST_COLUMNS, F.to_date("window_start").alias("event_date"))
    )
    return [upsert_updates(bursts_df, alerts, ["c_ip", "window_start"])]


def stream_virus_followups(
    spark: SparkSession, tables_dir: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Match each virus hit with the same client's allowed requests in the next thirty minutes."""
    work_dir = new_work_folder(spark, "stream-followups")
    matches = batch_table(spark, f"{work_dir}/matches", FOLLOWUP_COLUMNS)
    log_df = read_enriched_log(spark, tables_dir).select(
        "uuid",
        "run_date",
        "datetime",
        "c_ip",
        "cs_host",
        "sc_filter_result",
        "x_virus_id",
    )
    replay_runs(
        log_df, partial(match_virus_followups, matches=matches), work_dir, deliveries
    )
    return matches.read().select(*FOLLOWUP_COLUMNS)


def match_virus_followups(rows: DataFrame, matches: Table) -> list[DataStreamWriter]:
    """Match virus hits to allowed requests with a stream-stream join, in either arrival order.

    Both sides are deduplicated first, so each pair is emitted once. The join key includes a
    30-minute time bucket, and each hit is exploded into its own bucket and the next. This spreads
    a skewed IP across all state partitions and compares each hit against one hour of that IP's
    requests instead of a week.
    """
    # Split the stream after the watermark. With a separate watermark per side, a period with no
    # virus hits would stall the global watermark and all requests would accumulate in state.
    requests_df = with_column_once(
        filter_and_watermark(rows.filter(all_not_null("c_ip"))),
        "is_hit",
        is_virus_hit(),
    )

    def filter_and_deduplicate(condition: Column) -> DataFrame:
        return requests_df.filter(condition).dropDuplicates(["uuid", "datetime"])

    bucket = time_bucket("datetime", FOLLOWUP_SECONDS)
    hits_df = filter_and_deduplicate(F.col("is_hit")).select(
        "c_ip",
        F.explode(F.array(bucket, bucket + 1)).alias("slot"),
        F.col("uuid").alias("hit_uuid"),
        F.col("datetime").alias("hit_time"),
        "x_virus_id",
    )
    allowed_df = filter_and_deduplicate(~F.col("is_hit") & ~is_denied()).select(
        "c_ip",
        bucket.alias("slot"),
        F.col("uuid").alias("followup_uuid"),
        F.col("datetime").alias("followup_time"),
        "cs_host",
    )
    hit_time = F.col("hit_time")
    followup_time = F.col("followup_time")
    is_followup = (followup_time > hit_time) & (
        followup_time <= hit_time + seconds_interval(FOLLOWUP_SECONDS)
    )
    pairs_df = hits_df.join(allowed_df, ["c_ip", "slot"]).filter(is_followup)
    return [pairs_df.writeStream.foreachBatch(partial(append_batch, matches))]
