"""Analyses of user and client behaviour over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatelog.functions.measures import (
    is_denied,
    all_not_null,
    row_count,
    first_and_last_seen,
    sum_columns,
    total,
    traffic_totals,
)
from gatelog.functions.times import time_bucket
from gatelog.operators.timeline import Timeline, with_session_start
from gatelog.schema import BYTE_COLUMNS
from gatelog.sources.tables import read_enriched_log, read_table

MIN_BEACON_GAPS = 10
MIN_BEACON_PERIOD_SECONDS = 30
BEACON_JITTER_PERCENT = 10
MIN_REGULAR_PERCENT = 80

BASELINE_WINDOW_DAYS = 14
MIN_BASELINE_DAYS = 3
MIN_SPIKE_BYTES = 1_000_000
SPIKE_FACTOR = 10


def browsing_sessions(
    spark: SparkSession, tables_dir: str, idle_seconds: int = 1800
) -> DataFrame:
    """Sessionize each user's requests with an inactivity timeout of `idle_seconds`."""
    bucket_key = ["cs_username", "slot"]
    requests = read_enriched_log(spark, tables_dir, "cs_username", "datetime")
    requests = requests.withColumn("slot", time_bucket("datetime", idle_seconds))
    buckets = requests.groupBy(bucket_key).agg(*first_and_last_seen())
    buckets = with_session_start(buckets, ["cs_username"], idle_seconds)
    host_totals = requests.groupBy(*bucket_key, "cs_host").agg(
        *traffic_totals(), F.count_if(is_denied()).alias("denied")
    )
    return (
        host_totals.join(buckets, bucket_key)
        .groupBy("cs_username", "session_start")
        .agg(
            F.max("last_seen").alias("session_end"),
            *sum_columns("cnt"),
            F.count_distinct("cs_host").alias("host_count"),
            *sum_columns("denied", *BYTE_COLUMNS),
        )
    )


def beacon_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find clients that contact a host at regular intervals, a sign of malware beaconing.

    The median is computed from a histogram of the gaps between requests. Gaps sum to the observed
    time span, so even a year of data has fewer than 8,000 distinct gaps per client-host pair.
    """
    pair_key = ["c_ip", "cs_host"]
    event_second = F.date_trunc("second", "datetime").alias("datetime")
    requests = (
        read_enriched_log(spark, tables_dir, *pair_key, "datetime")
        .select(*pair_key, event_second)
        .distinct()
    )
    gap_seconds = F.unix_seconds("datetime") - F.unix_seconds("previous.datetime")
    histogram = (
        Timeline.by_time(pair_key, "datetime")
        .with_previous(requests)
        .filter(all_not_null("previous"))
        .groupBy(*pair_key, gap_seconds.alias("gap"))
        .agg(row_count("gaps"), *first_and_last_seen("previous.datetime", "datetime"))
    )
    pair_window = Window.partitionBy(pair_key)
    reaches_median = 2 * F.sum("gaps").over(pair_window.orderBy("gap")) >= F.sum(
        "gaps"
    ).over(pair_window)
    median_gap = F.min(F.when(F.col("past_middle"), F.col("gap"))).over(pair_window)
    jitter = F.abs(F.col("gap") - F.col("median_gap"))
    is_regular = 100 * jitter <= BEACON_JITTER_PERCENT * F.col("median_gap")
    return (
        histogram.withColumn("past_middle", reaches_median)
        .withColumn("median_gap", median_gap)
        .groupBy(pair_key)
        .agg(
            F.sum("gaps").alias("gap_count"),
            F.min("median_gap").alias("median_gap"),
            total(F.when(is_regular, F.col("gaps"))).alias("regular_gaps"),
            *first_and_last_seen("first_seen", "last_seen"),
        )
        .filter(F.col("gap_count") >= MIN_BEACON_GAPS)
        .filter(F.col("median_gap") >= MIN_BEACON_PERIOD_SECONDS)
        .filter(100 * F.col("regular_gaps") >= MIN_REGULAR_PERCENT * F.col("gap_count"))
    )


def upload_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag days on which a user's upload volume far exceeds their trailing two-week baseline."""
    daily_uploads = (
        read_enriched_log(spark, tables_dir, "cs_username", "datetime")
        .filter(~is_denied())
        .groupBy("cs_username", "event_date")
        .agg(F.sum(F.greatest("cs_bytes", F.lit(0))).alias("sent_bytes"))
    )
    user_window = Window.partitionBy("cs_username").orderBy(F.unix_date("event_date"))
    baseline_window = user_window.rangeBetween(-BASELINE_WINDOW_DAYS, -1)
    # Use exact integer arithmetic to avoid rounding errors at the threshold.
    sent_bytes = F.col("sent_bytes").cast("decimal(20,0)")
    baseline_days = F.col("baseline_days")
    baseline_bytes = F.col("baseline_bytes")
    baseline_mean = (baseline_bytes.cast("double") / baseline_days).alias(
        "baseline_mean"
    )
    return (
        daily_uploads.withColumn("baseline_days", F.count("*").over(baseline_window))
        .withColumn("baseline_bytes", F.sum(sent_bytes).over(baseline_window))
        .filter((baseline_days >= MIN_BASELINE_DAYS) & (sent_bytes >= MIN_SPIKE_BYTES))
        .filter(sent_bytes * baseline_days > SPIKE_FACTOR * baseline_bytes)
        .select(*daily_uploads.columns, "baseline_days", baseline_mean)
    )


def leaver_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find traffic from staff whom the directory listed as having left as of the event date."""
    directory = read_table(spark, tables_dir, "staff_directory")
    staff_window = Window.partitionBy("vid").orderBy("snapshot_date")
    leaver_intervals = (
        directory.select("vid", "snapshot_date", "staff_status")
        .distinct()
        .withColumn("superseded_on", F.lead("snapshot_date").over(staff_window))
        .filter("staff_status = 'left'")
    )
    grouped_requests = read_enriched_log(spark, tables_dir, "vid", "datetime").groupBy(
        "vid", "event_date"
    )
    return (
        grouped_requests.agg(*first_and_last_seen(), *traffic_totals())
        .join(leaver_intervals, "vid")
        .filter(
            "event_date >= snapshot_date AND coalesce(event_date < superseded_on, true)"
        )
        .groupBy("vid")
        .agg(
            F.min("snapshot_date").alias("listed_left_on"),
            *first_and_last_seen("first_seen", "last_seen"),
            *sum_columns(),
        )
    )
