"""Traffic reports by hour, user, category and page, computed from the logs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelog.functions.measures import (
    most_frequent,
    count_distinct_users,
    is_denied,
    is_virus_hit,
    all_not_null,
    row_count,
    first_and_last_seen,
    sum_columns,
    total,
    traffic_totals,
)
from gatelog.functions.text import category_set, matches_pattern
from gatelog.functions.times import seconds_interval
from gatelog.schema import BYTE_COLUMNS
from gatelog.session import new_work_folder
from gatelog.sinks.table import write_table
from gatelog.sources.access import parse_access_lines
from gatelog.sources.tables import read_enriched_log, read_text_table


def site_hourly_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count requests, denials, errors, users and bytes per site and hour; zero-fill empty hours."""
    hourly_metrics = (
        read_enriched_log(spark, tables_dir, "datetime")
        .groupBy("site", "event_date", F.hour("datetime").alias("hour"))
        .agg(
            *traffic_totals(),
            F.count_if(is_denied()).alias("denied"),
            F.count_if(matches_pattern("sc_status", "5[0-9]{2}")).alias(
                "server_errors"
            ),
            count_distinct_users(),
        )
    )
    metric_cols = ("cnt", "denied", "server_errors", "user_count", *BYTE_COLUMNS)
    metrics_by_hour = F.map_from_entries(
        F.collect_list(F.struct("hour", F.struct(*metric_cols)))
    )
    site_days = hourly_metrics.groupBy("site", "event_date").agg(
        metrics_by_hour.alias("by_hour")
    )
    hour_start = F.col("event_date").cast("timestamp") + seconds_interval(3600) * F.col(
        "hour"
    )
    metrics = F.try_element_at("by_hour", F.col("hour"))
    return site_days.withColumn(
        "hour", F.explode(F.sequence(F.lit(0), F.lit(23)))
    ).select(
        "site",
        hour_start.alias("hour_start"),
        *(F.coalesce(metrics[name], F.lit(0)).alias(name) for name in metric_cols),
    )


def user_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate requests, denials, virus hits, hosts, IP addresses and bytes per user and day."""
    user_day_key = ["cs_username", "event_date"]
    # Grouping sets produce both the per-host and per-IP breakdowns in a single scan.
    breakdowns = (
        read_enriched_log(spark, tables_dir, "cs_username", "datetime")
        .groupingSets(
            [[*user_day_key, "cs_host"], [*user_day_key, "c_ip"]],
            *user_day_key,
            "cs_host",
            "c_ip",
        )
        .agg(
            (F.grouping("cs_host") == 0).alias("per_host"),
            *traffic_totals(),
            F.count_if(is_denied()).alias("denied"),
            F.count_if(is_virus_hit()).alias("virus_hits"),
            *first_and_last_seen(),
        )
    )

    def sum_across_hosts(col_name: str) -> Column:
        return F.sum(F.when(F.col("per_host"), F.col(col_name))).alias(col_name)

    return breakdowns.groupBy(user_day_key).agg(
        *map(sum_across_hosts, ("cnt", "denied", "virus_hits")),
        F.count("cs_host").alias("host_count"),
        F.count("c_ip").alias("ip_count"),
        *map(sum_across_hosts, BYTE_COLUMNS),
        *first_and_last_seen("first_seen", "last_seen"),
        most_frequent("cs_host", "cnt").alias("top_host"),
    )


def category_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate daily traffic by category; a request counts in full for each of its categories."""
    # Pre-aggregate so that each category list is split once per user and day.
    pre_aggregated = (
        read_enriched_log(spark, tables_dir, "datetime")
        .groupBy("event_date", "cs_categories", "cs_username")
        .agg(*traffic_totals(), F.count_if(is_denied()).alias("denied"))
    )
    return (
        pre_aggregated.withColumn(
            "category", F.explode_outer(category_set("cs_categories"))
        )
        .groupBy("event_date", "category")
        .agg(
            *sum_columns("cnt", "denied"),
            count_distinct_users(),
            *sum_columns(*BYTE_COLUMNS),
        )
    )


def access_daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll up raw web access logs by day, server, page and status, and write partitioned by day."""
    requests = parse_access_lines(read_text_table(spark, tables_dir, "access_lines"))
    uri_path = F.lower(F.substring_index("cs_uri", "?", 1)).alias("uri_path")
    rollup = (
        requests.filter(all_not_null("datetime"))
        .groupBy(
            F.to_date("datetime").alias("event_date"),
            "web_server",
            uri_path,
            "sc_status",
        )
        .agg(
            row_count(),
            total("sc_bytes").alias("sc_bytes"),
            F.count_distinct("c_ip").alias("client_count"),
        )
    )
    return write_table(rollup, new_work_folder(spark, "access-rollup"), "event_date")
