"""IP-to-user attribution and analyses of where each account was used."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelog.functions.measures import all_not_null, row_count
from gatelog.functions.times import seconds_interval
from gatelog.operators.graph import connected_components
from gatelog.operators.lookup import join_lookup
from gatelog.operators.timeline import Timeline, lookup_as_of
from gatelog.session import materialize
from gatelog.sources.tables import read_enriched_log

_LOGIN, _ADDRESS = "login:", "address:"


def ip_user_attribution(
    spark: SparkSession, tables_dir: str, max_age_seconds: int = 3600
) -> DataFrame:
    """Attribute anonymous requests to the last user at that site and IP in `max_age_seconds`."""
    ip_key = ("site", "c_ip")
    ip_time_key = [*ip_key, "datetime"]
    anonymous = read_enriched_log(spark, tables_dir).filter(F.isnull("cs_username"))
    user_events = read_enriched_log(
        spark, tables_dir, "cs_username", *ip_time_key
    ).groupBy(ip_time_key)
    user_events = user_events.agg(F.min("cs_username").alias("login"))
    joinable_requests = anonymous.filter(all_not_null(*ip_time_key))
    matches = lookup_as_of(
        joinable_requests, user_events, ip_key, "datetime", max_age_seconds
    )
    requests = anonymous.select("uuid", *ip_time_key).distinct()
    return requests.join(matches, ip_time_key, "left").selectExpr(
        "uuid",
        *ip_time_key,
        "latest.login AS attributed_user",
        "latest.datetime AS seen_at"
    )


def ip_lease_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build each client IP's user history as numbered validity intervals (SCD Type 2)."""
    event_cols = ("c_ip", "datetime", "cs_username")
    timeline = Timeline.by_time(["c_ip"], "datetime", "cs_username")
    events = (
        read_enriched_log(spark, tables_dir, *event_cols).select(*event_cols).distinct()
    )
    user_changed_expr = "int(NOT (previous.cs_username <=> cs_username)) AS takes_over"
    flagged_events = materialize(
        timeline.with_previous(events).selectExpr(*event_cols, user_changed_expr)
    )
    numbered_events = timeline.with_running_total(
        flagged_events, "interval_no", F.col("takes_over")
    )
    intervals = numbered_events.groupBy("c_ip", "interval_no", "cs_username").agg(
        F.min("datetime").alias("valid_from"),
        F.max("datetime").alias("last_seen"),
        row_count("sightings"),
    )
    intervals = materialize(intervals)
    interval_ends = intervals.selectExpr(
        "c_ip", "interval_no - 1 AS interval_no", "valid_from AS valid_to"
    )
    return intervals.join(interval_ends, ["c_ip", "interval_no"], "left").select(
        "c_ip",
        "interval_no",
        "cs_username",
        "valid_from",
        "last_seen",
        "valid_to",
        "sightings",
    )


def site_hops(
    spark: SparkSession, tables_dir: str, max_gap_seconds: int = 600
) -> DataFrame:
    """Find users seen at two sites within minutes, a sign of shared or stolen credentials."""
    event_cols = ("cs_username", "datetime", "site")
    events = (
        read_enriched_log(spark, tables_dir, *event_cols).select(*event_cols).distinct()
    )
    transitions = Timeline.by_time(["cs_username"], "datetime", "site").with_previous(
        events
    )
    is_within_max_gap = F.col("datetime") <= F.col(
        "previous.datetime"
    ) + seconds_interval(max_gap_seconds)
    return (
        transitions.filter(
            (F.col("previous.site") != F.col("site")) & is_within_max_gap
        )
        .groupBy(
            "cs_username",
            F.to_date("datetime").alias("event_date"),
            F.col("previous.site").alias("from_site"),
            F.col("site").alias("to_site"),
        )
        .agg(row_count("hop_count"), F.min("datetime").alias("first_hop"))
    )


def identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster users that are connected through shared IP addresses, to scope an incident."""
    edges = read_enriched_log(spark, tables_dir, "cs_username", "c_ip").select(
        F.concat(F.lit(_LOGIN), "cs_username").alias("src"),
        F.concat(F.lit(_ADDRESS), "c_ip").alias("dst"),
    )
    username = F.when(
        F.col("node").startswith(_LOGIN), F.substr("node", F.lit(len(_LOGIN) + 1))
    )
    nodes = connected_components(edges)
    members = materialize(nodes.select("component", username.alias("cs_username")))
    clusters = members.groupBy("component").agg(
        F.min("cs_username").alias("cluster_id"),
        F.count("cs_username").alias("cluster_users"),
        F.count_if(F.isnull("cs_username")).alias("cluster_ips"),
    )
    users = members.filter(all_not_null("cs_username"))
    return join_lookup(users, clusters, ["component"]).drop("component")
