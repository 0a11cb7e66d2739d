"""Analyses of newly seen, infected and co-occurring hosts."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelog.functions.measures import (
    is_denied,
    is_virus_hit,
    all_not_null,
    row_count,
    first_and_last_seen,
    total,
)
from gatelog.functions.times import seconds_interval, time_bucket
from gatelog.operators.itemsets import find_frequent_itemsets
from gatelog.operators.lookup import join_lookup
from gatelog.operators.similarity import find_similar_sets
from gatelog.session import materialize
from gatelog.sources.tables import read_enriched_log, read_table

MAX_ITEMSET_SIZE = 4
MIN_SUPPORT_COUNT = 5
MIN_SUPPORT_DENOMINATOR = 2000


def first_seen_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the hosts in the log that do not appear in the rollup store on any earlier date."""
    host = F.lower("cs_host").alias("cs_host")
    store = read_table(spark, tables_dir, "rollup_store")
    known_hosts = store.groupBy(host).agg(F.min("event_date").alias("known_since"))
    first_request = F.min(
        F.struct("first_seen", F.isnull("cs_username"), "cs_username")
    )
    return (
        read_enriched_log(spark, tables_dir, "cs_host", "datetime")
        .groupBy(host, "cs_username")
        .agg(F.min("datetime").alias("first_seen"), row_count())
        .groupBy("cs_host")
        .agg(
            first_request["first_seen"].alias("first_seen"),
            first_request["cs_username"].alias("first_user"),
            F.sum("cnt").alias("cnt"),
            F.count("cs_username").alias("user_count"),
        )
        .join(known_hosts, "cs_host", "left")
        .filter("known_since IS NULL OR known_since >= date(first_seen)")
        .drop("known_since")
    )


def virus_host_exposure(
    spark: SparkSession, tables_dir: str, window_seconds: int = 24 * 3600
) -> DataFrame:
    """Find clients with allowed requests to a host within `window_seconds` of a virus hit on it.

    This is a range join using time buckets of `window_seconds`. For each bucket, hits in the same
    and previous buckets determine `exposed_until`, and hits in the next determine `exposed_from`.
    Each request therefore joins to at most one summary row, regardless of the number of hits.
    """
    log = read_enriched_log(spark, tables_dir, "cs_host", "datetime")
    log = log.withColumn("slot", time_bucket("datetime", window_seconds))
    event_time = F.col("datetime")
    window_interval = seconds_interval(window_seconds)
    exposure_bounds = (
        log.filter(is_virus_hit())
        .withColumn("step", F.explode(F.lit([-1, 0, 1])))
        .groupBy("cs_host", (F.col("slot") + F.col("step")).alias("slot"))
        .agg(
            F.max(F.when(F.col("step") >= 0, event_time + window_interval)).alias(
                "exposed_until"
            ),
            F.min(F.when(F.col("step") < 0, event_time - window_interval)).alias(
                "exposed_from"
            ),
        )
    )
    allowed = log.filter(~is_virus_hit() & ~is_denied() & all_not_null("c_ip"))
    allowed = allowed.select("uuid", "cs_host", "slot", "c_ip", "datetime", "sc_bytes")
    return (
        join_lookup(allowed, materialize(exposure_bounds), ["cs_host", "slot"], "inner")
        .filter("datetime <= exposed_until OR datetime >= exposed_from")
        .select(allowed.columns)
        .distinct()
        .groupBy("cs_host", "c_ip")
        .agg(row_count(), total("sc_bytes").alias("sc_bytes"), *first_and_last_seen())
    )


def similar_hosts(
    spark: SparkSession, tables_dir: str, threshold: float = 0.5, min_visitors: int = 5
) -> DataFrame:
    """Find host pairs whose user sets have high Jaccard similarity, a sign of a shared campaign."""
    visits = read_enriched_log(spark, tables_dir, "cs_host", "cs_username")
    visits = visits.selectExpr("cs_host AS item", "cs_username AS member")
    pairs = find_similar_sets(visits, threshold, min_visitors)
    return pairs.toDF("host_a", "host_b", "shared_users", "jaccard")


def frequent_host_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four hosts.

    A basket is the set of hosts that one user visited on one day.
    """
    visits = read_enriched_log(spark, tables_dir, "cs_username", "datetime", "cs_host")
    visits = visits.selectExpr(
        "concat(event_date, cs_username) AS basket", "cs_host AS item"
    )
    visits = materialize(visits.distinct())
    num_baskets = max(visits.select("basket").distinct().count(), 1)
    min_count = max(MIN_SUPPORT_COUNT, math.ceil(num_baskets / MIN_SUPPORT_DENOMINATOR))

    itemsets = find_frequent_itemsets(visits, min_count, MAX_ITEMSET_SIZE)
    return itemsets.filter(F.array_size("items") > 1).select(
        *(F.get("items", n).alias(f"host_{n + 1}") for n in range(MAX_ITEMSET_SIZE)),
        F.array_size("items").alias("set_size"),
        F.col("baskets").alias("basket_count"),
        (F.col("baskets") / num_baskets).alias("support"),
    )
