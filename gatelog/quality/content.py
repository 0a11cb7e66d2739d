"""Data quality checks for the contents of the log and the rollup store."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelog.functions.measures import (
    most_frequent,
    all_not_null,
    row_count,
    sum_columns,
    total,
)
from gatelog.functions.text import folded
from gatelog.operators.enrich import current_users
from gatelog.operators.rollup import to_rollup_rows, select_group_columns
from gatelog.schema import DIMENSIONS, MEASURES, ROLLUP_KEY
from gatelog.sources.tables import read_enriched_log, read_table


def store_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile the store's groups against a fresh rollup of the log, by day and site."""
    store = read_table(spark, tables_dir, "rollup_store")
    return compare_with_log(store, read_enriched_log(spark, tables_dir))


def compare_with_log(store: DataFrame, log: DataFrame) -> DataFrame:
    """Count matching, mismatched, log-only and store-only groups per event date and site.

    The inputs are unioned and aggregated together with the store's measures negated. This takes
    one shuffle, whereas two rollups and an outer join on 34 nullable columns would take four.
    """
    signed_rows = to_rollup_rows(log).withColumn("sign", F.lit(1))
    signed_rows = signed_rows.unionByName(store.withColumn("sign", F.lit(-1)))
    sign = F.col("sign")
    deltas = F.array(*(F.sum(sign * F.col(name)) for name in MEASURES))
    groups = (
        select_group_columns(signed_rows, "event_date", "sign", *MEASURES)
        .groupBy(*ROLLUP_KEY)
        .agg(
            F.sum(F.when(sign > 0, F.col("cnt"))).alias("log_cnt"),
            F.sum(F.when(sign < 0, F.col("cnt"))).alias("store_cnt"),
            ((F.array_min(deltas) == 0) & (F.array_max(deltas) == 0)).alias("agree"),
        )
    )
    on_both_sides = all_not_null("log_cnt", "store_cnt")
    return groups.groupBy("event_date", "site").agg(
        F.count_if(on_both_sides & F.col("agree")).alias("groups_equal"),
        F.count_if(on_both_sides & ~F.col("agree")).alias("groups_differing"),
        F.count_if(F.isnull("store_cnt")).alias("groups_log_only"),
        F.count_if(F.isnull("log_cnt")).alias("groups_store_only"),
        total("log_cnt").alias("log_cnt"),
        total("store_cnt").alias("store_cnt"),
    )


def duplicate_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find requests loaded more than once, and the excess bytes they add to the rollup."""
    loads = (
        read_enriched_log(spark, tables_dir)
        .withColumnRenamed("x_bluecoat_transaction_uuid", "transaction_id")
        .filter("transaction_id != ''")
        .fillna({"sc_bytes": 0})
        .groupBy("site", "transaction_id", "run_date", "uuid", "sc_bytes")
        .agg(row_count("row_count"))
    )
    first_load = F.min(F.struct("run_date", "uuid", "sc_bytes"))
    total_bytes = F.sum(F.col("sc_bytes") * F.col("row_count"))
    return (
        loads.groupBy("site", "transaction_id")
        .agg(
            *sum_columns("row_count"),
            row_count("load_count"),
            F.min("run_date").alias("first_run"),
            F.max("run_date").alias("last_run"),
            first_load["uuid"].alias("kept_uuid"),
            (total_bytes - first_load["sc_bytes"]).alias("extra_sc_bytes"),
        )
        .filter("row_count > 1")
    )


def dimension_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the rollup dimensions per site to identify unused, skewed or high-cardinality ones."""
    dimensions = select_group_columns(
        read_enriched_log(spark, tables_dir), "site AS owner"
    )
    unpivoted = dimensions.selectExpr(
        "owner AS site",
        f"posexplode(array({', '.join(DIMENSIONS)})) AS (position, value)",
    )
    value_counts = unpivoted.groupBy("site", "position", "value").agg(row_count("rows"))

    def row_count_if(condition: Column) -> Column:
        return F.when(condition, F.col("rows")).otherwise(0)

    dimension = F.get(F.lit(list(DIMENSIONS)), "position").alias("dimension")
    return value_counts.groupBy("site", dimension).agg(
        F.sum("rows").alias("row_count"),
        F.sum(row_count_if(F.isnull("value"))).alias("null_count"),
        F.count("value").alias("distinct_count"),
        most_frequent("value", "rows").alias("top_value"),
        F.max(row_count_if(F.isnotnull("value"))).alias("top_count"),
    )


def unmatched_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List usernames the user lookup cannot resolve, with a near match where one exists."""
    users = current_users(read_table(spark, tables_dir, "proxy_users"))
    match_candidates = (
        users.filter(all_not_null("vid"))
        .groupBy(folded("cs_username").alias("spelling"))
        .agg(F.min("cs_username").alias("near_match"))
    )
    username_stats = (
        read_enriched_log(spark, tables_dir, "cs_username")
        .groupBy("cs_username")
        .agg(
            row_count(),
            F.count_distinct("site").alias("site_count"),
            F.max("datetime").alias("last_seen"),
        )
    )
    return (
        username_stats.join(
            users.withColumn("reason", F.lit("no_vid")), "cs_username", "left"
        )
        .filter(F.isnull("vid"))
        .fillna({"reason": "not_listed"})
        .join(match_candidates, folded("cs_username") == F.col("spelling"), "left")
        .select("cs_username", "reason", "cnt", "site_count", "last_seen", "near_match")
    )
