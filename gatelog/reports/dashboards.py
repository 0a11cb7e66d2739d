"""Dashboard metrics computed from the rollup store alone."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatelog.functions.measures import (
    count_distinct_users,
    all_not_null,
    row_count,
    sum_columns,
)
from gatelog.schema import MEASURES
from gatelog.sources.tables import read_table

CUBE_DIMENSIONS = ("event_date", "site", "sc_filter_result", "application")
ACTIVE_DAYS = 7


def top_hosts_daily(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """Rank the top hosts by total bytes per site and day."""
    host_totals = (
        read_table(spark, tables_dir, "rollup_store")
        .filter(all_not_null("cs_host"))
        .groupBy("event_date", "site", "cs_host")
        .agg(
            *sum_columns("cnt"),
            (F.sum("sc_bytes") + F.sum("cs_bytes")).alias("total_bytes"),
            count_distinct_users(),
        )
    )
    # Spark applies the top-N limit per task before the shuffle, so large sites do not cause skew.
    rank_window = Window.partitionBy("event_date", "site").orderBy(
        F.desc("total_bytes"), "cs_host"
    )
    return (
        host_totals.withColumn("host_rank", F.row_number().over(rank_window))
        .filter(F.col("host_rank") <= top)
        .select(
            "event_date",
            "site",
            "host_rank",
            "cs_host",
            "cnt",
            "total_bytes",
            "user_count",
        )
    )


def traffic_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate the store into a cube over day, site, filter result and cloud application.

    `totalled` is the grouping ID: one bit per rolled-up dimension, from 8 for the day down to 1.
    """
    store = read_table(spark, tables_dir, "rollup_store")
    # Pre-aggregate because the cube expands each input row into 16 rows.
    pre_aggregated = (
        store.withColumnRenamed("x_bluecoat_application_name", "application")
        .groupBy(*CUBE_DIMENSIONS, "cs_username")
        .agg(*sum_columns())
    )
    return (
        pre_aggregated.cube(*CUBE_DIMENSIONS)
        .agg(
            F.grouping_id().cast("int").alias("totalled"),
            *sum_columns(),
            count_distinct_users(),
        )
        .select("totalled", *CUBE_DIMENSIONS, *MEASURES, "user_count")
    )


def rolling_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count daily active, rolling 7-day active and new users per site.

    Each active day is forward-filled until the user's next active day, for at most a week. This
    yields one row per site, user and day, so the 7-day metric needs no distinct count.
    """
    activity = read_table(spark, tables_dir, "rollup_store").filter(
        all_not_null("site", "cs_username")
    )
    activity = activity.selectExpr(
        "site", "cs_username", "event_date AS active_on"
    ).distinct()
    user_window = Window.partitionBy("site", "cs_username").orderBy("active_on")
    end_exclusive = F.least(
        F.lead("active_on").over(user_window), F.date_add("active_on", ACTIVE_DAYS)
    )
    intervals = activity.withColumns(
        {
            "is_new": F.lag("active_on").over(user_window).isNull(),
            "until": F.date_sub(end_exclusive, 1),
        }
    )
    is_active_day = F.col("event_date") == F.col("active_on")
    return (
        intervals.withColumn("event_date", F.explode(F.sequence("active_on", "until")))
        .groupBy("site", "event_date")
        .agg(
            F.count_if(is_active_day).alias("users_1d"),
            row_count("users_7d"),
            F.count_if(is_active_day & F.col("is_new")).alias("new_users"),
        )
        .filter("users_1d > 0")
    )
