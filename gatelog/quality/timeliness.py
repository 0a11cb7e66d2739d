"""Checks on data timeliness and its effect on the rollup store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelog.functions.arrival import arrival_class, is_late, is_timely, lag_days
from gatelog.functions.measures import row_count, traffic_totals
from gatelog.session import new_work_folder
from gatelog.sinks.table import write_table
from gatelog.sources.segments import get_indexed_days, read_segments
from gatelog.sources.tables import read_enriched_log


def arrival_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each run's rows by arrival class: in the lookback window, late, future or undated."""
    return (
        read_enriched_log(spark, tables_dir)
        .withColumns({"arrival_class": arrival_class(), "lag": lag_days()})
        .groupBy("run_date", "site", "arrival_class")
        .agg(
            *traffic_totals(),
            F.min("lag").alias("min_lag"),
            F.max("lag").alias("max_lag")
        )
    )


def day_completeness(
    spark: SparkSession, tables_dir: str, max_wait_days: int = 8
) -> DataFrame:
    """Compute completeness per site and date after each day of lag, to tune the lookback window."""
    cumulative_counts = F.array(
        *(
            F.count_if(F.col("lag") <= wait_days)
            for wait_days in range(max_wait_days + 1)
        )
    )
    daily_counts = (
        read_enriched_log(spark, tables_dir, "datetime")
        .withColumn("lag", lag_days())
        .groupBy("site", "event_date")
        .agg(cumulative_counts.alias("arrived"), row_count("total_rows"))
    )
    exploded_counts = F.posexplode("arrived").alias("wait_days", "arrived_rows")
    arrived_share = F.col("arrived_rows") / F.col("total_rows")
    return daily_counts.select(
        "site", "event_date", exploded_counts, "total_rows"
    ).withColumn("arrived_share", arrived_share)


def unindexed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine and list the requests that neither the index job nor the late merge will keep."""
    unindexed = find_unindexed_rows(
        read_enriched_log(spark, tables_dir), read_segments(spark, tables_dir)
    )
    quarantined = write_table(unindexed, new_work_folder(spark, "unindexed"), "reason")
    lag = lag_days().alias("lag_days")
    return quarantined.select(
        "uuid", "site", "run_date", "event_date", lag, "reason"
    ).distinct()


def find_unindexed_rows(log: DataFrame, segments: DataFrame) -> DataFrame:
    """Return the rows that will not be written to or retained in the store, with a `reason`."""
    # Safe to broadcast: one row per calendar day.
    indexed_days = F.broadcast(
        get_indexed_days(log.filter(is_late()), segments).toDF("indexed_day")
    )
    is_mergeable = is_late() & (F.col("event_date") == F.col("indexed_day"))
    reason = F.when(F.isnull("datetime"), "undated").when(is_late(), "late_no_segment")
    unindexed = log.filter(~is_timely()).join(indexed_days, is_mergeable, "left_anti")
    return unindexed.withColumn("reason", reason.otherwise("too_early"))
