"""Reports that attribute traffic across the organisation using the staff directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelog.functions.measures import row_count, sum_columns, total, traffic_totals
from gatelog.operators.enrich import latest_snapshot
from gatelog.operators.graph import roll_up_hierarchy
from gatelog.operators.lookup import join_lookup
from gatelog.sources.tables import read_enriched_log, read_table


def org_unit_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate monthly traffic by company and unit, using the directory as of each event date."""
    directory = read_table(spark, tables_dir, "staff_directory")
    org_assignments = directory.select(
        "snapshot_date",
        "vid",
        F.lower("company_name").alias("company_name"),
        "org_unit",
    )
    # The set stays small: at most one value per calendar day.
    snapshot_dates = directory.agg(F.collect_set("snapshot_date")).scalar()
    effective_snapshot_date = F.array_max(
        F.filter("snapshot_dates", lambda day: day <= F.col("event_date"))
    )
    return (
        read_enriched_log(spark, tables_dir, "datetime")
        .groupBy("event_date", "vid")
        .agg(*traffic_totals())
        .withColumn("snapshot_dates", snapshot_dates)
        .withColumn("snapshot_date", effective_snapshot_date)
        .join(org_assignments.distinct(), ["snapshot_date", "vid"], "left")
        .groupBy(
            F.trunc("event_date", "month").alias("month_start"),
            "company_name",
            "org_unit",
        )
        .agg(*sum_columns(), F.count_distinct("vid").alias("staff_count"))
    )


def manager_chain_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll up traffic so that each employee's team total includes direct and indirect reports."""
    staff = latest_snapshot(read_table(spark, tables_dir, "staff_directory"))
    managers = staff.selectExpr("vid AS manager_vid", "vid AS parent")
    traffic = read_enriched_log(spark, tables_dir, "vid").groupBy("vid")
    traffic = traffic.agg(row_count(), total("sc_bytes").alias("sc_bytes"))
    nodes = (
        join_lookup(staff.select("vid", "manager_vid"), managers, ["manager_vid"])
        .join(traffic, "vid", "left")
        .selectExpr("vid AS node", "parent", "1L AS people", "cnt", "sc_bytes")
        .fillna(0)
    )
    return roll_up_hierarchy(nodes, ["people", "cnt", "sc_bytes"]).selectExpr(
        "node AS vid",
        "root AS top_vid",
        "int(depth) AS chain_length",
        "total_people AS team_size",
        "cnt AS own_cnt",
        "total_cnt AS team_cnt",
        "total_sc_bytes AS team_sc_bytes",
    )
