"""Client IP side table, for looking up an address's users without scanning the full log."""

from pyspark.sql import DataFrame, SparkSession

from gatelog.functions.measures import all_not_null, row_count, first_and_last_seen
from gatelog.plans.lake import ADDRESS_KEY, Lake
from gatelog.session import new_work_folder
from gatelog.sources.tables import read_enriched_log


def ip_side_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the table of usernames seen per client IP, event date and run."""
    table = Lake(spark, new_work_folder(spark, "addresses")).addresses
    table.replace(aggregate_ip_activity(read_enriched_log(spark, tables_dir)))
    return table.read()


def aggregate_ip_activity(log: DataFrame) -> DataFrame:
    """Compute first/last seen times and row counts per username, client IP, run and event date."""
    valid_rows = log.filter(all_not_null("c_ip", "cs_username", "datetime"))
    return valid_rows.groupBy(*ADDRESS_KEY).agg(*first_and_last_seen(), row_count())
