"""Predicates and aggregate expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatelog.schema import BYTE_COLUMNS, MEASURES

DENIED = "DENIED"


def is_denied() -> Column:
    """Check whether the request was denied by policy; false if the filter result is null."""
    return F.col("sc_filter_result").eqNullSafe(DENIED)


def is_virus_hit() -> Column:
    """Check whether the scanner detected a virus."""
    return F.isnotnull("x_virus_id")


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null, in a form that supports Parquet predicate pushdown."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def row_count(alias: str = "cnt") -> Column:
    """Return the row count with the given alias."""
    return F.count(F.lit(1)).alias(alias)


def traffic_totals() -> list[Column]:
    """Return the `cnt`, `sc_bytes` and `cs_bytes` aggregates for a group of requests."""
    return [row_count(), *(total(name).alias(name) for name in BYTE_COLUMNS)]


def sum_columns(*columns: str) -> list[Column]:
    """Sum pre-aggregated columns, defaulting to the three rollup measures."""
    return [F.sum(name).alias(name) for name in columns or MEASURES]


def count_distinct_users() -> Column:
    """Count distinct users as `user_count`. Spark shuffles by group and username, avoiding skew."""
    return F.count_distinct("cs_username").alias("user_count")


def first_and_last_seen(
    first_col: str = "datetime", last_col: str = "datetime"
) -> list[Column]:
    """Return the `first_seen` and `last_seen` aggregates for a group."""
    return [F.min(first_col).alias("first_seen"), F.max(last_col).alias("last_seen")]


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return the non-null value with the highest count, breaking ties by the smallest value."""
    sort_key = F.struct(
        (-F.col(count_col)).alias("rarity"), F.col(value_col).alias("value")
    )
    return F.min(F.when(F.isnotnull(value_col), sort_key))["value"]
