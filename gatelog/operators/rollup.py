"""The daily rollup: requests and bytes per event date and combination of dimensions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from gatelog.functions.measures import all_not_null, sum_columns, traffic_totals
from gatelog.operators.buckets import DailyRowCounts, spread_by_day
from gatelog.schema import BYTE_COLUMNS, DIMENSIONS

# Aggregating and sorting for the write use over 2 KB of task memory per row.
ROWS_PER_BUCKET = 150_000


def select_group_columns(
    df: DataFrame, *exprs: str, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Select `exprs` and the dimensions, converting empty strings in the dimensions to null."""
    dimension_exprs = (
        f"CASE WHEN {name} != '' THEN {name} END AS {name}" for name in dimensions
    )
    return df.selectExpr(*exprs, *dimension_exprs)


def roll_up(
    requests: DataFrame,
    extra_cols: Sequence[str] = (),
    sizes: DailyRowCounts | None = None,
) -> DataFrame:
    """Aggregate request counts and bytes by date and dimensions, for a date-partitioned write.

    Requests with a null `event_date` are dropped. `extra_cols` lists additional grouping columns.
    Pass the result of `count_rows_per_day` as `sizes` if it is already available.
    """
    dated_requests = requests.filter(all_not_null("event_date"))
    projected = select_group_columns(
        dated_requests, "event_date", *extra_cols, *BYTE_COLUMNS
    )
    return (
        _group_by_day(projected, extra_cols, sizes)
        .agg(*traffic_totals())
        .drop("bucket")
    )


def to_rollup_rows(requests: DataFrame) -> DataFrame:
    """Convert each request with an event date to a rollup row, ready to merge with stored rows."""
    measures = [
        "1L AS cnt",
        *(f"coalesce({name}, 0) AS {name}" for name in BYTE_COLUMNS),
    ]
    return requests.filter(all_not_null("event_date")).selectExpr(
        "event_date", *DIMENSIONS, *measures
    )


def merge_rollup(rollup: DataFrame, by_day: bool = False) -> DataFrame:
    """Sum the rollup rows of each group, repartitioning for a date-partitioned write if `by_day`."""
    projected = select_group_columns(rollup, "event_date", "cnt", *BYTE_COLUMNS)
    grouped = (
        _group_by_day(projected)
        if by_day
        else projected.groupBy("event_date", *DIMENSIONS)
    )
    return grouped.agg(*sum_columns()).drop("bucket")


def _group_by_day(
    values: DataFrame,
    extra_cols: Sequence[str] = (),
    sizes: DailyRowCounts | None = None,
) -> GroupedData:
    """Group by date and dimensions with a single shuffle that a date-partitioned write can reuse.

    Grouping keys are nearly unique, so map-side aggregation would save little, and a second shuffle
    for the write would move all the data again. Large days are bucketed by a hash of the
    dimensions, so a skewed day, user or host is still distributed across many tasks.
    """
    bucketed = spread_by_day(values, DIMENSIONS, ROWS_PER_BUCKET, sizes)
    return bucketed.groupBy("event_date", "bucket", *extra_cols, *DIMENSIONS)
