"""Prefix sums within groups of any size.

A window over a whole group would sort it in a single task. Instead, each group is split into
ordered slices. Windows run within a slice, and the totals of the preceding slices are added.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_BITS = 12


def hash_slice(sort_hash: Column) -> Column:
    """Range-partition a 64-bit hash into roughly equal slices that preserve its sort order."""
    return F.shiftright(sort_hash, 64 - SLICE_BITS)


def exclusive_prefix_sum(
    value: Column, partition_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    """Sum `value` over the preceding rows of a window partition, which must fit in one task."""
    window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value


def with_offsets(totals: DataFrame, group_col: str, levels: Sequence[str]) -> DataFrame:
    """Add each slice's `offset`: the sum of `total` over the preceding slices in its group.

    `totals` has one row per slice, and `levels` lists the sort columns from coarsest to finest. No
    window partition has more rows than a single level has distinct values.
    """
    *parent_levels, leaf_level = levels
    parent_key = [group_col, *parent_levels]
    local_offset = exclusive_prefix_sum(F.col("total"), parent_key, [leaf_level])
    if not parent_levels:
        return totals.withColumn("offset", local_offset)
    parent_offsets = with_offsets(
        totals.groupBy(parent_key).agg(F.sum("total").alias("total")),
        group_col,
        parent_levels,
    )
    return totals.join(parent_offsets.drop("total"), parent_key).withColumn(
        "offset", F.col("offset") + local_offset
    )
