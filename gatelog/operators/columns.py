"""Helpers that control where an expression is evaluated in the query plan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like `withColumn`, but prevent predicate pushdown on it.

    The optimizer pushes a filter below a projection by inlining the projected expression at every
    reference, which repeats expensive work such as parsing. A filter on a generator's output
    cannot be pushed down.
    """
    return df.withColumn(name, F.explode(F.array(value)))
