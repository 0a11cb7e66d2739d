"""Helpers for inspecting physical plans and counting row reads."""

import io
from contextlib import redirect_stdout

from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's formatted physical plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def with_read_count(log_df: DataFrame, read_counter: Accumulator) -> DataFrame:
    """Add a pass-through filter that increments `read_counter` each time a row is read."""

    def count_read(_):
        read_counter.add(1)
        return True

    return log_df.filter(F.udf(count_read, "boolean")("uuid"))
