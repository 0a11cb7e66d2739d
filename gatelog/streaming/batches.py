"""Idempotent micro-batch writes to tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gatelog.schema import schema_of
from gatelog.session import materialize
from gatelog.sinks.keyed import upsert
from gatelog.sinks.table import Table


def batch_table(
    spark: SparkSession, path: str, columns: Sequence[str], *partition_by: str
) -> Table:
    """Return a table partitioned by `partition_by` and then by micro-batch ID."""
    return Table(spark, path, schema_of((*columns, "batch")), (*partition_by, "batch"))


def append_batch(
    table: Table, rows: DataFrame, batch_id: int, by_day: bool = False
) -> list[Row]:
    """Write a micro-batch, overwriting any earlier attempt, and return the partitions written.

    Rebalancing to avoid small files is only worth the shuffle for date-partitioned tables. Set
    `by_day` to skip it when the rows are already partitioned by day.
    """
    batch_df = rows.withColumn("batch", F.lit(batch_id).cast("bigint"))
    return table.replace(
        batch_df, rebalance="event_date" in table.partition_by and not by_day
    )


def upsert_updates(
    agg_df: DataFrame, table: Table, key_columns: Sequence[str]
) -> DataStreamWriter:
    """Upsert a streaming aggregation into a table. Updates are full totals, never increments."""

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        # Materialize the batch, or every action would recompute the stateful aggregation.
        upsert(table, materialize(batch_df), key_columns)

    return agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
