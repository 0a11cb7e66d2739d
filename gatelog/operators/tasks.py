"""Helpers for distributing file operations, such as listing, copying and reading, across tasks."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_BYTES, _ROW_BYTES = 2**22, 512


def spread(df: DataFrame) -> DataFrame:
    """Repartition round-robin to parallelize rows that are small but expensive to process."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    )


def flat_map(
    df: DataFrame, func: Callable[[dict], Iterable[dict]], schema: StructType | str
) -> DataFrame:
    """Apply `func` to each row and flatten the results, emitting Arrow batches of bounded size."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            for result in func(row):
                buffer.append(result)
                buffer_bytes += _ROW_BYTES + sum(
                    len(v) for v in result.values() if isinstance(v, bytes)
                )
                if buffer_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_batches, spark_schema)
