"""Corpus loading and helpers shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gatelog.session import prepare_session

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Sized so that the arrays built from one slice of text fit in the CPU cache.
_SLICE_BYTES = 256 * 1024

Columns = Mapping[str, Any]


def read_corpus_table(
    spark: SparkSession, tables_dir: str, name: str = "documents"
) -> DataFrame:
    """Read `<name>.parquet` from `tables_dir`."""
    prepare_session(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def tokenize(text: Column) -> Column:
    """Split text into tokens on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def text_digest() -> Column:
    """Return the SHA-256 digest of the `text` column as bytes."""
    return F.unhex(F.sha2(text_or_empty(), 256))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def deduplicate_by_id(df: DataFrame, digest: Column) -> DataFrame:
    """Keep the row with the smallest digest for each `doc_id`, dropping rows with a null ID.

    The result is partitioned and sorted by `doc_id`, so a join on it needs no further shuffle.
    """
    rank_col = f"rank_{uuid.uuid4().hex}"
    partitioned = df.where(F.isnotnull("doc_id")).repartition("doc_id")
    window = Window.partitionBy("doc_id").orderBy(digest)
    return (
        partitioned.withColumn(rank_col, F.row_number().over(window))
        .where(F.col(rank_col) == 1)
        .drop(rank_col)
    )


def add_working_columns(docs: DataFrame, **working_cols: Column) -> DataFrame:
    """Add working columns, aliasing the original columns of `docs` to avoid name collisions."""
    aliased_cols = [
        _quoted_col(name).alias(f"carried_{i}") for i, name in enumerate(docs.columns)
    ]
    return docs.select(
        *aliased_cols, *(column.alias(name) for name, column in working_cols.items())
    )


def restore_columns(df: DataFrame, docs: DataFrame, *result_cols: str) -> DataFrame:
    """Undo `add_working_columns`, selecting the columns of `docs` followed by `result_cols`.

    A result column replaces any original column with the same name.
    """
    original_cols = [
        (i, name)
        for i, name in enumerate(docs.columns)
        if name.lower() not in result_cols
    ]
    return df.select(
        *(F.col(f"carried_{i}").alias(name) for i, name in original_cols), *result_cols
    )


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns | list[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func`, which returns columns or a list of rows, to each Arrow batch of `df`.

    Batches with a `text` column are first sliced at row boundaries, so memory usage is bounded by
    the longest text.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            results = [
                _to_record_batch(func(chunk), arrow_schema)
                for chunk in _slice_batch(batch)
            ]
            yield pa.concat_batches(results)

    return df.mapInArrow(process_partition, spark_schema)


def _slice_batch(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    if "text" not in batch.column_names:
        return [batch]
    cumulative_bytes = np.cumsum(
        pc.binary_length(batch["text"]).fill_null(0), dtype=np.int64
    )
    split_indices = np.flatnonzero(np.diff(cumulative_bytes // _SLICE_BYTES)) + 1
    return [
        batch[start:end] for start, end in pairwise([0, *split_indices, len(batch)])
    ]


def _to_record_batch(
    result: Columns | list[Columns], schema: pa.Schema
) -> pa.RecordBatch:
    if isinstance(result, list):
        return pa.RecordBatch.from_pylist(result, schema)
    return pa.RecordBatch.from_pydict(result, schema)


def _quoted_col(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")
