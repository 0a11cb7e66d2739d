"""Spool files: headerless text in which each log line is prefixed with a metadata envelope.

A plain text file does not record the origin or delivery order of its lines. A spool line does: it
holds the envelope columns, such as `line_id` and `rel_path`, followed by the log line, all
tab-separated. Characters that would break this framing are escaped, so lines round-trip
losslessly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from gatelog.operators.columns import with_column_once
from gatelog.schema import LINE_COLUMNS, column_type

# Compressed files are not splittable, so they are kept small enough for one task each.
SPOOL_OPTIONS = {"compression": "lz4", "maxRecordsPerFile": "250000"}

_LINE_ESCAPES = (("%", "%25"), ("\n", "%0A"), ("\r", "%0D"))
_ENVELOPE_ESCAPES = (*_LINE_ESCAPES, ("\t", "%09"))


def encode_spool_line(columns: Sequence[str]) -> Column:
    """Encode a row as a spool line. Only the last of `columns`, the log line, may be null."""
    fields = []
    for name in columns:
        text = F.col(name).cast("string")
        for char, escaped in _get_escapes(name, columns):
            text = F.replace(text, F.lit(char), F.lit(escaped))
        fields.append(text)
    return F.concat_ws("\t", *fields)


def parse_spool(text_df: DataFrame, columns: Sequence[str] = LINE_COLUMNS) -> DataFrame:
    """Decode `encode_spool_line` output in the `value` column of a batch or streaming DataFrame."""
    values = []
    for position, name in enumerate(columns):
        value = F.get("pieces", position)
        for char, escaped in reversed(_get_escapes(name, columns)):
            value = F.replace(value, F.lit(escaped), F.lit(char))
        values.append(value.cast(column_type(name)).alias(name))
    split_df = text_df.select(F.split("value", "\t", len(columns)).alias("pieces"))
    return with_column_once(split_df, "line", F.struct(*values)).select("line.*")


def read_spool(
    spark: SparkSession, path: str, columns: Sequence[str] = LINE_COLUMNS
) -> DataFrame:
    """Recursively read and decode all spool files under `path`."""
    return parse_spool(spark.read.text(path, recursiveFileLookup=True), columns)


def restore_as_files(lines: DataFrame, path: str) -> DataFrame:
    """Write archived lines to spool files at `path` and read them back."""
    lines.select(encode_spool_line(lines.columns)).write.options(**SPOOL_OPTIONS).text(
        path
    )
    return read_spool(lines.sparkSession, path, lines.columns)


def _get_escapes(name: str, columns: Sequence[str]) -> Sequence[tuple[str, str]]:
    if column_type(name) != StringType():
        return ()
    return _LINE_ESCAPES if name == columns[-1] else _ENVELOPE_ESCAPES
