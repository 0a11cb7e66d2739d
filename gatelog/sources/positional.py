"""Parse lines of delimited, optionally quoted fields in any mix of layouts.

Spark's CSV reader takes one schema per read and silently repairs malformed quotes. Splitting with
one expression handles all sites in a single scan and gives an exact reject reason for each line.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from gatelog.functions.text import number
from gatelog.functions.times import bracketed_time, parse_date_and_time, epoch_time
from gatelog.operators.columns import with_column_once
from gatelog.schema import column_type
from gatelog.sources.layouts import PROXY_LAYOUTS, Layout

RECORD = "record"
SKIPPED_KINDS = ("blank", "comment")

_TIME_FIELDS = ("date", "time", "localtime", "timestamp")

# Matches a delimiter and the field after it, capturing the value. A badly quoted field captures the
# rest of the line, opening quote included. No valid value starts with a quote, so it is detectable.
_FIELD_PATTERN = (
    r'(?s){0}"?('
    r'(?<=")[^"]*+(?="(?![^{0}]))'  # quoted, and closed before a delimiter or the end of the line
    r'|(?<={0})(?:".*|[^{0}]*+)'  # badly quoted, or unquoted
    r')"?'
)


def classify_lines(
    lines: DataFrame,
    layout_no: Column,
    layouts: Sequence[Layout] = PROXY_LAYOUTS,
    delimiter: str = " ",
) -> DataFrame:
    """Split each `raw_line` and validate it against the layout at index `layout_no`.

    Adds `layout_no`, `fields`, `fields_found`, `fields_expected` and `kind`, which is the first
    match among blank, comment, unknown_site, bad_quote, too_few, too_many and record.
    """
    line = F.col("raw_line")
    found = F.col("fields_found")
    expected = F.col("fields_expected")
    pattern = _FIELD_PATTERN.format(re.escape(delimiter))
    fields = F.regexp_extract_all(F.concat(F.lit(delimiter), line), F.lit(pattern))
    bad_quote = F.try_element_at("fields", F.lit(-1)).startswith('"')
    kind = (
        F.when(line.isNull() | (F.ltrim(line) == ""), "blank")
        .when(line.startswith("#"), "comment")
        .when(expected.isNull(), "unknown_site")
        .when(bad_quote, "bad_quote")
        .when(found < expected, "too_few")
        .when(found > expected, "too_many")
        .otherwise(RECORD)
    )
    field_counts = {
        "fields_found": F.when(
            F.isnotnull("layout_no") & ~bad_quote, F.array_size("fields")
        ),
        "fields_expected": layout_property(lambda layout: len(layout.fields), layouts),
    }
    split_df = with_column_once(
        lines.withColumn("layout_no", layout_no), "fields", fields
    )
    return split_df.withColumns(field_counts).withColumn("kind", kind)


def layout_property(
    getter: Callable[[Layout], object],
    layouts: Sequence[Layout] = PROXY_LAYOUTS,
    layout_no: Column | str = "layout_no",
) -> Column:
    """Look up the value that `getter` returns for each row's layout."""
    return F.get(F.lit([getter(layout) for layout in layouts]), layout_no)


def is_record() -> Column:
    """Return whether a classified line is a valid record that can be loaded."""
    return F.col("kind") == RECORD


def is_skipped() -> Column:
    """Return whether a classified line is blank or a comment (neither loaded nor rejected)."""
    return F.col("kind").isin(*SKIPPED_KINDS)


def extract_named_fields(
    classified: DataFrame,
    names: Sequence[str],
    layouts: Sequence[Layout] = PROXY_LAYOUTS,
) -> DataFrame:
    """Replace `fields` with the columns in `names` and the event time, `datetime`.

    Count columns are parsed as numbers. A column is null if the layout lacks it, the value is a
    dash or empty, or the line is not a valid record.
    """
    masked_df = classified.withColumn("fields", F.when(is_record(), F.col("fields")))
    field_exprs = [_field_sql(name, layouts) for name in (*names, *_TIME_FIELDS)]
    casts = {name: number(name) for name in names if column_type(name) == LongType()}
    casts["datetime"] = F.coalesce(
        parse_date_and_time("date", "time"),
        bracketed_time("localtime"),
        epoch_time("timestamp"),
    )
    return (
        masked_df.selectExpr("*", *field_exprs)
        .withColumns(casts)
        .drop("fields", *_TIME_FIELDS)
    )


def _field_sql(name: str, layouts: Sequence[Layout]) -> str:
    positions = [
        layout.fields.index(name) if name in layout.fields else -1 for layout in layouts
    ]
    value = f"get(fields, get(array({', '.join(map(str, positions))}), layout_no))"
    return f"CASE WHEN {value} NOT IN ('', '-') THEN {value} END AS `{name}`"
