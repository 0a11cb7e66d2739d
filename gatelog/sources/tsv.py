"""The enriched TSV format: tab-separated, with no header, no quoting and no escapes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, TimestampType

from gatelog.functions.paths import input_path
from gatelog.functions.text import number
from gatelog.functions.times import TSV_TIME_FORMAT, tsv_time
from gatelog.operators.columns import with_column_once
from gatelog.schema import ENRICHED_COLUMNS, column_type, schema_of
from gatelog.session import prepare_session
from gatelog.sources.tables import empty_dataframe

TSV_REJECT_REASONS = ("blank", "too_few", "too_many", "bad_time", "no_key")

_PARSERS_BY_TYPE = {LongType(): number, TimestampType(): tsv_time}


def tsv_line(columns: Sequence[str] = ENRICHED_COLUMNS) -> Column:
    """Serialize a row as TSV. Nulls become empty fields; tabs and line breaks become spaces."""
    fields = []
    for name in columns:
        if column_type(name) == StringType():
            expr = rf"replace(`{name}`, '\t', ' ')"
        elif column_type(name) == TimestampType():
            expr = f'date_format(`{name}`, "{TSV_TIME_FORMAT}")'
        else:
            expr = f"string(`{name}`)"
        fields.append(f"coalesce({expr}, '')")
    return replace_line_breaks(F.expr(rf"concat_ws('\t', {', '.join(fields)})"))


def replace_line_breaks(text: Column) -> Column:
    """Replace each carriage return and line feed with a space."""
    return F.replace(F.replace(text, F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" "))


def read_tsv_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read all files under the given folders or globs as rows of `tsv_path` and `raw_line`.

    `line_id` is a sort key that orders lines by path, then by position in the file. Partition
    discovery is disabled because it fails on date folders under multiple roots.
    """
    prepare_session(spark)
    if not paths:
        return empty_dataframe(spark, schema_of(["line_id", "tsv_path", "raw_line"]))
    position_sql = (
        "_metadata.file_block_start AS block, monotonically_increasing_id() AS position"
    )
    return spark.read.text(list(paths), recursiveFileLookup=True).select(
        F.expr(f"struct(_metadata.file_path AS path, {position_sql})").alias("line_id"),
        input_path().alias("tsv_path"),
        F.col("value").alias("raw_line"),
    )


def restore_as_tsv(lines: DataFrame, path: str) -> DataFrame:
    """Write archived lines to plain TSV files at `path` and read them back.

    Lines that contain a line break or start with a byte order mark would not round-trip through a
    text file, so they are taken directly from the archive.
    """
    text_df = lines.select("tsv_path", "raw_line").fillna("")
    round_trips = ~F.col("raw_line").startswith("\ufeff") & ~F.col("raw_line").rlike(
        "[\r\n]"
    )
    text_df.filter(round_trips).select("raw_line").write.text(path)
    restored = read_tsv_lines(lines.sparkSession, [path]).select(text_df.columns)
    return restored.union(text_df.filter(~round_trips))


def split_tsv(lines: DataFrame) -> DataFrame:
    """Split each `raw_line` into `fields` and add the field count as `fields_found`."""
    split_df = with_column_once(lines, "fields", F.split("raw_line", "\t"))
    return split_df.withColumn("fields_found", F.array_size("fields"))


def parse_tsv(lines: DataFrame, names: Sequence[str] = ENRICHED_COLUMNS) -> DataFrame:
    """Add `valid`, `fields_found` and the typed enriched columns in `names` to every line.

    A line is valid if it has exactly one field per enriched column. Empty fields and unparseable
    timestamps and counts are null, as are all parsed columns of an invalid line.
    """
    valid = F.col("fields_found").eqNullSafe(len(ENRICHED_COLUMNS))
    df = split_tsv(lines).withColumns(
        {"valid": valid, "fields": F.when(valid, F.col("fields"))}
    )
    fields = {name: f"get(fields, {ENRICHED_COLUMNS.index(name)})" for name in names}
    values = [
        f"CASE WHEN {expr} != '' THEN {expr} END AS {name}"
        for name, expr in fields.items()
    ]
    casts = {
        n: _PARSERS_BY_TYPE[column_type(n)](n)
        for n in names
        if column_type(n) in _PARSERS_BY_TYPE
    }
    return df.selectExpr("*", *values).withColumns(casts).drop("fields")


def validate_tsv(
    lines: DataFrame, reject_reason: Column, names: Sequence[str] = ENRICHED_COLUMNS
) -> DataFrame:
    """Parse lines and add `reject_reason` as `reason`. Only rejected lines keep `raw_line`."""
    validated = parse_tsv(lines, names).withColumn("reason", reject_reason)
    return validated.withColumn(
        "raw_line", F.when(F.isnotnull("reason"), F.col("raw_line"))
    )


def width_reject_reason() -> Column:
    """Return the reject reason if a split line is blank or has the wrong field count, else null."""
    field_count = F.col("fields_found")
    return (
        F.when(field_count.isNull() | (F.col("raw_line") == ""), "blank")
        .when(field_count < len(ENRICHED_COLUMNS), "too_few")
        .when(field_count > len(ENRICHED_COLUMNS), "too_many")
    )


def index_reject_reason() -> Column:
    """Return the reject reason if a parsed line cannot be indexed, else null."""
    return width_reject_reason().when(F.isnull("datetime"), "bad_time")


def key_reject_reason() -> Column:
    """Return the reject reason if a parsed line cannot be loaded into a keyed table, else null."""
    return width_reject_reason().when(F.isnull("site") | F.isnull("uuid"), "no_key")
