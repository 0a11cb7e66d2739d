"""URL templates: paths and queries with their IDs and tokens replaced by placeholders.

Paths are split into segments and queries into parameters, each of which maps to a slot. A value
is replaced if it matches an ID pattern, such as a number, a UUID or a long token, or if its slot
is variable: it has high cardinality in the host's traffic and most of its values rarely repeat.
Common values in a variable slot, like `me` in `/users/me`, are preserved.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelog.functions.measures import all_not_null, row_count, sum_columns
from gatelog.operators.lookup import join_lookup
from gatelog.session import materialize
from gatelog.sources.tables import read_enriched_log

PATH, QUERY = "cs_uri_path", "cs_uri_query"

# A slot is variable if both the count and the share of its rare values reach these minimums.
MIN_RARE_VALUES = 10
MIN_RARE_SHARE = 0.8
MAX_REQUESTS_OF_RARE_VALUE = 3
COMMON_VALUE_SHARE = 0.2

# ID regexes by placeholder, most specific first.
ID_PATTERNS = {
    "{uuid}": r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}",
    "{n}": r"[0-9]++",
    "{hex}": r"(?=\p{Alpha}*+[0-9])\p{XDigit}{5,}+",
    "{token}": r"(?=\p{Alpha}*+[0-9])\p{Alnum}{16,}+|\p{Alnum}{40,}+",
}
VARIABLE_PLACEHOLDER = "{var}"

_SLOT_KEY = ["cs_host", "slot"]


def url_template_mining(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mine each host's path and query templates and count the distinct values per template."""
    templates = url_templates(read_enriched_log(spark, tables_dir, "cs_host"))
    return templates.groupBy("cs_host", "dimension", "template").agg(
        *sum_columns("cnt"), row_count("value_count"), F.min("text").alias("example")
    )


def url_templates(log_df: DataFrame) -> DataFrame:
    """Return the `template` and `cnt` of each distinct path or query `text` per host."""
    key = ("cs_host", "dimension", "text")
    texts = log_df.unpivot("cs_host", [PATH, QUERY], "dimension", "text").filter(
        all_not_null("text")
    )
    texts = texts.groupBy(*key).agg(
        row_count(), F.md5(F.to_json(F.struct(*key))).alias("text_id")
    )
    texts = materialize(texts)

    slot_array = F.when(F.col("dimension") == PATH, _path_slots("masked"))
    slot_array = slot_array.otherwise(_query_slots("masked"))
    masked = texts.withColumn("masked", _mask_ids(F.col("text")))
    slots = materialize(
        masked.select("text_id", "cs_host", "cnt", F.inline(slot_array))
    )

    classified = join_lookup(slots, materialize(_find_variable_slots(slots)), _SLOT_KEY)
    is_literal = F.isnull("common_values") | F.array_contains(
        "common_values", F.col("value")
    )
    part = F.concat(
        "prefix",
        F.when(is_literal, F.col("value")).otherwise(VARIABLE_PLACEHOLDER),
        "suffix",
    )
    sorted_parts = F.sort_array(
        F.collect_set(F.struct("position", part.alias("piece")))
    )["piece"]
    template_parts = classified.groupBy("text_id").agg(sorted_parts.alias("pieces"))
    template = f"array_join(pieces, if(dimension = '{PATH}', '/', '&')) AS template"
    return texts.join(template_parts, "text_id").selectExpr(*key, "cnt", template)


def _find_variable_slots(slots: DataFrame) -> DataFrame:
    """Find the slots dominated by rare values, with the `common_values` to preserve in each."""
    value_counts = materialize(
        slots.groupBy(*_SLOT_KEY, "value").agg(*sum_columns("cnt"))
    )
    is_rare = F.col("cnt") <= MAX_REQUESTS_OF_RARE_VALUE
    slot_stats = value_counts.groupBy(_SLOT_KEY).agg(
        F.sum("cnt").alias("requests"),
        F.count_if(is_rare).alias("rare"),
        row_count("values"),
    )
    min_rare_count = F.greatest(
        F.lit(MIN_RARE_VALUES), MIN_RARE_SHARE * F.col("values")
    )
    variable_slots = slot_stats.filter(F.col("rare") >= min_rare_count)
    is_common = ~is_rare & (F.col("cnt") >= COMMON_VALUE_SHARE * F.col("requests"))
    common_values = F.collect_list(F.when(is_common, F.col("value"))).alias(
        "common_values"
    )
    return (
        join_lookup(value_counts, variable_slots, _SLOT_KEY, "inner")
        .groupBy(_SLOT_KEY)
        .agg(common_values)
    )


def _mask_ids(text: Column) -> Column:
    for placeholder, pattern in ID_PATTERNS.items():
        whole_word_pattern = rf"(?<![\p{{L}}0-9%])(?:{pattern})(?![\p{{L}}0-9])"
        text = F.regexp_replace(text, whole_word_pattern, placeholder)
    return text


def _path_slots(path_col: str) -> Column:
    """Split a path into slots keyed by path depth, segment position and top-level directory."""

    def parse_segment(segment: Column, position: Column) -> Column:
        top_level_dir = F.when(position > 1, F.substring_index(path_col, "/", 2))
        name = F.concat_ws(
            " ", F.regexp_count(path_col, F.lit("/")), position, top_level_dir
        )
        extension = F.regexp_extract(segment, r"\.\p{Alnum}{1,5}\z", 0)
        stem = F.left(segment, F.length(segment) - F.length(extension))
        return _slot_struct(name, position, F.lit(""), stem, extension)

    return F.transform(F.split(path_col, "/"), parse_segment)


def _query_slots(query_col: str) -> Column:
    """Split a query into slots keyed by parameter name, all at position 0 so order is ignored."""

    def parse_parameter(parameter: Column) -> Column:
        prefix = F.left(parameter, F.instr(parameter, "="))
        value = F.substr(parameter, F.length(prefix) + 1)
        return _slot_struct(
            F.concat(F.lit("?"), prefix), F.lit(0), prefix, value, F.lit("")
        )

    return F.transform(
        F.split(F.regexp_replace(query_col, r"\A\?", ""), "&"), parse_parameter
    )


def _slot_struct(
    name: Column, position: Column, prefix: Column, value: Column, suffix: Column
) -> Column:
    return F.struct(
        name.alias("slot"),
        position.alias("position"),
        prefix.alias("prefix"),
        value.alias("value"),
        suffix.alias("suffix"),
    )
