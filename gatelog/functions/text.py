"""Column expressions for parsing log text. None of them raise on malformed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = "-?[0-9]{1,18}"
LIST_SEPARATOR = ";"


def matches_pattern(text: Column | str, pattern: str) -> Column:
    """Check whether the entire text, including any trailing newline, matches a regex."""
    return F.regexp_like(text, F.lit(rf"(?s)\A(?:{pattern})\z"))


def null_unless_matches(text: Column | str, pattern: str) -> Column:
    """Return the text if it fully matches a regex, otherwise null."""
    return F.when(
        matches_pattern(text, pattern), F.col(text) if isinstance(text, str) else text
    )


def number(text: Column | str) -> Column:
    """Parse an optional minus and up to 18 digits; plus signs, spaces and decimals yield null."""
    return null_unless_matches(text, INTEGER_PATTERN).try_cast("bigint")


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def dash_to_null(text: Column) -> Column:
    """Convert the log's missing-value markers (empty string and `-`) to null."""
    return F.when((text != "") & (text != "-"), text)


def extract_or_null(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract a regex capture group, returning null if it is empty or unmatched."""
    return empty_to_null(F.regexp_extract(text, pattern, group))


def folded(text: Column | str) -> Column:
    """Normalize text by trimming and lowercasing it."""
    return F.lower(F.trim(text))


def category_set(categories: Column | str) -> Column:
    """Return the distinct, normalized, non-empty elements of a category list."""
    elements = F.transform(F.split(categories, LIST_SEPARATOR), folded)
    return F.array_distinct(F.array_remove(elements, ""))


def main_category(categories: Column | str) -> Column:
    """Return the normalized first element of a category list, or null if it is empty."""
    return empty_to_null(folded(F.substring_index(categories, LIST_SEPARATOR, 1)))
