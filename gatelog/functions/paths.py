"""File path helpers and reversible escaping of arbitrary text for directory names."""

import re
from urllib.parse import quote_plus, unquote_plus

from pyspark.sql import Column
from pyspark.sql import functions as F

PROCESSED_SUFFIX = ".processed"

_SCHEME_AND_HOST = r"\A\w+:(?://[^/]*)?"

# Spark ignores names that start with a dot or an underscore, and empty names are invalid.
# These names get a prefix that escaping never produces.
_HIDDEN_PREFIX_PATTERN = r"\A(?![^._])"
_VISIBLE_PREFIX = "@"


def file_name(path: Column | str) -> Column:
    """Return the last path segment."""
    return F.substring_index(path, "/", -1)


def input_path() -> Column:
    """Return the row's source file path, URL-decoded and without scheme or host."""
    escaped = F.regexp_replace("_metadata.file_path", _SCHEME_AND_HOST, "")
    return F.url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B")))


def without_scheme(path: str) -> str:
    """Strip the scheme and host from a path to match the format of `input_path`."""
    return re.sub(_SCHEME_AND_HOST, "", path)


def to_folder_name(text: Column | str) -> Column:
    """Escape text as a single non-hidden ASCII path segment, leaving ordinary names unchanged.

    This is URL encoding with `~` in place of `%`, which Spark and Hadoop would escape again.
    """
    encoded = F.replace(F.url_encode(text), F.lit("*"), F.lit("%2A"))
    escaped = F.replace(encoded, F.lit("%"), F.lit("~"))
    return F.regexp_replace(escaped, _HIDDEN_PREFIX_PATTERN, _VISIBLE_PREFIX)


def from_folder_name(name: Column | str) -> Column:
    """Decode a name produced by `to_folder_name`."""
    escaped = F.replace(name, F.lit(_VISIBLE_PREFIX))
    return F.url_decode(F.replace(escaped, F.lit("~"), F.lit("%")))


def escape_name(text: str) -> str:
    """Escape a Python string using the same rules as `to_folder_name`."""
    escaped = quote_plus(text, safe="").replace("~", "%7E").replace("%", "~")
    return re.sub(_HIDDEN_PREFIX_PATTERN, _VISIBLE_PREFIX, escaped)


def unescape_name(name: str) -> str:
    """Unescape a Python string using the same rules as `from_folder_name`."""
    return unquote_plus(name.removeprefix(_VISIBLE_PREFIX).replace("~", "%"))
