"""Parser for web server access logs in the Common and Combined Log Formats."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelog.functions.text import INTEGER_PATTERN, dash_to_null, null_unless_matches
from gatelog.functions.times import bracketed_time
from gatelog.operators.columns import with_column_once
from gatelog.sources.positional import RECORD

ACCESS_FIELDS = tuple(
    "c_ip cs_username cs_method cs_uri protocol sc_status sc_bytes cs_referer cs_user_agent".split()
)

# Possessive quantifiers keep the regex engine from recursing on multi-kilobyte requests.
_QUOTED_PATTERN = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
_LINE_PATTERN = (
    rf"(?s)\A([^ ]++) [^ ]++ ([^ ]++) (\[[^\]]*+\]) {_QUOTED_PATTERN} ([0-9]{{3}}) ({INTEGER_PATTERN}|-)"
    rf"(?: {_QUOTED_PATTERN} {_QUOTED_PATTERN})?\z"
)
_CAPTURE_GROUPS = (
    "client",
    "user",
    "time",
    "request",
    "status",
    "bytes",
    "referer",
    "agent",
)

# Spark extracts one capture group per match. To run the regex only once, rewrite the line as its
# groups joined by a space and a quote. Only the time can contain that separator, so it goes last.
_SEPARATOR = ' "'
_SPLIT_FIELDS = (*(name for name in _CAPTURE_GROUPS if name != "time"), "time")


def parse_access_lines(lines: DataFrame) -> DataFrame:
    """Parse lines, adding `kind` (record or malformed), `datetime` and the raw `ACCESS_FIELDS`."""
    template = _SEPARATOR.join(
        f"${_CAPTURE_GROUPS.index(name) + 1}" for name in _SPLIT_FIELDS
    )
    delimited = F.regexp_replace("raw_line", rf"{_LINE_PATTERN}|\A.+", template)
    fields = F.split(delimited, _SEPARATOR, len(_SPLIT_FIELDS))
    match = {
        name: F.get("pieces", position) for position, name in enumerate(_SPLIT_FIELDS)
    }
    request = F.split(
        null_unless_matches(match["request"], "[^ ]++ [^ ]++ [^ ]++"), " "
    )
    columns = {
        "kind": F.when(match["status"] != "", RECORD).otherwise("malformed"),
        "fields_found": F.lit(None).cast("int"),
        "fields_expected": F.lit(None).cast("int"),
        "datetime": bracketed_time(match["time"]),
        "c_ip": dash_to_null(match["client"]),
        "cs_username": dash_to_null(match["user"]),
        "cs_method": F.get(request, 0),
        "cs_uri": F.get(request, 1),
        "protocol": F.get(request, 2),
        "sc_status": dash_to_null(match["status"]),
        "sc_bytes": match["bytes"].try_cast("bigint"),
        "cs_referer": dash_to_null(match["referer"]),
        "cs_user_agent": dash_to_null(match["agent"]),
    }
    return with_column_once(lines, "pieces", fields).withColumns(columns).drop("pieces")
