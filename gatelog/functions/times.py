"""Parse and format the timestamps and dates used in logs, TSV files and directory names.

Spark's parsers are lenient, so input is validated against a regex first. Malformed text and
invalid dates or times yield null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatelog.functions.text import null_unless_matches

TSV_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"
DATE_FOLDER_FORMAT = "MM-dd-yyyy"
RUN_FOLDER_FORMAT = "yyyy/MM/dd"
UNDATED_FOLDER = "null"

_YEAR = "(?!0000)[0-9]{4}"
_TWO_DIGITS = "[0-9]{2}"
_DATE = f"{_YEAR}-{_TWO_DIGITS}-{_TWO_DIGITS}"
_TIME = f"{_TWO_DIGITS}:{_TWO_DIGITS}:{_TWO_DIGITS}"
_MONTH_NAME = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
RUN_FOLDER_PATTERN = f"{_YEAR}/{_TWO_DIGITS}/{_TWO_DIGITS}"


def _parse_timestamp(text: Column | str, pattern: str, time_format: str) -> Column:
    return F.try_to_timestamp(null_unless_matches(text, pattern), F.lit(time_format))


def _parse_iso(text: Column | str, pattern: str) -> Column:
    # Casting is much faster than parsing with a format, as long as no time zone lookup is needed.
    return F.substring_index(null_unless_matches(text, pattern), "Z", 1).try_cast(
        "timestamp"
    )


def parse_date_and_time(date: Column | str, time: Column | str) -> Column:
    """Parse separate UTC date and time fields like `2025-01-05` and `08:47:21`."""
    return null_unless_matches(
        F.concat(date, F.lit(" "), time), f"{_DATE} {_TIME}"
    ).try_cast("timestamp")


def bracketed_time(text: Column | str) -> Column:
    """Read a local time like `[05/Jan/2025:08:47:21 -0800]`."""
    pattern = rf"\[{_TWO_DIGITS}/{_MONTH_NAME}/{_YEAR}:{_TIME} [+-]{_TWO_DIGITS}{_TWO_DIGITS}\]"
    timestamp = _parse_timestamp(text, pattern, "'['dd/MMM/yyyy:HH:mm:ss xx']'")
    # The offset can push a sentinel like 31/Dec/9999 outside the years partition paths support.
    return F.when(F.year(timestamp).between(1, 9999), timestamp)


def epoch_time(text: Column | str) -> Column:
    """Parse Unix epoch seconds with up to six decimal places."""
    seconds = null_unless_matches(text, r"[0-9]{1,10}(?:\.[0-9]{1,6})?")
    return F.timestamp_seconds(seconds.try_cast("decimal(16,6)"))


def tsv_time(text: Column | str) -> Column:
    """Parse a timestamp like `2024-12-26T00:34:00Z`."""
    return _parse_iso(text, f"{_DATE}T{_TIME}Z")


def parse_catalog_time(text: Column | str) -> Column:
    """Parse a timestamp like `2024-12-18T00:00:00.000Z`."""
    return _parse_iso(text, rf"{_DATE}T{_TIME}\.[0-9]{{3}}Z")


def folder_date(text: Column | str) -> Column:
    """Parse a date partition value like `12-26-2024`."""
    return _parse_timestamp(
        text, f"{_TWO_DIGITS}-{_TWO_DIGITS}-{_YEAR}", DATE_FOLDER_FORMAT
    ).cast("date")


def parse_run_folder_date(text: Column | str) -> Column:
    """Parse a run directory date like `2024/12/26`."""
    return _parse_timestamp(text, RUN_FOLDER_PATTERN, RUN_FOLDER_FORMAT).cast("date")


def format_folder_date(timestamp: Column | str) -> Column:
    """Format a timestamp or date as the value of a `date=` partition."""
    return F.coalesce(
        F.date_format(timestamp, DATE_FOLDER_FORMAT), F.lit(UNDATED_FOLDER)
    )


def date_folder(timestamp: Column | str) -> Column:
    """Return the partition directory for a timestamp or date, like `date=12-26-2024`."""
    return F.concat(F.lit("date="), format_folder_date(timestamp))


def interval_text(start: Column, end: Column, separator: str = "/") -> Column:
    """Format a half-open date range, like `2024-12-20/2024-12-26`."""
    return F.concat(start.cast("string"), F.lit(separator), end.cast("string"))


def day_interval(day: Column, separator: str = "_") -> Column:
    """Format the half-open date range covering a single day."""
    return interval_text(day, F.date_add(day, 1), separator)


def seconds_interval(seconds: int) -> Column:
    """Build an interval that can be added to timestamps or compared with their differences."""
    return F.expr(f"INTERVAL {seconds:d} SECONDS")


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing the timestamp."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)
