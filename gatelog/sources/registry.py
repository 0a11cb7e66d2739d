"""Registry of supported log sources, looked up by name."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelog.operators.enrich import STANDARD_CASE_RULES
from gatelog.schema import ENRICHED_COLUMNS
from gatelog.sources.access import ACCESS_FIELDS, parse_access_lines
from gatelog.sources.layouts import NEWEST_LAYOUT
from gatelog.sources.other_logs import SourceSettings
from gatelog.sources.positional import classify_lines, extract_named_fields
from gatelog.sources.sites import Site, device_layout, site_layout

# The enriched columns that come from a raw line; the newest layout has them all.
PROXY_FIELDS = tuple(name for name in ENRICHED_COLUMNS if name in NEWEST_LAYOUT.fields)

# Columns that every load appends to a source's fields, unless the source defines its own order.
ADDED_COLUMNS = tuple(
    "vid vzeid file_path insert_datetime source site datetime uuid".split()
)


@dataclass(frozen=True)
class LogSource:
    """The parser, output columns and case rules for one log type.

    `parse` takes raw lines and adds `kind`, `fields_found`, `fields_expected`, the event time
    `datetime` and the source's own fields, including `cs_username`.
    """

    name: str
    parse: Callable[[DataFrame], DataFrame]
    columns: tuple[str, ...]
    case_rules: Mapping[str, str]


ACCESS_SOURCE = LogSource(
    "access",
    parse_access_lines,
    ACCESS_FIELDS + ADDED_COLUMNS,
    {
        "cs_username": "lower",
        "cs_referer": "lower",
        "cs_user_agent": "lower",
        "cs_method": "upper",
    },
)


def proxy_source(sites: Sequence[Site], by_device: bool = False) -> LogSource:
    """Build the proxy log source, resolving layouts per site, or per device if `by_device`."""

    def parse(lines: DataFrame) -> DataFrame:
        layout_no = device_layout(sites) if by_device else site_layout(sites)
        parsed = extract_named_fields(classify_lines(lines, layout_no), PROXY_FIELDS)
        return parsed.withColumn("event_datetime", F.col("datetime"))

    return LogSource("proxy", parse, ENRICHED_COLUMNS, STANDARD_CASE_RULES)


def positional_source(settings: SourceSettings) -> LogSource:
    """Build a delimited log source with the layout defined in `settings`."""
    columns = (*settings.columns.values(), "cs_username", "sent_bytes", *ADDED_COLUMNS)
    return LogSource(settings.name, settings.parse, columns, settings.column_rules)


def log_source(
    name: str,
    sites: Sequence[Site] = (),
    others: Sequence[SourceSettings] = (),
    by_device: bool = False,
) -> LogSource:
    """Look up a log source by name."""
    for source in (
        proxy_source(sites, by_device),
        ACCESS_SOURCE,
        *map(positional_source, others),
    ):
        if source.name == name:
            return source
    raise ValueError(f"unknown log source {name!r}")
