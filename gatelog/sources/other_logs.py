"""Settings-driven delimited log sources, such as email, VPN, data-loss, USB and badge logs."""

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelog.functions.text import dash_to_null, number
from gatelog.functions.times import bracketed_time, epoch_time, tsv_time
from gatelog.operators.enrich import validate_case_rules
from gatelog.sources.layouts import Layout
from gatelog.sources.positional import classify_lines, is_record
from gatelog.sources.sites import Site
from gatelog.sources.tables import collect_settings, read_table

logger = logging.getLogger(__name__)

_TIME_PARSERS = {"iso": tsv_time, "localtime": bracketed_time, "timestamp": epoch_time}


@dataclass(frozen=True)
class SourceSettings:
    """The sites and layout of a delimited log source. Invalid settings raise ValueError."""

    name: str
    site_names: Sequence[str | None]
    location: str | None
    delimiter: str
    fields: Sequence[str]
    time_field: str
    time_form: str
    login_field: str
    bytes_field: str | None = None
    case_rules: str | None = None

    def __post_init__(self) -> None:
        if len(self.delimiter) != 1 or self.delimiter == '"':
            raise ValueError(f"{self.delimiter!r} cannot separate fields")
        if len(set(self.fields) - {None}) < len(self.fields):
            raise ValueError("every field needs a name of its own")
        if not {self.time_field, self.login_field} <= set(self.fields):
            raise ValueError("the time and the login must be among the fields")
        if self.time_form not in _TIME_PARSERS:
            raise ValueError(f"unknown time form {self.time_form!r}")
        for field, rule in self._rules:
            validate_case_rules({field: rule})

    @property
    def sites(self) -> list[Site]:
        """The sites that deliver this log."""
        names = sorted(set(self.site_names) - {None})
        return [Site(name, location=self.location) for name in names]

    @property
    def columns(self) -> dict[str, str]:
        """The column name for each field, prefixed with its position to avoid collisions."""
        sanitized = (re.sub(r"\W", "_", field, flags=re.ASCII) for field in self.fields)
        return dict(
            zip(
                self.fields,
                (f"f{n}_{name}" for n, name in enumerate(sanitized, start=1)),
            )
        )

    @property
    def column_rules(self) -> dict[str, str]:
        """The case rule for each column. If a field has multiple rules, the last one applies."""
        return {
            self.columns[field]: rule
            for field, rule in self._rules
            if field in self.fields
        }

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse lines, adding `kind`, field columns, `datetime`, `cs_username` and `sent_bytes`."""
        layout = Layout(self.name, tuple(self.fields))
        classified = classify_lines(lines, F.lit(0), [layout], self.delimiter)
        return classified.withColumns(
            {
                "datetime": _TIME_PARSERS[self.time_form](self._value(self.time_field)),
                "cs_username": self._value(self.login_field),
                "sent_bytes": number(self._value(self.bytes_field)),
                **{
                    column: self._value(field) for field, column in self.columns.items()
                },
            }
        ).drop("fields")

    @property
    def _rules(self) -> list[tuple[str, str]]:
        items = self.case_rules.split(",") if self.case_rules else ()
        return [item.partition(":")[::2] for item in items]

    def _value(self, field: str | None) -> Column:
        position = self.fields.index(field) if field in self.fields else -1
        return F.when(is_record(), dash_to_null(F.get("fields", position)))


def read_source_settings(spark: SparkSession, tables_dir: str) -> list[SourceSettings]:
    """Return valid source settings sorted by name, logging a warning for each invalid source."""
    valid_settings = []
    for row in collect_settings(read_table(spark, tables_dir, "source_settings")):
        try:
            valid_settings.append(SourceSettings(*row))
        except ValueError as error:
            logger.warning("source %s is unusable: %s", row.log_source, error)
    return sorted(valid_settings, key=lambda source: source.name)
