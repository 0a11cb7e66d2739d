"""Parse and validate JSON specs for rollup jobs."""

import json
import logging
import re
from contextlib import suppress
from dataclasses import dataclass, replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from gatelog.sinks.table import ROWS_PER_FILE
from gatelog.sources.tables import collect_settings

logger = logging.getLogger(__name__)

GRANULARITIES = ("DAY", "HOUR")

_INTERVAL_PATTERN = re.compile(r"(\d{4}-\d\d-\d\d)/(\d{4}-\d\d-\d\d)", re.ASCII)


class SpecError(ValueError):
    """Raised when a rollup spec is invalid."""


@dataclass(frozen=True)
class Metric:
    """An aggregate: the sum of `field`, or the row count if `field` is None."""

    name: str
    field: str | None = None


@dataclass(frozen=True)
class RollupSpec:
    """The input TSV paths and aggregation settings of a rollup. Intervals are end-exclusive."""

    name: str
    data_source: str
    paths: tuple[str, ...]
    intervals: tuple[tuple[date, date], ...]
    granularity: str
    columns: tuple[str, ...]
    time_column: str
    dimensions: tuple[str, ...]
    metrics: tuple[Metric, ...]
    rows_per_file: int = ROWS_PER_FILE

    def __post_init__(self) -> None:
        if self.granularity not in GRANULARITIES:
            raise SpecError(f"unknown granularity {self.granularity!r}")
        if len({metric.name for metric in self.metrics}) < len(self.metrics):
            raise SpecError("two metrics share a name")
        sum_fields = (
            metric.field for metric in self.metrics if metric.field is not None
        )
        unknown_columns = {self.time_column, *self.dimensions, *sum_fields} - set(
            self.columns
        )
        if unknown_columns:
            raise SpecError(f"unknown columns: {', '.join(sorted(unknown_columns))}")

    @classmethod
    def from_json(cls, name: str, text: str) -> "RollupSpec":
        """Parse and validate a JSON spec."""
        try:
            document = json.loads(text)
        except ValueError as error:
            raise SpecError(f"not valid JSON: {error}") from error
        schema = _get_field(document, "spec.dataSchema", dict)
        parse_spec = _get_field(schema, "parser.parseSpec", dict)
        return cls(
            name=name,
            data_source=_get_field(schema, "dataSource"),
            paths=tuple(
                _get_field(document, "spec.ioConfig.inputSpec.paths").split(",")
            ),
            intervals=tuple(
                map(_parse_interval, _get_strings(schema, "granularitySpec.intervals"))
            ),
            granularity=_get_field(schema, "granularitySpec.queryGranularity").upper(),
            columns=_get_strings(parse_spec, "columns"),
            time_column=_get_field(parse_spec, "timestampSpec.column"),
            dimensions=_get_strings(parse_spec, "dimensionsSpec.dimensions"),
            metrics=tuple(map(_parse_metric, _get_field(schema, "metricsSpec", list))),
            rows_per_file=_parse_rows_per_file(document),
        )

    def overridden(
        self,
        data_source: str | None = None,
        interval: str | None = None,
        paths: str | None = None,
    ) -> "RollupSpec":
        """Return a copy with per-run overrides, given in the same format as in the JSON spec."""
        return replace(
            self,
            data_source=data_source or self.data_source,
            intervals=(_parse_interval(interval),) if interval else self.intervals,
            paths=tuple(paths.split(",")) if paths else self.paths,
        )

    @property
    def path_pattern(self) -> str:
        """The path globs as a single regex; `*` matches any text without a slash."""
        return "|".join(
            "[^/]*".join(map(re.escape, path.split("*"))) for path in self.paths
        )


def collect_valid_specs(specs: DataFrame) -> list[RollupSpec]:
    """Collect valid specs from a table of `spec_name` and `spec_json`, logging invalid ones."""
    valid_specs = []
    for name, text in sorted(collect_settings(specs.select("spec_name", "spec_json"))):
        try:
            valid_specs.append(RollupSpec.from_json(name, text))
        except SpecError as error:
            logger.warning("spec %s is unusable: %s", name, error)
    return valid_specs


def _get_field(node: Any, path: str, expected_type: type = str) -> Any:
    for key in path.split("."):
        node = node.get(key) if isinstance(node, dict) else None
    if not isinstance(node, expected_type):
        raise SpecError(f"{path} is missing or of the wrong type")
    return node


def _parse_rows_per_file(document: Any) -> int:
    """Return the optional target partition size, or the default if it is missing or invalid."""
    with suppress(SpecError):
        size = _get_field(
            document, "spec.tuningConfig.partitionsSpec.targetPartitionSize", int
        )
        if size > 0:
            return size
    return ROWS_PER_FILE


def _get_strings(node: Any, path: str) -> tuple[str, ...]:
    items = _get_field(node, path, list)
    if not all(isinstance(item, str) for item in items):
        raise SpecError(f"{path} must be a list of strings")
    return tuple(items)


def _parse_interval(text: str) -> tuple[date, date]:
    match = _INTERVAL_PATTERN.fullmatch(text)
    if not match:
        raise SpecError(f"interval {text!r} is not two dates joined by a slash")
    try:
        return date.fromisoformat(match[1]), date.fromisoformat(match[2])
    except ValueError as error:
        raise SpecError(f"interval {text!r}: {error}") from error


def _parse_metric(node: Any) -> Metric:
    name = _get_field(node, "name")
    metric_type = _get_field(node, "type")
    if metric_type == "count":
        return Metric(name)
    if metric_type == "longSum":
        return Metric(name, _get_field(node, "fieldName"))
    raise SpecError(f"metric {name} has the unknown type {metric_type!r}")
