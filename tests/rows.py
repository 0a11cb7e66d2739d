"""Builders for small test inputs. All usernames, hosts and addresses are synthetic."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from gatelog.files import Folder
from gatelog.schema import ENRICHED_COLUMNS, schema_of
from gatelog.sources.layouts import LAYOUTS, Layout
from gatelog.sources.tables import TABLE_COLUMNS

DAY = date(2025, 3, 10)
BASE_TIMESTAMP = datetime(2025, 3, 10, 12)

_id_counter = count()


def day(offset: int) -> date:
    return DAY + timedelta(offset)


def at(seconds: float = 0, days: int = 0) -> datetime:
    return BASE_TIMESTAMP + timedelta(days, seconds)


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write every input table as Parquet, leaving unspecified tables empty."""
    for name, columns in TABLE_COLUMNS.items():
        schema = to_arrow_schema(schema_of(columns), timestamp_utc=False)
        table = pa.Table.from_pylist(rows_by_table.get(name, []), schema)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def request(**values) -> dict:
    """Build an enriched log row."""
    defaults = {
        "source": "proxy",
        "file_path": "a.log",
        "insert_datetime": BASE_TIMESTAMP,
        "site": "north",
    }
    return {
        **defaults,
        "uuid": f"id-{next(_id_counter)}",
        "run_date": DAY,
        "datetime": BASE_TIMESTAMP,
        **values,
    }


def make_rollup_row(offset: int, cnt: int, **values) -> dict:
    """Build a rollup store row."""
    return {
        "event_date": day(offset),
        "cnt": cnt,
        "sc_bytes": 0,
        "cs_bytes": 0,
        **values,
    }


def site(
    name: str, base_layout: str = "B", site_location: str = "local", **values
) -> dict:
    return {
        "site": name,
        "base_layout": base_layout,
        "site_location": site_location,
        **values,
    }


def raw_line(
    layout: Layout = LAYOUTS["B"], when: datetime = BASE_TIMESTAMP, **values: str
) -> str:
    """Build a raw proxy log line in the given layout."""
    defaults = {
        "date": f"{when:%Y-%m-%d}",
        "time": f"{when:%H:%M:%S}",
        "localtime": f'"[{when:%d/%b/%Y:%H:%M:%S} +0000]"',
        "timestamp": str((when - datetime(1970, 1, 1)).total_seconds()),
        "empty": "",
    }
    return " ".join({**defaults, **values}.get(name, "-") for name in layout.fields)


def make_file_rows(lines, site="north", rel_path="a.log", run_date=DAY) -> list[dict]:
    """Build one row per line of a delivered file."""
    file_metadata = {"site": site, "rel_path": rel_path, "run_date": run_date}
    return [
        {**file_metadata, "line_id": next(_id_counter), "raw_line": line}
        for line in lines
    ]


def source(name: str, **values) -> dict:
    """Build the config for a pipe-delimited log with timestamp, username and byte count fields."""
    fields = {"time_field": "when", "login_field": "who", "bytes_field": "site"}
    layout = {
        "field_delimiter": "|",
        "field_names": list(fields.values()),
        "time_form": "iso",
    }
    defaults = {
        "log_source": name,
        "sites": ["north"],
        "case_rules": "who:lower,who:uppper,x:lower",
    }
    return {**defaults, **fields, **layout, **values}


def make_source_file_rows(name: str, lines, **file_metadata) -> list[dict]:
    """Build the rows of a delivered file for the named non-proxy log source."""
    return [
        {**row, "log_source": name} for row in make_file_rows(lines, **file_metadata)
    ]


def make_listing_row(stage: str, rel_path: str, **values) -> dict:
    """Build a file listing row."""
    run_metadata = {
        "log_source": "proxy",
        "site": "north",
        "run_date": DAY,
        "run_dir": stage,
    }
    file_metadata = {
        "stage": stage,
        "rel_path": rel_path,
        "size_bytes": 1,
        "modified_at": BASE_TIMESTAMP,
    }
    return {**run_metadata, **file_metadata, **values}


def make_catalog_response(dump_id: int, **metadata) -> dict:
    """Build a catalog response that lists one segment."""
    body = json.dumps({"i": {"s": {"metadata": metadata}}})
    defaults = {
        "data_source": "proxy",
        "fetched_at": BASE_TIMESTAMP,
        "http_status": 200,
    }
    return {**defaults, "dump_id": dump_id, "body_json": body}


def format_tsv_line(columns=ENRICHED_COLUMNS, **values: str) -> str:
    return "\t".join(values.get(name, "") for name in columns)


def spec_json(**overrides) -> str:
    """Build a JSON ingestion spec that by default totals lines and bytes per day and site."""
    config = {
        "granularity": "DAY",
        "intervals": ["2025-03-01/2025-04-01"],
        "dimensions": ["site"],
        "paths": "/*/*",
        "metrics": [
            {"name": "lines", "type": "count"},
            {"name": "bytes", "type": "longSum", "fieldName": "sc_bytes"},
        ],
        **overrides,
    }
    parse_spec = {
        "columns": ENRICHED_COLUMNS,
        "timestampSpec": {"column": "datetime"},
        "dimensionsSpec": {"dimensions": config["dimensions"]},
    }
    granularity_spec = {
        "intervals": config["intervals"],
        "queryGranularity": config["granularity"],
    }
    schema = {
        "dataSource": "proxy",
        "granularitySpec": granularity_spec,
        "metricsSpec": config["metrics"],
        "parser": {"parseSpec": parse_spec},
    }
    io_config = {"inputSpec": {"paths": config["paths"]}}
    tuning_config = {
        "partitionsSpec": {"targetPartitionSize": config.get("rows_per_file")}
    }
    return json.dumps(
        {
            "spec": {
                "dataSchema": schema,
                "ioConfig": io_config,
                "tuningConfig": tuning_config,
            }
        }
    )


def content(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, optionally selecting only `columns`."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


class Stopped(Exception):
    """Raised to simulate the job's process being killed."""


@contextmanager
def stop_at_rename(is_fatal):
    """Raise `Stopped` at the first rename where `is_fatal(index, target_path)` is true."""
    original_move = Folder.move
    rename_counter = count()

    def move_or_crash(folder, source, target, into=None):
        if is_fatal(next(rename_counter), (into or folder).path(target)):
            raise Stopped
        original_move(folder, source, target, into)

    with patch.object(Folder, "move", move_or_crash):
        yield
