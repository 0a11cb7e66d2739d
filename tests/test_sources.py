from itertools import product

import pytest
from pyspark.sql import functions as F

from gatelog.schema import DIMENSIONS, ENRICHED_COLUMNS, LINE_COLUMNS, schema_of
from gatelog.sources.access import parse_access_lines
from gatelog.sources.layouts import LAYOUTS, PROXY_LAYOUTS
from gatelog.sources.positional import classify_lines
from gatelog.sources.registry import log_source
from gatelog.sources.segments import find_invalid_dumps
from gatelog.sources.sites import Site
from gatelog.sources.spool import restore_as_files
from gatelog.sources.tables import MAX_SETTINGS_ROWS, collect_settings
from tests.rows import DAY, content


def reference_split_line(line):
    """Split a space-delimited line into fields, or return None if its quoting is malformed."""
    fields, rest = [], line + " "
    while rest:
        if rest.startswith('"'):
            field, quote, rest = rest[1:].partition('"')
            if not quote or not rest.startswith(" "):
                return None
            rest = rest[1:]
        else:
            field, _, rest = rest.partition(" ")
        fields.append(field)
    return fields


def test_splitting_matches_reference_for_all_short_lines(spark):
    raw_lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in product('a" \n', repeat=length)
    ]
    lines_df = spark.createDataFrame([(line,) for line in raw_lines], "raw_line string")
    fields = F.when(F.isnotnull("fields_found"), F.col("fields"))
    actual = dict(
        classify_lines(lines_df, F.lit(0)).select("raw_line", fields).collect()
    )
    assert actual == {line: reference_split_line(line) for line in raw_lines}


def test_very_long_lines_are_parsed_without_truncation(spark):
    path = "/" + r"\"a" * 100_000
    line = f'10.0.0.1 - - [10/Mar/2025:00:00:00 +0000] "GET {path} HTTP/1.1" 200 1'
    lines_df = spark.createDataFrame([(line,)], "raw_line string")
    assert parse_access_lines(lines_df).first().cs_uri == path

    lines_df = spark.createDataFrame([('"a b" ' * 100_000,)], "raw_line string")
    assert classify_lines(lines_df, F.lit(0)).first().fields_found == 100_001


def test_layout_and_table_field_counts():
    field_counts = {name: len(layout.fields) for name, layout in LAYOUTS.items()}
    assert field_counts == {
        "B": 25,
        "B_V0": 28,
        "B_V1": 30,
        "B_V2": 35,
        "B_V3": 37,
        "V": 19,
    }
    assert len({len(layout.fields) for layout in PROXY_LAYOUTS}) == len(PROXY_LAYOUTS)
    assert (len(ENRICHED_COLUMNS), len(DIMENSIONS)) == (68, 33)


def test_latest_layout_takes_precedence_over_extra_field():
    assert Site("a", "B", new_schema=[], magic_space=["x"]).layout == LAYOUTS["B_V3"]
    assert Site("a", "B", magic_space=[]).layout.fields[10:12] == ("empty", "sc_status")
    assert Site("a", "C").layout is None


def test_rejects_unknown_source():
    with pytest.raises(ValueError, match="fax"):
        log_source("fax")


def test_rejects_oversized_settings_table(spark):
    with pytest.raises(ValueError, match="at most"):
        collect_settings(spark.range(MAX_SETTINGS_ROWS + 1))


def test_spool_files_round_trip_lines_exactly(spark, tmp_path):
    raw_lines = [None, "", "\t", "a\r\nb", "%0A%25", "\ufeffa", "\\n\x00"]
    rows = [(-n, "a\tb", DAY, "%09\n", line) for n, line in enumerate(raw_lines)]
    lines_df = spark.createDataFrame(rows, schema_of(LINE_COLUMNS))
    assert content(restore_as_files(lines_df, str(tmp_path / "spool"))) == content(
        lines_df
    )


def test_distinguishes_failed_from_unreadable_dumps(spark):
    rows = [
        (1, 200, "{}"),
        (2, 503, "{}"),
        (3, 200, "{"),
        (4, 200, '{"error": 1}'),
        (5, 200, None),
    ]
    dumps_df = spark.createDataFrame(
        rows, "dump_id int, http_status int, body_json string"
    )
    faults = dict(find_invalid_dumps(dumps_df).select("dump_id", "fault").collect())
    assert faults == {2: "failed", 3: "unreadable", 4: "unreadable", 5: "unreadable"}
