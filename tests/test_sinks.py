import json
from collections import Counter
from contextlib import suppress

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gatelog.plans.export import topic_publish
from gatelog.schema import schema_of
from gatelog.sinks.keyed import first_per_key
from gatelog.sinks.table import Table
from gatelog.sinks.topic import Topic
from gatelog.sinks.versioned import VersionedTable
from tests.plans import get_physical_plan
from tests.rows import Stopped, at, content, day, request, stop_at_rename

SCHEMA = schema_of(["site", "event_date", "uuid"])
EXISTING_ROWS = [
    ("a", day(0), "old"),
    ("a", day(1), "old"),
    ("b", day(0), "old"),
    ("c", None, "old"),
]


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA, ["site", "event_date"])
    table.replace(spark.createDataFrame(EXISTING_ROWS, SCHEMA))
    return table


def test_special_partition_values_round_trip(spark, table):
    special_rows = [
        (site, None, "new") for site in ("", None, "..", "_x", "007", "a=b/é", "*")
    ]
    table.replace(spark.createDataFrame(special_rows, SCHEMA))
    assert content(table.read()) == Counter(EXISTING_ROWS + special_rows)
    assert set(table.partitions()) == {row[:2] for row in EXISTING_ROWS + special_rows}
    assert content(table.read([("*",), ("missing",)])) == Counter(special_rows[-1:])


def test_replace_overwrites_only_written_partitions(table):
    table.replace(table.read([("a", day(1))]).withColumn("uuid", F.lit("new")))
    assert content(table.read()) == Counter(
        [EXISTING_ROWS[0], ("a", day(1), "new"), *EXISTING_ROWS[2:]]
    )


def test_failed_write_leaves_table_unchanged(table):
    with pytest.raises(PySparkException):
        table.replace(
            table.read().withColumn("uuid", F.col("uuid").cast("int").cast("string"))
        )
    assert content(table.read()) == Counter(EXISTING_ROWS)


@pytest.mark.parametrize("fatal_rename", range(5))
def test_replace_is_atomic_on_crash_at_any_rename(spark, table, fatal_rename):
    new_rows = [("a", day(2), "new")]
    with pytest.raises(Stopped), stop_at_rename(lambda index, _: index == fatal_rename):
        table.replace(spark.createDataFrame(new_rows, SCHEMA), scope=[("a",), ("b",)])
    expected = new_rows + EXISTING_ROWS[-1:] if fatal_rename else EXISTING_ROWS
    with stop_at_rename(lambda *_: True):
        assert content(table.read()) == Counter(expected)
        assert content(table.read([("a",), ("b",)])) == Counter(expected[:-1])
        assert set(table.partitions()) == {row[:2] for row in expected}
    table.replace(table.read().withColumn("uuid", F.upper("uuid")))
    parquet_df = spark.read.schema(SCHEMA).parquet(table.folder.root)
    assert content(parquet_df, *SCHEMA.names) == Counter(
        (*row[:2], row[2].upper()) for row in expected
    )


@pytest.mark.parametrize("fatal_rename", [0, 2, None])
def test_named_write_is_idempotent(table, fatal_rename):
    def append_uuid_suffix():
        table.replace(
            table.read().withColumn("uuid", F.concat("uuid", F.lit("+"))), name="grow"
        )

    with suppress(Stopped), stop_at_rename(lambda index, _: index == fatal_rename):
        append_uuid_suffix()
    append_uuid_suffix()
    assert content(table.read(), "uuid") == {("old+",): len(EXISTING_ROWS)}


def test_upsert_does_not_read_or_rewrite_existing_files(spark, tmp_path):
    def get_latest_records(versions_df):
        return first_per_key(versions_df, ["uuid"], F.desc("batch"))

    versioned_table = VersionedTable(spark, str(tmp_path), SCHEMA, get_latest_records)
    initial_rows = [("a", day(0), str(n)) for n in range(100)]
    updated_rows = [("a", day(5), "99")]
    versioned_table.append(spark.createDataFrame(initial_rows, SCHEMA))
    original_files = {path: path.read_bytes() for path in tmp_path.rglob("*.parquet")}
    for path in original_files:
        path.write_bytes(b"unreadable for now")
    versioned_table.append(spark.createDataFrame(updated_rows, SCHEMA), batch_id=1)
    for path, original_bytes in original_files.items():
        path.write_bytes(original_bytes)
    assert (
        sum(pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet"))
        == 101
    )
    assert content(versioned_table.read()) == Counter(initial_rows[:-1] + updated_rows)

    versioned_table.compact()
    versioned_table.append(spark.createDataFrame(updated_rows, SCHEMA), batch_id=1)
    assert content(versioned_table.read()) == Counter(initial_rows[:-1] + updated_rows)
    assert "Exchange" not in get_physical_plan(versioned_table.read())


def test_payload_contains_exactly_the_non_null_columns(spark, tables):
    special_chars = 'é\U0001f600"\\\t\r\n\x00'
    row = request(
        uuid="u",
        site="",
        cs_host=special_chars,
        cs_uri_path="",
        sc_bytes=-(2**62),
        datetime=at(1e-6),
    )
    first, second = topic_publish(spark, tables(proxy_log=[row, row])).collect()
    assert first == second
    assert "\n" not in first.payload
    assert json.loads(first.payload) == {
        **{name: value for name, value in row.items() if name != "run_date"},
        "datetime": "2025-03-10T12:00:00.000001Z",
        "insert_datetime": "2025-03-10T12:00:00.000000Z",
    }
    assert (first.uuid, first.site, first.member_count) == ("u", "", len(row) - 1)


def test_topic_can_be_disabled(spark, tables, tmp_path):
    topic = Topic(folder=str(tmp_path), enabled=False)
    assert topic_publish(spark, tables(proxy_log=[request()]), topic).isEmpty()
    with pytest.raises(ValueError, match="needs servers or a folder"):
        Topic()
