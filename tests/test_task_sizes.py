"""Tests that task size stays bounded as input grows and full rows are shuffled at most once."""

import re
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from gatelog.catalog import discover_queries
from gatelog.session import session_settings
from tests.comparison import assert_matches_sql
from tests.plans import get_physical_plan
from tests.rows import at, day, request, make_rollup_row

QUERIES = discover_queries()
TASK_ROWS = 50


class WriteStats(NamedTuple):
    path: str
    largest_task: int
    shuffles: int


def largest_task(df: DataFrame) -> int:
    partition_sizes = df.groupBy(F.spark_partition_id()).count().collect()
    return max((size for _, size in partition_sizes), default=0)


@pytest.fixture
def writes(monkeypatch):
    """Record Parquet writes and return a function that looks up their stats by directory name."""
    original_parquet = DataFrameWriter.parquet
    write_stats = []

    def spy_parquet(writer, path, **options):
        shuffles = re.findall(r"\(\d+\) Exchange", get_physical_plan(writer._df))
        write_stats.append(WriteStats(path, largest_task(writer._df), len(shuffles)))
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return lambda name: [
        write for write in write_stats if re.search(f"/{name}[/-]", write.path)
    ]


def shrink_splits(path: str, monkeypatch) -> None:
    """Rewrite a file with `TASK_ROWS` rows per row group and set the split size to one group."""
    pq.write_table(pq.read_table(path), path, row_group_size=TASK_ROWS)
    row_group = pq.read_metadata(path).row_group(0)
    split_bytes = sum(
        row_group.column(n).total_compressed_size for n in range(row_group.num_columns)
    )
    monkeypatch.setattr(
        "gatelog.operators.buckets.BYTES_PER_SPLIT", split_bytes, raising=False
    )


@pytest.fixture
def largest_read(spark, tables, monkeypatch):
    """Provide a runner that validates a query and returns its max pre-shuffle rows per task."""
    original_repartition = type(spark.range(0)).repartitionById
    original_parquet = DataFrameWriter.parquet
    shuffle_inputs, task_sizes = [], []

    def spy_repartition(df, *args):
        shuffle_inputs.append(df)
        return original_repartition(df, *args)

    def spy_parquet(writer, path, **options):
        if shuffle_inputs:
            task_sizes.append(largest_task(shuffle_inputs.pop()))
        original_parquet(writer, path, **options)

    def run_query(name: str, log_rows: list[dict]) -> int:
        tables_dir = tables(proxy_log=log_rows)
        shrink_splits(f"{tables_dir}/proxy_log.parquet", monkeypatch)
        assert_matches_sql(QUERIES[name](spark, tables_dir), tables_dir, name)
        return max(task_sizes)

    monkeypatch.setattr(type(spark.range(0)), "repartitionById", spy_repartition)
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return run_query


def make_daily_requests(days: int, per_day: int) -> list[dict]:
    return [
        request(datetime=at(days=offset), run_date=day(offset), c_ip=str(n))
        for offset in range(days)
        for n in range(per_day)
    ]


@pytest.mark.parametrize("days, per_day", [(1, 1500), (50, 25)])
def test_rollup_task_size_is_bounded(spark, tables, writes, monkeypatch, days, per_day):
    monkeypatch.setattr("gatelog.operators.rollup.ROWS_PER_BUCKET", TASK_ROWS)
    tables_dir = tables(proxy_log=make_daily_requests(days, per_day))
    assert_matches_sql(
        QUERIES["daily_rollup"](spark, tables_dir), tables_dir, "daily_rollup"
    )
    assert max(write.largest_task for write in writes("store")) < 2 * TASK_ROWS


def test_transaction_dedup_shuffles_once_with_bounded_task_size(
    spark, tables, writes, monkeypatch
):
    monkeypatch.setattr(
        "gatelog.streaming.keyed.REQUESTS_PER_BUCKET", TASK_ROWS, raising=False
    )
    rows = make_daily_requests(2, 500)
    duplicates = [{**row, "run_date": day(1)} for row in rows[::3]]
    tables_dir = tables(proxy_log=rows + duplicates)
    name = "stream_transaction_dedup"
    assert_matches_sql(QUERIES[name](spark, tables_dir), tables_dir, name)
    assert [write.shuffles for write in writes("clean")] == [1, 1]
    assert max(write.largest_task for write in writes("clean")) < 2 * TASK_ROWS


def test_backfill_task_size_is_bounded(spark, tables, writes, monkeypatch):
    monkeypatch.setattr("gatelog.operators.rollup.ROWS_PER_BUCKET", TASK_ROWS)
    tables_dir = tables(proxy_log=make_daily_requests(8, 250))
    assert_matches_sql(
        QUERIES["backfill_resume"](spark, tables_dir), tables_dir, "backfill_resume"
    )
    assert max(write.largest_task for write in writes("store")) < 2 * TASK_ROWS


def test_reindex_task_size_is_bounded(spark, tables, writes, monkeypatch):
    monkeypatch.setattr("gatelog.operators.rollup.ROWS_PER_BUCKET", TASK_ROWS)
    tables_dir = tables(proxy_log=make_daily_requests(6, 200))
    assert_matches_sql(
        QUERIES["rolling_reindex"](spark, tables_dir), tables_dir, "rolling_reindex"
    )
    assert max(write.largest_task for write in writes("store")) < 2 * TASK_ROWS


@pytest.mark.parametrize(
    "name",
    [
        "backfill_resume",
        "daily_rollup",
        "stream_daily_rollup",
        "stream_transaction_dedup",
    ],
)
def test_date_sorted_log_scan_task_size_is_bounded(largest_read, name):
    assert 0 < largest_read(name, make_daily_requests(4, 150)) <= 2 * TASK_ROWS


def test_reindex_scan_task_size_is_bounded(largest_read):
    assert (
        0
        < largest_read("rolling_reindex", make_daily_requests(4, 150))
        <= 2 * TASK_ROWS
    )


def test_large_partition_import_task_size_is_bounded(
    spark, tables, writes, monkeypatch
):
    large_day_rows = [make_rollup_row(-9, 1, c_ip=str(n)) for n in range(600)]
    tables_dir = tables(proxy_log=[request()], rollup_store=large_day_rows)
    shrink_splits(f"{tables_dir}/rollup_store.parquet", monkeypatch)
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1"}
    ):
        store_df = QUERIES["rolling_reindex"](spark, tables_dir)
    assert_matches_sql(store_df, tables_dir, "rolling_reindex")
    assert max(write.largest_task for write in writes("store")) <= 2 * TASK_ROWS


def test_late_routing_uses_concurrent_writers_to_avoid_sort(spark, tables, monkeypatch):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_partition_by = DataFrameWriter.partitionBy
    writer_limits = []

    def spy_partition_by(writer, *columns):
        writer_limits.append(int(writer._df.sparkSession.conf.get(conf_key)))
        assert spark.conf.get(conf_key) == "0"
        return original_partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", spy_partition_by)
    route_timestamps = [at(), at(days=-9), at(days=9), None]
    rows = [
        request(datetime=ts, run_date=day(offset))
        for offset in (0, 1)
        for ts in route_timestamps
    ]
    tables_dir = tables(proxy_log=rows * 3)
    assert_matches_sql(
        QUERIES["stream_late_routing"](spark, tables_dir),
        tables_dir,
        "stream_late_routing",
    )
    assert min(writer_limits) > len(route_timestamps)


def test_message_dedup_runs_after_shuffle_with_bounded_task_size(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(
        "gatelog.sinks.topic.MESSAGES_PER_TASK", TASK_ROWS, raising=False
    )
    rows = make_daily_requests(2, 600)
    tables_dir = tables(proxy_log=rows + rows[::3])
    decoded_df = QUERIES["stream_topic_publish"](spark, tables_dir)
    assert (
        re.findall(r"\(\d+\) (Exchange|HashAggregate)", get_physical_plan(decoded_df))[
            0
        ]
        == "Exchange"
    )
    assert largest_task(decoded_df) < 2 * TASK_ROWS
    assert_matches_sql(decoded_df, tables_dir, "stream_topic_publish")
