"""Tests for indexing, reindexing, delta merges and compaction of the rollup store."""

import re
from collections import Counter
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from gatelog.operators import rollup
from gatelog.operators.buckets import count_rows_per_day
from gatelog.plans.compaction import compact
from gatelog.plans.lake import Lake, import_store, rollup_table
from gatelog.plans.late import (
    merge_deltas,
    move_late_folders,
    replace_site_deltas,
    site_delta_areas,
)
from gatelog.plans.reindex import (
    backfill,
    days_between,
    read_index_input,
    rebuild_days,
    reindex,
    rolling_reindex,
    select_rows_to_index,
)
from gatelog.plans.rollup import index_log
from gatelog.sources.tables import read_enriched_log
from tests.plans import get_physical_plan, with_read_count
from tests.rows import (
    DAY,
    Stopped,
    at,
    content,
    day,
    request,
    stop_at_rename,
    make_rollup_row,
)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path))


def make_ingested_request(event_offset: int, run_offset: int, **overrides) -> dict:
    return request(
        datetime=at(days=event_offset), run_date=day(run_offset), **overrides
    )


def collect_daily_counts(store) -> dict:
    return dict(store.read().groupBy("event_date").sum("cnt").collect())


def test_index_log_counts_and_excludes_null_timestamps(spark, lake, tables):
    log_df = read_enriched_log(
        spark, tables(proxy_log=[request(), request(), request(datetime=None)])
    )
    assert index_log(log_df, lake.store) == 1
    assert collect_daily_counts(lake.store) == {DAY: 2}


def test_reindex_respects_lookback_and_reports_silent_sites(spark, lake, tables):
    rows = [
        make_ingested_request(0, 0),
        make_ingested_request(-1, -2, site="south"),
        make_ingested_request(-1, -3),
        make_ingested_request(-2, 0),
    ]
    tables_dir = tables(
        proxy_log=rows, rollup_store=[make_rollup_row(-1, 50), make_rollup_row(-2, 70)]
    )
    store = import_store(lake.store, tables_dir)
    report = reindex(
        read_enriched_log(spark, tables_dir),
        store,
        DAY,
        lookback=1,
        expected_sites=["west"],
    )
    assert collect_daily_counts(store) == {day(0): 1, day(-1): 1, day(-2): 70}
    assert report.silent_sites == ["south", "west"]


def test_reindex_reports_site_with_no_rows_for_a_month(spark, tables, caplog):
    rolling_reindex(
        spark,
        tables(
            proxy_log=[
                make_ingested_request(0, 0),
                make_ingested_request(-30, -30, site="south"),
            ]
        ),
    )
    assert f"no rows in run {DAY} from: south" in caplog.text


def test_rollup_shuffles_once_and_splits_skewed_day_across_tasks(
    spark, lake, tables, monkeypatch
):
    monkeypatch.setattr(rollup, "ROWS_PER_BUCKET", 100)
    rows = [make_ingested_request(0, 0, c_ip=str(n % 1500)) for n in range(3000)]
    log_df = read_enriched_log(
        spark,
        tables(
            proxy_log=rows
            + [make_ingested_request(-1, 0, c_ip=str(n)) for n in range(99)]
        ),
    )
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as spy:
        index_log(log_df, lake.store)
    assert (
        len(
            re.findall(
                r"\(\d+\) Exchange", get_physical_plan(spy.call_args.args[0]._df)
            )
        )
        == 1
    )
    assert len(lake.store.read([(DAY,)]).inputFiles()) > 3
    assert len(lake.store.read([(day(-1),)]).inputFiles()) == 1
    assert content(lake.store.read(), "event_date", "cnt") == {
        (DAY, 2): 1500,
        (day(-1), 1): 99,
    }


def test_reindex_prunes_partitions_outside_lookback_window(spark, lake, tables):
    rows = [
        make_ingested_request(0, 0),
        make_ingested_request(-9, 0),
        make_ingested_request(-5, -6),
        make_ingested_request(-5, -7),
        make_ingested_request(1, 1),
    ]
    lake.log.replace(read_enriched_log(spark, tables(proxy_log=rows)))
    window_df = select_rows_to_index(read_index_input(lake.log, [DAY], 5), [DAY], 5)
    listed_runs = {
        path.partition("run_date=")[2][:10] for path in window_df.inputFiles()
    }
    assert listed_runs == {str(day(0)), str(day(-6))}
    partition_filters = next(
        line
        for line in get_physical_plan(window_df).splitlines()
        if "PartitionFilters" in line
    )
    assert "event_date" in partition_filters
    assert window_df.count() == 2


def test_multi_run_rebuild_scans_log_once_to_count_and_once_to_index(
    spark, lake, tables
):
    rows = [
        make_ingested_request(0, 0),
        make_ingested_request(0, 1),
        make_ingested_request(1, 1),
    ]
    rows_read = spark.sparkContext.accumulator(0)
    log_df = with_read_count(
        read_enriched_log(spark, tables(proxy_log=rows)), rows_read
    )
    assert rebuild_days(log_df, lake.store, [day(0), day(1)]) == [day(0), day(1)]
    assert rows_read.value == 2 * len(rows)


def test_rebuild_with_run_date_gaps_matches_daily_runs_on_edge_cases(
    spark, tables, tmp_path
):
    rows = [
        make_ingested_request(offset, offset + lag)
        for offset in (-3, 0, 2, 5)
        for lag in range(-3, 4)
    ]
    edge_cases = [
        *rows[::2],
        request(datetime=None),
        make_ingested_request(1, -2, c_ip=""),
        make_ingested_request(900, 0),
    ]
    log_df = read_enriched_log(spark, tables(proxy_log=rows + edge_cases))
    daily_store, bulk_store = (
        rollup_table(spark, str(tmp_path / name), "built_by") for name in "ab"
    )
    run_dates = [day(8), day(1), day(3), day(1)]
    for run_date in sorted(set(run_dates)):
        rebuild_days(log_df, daily_store, [run_date], lookback=2)

    with patch.object(rollup, "spread_by_day", wraps=rollup.spread_by_day) as spy:
        assert rebuild_days(log_df, bulk_store, run_dates, lookback=2) == [
            day(0),
            day(1),
            day(2),
        ]
    indexed_df, *_, rows_per_day = spy.call_args.args
    assert rows_per_day == count_rows_per_day(indexed_df)
    assert (
        rebuild_days(
            read_enriched_log(spark, tables()), bulk_store, run_dates, lookback=2
        )
        == []
    )
    assert content(bulk_store.read()) == content(daily_store.read())


def test_interrupted_backfill_resumes_and_matches_daily_runs(spark, tables, tmp_path):
    rows = [
        make_ingested_request(offset, offset + lag)
        for offset in (0, 2)
        for lag in range(-3, 4)
    ]
    log_df = read_enriched_log(
        spark, tables(proxy_log=[*rows, make_ingested_request(1, -2)])
    )
    daily_store, resumed_store = (
        rollup_table(spark, str(tmp_path / name), "built_by") for name in "ab"
    )
    for run_date in days_between(day(-1), day(4)):
        reindex(log_df, daily_store, run_date, lookback=2)

    def run_backfill():
        progress_path = str(tmp_path / "progress")
        return backfill(
            log_df,
            resumed_store,
            progress_path,
            day(-1),
            day(4),
            lookback=2,
            runs_per_step=3,
        )

    with pytest.raises(Stopped), stop_at_rename(
        lambda _, target: str(day(2)) in target
    ):
        run_backfill()
    assert run_backfill() == days_between(day(2), day(4))
    assert run_backfill() == []
    assert content(resumed_store.read()) == content(daily_store.read())


def test_interrupted_late_partition_move_does_not_lose_or_duplicate_rows(
    spark, lake, tables
):
    rows = [
        make_ingested_request(-6, 0),
        make_ingested_request(-7, 0),
        make_ingested_request(-5, 0),
        request(datetime=None),
    ]
    log_df = read_enriched_log(spark, tables(proxy_log=rows))
    lake.log.replace(log_df)
    with pytest.raises(Stopped), stop_at_rename(
        lambda _, target: str(day(-6)) in target
    ):
        move_late_folders(lake.log, lake.delta)
    assert content(lake.log.read().union(lake.delta.read()), "uuid") == content(
        log_df, "uuid"
    )

    assert len(move_late_folders(lake.log, lake.delta)) == 1
    assert move_late_folders(lake.log, lake.delta) == []
    assert content(lake.delta.read(), "event_date") == {(day(-6),): 1, (day(-7),): 1}


def test_merge_deltas_is_idempotent(spark, lake, tables):
    rows = [
        make_ingested_request(-6, 0),
        make_ingested_request(-7, 0),
        make_ingested_request(-8, 0),
        make_ingested_request(-6, 1),
    ]
    tables_dir = tables(
        proxy_log=rows, rollup_store=[make_rollup_row(-6, 10), make_rollup_row(-7, 20)]
    )
    log_df = read_enriched_log(spark, tables_dir)
    store = import_store(lake.store, tables_dir)

    lake.delta.replace(log_df.filter(log_df.run_date == DAY))
    with pytest.raises(Stopped), stop_at_rename(
        lambda call_number, _: call_number == 2
    ):
        merge_deltas(lake.delta, store)
    report = merge_deltas(lake.delta, store)
    assert (report.merged_days, report.waiting_rows) == ([], {day(-8): 1})
    assert collect_daily_counts(store) == {day(-6): 11, day(-7): 21}

    lake.delta.replace(log_df.filter(log_df.run_date > DAY))
    assert merge_deltas(lake.delta, store).merged_days == [day(-6)]
    assert collect_daily_counts(store) == {day(-6): 12, day(-7): 21}


def test_delta_modified_after_merge_is_reported_until_store_is_rebuilt(
    spark, lake, tables
):
    tables_dir = tables(
        proxy_log=[make_ingested_request(-6, 0)], rollup_store=[make_rollup_row(-6, 10)]
    )
    log_df = read_enriched_log(spark, tables_dir)
    store = import_store(lake.store, tables_dir)
    lake.delta.replace(log_df)
    merge_deltas(lake.delta, store)

    for reloaded_df in (
        log_df.withColumn("sc_bytes", F.lit(999).cast("long")),
        log_df.union(log_df),
    ):
        lake.delta.replace(reloaded_df)
        assert merge_deltas(lake.delta, store).changed_days == [day(-6)]
    assert collect_daily_counts(store) == {day(-6): 11}

    import_store(store, tables_dir)
    assert merge_deltas(lake.delta, store).changed_days == []
    assert collect_daily_counts(store) == {day(-6): 12}


def test_replace_site_deltas_preserves_other_sites(spark, tables, tmp_path):
    site_deltas = site_delta_areas(spark, str(tmp_path))
    first_batch = [
        make_ingested_request(-9, 0),
        make_ingested_request(-9, 0, site="south"),
    ]
    second_batch = [
        make_ingested_request(-8, 1),
        make_ingested_request(1, 1, site="south"),
    ]
    for rows in (first_batch, second_batch):
        replace_site_deltas(
            read_enriched_log(spark, tables(proxy_log=rows)), site_deltas
        )
    assert content(site_deltas.read(), "site", "run_date") == Counter(
        [("north", day(1)), ("south", DAY)]
    )


def test_compaction_writes_evenly_sized_shards_per_day(spark, lake, tables, tmp_path):
    rows = 2 * [make_rollup_row(0, 1, c_ip=str(n)) for n in range(2500)]
    rows += [make_rollup_row(1, 1), make_rollup_row(1, 2, vid="")]
    store = import_store(lake.store, tables(rollup_store=rows))
    compact(store.read(), store, rows_per_shard=1000)

    def get_shard_row_counts(event_date):
        partition_dir = tmp_path / f"tables/proxy/rollup/event_date={event_date}"
        return [
            pq.read_metadata(path).num_rows for path in partition_dir.glob("part-*")
        ]

    assert get_shard_row_counts(day(1)) == [1]
    assert get_shard_row_counts(day(0)) == pytest.approx([2500 / 3] * 3, rel=0.1)
    assert collect_daily_counts(store) == {day(0): 5000, day(1): 3}
