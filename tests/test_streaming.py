"""Batch sizes, restarts and retried batches do not change what a streaming job writes."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from gatelog.catalog import discover_queries
from gatelog.session import session_settings
from gatelog.sources.tables import read_table
from gatelog.streaming import replay
from gatelog.streaming.alerts import FOLLOWUP_COLUMNS, match_virus_followups
from gatelog.streaming.batches import batch_table
from gatelog.streaming.rollups import live_rollup, maintain_rollup
from tests.awkward import build_edge_case_tables
from tests.comparison import assert_matches_sql
from tests.rows import Stopped, at, content, day, request

STREAMS = {
    name: query
    for name, query in discover_queries().items()
    if name.startswith("stream_")
}


@pytest.fixture
def crash_after_second_batch(monkeypatch):
    """Kills each job once, when a batch is written but not yet committed, and starts it again."""
    real_foreach_batch = DataStreamWriter.foreachBatch
    real_run = replay.run_available
    crashes = []

    def foreach_batch(writer, save):
        def save_and_crash(batch, batch_id):
            save(batch, batch_id)
            if batch_id > 0 and not crashes and batch.count():
                crashes.append(batch_id)
                raise Stopped

        return real_foreach_batch(writer, save_and_crash)

    def run_with_restart(*args):
        try:
            real_run(*args)
        except StreamingQueryException as error:
            assert Stopped.__name__ in str(error)
            real_run(*args)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch)
    monkeypatch.setattr(replay, "run_available", run_with_restart)
    return crashes


@pytest.mark.parametrize("name", STREAMS)
def test_a_retried_batch_changes_nothing(spark, tables, crash_after_second_batch, name):
    folder = tables(**build_edge_case_tables())
    assert_matches_sql(STREAMS[name](spark, folder, deliveries=3), folder, name)
    assert crash_after_second_batch


def test_the_rollup_folds_only_closed_days_and_ignores_wrong_clocks(
    spark, tables, tmp_path
):
    last_moment = 12 * 3600 - 1
    first_moment = -12 * 3600
    closing = request(run_date=day(-1), datetime=at(days=-6))
    still_open = request(datetime=at(first_moment, days=-5))
    deliveries = [
        [closing, request(run_date=day(-20), datetime=at(days=900), uuid="far ahead")],
        [closing, still_open, request(datetime=at(last_moment, days=1))],
        [still_open],
    ]
    store = live_rollup(spark, str(tmp_path / "store"))
    job = partial(maintain_rollup, store=store, set_aside_path=str(tmp_path / "aside"))
    for delivery in deliveries:
        run_streaming_job(spark, tables(proxy_log=delivery), job, tmp_path)

    assert sorted(content(store.read(), "event_date", "cnt")) == [
        (day(-6), 2),
        (day(-5), 2),
        (day(1), 1),
    ]
    assert sorted(store.versions.partitions()) == [
        (day(-6), 1),
        (day(-5), 1),
        (day(-5), 2),
        (day(1), 1),
    ]
    assert content(spark.read.parquet(str(tmp_path / "aside")), "uuid") == {
        ("far ahead",): 1
    }
    assert not (tmp_path / "checkpoints/0/state").exists()


def test_a_followup_may_come_before_its_hit_and_old_state_is_dropped(
    spark, tables, tmp_path
):
    deliveries = [
        [request(c_ip="x", datetime=at(1800), uuid="followup")],
        [request(c_ip="x", x_virus_id="Made.Up", run_date=day(5), uuid="hit")],
        [request(c_ip="x", datetime=at(days=30), run_date=day(30))],
    ]
    matches = batch_table(spark, str(tmp_path / "matches"), FOLLOWUP_COLUMNS)
    job = partial(match_virus_followups, matches=matches)
    for rows in deliveries:
        run_streaming_job(spark, tables(proxy_log=rows), job, tmp_path)

    assert content(matches.read(), "hit_uuid", "followup_uuid") == {
        ("hit", "followup"): 1
    }
    state = spark.read.format("statestore").options(operatorId=0, joinSide="right")
    assert state.load(str(tmp_path / "checkpoints/0")).count() == 1


def test_followups_need_one_store_per_step_and_no_count_of_it(
    spark, tables, monkeypatch
):
    real_start, started = DataStreamWriter.start, []

    def start(writer):
        started.append(real_start(writer))
        return started[-1]

    monkeypatch.setattr(DataStreamWriter, "start", start)
    rows = [request(c_ip="x", x_virus_id="Made.Up"), request(c_ip="x", datetime=at(1))]
    assert STREAMS["stream_virus_followups"](spark, tables(proxy_log=rows)).count() == 1
    steps = started[0].recentProgress[0].stateOperators
    assert {
        step.numStateStoreInstances / step.numShufflePartitions for step in steps
    } == {1}
    assert all(step.numRowsUpdated > 0 >= step.numRowsTotal for step in steps)


@pytest.mark.parametrize(
    "first_settings",
    [
        {},
        {"spark.sql.streaming.join.stateFormatVersion": "2"},
        {
            "spark.sql.streaming.stateStore.providerClass": (
                "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
            )
        },
    ],
)
def test_copies_and_nulls_add_no_pair_to_any_checkpoint(
    spark, tables, tmp_path, first_settings
):
    hit = request(c_ip="x", x_virus_id="", uuid="hit")
    early, late = (
        request(c_ip="x", datetime=at(9), uuid=uuid) for uuid in ("early", "late")
    )
    unmatched = [
        request(x_virus_id="Made.Up"),
        request(datetime=at(1)),
        request(c_ip="x"),
        request(c_ip="x", datetime=None),
        request(c_ip="x", datetime=at(1801)),
        request(c_ip="x", datetime=at(1), sc_filter_result="DENIED"),
    ]
    matches = batch_table(spark, str(tmp_path / "matches"), FOLLOWUP_COLUMNS)
    job = partial(match_virus_followups, matches=matches)
    with session_settings(spark, first_settings):
        run_streaming_job(
            spark, tables(proxy_log=[hit, early, *unmatched] * 2), job, tmp_path
        )
    run_streaming_job(spark, tables(proxy_log=[hit, early, late, late]), job, tmp_path)

    expected = {("hit", "early", None): 1, ("hit", "late", None): 1}
    assert content(matches.read(), "hit_uuid", "followup_uuid", "cs_host") == expected


def run_streaming_job(spark, tables_dir, job, folder):
    log = read_table(spark, tables_dir, "proxy_log")
    log.write.mode("append").parquet(str(folder / "inbox"))
    stream = spark.readStream.schema(log.schema).parquet(str(folder / "inbox"))
    replay.run_available(spark, job(stream), str(folder / "checkpoints"))
