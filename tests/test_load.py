from collections import Counter
from datetime import date

import pytest

from gatelog.operators.enrich import parse_case_rules
from gatelog.plans.export import write_tsv
from gatelog.plans.keyed_load import bulk_load, bulk_table, direct_table, load_direct
from gatelog.plans.lake import Lake
from gatelog.plans.load import LoadSettings, get_source_lake, load_lines
from gatelog.plans.upgrade import refresh_staff_ids, find_staff_id_changes, upgrade_tsv
from gatelog.schema import (
    ENRICHED_COLUMNS,
    LINE_COLUMNS,
    LEGACY_ENRICHED_COLUMNS,
    schema_of,
)
from gatelog.sinks.topic import Topic
from gatelog.sources.layouts import NEWEST_LAYOUT
from gatelog.sources.registry import log_source, proxy_source
from gatelog.sources.sites import Site
from gatelog.sources.tables import read_enriched_log, read_table
from tests.rows import (
    BASE_TIMESTAMP,
    at,
    content,
    make_file_rows,
    raw_line,
    request,
    format_tsv_line,
)

SITES = [Site("north", "B"), Site("south", "B")]
SOURCE = proxy_source(SITES)
ALL_OUTPUTS_SETTINGS = LoadSettings(write_keyed_copy=True, write_addresses=True)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path))


@pytest.fixture
def users(spark, tables):
    folder = tables(proxy_users=[{"cs_username": "Ann", "vid": "v1", "vzeid": "e1"}])
    return read_table(spark, folder, "proxy_users")


def create_lines_df(spark, rows):
    return spark.createDataFrame(rows, schema_of(LINE_COLUMNS))


def read_tsv_rows(folder, columns=ENRICHED_COLUMNS):
    lines = [
        line for path in folder.rglob("*.txt") for line in path.read_text().splitlines()
    ]
    return [dict(zip(columns, line.split("\t"), strict=True)) for line in lines]


def test_load_writes_all_outputs(spark, lake, users, tmp_path):
    valid_line = raw_line(cs_username="Ann", c_ip="10.0.0.1", cs_host="A\tB")
    lines_df = create_lines_df(
        spark,
        make_file_rows(
            ["#header", valid_line, valid_line, raw_line(time="25:00:00"), "cut"]
        ),
    )
    load_lines(lines_df, SOURCE, users, lake, ALL_OUTPUTS_SETTINGS)

    enriched_dir = tmp_path / "proxy/north/enriched"
    first, second = read_tsv_rows(enriched_dir / "2025/03/10/date=03-10-2025")
    assert (first["vid"], first["cs_host"]) == ("v1", "a b")
    assert first["datetime"] == "2025-03-10T12:00:00Z"
    assert first["insert_datetime"] and first["uuid"] != second["uuid"]
    assert len(read_tsv_rows(enriched_dir / "2025/03/10/date=null")) == 1
    assert len(read_tsv_rows(enriched_dir / "keyed/2025/03/10")) == 3
    assert content(lake.log.read(), "cs_host") == {("a\tb",): 2, (None,): 1}
    assert content(lake.addresses.read(), "cs_username", "cnt") == {("Ann", 2): 1}
    assert content(lake.quarantine.read(), "reason") == {
        ("bad_time",): 1,
        ("too_few",): 1,
    }


def test_rerun_fully_overwrites_only_target_site_run(spark, lake, users, tmp_path):
    lines = [raw_line(when=at(days=-1), cs_host="old"), "cut"]
    load_lines(
        create_lines_df(spark, make_file_rows(lines) + make_file_rows(lines, "south")),
        SOURCE,
        users,
        lake,
    )
    load_lines(
        create_lines_df(spark, make_file_rows([raw_line(cs_host="new")])),
        SOURCE,
        users,
        lake,
    )

    assert content(lake.log.read(), "site", "cs_host") == {
        ("north", "new"): 1,
        ("south", "old"): 1,
    }
    assert content(lake.quarantine.read(), "site") == {("south",): 1}
    assert [row["cs_host"] for row in read_tsv_rows(tmp_path / "proxy/north")] == [
        "new"
    ]


def test_load_handles_sentinel_timestamps(spark, lake, users):
    timestamps = ["01/Jan/0001:00:00:00 +0000", "01/Jan/0001:00:00:00 +0100"]
    timestamps += ["31/Dec/9999:23:59:59 +0000", "31/Dec/9999:23:59:59 -0800"]
    rows = make_file_rows(
        [raw_line(NEWEST_LAYOUT, localtime=f'"[{ts}]"') for ts in timestamps]
    )
    load_lines(
        create_lines_df(spark, rows), proxy_source([Site("north", "B_V3")]), users, lake
    )
    assert content(lake.log.read(), "event_date") == {
        (date.min,): 1,
        (date.max,): 1,
        (None,): 2,
    }
    assert len(lake.log.partitions()) == 3


def test_case_rules_can_be_overridden(spark, lake, users):
    settings = LoadSettings(
        parse_case_rules("cs_host:uppper,absent:lower"), write_tsv=False
    )
    lines_df = create_lines_df(
        spark, make_file_rows([raw_line(cs_host="Straße", cs_method="get")])
    )
    load_lines(lines_df, SOURCE, users, lake, settings)
    assert content(lake.log.read(), "cs_host", "cs_method") == {("STRASSE", "get"): 1}
    assert not lake.enriched.runs()
    with pytest.raises(ValueError, match="title"):
        parse_case_rules("cs_host:title")


def test_output_file_count_is_configurable(spark, lake, tables, tmp_path):
    log_df = read_enriched_log(spark, tables(proxy_log=[request() for _ in range(300)]))
    write_tsv(log_df, lake.enriched, output_files=3)
    assert len(list(tmp_path.rglob("part-*"))) == 3


def test_reloading_file_does_not_duplicate_keyed_table_rows(
    spark, lake, users, tmp_path
):
    lines = [raw_line(cs_username="Ann"), raw_line(cs_username="Ann"), "cut"]
    first_batch = make_file_rows(lines)
    second_batch = make_file_rows(lines, rel_path="b.log")
    table = direct_table(lake)
    topic = Topic(folder=str(tmp_path / "topics"))
    for rows in (first_batch, second_batch, first_batch):
        load_direct(create_lines_df(spark, rows), SOURCE, users, lake.quarantine, table)
    assert content(table.read(), "cs_username", "vid") == {("ann", "v1"): 4}
    assert lake.quarantine.read().count() == 2

    topic_only_df = create_lines_df(spark, make_file_rows(lines, "south"))
    load_direct(topic_only_df, SOURCE, users, lake.quarantine, topic=topic)
    assert (table.read().count(), topic.read(spark).count()) == (4, 2)


def test_bulk_load_upserts_entire_rows(spark, lake, tmp_path):
    def make_line(uuid, **values):
        return format_tsv_line(site="north", uuid=uuid, **values)

    first_batch = [
        make_line("kept", cs_categories="a;;b"),
        make_line("fixed", cs_categories="x"),
    ]
    second_batch = [make_line("fixed", datetime="2025-03-10T12:00:00Z"), make_line("")]
    table = bulk_table(lake)
    quarantine_path = str(tmp_path / "bad")
    for lines in (first_batch, second_batch):
        lines_df = spark.createDataFrame(enumerate(lines), ["line_id", "raw_line"])
        bulk_load(lines_df, table, quarantine_path)
    stored_rows = sorted(
        table.read().select("uuid", "datetime", "categories").collect()
    )
    assert stored_rows == [
        ("fixed", BASE_TIMESTAMP, None),
        ("kept", None, ["a", "", "b"]),
    ]
    assert content(spark.read.parquet(quarantine_path), "reason") == {("no_key",): 1}


def test_access_log_load_writes_requests_to_tsv(spark, users, tmp_path):
    valid_line = r'10.0.0.1 - Ann [09/Mar/2025:23:30:00 -0800] "get /A HTTP/1.1" 200 - "-" "A\"B"'
    source = log_source("access")
    rows = make_file_rows([valid_line, valid_line.replace("Mar", "Ma"), "cut"])
    load_lines(
        create_lines_df(spark, rows),
        source,
        users,
        get_source_lake(spark, str(tmp_path), source),
    )

    run_dir = tmp_path / "access/north/enriched/2025/03/10"
    [row] = read_tsv_rows(run_dir / "date=03-10-2025", source.columns)
    columns = "cs_username vid cs_method cs_uri sc_bytes cs_user_agent datetime".split()
    expected = ["ann", "v1", "GET", "/A", "", r"a\"b", "2025-03-10T07:30:00Z"]
    assert [row[column] for column in columns] == expected
    assert len(read_tsv_rows(run_dir / "date=null", source.columns)) == 1


def test_legacy_tsv_schema_is_upgraded_by_column_name(spark, tmp_path):
    values = {"uuid": "u", "c5": "c", "m1": "m"}
    lines = [
        format_tsv_line(LEGACY_ENRICHED_COLUMNS, **values),
        format_tsv_line(**values),
        "cut",
    ]
    lines_df = spark.createDataFrame([(line,) for line in lines], "raw_line string")
    upgrade_tsv(lines_df, str(tmp_path / "out"), str(tmp_path / "bad"))
    assert content(spark.read.text(str(tmp_path / "out"))) == {
        (format_tsv_line(**values),): 2
    }
    assert content(spark.read.parquet(str(tmp_path / "bad"))) == Counter(
        [("cut", "too_few")]
    )


def test_staff_id_refresh_is_idempotent(spark, tables, users):
    rows = 2 * [
        request(cs_username="Ann"),
        request(cs_username="gone", vid="v2"),
        request(),
    ]
    log_df = read_enriched_log(spark, tables(proxy_log=rows))
    refreshed_df = refresh_staff_ids(log_df, users)
    assert find_staff_id_changes(log_df, users).count() == 2
    assert find_staff_id_changes(refreshed_df, users).isEmpty()
    assert content(refreshed_df.drop("vid", "vzeid")) == content(
        log_df.drop("vid", "vzeid")
    )
