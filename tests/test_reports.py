"""Test reports and listings against hand-computed results."""

from datetime import date

import pytest

from gatelog.plans import date_folders, vendors
from gatelog.plans.export import enriched_tsv_export
from gatelog.plans.upgrade import directory_enrich
from gatelog.reports import dashboards, organisation, traffic
from gatelog.security.referrals import referer_host_rank
from gatelog.sources.layouts import LAYOUTS
from gatelog.sources.segments import segments_flat
from tests.rows import (
    DAY,
    BASE_TIMESTAMP,
    at,
    day,
    make_catalog_response,
    make_file_rows,
    make_listing_row,
    raw_line,
    request,
    site,
    make_rollup_row,
)

FILE_LISTING_ROWS = [
    make_listing_row("enriched", "date=03-05-2025/a", size_bytes=4),
    make_listing_row("enriched", "date=03-05-2025/a"),
    make_listing_row("enriched", "date=03-05-2025/b"),
    make_listing_row("enriched", "date=12-31-2024/a"),
    make_listing_row("enriched", "date=02-30-2025/a"),
    make_listing_row("enriched", "null03-09-2025/a"),
    make_listing_row("enriched", "_SUCCESS", run_date=day(1)),
]


def make_person_snapshot(vid, day_offset=0, **overrides):
    return {"vid": vid, "snapshot_date": day(day_offset), **overrides}


def test_hours_without_traffic_are_zero_filled(result):
    rows = [
        request(
            datetime=at(3599),
            sc_status="503",
            sc_filter_result="DENIED",
            cs_username="a",
        ),
        request(
            sc_status="5030", sc_filter_result="denied", cs_username="A", sc_bytes=3
        ),
        request(datetime=at(3600)),
    ]
    metrics_by_hour = {
        row[1].hour: row[2:]
        for row in result(traffic.site_hourly_traffic, proxy_log=rows)
    }
    active_hours = {12: (2, 1, 1, 2, 3, 0), 13: (1, 0, 0, 0, 0, 0)}
    assert metrics_by_hour == dict.fromkeys(range(24), (0,) * 6) | active_hours


def test_user_top_host_breaks_frequency_ties_by_name(result):
    rows = [
        request(cs_username="ann", cs_host=host, c_ip="x")
        for host in ("a", "B", None, None)
    ]
    rows += [
        request(cs_username="ann", x_virus_id="", datetime=at(1), cs_bytes=2),
        request(),
    ]
    columns = "cnt denied virus_hits host_count ip_count cs_bytes first_seen last_seen top_host"
    actual = result(traffic.user_daily_activity, columns, proxy_log=rows)
    assert actual == {(5, 0, 1, 2, 1, 2, BASE_TIMESTAMP, at(1), "B")}


def test_request_counts_once_per_distinct_category(result):
    category_lists = ("News; news;Mail", "mail", " ; ", None)
    rows = [
        request(cs_categories=categories, sc_bytes=5) for categories in category_lists
    ]
    actual = result(traffic.category_traffic, "category cnt sc_bytes", proxy_log=rows)
    assert actual == {("news", 1, 5), ("mail", 2, 10), (None, 2, 10)}


def test_access_rollup_groups_by_utc_date(result):
    raw_lines = [
        'x - - [09/Mar/2025:16:00:00 -0800] "GET /A?b HTTP/1.1" 200 7',
        '- - - [10/Mar/2025:00:00:00 +0000] "GET /a HTTP/1.1" 200 -',
        'x - - [09/Mar/2025:15:59:59 -0800] "GET  /a HTTP/1.1" 200 1',
        'x - - [30/Feb/2025:00:00:00 +0000] "GET /a HTTP/1.1" 200 1',
    ]
    rows = [{**row, "web_server": "wiki"} for row in make_file_rows(raw_lines)]
    assert result(traffic.access_daily_rollup, access_lines=rows) == {
        (DAY, "wiki", "/a", "200", 2, 7, 1),
        (day(-1), "wiki", None, "200", 1, 1, 1),
    }


def test_top_ten_hosts_break_ties_by_name(result):
    rows = [
        make_rollup_row(0, 1, cs_host=host, sc_bytes=1)
        for host in [*"abcdefghijk", None]
    ]
    rows.append(make_rollup_row(0, 2, cs_host="k", cs_bytes=1, cs_username="ann"))
    columns = "host_rank cs_host cnt total_bytes user_count"
    tied_hosts = {
        (rank, host, 1, 1, 0) for rank, host in enumerate("abcdefghi", start=2)
    }
    assert result(dashboards.top_hosts_daily, columns, rollup_store=rows) == {
        (1, "k", 3, 2, 1),
        *tied_hosts,
    }


def test_cube_distinguishes_subtotals_from_null_values(result):
    rows = [
        make_rollup_row(0, 1, site="north", cs_username="ann"),
        make_rollup_row(0, 2, cs_username="ann"),
    ]
    cube = result(
        dashboards.traffic_cube, "totalled site cnt user_count", rollup_store=rows
    )
    cells = {0: [("north", 1, 1), (None, 2, 1)], 4: [(None, 3, 1)]}
    assert cube == {
        (grouping_id, *cell)
        for grouping_id in range(16)
        for cell in cells[grouping_id & 4]
    }


def test_rolling_active_users_use_seven_day_window(result):
    activity = [(0, "ann"), (6, "bob"), (7, "bob"), (20, "ann")]
    rows = [
        make_rollup_row(offset, 1, site="n", cs_username=login)
        for offset, login in activity
    ]
    assert result(dashboards.rolling_active_users, rollup_store=rows) == {
        ("n", day(0), 1, 1, 1),
        ("n", day(6), 1, 2, 1),
        ("n", day(7), 1, 1, 0),
        ("n", day(20), 1, 1, 0),
    }


def test_org_unit_usage_joins_only_snapshot_as_of_event_date(result):
    directory = [make_person_snapshot("v", company_name=" Acme", org_unit="x")] * 2 + [
        make_person_snapshot("other", 2)
    ]
    rows = [
        request(vid="v", datetime=at(days=days), sc_bytes=1) for days in (-1, 0, 1, 2)
    ]
    assert result(
        organisation.org_unit_usage, proxy_log=rows, staff_directory=directory
    ) == {
        (date(2025, 3, 1), " acme", "x", 2, 2, 0, 1),
        (date(2025, 3, 1), None, None, 2, 2, 0, 1),
    }


def test_manager_chain_counts_each_person_once_despite_cycles(result):
    managers = {"top": "gone", "mid": "top", "low": "mid", "a": "b", "b": "a", "c": "a"}
    directory = [
        make_person_snapshot(vid, manager_vid=manager)
        for vid, manager in managers.items()
    ]
    rows = [
        request(vid="low", sc_bytes=5),
        request(vid="top", datetime=None),
        request(vid="c"),
    ]
    assert result(
        organisation.manager_chain_traffic, proxy_log=rows, staff_directory=directory
    ) == {
        ("top", "top", 0, 3, 1, 2, 5),
        ("mid", "top", 1, 2, 0, 1, 5),
        ("low", "top", 2, 1, 1, 1, 5),
        ("a", None, None, 3, 0, 1, 0),
        ("b", None, None, 3, 0, 1, 0),
        ("c", None, None, 1, 1, 1, 0),
    }


def test_directory_enrich_uses_only_latest_snapshot(result):
    directory = [
        make_person_snapshot("v", company_name="ACME ", staff_status="left")
    ] * 2 + [make_person_snapshot("old", -1)]
    rows = [request(vid=vid) for vid in ("v", "old", None)]
    columns = "vid in_directory company_name"
    actual = result(
        directory_enrich, columns, proxy_log=rows, staff_directory=directory
    )
    assert actual == {("v", True, "acme "), ("old", False, None), (None, False, None)}


def test_pagerank_redistributes_dangling_host_rank_to_all_hosts(result):
    # With a single edge a -> b, PageRank converges to the solution of a = 0.075 + 0.425 * (1 - a).
    rows = [request(cs_referer="http://A/", cs_host=host) for host in ("b", "B", "a")]
    assert sorted(result(referer_host_rank, proxy_log=rows)) == [
        ("a", pytest.approx(20 / 57), 0, 1),
        ("b", pytest.approx(37 / 57), 1, 0),
    ]


def test_date_folders_are_listed_unless_ignored(result):
    assert {
        row[3:]
        for row in result(date_folders.date_folder_list, file_listing=FILE_LISTING_ROWS)
    } == {
        ("enriched/date=03-05-2025", day(-5), "2025-03-05_2025-03-06", 2, 5),
        ("enriched/date=12-31-2024", date(2024, 12, 31), "2024-12-31_2025-01-01", 1, 1),
        ("enriched/date=02-30-2025", None, None, 1, 1),
    }


def test_reindex_manifest_excludes_folders_older_than_five_days(result):
    assert result(date_folders.reindex_manifest, file_listing=FILE_LISTING_ROWS) == {
        (DAY, "enriched/date=03-05-2025/*", day(-5), "2025-03-05/2025-03-11")
    }


def test_data_interval_orders_dates_chronologically_and_defaults_to_today(result):
    columns = "run_date day_count interval_text"
    actual = result(date_folders.data_interval, columns, file_listing=FILE_LISTING_ROWS)
    assert actual == {
        (DAY, 3, "2024-12-31/2025-03-10"),
        (day(1), 0, "2025-03-12/2025-03-13"),
    }


def test_vendor_canonical_load_renames_fields_and_parses_urls(result):
    url = "HTTP://u@Host:81/a.b/c.tar.gz?q=1#f"
    raw_lines = [
        raw_line(
            LAYOUTS["V"], cs_username="Ann", sc_bytes="7", cs_bytes="+1", cs_url=url
        )
    ]
    rows = make_file_rows(
        [*raw_lines, raw_line(LAYOUTS["V"], cs_url="http://:80/"), "cut"]
    )
    rows += make_file_rows([raw_line()], "south")
    columns = "src_user bytes_in bytes_out url_scheme url_host url_port url_query url_extension"
    sites = [site("north", "V"), site("south")]
    actual = result(
        vendors.vendor_canonical_load, columns, proxy_lines=rows, proxy_sites=sites
    )
    assert actual == {("Ann", 7, None, "HTTP", "Host", "81", "q=1", "gz"), (None,) * 8}


def test_device_is_detected_from_file_name_only(result):
    layouts = {
        "nx-sg": LAYOUTS["B_V3"],
        "sg": LAYOUTS["B"].with_extra_field(),
        "nx/NX": LAYOUTS["B"],
    }
    rows = [
        row
        for path in layouts
        for row in make_file_rows(
            [raw_line(layout, c_ip=path) for layout in layouts.values()], rel_path=path
        )
    ]
    sites = [site("north", new_schema=["nx"], magic_space=["sg", None])]
    columns = "c_ip layout extra_field recovered"
    assert result(
        vendors.device_layout_dispatch, columns, proxy_lines=rows, proxy_sites=sites
    ) == {
        ("nx-sg", "B_V3", False, False),
        ("sg", "B", True, True),
        ("nx/NX", "B", False, True),
    }


def test_duplicate_json_key_does_not_drop_segments(result):
    valid_dump = make_catalog_response(
        1, interval="2025-03-10T12:00:00.000Z/never", size=7, version=3
    )
    duplicate_key_json = (
        '{"i": {"s": {"x": 1, "x": 2, "metadata": {"shardSpec": {"type": "none"}}}}}'
    )
    dumps = [
        valid_dump,
        {**make_catalog_response(2), "body_json": duplicate_key_json},
        {**make_catalog_response(3), "http_status": 500},
    ]
    columns = (
        "dump_id interval_start interval_end segment_version size_bytes shard_type"
    )
    actual = result(segments_flat, columns, segment_dumps=dumps)
    assert actual == {
        (1, BASE_TIMESTAMP, None, "3", 7, None),
        (2, None, None, None, None, "none"),
    }


def test_tsv_export_preserves_leading_byte_order_mark(result):
    rows = [request(cs_username="\ufeffa\tb", uuid="u", datetime=None)]
    [(uuid, folder, line)] = result(enriched_tsv_export, proxy_log=rows)
    assert (uuid, folder) == ("u", "north/enriched/2025/03/10/date=null")
    assert line.startswith("\ufeffa b\t") and line.count("\t") == 67
