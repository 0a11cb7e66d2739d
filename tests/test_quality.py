"""Test the delivery, line and content quality checks against hand-computed results."""

from collections import Counter

from gatelog.quality import content as checks
from gatelog.quality import deliveries, lines, timeliness
from gatelog.sources.layouts import LAYOUTS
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
    format_tsv_line,
)


def make_late_requests(*lags, **overrides):
    return [
        request(datetime=at(days=-lag), uuid=f"lag {lag}", **overrides) for lag in lags
    ]


def test_arrival_classes_change_at_lags_0_and_6(result):
    rows = [*make_late_requests(-1, 0, 5, 5, 6, sc_bytes=2), request(datetime=None)]
    assert result(timeliness.arrival_classes, proxy_log=rows) == {
        (DAY, "north", "future", 1, 2, 0, -1, -1),
        (DAY, "north", "in_window", 3, 6, 0, 0, 5),
        (DAY, "north", "late_delta", 1, 2, 0, 6, 6),
        (DAY, "north", "unparseable", 1, 0, 0, None, None),
    }


def test_completeness_counts_early_rows_from_day_zero_and_very_late_rows_only_in_total(
    result,
):
    rows = [request(run_date=day(lag)) for lag in (-3, 1, 8, 9)]
    actual = result(
        timeliness.day_completeness, "wait_days arrived_share", proxy_log=rows
    )
    assert actual == set(enumerate([0.25, *[0.5] * 7, 0.75]))


def test_segment_covers_late_rows_only_before_interval_end(result):
    rows = [
        *make_late_requests(-2, -1, 5, 6, 6, 7),
        request(datetime=None, uuid="undated"),
    ]
    dumps = [
        make_catalog_response(
            1, interval="2025-03-03T00:00:00.000Z/2025-03-04T00:00:00.000Z"
        )
    ]
    actual = result(
        timeliness.unindexed_rows,
        "lag_days reason",
        proxy_log=rows,
        segment_dumps=dumps,
    )
    assert actual == {(-2, "too_early"), (6, "late_no_segment"), (None, "undated")}


def test_store_reconciliation_requires_all_three_totals_to_match(result):
    log_rows = [request(cs_host=host) for host in ("", None, "bytes", "log")]
    store_rows = [
        make_rollup_row(0, 1, site="north", cs_host=host)
        for host in (None, None, "store")
    ]
    store_rows.append(
        make_rollup_row(0, 1, site="north", cs_host="bytes", sc_bytes=1, cs_bytes=-1)
    )
    actual = result(
        checks.store_reconciliation, proxy_log=log_rows, rollup_store=store_rows
    )
    assert actual == {(DAY, "north", 1, 1, 1, 1, 4, 4)}


def test_duplicate_transactions_keep_first_load(result):
    def make_transaction(transaction_id, **overrides):
        return request(x_bluecoat_transaction_uuid=transaction_id, **overrides)

    rows = [make_transaction("t", uuid="b", sc_bytes=10)] * 2 + [
        make_transaction("t", uuid="c"),
        make_transaction("t", site="south"),
    ]
    rows += [
        make_transaction("t", uuid="a", run_date=day(1), sc_bytes=1),
        make_transaction(""),
        make_transaction(""),
        make_transaction("T"),
    ]
    actual = result(checks.duplicate_transactions, proxy_log=rows)
    assert actual == {("north", "t", 4, 3, DAY, day(1), "b", 11)}


def test_dimension_profile_treats_empty_as_null_and_breaks_ties_by_code_point(result):
    rows = [request(cs_host=host) for host in ("a", "B", "", None)]
    profile = {
        row[1]: row[2:] for row in result(checks.dimension_profile, proxy_log=rows)
    }
    assert len(profile) == 33
    assert (profile["cs_host"], profile["vid"]) == (
        (4, 2, 2, "B", 1),
        (4, 4, 0, None, 0),
    )


def test_login_is_matched_only_against_current_user_record(result):
    users = [{"cs_username": login, "vid": "v"} for login in ("ann", "ANN ", "Ann")]
    users.append({"cs_username": "ann", "updated_at": BASE_TIMESTAMP})
    rows = [request(cs_username="ann"), request(cs_username="ann", site="south")]
    rows += [
        request(cs_username="Ann"),
        request(cs_username="bob", datetime=None),
        request(),
    ]
    assert result(checks.unmatched_users, proxy_log=rows, proxy_users=users) == {
        ("ann", "no_vid", 2, 2, BASE_TIMESTAMP, "ANN "),
        ("bob", "not_listed", 1, 1, None, None),
    }


def test_stage_metrics_deduplicate_files_and_zero_fill_empty_stages(result):
    rows = [
        make_listing_row("raw", "a", size_bytes=5),
        make_listing_row("raw", "a", line_count=2),
    ]
    rows += [
        make_listing_row("raw", ".b"),
        make_listing_row("local", "a", line_count=0),
        make_listing_row("other", "a"),
    ]
    assert {row[3:] for row in result(deliveries.stage_metrics, file_listing=rows)} == {
        ("local", 1, 1, 0, 0),
        ("raw", 2, 6, 2, 1),
        ("enriched", 0, 0, 0, 0),
    }


def test_days_behind_resets_after_each_enriched_day(result):
    stages = {0: "local", 1: "enriched", 3: "raw"}
    rows = [
        make_listing_row(stage, "a", run_date=day(offset))
        for offset, stage in stages.items()
    ]
    rows.append(make_listing_row("enriched", "a", run_date=day(9), log_source="vpn"))
    assert result(
        deliveries.missing_site_runs, file_listing=rows, proxy_sites=[site("north")]
    ) == {
        ("north", day(0), "not_landed", 1),
        ("north", day(1), "enriched", 0),
        ("north", day(2), "no_input", 1),
        ("north", day(3), "not_enriched", 2),
    }


def test_resent_file_requires_same_lines_in_same_order(result):
    rows = make_file_rows(["x", None], rel_path="z") + make_file_rows(
        ["x", ""], run_date=day(1)
    )
    rows += make_file_rows(["", "x"], rel_path="turned") + make_file_rows(
        ["x"], rel_path="cut"
    )
    rows += make_file_rows(["x", ""], "south")
    actual = result(deliveries.resent_files, proxy_lines=rows)
    assert actual == {("north", day(1), "a.log", 2, DAY, "z")}


def test_schema_drift_detection_and_recovery_use_most_common_field_count(result):
    drifted_lines = [
        raw_line(LAYOUTS["B_V0"]),
        raw_line(LAYOUTS["B_V0"], time="never"),
        raw_line(),
        "#",
    ]
    rows = make_file_rows(drifted_lines, rel_path="newer") + make_file_rows(
        [raw_line(), "a b"], rel_path="tie"
    )
    rows += make_file_rows(['"open', " "], rel_path="unread") + make_file_rows(
        ["x"], "stranger"
    )
    input_tables = {"proxy_lines": rows, "proxy_sites": [site("north")]}
    assert {row[2:] for row in result(lines.layout_conformance, **input_tables)} == {
        ("newer", "B", 25, 3, 1, 28, True),
        ("tie", "B", 25, 2, 1, 2, True),
        ("unread", "B", 25, 1, 0, None, False),
    }
    recovered = result(lines.drifted_file_recovery, **input_tables)
    assert recovered == {("north", DAY, "newer", "B_V0", False, 2, 1, 1)}


def test_load_reconciliation_assigns_each_line_exactly_one_outcome(result):
    raw_lines = [
        raw_line(when=at(days=days), cs_username="ann") for days in (1, 0, -5, -6)
    ]
    raw_lines += [raw_line(date="-", cs_username="Ann"), None, "#", "cut"]
    assert result(
        lines.load_reconciliation,
        proxy_lines=make_file_rows(raw_lines)
        + make_file_rows([raw_line(), ""], "stranger"),
        proxy_sites=[site("north")],
        proxy_users=[{"cs_username": "ann", "vid": "v"}],
    ) == {
        ("north", DAY, 8, 2, 1, 1, 1, 2, 1, 4),
        ("stranger", DAY, 2, 1, 1, 0, 0, 0, 0, 0),
    }


def test_line_is_misfiled_when_site_or_date_differs_from_partition(result):
    dated_line = format_tsv_line(site="n", datetime="2025-03-10T23:59:59Z")
    undated_line = format_tsv_line(site="n")
    line_counts = Counter(
        {
            ("03/10/date=03-10-2025/a", dated_line): 2,
            ("03/10/date=03-10-2025/b", undated_line): 1,
            ("03/10/date=03-10-2025/b", dated_line.replace("n", "N")): 1,
            ("03/10/date=null/a", undated_line): 1,
            ("03/10/date=02-30-2025/a", None): 1,
            ("02/30/date=03-10-2025/a", dated_line): 1,
        }
    )
    rows = [
        {
            "line_id": line_id,
            "tsv_path": f"/lake/proxy/n/enriched/2025/{path}",
            "raw_line": line,
        }
        for line_id, (path, line) in enumerate(line_counts.elements())
    ]
    actual = result(lines.enriched_folder_scan, enriched_lines=rows)
    assert actual == {("n", DAY, DAY, 2, 4, 0, 2), ("n", DAY, None, 2, 2, 1, 0)}
