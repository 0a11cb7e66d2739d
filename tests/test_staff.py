import pytest

from gatelog.security.staff import dlp_incident_context, staff_activity_timeline
from gatelog.sources.other_logs import SourceSettings
from gatelog.sources.tables import TABLE_COLUMNS
from tests.rows import DAY, BASE_TIMESTAMP, at, request, source, make_source_file_rows

SETTINGS = [
    source("dlp"),
    source("usb"),
    source("printer"),
    source("broken", time_form="sundial"),
]
USERS = [{"cs_username": "Ann", "vid": "v"}]


def make_event_line(seconds, login="Ann", sent="1"):
    return f"{at(seconds):%Y-%m-%dT%H:%M:%SZ}|{login}|{sent}"


@pytest.mark.parametrize(
    "change",
    [
        {"field_delimiter": '"'},
        {"field_delimiter": "||"},
        {"field_names": ["when", "who", "who"]},
        {"field_names": ["when", "who", None]},
        {"login_field": "absent"},
        {"case_rules": "who:title,who:lower"},
        {"case_rules": "who:lower,"},
    ],
    ids=str,
)
def test_rejects_invalid_source_settings(change):
    with pytest.raises(ValueError):
        SourceSettings(
            *map(source("usb", **change).get, TABLE_COLUMNS["source_settings"])
        )


def test_daily_staff_timeline_includes_all_valid_sources(result):
    lines = make_source_file_rows(
        "usb",
        [
            make_event_line(0),
            make_event_line(0, sent='"x|y"'),
            make_event_line(1, "ann"),
            "cut",
        ],
    )
    lines += make_source_file_rows(
        "printer", [make_event_line(5)]
    ) + make_source_file_rows("broken", [make_event_line(9)])
    lines += make_source_file_rows("usb", [make_event_line(9)], rel_path="a.processed")
    log_rows = [
        request(vid="v", cs_bytes=10),
        request(vid="v", datetime=at(5)),
        request(),
    ]
    input_tables = {"source_settings": SETTINGS, "proxy_users": USERS}
    actual = result(
        staff_activity_timeline, source_lines=lines, proxy_log=log_rows, **input_tables
    )
    assert actual == {
        ("v", DAY, 2, 0, 0, 0, 2, 0, 5, 12, BASE_TIMESTAMP, at(5), "proxy", "printer")
    }


def test_incident_context_window_is_one_hour_before_and_after_inclusive(result):
    lines = make_source_file_rows(
        "dlp",
        [make_event_line(7), make_event_line(7, "stranger"), make_event_line(9000)],
    )
    lines += make_source_file_rows("usb", [make_event_line(7), make_event_line(8)])
    log_rows = [
        request(vid="v", datetime=at(7 + offset), cs_bytes=5)
        for offset in (-3600, 3600)
    ]
    log_rows += [
        request(vid="v", datetime=at(7 + offset))
        for offset in (-3600.000001, 3600.000001)
    ]
    columns = "vid datetime context_source cnt_before cnt_after sent_bytes"
    input_tables = {"source_settings": SETTINGS, "proxy_users": USERS}
    assert result(
        dlp_incident_context,
        columns,
        source_lines=lines,
        proxy_log=log_rows,
        **input_tables,
    ) == {
        ("v", at(7), "usb", 1, 1, 2),
        ("v", at(7), "proxy", 1, 1, 10),
        ("v", at(9000), None, 0, 0, 0),
        (None, at(7), None, 0, 0, 0),
    }
