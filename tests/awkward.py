"""Small test tables covering edge cases: ties, boundary values, nulls and unusual strings.

All data is synthetic, and many lines are deliberately malformed.
"""

import json
import random
from calendar import timegm
from itertools import product

from gatelog.schema import ENRICHED_COLUMNS, LEGACY_ENRICHED_COLUMNS
from gatelog.sources.layouts import PROXY_LAYOUTS
from gatelog.sources.sites import Site
from tests.rows import (
    at,
    day,
    make_file_rows,
    raw_line,
    request,
    site,
    source,
    make_source_file_rows,
    make_rollup_row,
    format_tsv_line,
)

SITES = [
    site("north"),
    site("_süd ost/1", "B_V2", "remote", magic_space=["sg", None]),
    site("", "B_V1", new_schema=["nx"], magic_space=["sg"]),
    site("007", "V", "remote"),
    site("odd", "no such layout"),
    site("newer", "no such layout", new_schema=[]),
]
SOURCES = [
    source("dlp", site_location="local"),
    source("email", field_delimiter="\t", bytes_field="absent", sites=["north", None]),
    source("usb", field_delimiter="\\", time_form="timestamp", case_rules=""),
    source("proxy", field_delimiter="]", time_form="localtime", case_rules=None),
    source("vpn", case_rules="who:title"),
]
LOGINS = ["ann", "Ann", "ann ", "bob", "émile", "\U0001f600", "\uffee", "", None]
HOSTS = ["a.test", "A.test", "b.test", "c.test", "d.test", "", None]
ADDRESSES = ["10.0.0.1", "10.0.0.2", "ann", "", None]
STAFF = ["v1", "v2", "v3", "v4", "v5", "v6", ""]
FILE_NAMES = [
    "sg.log",
    "nx 1%2F*.log",
    ".sg.log",
    "_x",
    "sg/a.log",
    "a.processed",
    "a.processed.1",
]
FILE_NAMES += ["a.processed/é.log", "sg.log.processed", "x/", "a.log\n"]
URLS = ["http://a.test", "HTTP://u:p@@B.test:80/x.y/z.tar.gz?q=?#f", "x://c.test#a?b"]
URLS += ["http://:80/", "http://[::1]:8/a.", "http://u@/", "https://d.test?\n"]
URLS += ["1://a", "http://a:b:7\n", "", None]


def build_edge_case_tables() -> dict[str, list[dict]]:
    """Return deterministic edge-case rows, keyed by table name."""
    pick = random.Random(5).choice
    return {
        "proxy_sites": SITES,
        "proxy_log": _make_log_rows(pick),
        "proxy_lines": _make_proxy_lines(pick),
        "enriched_lines": _make_enriched_lines(pick),
        "access_lines": _make_access_lines(pick),
        "file_listing": _make_listing(pick),
        "segment_dumps": _make_dumps(),
        "rollup_store": [
            make_rollup_row(
                pick(range(-12, 3)),
                pick([1, 2, 5]),
                site=pick(["north", "", None]),
                cs_username=pick(LOGINS),
                cs_host=pick(HOSTS[2:]),
                sc_bytes=pick([0, -1, 7]),
            )
            for _ in range(300)
        ],
        "proxy_users": [
            {
                "cs_username": pick(LOGINS[1:]),
                "vid": pick(["v1", "v2", None]),
                "vzeid": pick(["e1", "e2", None]),
                "updated_at": pick([at(), at(1e-6), None]),
            }
            for _ in range(20)
        ],
        "staff_directory": 2
        * [
            {
                "vid": vid,
                "snapshot_date": day(day_offset),
                "company_name": pick(["Acme", "ACME", " acme", None]),
                "org_unit": pick(["x", None]),
                "manager_vid": pick([*STAFF, "nobody", None]),
                "staff_status": pick(["active", "left", "left", None]),
            }
            for day_offset in (-1, 0, 1)
            for vid in STAFF
            if pick(range(5))
        ],
        "source_settings": SOURCES,
        "source_lines": _make_source_lines(pick),
    }


def _make_log_rows(pick) -> list[dict]:
    rows = []
    for _ in range(1200):
        day_offset = pick([-2, -1, 0, 0, 1])
        seconds = pick(range(-24, 25)) * pick([300, 1800]) + pick(
            [0, 0, 0, 1e-6, -1e-6]
        )
        row = request(
            site=pick(["north", "north", "", "_süd ost/1"]),
            source=pick(["proxy", "Proxy", "vpn"]),
            datetime=pick([at(seconds, day_offset)] * 15 + [None]),
            run_date=day(day_offset + pick([-2, -1, 0, 0, 0, 0, 5, 6])),
            cs_username=pick(LOGINS),
            vid=pick([*STAFF, None]),
            c_ip=pick(ADDRESSES),
            cs_host=pick(HOSTS),
            cs_uri_path=pick(["/", '/"a\tb\r\n\\', "", None]),
            cs_referer=pick(URLS),
            cs_categories=pick(["News; news;Mail", ";", " Mail ;", "\tx", "", None]),
            sc_filter_result=pick(["DENIED", "DENIED", "denied", "OBSERVED", None]),
            sc_status=pick(["200", "503", "5030", "503\n", None]),
            x_virus_id=pick([None] * 60 + ["", "Made.Up"]),
            x_bluecoat_transaction_uuid=pick(["t1", "t2", "", None]),
            sc_bytes=pick([0, -1, 10**14, None]),
            cs_bytes=pick([100_000] * 3 + [-1, None] * 20 + [10**6]),
        )
        rows += [row] * pick([1, 1, 1, 1, 2, 4])
    return rows


def _make_proxy_lines(pick) -> list[dict]:
    rows = []
    for settings in [*SITES, site("stranger")]:
        site_layout = Site(
            *map(settings.get, ("site", "base_layout", "new_schema", "magic_space"))
        ).layout
        for file_name in FILE_NAMES:
            layout = (
                pick([site_layout, site_layout, pick(PROXY_LAYOUTS)])
                or PROXY_LAYOUTS[0]
            )
            lines = [_maybe_corrupt(pick, _make_record(pick, layout)) for _ in range(6)]
            rows += make_file_rows(
                lines, settings["site"], file_name, day(pick([0, 2]))
            )
        for day_offset, redelivered_lines in enumerate(
            [lines, lines[::-1], lines[:-1], lines], start=3
        ):
            rows += make_file_rows(
                redelivered_lines, settings["site"], "again.log", day(day_offset)
            )
    return rows


def _make_record(pick, layout) -> str:
    username = pick(LOGINS)
    return raw_line(
        layout,
        at(pick([0, 0.25]), pick([-7, -5, 0, 1, 3])),
        cs_username="-" if username is None else f'"{username}"',
        cs_host=pick(["A.Test", "É.test", '"-"', 'a"b', "a\tb", "%0A", "\\"]),
        cs_url=f'"{pick(URLS[:6])}"',
        x_virus_id=pick(["-", "Made.Up"]),
        sc_bytes=pick(["7", "-1", "+1", "1.0", "007", '" 7"', "٣", "1" * 19]),
        **pick(
            [{}] * 6
            + [{"time": "24:00:00"}, {"date": "2025-3-10"}, {"timestamp": "1."}]
        ),
    )


def _maybe_corrupt(pick, line: str) -> str | None:
    corrupt_variants = [
        line[:30],
        line + " ",
        line + ' "x',
        "#" + line,
        "\ufeff" + line,
        "  ",
        "",
        None,
    ]
    return pick([line] * 16 + corrupt_variants)


def _make_source_lines(pick) -> list[dict]:
    def make_line(settings: dict) -> str | None:
        event_time = at(pick(range(-24, 25)) * 1800, pick([-1, 0]))
        timestamps = {
            "iso": f"{event_time:%Y-%m-%dT%H:%M:%SZ}",
            "localtime": f'"[{event_time:%d/%b/%Y:%H:%M:%S} +0100]"',
            "timestamp": f"{timegm(event_time.timetuple())}.000001",
        }
        timestamp = pick(
            [timestamps[settings["time_form"]]] * 8 + [*timestamps.values()]
        )
        values = [timestamp, f'"{pick(LOGINS[:-1])}"', pick(["7", "-1", "-", "", "x"])]
        return _maybe_corrupt(pick, settings["field_delimiter"].join(values))

    return [
        row
        for source_settings, file_name, site_name in product(
            SOURCES, FILE_NAMES, ["north", "stranger"]
        )
        for lines in [[make_line(source_settings) for _ in range(12)]]
        for row in make_source_file_rows(
            source_settings["log_source"], lines, rel_path=file_name, site=site_name
        )
    ]


def _make_enriched_lines(pick) -> list[dict]:
    paths = ["2025/03/10/date=03-10-2025/a", "2025/03/10/date=null/a"]
    paths += ["2025/03/10/date=3-10-2025/b", "2025/02/30/date=03-10-2025/a"]
    paths += ["2025/03/10/date=03-10-2025/", "keyed/2025/03/10/x/a"]
    timestamps = [
        "2025-03-10T00:00:00Z",
        "2025-03-09T23:59:59Z",
        "2025-03-10T00:00:00",
        "-",
        "",
    ]
    rows = []
    for line_id in range(300):
        line = format_tsv_line(
            pick(
                [ENRICHED_COLUMNS] * 4 + [LEGACY_ENRICHED_COLUMNS, ENRICHED_COLUMNS * 2]
            ),
            site=pick(["north", "north", "North", ""]),
            uuid=pick([*map(str, range(20)), ""]),
            datetime=pick(timestamps),
            cs_username=pick(['"ann', "-", " ", "a\nb", ""]),
            cs_categories=pick(["a;b", ";", ""]),
            sc_bytes=pick(["7", "-", "7 ", ""]),
            c5="c",
            m1="m",
        )
        path = f"/lake/proxy/north/enriched/{pick(paths)}"
        rows.append(
            {
                "line_id": line_id,
                "tsv_path": path,
                "raw_line": _maybe_corrupt(pick, line),
            }
        )
    return rows


def _make_access_lines(pick) -> list[dict]:
    field_choices = [
        ["10.0.0.1", "-", '"'],
        ["-"],
        ["Ann", "bob", "-"],
        [
            "[10/Mar/2025:23:30:00 -0800]",
            "[30/Feb/2025:00:00:00 +0000]",
            '[a "b]',
            "[]",
        ],
        [
            '"get /A?b HTTP/1.1"',
            '"GET  / x"',
            r'"GET /a\"b $1"',
            '""',
            '"GET ? \n"',
            r'"a\"',
        ],
        ["200", "200", "200", "20"],
        ["-", "7", "-7", '7 "" "-"', r'7 "HTTP://A " "b \"c\\"', '7 "a"'],
    ]
    lines = (
        _maybe_corrupt(pick, " ".join(map(pick, field_choices))) for _ in range(400)
    )
    return [
        {
            "line_id": n,
            "web_server": pick(["wiki", ".."]),
            "run_date": day(0),
            "raw_line": line,
        }
        for n, line in enumerate(lines)
    ]


def _make_listing(pick) -> list[dict]:
    output_paths = [
        "date=03-10-2025/a",
        "date=03-05-2025/a",
        "date=03-04-2025",
        "date=12-31-2024/b",
    ]
    output_paths += [
        "date=null/a",
        "_SUCCESS",
        "date=02-30-2025/a",
        "null03-09-2025/a",
        "",
    ]
    return [
        {
            "run_dir": pick(["/a", "/a", "/a/sg", "/null"]),
            "rel_path": pick(FILE_NAMES + output_paths),
            "log_source": pick(["proxy", "proxy", "vpn"]),
            "site": pick(["north", "north", "007", "stranger"]),
            "stage": pick(["local", "local", "raw", "enriched", "other"]),
            "run_date": day(pick([0] * 30 + [1, 2, 5, 6, 7])),
            "size_bytes": pick([0, 1, 9]),
            "line_count": pick([0, 3, None]),
            "modified_at": at(pick([0, 1])),
        }
        for _ in range(500)
    ]


def _make_dumps() -> list[dict]:
    def make_body(interval: str, **metadata) -> str:
        return json.dumps(
            {"i": {"s": {"metadata": {"interval": interval, **metadata}}}, "j": {}}
        )

    full_range_body = make_body("2000-01-01T00:00:00.000Z/2030-01-01T00:00:00.000Z")
    bodies = [
        make_body(
            "2025-02-20T00:00:00.000Z/2025-03-09T00:00:00.000Z", size=7, version=3
        ),
        make_body(
            "2025-03-10T23:59:59.999Z/2025-03-11T00:00:00.000Z",
            size=1.5,
            shardSpec={"type": 1},
        ),
        make_body(
            "2025-03-08T00:00:00.000Z/2025-03-08T01:00:00.000Z",
            size="many",
            shardSpec=[],
        ),
        make_body("soon/later"),
        '{"i": {"s": {}, "t": {"metadata": 4}}}',
        '{"i": {"s": {}, "t": "{}"}}',
        '{"i": {"s": {}}, "j": null}',
        *(
            full_range_body[:-1],
            full_range_body + "]",
            full_range_body + " x",
            f"[{full_range_body}]",
        ),
        *(
            f"{full_range_body},{full_range_body}",
            full_range_body.replace('"', "'"),
            "",
            None,
        ),
    ]
    base_row = {"data_source": "proxy", "fetched_at": at(), "http_status": 200}
    rows = [
        {**base_row, "dump_id": n, "body_json": body} for n, body in enumerate(bodies)
    ]
    return [
        *rows,
        {**base_row, "dump_id": -1, "http_status": 500, "body_json": full_range_body},
    ]
