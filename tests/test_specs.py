from datetime import date, datetime

import pytest

from gatelog.plans.spec import spec_rollup
from gatelog.sources.specs import RollupSpec, SpecError
from tests.rows import content, make_file_rows, spec_json, format_tsv_line


@pytest.mark.parametrize(
    "text",
    [
        spec_json()[:-1],
        "[]",
        spec_json(granularity="WEEK"),
        spec_json(dimensions=["company_name"]),
        spec_json(dimensions=[{"name": "site"}]),
        spec_json(intervals=["2025-02-30/2025-03-01"]),
        spec_json(intervals=["20250301/20250302"]),
        spec_json(metrics=[{"name": "n", "type": "count"}] * 2),
        spec_json(metrics=[{"name": "n", "type": "longSum"}]),
        spec_json(
            metrics=[{"name": "n", "type": "doubleSum", "fieldName": "sc_bytes"}]
        ),
        spec_json(paths=None),
    ],
    ids=range(11),
)
def test_rejects_invalid_specs(text):
    with pytest.raises(SpecError):
        RollupSpec.from_json("bad", text)


def test_overrides_do_not_mutate_stored_spec():
    stored_spec = RollupSpec.from_json("daily", spec_json())
    run_spec = stored_spec.overridden("trial", "2024-01-01/2024-01-02", "/a/*,/b/*")
    assert (run_spec.data_source, run_spec.paths) == ("trial", ("/a/*", "/b/*"))
    assert run_spec.intervals == ((date(2024, 1, 1), date(2024, 1, 2)),)
    assert stored_spec == RollupSpec.from_json("daily", spec_json())


def test_matching_line_counts_once_with_overlapping_paths_and_intervals(
    spark, tables, caplog
):
    def make_line_row(time, path="/a.b/x", **fields):
        return {
            "tsv_path": path,
            "raw_line": format_tsv_line(datetime=f"2025-03-{time}Z", **fields),
        }

    lines = [
        make_line_row("10T00:00:00", sc_bytes="7"),
        make_line_row("10T00:59:59", sc_bytes="7.5"),
        make_line_row("11T00:00:00"),
        make_line_row("10T25:00:00"),
        make_line_row("10T00:00:00", "/a.b/x/y"),
        make_line_row("10T00:00:00", "/a-b/y"),
    ]
    intervals = ["2025-03-10/2025-03-11", "2025-03-01/2025-03-11"]
    specs = {
        "hourly": spec_json(
            granularity="hour", dimensions=[], intervals=intervals, paths="/a.b/*,/*/x"
        ),
        "no_metrics": spec_json(metrics=[]),
        "cut": "{",
    }
    input_dir = tables(
        enriched_lines=[
            {**row, "line_id": line_id} for line_id, row in enumerate(lines)
        ],
        index_specs=[
            {"spec_name": name, "spec_json": text} for name, text in specs.items()
        ],
    )
    group_key = ("hourly", datetime(2025, 3, 10), "")
    assert content(spec_rollup(spark, input_dir)) == {
        (*group_key, "lines", 2): 1,
        (*group_key, "bytes", 7): 1,
    }
    assert "spec cut is unusable" in caplog.text


def test_rows_per_file_is_applied_per_spec(spark, tables):
    tsv_lines = [
        format_tsv_line(datetime="2025-03-10T00:00:00Z", site=str(n)) for n in range(6)
    ]
    input_dir = tables(
        enriched_lines=[
            {**row, "tsv_path": "/a/b"} for row in make_file_rows(tsv_lines)
        ],
        index_specs=[
            {"spec_name": f"by{size}", "spec_json": spec_json(rows_per_file=size)}
            for size in (2, -1)
        ],
    )
    files = spec_rollup(spark, input_dir).inputFiles()
    assert [sum(f"={name}/" in path for path in files) for name in ("by2", "by-1")] == [
        3,
        1,
    ]
