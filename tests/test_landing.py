import gzip
import hashlib
from collections import Counter
from contextlib import contextmanager
from itertools import product

import pytest
from pyspark.errors import PythonException

from gatelog.files import replacing_file
from gatelog.plans import landing
from gatelog.plans.lake import Lake
from gatelog.plans.landing import land, raw_landing_load, verify_landing
from gatelog.schema import LINE_COLUMNS, schema_of
from gatelog.sources.deliveries import find_pending_files, restore_files
from gatelog.sources.raw_zone import read_landed_parts, read_raw_lines
from gatelog.sources.sites import Site
from tests.rows import DAY, content, day, make_file_rows, raw_line, site

LONG_PATHS = ["日" * 80 + ".log", "/".join(["d" * 99] * 6) + "/a.log"]


@pytest.fixture
def zone(spark, tmp_path):
    return Lake(spark, str(tmp_path / "a lake")).raw


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes `{path: bytes}` files per site and returns the pending files."""

    def write_files(files, sites=(Site("north", "B"),)):
        for site_config, (name, data) in product(sites, files.items()):
            path = tmp_path / "in" / site_config.name / "rawdata/2025/03/10" / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(gzip.compress(data) if name.endswith(".gz") else data)
        return find_pending_files(
            spark, str(tmp_path / "in"), [*sites, Site("silent")], [DAY]
        )

    return write_files


@pytest.fixture
def restore(spark, tmp_path):
    schema = schema_of(LINE_COLUMNS)
    return lambda rows: restore_files(
        spark.createDataFrame(rows, schema), str(tmp_path / "in")
    )


def test_landed_file_is_byte_identical_to_source(zone, deliver):
    data = b"\xef\xbb\xbfone\r\ntw\ro\r\n\nlast"
    runs = land(deliver(dict.fromkeys(LONG_PATHS, data)), zone)
    file_stats = content(
        verify_landing(zone, runs), "rel_path", "line_count", "size_bytes", "sha256"
    )
    digest = hashlib.sha256(data).hexdigest()
    assert file_stats == Counter((path, 4, len(data), digest) for path in LONG_PATHS)
    lines = content(read_raw_lines(zone, runs), "line_id", "raw_line")
    assert lines == {(1, "one"): 2, (2, "tw\ro"): 2, (3, ""): 2, (4, "last"): 2}


def test_file_discovery_applies_local_and_remote_site_rules(zone, deliver):
    common_files = ["a.log", "b [1]+%20*.log", "_c.log", "d.log.gz"]
    local_only = ["sub/e.log", "x.processed/f", ".g.log.gz"]
    remote_only = ["h.processed.log"]
    names = [*common_files, *local_only, *remote_only, "i.processed"]
    sites = [Site("l", "B"), Site("r", "B", location="remote")]
    pending_files = deliver(
        {name: f"{name}\r\n\nlast".encode() for name in names}, sites
    )
    assert content(read_raw_lines(zone, land(pending_files, zone))) == Counter(
        (line_id, site_name, DAY, name, line)
        for site_name, site_files in (("l", local_only), ("r", remote_only))
        for name in common_files + site_files
        for line_id, line in enumerate((name, "", "last"), start=1)
    )


def test_file_is_split_across_partitions_with_correct_line_numbers(zone, deliver):
    lines = [str(n * 7919 % 1000) for n in range(1000)]
    runs = land(
        deliver({"a.log": "\n".join(lines).encode(), "empty.log": b""}),
        zone,
        block_bytes=200,
    )
    lines_df = read_raw_lines(zone, runs)
    assert len(content(lines_df.selectExpr("spark_partition_id()"))) > 5
    assert content(lines_df, "line_id", "raw_line") == Counter(
        enumerate(lines, start=1)
    )


def test_large_archived_file_lands_in_parts_and_preserves_line_order(zone, restore):
    lines = [f"\ufeffé {hash((n,))}" if n % 9 != 8 else "" for n in range(3000)]
    runs = land(restore(make_file_rows(lines)[::-1]), zone, block_bytes=1000)

    assert read_landed_parts(zone, runs).count() > 1
    assert content(read_raw_lines(zone, runs), "line_id", "raw_line") == Counter(
        enumerate(lines, 1)
    )
    file_bytes = "".join(f"{line}\n" for line in lines).encode()
    file_stats = content(
        verify_landing(zone, runs), "line_count", "size_bytes", "sha256"
    )
    assert file_stats == {
        (3000, len(file_bytes), hashlib.sha256(file_bytes).hexdigest()): 1
    }


@pytest.mark.parametrize("replace_runs", [False, True])
def test_landing_overwrites_only_target_file_or_site_day_partition(
    zone, restore, replace_runs
):
    existing_rows = make_file_rows(["replaced"]) + make_file_rows(
        ["other file"], rel_path=".b.log"
    )
    existing_rows += make_file_rows(["other day"], run_date=day(1)) + make_file_rows(
        ["other site"], "south"
    )
    land(restore(existing_rows), zone)
    land(restore(make_file_rows(["new"])), zone, replace_runs)
    expected = [
        "new",
        "other day",
        "other site",
        *([] if replace_runs else ["other file"]),
    ]
    assert content(read_raw_lines(zone, zone.runs()), "raw_line") == Counter(
        zip(expected)
    )


def test_corrupt_copy_fails_job_and_is_not_published(zone, deliver, monkeypatch):
    @contextmanager
    def corrupt_on_write(path):
        with replacing_file(path) as output:
            yield output
            output.write(b"noise")

    monkeypatch.setattr(landing, "replacing_file", corrupt_on_write)
    with pytest.raises(PythonException, match="bad copy of a.log"):
        land(deliver({"a.log": b"one\n"}), zone)
    assert not zone.runs()


def test_verification_detects_corruption_after_landing(zone, deliver, tmp_path):
    runs = land(deliver({"a.log": b"one\ntwo\n"}), zone)
    min((tmp_path / "a lake").rglob("a.log-*")).write_text("on")
    with pytest.raises(PythonException, match="bad copy of a.log"):
        verify_landing(zone, runs).collect()
