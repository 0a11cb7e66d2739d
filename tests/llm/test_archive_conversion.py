"""All archives here are synthetic test data, and some are deliberately corrupted."""

import gzip
import io
import time

import pytest
from pyspark.errors import PythonException

from gatelog.llm.arc import read_arc
from gatelog.llm.archive_conversion import (
    UNKNOWN_DATE,
    convert_arc_files,
    read_warc_files,
)
from gatelog.llm.warc import REVISIT_PROFILE, labelled_digest, read_warc

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# A payload with blank lines, a line that looks like an ARC header, and non-text bytes.
ADVERSARIAL_PAYLOAD = (
    b"\r\n\r\nhttp://inner.example/ 1.2.3.4 19990101000000 text/html 3\n\xff\x00"
    * 40_000
)


def record(url, block, date="19961104142103", content_type="text/html", further=""):
    return (
        f"{url} 192.0.2.1 {date} {content_type}{further} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def build_arc_file(version, *records):
    extra_fields = " 200 - - 0 own.arc" if version == 2 else ""
    version_block = record(
        "filedesc://own.arc", b"%d 0 Crawler\nURL ...\n" % version, further=extra_fields
    )
    return version_block + b"".join(
        record(*args, further=extra_fields) for args in records
    )


def convert_archives(spark, base_dir, archives, into="warc"):
    for name, content in archives.items():
        (base_dir / name).write_bytes(content)
    paths = [None, *(f"file://{base_dir}/{name}" for name in archives)] * 2
    files_df = spark.createDataFrame(
        [(path, "extra") for path in paths], "path string, revisits string"
    )
    return convert_arc_files(files_df, str(base_dir / into))


def test_parses_headers_according_to_arc_version():
    page = (
        "http://a.example/x y",
        ADVERSARIAL_PAYLOAD,
        "199611041421",
        "text/html; charset=x",
    )
    _, v1_record, _, v2_record = read_arc(
        io.BytesIO(build_arc_file(1, page) + build_arc_file(2, page))
    )
    assert (
        v1_record.version,
        v2_record.version,
        v2_record.fields["status"],
        v2_record.fields["file"],
    ) == (1, 2, b"200", b"own.arc")
    for arc_record in (v1_record, v2_record):
        assert (arc_record.fields["url"], arc_record.fields["content_type"]) == (
            page[0].encode(),
            page[3].encode(),
        )
        assert (arc_record.date, arc_record.block) == (
            "1996-11-04T14:21:00Z",
            ADVERSARIAL_PAYLOAD,
        )


def test_preserves_payloads_and_sets_types_dates_and_digests(spark, tmp_path):
    content = build_arc_file(
        1,
        ("http://a.example/é x", HTTP_HEADERS + ADVERSARIAL_PAYLOAD),
        ("http://a.example/empty", HTTP_HEADERS, "20000229235959"),
        (
            "dns:a.example",
            b"a.example. 60 IN A 192.0.2.1",
            "19961104142103",
            "text/dns",
        ),
        ("ftp://a.example/file", b"plain", "19969999000000"),
    )
    rows = read_warc_files(
        convert_archives(spark, tmp_path, {"one.arc": content})
    ).collect()
    assert [(row.record_type, row.url, row.date, row.payload) for row in rows[1:]] == [
        (
            "response",
            "http://a.example/%C3%A9%20x",
            "1996-11-04T14:21:03Z",
            ADVERSARIAL_PAYLOAD,
        ),
        ("response", "http://a.example/empty", "2000-02-29T23:59:59Z", b""),
        (
            "response",
            "dns:a.example",
            "1996-11-04T14:21:03Z",
            b"a.example. 60 IN A 192.0.2.1",
        ),
        ("resource", "ftp://a.example/file", UNKNOWN_DATE, b"plain"),
    ]
    assert (
        rows[0].record_type == "warcinfo" and len({row.record_id for row in rows}) == 5
    )
    assert rows[2].payload_digest == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_deduplicates_large_payloads_as_revisit_records_deterministically(
    spark, tmp_path
):
    def build_captures(year):
        return [
            (f"http://{year}.example/{n}", HTTP_HEADERS + b"x" * n, f"{year}0101000000")
            for n in (999, 1000)
        ]

    archives = {
        "a.arc": build_arc_file(1, *build_captures(2002)),
        "b.arc.gz": gzip.compress(build_arc_file(2, *build_captures(2001))),
    }
    report_df = convert_archives(spark, tmp_path, archives).orderBy("source")
    assert report_df.select("records", "revisits").collect() == [(3, 1), (3, 0)]
    output_files = {
        path: path.read_bytes() for path in sorted((tmp_path / "warc").iterdir())
    }
    later_records, earlier_records = (
        list(read_warc(gzip.open(path))) for path in output_files
    )
    (revisit, block), (response, _) = later_records[2], earlier_records[2]
    assert (revisit["warc-type"], revisit["warc-profile"], block) == (
        "revisit",
        REVISIT_PROFILE,
        HTTP_HEADERS,
    )
    assert revisit["warc-refers-to"] == response["warc-record-id"]
    assert revisit["warc-payload-digest"] == labelled_digest(b"x" * 1000)

    convert_archives(spark, tmp_path, archives, into="again")
    assert {
        path: (tmp_path / "again" / path.name).read_bytes() for path in output_files
    } == output_files
    with pytest.raises(FileExistsError):
        convert_archives(spark, tmp_path, archives)


def test_reports_corruption_and_converts_recoverable_records(spark, tmp_path):
    corrupt_arc = (
        build_arc_file(1)
        + b"noise\n"
        + record("http://a.example/", HTTP_HEADERS, "00000000000000")
    )
    corrupt_arc += record("http://b.example/", HTTP_HEADERS + b"cut short")[:-7]
    report_df = convert_archives(
        spark, tmp_path, {"damaged.arc": corrupt_arc, "empty.arc": b""}
    ).orderBy("source")
    counts_df = report_df.select("records", "truncated", "undated", "skipped_bytes")
    assert counts_df.collect() == [(3, 1, 1, 6), (0, 0, 0, 0)]
    assert read_warc_files(report_df).collect()[-1].payload == b"cut"

    [path] = (tmp_path / "warc").glob("damaged*")
    path.write_bytes(
        gzip.compress(gzip.decompress(path.read_bytes()).replace(b"cut", b"cat"))
    )
    with pytest.raises(PythonException, match="is damaged"):
        read_warc_files(report_df).collect()


def test_counts_trailing_garbage_and_logs_warning(spark, tmp_path, caplog):
    archives = {
        "other.arc": b"no archive\n",
        "tail.arc.gz": gzip.compress(build_arc_file(2) + b"noise"),
    }
    report_df = convert_archives(spark, tmp_path, archives).orderBy("source")
    assert report_df.select("records", "skipped_bytes").collect() == [(0, 11), (1, 5)]
    assert "2 archives are damaged" in caplog.text


@pytest.mark.parametrize("version", [1, 2])
def test_skips_long_malformed_line_of_dates_in_linear_time(version):
    content = (
        build_arc_file(version)
        + b"19961104142103 " * 10_000
        + b"\n"
        + build_arc_file(version)
    )
    start_time = time.process_time()
    assert len(list(read_arc(io.BytesIO(content)))) == 2
    assert time.process_time() - start_time < 1


def test_corrupt_gzip_member_does_not_affect_other_records(spark, tmp_path):
    pages = [
        record(f"http://{n}.example/", HTTP_HEADERS + b"page %d" % n) for n in range(3)
    ]
    header, first, second, third = (
        gzip.compress(part, 0) for part in (build_arc_file(1), *pages)
    )
    archives = {
        "altered.arc.gz": header + first + second.replace(b"page", b"cage") + third,
        "cut.arc.gz": header + first + second + third[:-11],
        "whole.arc.gz": header + first + second + third,
    }
    report_df = convert_archives(spark, tmp_path, archives).orderBy("source")
    counts_df = report_df.select("records", "truncated", "broken_bytes")
    assert counts_df.collect() == [
        (3, 0, len(second)),
        (4, 1, len(third) - 11),
        (4, 0, 0),
    ]
    responses_df = (
        read_warc_files(report_df)
        .filter("record_type = 'response'")
        .orderBy("path", "url")
    )
    assert [row.payload.decode() for row in responses_df.collect()] == [
        *("page 0", "page 2"),
        *("page 0", "page 1", "page"),
        *("page 0", "page 1", "page 2"),
    ]


def test_no_input_files_returns_no_records(spark, tmp_path):
    assert read_warc_files(convert_archives(spark, tmp_path, {})).collect() == []
