"""Convert ARC files to WARC files, deduplicating payloads.

Tasks stream whole files, one record at a time, through PyArrow's file systems. The first pass
indexes the captures, joins determine which of them become revisit records, and the second pass
writes the output. Payloads are never shuffled.
"""

import hashlib
import io
import logging
import re
import uuid
from collections import Counter
from collections.abc import Iterator
from urllib.parse import quote_from_bytes

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelog.files import Folder, locate, open_file, replacing_file
from gatelog.llm.arc import ArcRecord, read_arc
from gatelog.llm.gzip_members import ValidMemberReader
from gatelog.llm.warc import (
    HTTP_RESPONSE,
    REVISIT_PROFILE,
    labelled_digest,
    pack_record,
    read_warc,
    split_http,
)
from gatelog.operators.tasks import flat_map
from gatelog.session import materialize, materialize_with_metrics

logger = logging.getLogger(__name__)

UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_MAX_TASKS = 100_000
_BUFFER_BYTES = 2**20
_UNSAFE_IN_URI = re.compile(rb"[^\x21-\x7E]+")
_UNSAFE_IN_FIELD = re.compile(rb"[^\x20-\x7E]+")
_COUNTER_NAMES = (
    "records",
    "revisits",
    "truncated",
    "undated",
    "skipped_bytes",
    "broken_bytes",
)


def convert_arc_files(
    files: DataFrame,
    output_dir: str,
    precedence: Column | None = None,
    min_revisit_bytes: int = 1000,
    gzip_level: int = 1,
) -> DataFrame:
    """Convert the ARC file at each full `path` to a WARC file in a new or empty `output_dir`.

    Input files may be compressed. The version block becomes a warcinfo record, HTTP and DNS
    responses become response records, and anything else becomes a resource record. Record IDs are
    derived from the path and the record offset, so the output is deterministic. Among HTTP
    responses with identical payloads of at least `min_revisit_bytes`, only the first by
    `precedence` keeps its payload; the others become revisit records that refer to it. `precedence`
    is an expression over `url`, `date` and `http_head`, and defaults to the date. Ties are broken
    by the smallest record ID.

    Returns each output file's `path` and `source`, with counts of `records`, `revisits`,
    `truncated` records, `undated` records (which get UNKNOWN_DATE) and `skipped_bytes` outside any
    record. A gzip member that fails its checksum is skipped, and a truncated one is read as far as
    possible; both count as `broken_bytes`. Truncated, skipped or corrupt data logs a warning.
    Corruption in any other compression format fails the job.

    Null paths are ignored, duplicate paths are converted once, and an empty input file produces an
    empty output file. Other columns are ignored.
    """
    target = Folder(files.sparkSession, output_dir)
    if target.glob("*"):
        raise FileExistsError(f"{output_dir} is not empty")
    output_dir = target.root
    files, num_partitions = _distinct_paths(files)
    captures = materialize(
        _index_captures(files.repartition(num_partitions), min_revisit_bytes)
    )
    revisits = _plan_revisits(
        captures, F.col("date") if precedence is None else precedence
    )

    def convert_file(file: dict) -> Iterator[dict]:
        source = file["path"]
        counts = Counter(dict.fromkeys(_COUNTER_NAMES, 0))
        originals = {
            revisit["offset"]: revisit["original"] for revisit in file["revisits"] or ()
        }
        stem = source.rpartition("/")[2].partition(".arc")[0][:40]
        name = f"{stem}-{hashlib.sha1(source.encode()).hexdigest()[:16]}.warc.gz"
        with replacing_file(f"{output_dir}/{name}") as output:
            for record in _read_arc_records(source, counts):
                fields, block = _to_warc_record(
                    source, record, originals.get(record.offset)
                )
                output.write(pack_record(fields, block, gzip_level))
                counts["records"] += 1
                counts["truncated"] += record.is_truncated
                counts["undated"] += record.date is None
        yield {
            "path": f"{output_dir}/{name}",
            "source": source,
            **counts,
            "revisits": len(originals),
        }

    schema = ", ".join(
        ["path string, source string", *(f"{name} long" for name in _COUNTER_NAMES)]
    )
    plan = files.join(revisits, "path", "left").repartition(num_partitions)
    damaged_count = F.count_if(F.expr("truncated + skipped_bytes + broken_bytes > 0"))
    report, metrics = materialize_with_metrics(
        flat_map(plan, convert_file, schema), damaged=damaged_count
    )
    if metrics["damaged"]:
        logger.warning(
            "%d archives are damaged and may lack records", metrics["damaged"]
        )
    return report


def read_warc_files(files: DataFrame) -> DataFrame:
    """Read the WARC records at each distinct full `path`, including `http_head` and `payload`.

    The job fails if a record is truncated or its block does not match its SHA-1 digest.
    """
    column_to_header = {
        "record_id": "warc-record-id",
        "record_type": "warc-type",
        "url": "warc-target-uri",
        "date": "warc-date",
        "content_type": "content-type",
        "payload_digest": "warc-payload-digest",
        "refers_to": "warc-refers-to",
    }

    def read_file(file: dict) -> Iterator[dict]:
        with open_file(file["path"], unpack=True) as stream:
            for fields, block in read_warc(stream):
                expected_digest = fields.get("warc-block-digest", "")
                if re.fullmatch(
                    "sha1:[A-Z2-7]{32}", expected_digest
                ) and expected_digest != labelled_digest(block):
                    raise ValueError(
                        f"{file['path']}: {fields['warc-record-id']} is damaged"
                    )
                is_http = fields.get("content-type", "").startswith("application/http")
                head, payload = split_http(block) if is_http else (b"", block)
                row = {
                    column: fields.get(name)
                    for column, name in column_to_header.items()
                }
                yield file | row | {
                    "http_head": head.decode("latin-1"),
                    "payload": payload,
                }

    files, num_partitions = _distinct_paths(files)
    string_fields = ", ".join(
        f"{name} string" for name in ("path", *column_to_header, "http_head")
    )
    return flat_map(
        files.repartition(num_partitions), read_file, f"{string_fields}, payload binary"
    )


def _distinct_paths(files: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct non-null paths and a partition count for about one file per task."""
    paths, metrics = materialize_with_metrics(
        files.select("path").dropna().distinct(), n=F.count("*")
    )
    return paths, min(max(metrics["n"], 1), _MAX_TASKS)


def _read_arc_records(path: str, counts: Counter) -> Iterator[ArcRecord]:
    """Yield an ARC file's records, then store its skipped and broken byte totals in `counts`."""
    if path.endswith(".gz"):
        file_system, location = locate(path)
        with io.BufferedReader(
            file_system.open_input_file(location), _BUFFER_BYTES
        ) as compressed:
            reader = ValidMemberReader(compressed)
            counts["skipped_bytes"] = yield from read_arc(
                io.BufferedReader(reader, _BUFFER_BYTES)
            )
        counts["broken_bytes"] = reader.broken_bytes
    else:
        with open_file(path, unpack=True) as stream:
            counts["skipped_bytes"] = yield from read_arc(stream)


def _index_captures(files: DataFrame, min_bytes: int) -> DataFrame:
    """Index the HTTP responses that are complete and large enough to be worth deduplicating."""

    def index_file(file: dict) -> Iterator[dict]:
        for record in _read_arc_records(file["path"], Counter()):
            head, payload = split_http(record.block)
            if head and len(payload) >= min_bytes and not record.is_truncated:
                yield file | {
                    "offset": record.offset,
                    "record_id": _record_id(file["path"], record),
                    "url": _percent_encode(record.fields["url"], _UNSAFE_IN_URI),
                    "date": record.date or UNKNOWN_DATE,
                    "http_head": head.decode("latin-1"),
                    # Use SHA-256 because SHA-1 is vulnerable to collision attacks.
                    "content": hashlib.sha256(payload).digest(),
                }

    string_fields = ", ".join(
        f"{name} string" for name in ("path", "record_id", "url", "date", "http_head")
    )
    return flat_map(files, index_file, f"{string_fields}, offset long, content binary")


def _plan_revisits(captures: DataFrame, precedence: Column) -> DataFrame:
    """Return each file's `revisits`: the `offset` of each duplicate record and its `original`."""
    original = F.min(
        F.struct(precedence.alias("precedence"), "record_id", "url", "date")
    )
    payloads = captures.groupBy("content").agg(
        original.alias("original"), F.count("*").alias("n")
    )
    duplicates = captures.join(materialize(payloads.filter("n > 1")), "content")
    revisits_by_path = duplicates.filter("record_id != original.record_id").groupBy(
        "path"
    )
    return revisits_by_path.agg(
        F.collect_list(F.struct("offset", "original")).alias("revisits")
    )


def _to_warc_record(
    source: str, record: ArcRecord, original: dict | None
) -> tuple[dict, bytes]:
    """Convert an ARC record to WARC header fields and a content block."""
    fields = {
        "WARC-Record-ID": _record_id(source, record),
        "WARC-Date": record.date or UNKNOWN_DATE,
    }
    block = record.block
    if record.is_description:
        fields |= {"WARC-Type": "warcinfo", "Content-Type": "application/warc-fields"}
        block = (
            f"format: WARC File Format 1.1\r\narc-version: {record.version}\r\n"
            f"arc-file: {_percent_encode(record.fields['url'])}\r\narc-description: {_percent_encode(block)}\r\n"
        ).encode()
    else:
        head, payload = split_http(block)
        url = record.fields["url"]
        address = record.fields["address"]
        declared_type = (
            _percent_encode(record.fields["content_type"]) or "application/octet-stream"
        )
        fields |= {
            "WARC-Type": "response" if head or url.startswith(b"dns:") else "resource",
            "WARC-Target-URI": _percent_encode(url, _UNSAFE_IN_URI),
            "WARC-IP-Address": (
                None if address in (b"-", b"0.0.0.0") else _percent_encode(address)
            ),
            "WARC-Payload-Digest": labelled_digest(payload),
            "WARC-Truncated": "unspecified" if record.is_truncated else None,
            "Content-Type": HTTP_RESPONSE if head else declared_type,
        }
        if original:
            block = head
            fields |= {
                "WARC-Type": "revisit",
                "WARC-Profile": REVISIT_PROFILE,
                "WARC-Refers-To": original["record_id"],
                "WARC-Refers-To-Target-URI": original["url"],
                "WARC-Refers-To-Date": original["date"],
            }
    return fields | {"WARC-Block-Digest": labelled_digest(block)}, block


def _record_id(source: str, record: ArcRecord) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source}#{record.offset}').urn}>"


def _percent_encode(value: bytes, unsafe_pattern: re.Pattern = _UNSAFE_IN_FIELD) -> str:
    return unsafe_pattern.sub(
        lambda match: quote_from_bytes(match[0]).encode(), value
    ).decode()
