"""Landing: copy delivered files into the raw zone byte for byte and verify their checksums."""

import codecs
import hashlib
import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelog.files import open_file, replacing_file
from gatelog.functions.paths import escape_name
from gatelog.operators.tasks import flat_map, spread
from gatelog.plans.lake import Lake
from gatelog.schema import FILE_KEY, RUN_KEY, schema_of
from gatelog.session import new_work_folder
from gatelog.sinks.zone import Run, TextZone, run_subfolder
from gatelog.sources.deliveries import DELIVERED_COLUMNS, restore_files
from gatelog.sources.raw_zone import LANDING_PREFIX, METADATA_SUFFIX, read_landed_parts
from gatelog.sources.sites import is_pending, read_sites
from gatelog.sources.tables import read_table
from gatelog.sources.text_files import CHUNK_BYTES, iter_line_chunks
from gatelog.sources.tsv import replace_line_breaks

_MAX_NAME_LENGTH = 100


class LandingError(RuntimeError):
    """Raised when a landed file differs from the delivered file."""


def raw_landing_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land all pending proxy files and return the line count, size and SHA-256 of each copy."""
    lines = read_table(spark, tables_dir, "proxy_lines")
    pending = lines.filter(is_pending(read_sites(spark, tables_dir)))
    pending = pending.withColumn("raw_line", replace_line_breaks(F.col("raw_line")))
    lake = Lake(spark, new_work_folder(spark, "landing"))
    files = restore_files(pending, f"{lake.root}/delivered")
    return verify_landing(lake.raw, land(files, lake.raw, replace_runs=True))


def land(
    files: DataFrame,
    zone: TextZone,
    replace_runs: bool = False,
    block_bytes: int = CHUNK_BYTES,
) -> list[Run]:
    """Copy delivered files into the raw zone and return the runs they belong to.

    Each file supersedes its previous copy or, with `replace_runs`, all existing files in its run.
    Tasks stream the files, decompressing as needed, and verify each copy's SHA-256 against its
    source. Output is published only if all tasks succeed.
    """
    zone.finish_swap()
    swap, area = zone.swap(), zone.area
    staging = swap.staging.root

    def copy_file(file: dict) -> list[dict]:
        folder = run_subfolder(area, Run(file["run_date"], file["site"]))
        _copy_with_metadata(file, f"{staging}/{folder}/{LANDING_PREFIX}1", block_bytes)
        return [file]

    copied = flat_map(
        spread(files.select(*DELIVERED_COLUMNS)), copy_file, schema_of(RUN_KEY)
    )
    runs = sorted(Run(*row) for row in copied.distinct().collect())
    targets = {}
    for folder in map(zone.subfolder, runs):
        prefix = f"{folder}/{LANDING_PREFIX}"
        existing_paths = [] if replace_runs else zone.folder.glob(f"{prefix}*")
        if existing_paths:
            next_number = 1 + max(
                int(path.removeprefix(prefix)) for path in existing_paths
            )
            targets[f"{prefix}{next_number}"] = f"{prefix}1"
        else:
            targets[folder] = folder
    swap.publish(targets)
    return runs


def land_new_files(files: DataFrame, zone: TextZone, runs: Iterable[Run]) -> list[Run]:
    """Land the files of the given runs, skipping those already in the zone."""
    return land(
        files.join(read_landed_parts(zone, runs), list(FILE_KEY), "left_anti"), zone
    )


def find_changed_deliveries(
    files: DataFrame, zone: TextZone
) -> dict[Run, LandingError]:
    """Return an error for each run with delivered files whose size changed after landing."""
    landed = read_landed_parts(zone).selectExpr(
        *FILE_KEY, "source_bytes AS landed_bytes"
    )
    changed = files.join(landed, list(FILE_KEY)).filter("source_bytes != landed_bytes")
    changes_by_run = changed.groupBy(*Run._fields).agg(F.count("*"), F.min("rel_path"))
    return {
        Run(*run): LandingError(
            f"{count} file(s) changed after landing, the first being {name}"
        )
        for *run, count, name in changes_by_run.collect()
    }


def verify_landing(zone: TextZone, runs: Iterable[Run]) -> DataFrame:
    """Read back each landed file and return its `line_count`, `size_bytes` and `sha256`.

    A checksum mismatch fails the job. Partial SHA-256 digests cannot be combined, so a single task
    streams all parts of a file in constant memory.
    """

    def verify_file(file: dict) -> list[dict]:
        num_lines, size, digest = 0, 0, hashlib.sha256()
        for part in file["parts"]:
            part_digest = hashlib.sha256()
            with open_file(part["path"]) as stream:
                for chunk in iter_line_chunks(stream):
                    num_lines, size = num_lines + _count_lines(chunk), size + len(chunk)
                    part_digest.update(chunk)
                    digest.update(chunk)
            if part_digest.hexdigest() != part["sha256"]:
                raise _make_copy_error(file)
        return [
            file
            | {
                "line_count": num_lines,
                "size_bytes": size,
                "sha256": digest.hexdigest(),
            }
        ]

    sorted_parts = F.sort_array(F.collect_list(F.struct("part", "path", "sha256")))
    files = (
        read_landed_parts(zone, runs)
        .groupBy(*FILE_KEY)
        .agg(sorted_parts.alias("parts"))
    )
    columns = (*FILE_KEY, "line_count", "size_bytes", "sha256")
    return flat_map(spread(files), verify_file, schema_of(columns))


def _copy_with_metadata(file: dict, folder: str, block_bytes: int) -> None:
    name = escape_name(file["rel_path"].rpartition("/")[2])[:_MAX_NAME_LENGTH]
    hash_suffix = hashlib.sha256(
        f"{file['part']} {file['rel_path']}".encode()
    ).hexdigest()[:32]
    target = f"{folder}/{name}-{hash_suffix}"

    num_lines = 0
    size = 0
    blocks = []
    digest = hashlib.sha256()
    with open_file(file["source"], unpack=True) as source, replacing_file(
        target
    ) as output:
        for chunk in iter_line_chunks(source, block_bytes):
            # Device files may start with a byte order mark; in archived lines it counts as data.
            has_bom = (
                not size and file["part"] is None and chunk.startswith(codecs.BOM_UTF8)
            )
            offset = len(codecs.BOM_UTF8) if has_bom else size
            size += output.write(chunk)
            blocks.append(
                {"offset": offset, "length": size - offset, "lines_before": num_lines}
            )
            num_lines += _count_lines(chunk)
            digest.update(chunk)
    with open_file(target) as written:
        if hashlib.file_digest(written, "sha256").digest() != digest.digest():
            raise _make_copy_error(file)

    metadata = {
        "line_count": num_lines,
        "size_bytes": size,
        "sha256": digest.hexdigest(),
        "blocks": blocks,
    }
    with replacing_file(target + METADATA_SUFFIX) as metadata_file:
        metadata_file.write(json.dumps(file | metadata, default=str).encode())


def _count_lines(chunk: bytes) -> int:
    return chunk.count(b"\n") + (not chunk.endswith(b"\n"))


def _make_copy_error(file: dict) -> LandingError:
    return LandingError(
        "bad copy of {rel_path} from {site} on {run_date}".format_map(file)
    )
