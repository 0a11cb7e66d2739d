"""The raw zone: unchanged copies of the delivered files.

Each landing for a run goes into a new `landing-N` folder, and a file's latest landing supersedes
earlier ones. Every copy has a sidecar metadata file. It records the original path, so that any path
can be landed, and lists line-aligned blocks, so that tasks can read and number lines in parallel.
"""

import json
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatelog.files import open_file
from gatelog.functions.paths import input_path, without_scheme
from gatelog.operators.tasks import flat_map
from gatelog.schema import FILE_KEY, LINE_COLUMNS
from gatelog.sinks.zone import Run, TextZone
from gatelog.sources.text_files import walk_files, read_blocks, build_run_folders_df

LANDING_PREFIX = "landing-"
METADATA_SUFFIX = ".note.json"
FILES_PER_BATCH = 10_000

_METADATA_SCHEMA = """
    site string, run_date date, rel_path string, part bigint, source string, source_bytes bigint,
    line_count bigint, size_bytes bigint, sha256 string,
    blocks array<struct<offset bigint, length bigint, lines_before bigint>>
"""


def read_landed_parts(zone: TextZone, runs: Iterable[Run] | None = None) -> DataFrame:
    """Read part metadata for each file's latest landing, adding `path`, `landing`, `modified_at`."""

    def read_metadata(run: dict) -> Iterator[dict]:
        for name, info in walk_files(run["run_dir"]):
            if name.endswith(METADATA_SUFFIX):
                with open_file(f"{run['run_dir']}/{name}") as stream:
                    metadata = json.load(stream) | run
                landing = int(name.partition("/")[0].removeprefix(LANDING_PREFIX))
                path = f"{run['run_dir']}/{name.removesuffix(METADATA_SUFFIX)}"
                yield metadata | {
                    "path": path,
                    "landing": landing,
                    "modified_at": info.mtime,
                }

    schema = f"{_METADATA_SCHEMA}, run_dir string, path string, landing int, modified_at timestamp"
    parts = flat_map(
        build_run_folders_df(zone.spark, zone.runs(runs)), read_metadata, schema
    )
    latest_landing = F.max("landing").over(Window.partitionBy(*FILE_KEY))
    return (
        parts.withColumn("latest", latest_landing)
        .filter("landing = latest")
        .drop("latest")
    )


def read_raw_lines(zone: TextZone, runs: Iterable[Run]) -> DataFrame:
    """Read the landed lines of `runs`; `line_id` is the 1-based line number within each file."""
    last_line = F.sum("line_count").over(Window.partitionBy(*FILE_KEY).orderBy("part"))
    parts = read_landed_parts(zone, runs).withColumn(
        "earlier", last_line - F.col("line_count")
    )
    blocks = parts.select(*FILE_KEY, "path", "earlier", F.inline("blocks"))
    blocks = blocks.withColumn("lines_before", F.expr("lines_before + earlier")).drop(
        "earlier"
    )
    return read_blocks(blocks).select(*LINE_COLUMNS)


def stream_raw_lines(
    zone: TextZone, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the lines of whole files as they land, numbered as in `read_raw_lines`."""
    reader = zone.spark.readStream.schema(_METADATA_SCHEMA).option(
        "maxFilesPerTrigger", files_per_batch
    )
    area_glob = zone.folder.path(f"[^_]*/{zone.area}")
    parts = reader.json(
        area_glob, recursiveFileLookup=True, pathGlobFilter=f"*{METADATA_SUFFIX}"
    )
    uri_prefix = zone.folder.root.removesuffix(without_scheme(zone.folder.root))
    data_path = F.left(input_path(), F.length(input_path()) - len(METADATA_SUFFIX))
    path = F.concat(F.lit(uri_prefix), data_path).alias("path")
    return read_blocks(parts.select(*FILE_KEY, path, F.inline("blocks"))).select(
        *LINE_COLUMNS
    )
