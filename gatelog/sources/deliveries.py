"""Raw log files delivered by sites under `SITE/rawdata/yyyy/MM/dd`.

Each file is represented by a row with its key, full `source` path and `source_bytes`. A file
restored from archived lines may have several such rows, ordered by `part`.
"""

import uuid
from collections.abc import Iterator, Sequence
from datetime import date
from itertools import chain, groupby, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from gatelog.files import Folder, file_size, locate, replacing_file
from gatelog.functions.paths import PROCESSED_SUFFIX
from gatelog.operators.tasks import flat_map, spread
from gatelog.schema import FILE_KEY, schema_of
from gatelog.session import materialize
from gatelog.sinks.zone import Run
from gatelog.sources.sites import Site, is_pending
from gatelog.sources.text_files import join_lines, list_files

DELIVERED_COLUMNS = (*FILE_KEY, "part", "source", "source_bytes")


def find_pending_files(
    spark: SparkSession, path: str, sites: Sequence[Site], run_dates: Sequence[date]
) -> DataFrame:
    """List the files awaiting ingestion for the given sites and run dates."""
    root = Folder(spark, path).root
    runs = [Run(run_date, site.name) for run_date in run_dates for site in sites]
    folders = {
        run: f"{root}/{run.site}/rawdata/{run.run_date:%Y/%m/%d}" for run in runs
    }
    pending = list_files(spark, folders).where(is_pending(sites))
    return pending.selectExpr(
        *FILE_KEY,
        "bigint(NULL) AS part",
        "path AS source",
        "size_bytes AS source_bytes",
    )


def restore_files(lines: DataFrame, path: str) -> DataFrame:
    """Restore archived lines to files under `path`. Null lines are written as empty lines.

    Range partitioning splits a large file across tasks, each of which writes one part. Part names
    use a hash of the file key, since an archived path may be invalid or unsafe.
    """
    folder = Folder(lines.sparkSession, path).root
    schema = schema_of(DELIVERED_COLUMNS)

    def split_by_file(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        end_offsets = pc.run_end_encode(batch["file"]).run_ends.to_pylist()
        return (batch[start:end] for start, end in pairwise([0, *end_offsets]))

    def write_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        chunks = chain.from_iterable(map(split_by_file, batches))
        for file_hash, file_chunks in groupby(
            chunks, lambda chunk: chunk["file"][0].as_py()
        ):
            first_chunk = next(file_chunks)
            [part] = first_chunk.drop_columns("text")[:1].to_pylist()
            source = f"{folder}/{file_hash}-{part['part']}.log"
            with replacing_file(source) as output:
                for chunk in chain([first_chunk], file_chunks):
                    output.write(join_lines(chunk["text"].to_pylist()))
                parts.append(part | {"source": source, "source_bytes": output.tell()})
        yield pa.RecordBatch.from_pylist(parts, to_arrow_schema(schema))

    sort_columns = (*FILE_KEY, "line_id")
    sorted_lines = lines.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    encoded_lines = sorted_lines.select(
        *FILE_KEY,
        F.md5(F.to_json(F.struct(*FILE_KEY))).alias("file"),
        F.col("line_id").alias("part"),
        F.coalesce("raw_line", F.lit("")).cast("binary").alias("text"),
    )
    return materialize(encoded_lines.mapInArrow(write_parts, schema))


def filter_existing_files(files: DataFrame, suffix: str = "") -> DataFrame:
    """Keep the files that exist at their `source` path with `suffix` appended."""

    def keep_if_exists(file: dict) -> list[dict]:
        return [] if file_size(file["source"] + suffix) is None else [file]

    return flat_map(files, keep_if_exists, files.schema)


def mark_processed(files: DataFrame) -> int:
    """Append `PROCESSED_SUFFIX` to the names of delivered files and return the number renamed.

    Files that are missing or have changed size are skipped. If the target name is already taken,
    the existing file is preserved under a hidden name.
    """

    def rename(file: dict) -> Iterator[dict]:
        if file_size(file["source"]) == file["source_bytes"]:
            file_system, source = locate(file["source"])
            target = source + PROCESSED_SUFFIX
            if file_system.get_file_info(target).is_file:
                folder = source.rpartition("/")[0]
                file_system.move(
                    target, f"{folder}/.earlier-{uuid.uuid4().hex}{PROCESSED_SUFFIX}"
                )
            file_system.move(source, target)
            yield file

    return flat_map(
        spread(files.select("source", "source_bytes")), rename, "source string"
    ).count()
