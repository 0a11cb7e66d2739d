"""Export the enriched log to downstream systems as TSV files or JSON messages."""

import shutil
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelog.files import open_file, replacing_file
from gatelog.functions.times import RUN_FOLDER_FORMAT, format_folder_date
from gatelog.operators.tasks import flat_map, spread
from gatelog.plans.lake import Lake
from gatelog.schema import ENRICHED_COLUMNS, RUN_KEY
from gatelog.session import new_work_folder
from gatelog.sinks.topic import Topic, encode_messages
from gatelog.sinks.zone import Run, TextZone, run_subfolder
from gatelog.sources.tables import read_enriched_log
from gatelog.sources.text_files import list_files, read_blocks
from gatelog.sources.tsv import tsv_line


def enriched_tsv_export(
    spark: SparkSession, tables_dir: str, output_files: int | None = None
) -> DataFrame:
    """Write the enriched log as date-partitioned TSV, then read back and return the lines."""
    zone = Lake(spark, new_work_folder(spark, "export")).enriched
    runs = write_tsv(
        read_enriched_log(spark, tables_dir), zone, output_files=output_files
    )
    run_folder = F.date_format("run_date", RUN_FOLDER_FORMAT)
    date_folder = F.substring_index("rel_path", "/", 1)
    folder = F.concat_ws("/", "site", F.lit(zone.area), run_folder, date_folder)
    files = list_files(spark, zone.runs(runs)).withColumn("folder", folder)
    blocks = files.selectExpr(
        "folder", "path", "0 offset", "size_bytes length", "0 lines_before"
    )
    uuid = F.split_part(
        "raw_line", F.lit("\t"), F.lit(ENRICHED_COLUMNS.index("uuid") + 1)
    )
    lines = read_blocks(blocks).select(uuid.alias("uuid"), "folder", "raw_line")
    return lines.withColumnRenamed("raw_line", "tsv_line")


def topic_publish(
    spark: SparkSession, tables_dir: str, topic: Topic | None = None
) -> DataFrame:
    """Publish each enriched row as a JSON message and return the topic's contents."""
    topic = topic or Topic(folder=new_work_folder(spark, "topic"))
    topic.publish(encode_messages(read_enriched_log(spark, tables_dir)))
    return topic.read(spark).select(
        F.col("key").alias("uuid"),
        F.get_json_object("value", "$.site").alias("site"),
        F.col("value").alias("payload"),
        F.array_size(F.json_object_keys("value")).alias("member_count"),
    )


def write_tsv(
    df: DataFrame,
    zone: TextZone,
    columns: Sequence[str] = ENRICHED_COLUMNS,
    output_files: int | None = None,
    scope: Iterable[Run] = (),
) -> list[Run]:
    """Write `df` to `zone` as TSV, overwriting the runs it contains, and return those runs.

    If `output_files` is set, rows are range-partitioned evenly across that many tasks. Each task
    writes one file, plus one for each folder boundary its range crosses. Otherwise, Spark
    rebalances by size, splitting large partitions and coalescing small ones.
    """
    lines = df.select(
        *RUN_KEY,
        format_folder_date("datetime").alias("date"),
        tsv_line(columns).alias("value"),
    )
    if output_files:
        lines = lines.repartitionByRange(
            output_files, *RUN_KEY, "date", F.hash("value")
        )
    else:
        lines = lines.hint("rebalance", *RUN_KEY, "date")
    return zone.replace(lines, ["date"], scope=scope)


def copy_runs(zone: TextZone, target: TextZone, runs: Sequence[Run]) -> None:
    """Overwrite `runs` in `target` with their files from `zone`, flattening the date folders."""
    swap, area = target.swap(), target.area
    staging = swap.staging.root

    def copy_file(file: dict) -> list[dict]:
        folder = run_subfolder(area, Run(file["run_date"], file["site"]))
        path = f"{staging}/{folder}/{file['rel_path'].removeprefix('date=').replace('/', '-')}"
        with open_file(file["path"]) as source, replacing_file(path) as output:
            shutil.copyfileobj(source, output)
        return [{"folder": folder}]

    copied = flat_map(
        spread(list_files(zone.spark, zone.runs(runs))), copy_file, "folder string"
    )
    staged_folders = {row.folder: row.folder for row in copied.distinct().collect()}
    swap.publish(dict.fromkeys(map(target.subfolder, runs)) | staged_folders)
