"""Data quality checks for site deliveries and their progress through the pipeline stages."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatelog.functions.measures import row_count, total
from gatelog.operators.lookup import join_lookup
from gatelog.operators.timeline import Timeline
from gatelog.schema import FILE_KEY
from gatelog.session import materialize, new_work_folder
from gatelog.sinks.table import write_table
from gatelog.sources.listing import (
    DELIVERED,
    ENRICHED,
    RAW,
    SOURCE_RUN_KEY,
    STAGES,
    is_at_stage,
    read_listing,
)
from gatelog.sources.sites import read_sites
from gatelog.sources.tables import read_table

_LINE_ID_BUCKET_BITS = 20

# Digests are stored as arrays of words, each holding as many hex digits as fit in a bigint.
_DIGEST_WORDS = 4
_HEX_DIGITS_PER_WORD = 15


def stage_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write file, byte and line counts for each run and stage, partitioned by run date."""
    files = read_listing(spark, tables_dir).groupBy(
        *SOURCE_RUN_KEY, "stage", "rel_path"
    )
    files = files.agg(
        F.max("size_bytes").alias("size"), F.max("line_count").alias("lines")
    )
    runs = files.groupBy(*SOURCE_RUN_KEY).agg(
        F.array(*map(_stage_totals, STAGES)).alias("stages")
    )
    metrics = runs.select(*SOURCE_RUN_KEY, F.inline("stages"))
    return write_table(metrics, new_work_folder(spark, "stage-metrics"), "run_date")


def _stage_totals(stage: str) -> Column:
    in_stage = is_at_stage(stage)
    return F.struct(
        F.lit(stage).alias("stage"),
        F.count_if(in_stage).alias("file_count"),
        total(F.when(in_stage, F.col("size"))).alias("total_bytes"),
        total(F.when(in_stage, F.col("lines"))).alias("total_lines"),
        F.count_if(in_stage & F.isnull("lines")).alias("uncounted_files"),
    )


def missing_site_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each site's daily run status and the number of days since its last enriched run."""
    listing = read_listing(spark, tables_dir, "proxy")
    status = (
        F.when(F.bool_or(is_at_stage(ENRICHED)), "enriched")
        .when(F.bool_or(is_at_stage(RAW)), "not_enriched")
        .when(F.bool_or(is_at_stage(DELIVERED)), "not_landed")
    )
    runs = listing.groupBy("site", "run_date").agg(status.alias("run_status"))

    site_names = F.lit([site.name for site in read_sites(spark, tables_dir)]).cast(
        "array<string>"
    )
    expected_runs = (
        listing.agg(
            F.min("run_date").alias("first_day"), F.max("run_date").alias("last_day")
        )
        .withColumn("run_date", F.explode(F.sequence("first_day", "last_day")))
        .withColumn("site", F.explode(site_names))
    )
    site_window = Window.partitionBy("site").orderBy("run_date")
    last_enriched_date = F.max(
        F.when(F.col("run_status") == "enriched", F.col("run_date"))
    ).over(site_window)
    days_behind = F.datediff(
        "run_date", F.coalesce(last_enriched_date, F.date_sub("first_day", 1))
    )
    return (
        expected_runs.join(runs, ["site", "run_date"], "left")
        .fillna({"run_status": "no_input"})
        .select("site", "run_date", "run_status", days_behind.alias("days_behind"))
    )


def resent_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find raw files that duplicate a site's earlier delivery, regardless of name or run date."""
    return find_duplicate_files(read_table(spark, tables_dir, "proxy_lines"))


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Return files with the same lines, in the same order, as an earlier file from the same site.

    An order-independent checksum rules out nearly all files without shuffling their lines. Only
    the remaining candidates have their lines numbered and are compared by a 240-bit digest.
    """
    lines = lines.fillna({"raw_line": ""})
    checksum = F.sum(F.xxhash64("raw_line").cast("decimal(20,0)")).alias("digest")
    files = materialize(lines.groupBy(*FILE_KEY).agg(checksum))
    duplicate_checksums = (
        files.groupBy("site", "digest").count().filter("count > 1").drop("count")
    )
    candidates = join_lookup(
        files, duplicate_checksums, duplicate_checksums.columns, "left_semi"
    ).select(*FILE_KEY)

    files = materialize(
        _compute_ordered_digests(join_lookup(lines, candidates, FILE_KEY, "left_semi"))
    )
    first_file = F.min(F.struct("run_date", "rel_path"))
    originals = files.groupBy("site", "digest").agg(
        first_file["run_date"].alias("original_run_date"),
        first_file["rel_path"].alias("original_rel_path"),
    )
    return (
        join_lookup(files, originals, ["site", "digest"])
        .filter("run_date != original_run_date OR rel_path != original_rel_path")
        .select(*FILE_KEY, "line_count", "original_run_date", "original_rel_path")
    )


def _compute_ordered_digests(lines: DataFrame) -> DataFrame:
    """Compute `line_count` and an order-sensitive `digest` for each file.

    The digest is the XOR of per-line SHA-256 hashes that include the line's position.
    """
    hashed = lines.select(*FILE_KEY, "line_id", F.sha2("raw_line", 256).alias("hash"))
    timeline = Timeline(
        FILE_KEY, ["line_id"], F.shiftright("line_id", _LINE_ID_BUCKET_BITS)
    )
    numbered = timeline.with_running_total(hashed, "position", F.lit(1))
    positional_hashes = numbered.withColumn(
        "hash", F.sha2(F.concat_ws(":", "position", "hash"), 256)
    )
    words = (
        F.substring("hash", 1 + i * _HEX_DIGITS_PER_WORD, _HEX_DIGITS_PER_WORD)
        for i in range(_DIGEST_WORDS)
    )
    digest = F.array(
        *(F.bit_xor(F.conv(word, 16, 10).cast("bigint")) for word in words)
    )
    return positional_hashes.groupBy(*FILE_KEY).agg(
        row_count("line_count"), digest.alias("digest")
    )
