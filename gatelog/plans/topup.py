"""Reprocess a run date to pick up late-arriving files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelog.functions.measures import row_count, sum_columns, total
from gatelog.functions.paths import PROCESSED_SUFFIX
from gatelog.operators.enrich import raw_file_path
from gatelog.operators.lookup import join_lookup
from gatelog.plans.daily_run import DailyJob, archived_deliveries, delivery_dates
from gatelog.plans.lake import Lake
from gatelog.schema import BYTE_COLUMNS, FILE_KEY, RUN_KEY
from gatelog.session import materialize, new_work_folder
from gatelog.sinks.table import ROWS_PER_FILE
from gatelog.sources.deliveries import filter_existing_files
from gatelog.sources.raw_zone import read_landed_parts
from gatelog.sources.registry import proxy_source
from gatelog.sources.sites import read_sites
from gatelog.sources.specs import RollupSpec
from gatelog.sources.tables import read_table


def proxy_topup_run(
    spark: SparkSession,
    tables_dir: str,
    by_device: bool = True,
    spec: RollupSpec | None = None,
) -> DataFrame:
    """Ingest each day in two deliveries, mark files processed, and return per-file line counts."""
    lines = read_table(spark, tables_dir, "proxy_lines")
    sites = [site for site in read_sites(spark, tables_dir) if site.layout]
    lake = Lake(spark, new_work_folder(spark, "top-up"))
    run_dates = delivery_dates(lines)

    def ingest_delivery(delivery: DataFrame) -> DataFrame:
        DailyJob(
            archived_deliveries(delivery, sites, f"{lake.root}/delivered"),
            sites,
            proxy_source(sites, by_device),
            read_table(spark, tables_dir, "proxy_users"),
            lake,
            mark_files=True,
            rows_per_file=spec.rows_per_file if spec else ROWS_PER_FILE,
        ).catch_up(run_dates)
        return materialize(_get_processed_files(lake))

    initial_files, final_files = map(ingest_delivery, _split_into_two_deliveries(lines))
    first_delivery = initial_files.select(
        *FILE_KEY, "landing", F.lit(1).alias("last_delivery")
    )
    files = final_files.join(first_delivery, [*FILE_KEY, "landing"], "left").fillna(
        {"last_delivery": 2}
    )
    return with_line_status_counts(
        files.select(*FILE_KEY, "last_delivery", "marked_path", "line_count"), lake
    )


def with_line_status_counts(files: DataFrame, lake: Lake) -> DataFrame:
    """Add per-file `rejected`, `undated` and `loaded` counts, plus byte totals of loaded lines."""
    rejected_lines = lake.quarantine.read().filter("reason != 'bad_time'")
    has_timestamp = F.isnotnull("datetime")
    record_stats = lake.log.read().groupBy(*RUN_KEY, "file_path")
    record_stats = record_stats.agg(
        F.count_if(~has_timestamp).alias("undated"),
        F.count_if(has_timestamp).alias("loaded"),
        *(
            total(F.when(has_timestamp, F.col(name))).alias(name)
            for name in BYTE_COLUMNS
        ),
    )
    metric_columns = ["rejected", "undated", "loaded", *BYTE_COLUMNS]
    return (
        files.withColumn("file_path", raw_file_path(lake.source))
        .join(
            rejected_lines.groupBy(*FILE_KEY).agg(row_count("rejected")),
            list(FILE_KEY),
            "left",
        )
        .join(record_stats, [*RUN_KEY, "file_path"], "left")
        .fillna(0, metric_columns)
        .select(*files.columns, *metric_columns)
    )


def _split_into_two_deliveries(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lines up to each run's `line_id` midpoint, and the full files extending past it."""
    midpoint = (F.min("line_id").cast("decimal(20)") + F.max("line_id")) / 2
    run_midpoints = materialize(lines.groupBy(*RUN_KEY).agg(midpoint.alias("middle")))
    joined = join_lookup(lines, run_midpoints, RUN_KEY)
    incomplete_files = materialize(
        joined.filter("line_id > middle").select(*FILE_KEY).distinct()
    )
    return joined.filter("line_id <= middle"), join_lookup(
        lines, incomplete_files, FILE_KEY, "left_semi"
    )


def _get_processed_files(lake: Lake) -> DataFrame:
    parts = filter_existing_files(
        read_landed_parts(lake.raw).drop("blocks"), PROCESSED_SUFFIX
    )
    marked_path = F.concat("rel_path", F.lit(PROCESSED_SUFFIX)).alias("marked_path")
    return parts.groupBy(*FILE_KEY, "landing", marked_path).agg(
        *sum_columns("line_count")
    )
