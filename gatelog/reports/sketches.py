"""Reports that shuffle bounded-size sketches instead of raw values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatelog.functions.measures import row_count, sum_columns
from gatelog.functions.text import number
from gatelog.operators.lookup import join_lookup
from gatelog.operators.rollup import select_group_columns
from gatelog.schema import DIMENSIONS, ROLLUP_KEY
from gatelog.session import materialize, new_work_folder
from gatelog.sinks.table import write_table
from gatelog.sources.tables import read_enriched_log

# 2^15 HyperLogLog registers: at most 32 KB, with a standard error of 0.6%.
HLL_BITS = 15
# A KLL sketch of this size has a worst-case rank error of about 0.15%.
KLL_SIZE = 2048
QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
PAGE_BUCKETS = 1 << 14


def approx_distinct_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate distinct users and hosts daily and weekly per site, and weekly across all sites."""
    sketches = build_daily_sketches(read_enriched_log(spark, tables_dir, "datetime"))
    return estimate_distinct_counts(
        write_table(sketches, new_work_folder(spark, "sketches"), "event_date")
    )


def build_daily_sketches(log: DataFrame) -> DataFrame:
    """Build mergeable HLL sketches of users and hosts per site and day."""

    def build_sketch(col_name: str) -> Column:
        # Hash the values first: the sketch ignores empty strings, which are valid values here.
        return F.hll_sketch_agg(
            F.when(F.isnotnull(col_name), F.xxhash64(col_name)), HLL_BITS
        )

    return log.groupBy("site", "event_date").agg(
        row_count(),
        build_sketch("cs_username").alias("users"),
        build_sketch("cs_host").alias("hosts"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into estimates at the `site_day`, `site_week` and `all_week` grains."""
    site = F.col("site")
    day = F.col("event_date")
    week = F.trunc("event_date", "week")
    grains = F.stack(
        F.lit(3),
        *(F.lit("site_day"), site, day),
        *(F.lit("site_week"), site, week),
        *(F.lit("all_week"), F.lit(None), week),
    )
    group_cols = ("grain", "site", "period_start")
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
        for name in ("users", "hosts")
    )
    sketches_by_grain = sketches.select(
        grains.alias(*group_cols), "cnt", "users", "hosts"
    )
    return sketches_by_grain.groupBy(*group_cols).agg(*sum_columns("cnt"), *estimates)


def rollup_size_by_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the rollup's row count as its dimensions are dropped one after another.

    Dimensions are dropped in descending order of cardinality. A group key is the XOR of one hash
    per dimension, so each coarser grain costs one more XOR, and only sketches are shuffled.
    """
    dimension_values = select_group_columns(
        read_enriched_log(spark, tables_dir, "datetime"), "event_date"
    )
    hashed = dimension_values.selectExpr(
        *(f"xxhash64('{name}', {name}) AS {name}" for name in ROLLUP_KEY)
    )
    cardinalities = dict(_estimate_cardinalities(hashed, DIMENSIONS).collect())
    drop_order = sorted(
        DIMENSIONS, key=lambda d: (-cardinalities.get(DIMENSIONS.index(d), 0), d)
    )

    grouping_sets = (
        [*drop_order[num_dropped:], "event_date"]
        for num_dropped in range(len(ROLLUP_KEY))
    )
    row_estimates = _estimate_cardinalities(
        hashed, [" ^ ".join(columns) for columns in grouping_sets]
    )
    last_dropped = F.get(F.lit(drop_order), F.col("position") - 1)
    return row_estimates.select(
        F.col("position").alias("dimensions_dropped"),
        last_dropped.alias("last_dropped"),
        F.col("estimate").alias("approx_rows"),
    )


def _estimate_cardinalities(df: DataFrame, hash_exprs: Sequence[str]) -> DataFrame:
    """Return a cardinality `estimate` for each expression, keyed by its `position`."""
    exploded = df.selectExpr(
        f"posexplode(array({', '.join(hash_exprs)})) AS (position, hash)"
    )
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("hash", HLL_BITS)).alias(
        "estimate"
    )
    return exploded.groupBy("position").agg(estimate)


def approx_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate median and tail latency per proxy device and day."""
    requests = read_enriched_log(spark, tables_dir, "datetime").withColumn(
        "millis", number("time_taken")
    )
    sketches = (
        requests.filter("millis >= 0")
        .groupBy("site", "s_ip", "event_date")
        .agg(row_count(), F.kll_sketch_agg_bigint("millis", KLL_SIZE).alias("sketch"))
    )
    quantiles = {
        name: F.kll_sketch_get_quantile_bigint("sketch", F.lit(q))
        for name, q in QUANTILES.items()
    }
    return sketches.withColumns(quantiles).drop("sketch")


def heavy_hitter_urls(
    spark: SparkSession, tables_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the pages that account for at least `min_share` of their site's requests.

    The first pass counts requests in a fixed number of hash buckets per site. A page's count cannot
    exceed its bucket's, so the second pass counts only pages in buckets that meet the threshold.
    This avoids shuffling the long tail of rare pages, and the counts are exact.
    """
    page_key = ("site", "cs_host", "cs_uri_path")
    requests = read_enriched_log(spark, tables_dir, *page_key).select(
        *page_key, F.pmod(F.xxhash64(*page_key), F.lit(PAGE_BUCKETS)).alias("bucket")
    )
    meets_min_share = F.col("approx_cnt") / F.col("site_cnt") >= min_share
    bucket_counts = (
        requests.groupBy("site", "bucket")
        .agg(row_count("approx_cnt"))
        .withColumn("site_cnt", F.sum("approx_cnt").over(Window.partitionBy("site")))
    )
    candidate_buckets = materialize(
        bucket_counts.filter(meets_min_share).drop("approx_cnt")
    )
    return (
        join_lookup(requests, candidate_buckets, ["site", "bucket"], "inner")
        .groupBy(*page_key)
        .agg(row_count("approx_cnt"), F.max("site_cnt").alias("site_cnt"))
        .filter(meets_min_share)
    )
