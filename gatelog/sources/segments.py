"""Parse saved responses from the rollup store's catalog and find the days their segments cover."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelog.functions.text import number
from gatelog.functions.times import parse_catalog_time
from gatelog.operators.columns import with_column_once
from gatelog.sources.tables import read_text_table

logger = logging.getLogger(__name__)

_BODY_TYPE = "map<string, map<string, map<string, variant>>>"
_END_OF_BODY_SENTINEL = "end of body"


def segments_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten the catalog's nested JSON responses into one row per dump and segment."""
    dumps = read_text_table(spark, tables_dir, "segment_dumps")
    error_summary = (
        find_invalid_dumps(dumps).groupBy("fault").agg(F.count("*"), F.max("dump_id"))
    )
    for reason, count, latest_id in error_summary.collect():
        logger.warning(
            "%d %s catalog dumps, the latest being %d", count, reason, latest_id
        )
    return flatten_dumps(dumps)


def find_invalid_dumps(dumps: DataFrame) -> DataFrame:
    """Return dumps whose `fault` is `failed` (HTTP error) or `unreadable` (malformed body)."""
    return _parse_bodies(dumps).filter(F.isnotnull("fault")).drop("body")


def flatten_dumps(dumps: DataFrame) -> DataFrame:
    """Explode valid dumps into one row per segment; missing or unparseable metadata is null."""
    valid_dumps = _parse_bodies(dumps).filter(F.isnull("fault"))
    intervals = valid_dumps.select(
        "*", F.explode("body").alias("interval_key", "members")
    )
    segments = intervals.select(
        "*", F.explode("members").alias("segment_id", "segment")
    )
    bounds = F.split(_metadata("interval"), "/", 2)
    return segments.select(
        "dump_id",
        "interval_key",
        "segment_id",
        "data_source",
        parse_catalog_time(F.get(bounds, 0)).alias("interval_start"),
        parse_catalog_time(F.get(bounds, 1)).alias("interval_end"),
        _metadata("version").alias("segment_version"),
        number(_metadata("size")).alias("size_bytes"),
        _metadata("shardSpec.type").alias("shard_type"),
    )


def read_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the segments from the saved catalog dumps."""
    return flatten_dumps(read_text_table(spark, tables_dir, "segment_dumps"))


def with_covering_segment(days: DataFrame, segments: DataFrame) -> DataFrame:
    """Add `has_segment` and the earliest overlapping interval to distinct `days`.

    `days` has `data_source` and `event_date`. Segments are exploded into one row per month they
    span, which turns the range join into an equi-join.
    """
    first_month = F.trunc("interval_start", "month")
    last_month = F.trunc("interval_end", "month")
    intervals = segments.select(
        F.col("data_source").alias("span_source"), "interval_start", "interval_end"
    ).distinct()
    intervals = intervals.filter(first_month <= last_month).withColumn(
        "span_month",
        F.explode(F.sequence(first_month, last_month, F.expr("INTERVAL 1 MONTH"))),
    )
    join_condition = (
        (F.col("span_source") == F.col("data_source"))
        & (F.col("span_month") == F.trunc("event_date", "month"))
        & (F.col("interval_start") < F.date_add("event_date", 1).cast("timestamp"))
        & (F.col("interval_end") > F.col("event_date").cast("timestamp"))
    )
    earliest = F.min(F.struct("interval_start", "interval_end")).alias("span")
    coverage = (
        days.join(intervals, join_condition, "left").groupBy(days.columns).agg(earliest)
    )
    has_segment = F.isnotnull("span.interval_start").alias("has_segment")
    return coverage.select(*days.columns, has_segment, "span.*")


def get_indexed_days(
    df: DataFrame, segments: DataFrame, data_source: str = "proxy"
) -> DataFrame:
    """Return the distinct event dates in `df` that overlap a segment of `data_source`."""
    days = (
        df.select("event_date").distinct().withColumn("data_source", F.lit(data_source))
    )
    return (
        with_covering_segment(days, segments).filter("has_segment").select("event_date")
    )


def _parse_bodies(dumps: DataFrame) -> DataFrame:
    # Spark stops parsing at the end of the first JSON value. Wrapping the body in an array that
    # ends with a sentinel turns any trailing content into an error.
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), "body_json", F.lit(f',"{_END_OF_BODY_SENTINEL}"]'))
    )
    has_sentinel = (
        F.try_variant_get("wrapped", "$[1]", "string") == _END_OF_BODY_SENTINEL
    )
    body = F.when(has_sentinel, F.try_variant_get("wrapped", "$[0]", _BODY_TYPE))
    all_objects = F.forall(
        F.map_values("body"),
        lambda segments: F.forall(F.map_values(segments), F.isnotnull),
    )
    reject_reason = F.when(F.col("http_status") != 200, "failed")
    reject_reason = reject_reason.when(~all_objects.eqNullSafe(True), "unreadable")
    parsed = with_column_once(dumps.withColumn("wrapped", wrapped), "body", body)
    return parsed.withColumn("fault", reject_reason).drop("wrapped")


def _metadata(field_path: str) -> Column:
    metadata = F.try_element_at("segment", F.lit("metadata"))
    return F.try_variant_get(metadata, f"$.{field_path}", "string")
