"""Staff activity reports across the proxy log and the other security logs."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatelog.functions.measures import (
    all_not_null,
    row_count,
    first_and_last_seen,
    total,
)
from gatelog.operators.enrich import with_staff_ids
from gatelog.operators.lookup import join_lookup
from gatelog.schema import schema_of
from gatelog.session import materialize, new_work_folder
from gatelog.sinks.table import write_table
from gatelog.sources.other_logs import SourceSettings, read_source_settings
from gatelog.sources.positional import is_record
from gatelog.sources.sites import is_pending
from gatelog.sources.tables import empty_dataframe, read_enriched_log, read_table

logger = logging.getLogger(__name__)

COUNTED_SOURCES = ("proxy", "email", "vpn", "dlp", "usb", "badge")
EVENT_COLUMNS = ("vid", "datetime", "log_source", "site", "sent_bytes")

_RECORD_COLUMNS = (
    "line_id",
    "log_source",
    "site",
    "datetime",
    "cs_username",
    "sent_bytes",
)


def staff_activity_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Union events from all logs into one timeline and aggregate them by staff ID and date."""
    events = _build_events(
        read_enriched_log(spark, tables_dir), _read_records(spark, tables_dir)
    )
    events = events.withColumn("event_date", F.to_date("datetime"))
    timeline = write_table(events, new_work_folder(spark, "timeline"), "event_date")
    for source, count in (
        timeline.groupBy("log_source").agg(F.count_if(F.isnull("vid"))).collect()
    ):
        logger.info("%d %s events have no staff id", count, source)

    source, epoch_micros = F.col("log_source"), F.unix_micros("datetime")
    by_staff_day = timeline.filter(all_not_null("vid")).groupBy("vid", "event_date")
    return by_staff_day.agg(
        *(F.count_if(source == name).alias(f"{name}_cnt") for name in COUNTED_SOURCES),
        row_count(),
        total("sent_bytes").alias("sent_bytes"),
        *first_and_last_seen(),
        F.min(F.struct(epoch_micros, source))["log_source"].alias("first_source"),
        F.min(F.struct(-epoch_micros, source))["log_source"].alias("last_source"),
    )


def dlp_incident_context(
    spark: SparkSession, tables_dir: str, reach_seconds: int = 3600
) -> DataFrame:
    """Summarize the user's activity in other logs within `reach_seconds` of each DLP incident."""
    records = materialize(_read_records(spark, tables_dir))
    is_incident = F.col("log_source") == "dlp"
    incidents = records.filter(is_incident).select("line_id", "vid", "datetime")
    events = _build_events(
        read_enriched_log(spark, tables_dir), records.filter(~is_incident)
    )
    context = aggregate_incident_activity(incidents.dropna(), events, reach_seconds)
    metrics = ["cnt_before", "cnt_after", "sent_bytes"]
    joined = incidents.join(context, "line_id", "left").fillna(0, metrics)
    return joined.selectExpr(
        "line_id", "log_source AS context_source", "vid", "datetime", *metrics
    )


def parse_source_records(
    lines: DataFrame, sources: Sequence[SourceSettings], users: DataFrame
) -> DataFrame:
    """Parse the records in each source's pending files into a common schema and add staff IDs."""
    parsed = [empty_dataframe(lines.sparkSession, schema_of(_RECORD_COLUMNS))]
    for source in sources:
        source_lines = lines.filter(
            (F.col("log_source") == source.name) & is_pending(source.sites)
        )
        parsed.append(
            source.parse(source_lines).filter(is_record()).select(*_RECORD_COLUMNS)
        )
    return with_staff_ids(reduce(DataFrame.union, parsed), users)


def aggregate_incident_activity(
    incidents: DataFrame, events: DataFrame, reach_seconds: int
) -> DataFrame:
    """Aggregate the user's events within `reach_seconds`, per incident `line_id` and `log_source`.

    To avoid a range join between incidents and events, time is split into buckets of
    `reach_seconds`. An incident's window covers the end of the previous bucket, its own bucket and
    the start of the next. A probe row in each of the three reads running totals, which keeps the
    cost linear even for a high-volume service account.
    """
    bucket_micros = reach_seconds * 1_000_000
    epoch_micros = F.unix_micros("datetime")
    offset = F.pmod(epoch_micros, F.lit(bucket_micros)).alias("phase")
    probes = incidents.withColumn("step", F.explode(F.lit([-1, 0, 1])))
    bucket = (epoch_micros - offset + F.col("step").cast("long") * bucket_micros).alias(
        "slot"
    )
    probes = probes.select("line_id", "step", "vid", bucket, offset)

    key = ["vid", "slot", "log_source"]
    bucketed_events = events.select(
        "vid", (epoch_micros - offset).alias("slot"), "log_source", offset, "sent_bytes"
    )
    bucketed_events = join_lookup(
        bucketed_events,
        materialize(probes.select(key[:2]).distinct()),
        key[:2],
        "left_semi",
    )
    sent_bytes = total(F.col("sent_bytes").cast("decimal(20)")).alias("sent")
    event_totals = materialize(
        bucketed_events.groupBy(*key, "phase").agg(row_count(), sent_bytes)
    )
    probes = probes.join(event_totals.select(key).distinct(), key[:2])

    # Both window bounds are inclusive, so only the previous bucket's probe sorts before ties.
    step = F.col("step")
    window = Window.partitionBy(key).orderBy("phase", F.coalesce(step, F.lit(-0.5)))

    def sum_before_after(column: str) -> tuple[Column, Column]:
        running_total = F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        remaining = F.sum(column).over(Window.partitionBy(key)) - running_total
        return (
            F.when(step == -1, remaining).when(step == 0, running_total).otherwise(0),
            F.when(step == 0, remaining).when(step == 1, running_total).otherwise(0),
        )

    merged = event_totals.unionByName(probes, allowMissingColumns=True).fillna(
        0, ["cnt", "sent"]
    )
    before, after = sum_before_after("cnt")
    subtotals = {
        "cnt_before": before,
        "cnt_after": after,
        "sent_bytes": sum(sum_before_after("sent")),
    }
    by_source = (
        merged.withColumns(subtotals)
        .filter(all_not_null("step"))
        .groupBy("line_id", "log_source")
    )
    totals = by_source.agg(
        *(F.sum(name).cast("long").alias(name) for name in subtotals)
    )
    return totals.filter("cnt_before + cnt_after > 0")


def _read_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, users = (
        read_table(spark, tables_dir, name) for name in ("source_lines", "proxy_users")
    )
    return parse_source_records(lines, read_source_settings(spark, tables_dir), users)


def _build_events(log: DataFrame, records: DataFrame) -> DataFrame:
    requests = log.withColumns(
        {"log_source": F.lit("proxy"), "sent_bytes": F.col("cs_bytes")}
    )
    events = requests.select(*EVENT_COLUMNS).union(records.select(*EVENT_COLUMNS))
    return events.filter(all_not_null("datetime"))
