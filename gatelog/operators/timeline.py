"""Ordered per-key operations that handle data skew by splitting each key across tasks.

A window partitioned by username or IP address sends a service account's entire history to a single
task. These operations split each key's rows into buckets and run windows within each bucket, so at
most two rows per bucket pass through a window over the whole key.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gatelog.functions.times import seconds_interval, time_bucket

TIME_BUCKET_SECONDS = 600


@dataclass(frozen=True)
class Timeline:
    """Window operations partitioned by `key`, sorted by `order` and bucketed by `slice_no`.

    Key and order columns must not be null, `order` must be unique within a key, and `slice_no`
    must be non-decreasing in that order.
    """

    key: Sequence[str]
    order: Sequence[str]
    slice_no: Column

    @classmethod
    def by_time(
        cls, key: Sequence[str], time_col: str, *tie_breakers: str
    ) -> "Timeline":
        """Create a timeline with ten-minute buckets."""
        return cls(
            key, (time_col, *tie_breakers), time_bucket(time_col, TIME_BUCKET_SECONDS)
        )

    def with_previous(self, df: DataFrame) -> DataFrame:
        """Add `previous`, a struct of the prior row's order columns; null for a key's first row."""
        sort_key = F.struct(*self.order)
        lagged = df.withColumn("_slice", self.slice_no).select(
            *df.columns,
            F.lag(sort_key).over(self._within_slice).alias("previous"),
            F.lead("_slice").over(self._within_slice).isNull().alias("_is_last"),
        )
        key_window = Window.partitionBy(*self.key).orderBy(*self.order)
        first_rows = (
            lagged.filter("previous IS NULL OR _is_last")
            .withColumn("_carry", F.lag(sort_key).over(key_window))
            .filter("previous IS NULL")
            .select(*df.columns, F.col("_carry").alias("previous"))
        )
        return (
            lagged.filter("previous IS NOT NULL")
            .drop("_is_last")
            .unionByName(first_rows)
        )

    def with_running_total(
        self, df: DataFrame, output_col: str, amount: Column
    ) -> DataFrame:
        """Add the per-key cumulative sum of a non-null `amount`, including the current row."""
        bucket_key = [*self.key, "_slice"]
        bucketed = df.withColumns({"_slice": self.slice_no, "_amount": amount})
        sums = bucketed.groupBy(bucket_key).agg(F.sum("_amount").alias("_sum"))
        offset = F.sum("_sum").over(
            Window.partitionBy(*self.key).orderBy("_slice")
        ) - F.col("_sum")
        # The window below already shuffles by bucket, so a broadcast join would save nothing.
        offsets = sums.select(*bucket_key, offset.alias("_carry")).hint("merge")
        window = self._within_slice.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        total = F.col("_carry") + F.sum("_amount").over(window)
        return bucketed.join(offsets, bucket_key).select(
            *df.columns, total.alias(output_col)
        )

    @property
    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.key, "_slice").orderBy(*self.order)


def lookup_as_of(
    probes: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    time_col: str,
    max_age_seconds: int,
) -> DataFrame:
    """As-of join each probe to its key's latest event at or up to `max_age_seconds` before it.

    `events` must have one row per key and time. The result has one row per distinct key and time
    in `probes` that has a match, with the event's non-key columns in the `latest` struct.

    The bucket width equals the maximum age, so a match is either in the probe's bucket or is the
    last event of the previous bucket.
    """
    bucket = time_bucket(time_col, max_age_seconds).alias("_slice")
    event = F.struct(time_col, *events.drop(*key, time_col).columns).alias("_event")
    bucketed = events.select(*key, bucket, time_col, event)
    carryover = bucketed.groupBy(*key, (F.col("_slice") + 1).alias("_slice")).agg(
        F.max(time_col).alias(time_col), F.max("_event").alias("_event")
    )
    probe_keys = probes.select(*key, bucket, time_col).distinct()
    combined = bucketed.unionByName(carryover).unionByName(
        probe_keys, allowMissingColumns=True
    )

    window = Window.partitionBy(*key, "_slice").orderBy(time_col)
    filled = combined.withColumn("latest", F.max("_event").over(window)).filter(
        F.isnull("_event")
    )
    is_recent = F.col("latest")[time_col] >= F.col(time_col) - seconds_interval(
        max_age_seconds
    )
    return filled.filter(is_recent).select(*key, time_col, "latest")


def with_session_start(
    buckets: DataFrame, key: Sequence[str], idle_seconds: int
) -> DataFrame:
    """Add `session_start` to per-key time bucket aggregates with `first_seen` and `last_seen`.

    Rows in a bucket no wider than `idle_seconds` always share a session. Sessionization can
    therefore run on buckets, whose count depends on the time range rather than traffic volume.
    """
    window = Window.partitionBy(*key).orderBy("first_seen")
    expires_at = F.lag("last_seen").over(window) + seconds_interval(idle_seconds)
    start = F.when(
        expires_at.isNull() | (F.col("first_seen") > expires_at), F.col("first_seen")
    )
    with_starts = buckets.withColumn("session_start", start)
    return with_starts.withColumn("session_start", F.max("session_start").over(window))
