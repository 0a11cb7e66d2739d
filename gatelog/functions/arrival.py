"""Late-arrival classification, based on each row's run date rather than wall-clock time."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The index job for day D rebuilds event dates D-5..D. It reads one extra run so that a row that
# arrived a day before its event date is still included in that date's final rebuild.
LOOKBACK_DAYS = 5
EARLY_DAYS = 1

UNDATED = "unparseable"
FUTURE = "future"
IN_WINDOW = "in_window"
LATE = "late_delta"


def lag_days() -> Column:
    """Return the days from event date to run date, or null if the event time is null."""
    return F.datediff("run_date", F.to_date("datetime"))


def is_late(lookback: int = LOOKBACK_DAYS) -> Column:
    """Check whether the row arrived after the final rebuild of its event date."""
    return lag_days() > lookback


def is_timely(lookback: int = LOOKBACK_DAYS) -> Column:
    """Check whether the daily index job retains the row permanently; false for null event times."""
    return F.coalesce(lag_days().between(-EARLY_DAYS, lookback), F.lit(False))


def arrival_class(lookback: int = LOOKBACK_DAYS) -> Column:
    """Classify a row as UNDATED, FUTURE, IN_WINDOW or LATE."""
    lag = lag_days()
    return (
        F.when(lag.isNull(), UNDATED)
        .when(lag < 0, FUTURE)
        .when(lag <= lookback, IN_WINDOW)
        .otherwise(LATE)
    )
