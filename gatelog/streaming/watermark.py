"""A watermark that bounds state without ever dropping a row that the index job would keep."""

from pyspark.sql import DataFrame

from gatelog.functions.arrival import EARLY_DAYS, LOOKBACK_DAYS, is_timely


def filter_and_watermark(
    df: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Filter a stream to on-time rows and watermark it on `datetime`. Runs must arrive in order.

    Filtering first stops far-future timestamps from advancing the watermark. After filtering, run D
    has no event time past the end of day D+1, and no later run has one before the start of day D-5.
    The watermark delay covers that range.
    """
    delay_days = lookback_days + EARLY_DAYS + 1
    return df.filter(is_timely(lookback_days)).withWatermark(
        "datetime", f"{delay_days} days"
    )
