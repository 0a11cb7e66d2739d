"""Skew-tolerant joins to lookup tables whose size is not known in advance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_LIMIT_SETTING = "spark.gatelog.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 128 * 1024 * 1024
SALTS = 32

_BYTES_PER_VALUE = 24


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a lookup with one row per key, using a broadcast or salted join to handle skew.

    The lookup is measured first. If it fits the limit, it is broadcast and `df` is not shuffled.
    Otherwise each key is salted across SALTS partitions. Both sides then use plain shuffles, so
    adaptive query execution can split any partition that is still too large. The salt is a hash of
    the whole row, which keeps it deterministic across task retries. Select only the required
    columns before calling.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(join_keys), how)
    salted = df.withColumn("_salt", F.pmod(F.hash(*df.columns), F.lit(SALTS)))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    )
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")


def fits_broadcast(lookup: DataFrame) -> bool:
    """Return whether the estimated uncompressed size of `lookup` is within the broadcast limit."""
    limit = lookup.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
    )
    row_bytes = " + ".join(
        f"{_BYTES_PER_VALUE} + coalesce(octet_length(string(`{name}`)), 0)"
        for name in lookup.columns
    )
    return lookup.selectExpr(f"coalesce(sum({row_bytes}), 0)").collect()[0][0] <= int(
        limit
    )
