"""Assign documents to size-balanced shards with a k-d tree, using only DataFrame operations.

Each leaf is a shard. The tree is fitted on a narrow projection of the input. Only per-node
statistics are collected or broadcast, so their size is bounded by the number of shards.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from gatelog.llm.corpus import (
    add_working_columns,
    read_corpus_table,
    restore_columns,
    text_or_empty,
)
from gatelog.llm.prefix_sums import (
    SLICE_BITS,
    hash_slice,
    exclusive_prefix_sum,
    with_offsets,
)
from gatelog.session import materialize, materialize_with_metrics

ROW_OVERHEAD_BYTES = 8
# A group of identical texts may be split once it exceeds this fraction of a shard.
MAX_GROUP_SHARE = 0.02

# The sort key along an axis packs the coordinate, text hash and ID hash into one long.
_COORDINATE_BITS = 16
_TEXT_BITS = 23
_ID_BITS = 24
_BINS = 4096


@dataclass(frozen=True)
class _Split:
    """A node split whose left child starts at shard ID `shard` and right child at `right`.

    The weighted median lies in the key range `low`..`high`, at a cumulative `wanted` bytes.
    """

    shard: int
    right: int
    axis: int
    low: int
    high: int
    wanted: int


def document_shards(
    spark: SparkSession, tables_dir: str, shards: int = 24
) -> DataFrame:
    """Assign documents to size-balanced shards (default 24) by length, script and line length."""
    length = F.length(text_or_empty()) + 1
    dimensions = [
        F.log(length),
        (F.octet_length(text_or_empty()) + 1) / length,
        F.log(length / (F.regexp_count(text_or_empty(), F.lit("\n")) + 1)),
    ]
    docs = read_corpus_table(spark, tables_dir).withColumn(
        "text_crc32", F.crc32(text_or_empty())
    )
    return assign_shards(docs, dimensions, shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    shards: int | None = None,
    target_bytes: int = 2**30,
) -> DataFrame:
    """Add each row's `size` in bytes, its `shard`, and its `slot` (shuffled position in the shard).

    Each node is split along its widest dimension at the byte-weighted median (a quantile, for an
    odd number of leaves), until the leaves hold `target_bytes` or, if given, there are `shards`
    leaves. Dimensions are min-max scaled over the corpus; non-numeric ones are hashed.

    Rows with identical text and dimensions share a shard, unless their total size exceeds both the
    largest row and MAX_GROUP_SHARE of a shard, in which case they are split by `doc_id`. A shard's
    size therefore deviates from the mean by at most the greater of those two limits, or by the
    total size of the duplicates of one `doc_id` and text.

    Null text is treated as empty. Null, NaN and infinite values sort first on their axis. Every row
    gets a unique slot, even with a null `doc_id`, and duplicate rows get adjacent slots. Small
    inputs may leave some shards empty. Other columns pass through unless an output column has the
    same name.
    """
    if not dimensions or min(target_bytes, 1 if shards is None else shards) < 1:
        raise ValueError(
            "sharding needs a dimension, and a positive number or size of shards"
        )
    point_columns = {
        "size": F.octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES,
        "content": F.xxhash64(text_or_empty()),
        "lot": _shuffle_key(),
        "values": F.array(*(_to_numeric(docs, dimension) for dimension in dimensions)),
    }
    rows = add_working_columns(docs, **point_columns)
    axes = range(len(dimensions))
    points, metrics = materialize_with_metrics(
        rows.select(*point_columns),
        total=F.coalesce(F.sum("size"), F.lit(0)),
        largest=F.coalesce(F.max("size"), F.lit(0)),
        **{
            f"{agg.__name__}_{a}": agg(F.col("values")[a])
            for a in axes
            for agg in (F.min, F.max)
        },
    )
    shards = shards or max(1, math.ceil(metrics["total"] / target_bytes))

    # At most shards / MAX_GROUP_SHARE distinct texts can exceed this threshold.
    skew_threshold = max(
        metrics["largest"], MAX_GROUP_SHARE * metrics["total"] / shards
    )
    text_groups = points.groupBy("content").agg(
        (F.sum("size") > skew_threshold).alias("is_heavy")
    )
    hot_keys = materialize(text_groups.filter("is_heavy"))
    extents = [(metrics[f"min_{axis}"], metrics[f"max_{axis}"]) for axis in axes]

    points = _assign_coordinates(points, hot_keys, extents).select(
        "shard", "size", "lot", "coordinates", "tie"
    )
    levels, leaves = _build_kd_tree(points, len(axes), shards, metrics["total"])
    routed = reduce(_descend, levels, _assign_coordinates(rows, hot_keys, extents))
    return restore_columns(_with_slots(routed, leaves), docs, "size", "shard", "slot")


def order_by_shard(sharded: DataFrame, shards: int) -> DataFrame:
    """Repartition and sort the `assign_shards` output so files are written in shard and slot order.

    Range partitioning by row count would be skewed, since long documents cluster in the same
    shards. Shards are balanced by bytes, so each is split into the same number of partitions, using
    the shuffle key that determines slot order.
    """
    num_buckets = math.ceil(
        int(sharded.sparkSession.conf.get("spark.sql.shuffle.partitions")) / shards
    )
    bucket = F.floor(
        (hash_slice(_shuffle_key()) / 2**SLICE_BITS + 0.5) * num_buckets
    ).cast("int")
    partitioned = sharded.repartitionById(
        shards * num_buckets, F.col("shard") * num_buckets + bucket
    )
    return partitioned.sortWithinPartitions("shard", "slot")


def _shuffle_key() -> Column:
    return F.xxhash64(text_or_empty(), "doc_id")


def _to_numeric(docs: DataFrame, dimension: Column | str) -> Column:
    column = F.col(dimension) if isinstance(dimension, str) else dimension
    if isinstance(docs.select(column).schema[0].dataType, NumericType):
        return F.when(F.abs(column.cast("double")) < math.inf, column.cast("double"))
    return F.when(column.isNotNull(), F.xxhash64(column).cast("double"))


def _assign_coordinates(
    rows: DataFrame, hot_keys: DataFrame, extents: list[tuple[float, float]]
) -> DataFrame:
    """Assign all rows to the root node, adding quantized `coordinates` and the tiebreaker `tie`."""
    coordinates = []
    for axis, (min_value, max_value) in enumerate(extents):
        width = max_value - min_value if max_value != min_value else 1
        scaled = (F.col("values")[axis] - (min_value or 0)) / width
        coordinates.append(
            F.coalesce(1 + F.floor(scaled * (2**_COORDINATE_BITS - 2)), F.lit(0))
        )
    text_key = F.shiftleft(F.pmod("content", F.lit(2**_TEXT_BITS)), _ID_BITS)
    salt = F.when(F.col("is_heavy"), F.pmod("lot", F.lit(2**_ID_BITS))).otherwise(0)
    columns = {
        "shard": F.lit(0),
        "coordinates": F.array(*coordinates),
        "tie": text_key + salt,
    }
    return rows.join(F.broadcast(hot_keys), "content", "left").withColumns(columns)


def _build_kd_tree(
    points: DataFrame, num_axes: int, shards: int, total_bytes: int
) -> tuple[list[list[_Split]], DataFrame]:
    """Return the splits per level and the points assigned to leaves. A node's ID is its first shard."""
    levels, node_ends = [], {0: shards}
    mins, maxes = (
        [agg(F.col("coordinates")[a]) for a in range(num_axes)]
        for agg in (F.min, F.max)
    )
    while len(node_ends) < shards:
        node_stats = points.groupBy("shard").agg(
            F.sum("size"), F.array(*mins), F.array(*maxes)
        )
        splits, preceding_bytes = [], 0
        for shard, node_bytes, low, high in sorted(node_stats.collect()):
            right = (shard + node_ends[shard]) // 2
            if right > shard:
                axis = max(range(num_axes), key=lambda a: high[a] - low[a])
                # Target a fraction of the whole corpus so errors don't accumulate across levels.
                left_bytes = min(
                    max(total_bytes * right // shards - preceding_bytes, 1), node_bytes
                )
                start_key, end_key = (
                    c << _TEXT_BITS + _ID_BITS for c in (low[axis], high[axis] + 1)
                )
                splits.append(
                    _Split(shard, right, axis, start_key, end_key - 1, left_bytes)
                )
            preceding_bytes += node_bytes
        levels.append(_find_medians(points, splits))
        points = materialize(_descend(points, levels[-1]))
        node_starts = sorted(
            {*node_ends, *((shard + end) // 2 for shard, end in node_ends.items())}
        )
        node_ends = dict(zip(node_starts, [*node_starts[1:], shards]))
    return levels, points


def _find_medians(points: DataFrame, splits: list[_Split]) -> list[_Split]:
    """Refine each split with successive histograms until `high` is its left child's upper bound."""
    resolved = []
    preceding_bytes = exclusive_prefix_sum(F.col("weight"), ["shard"], ["bin"])
    while splits:
        candidates = _with_splits(points, splits).filter("key BETWEEN low AND high")
        bin_index = F.expr(f"(key - low) div ((high - low) div {_BINS} + 1)").alias(
            "bin"
        )
        bins = candidates.groupBy("shard", "wanted", bin_index).agg(
            F.sum("size").alias("weight"),
            F.min("key").alias("low"),
            F.max("key").alias("high"),
        )
        bins = bins.withColumn("wanted", F.col("wanted") - preceding_bytes)
        median_bins = {
            row.shard: row
            for row in bins.filter("wanted BETWEEN 1 AND weight").collect()
        }
        pending = []
        for split in splits:
            row = median_bins[split.shard]
            if row.low < row.high:
                pending.append(
                    replace(split, low=row.low, high=row.high, wanted=row.wanted)
                )
            else:
                goes_left = 2 * row.wanted >= row.weight
                resolved.append(
                    replace(split, high=row.high if goes_left else row.high - 1)
                )
        splits = pending
    return resolved


def _with_splits(rows: DataFrame, splits: list[_Split]) -> DataFrame:
    """Add each row's node split, if any, and its sort `key` along the split axis."""
    fields = "shard int, right int, axis int, low long, high long, wanted long"
    split_array = F.from_json(
        F.lit(json.dumps(list(map(asdict, splits)))), f"array<struct<{fields}>>"
    )
    if len(splits) == 1:
        # A join on the root's constant shard ID would be planned as a nested loop join.
        rows = rows.withColumn(
            "split", F.when(F.col("shard") == splits[0].shard, split_array[0])
        )
    else:
        splits_df = rows.sparkSession.range(1, numPartitions=1).select(
            F.explode(split_array).alias("split")
        )
        rows = rows.join(F.broadcast(splits_df), F.expr("shard = split.shard"), "left")
    rows = rows.select(
        "*", *(f"split.{name}" for name in ("right", "low", "high", "wanted"))
    )
    key = F.shiftleft(
        F.get("coordinates", "split.axis"), _TEXT_BITS + _ID_BITS
    ) + F.col("tie")
    return rows.withColumn("key", key)


def _descend(rows: DataFrame, splits: list[_Split]) -> DataFrame:
    child = F.when(F.col("key") > F.col("high"), F.col("right")).otherwise(
        F.col("shard")
    )
    return _with_splits(rows, splits).withColumn("shard", child).select(rows.columns)


def _with_slots(rows: DataFrame, leaves: DataFrame) -> DataFrame:
    keys = ["shard", "slice"]
    slice_id = hash_slice(F.col("lot"))
    totals = (
        leaves.withColumn("slice", slice_id)
        .groupBy(keys)
        .agg(F.count("*").alias("total"))
    )
    offsets = materialize(with_offsets(totals, "shard", ["slice"]))
    slot = F.col("offset") + exclusive_prefix_sum(F.lit(1), keys, ["lot", "values"])
    return (
        rows.withColumn("slice", slice_id).join(offsets, keys).withColumn("slot", slot)
    )
