"""Set similarity join that uses MinHash LSH to avoid an all-pairs comparison."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelog.functions.measures import row_count
from gatelog.operators.timeline import Timeline
from gatelog.session import materialize, materialize_with_metrics

HASHES_PER_BAND = 4
MISS_RATE = 0.005
CROWDED_BUCKET = 100
MEMBERS_PER_CHUNK = 10_000
WORDS_PER_BITMAP = 64

_SALT_BUCKETS_PER_FREQUENCY = 256


def find_similar_sets(
    memberships: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Find pairs of `item`s whose `member` sets have a Jaccard similarity of at least `threshold`.

    Returns `item_a` < `item_b` with exact `shared` and `jaccard` values. Identical sets are
    deduplicated for the search and always reported. Other candidates come from MinHash bands, with
    a false negative rate of MISS_RATE at the threshold and far lower for more similar pairs.
    """
    members = materialize(memberships.select("item", "member").distinct())
    item_mapping = materialize(_with_representatives(members, min_size))
    representatives = item_mapping.filter("item = leader").select("item", "size")
    members = members.join(representatives, "item")

    bitmaps = materialize(_build_bitmaps(members))
    overlap_counts = F.transform_values(
        "few", lambda word, bits: F.bit_count(bits.bitwiseAND(F.col("many")[word]))
    )
    intersection_size = F.aggregate(
        F.array_compact(F.map_values(overlap_counts)), F.lit(0), lambda acc, x: acc + x
    )
    similar_pairs = (
        _generate_candidate_pairs(members, threshold)
        .join(bitmaps.selectExpr("item AS small", "chunk", "bitmap AS few"), "small")
        .join(
            bitmaps.selectExpr("item AS large", "chunk", "bitmap AS many"),
            ["large", "chunk"],
        )
        .groupBy("small", "large", "sizes")
        .agg(F.sum(intersection_size).alias("shared"))
        .selectExpr("small", "large", "shared", "shared / (sizes - shared) AS jaccard")
        .filter(F.col("jaccard") >= threshold)
    )
    self_pairs = representatives.selectExpr(
        "item AS small", "item AS large", "size AS shared", "1D AS jaccard"
    )
    return (
        similar_pairs.unionByName(self_pairs)
        .join(item_mapping.selectExpr("leader AS small", "item AS one"), "small")
        .join(item_mapping.selectExpr("leader AS large", "item AS other"), "large")
        .filter("small != large OR one < other")
        .selectExpr(
            "least(one, other) AS item_a",
            "greatest(one, other) AS item_b",
            "shared",
            "jaccard",
        )
    )


def _build_bitmaps(members: DataFrame) -> DataFrame:
    """Encode each item's members as a sparse `bitmap` (word index to bits) per member ID `chunk`."""
    member_ids = (
        members.select("member")
        .distinct()
        .withColumn("n", F.monotonically_increasing_id())
    )
    indexed = members.join(materialize(member_ids), "member").withColumn(
        "word", F.expr("n div 64")
    )
    words = indexed.groupBy("item", "word").agg(
        F.expr("bit_or(shiftleft(1L, int(n % 64))) AS bits")
    )
    chunks = words.groupBy("item", F.expr(f"word div {WORDS_PER_BITMAP} AS chunk"))
    return chunks.agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("bitmap")
    )


def _with_representatives(members: DataFrame, min_size: int) -> DataFrame:
    """Return the `size` and representative of each `item` with at least `min_size` members.

    The representative (`leader`) is the lowest item with an identical member set.
    """
    fingerprint = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "member")) for seed in (1, 2))
    )
    sets = members.groupBy("item").agg(
        row_count("size"), fingerprint.alias("fingerprint")
    )
    sets = sets.filter(F.col("size") >= min_size)
    representatives = sets.groupBy("size", "fingerprint").agg(
        F.min("item").alias("leader")
    )
    return sets.join(representatives, ["size", "fingerprint"]).select(
        "item", "size", "leader"
    )


def _generate_candidate_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Return distinct (`small`, `large`) pairs that share an LSH bucket and pass the size filter."""
    buckets = materialize(_compute_lsh_buckets(members, threshold))
    hot_buckets = (
        buckets.groupBy("bucket").count().filter(F.col("count") > CROWDED_BUCKET)
    )
    hot_buckets, metrics = materialize_with_metrics(hot_buckets, buckets=F.count("*"))
    entries = buckets.withColumn("can_be_small", F.lit(True))
    if metrics["buckets"]:
        sub_buckets = _split_by_rare_members(
            buckets.join(hot_buckets, "bucket", "semi"), members, threshold
        )
        entries = entries.join(hot_buckets, "bucket", "anti").unionByName(sub_buckets)

    smaller_sets = entries.filter("can_be_small").selectExpr(
        "bucket", "item AS small", "size AS few"
    )
    larger_sets = entries.selectExpr("bucket", "item AS large", "size AS many")
    return (
        smaller_sets.join(larger_sets, "bucket")
        .filter("few < many OR (few = many AND small < large)")
        .filter(F.col("few") / F.col("many") >= threshold)
        .selectExpr("small", "large", "few + many AS sizes")
        .distinct()
    )


def _compute_lsh_buckets(members: DataFrame, threshold: float) -> DataFrame:
    """Compute each item's LSH `bucket` for every band.

    Members are repartitioned by item before being exploded per band, so only the partially
    aggregated MinHash values reach the next shuffle.
    """
    band_miss_rate = max(1 - threshold**HASHES_PER_BAND, MISS_RATE)
    num_bands = math.ceil(math.log(MISS_RATE, band_miss_rate))
    chunk = F.pmod("hash", F.ceil(F.col("size") / MEMBERS_PER_CHUNK))
    hashed = members.select("item", "size", F.xxhash64("member").alias("hash"))
    banded = hashed.repartition("item", chunk).withColumn(
        "band", F.explode(F.sequence(F.lit(1), F.lit(num_bands)))
    )
    min_hashes = (
        F.min(F.xxhash64("hash", "band", F.lit(seed)))
        for seed in range(HASHES_PER_BAND)
    )
    bucket = F.xxhash64(*min_hashes).alias("bucket")
    return banded.groupBy("item", "size", "band").agg(bucket).drop("band")


def _split_by_rare_members(
    buckets: DataFrame, members: DataFrame, threshold: float
) -> DataFrame:
    """Split hot buckets caused by very frequent members, without losing any similar pair.

    Uses the prefix filter of Xiao, Wang, Lin and Yu (WWW 2008): with members sorted by ascending
    frequency, two similar sets must share a member in their prefixes. Frequent members sort last,
    so they rarely become a sub-bucket key.
    """
    bucket_members = members.join(buckets.select("item"), "item", "semi")
    frequencies = materialize(
        bucket_members.groupBy("member").agg(row_count("frequency"))
    )
    num_salts = F.lit(_SALT_BUCKETS_PER_FREQUENCY)
    salted_frequency = F.col("frequency") * num_salts + F.pmod(
        F.xxhash64("member"), num_salts
    )
    frequency_order = Timeline(["item"], ["rarity", "member"], F.col("rarity"))
    salted = bucket_members.join(frequencies, "member").withColumn(
        "rarity", salted_frequency
    )
    ranked = frequency_order.with_running_total(salted, "rank", F.lit(1))
    ranked = ranked.withColumn("share_left", F.expr("(size - rank + 1) / size + 1e-9"))
    prefixes = ranked.filter(F.col("share_left") >= threshold).drop("size")
    return buckets.join(prefixes, "item").select(
        "item",
        "size",
        F.xxhash64("bucket", "member").alias("bucket"),
        (F.col("share_left") >= 2 * threshold / (1 + threshold)).alias("can_be_small"),
    )
