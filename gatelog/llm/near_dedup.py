"""Cluster near duplicates with circulant MinHash, LSH banding and exact Jaccard verification.

Pairs within a bucket are never enumerated. Members are compared with the bucket's first document,
which resolves a bucket of duplicates of any size. A bucket whose other members still span several
clusters is unresolved: members that provably cannot match are pruned, and those outside the largest
cluster are used as pivots, block by block, until none remain. Every pair in a bucket is therefore
verified, ruled out by a bound, or already known to be connected.
"""

from collections.abc import Iterator
from itertools import batched, count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelog.llm.corpus import (
    Columns,
    map_batches,
    deduplicate_by_id,
    read_corpus_table,
    text_digest,
    select_texts,
)
from gatelog.llm.minhash import PivotIndex, MinHashConfig, band_keys, hashed_shingles
from gatelog.operators.graph import connected_components
from gatelog.session import materialize, materialize_with_metrics

# The number of pivots per unresolved bucket grows by this factor each iteration.
_PIVOT_GROWTH = 32
# Approximate number of shingles per in-memory pivot block and per probe tile compared against it.
_BLOCK_SHINGLES = _TILE_SHINGLES = 100_000
_LINKS_PER_BATCH = 10_000


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster documents at 0.75 Jaccard similarity on 5-word shingles; keep the first of each."""
    return find_near_duplicates(read_corpus_table(spark, tables_dir))


def drop_near_duplicates(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep one row of `docs`, with all its columns, per cluster from `find_near_duplicates`."""
    duplicate_ids = materialize(
        find_near_duplicates(docs, similarity).filter("NOT kept").select("doc_id")
    )
    unique_docs = deduplicate_by_id(docs, text_digest())
    return unique_docs.join(
        duplicate_ids, unique_docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def find_near_duplicates(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return `n_shingles`, `component_id` (the cluster's minimum id) and `kept` per `doc_id`.

    Shingles are ASCII-lowercased word n-grams; a shorter text is a single shingle. Every edge is
    verified on the actual words. Only the document with its cluster's minimum id is kept.

    Null texts and texts without words never match. Rows with a null `doc_id` are dropped, and rows
    sharing a `doc_id` are deduplicated to the one whose text has the lowest SHA-256. Other columns
    are ignored.
    """
    texts = select_texts(docs)
    signatures = materialize(
        deduplicate_by_id(_compute_signatures(texts, similarity), F.col("digest"))
    )
    by_text = signatures.filter("size > 0").groupBy("digest", "size")
    representatives = by_text.agg(
        F.min("doc_id").alias("doc_id"), F.first("buckets").alias("buckets")
    )
    representatives = materialize(representatives)

    labels = _cluster_candidates(
        _find_candidate_buckets(representatives), texts, similarity
    )
    min_ids = materialize(
        labels.groupBy("component").agg(F.min("doc_id").alias("least"))
    )
    digest_clusters = representatives.join(
        labels.join(min_ids, "component"), "doc_id", "left"
    )
    digest_clusters = digest_clusters.select(
        "digest", F.coalesce("least", "doc_id").alias("least")
    )
    return signatures.join(digest_clusters, "digest", "left").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(least, doc_id) AS component_id",
        "coalesce(least, doc_id) = doc_id AS kept",
    )


def _compute_signatures(texts: DataFrame, similarity: MinHashConfig) -> DataFrame:
    def hash_batch(batch: pa.RecordBatch) -> Columns:
        shingle_sets = hashed_shingles(batch["text"], similarity.shingle_words)
        return {
            "doc_id": batch["doc_id"],
            "digest": batch["digest"],
            "size": shingle_sets.counts,
            "buckets": band_keys(
                shingle_sets, similarity.bands, similarity.band_rows
            ).to_arrow(),
        }

    schema = "doc_id long, digest binary, size long, buckets array<long>"
    return map_batches(texts.withColumn("digest", text_digest()), hash_batch, schema)


def _find_candidate_buckets(representatives: DataFrame) -> DataFrame:
    """Return the members of each multi-document `bucket`, with its minimum id as `first`."""
    members = representatives.select(
        "doc_id", "size", F.explode("buckets").alias("bucket")
    )
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    return materialize(
        members.join(materialize(buckets.filter("n > 1").drop("n")), "bucket")
    )


def _cluster_candidates(
    members: DataFrame, texts: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Return the `component` of each `doc_id` that matches another member of one of its buckets."""
    candidate_ids = members.select("doc_id").distinct()
    texts = materialize(
        deduplicate_by_id(texts, text_digest()).join(
            candidate_ids, "doc_id", "left_semi"
        )
    )
    members = members.filter("doc_id != first")
    probes = members.selectExpr("first AS block", "doc_id", "size")
    initial_pivots = members.selectExpr("first AS block", "first AS doc_id")
    labels = _compute_components(_verify(initial_pivots, probes, texts, similarity))

    members, n_unresolved = _find_unresolved_buckets(members, labels)
    if n_unresolved:
        members, n_unresolved = _find_unresolved_buckets(
            _prune_by_overlap(members, texts, similarity), labels
        )
    for iteration in count(1):
        if not n_unresolved:
            return labels
        # Hash only `doc_id`, so a document can be a pivot for all its buckets in one iteration.
        sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(2**32)) / 2**32
        is_pivot = F.col("is_outsider") & (
            sample_key * F.col("outsiders") <= _PIVOT_GROWTH**iteration
        )
        pivots = materialize(_assign_pivot_blocks(members.filter(is_pivot)))
        probes = members.join(pivots.select("bucket", "block").distinct(), "bucket")
        edges, metrics = materialize_with_metrics(
            _verify(pivots, probes, texts, similarity), n=F.count("*")
        )
        if metrics["n"]:
            labels = _compute_components(
                edges.union(labels.select("component", "doc_id"))
            )
        members, n_unresolved = _find_unresolved_buckets(
            members.filter(~is_pivot), labels
        )


def _compute_components(edges: DataFrame) -> DataFrame:
    return materialize(connected_components(edges).withColumnRenamed("node", "doc_id"))


def _find_unresolved_buckets(
    members: DataFrame, labels: DataFrame
) -> tuple[DataFrame, int]:
    """Return the members of buckets that span multiple clusters, and the number of such buckets.

    Each member gets its `component`, an `is_outsider` flag set if it is outside the bucket's
    largest cluster, and the bucket's count of such members as `outsiders`.
    """
    labelled = members.drop("component", "is_outsider", "outsiders").join(
        labels, "doc_id", "left"
    )
    labelled = labelled.withColumn("component", F.coalesce("component", "doc_id"))
    buckets = labelled.groupBy("bucket", "component").count().groupBy("bucket")
    buckets = buckets.agg(
        F.max(F.struct("count", "component"))["component"].alias("largest"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
    )
    buckets, metrics = materialize_with_metrics(
        buckets.filter("outsiders > 0"), open=F.count("*")
    )
    is_outside_largest = F.col("component") != F.col("largest")
    unresolved = (
        labelled.join(buckets, "bucket")
        .withColumn("is_outsider", is_outside_largest)
        .drop("largest")
    )
    return materialize(unresolved) if metrics["open"] else unresolved, metrics["open"]


def _prune_by_overlap(
    members: DataFrame, texts: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Add each member's shared shingle count as `common`, and drop members that cannot match.

    `common` is an upper bound on the overlap with any other member. This prunes documents that
    share only boilerplate and could not meet the threshold even with the bucket's smallest member.
    """

    def explode_shingles(batch: pa.RecordBatch) -> Columns:
        shingle_sets = hashed_shingles(batch["text"], similarity.shingle_words)
        return {
            "doc_id": batch["doc_id"].take(shingle_sets.owners),
            "shingle": shingle_sets.hashes.view(np.int64),
        }

    member_texts = texts.join(
        members.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    doc_freqs = map_batches(
        member_texts, explode_shingles, "doc_id long, shingle long"
    ).groupBy("shingle")
    doc_freqs = doc_freqs.agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("holders")
    )
    unique_counts = (
        doc_freqs.filter("holders = 1").groupBy("doc_id").agg(F.count("*").alias("own"))
    )

    max_overlap, size = F.col("common"), F.col("size")
    members = members.join(unique_counts, "doc_id", "left").withColumn(
        "common", F.expr("size - nvl(own, 0)")
    )
    members = materialize(
        members.drop("own").filter(
            similarity.is_reached(max_overlap, size, max_overlap)
        )
    )
    min_sizes = materialize(
        members.groupBy("bucket").agg(F.min("size").alias("smallest"))
    )
    can_match = similarity.is_reached(max_overlap, size, F.col("smallest"))
    return members.join(min_sizes, "bucket").filter(can_match).drop("smallest")


def _assign_pivot_blocks(pivots: DataFrame) -> DataFrame:
    """Assign each pivot to a `block`, grouping pivots whose buckets largely overlap."""
    pivot_groups = pivots.groupBy("doc_id", "size").agg(F.min("first").alias("home"))
    block_counts = pivot_groups.groupBy("home").agg(
        F.ceil(F.sum("size") / _BLOCK_SHINGLES).alias("parts")
    )
    block = F.xxhash64("home", F.pmod(F.hash("doc_id"), "parts")).alias("block")
    return pivots.join(
        pivot_groups.join(block_counts, "home").select("doc_id", block), "doc_id"
    )


def _verify(
    pivots: DataFrame, probes: DataFrame, texts: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Compare each `block`'s probes with all its pivots by exact Jaccard similarity.

    Probes are hash-partitioned into tiles, and the pivots are replicated to each tile. Returns only
    the edges (`src`, `dst`) needed to connect the similar documents within each tile.
    """

    def generate_edges(rows: Iterator[dict]) -> Iterator[dict]:
        for (_, _, is_probe), group in groupby(rows, itemgetter(*sort_cols)):
            documents = ((row["doc_id"], row["text"]) for row in group)
            if not is_probe:
                pivot_index = PivotIndex(dict(documents), similarity)
                continue
            for doc_id, text in documents:
                yield from (
                    {"src": pivot, "dst": doc_id}
                    for pivot in pivot_index.link(text) - {doc_id}
                )

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = generate_edges(row for batch in batches for row in batch.to_pylist())
        return map(pa.RecordBatch.from_pylist, batched(edges, _LINKS_PER_BATCH))

    probes = probes.select("block", "doc_id", "size").distinct()
    tile_counts = probes.groupBy("block").agg(
        F.ceil(F.sum("size") / _TILE_SHINGLES).alias("tiles")
    )
    tile_counts = materialize(tile_counts)
    sort_cols = ("block", "tile", "is_probe")
    tiled_probes = probes.join(tile_counts, "block").selectExpr(
        "block", "pmod(hash(doc_id), tiles) AS tile", "true AS is_probe", "doc_id"
    )
    replicated_pivots = (
        pivots.select("block", "doc_id").distinct().join(tile_counts, "block")
    )
    replicated_pivots = replicated_pivots.selectExpr(
        "block", "explode(sequence(0, tiles - 1))", "false", "doc_id"
    )
    rows = tiled_probes.union(replicated_pivots).join(
        texts.selectExpr("doc_id", "binary(text) AS text"), "doc_id"
    )
    rows = rows.repartition("block", "tile").sortWithinPartitions(*sort_cols, "doc_id")
    return rows.mapInArrow(verify_partition, "src long, dst long")
