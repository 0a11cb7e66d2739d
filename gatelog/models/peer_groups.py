"""Clustering of users into peer groups by the content categories they browse."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelog.functions.measures import all_not_null, row_count, sum_columns
from gatelog.functions.text import main_category
from gatelog.operators.lookup import join_lookup
from gatelog.operators.timeline import Timeline
from gatelog.schema import schema_of
from gatelog.session import materialize, materialize_with_metrics, new_work_folder
from gatelog.sinks.table import write_table
from gatelog.sources.tables import read_enriched_log

MIN_REQUESTS = 10

_CATEGORY_SLICES = 1024


def user_behaviour_clusters(
    spark: SparkSession, tables_dir: str, groups: int = 5
) -> DataFrame:
    """Cluster users by category distribution and compute each user's distance to their centroid."""
    profiles = materialize(
        category_profiles(read_enriched_log(spark, tables_dir, "cs_username"))
    )
    assignments = materialize(assign_peer_groups(profiles, groups))
    profiles = profiles.join(assignments, "cs_username")
    centroids = mean_profiles(profiles, assignments)
    centroids = write_table(
        centroids, new_work_folder(spark, "peer-groups"), "peer_group"
    )

    # Categories a user never visited still contribute through the centroid's squared norm.
    squared_norms = centroids.groupBy("peer_group").agg(
        F.sum(F.pow("mean_share", 2)).alias("mean_length")
    )
    user_terms = F.sum(F.col("share") * (F.col("share") - 2 * F.col("mean_share")))
    distance = F.sqrt(F.greatest(user_terms + F.max("mean_length"), F.lit(0.0)))
    return (
        join_lookup(
            profiles,
            centroids.join(squared_norms, "peer_group"),
            ["peer_group", "category"],
        )
        .groupBy("cs_username", "cnt", "peer_group")
        .agg(distance.alias("distance"))
    )


def category_profiles(log_df: DataFrame) -> DataFrame:
    """Compute each category's `share` of a user's `cnt` categorised requests.

    Users with fewer than MIN_REQUESTS categorised requests are excluded.
    """
    counts = log_df.groupBy(
        "cs_username", main_category("cs_categories").alias("category")
    ).count()
    counts = counts.filter(all_not_null("category"))
    totals = counts.groupBy("cs_username").agg(F.sum("count").alias("cnt"))
    active_counts = counts.join(
        totals.filter(F.col("cnt") >= MIN_REQUESTS), "cs_username"
    )
    return active_counts.selectExpr(
        "cs_username", "cnt", "category", "count / cnt AS share"
    )


def assign_peer_groups(profiles: DataFrame, groups: int) -> DataFrame:
    """Assign each `cs_username` to a `peer_group` by running k-means on the profiles."""
    if profiles.isEmpty():
        return profiles.select("cs_username", F.lit(0).alias("peer_group"))
    features = _to_sparse_vectors(profiles)
    kmeans = KMeans(k=groups, predictionCol="peer_group", maxIter=100, tol=1e-4, seed=7)
    return kmeans.fit(features).transform(features).select("cs_username", "peer_group")


def mean_profiles(profiles: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compute the `mean_share` of each category per peer group, weighting all users equally."""
    group_sizes = assignments.groupBy("peer_group").agg(row_count("logins"))
    share_sums = profiles.groupBy("peer_group", "category").agg(*sum_columns("share"))
    # Safe to broadcast: one row per peer group.
    return share_sums.join(F.broadcast(group_sizes), "peer_group").selectExpr(
        "peer_group", "category", "share / logins AS mean_share"
    )


def _to_sparse_vectors(profiles: DataFrame) -> DataFrame:
    """Build a sparse `features` vector per user, with one dimension per category (no limit)."""
    bucket = F.pmod(F.xxhash64("category"), F.lit(_CATEGORY_SLICES))
    categories = profiles.select("category").distinct().withColumn("lot", bucket)
    category_order = Timeline([], ["lot", "category"], F.col("lot"))
    category_index, metrics = materialize_with_metrics(
        category_order.with_running_total(categories, "number", F.lit(1)),
        size=F.count("*"),
    )
    entry = F.struct((F.col("number") - 1).cast("int").alias("axis"), "share")
    users = join_lookup(profiles, category_index.drop("lot"), ["category"]).groupBy(
        "cs_username"
    )
    users = users.agg(F.sort_array(F.collect_list(entry)).alias("entries"))

    # No SQL function builds a sparse vector, so write its Parquet struct and read it as VectorUDT.
    array_fields = "entries.axis AS indices, entries.share AS values"
    vector_fields = f"0Y AS type, {metrics['size']} AS size, {array_fields}"
    path = new_work_folder(profiles.sparkSession, "profiles")
    users.selectExpr(
        "cs_username", f"struct({vector_fields}) AS features"
    ).write.parquet(path)
    schema = schema_of(["cs_username"]).add("features", VectorUDT())
    return profiles.sparkSession.read.schema(schema).parquet(path)
