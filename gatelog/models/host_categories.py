"""A model that predicts content categories for hosts that the proxy's vendor has not rated."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelog.functions.measures import most_frequent, row_count
from gatelog.functions.text import main_category
from gatelog.session import materialize_with_metrics, new_work_folder
from gatelog.sources.tables import read_enriched_log

logger = logging.getLogger(__name__)

NUM_FEATURES = 1 << 15
TEST_SPLIT_MODULUS = 5
NAME_NGRAM_LENGTH = 4


def host_category_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each host's category from its name and paths, evaluating on a held-out test set."""
    log_df = read_enriched_log(spark, tables_dir, "cs_host")
    hosts, metrics = materialize_with_metrics(
        label_hosts(log_df).join(host_tokens(log_df), "cs_host"),
        train_hosts=F.count_if(F.col("host_role") == "train"),
    )
    if metrics["train_hosts"]:
        model = train_category_model(hosts.filter("host_role = 'train'"))
        model.save(new_work_folder(spark, "host-category-model"))
        predictions = model.transform(hosts)
    else:
        predictions = hosts.withColumn("predicted_category", F.lit(None).cast("string"))

    is_correct = (F.col("predicted_category") == F.col("known_category")).cast("double")
    result, metrics = materialize_with_metrics(
        predictions.select(
            "cs_host", "known_category", "host_role", "predicted_category"
        ),
        accuracy=F.avg(F.when(F.col("host_role") == "test", is_correct)),
    )
    logger.info("accuracy on the test hosts: %s", metrics["accuracy"])
    return result


def label_hosts(log_df: DataFrame) -> DataFrame:
    """Label each host with its most frequent category and a train, test or unlabelled role.

    The train/test split uses a checksum of the hostname, so it is deterministic.
    """
    category = main_category("cs_categories").alias("category")
    counts = log_df.groupBy("cs_host", category).agg(row_count())
    hosts = counts.groupBy("cs_host").agg(
        most_frequent("category", "cnt").alias("known_category")
    )
    role = (
        F.when(F.isnull("known_category"), "unlabelled")
        .when(F.crc32("cs_host") % TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
    )
    return hosts.withColumn("host_role", role)


def host_tokens(log_df: DataFrame) -> DataFrame:
    """Extract `tokens` per host: character n-grams of its name and words from its paths.

    Words are hashed before aggregation, which caps the path tokens at NUM_FEATURES even for the
    busiest host.
    """
    paths = log_df.select("cs_host", "cs_uri_path").distinct()
    words = F.explode_outer(
        F.regexp_extract_all(F.lower("cs_uri_path"), F.lit(r"(\p{L}{3,})"))
    )
    word_hash = F.when(F.isnotnull("word"), F.pmod(F.hash("word"), F.lit(NUM_FEATURES)))
    path_tokens = F.collect_set(word_hash).cast("array<string>")
    tokens = F.concat(_name_ngrams(), path_tokens).alias("tokens")
    return paths.withColumn("word", words).groupBy("cs_host").agg(tokens)


def train_category_model(hosts: DataFrame) -> PipelineModel:
    """Fit a single-pass naive Bayes classifier that maps `tokens` to `predicted_category`."""
    indexer = StringIndexer(inputCol="known_category", outputCol="label").fit(hosts)
    stages = [
        HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=NUM_FEATURES,
            binary=True,
        ),
        NaiveBayes(modelType="complement"),
        IndexToString(
            inputCol="prediction", outputCol="predicted_category", labels=indexer.labels
        ),
    ]
    return Pipeline(stages=stages).fit(indexer.transform(hosts))


def _name_ngrams() -> Column:
    normalized_host = F.regexp_replace(F.lower("cs_host"), "[0-9]+", "0")
    return F.regexp_extract_all(
        normalized_host, F.lit(f"(?=(.{{{NAME_NGRAM_LENGTH}}}))")
    )
