"""Predict access policy denials, including for sites whose log format has no filter result."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelog.functions.measures import DENIED, all_not_null, row_count
from gatelog.functions.text import category_set, main_category
from gatelog.session import materialize, materialize_with_metrics, new_work_folder
from gatelog.sources.tables import read_enriched_log

logger = logging.getLogger(__name__)

# Request attributes that are available before the policy decision.
FEATURE_COLUMNS = tuple("""
    cs_host cs_categories cs_threat_risk cs_method cs_auth_group cs_uri_scheme cs_uri_port
    cs_uri_extension
    """.split())
SCORED_DAYS = 7
NUM_FEATURES = 1 << 16


def denial_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a denial classifier on earlier runs and score the last week's requests."""
    log = read_enriched_log(spark, tables_dir)
    cutoff_date = log.agg(F.date_sub(F.max("run_date"), SCORED_DAYS - 1)).collect()[0][
        0
    ]
    is_recent = F.col("run_date") >= cutoff_date
    denied = (F.col("sc_filter_result") == DENIED).alias("denied")
    authenticated = log.filter(all_not_null("cs_username"))
    requests = authenticated.select(
        "uuid", "run_date", denied, *FEATURE_COLUMNS
    ).distinct()

    model_path = new_work_folder(spark, "denial-model")
    train_denial_model(requests.filter(~is_recent)).save(model_path)
    scored = score_requests(PipelineModel.load(model_path), requests.filter(is_recent))
    scored = materialize(scored.select("uuid", "denied", "score"))
    logger.info(
        "area under the ROC curve on the scored week: %.3f", area_under_roc(scored)
    )
    return scored


def train_denial_model(requests: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the hashed features of requests with a non-null `denied` label.

    Requests with identical features and label are aggregated into one weighted example. Two
    featureless examples of weight 0.5, one per class, keep the model defined if a class is absent.
    """
    grouped = requests.filter(all_not_null("denied")).groupBy(
        "denied", *FEATURE_COLUMNS
    )
    examples = grouped.agg(row_count("weight")).select(
        _feature_tokens().alias("tokens"),
        F.col("denied").cast("double").alias("label"),
        "weight",
    )
    prior = requests.sparkSession.range(0, 2, numPartitions=1).selectExpr(
        "CAST(array() AS array<string>) AS tokens",
        "double(id) AS label",
        "0.5D AS weight",
    )
    examples, metrics = materialize_with_metrics(
        examples.unionByName(prior), weight=F.sum("weight")
    )
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES
    )
    classifier = LogisticRegression(
        weightCol="weight",
        regParam=1 / metrics["weight"],
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    return Pipeline(stages=[hashing_tf, classifier]).fit(examples)


def score_requests(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """Add `score`, the predicted probability that the request is denied."""
    predictions = model.transform(requests.withColumn("tokens", _feature_tokens()))
    return predictions.select(
        *requests.columns, vector_to_array("probability")[1].alias("score")
    )


def area_under_roc(scored: DataFrame) -> float:
    """Compute the ROC AUC of `score` on labelled requests; 0.5 is random, 1 is perfect."""
    labelled = scored.filter(all_not_null("denied")).selectExpr(
        "score", "double(denied) AS label"
    )
    return BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(labelled)


def _feature_tokens() -> Column:
    """Build one token per column, one per category, and one crossing auth group and main category."""
    column_tokens = [F.concat_ws("=", F.lit(name), name) for name in FEATURE_COLUMNS]
    feature_cross = F.concat_ws(
        "/", F.lit("rule"), "cs_auth_group", main_category("cs_categories")
    )
    categories = category_set(F.coalesce("cs_categories", F.lit("")))
    return F.concat(F.array(*column_tokens, feature_cross), categories)
