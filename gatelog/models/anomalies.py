"""Detect anomalies in daily user activity by its distance from a baseline model."""

import json
from dataclasses import asdict, dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelog.files import Folder
from gatelog.functions.measures import is_denied, row_count
from gatelog.schema import BYTE_COLUMNS
from gatelog.session import materialize, new_work_folder
from gatelog.sources.tables import read_enriched_log

FEATURES = ("cnt", "hosts", "denied", *BYTE_COLUMNS)

# Added to the variances so that a constant feature cannot make the covariance matrix singular.
RIDGE_PENALTY = 0.001
# The 99.9th percentile of the chi-squared distribution with five degrees of freedom.
ANOMALY_THRESHOLD = 20.5


@dataclass(frozen=True)
class NormalDay:
    """Baseline of daily user activity: the mean and covariance of ln(1 + x) over the FEATURES."""

    mean: list[float]
    covariance: list[list[float]]

    @classmethod
    def fit(cls, user_days: DataFrame) -> "NormalDay":
        """Fit the model in a single pass over the user-day features."""
        log_features = [F.log1p(name) for name in FEATURES]
        means = F.array(*map(F.avg, log_features))
        covariances = F.array(
            *(F.covar_pop(a, b) for a, b in product(log_features, log_features))
        )
        mean, flat_covariance = (
            np.nan_to_num(np.array(values, dtype=float))
            for values in user_days.agg(means, covariances).collect()[0]
        )
        covariance = flat_covariance.reshape(
            len(log_features), -1
        ) + RIDGE_PENALTY * np.eye(len(log_features))
        return cls(mean.tolist(), covariance.tolist())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NormalDay":
        """Load a saved model."""
        return cls(**json.loads(Folder(spark, path).read_text("model.json")))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        Folder(spark, path).write_text("model.json", json.dumps(asdict(self)))

    def score(self) -> Column:
        """Return the squared Mahalanobis distance: the squared norm of the whitened features."""
        centered = [F.log1p(name) - mean for name, mean in zip(FEATURES, self.mean)]
        whitening = np.linalg.inv(np.linalg.cholesky(self.covariance)).tolist()
        whitened = (
            sum(x * weight for x, weight in zip(centered, row)) for row in whitening
        )
        return sum(F.pow(value, 2) for value in whitened)


def user_day_anomaly_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a baseline of daily user activity and score every user-day against it."""
    user_days = materialize(
        build_user_day_features(
            read_enriched_log(spark, tables_dir, "cs_username", "datetime")
        )
    )
    model = NormalDay.fit(user_days)
    model.save(spark, new_work_folder(spark, "normal-day-model"))
    scored = user_days.select(
        "cs_username", "event_date", "cnt", model.score().alias("score")
    )
    return scored.withColumn("unusual", F.col("score") > ANOMALY_THRESHOLD)


def build_user_day_features(log: DataFrame) -> DataFrame:
    """Aggregate the FEATURES per user and day, treating negative byte counts as 0."""
    return log.groupBy("cs_username", "event_date").agg(
        row_count(),
        F.count_distinct("cs_host").alias("hosts"),
        F.count_if(is_denied()).alias("denied"),
        *(F.sum(F.greatest(name, F.lit(0))).alias(name) for name in BYTE_COLUMNS),
    )
