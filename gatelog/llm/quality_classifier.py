"""Score documents with a factorisation machine over word, structure and metadata features.

Training uses iterative parameter mixing (McDonald, Hall and Mann, NAACL 2010): in each pass, tasks
start from the shared model and train on their own shards, then their parameters are averaged.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelog.llm.corpus import (
    Columns,
    map_batches,
    deduplicate_by_id,
    read_corpus_table,
    text_or_empty,
)
from gatelog.llm.factorization import (
    SparseRows,
    train_adagrad,
    initialize_parameters,
    predict,
)
from gatelog.llm.structure import STATISTICS, structure_statistics
from gatelog.llm.words import Sequences, counts_to_offsets, split_words
from gatelog.session import materialize_with_metrics

WORD_HASH_BUCKETS = 2**16
RANK = 8

_SHARD_EXAMPLES = 2000
_PASSES, _EPOCHS = 3, 3
# A document has hundreds of words but a dozen dense features, so words use a lower learning rate.
_MEASURE_RATE, _WORD_RATE = 0.1, 0.01
_MAX_Z_SCORE = 5


@dataclass(frozen=True)
class QualityModel:
    """Model parameters and scaling statistics for dense features (structure, then `metadata`)."""

    metadata: tuple[str, ...]
    means: np.ndarray
    deviations: np.ndarray
    parameters: np.ndarray

    def rows(self, word_buckets: Sequences, dense_features: np.ndarray) -> SparseRows:
        """Build feature rows: L2-normalised words, a bias term and standardised dense features."""
        scaled = np.nan_to_num((dense_features - self.means) / self.deviations)
        dense_values = np.insert(scaled.clip(-_MAX_Z_SCORE, _MAX_Z_SCORE), 0, 1, axis=1)
        n_dense = dense_values.shape[1]
        row_ends = np.repeat(word_buckets.bounds[1:], n_dense)
        dense_indices = np.tile(
            WORD_HASH_BUCKETS + np.arange(n_dense), len(word_buckets)
        )
        word_values = np.repeat(
            np.maximum(word_buckets.counts, 1) ** -0.5, word_buckets.counts
        )
        return SparseRows(
            np.insert(word_buckets.hashes.view(np.int64), row_ends, dense_indices),
            np.insert(word_values, row_ends, dense_values.ravel()).astype(np.float32),
            counts_to_offsets(word_buckets.counts + n_dense),
        )


def quality_scores(
    spark: SparkSession, tables_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Train a quality model on 80% of the labels and score every document."""
    docs = read_corpus_table(spark, tables_dir)
    docs = docs.select(
        "doc_id", "text", F.coalesce("n_chars", F.length("text")).alias("n_chars")
    )
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_corpus_table(spark, tables_dir, "labels").filter(~is_held_out)
    model = fit_quality_model(
        docs, labels.selectExpr("doc_id", "quality AS label"), ["n_chars"]
    )
    predicted = (F.col("score") >= threshold).cast("int")
    return score_quality(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_examples: int = 20_000,
) -> QualityModel:
    """Fit a model to the binary `label` on a random sample of at most `max_examples` documents.

    `metadata` lists numeric columns of `docs` to use as features; nulls are imputed with the mean.
    Labels other than 0 or 1, and labels with no matching document, are ignored. A repeated `doc_id`
    becomes one example with the mean of its labels. With no examples, every score is 0.5. Training
    is deterministic for the same input rows.
    """
    labels = labels.filter(F.col("label").isin(0, 1)).groupBy("doc_id")
    labels = labels.agg(F.avg("label").alias("label")).join(docs, "doc_id", "left_semi")
    sample = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    examples = _build_examples(
        _select_inputs(docs, metadata).join(F.broadcast(sample), "doc_id")
    )

    n_dense = len(STATISTICS) + len(metadata)
    feature_cols = [F.nanvl(F.col("measures")[i], F.lit(None)) for i in range(n_dense)]
    # Decimal sums are exact, so they do not depend on summation order.
    feature_cols = [feature.cast("decimal(14, 8)") for feature in feature_cols]
    examples, metrics = materialize_with_metrics(
        deduplicate_by_id(examples, F.xxhash64("slots", "measures")),
        size=F.count("*"),
        **{f"mean_{i}": F.avg(feature) for i, feature in enumerate(feature_cols)},
        **{
            f"square_{i}": F.avg(feature * feature)
            for i, feature in enumerate(feature_cols)
        },
    )
    means, mean_squares = (
        np.array([metrics[f"{moment}_{i}"] or 0 for i in range(n_dense)], float)
        for moment in ("mean", "square")
    )
    stddevs = np.sqrt(np.maximum(mean_squares - means**2, 1e-4))
    parameters = initialize_parameters(WORD_HASH_BUCKETS + 1 + n_dense, RANK, seed=0)
    if not metrics["size"]:
        return QualityModel(tuple(metadata), means, stddevs, np.zeros_like(parameters))

    model = QualityModel(tuple(metadata), means, stddevs, parameters)
    n_shards = math.ceil(metrics["size"] / _SHARD_EXAMPLES)
    for pass_number in range(1, _PASSES + 1):
        shard = F.pmod(F.xxhash64("doc_id", F.lit(pass_number)), n_shards)
        model = replace(
            model,
            parameters=_train_and_average(examples, shard, model, pace=1 / pass_number),
        )
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's `doc_id` and `score`, the predicted probability of label 1.

    Null texts are scored as empty strings. Rows are scored independently, regardless of `doc_id`.
    Additional columns are ignored unless they are in the model's metadata.
    """

    def score_batch(batch: pa.RecordBatch) -> Columns:
        features = model.rows(*_extract_features(batch))
        return {"doc_id": batch["doc_id"], "score": predict(model.parameters, features)}

    return map_batches(
        _select_inputs(docs, model.metadata), score_batch, "doc_id long, score double"
    )


def _select_inputs(docs: DataFrame, metadata: Sequence[str]) -> DataFrame:
    values = (F.col(name).cast("double") for name in metadata)
    asinh_values = [
        F.when(F.abs(value) < math.inf, F.asinh(value)).otherwise(math.nan)
        for value in values
    ]
    return docs.select(
        F.col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        F.array(*asinh_values).cast("array<double>").alias("metadata"),
    )


def _extract_features(batch: pa.RecordBatch) -> tuple[Sequences, np.ndarray]:
    """Return each document's distinct word hash buckets and its row of dense features."""
    words = split_words(batch["text"])
    word_buckets = Sequences(
        words.hashes & (WORD_HASH_BUCKETS - 1), words.bounds
    ).distinct()
    structure = structure_statistics(batch["text"], words)
    return word_buckets, np.hstack([structure, _to_matrix(batch["metadata"])])


def _to_matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _build_examples(labelled_docs: DataFrame) -> DataFrame:
    def featurize_batch(batch: pa.RecordBatch) -> Columns:
        word_buckets, dense_features = _extract_features(batch)
        passthrough = {name: batch[name] for name in ("doc_id", "label")}
        return passthrough | {
            "slots": word_buckets.to_arrow(),
            "measures": list(dense_features),
        }

    schema = "doc_id long, label double, slots array<long>, measures array<double>"
    return map_batches(labelled_docs, featurize_batch, schema)


def _train_and_average(
    examples: DataFrame, shard: Column, model: QualityModel, pace: float
) -> np.ndarray:
    """Train `model` on each shard and average the parameters; `pace` scales the learning rates."""
    is_word = np.arange(model.parameters.shape[1]) < WORD_HASH_BUCKETS
    learning_rates = (pace * np.where(is_word, _WORD_RATE, _MEASURE_RATE)).astype(
        np.float32
    )

    def train_shard(table: pa.Table) -> pa.Table:
        [batch] = table.sort_by("doc_id").combine_chunks().to_batches()
        features = model.rows(
            Sequences.from_arrow(batch["slots"]), _to_matrix(batch["measures"])
        )
        parameters = train_adagrad(
            model.parameters,
            features,
            batch["label"].to_numpy(),
            learning_rates,
            _EPOCHS,
        )
        return pa.table(
            {"shard": batch["shard"][:1], "parameters": [parameters.tobytes()]}
        )

    shards = examples.withColumn("shard", shard).groupBy("shard")
    results = sorted(
        shards.applyInArrow(train_shard, "shard long, parameters binary").collect()
    )
    shard_parameters = [np.frombuffer(row.parameters, np.float32) for row in results]
    return np.mean(shard_parameters, axis=0).reshape(model.parameters.shape)
