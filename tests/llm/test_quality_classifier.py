import zlib
from itertools import combinations

import numpy as np
import pytest

from gatelog.llm.factorization import (
    SparseRows,
    train_adagrad,
    compute_gradient,
    initialize_parameters,
    predict,
)
from gatelog.llm.quality_classifier import (
    fit_quality_model,
    quality_scores,
    score_quality,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

SPARSE_ROW = SparseRows(
    np.array([0, 2, 3, 5]), np.array([1, -0.5, 2, 0.25]), np.array([0, 4])
)
PARAMETERS = np.random.default_rng(0).normal(0, 0.5, (4, 6))


def create_labels_df(spark, pairs):
    return spark.createDataFrame(list(pairs), "doc_id long, label int")


def test_linear_time_score_matches_pairwise_sum():
    entries = list(zip(PARAMETERS.T[SPARSE_ROW.features], SPARSE_ROW.values))
    margin = sum(feature_params[0] * value for feature_params, value in entries)
    margin += sum(a[1:] @ b[1:] * x * y for (a, x), (b, y) in combinations(entries, 2))
    assert predict(PARAMETERS, SPARSE_ROW) == pytest.approx(1 / (1 + np.exp(-margin)))


def test_gradient_matches_finite_differences():
    active_features, gradients = compute_gradient(PARAMETERS, SPARSE_ROW, np.ones(1))
    for (row, column), gradient in np.ndenumerate(gradients):
        perturbed_params = PARAMETERS.copy()
        perturbed_params[row, active_features[column]] += 1e-6
        [loss_delta] = np.log(
            predict(PARAMETERS, SPARSE_ROW) / predict(perturbed_params, SPARSE_ROW)
        )
        assert gradient == pytest.approx(loss_delta / 1e-6, abs=1e-4)


def test_latent_factors_learn_nonlinear_interactions():
    rows = SparseRows(
        np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8), np.arange(0, 9, 2)
    )
    labels = np.array([1, 0, 0, 1])
    trained_params = train_adagrad(
        initialize_parameters(4, 2, seed=0), rows, labels, np.full(4, 0.3), epochs=100
    )
    assert predict(trained_params, rows) == pytest.approx(labels, abs=0.1)


def test_predicts_held_out_labels_without_leakage(spark, sample_tables, tmp_path):
    labels_df = spark.read.parquet(f"{sample_tables}/labels.parquet")
    scores = collect_by_doc_id(
        quality_scores(spark, sample_tables), "held_out", "score", "predicted"
    )
    for doc_id, (held_out, score, predicted) in scores.items():
        assert (held_out, predicted) == (
            zlib.crc32(b"%d" % doc_id) % 5 == 0,
            score >= 0.3,
        )
    for label in (0, 1):
        class_scores = [
            scores[row.doc_id] for row in labels_df.collect() if row.quality == label
        ]
        assert (
            np.mean(
                [
                    predicted == label
                    for held_out, _, predicted in class_scores
                    if held_out
                ]
            )
            > 0.8
        )

    flipped_label_expr = (
        "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    labels_df.selectExpr("doc_id", flipped_label_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df = spark.read.parquet(f"{sample_tables}/documents.parquet").drop(
        "lang", "source"
    )
    docs_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        collect_by_doc_id(
            quality_scores(spark, str(tmp_path)), "held_out", "score", "predicted"
        )
        == scores
    )


def test_sharded_training_learns_from_text_features_only(spark):
    texts = [
        f"{generate_text(n, 8, vocabulary=50)} {('dull', 'good')[n % 2]}"
        for n in range(6000)
    ]
    docs_df = create_documents_df(spark, texts)
    model = fit_quality_model(
        docs_df, create_labels_df(spark, ((n, n % 2) for n in range(5000)))
    )
    scores = collect_by_doc_id(
        score_quality(docs_df.filter("doc_id >= 5000"), model), "score"
    )
    assert (
        np.mean([(score > 0.5) == doc_id % 2 for doc_id, score in scores.items()]) > 0.9
    )


def test_handles_edge_case_rows_and_labels(spark):
    rows = [
        *EDGE_CASE_TEXTS,
        {"doc_id": None, "text": "a", "n_chars": -1},
        {"doc_id": 3, "text": "one"},
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    labels_df = create_labels_df(
        spark, [(0, 0), (3, 0), (3, 0), (7, 0), (8, 1), (4, None), (None, 1), (99, 1)]
    )
    scores = score_quality(
        docs_df, fit_quality_model(docs_df, labels_df, ["n_chars"])
    ).collect()
    assert len(scores) == len(rows) and all(0 <= row.score <= 1 for row in scores)
    assert scores[0].score == scores[1].score < 0.5 < scores[8].score


def test_scores_default_to_half_without_training_data(spark):
    model = fit_quality_model(
        create_documents_df(spark, []), create_labels_df(spark, [])
    )
    assert collect_by_doc_id(
        score_quality(create_documents_df(spark, ["text", None]), model), "score"
    ) == {0: 0.5, 1: 0.5}
    assert score_quality(create_documents_df(spark, []), model).collect() == []
