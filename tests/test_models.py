import random
import zlib

import numpy as np
import pandas as pd
import pytest

from gatelog.models.anomalies import NormalDay, user_day_anomaly_score
from gatelog.models.denials import denial_classifier
from gatelog.models.host_categories import host_category_model
from gatelog.models.peer_groups import user_behaviour_clusters
from gatelog.models.url_templates import url_template_mining
from tests.comparison import run_sql
from tests.rows import content, day, request

MAIN_CATEGORY_SQL = "nullif(lower(trim(split_part(cs_categories, ';', 1), ' ')), '')"


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_denial_classifier_auc_is_comparable_to_category_rate_baseline(
    spark, sample_tables
):
    query = """
        WITH judged AS (
            SELECT DISTINCT uuid, cs_categories, sc_filter_result = 'DENIED' AS verdict,
                run_date >= last_run - 6 AS recent,
                if(recent, NULL, CAST(verdict AS DOUBLE)) AS example
            FROM (SELECT *, max(run_date) OVER () AS last_run FROM proxy_log)
            WHERE cs_username IS NOT NULL
        )
        SELECT uuid, verdict,
            coalesce(avg(example) OVER (PARTITION BY cs_categories), avg(example) OVER ()) AS rate
        FROM judged QUALIFY recent
    """
    baseline_pdf = run_sql(sample_tables, query).to_pandas()
    scored_pdf = denial_classifier(spark, sample_tables).toPandas()
    assert sorted(scored_pdf.uuid) == sorted(baseline_pdf.uuid)
    assert scored_pdf.score.between(0, 1).all()
    labelled_pdf = baseline_pdf.merge(scored_pdf).dropna(subset="verdict")
    labels = labelled_pdf.verdict.astype(bool)
    assert (labelled_pdf.denied == labels).all()
    assert (
        compute_roc_auc(labelled_pdf.score, labels)
        >= compute_roc_auc(labelled_pdf.rate, labels) - 0.02
    )


def test_denial_classifier_excludes_scored_week_from_training(spark, tables):
    rows = [request(cs_username="ann", run_date=day(-7), sc_filter_result="OBSERVED")]
    for host, filter_result in (
        ("a.test", "DENIED"),
        ("b.test", "OBSERVED"),
        ("c.test", None),
    ):
        rows += [
            request(cs_username="ann", cs_host=host, sc_filter_result=filter_result)
        ] * 2
    scored_rows = denial_classifier(spark, tables(proxy_log=rows)).collect()
    assert len(scored_rows) == 3 and {row.denied for row in scored_rows} == {
        True,
        False,
        None,
    }
    assert len({row.score for row in scored_rows}) == 1


def test_host_category_model_beats_majority_class_baseline_on_holdout(
    spark, sample_tables
):
    query = f"""
        SELECT cs_host, first(category ORDER BY category IS NULL, n DESC, category) AS category
        FROM (
            SELECT cs_host, {MAIN_CATEGORY_SQL} AS category, count(*) AS n FROM proxy_log GROUP BY ALL
        )
        WHERE cs_host IS NOT NULL GROUP BY ALL
    """
    labels = dict(zip(*run_sql(sample_tables, query).to_pydict().values()))
    hosts = host_category_model(spark, sample_tables).collect()
    assert {host.cs_host: host.known_category for host in hosts} == labels

    train_labels = pd.Series(
        host.known_category for host in hosts if host.host_role == "train"
    )
    test_hosts = [host for host in hosts if host.host_role == "test"]
    holdout = {
        name for name in labels if labels[name] and zlib.crc32(name.encode()) % 5 == 0
    }
    assert {host.cs_host for host in test_hosts} == holdout
    assert {host.predicted_category for host in hosts} <= set(train_labels)
    accuracy = np.mean(
        [host.predicted_category == host.known_category for host in test_hosts]
    )
    assert (
        accuracy
        >= np.mean(
            [host.known_category == train_labels.mode()[0] for host in test_hosts]
        )
        + 0.3
    )


def test_host_category_model_predicts_null_without_labelled_hosts(spark, tables):
    hosts_df = host_category_model(
        spark, tables(proxy_log=[request(cs_host="", cs_categories=" ;a")])
    )
    assert hosts_df.collect() == [("", None, "unlabelled", None)]


def assert_valid_peer_groups(spark, folder):
    query = f"SELECT cs_username, {MAIN_CATEGORY_SQL} AS category FROM proxy_log"
    requests_pdf = run_sql(folder, query).to_pandas().dropna()
    counts = pd.crosstab(requests_pdf.cs_username, requests_pdf.category)
    counts = counts[counts.sum(axis=1) >= 10]
    profiles = counts.div(counts.sum(axis=1), axis=0)

    result_pdf = (
        user_behaviour_clusters(spark, folder)
        .toPandas()
        .set_index("cs_username")
        .sort_index()
    )
    assert result_pdf.cnt.to_dict() == counts.sum(axis=1).to_dict()
    assert set(result_pdf.peer_group) == set(range(5))
    centroids = profiles.groupby(result_pdf.peer_group).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert np.allclose(
        distances[np.arange(len(result_pdf)), result_pdf.peer_group],
        result_pdf.distance,
    )
    assert (distances.argmin(axis=1) == result_pdf.peer_group).mean() >= 0.99
    assert (result_pdf.distance**2).sum() <= 0.7 * (
        (profiles - profiles.mean()) ** 2
    ).sum().sum()


def test_peer_groups_on_sample_data(spark, sample_tables):
    assert_valid_peer_groups(spark, sample_tables)


def test_peer_groups_with_high_cardinality_categories(spark, tables):
    # Hundreds of categories have more users than the categories that separate the clusters.
    def make_categories(user_id):
        common = [f"common{n}" for n in range(user_id % 2, 600, 2)]
        return (
            [f" Main{user_id % 5};x"] * 40
            + common
            + [f"rare{user_id}.{n}" for n in range(30)]
        )

    rows = [
        request(cs_username=f"user{user_id}", cs_categories=category)
        for user_id in range(60)
        for category in [*make_categories(user_id), None]
    ]
    assert_valid_peer_groups(spark, tables(proxy_log=rows))


def test_anomaly_scores_are_squared_mahalanobis_distances(spark, tables):
    choice = random.Random(4).choice
    rows = [
        request(
            cs_username=f"user{choice(range(60)):02}",
            cs_host=choice([*"abc", None]),
            sc_bytes=n,
        )
        for n in [-1, None, 10, 500] * 150
    ]
    rows.append(request(cs_username="user00", cs_bytes=10**12))
    log_pdf = pd.DataFrame(rows)
    byte_totals = (
        log_pdf[["sc_bytes", "cs_bytes"]]
        .clip(lower=0)
        .groupby(log_pdf.cs_username)
        .sum()
    )
    host_stats = log_pdf.groupby("cs_username").cs_host.agg(["size", "nunique"])
    features = np.log1p(host_stats.join(byte_totals).assign(denied=0).to_numpy())
    centered = features - features.mean(axis=0)
    precision = np.linalg.inv(np.cov(features.T, bias=True) + 0.001 * np.eye(5))

    result_pdf = (
        user_day_anomaly_score(spark, tables(proxy_log=rows))
        .orderBy("cs_username")
        .toPandas()
    )
    assert np.allclose(
        result_pdf.score, (centered @ precision * centered).sum(axis=1), rtol=1e-9
    )
    assert (
        result_pdf.unusual[0]
        and (result_pdf.unusual == (result_pdf.score > 20.5)).all()
    )


def test_normal_day_model_save_load_round_trips(spark, tmp_path):
    model = NormalDay([0.1] * 5, np.eye(5).tolist())
    model.save(spark, str(tmp_path))
    assert NormalDay.load(spark, str(tmp_path)) == model


def test_url_templates_replace_ids_and_keep_structure(spark, tables):
    rng = random.Random(6)
    names = ["".join(rng.choices("ghijklmnop", k=8)) for _ in range(40)]
    urls = [(f"/users/{name}/photo.png", f"?s={name}&lang=en") for name in names[:20]]
    urls += [(f"/users/{name}/photo.png", f"?lang=en&s={name}") for name in names[20:]]
    urls += [("/users/me/photo.png", None)] * 30
    urls += [(f"/v2/{n}/{n:08x}0.json", f"?page={n}") for n in (10, 11)]
    urls += [("/help/a/b", ""), (None, None)]
    rows = [
        request(cs_host="a.test", cs_uri_path=path, cs_uri_query=query)
        for path, query in urls
    ]
    result_df = url_template_mining(spark, tables(proxy_log=rows))
    assert set(content(result_df, "dimension", "template", "cnt", "value_count")) == {
        ("cs_uri_path", "/users/{var}/photo.png", 40, 40),
        ("cs_uri_path", "/users/me/photo.png", 30, 1),
        ("cs_uri_path", "/v2/{n}/{hex}.json", 2, 2),
        ("cs_uri_path", "/help/a/b", 1, 1),
        ("cs_uri_query", "lang=en&s={var}", 40, 40),
        ("cs_uri_query", "page={n}", 2, 2),
        ("cs_uri_query", "", 1, 1),
    }
