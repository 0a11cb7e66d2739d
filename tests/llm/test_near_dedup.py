import random
from itertools import combinations

import numpy as np
import pytest

from gatelog.llm import near_dedup
from gatelog.llm.minhash import MinHashConfig, band_keys, circulant_signatures
from gatelog.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from gatelog.llm.words import MULTIPLIERS, Sequences, mix64
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    replace_words,
    generate_text,
    with_conflicting_columns,
)


def compute_reference_clusters(texts):
    words = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {tuple(w[n : n + 5]) for n in range(max(len(w) - 4, 1))} - {()} for w in words
    ]
    labels = list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if labels[i] != labels[j] and a and 100 * len(a & b) >= 75 * len(a | b):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return {
        n: (len(shingle_sets[n]), label, n == label) for n, label in enumerate(labels)
    }


def collect_duplicate_clusters(docs_df):
    return collect_by_doc_id(
        find_near_duplicates(docs_df), "n_shingles", "component_id", "kept"
    )


def test_signature_value_is_minimum_under_shifted_permutation():
    def apply_second_permutation(value):
        product = value * int(MULTIPLIERS[0]) % 2**64
        return (product ^ product >> 32) * int(MULTIPLIERS[1]) % 2**64

    shingles = np.arange(20, dtype=np.uint64)
    signature = circulant_signatures(Sequences(shingles, np.array([0, 20])), 16)[:, 0]
    hashes = mix64(shingles).tolist()
    assert list(signature) == [
        min(apply_second_permutation(x - k) for x in hashes) for k in range(1, 17)
    ]


def test_band_collision_rate_matches_independent_minhashes():
    num_pairs = 3000
    num_bands = MinHashConfig().bands
    collision_prob = 0.75**4
    shingles = np.arange(40 * num_pairs, dtype=np.uint64).reshape(num_pairs, 40)
    paired_sets = (
        Sequences(subset.ravel(), 35 * np.arange(num_pairs + 1))
        for subset in (shingles[:, 5:], shingles[:, :-5])
    )
    left, right = (
        band_keys(sets, num_bands, 4).hashes.reshape(num_pairs, num_bands)
        for sets in paired_sets
    )
    collisions = (left == right).sum(axis=1)
    assert collisions.min() > 0
    assert collisions.mean() == pytest.approx(num_bands * collision_prob, rel=0.02)
    assert collisions.var() == pytest.approx(
        num_bands * collision_prob * (1 - collision_prob), rel=0.1
    )


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    base_words = generate_text("base", 44).split()
    chain_words = generate_text("road", 400).split()
    other_words = generate_text("other", 44).split()
    texts = [
        " ".join(words)
        for words in (base_words, base_words[:34], other_words, other_words[:33])
    ]
    texts += [
        " ".join(chain_words[start : start + 100]) for start in range(300, -1, -10)
    ]
    clusters = collect_duplicate_clusters(create_documents_df(spark, texts))
    assert [clusters[n][1] for n in range(len(texts))] == [0, 0, 2, 3] + [4] * 31


@pytest.mark.parametrize("shingles_at_once", [1000, 100_000])
def test_large_buckets_near_threshold_match_reference_clusters(
    spark, monkeypatch, shingles_at_once
):
    for name in ("_BLOCK_SHINGLES", "_TILE_SHINGLES"):
        monkeypatch.setattr(near_dedup, name, shingles_at_once)
    rng = random.Random(0)
    base_text = generate_text("base", 100)
    boilerplate = generate_text("boilerplate", 80)
    texts = [
        replace_words(base_text, rng.sample(range(100), rng.randint(2, 4)), n)
        for n in range(150)
    ]
    texts += [
        f"{boilerplate} {generate_text(n, rng.randint(10, 40))}" for n in range(150)
    ]
    rng.shuffle(texts)
    expected = compute_reference_clusters(texts)
    assert 50 < sum(is_kept for *_, is_kept in expected.values()) < 280
    assert collect_duplicate_clusters(create_documents_df(spark, texts)) == expected


def test_large_groups_require_few_comparisons_per_document(spark, monkeypatch):
    comparison_counts = []
    original_verify = near_dedup._verify

    def verify_and_count(pivots_df, probes_df, *args):
        pairs_df = (
            pivots_df.selectExpr("block", "doc_id AS pivot")
            .distinct()
            .join(probes_df, "block")
        )
        comparison_counts.append(pairs_df.select("pivot", "doc_id").distinct().count())
        return original_verify(pivots_df, probes_df, *args)

    monkeypatch.setattr(near_dedup, "_verify", verify_and_count)
    texts = [
        replace_words(generate_text("base", 200), [n % 200], n) for n in range(1000)
    ]
    texts += [
        f"{generate_text('boilerplate', 60)} {generate_text(n, 25)}"
        for n in range(1000)
    ]
    texts += [generate_text("copied", 50)] * 1000
    clusters = collect_duplicate_clusters(create_documents_df(spark, texts))
    assert [clusters[n][1] for n in range(3000)] == [0] * 1000 + list(
        range(1000, 2000)
    ) + [2000] * 1000
    assert sum(comparison_counts) < 5 * len(texts)


def test_deduplicates_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a\n B",
        "a b a b",
        "É",
        "é",
        replace_words(EDGE_CASE_TEXTS[-1], [9]),
    ]
    invalid_id_rows = [
        {"doc_id": None, "text": "stray"},
        {"doc_id": 3, "text": texts[3]},
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*texts, *invalid_id_rows])
    )
    expected = compute_reference_clusters(texts)
    assert collect_duplicate_clusters(docs_df) == expected
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_by_doc_id(deduplicated_df, "text") == {
        n: text for n, text in enumerate(texts) if expected[n][2]
    }


def test_empty_input_returns_no_clusters(spark):
    assert collect_duplicate_clusters(create_documents_df(spark, [])) == {}
