import random
from collections import Counter

import pytest

from gatelog.llm.mixing import (
    sample_copy_counts,
    mix_sources,
    source_mix,
    assign_cyclic_weights,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    with_conflicting_columns,
)
from tests.plans import get_physical_plan


def create_weights_df(spark, weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight int")


def compute_reference_targets(sizes, weights):
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        scale = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        newly_capped = {
            s: 3 * sizes[s]
            for s in uncapped_weights
            if scale * uncapped_weights[s] > 3 * sizes[s]
        }
        if not newly_capped:
            return capped_targets | {
                source: scale * weight for source, weight in uncapped_weights.items()
            }
        capped_targets |= newly_capped


def assert_mixture_matches_targets(rows, weights):
    sizes = {
        source: sum(r.size for r in rows if r.source == source) for source in weights
    }
    for source, target in compute_reference_targets(sizes, weights).items():
        source_rows = [row for row in rows if row.source == source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert all(abs(row.copies - target / sizes[source]) < 1 for row in source_rows)
        assert abs(sum(row.size * row.copies for row in source_rows) - target) < max(
            row.size for row in source_rows
        )


def test_redistributes_excess_budget_and_samples_deterministically(spark):
    rng = random.Random(0)
    sources = ["hot"] * 900 + ["tiny"] * 5 + ["small"] * 110 + [None] * 300
    docs_df = create_documents_df(
        spark, [{"source": s, "text": "w " * rng.randint(1, 40)} for s in sources]
    )
    weights = {"hot": 1, "tiny": 5, "small": 2, None: 2}
    counts_df = sample_copy_counts(docs_df, create_weights_df(spark, weights))
    assert_mixture_matches_targets(counts_df.collect(), weights)
    assert {
        row.copies for row in counts_df.collect() if row.source in ("tiny", "small")
    } == {3}
    rerun_df = sample_copy_counts(
        docs_df.repartition(3), create_weights_df(spark, weights)
    )
    assert collect_by_doc_id(rerun_df, "copies") == collect_by_doc_id(
        counts_df, "copies"
    )
    assert collect_by_doc_id(
        sample_copy_counts(docs_df, create_weights_df(spark, weights), seed=1), "copies"
    ) != collect_by_doc_id(counts_df, "copies")


def test_mixes_sample_data_without_python_udfs(spark, sample_tables):
    mixed_df = source_mix(spark, sample_tables)
    assert "Python" not in get_physical_plan(mixed_df)
    rows = mixed_df.collect()
    assert all(row.taken == row.size * row.copies for row in rows)
    assert_mixture_matches_targets(
        rows,
        {s: (5, 2, 1)[n % 3] for n, s in enumerate(sorted({r.source for r in rows}))},
    )


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    docs_df = create_documents_df(
        spark, [{"source": source} for source in (None, "🙂", "￮", "a", "B", "a")]
    )
    assert dict(assign_cyclic_weights(docs_df).collect()) == {
        "B": 5,
        "a": 2,
        "￮": 1,
        "🙂": 5,
        None: 2,
    }


def test_samples_edge_case_rows_independently_and_preserves_columns(spark):
    duplicate_rows = [{"doc_id": None, "text": "twin"}] * 2
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark,
            [*EDGE_CASE_TEXTS, *duplicate_rows, {"source": "unweighted", "text": "a"}],
        )
    )
    mixed_df = mix_sources(
        docs_df, create_weights_df(spark, {None: 1, "absent": 9}), budget=10
    )
    assert mixed_df.columns == docs_df.columns
    eligible_rows = [
        row
        for row in docs_df.collect()
        if (row.text or "").strip() and row.source is None
    ]
    assert Counter(mixed_df.collect()) == Counter(eligible_rows * 3)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_yields_zero_copies(spark, texts):
    docs_df = create_documents_df(spark, texts)
    counts_df = sample_copy_counts(docs_df, assign_cyclic_weights(docs_df))
    assert collect_by_doc_id(counts_df, "target", "copies") == dict.fromkeys(
        range(len(texts)), (0, 0)
    )
