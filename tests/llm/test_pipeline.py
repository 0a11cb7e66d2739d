from collections import Counter

import corpus_pipeline
from gatelog.session import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_words,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEM = generate_text("item", 30)


def write_tables(spark, folder, docs_df):
    docs_df.write.parquet(f"{folder}/documents.parquet")
    benchmark_df = create_documents_df(spark, [BENCHMARK_ITEM]).selectExpr(
        "doc_id AS item_id", "text"
    )
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_rows = [
        {"text": generate_text(n, 100), "source": "abc"[n % 3], "lang": "en"}
        for n in range(120)
    ]
    rows = [
        *clean_rows,
        {"text": replace_words(clean_rows[0]["text"], [50]), "source": "a"},
        {"text": f"{generate_text('leak', 70)} {BENCHMARK_ITEM}", "source": "a"},
        {"doc_id": 1, **clean_rows[1]},
        {"doc_id": None, "text": generate_text("no id", 100)},
        *EDGE_CASE_TEXTS[:-1],
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    data_dir = write_tables(spark, tmp_path, docs_df)
    columns = docs_df.columns
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, data_dir))
        ids_by_stage[name] = Counter(row.doc_id for row in docs_df.collect())

    assert ids_by_stage["quality_rules"] == Counter([*range(122), 1, None])
    assert ids_by_stage["near_dedup"] == Counter([*range(120), 121])
    assert ids_by_stage["decontamination"] == Counter(range(120))
    assert ids_by_stage["sharding"] == ids_by_stage["source_mixing"]
    assert Counter(row.source for row in docs_df.collect()) == {
        "a": 75,
        "b": 30,
        "c": 15,
    }
    assert {row.shard for row in docs_df.collect()} == set(range(24))
    assert len({(row.shard, row.slot) for row in docs_df.collect()}) == 120


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_tables(spark, tmp_path, create_documents_df(spark, []))
        ).collect()
        == []
    )
