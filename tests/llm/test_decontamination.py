from itertools import pairwise

import pytest

from gatelog.llm.decontamination import (
    benchmark_contamination,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    replace_words,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEMS = [
    generate_text("first item", 40),
    generate_text("second item", 14),
    generate_text("long item", 400),
]


def benchmark(spark, texts):
    return create_documents_df(spark, texts).selectExpr("doc_id AS item_id", "text")


def embedded(passage, seed=0):
    return f"{generate_text(('before', seed), 100)} {passage} {generate_text(('after', seed), 100)}"


def test_detects_exact_edited_and_partial_copies_with_spans(spark):
    words = BENCHMARK_ITEMS[0].split()
    texts = [
        embedded(BENCHMARK_ITEMS[0]),
        embedded("!! ".join(words).upper()),
        embedded(replace_words(BENCHMARK_ITEMS[0], range(3, 36, 4))),
        embedded(" ".join([*words[:10], "put", "in", *words[10:25], *words[28:]])),
        embedded(" ".join(BENCHMARK_ITEMS[2].split()[200:213])),
        BENCHMARK_ITEMS[1],
        embedded(" ".join(words[:7])),
        embedded(" ".join(sorted(words))),
        generate_text("clean", 300),
    ]
    matches_df = find_contamination(
        create_documents_df(spark, texts), benchmark(spark, BENCHMARK_ITEMS)
    )
    assert collect_by_doc_id(
        matches_df, "item_id", "score", "matched_words", "start_word", "end_word"
    ) == {
        0: (0, 80, 40, 100, 140),
        1: (0, 80, 40, 100, 140),
        2: (0, 53, 31, 100, 140),
        3: (0, 69, 37, 100, 139),
        4: (2, 26, 13, 100, 113),
        5: (1, 28, 14, 0, 14),
    }


def test_detects_copies_with_at_most_one_intact_trigram(spark):
    words = BENCHMARK_ITEMS[0].split()
    texts = [
        replace_words(BENCHMARK_ITEMS[1], [3, 6, 9, 12]),
        replace_words(BENCHMARK_ITEMS[0], range(2, 40, 3)),
        " ".join(word for index, word in enumerate(words) if index % 3 != 2),
        " and ".join(words),
        " and then ".join(
            " ".join(words[start:end]) for start, end in pairwise([0, *range(3, 40, 2)])
        ),
        replace_words(BENCHMARK_ITEMS[1], range(1, 14, 2)),
    ]
    matches_df = find_contamination(
        create_documents_df(spark, map(embedded, texts)),
        benchmark(spark, BENCHMARK_ITEMS),
    )
    assert collect_by_doc_id(matches_df, "item_id", "score", "matched_words") == {
        0: (1, 16, 10),
        1: (0, 41, 27),
        2: (0, 41, 27),
        3: (0, 41, 40),
        4: (0, 42, 39),
    }


def test_detects_widely_leaked_item_and_ignores_boilerplate(spark):
    instruction = generate_text("instruction", 15)
    items = [f"{instruction} {generate_text(n, 20)}" for n in range(30)]
    texts = [embedded(items[7], n) for n in range(300)] + [
        embedded(instruction),
        " ".join(items),
    ]
    matches_df = find_contamination(
        create_documents_df(spark, texts), benchmark(spark, items)
    )
    expected = {(n, 7) for n in range(300)} | {(301, n) for n in range(30)}
    assert {(row.doc_id, row.item_id) for row in matches_df.collect()} == expected


def test_shared_passage_matches_all_items_with_sufficient_coverage(spark):
    passage = generate_text("passage", 50)
    instruction = generate_text("instruction", 20)
    items = [f"{passage} {generate_text(n, 5)}" for n in range(21)]
    items += [f"{instruction} {generate_text(n, 60)}" for n in range(21, 42)]
    texts = [
        embedded(passage),
        embedded(replace_words(passage, range(4, 46, 6))),
        # The shared words only reach the threshold with the one item-specific word after the edit.
        embedded(" ".join(replace_words(items[3], [50]).split()[23:52])),
        embedded(instruction),
        embedded(" ".join([*items[30].split()[-13:], instruction])),
    ]
    matches_df = find_contamination(
        create_documents_df(spark, texts), benchmark(spark, items)
    )
    expected = {
        (doc_id, n): score for doc_id, score in enumerate([100, 79]) for n in range(21)
    }
    expected |= {(2, 3): 55, (4, 30): 26}
    assert {
        (row.doc_id, row.item_id): row.score for row in matches_df.collect()
    } == expected


def test_detects_copied_span_of_common_words(spark):
    common_span = generate_text("common", 13, vocabulary=40)
    item = f"{generate_text('opening', 20)} {common_span} {generate_text('ending', 20)}"
    texts = [
        embedded(common_span),
        *(generate_text(n, 10_000, vocabulary=40) for n in range(20)),
    ]
    matches_df = find_contamination(
        create_documents_df(spark, texts), benchmark(spark, [item])
    )
    assert collect_by_doc_id(matches_df, "matched_words", "start_word", "end_word") == {
        0: (13, 100, 113)
    }


def test_keeps_edge_case_rows_unless_contaminated(spark):
    clean_rows = [*EDGE_CASE_TEXTS, {"doc_id": 3, "text": "one"}]
    contaminated_rows = [
        {"doc_id": None, "text": BENCHMARK_ITEMS[0]},
        *[{"doc_id": 50, "text": BENCHMARK_ITEMS[0]}] * 2,
    ]
    contaminated_rows.append(f"{EDGE_CASE_TEXTS[-1]} {BENCHMARK_ITEMS[1]}")
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*clean_rows, *contaminated_rows])
    )
    benchmark_df = benchmark(
        spark,
        [
            None,
            "",
            "one",
            BENCHMARK_ITEMS[0],
            BENCHMARK_ITEMS[0],
            {"doc_id": None, "text": BENCHMARK_ITEMS[1]},
        ],
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == sorted(
        [*range(len(EDGE_CASE_TEXTS)), 3]
    )


@pytest.mark.parametrize(
    ("texts", "items"), [([], BENCHMARK_ITEMS), (BENCHMARK_ITEMS, [])]
)
def test_empty_corpus_or_benchmark_returns_no_matches(spark, texts, items):
    assert (
        find_contamination(
            create_documents_df(spark, texts), benchmark(spark, items)
        ).collect()
        == []
    )


def test_flags_exactly_the_sample_documents_containing_benchmark_items(
    spark, sample_tables
):
    def normalize_text(text):
        return " ".join(
            "".join(c if c.isalnum() else " " for c in text.lower()).split()
        )

    texts = collect_by_doc_id(
        spark.read.parquet(f"{sample_tables}/documents.parquet"), "text"
    )
    items = [
        normalize_text(row.text)
        for row in spark.read.parquet(f"{sample_tables}/benchmark.parquet").collect()
    ]
    expected = {
        doc_id: any(map(normalize_text(text).__contains__, items))
        for doc_id, text in texts.items()
    }
    assert (
        collect_by_doc_id(benchmark_contamination(spark, sample_tables), "contaminated")
        == expected
    )
