import random

import pytest

from gatelog.llm import substring_dedup
from gatelog.llm.substring_dedup import remove_duplicate_substrings
from gatelog.llm.words import window_hashes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    replace_words,
    generate_text,
    with_conflicting_columns,
    words_of,
)


def run_reference_substring_dedup(texts, width):
    seen, results = set(), {}
    for doc_id, words in enumerate(map(words_of, texts)):
        removed_positions = set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen:
                removed_positions.update(range(start, start + width))
            seen.add(window)
        remaining_words = [
            word for n, word in enumerate(words) if n not in removed_positions
        ]
        results[doc_id] = (
            len(words),
            len(removed_positions),
            " ".join(remaining_words),
        )
    return results


def run_substring_dedup(docs_df, width=20):
    return collect_by_doc_id(
        remove_duplicate_substrings(docs_df, width), "n_words", "n_removed", "text"
    )


@pytest.mark.parametrize(
    ("width", "vocabulary"), [(1, 300), (4, 4), (9, 2), (20, 5000)]
)
def test_overlapping_duplicates_match_reference_implementation(
    spark, width, vocabulary
):
    rng = random.Random(width)
    word_pool = generate_text("pool", 150, vocabulary).split()

    def generate_overlapping_text(seed):
        starts = [rng.randrange(len(word_pool)) for _ in range(rng.randint(0, 4))]
        spans = [
            " ".join(word_pool[start : start + rng.randint(1, 50)]) for start in starts
        ]
        return "\n".join([generate_text(seed, rng.randint(0, 30), vocabulary), *spans])

    texts = [generate_overlapping_text(n) for n in range(80)]
    texts += [*rng.sample(texts, 10), "a b c " * 30, "c a b " * 30]
    assert run_substring_dedup(
        create_documents_df(spark, texts), width
    ) == run_reference_substring_dedup(texts, width)


def test_removes_only_full_windows_and_reports_ranges(spark):
    passage = generate_text("passage", 60)
    texts = [passage, replace_words(passage, [19, 40]), f"new\t{passage}  end", passage]
    removed_ranges = collect_by_doc_id(
        remove_duplicate_substrings(create_documents_df(spark, texts)), "removed"
    )
    assert removed_ranges == {0: [], 1: [(20, 40)], 2: [(1, 61)], 3: [(0, 60)]}


def test_compacted_paths_end_where_walks_merge_or_diverge(spark):
    walks = [(0, 0, [1, 2, 3, 4, 5, 6]), (1, 7, [1, 2, 3, 4, 5, 9]), (2, 0, [8, 3, 4])]
    steps_df = substring_dedup._explode_walks(
        spark.createDataFrame(walks, ["doc_id", "start", "edges"])
    )
    paths_df = substring_dedup._compact_paths(
        substring_dedup._find_repeated_edges(steps_df)
    )
    assert sorted(paths_df.collect()) == [(1, 2), (3, 2), (5, 1)]


def test_hash_collisions_do_not_remove_unique_text(spark, monkeypatch):
    monkeypatch.setattr(
        substring_dedup, "window_hashes", lambda *args: window_hashes(*args) % 7 + 1
    )
    texts = [generate_text(n, 50) for n in range(10)]
    assert run_substring_dedup(
        create_documents_df(spark, texts)
    ) == run_reference_substring_dedup(texts, 20)


def test_deduplicates_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        f"start {EDGE_CASE_TEXTS[-1]}",
        generate_text("unseen", 30),
    ]
    invalid_id_rows = [
        {"doc_id": None, "text": texts[-1]},
        {"doc_id": len(texts) - 1, "text": texts[-1]},
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*texts, *invalid_id_rows])
    )
    assert run_substring_dedup(docs_df) == run_reference_substring_dedup(texts, 20)


def test_empty_input_returns_no_rows(spark):
    assert run_substring_dedup(create_documents_df(spark, [])) == {}
