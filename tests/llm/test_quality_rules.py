from collections import Counter

from pyspark.sql import functions as F

from gatelog.llm.quality_rules import (
    BASE_METRICS,
    STANDARD_RULES,
    QualityRule,
    apply_cascade,
    drop_rejected,
    plan_cascade,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.plans import get_physical_plan


def plain_measures(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_implementation(spark):
    texts = [*EDGE_CASE_TEXTS, "a\n\n \na\r\na\n \nb <#> c", "a a a a a", "a a a a a a"]
    texts += [generate_text(n, 60, vocabulary=3) for n in range(20)]
    metrics_df = apply_cascade(
        create_documents_df(spark, texts), [], report=BASE_METRICS
    )
    assert collect_by_doc_id(metrics_df, *BASE_METRICS) == dict(
        enumerate(map(plain_measures, texts))
    )


def test_each_rule_rejects_just_past_its_threshold(spark):
    phrase = generate_text("phrase", 5)
    cases = [
        (generate_text(0, 9), "too_short"),
        (generate_text(0, 10), None),
        (f"{phrase} {generate_text(1, 39)} {phrase}", "repeated_words"),
        (f"{phrase} {generate_text(1, 40)} {phrase}", None),
        (generate_text(2, 19) + "##", "symbols"),
        (generate_text(2, 20) + "##", None),
        ("Menu\n" * 4 + generate_text(3, 50), "repeated_lines"),
        ("Menu\n" * 3 + generate_text(3, 50), None),
        (" ".join("abcdefghijkl"), "word_length"),
        (generate_text(4, 20).replace("w", "ÉW"), "shouting"),
        (generate_text(5, 20).replace("w", "1"), "few_letters"),
    ]
    result_df = apply_cascade(
        create_documents_df(spark, [text for text, _ in cases]), STANDARD_RULES
    )
    assert collect_by_doc_id(result_df, "rejected_by") == dict(
        enumerate(rule for _, rule in cases)
    )


def test_cascade_short_circuits_after_first_rejection(spark):
    raising_rule = QualityRule(
        "trap",
        lambda metrics: F.when(
            metrics["n_words"] < 10, F.raise_error("reached")
        ).isNotNull(),
    )
    result_df = apply_cascade(
        create_documents_df(spark, ["brief", generate_text(0, 20)]).repartition(2),
        [STANDARD_RULES[0], raising_rule],
    )
    assert collect_by_doc_id(result_df, "rejected_by") == {0: "too_short", 1: None}


def test_orders_rules_by_marginal_rejections_per_cost(spark):
    def create_prefix_rule(name, prefixes, is_slow=False):
        def should_reject(metrics):
            return (metrics["n_repeat_words" if is_slow else "n_words"] >= 0) & metrics[
                "words"
            ][0].isin(*prefixes)

        return QualityRule(name, should_reject)

    rules = [
        create_prefix_rule("idle", "z"),
        create_prefix_rule("slow and covered", "ab", is_slow=True),
        create_prefix_rule("slow", "c", is_slow=True),
        create_prefix_rule("quick", "ab"),
    ]
    docs_df = create_documents_df(
        spark, [f"{'abcd'[n % 4]} {generate_text(n, 5000)}" for n in range(200)]
    )
    assert [rule.name for rule in plan_cascade(docs_df, rules)] == [
        "quick",
        "slow",
        "idle",
        "slow and covered",
    ]


def test_filters_rows_independently_without_shuffle_or_python_udfs(spark):
    valid_rows = [
        {"doc_id": doc_id, "text": generate_text(0, 30)} for doc_id in (None, 70, 70)
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*EDGE_CASE_TEXTS, *valid_rows])
    )
    filtered_df = drop_rejected(docs_df)
    assert not any(
        node in get_physical_plan(filtered_df)
        for node in ("Exchange", "Python", "Arrow")
    )
    assert filtered_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == {
        len(EDGE_CASE_TEXTS) - 1: 1,
        None: 1,
        70: 2,
    }
    assert {row.rejected_by for row in filtered_df.collect()} == {"extra"}
    assert drop_rejected(create_documents_df(spark, [])).collect() == []
