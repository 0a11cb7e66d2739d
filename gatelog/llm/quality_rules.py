"""A short-circuit cascade of quality rules, using only DataFrame operations."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelog.llm.corpus import (
    WORD_PATTERN,
    add_working_columns,
    read_corpus_table,
    restore_columns,
    text_or_empty,
    tokenize,
)
from gatelog.operators.columns import with_column_once
from gatelog.session import session_settings

REPEAT_WINDOW_WORDS = 5
BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRule:
    """A named rejection predicate over a document's metrics. A null result does not reject."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


BASE_RULES = (
    QualityRule("too_short", lambda m: m["n_words"] < 10),
    QualityRule(
        "repeated_words", lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"]
    ),
)
STANDARD_RULES = (
    *BASE_RULES,
    QualityRule("symbols", lambda m: 100 * m["n_symbols"] > 10 * m["n_words"]),
    QualityRule("repeated_lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
    QualityRule(
        "word_length",
        lambda m: ~m["word_chars"].between(2 * m["n_words"], 20 * m["n_words"]),
    ),
    QualityRule("shouting", lambda m: 2 * m["n_capital_runs"] > m["n_words"]),
    QualityRule("few_letters", lambda m: 2 * m["n_letter_words"] < m["n_words"]),
)


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each document's metrics and whether it passes the standard quality rules."""
    docs = read_corpus_table(spark, tables_dir).select("doc_id", "text")
    evaluated = apply_cascade(docs, plan_cascade(docs), report=BASE_METRICS)
    is_too_short, is_repetitive = (rule.rejects(evaluated) for rule in BASE_RULES)
    return evaluated.select(
        "doc_id",
        *BASE_METRICS,
        (is_too_short | is_repetitive).alias("base_failed"),
        F.isnull("rejected_by").alias("kept"),
    )


def drop_rejected(
    docs: DataFrame, rules: Sequence[QualityRule] = STANDARD_RULES
) -> DataFrame:
    """Return the rows of `docs` that pass every rule, preserving all columns."""
    evaluated = apply_cascade(
        add_working_columns(docs, text=F.col("text")), plan_cascade(docs, rules)
    )
    return restore_columns(evaluated.filter(F.isnull("rejected_by")), docs)


def apply_cascade(
    docs: DataFrame, cascade: Sequence[QualityRule], report: Sequence[str] = ()
) -> DataFrame:
    """Add the metrics listed in `report`, and the first failing rule's name as `rejected_by`.

    Other metrics are computed only if the cascade reaches a rule that uses them. Rule order affects
    which rule is reported, but never whether a row is kept.

    Null texts are treated as empty. Rows are evaluated independently, regardless of `doc_id`. Other
    columns pass through unless an output column has the same name.
    """
    metrics = _metric_columns()
    rows = _with_words(docs).withColumns({name: metrics[name] for name in report})
    metrics |= {name: F.col(name) for name in report}
    rejection_reasons = [F.when(rule.rejects(metrics), rule.name) for rule in cascade]
    rows = rows.withColumn(
        "rejected_by", F.coalesce(*rejection_reasons, F.lit(None).cast("string"))
    )
    return restore_columns(rows, docs, *report, "rejected_by")


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule] = STANDARD_RULES,
    sample_rows: int = 2000,
) -> list[QualityRule]:
    """Order the rules by rejections per unit of time, as measured on a random sample.

    Documents rejected by an earlier rule do not count towards later ones. Rules with no additional
    rejections come last, fastest first.
    """
    if len(rules) < 2:
        return list(rules)
    sample = docs.select("text").sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    metrics = _metric_columns()
    timed_rules = F.array(*(_time_condition(rule.rejects(metrics)) for rule in rules))
    elapsed_nanos = [
        F.sum(F.expr(f"trials[{i}].ended - trials[{i}].began"))
        for i in range(len(rules))
    ]
    profiled = _with_words(sample).select(timed_rules.alias("trials"))
    outcomes = profiled.groupBy("trials.rejects").agg(
        F.count("*").alias("documents"), F.array(*elapsed_nanos).alias("nanos")
    )
    # Subexpression elimination would compute shared metrics before either rule's timer starts.
    with session_settings(
        docs.sparkSession, {"spark.sql.subexpressionElimination.enabled": "false"}
    ):
        remaining = outcomes.collect()
    costs = {i: 1 + sum(row.nanos[i] for row in remaining) for i in range(len(rules))}

    def get_priority(i: int) -> tuple[float, int]:
        return (
            sum(row.documents for row in remaining if row.rejects[i]) / costs[i],
            -costs[i],
        )

    cascade = []
    while costs:
        best = max(costs, key=get_priority)
        cascade.append(rules[best])
        remaining = [row for row in remaining if not row.rejects[best]]
        del costs[best]
    return cascade


def _time_condition(condition: Column) -> Column:
    """Return a struct of the condition's result and its start and end times on the executor."""
    nano_time = F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")
    return F.struct(
        nano_time.alias("began"), condition.alias("rejects"), nano_time.alias("ended")
    )


def _with_words(docs: DataFrame) -> DataFrame:
    return with_column_once(
        add_working_columns(docs, text=text_or_empty()),
        "words",
        tokenize(F.col("text")),
    )


def _metric_columns() -> dict[str, Column]:
    """Return the columns available to rules: `text`, `words` and the count metrics."""
    text, words = F.col("text"), F.col("words")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_lines": F.size(lines),
        "n_dup_lines": _let(
            lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
        ),
        "n_repeat_words": _let(_sliding_windows(words), _count_repeated_words),
        "n_capital_runs": F.regexp_count(text, F.lit(r"\p{Lu}{2,}")),
        "n_letter_words": F.size(F.filter(words, lambda word: word.rlike(r"\p{L}"))),
    }
    return {"text": text, "words": words} | {
        name: count.cast("long") for name, count in counts.items()
    }


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` lazily and at most once, however often `body` references it."""
    return F.transform(F.array(value), body)[0]


def _sliding_windows(words: Column) -> Column:
    def build_window(first_word: Column, start: Column) -> Column:
        return F.concat_ws(
            " ", first_word, *(words[start + i] for i in range(1, REPEAT_WINDOW_WORDS))
        )

    n_windows = F.greatest(F.size(words) - REPEAT_WINDOW_WORDS + 1, F.lit(0))
    return F.transform(F.slice(words, 1, n_windows), build_window)


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by duplicate windows.

    Sorting makes duplicates adjacent. Most texts have no duplicates and skip the sort.
    """

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                *(F.get(sorted_entries, i + offset)["window"] for offset in (-1, 1))
            )

        return F.sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW_WORDS))

        return F.aggregate(
            F.transform(starts, count_new_words), F.lit(0), lambda acc, x: acc + x
        )

    entries = F.transform(
        windows, lambda text, i: F.struct(text.alias("window"), i.alias("start"))
    )
    n_repeated = _let(
        _let(F.sort_array(entries), find_duplicate_starts), count_covered_words
    )
    return F.when(
        F.size(F.array_distinct(windows)) < F.size(windows), n_repeated
    ).otherwise(0)
