"""Mix sources to target weights by systematic sampling, using only DataFrame operations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatelog.llm.corpus import (
    add_working_columns,
    read_corpus_table,
    restore_columns,
    text_or_empty,
    tokenize,
)
from gatelog.llm.prefix_sums import hash_slice, exclusive_prefix_sum, with_offsets
from gatelog.session import materialize

# Expected copy counts are fixed-point so that their sums do not depend on summation order.
_FRACTION_BITS = 24
_ONE_COPY = 1 << _FRACTION_BITS
_SLICE_KEY = ["origin", "size", "slice"]


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix sources with cyclic weights 5, 2, 1 and report the sampled word count per document."""
    docs = read_corpus_table(spark, tables_dir)
    doc_sizes = materialize(
        docs.select("doc_id", "source", _word_count().alias("size"))
    )
    sampled = sample_copy_counts(
        doc_sizes, assign_cyclic_weights(doc_sizes), size=F.col("size")
    )
    return sampled.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (5, 2, 1)
) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, in code point order, nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.lit([float(value) for value in cycle])[source_index % len(cycle)]
    return docs.select("source").distinct().withColumn("weight", weight)


def mix_sources(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Repeat each row of `docs` by its count from `sample_copy_counts`, forwarding `options`."""
    sampled = sample_copy_counts(
        add_working_columns(docs, **_input_columns()), weights, **options
    )
    exploded_copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return restore_columns(sampled.withColumn("copy", exploded_copies), docs)


def sample_copy_counts(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each row's `size`, its source's `source_size` and `target`, and its number of `copies`.

    `weights` has one row per `source` with its `weight`. The total to allocate is `budget` times
    the sum of all sizes (word counts by default). Each source is capped at `max_copies` times its
    own size, and the excess is redistributed to the others by weight.

    Sampling is systematic within each source: expected copies are accumulated from a random offset,
    and a row gets one copy for each integer the running total crosses. Rows are ordered by size, so
    a source misses its target by less than its largest row. Results are deterministic for a seed.

    Null is treated as a regular source, and sources without a positive weight get no copies. Rows
    of size 0, such as null and empty texts, are never sampled. Every row counts separately, even
    duplicates and rows with a null `doc_id`. Other columns pass through unless an output column has
    the same name.
    """
    sort_hash = F.xxhash64(F.lit(seed), "doc_id")
    size = _word_count() if size is None else F.coalesce(size, F.lit(0)).cast("long")
    tiebreaker = F.xxhash64("text") if "text" in docs.columns else sort_hash
    rows = add_working_columns(
        docs,
        origin=_source_join_key(),
        size=size,
        slice=hash_slice(sort_hash),
        lot=sort_hash,
        tie=tiebreaker,
    )

    slice_counts = materialize(rows.groupBy(_SLICE_KEY).count())
    source_sizes = slice_counts.groupBy("origin").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size")
    )
    targets = materialize(_allocate_budget(source_sizes, weights, budget, max_copies))
    sampling_rate = F.when(
        F.col("size") > 0, F.col("target") / F.col("source_size")
    ).otherwise(0)
    expected_copies = F.round(sampling_rate * _ONE_COPY).cast("long")
    slices = slice_counts.join(targets, "origin").withColumn(
        "expected", expected_copies
    )
    slices = slices.withColumn("total", F.col("expected") * F.col("count"))
    slices = materialize(with_offsets(slices, "origin", ["size", "slice"]))

    random_offset = F.pmod(F.xxhash64(F.lit(seed), "origin"), F.lit(_ONE_COPY))
    start = (
        random_offset
        + F.col("offset")
        + exclusive_prefix_sum(F.col("expected"), _SLICE_KEY, ["lot", "tie"])
    )
    copy_count = F.shiftright(start % _ONE_COPY + F.col("expected"), _FRACTION_BITS)
    sampled = rows.join(slices, _SLICE_KEY).withColumn("copies", copy_count)
    return restore_columns(sampled, docs, "size", "source_size", "target", "copies")


def _allocate_budget(
    source_sizes: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Compute each source's `target` by water-filling: weight times a common level, up to its cap.

    Sources reach their caps in order of size per weight. Each position in that order gives a
    candidate level at which the remaining sources use up the budget left by the capped ones; the
    maximum is the correct level. The windows run over only one row per source.
    """
    source_weights = weights.groupBy(_source_join_key().alias("origin")).agg(
        F.max("weight").alias("weight")
    )
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * max_copies
    window = Window.orderBy(F.try_divide(cap, weight).asc_nulls_last(), "origin")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)

    remaining_budget = budget * F.sum("source_size").over(full_window) - (
        F.sum(cap).over(running_window) - cap
    )
    remaining_weight = (
        F.sum(weight).over(full_window) - F.sum(weight).over(running_window) + weight
    )
    levels = source_sizes.join(source_weights, "origin", "left").withColumn(
        "level", F.try_divide(remaining_budget, remaining_weight)
    )
    target = F.least(
        cap, weight * F.coalesce(F.max("level").over(full_window), F.lit(0.0))
    )
    return levels.select("origin", "source_size", target.alias("target"))


def _source_join_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source"))


def _input_columns() -> dict[str, Column]:
    return {name: F.col(name) for name in ("doc_id", "source", "text")}


def _word_count() -> Column:
    return F.size(tokenize(text_or_empty())).cast("long")
