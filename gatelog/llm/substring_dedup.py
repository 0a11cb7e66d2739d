"""Deduplicate substrings by compacting the corpus's De Bruijn graph.

Every window of `k` words is an edge, and a document is a walk along its windows.

1. Windows containing an n-gram that is unique in the corpus cannot be duplicates and are pruned.
2. The remaining edges are counted. A self-join links a repeated edge to its successor where no walk
   branches or merges between them, and each chain of links is compacted into one path.
3. A walk that enters a path follows it to the end, so the occurrences of the path's first edge give
   the positions of all its spans.
4. The spans at those positions are compared by SHA-256, and the first occurrence is kept. A
   collision of the 64-bit edge hashes can therefore hide a duplicate, but never remove a word.

Every aggregation by content uses a map-side combine, and every join on content is between
materialized tables, so adaptive query execution can split partitions skewed by very common spans.
"""

from collections import defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatelog.llm.corpus import (
    Columns,
    map_batches,
    deduplicate_by_id,
    read_corpus_table,
    text_digest,
    select_texts,
)
from gatelog.llm.words import (
    Sequences,
    counts_to_offsets,
    split_words,
    utf8_bytes,
    window_hashes,
    sliding_argmin,
)
from gatelog.session import materialize


def repeated_word_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every 20-word window that occurred earlier, and summarize the result per document."""
    return remove_duplicate_substrings(read_corpus_table(spark, tables_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def remove_duplicate_substrings(docs: DataFrame, window_words: int = 20) -> DataFrame:
    """Return `n_words`, `n_removed`, the `removed` word ranges and remaining `text` per `doc_id`.

    A word is removed if it lies in a window that also occurs earlier, either in a document with a
    lower ID or at an earlier position in the same document. Words are compared exactly, and the
    remaining ones are joined by single spaces.

    Null text is treated as empty, and texts shorter than a window keep all their words. Rows with a
    null `doc_id` are dropped. Rows sharing a `doc_id` are deduplicated, keeping the text with the
    lowest SHA-256. Other columns are ignored.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    texts = deduplicate_by_id(select_texts(docs), text_digest())
    duplicate_ids = materialize(_find_exact_duplicate_ids(select_texts(docs)))
    unique_texts = texts.join(duplicate_ids, "doc_id", "left_anti")

    walks = materialize(_find_candidate_walks(unique_texts, window_words))
    steps = _explode_walks(walks)
    paths = materialize(_compact_paths(materialize(_find_repeated_edges(steps))))
    span = F.struct("step", (F.col("edges") + window_words - 1).alias("size"))
    spans = steps.join(paths, "edge").groupBy("doc_id", "start")
    spans = materialize(spans.agg(F.collect_list(span).alias("spans")))
    walk_spans = walks.drop("edges").join(spans, ["doc_id", "start"])
    duplicate_spans = _find_duplicate_spans(materialize(_hash_spans(walk_spans)))

    annotated = texts.join(duplicate_spans, "doc_id", "left")
    annotated = annotated.join(
        duplicate_ids.withColumn("is_copy", F.lit(True)), "doc_id", "left"
    )
    return _remove_spans(annotated, window_words)


def _find_exact_duplicate_ids(texts: DataFrame) -> DataFrame:
    """Return the IDs of exact duplicates of earlier documents, which add nothing to the graph."""
    digests = deduplicate_by_id(
        texts.select("doc_id", text_digest().alias("digest")), F.col("digest")
    )
    canonical_ids = digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    return digests.join(canonical_ids, "doc_id", "left_anti").select("doc_id")


def _compute_minimizers(
    words: Sequences, window_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window starts, their minimizer starts, and the n-gram hashes indexed by start.

    A window's minimizer is its n-gram with the lowest hash. Equal windows have equal minimizers,
    and adjacent windows usually share one, so there are far fewer minimizers than windows.
    """
    ngram_size = max(1, window_words // 3)
    ngram_hashes = window_hashes(words.hashes, ngram_size)
    starts = words.window_starts(window_words)
    return (
        starts,
        sliding_argmin(ngram_hashes, window_words - ngram_size + 1)[starts],
        ngram_hashes,
    )


def _find_candidate_walks(texts: DataFrame, window_words: int) -> DataFrame:
    """Return runs of `edges` whose minimizers occur more than once, with their `start` and `text`."""

    def extract_minimizers(batch: pa.RecordBatch) -> Columns:
        words = split_words(batch["text"])
        _, minimizers, ngram_hashes = _compute_minimizers(words, window_words)
        minimizers = minimizers[np.diff(minimizers, prepend=-1) != 0]
        row_indices, positions = words.locate(minimizers)
        ngram_hashes = ngram_hashes[minimizers].view(np.int64)
        return {
            "phrase": ngram_hashes,
            "doc_id": batch["doc_id"].take(row_indices),
            "place": positions,
        }

    def extract_walks(batch: pa.RecordBatch) -> Columns:
        words = split_words(batch["text"])
        singletons = Sequences.from_arrow(batch["lone"])
        is_singleton = np.zeros(len(words.hashes), bool)
        is_singleton[
            words.bounds[singletons.owners] + singletons.hashes.view(np.int64)
        ] = True
        starts, minimizers, _ = _compute_minimizers(words, window_words)
        starts = starts[~is_singleton[minimizers]]
        row_indices, positions = words.locate(starts)
        run_starts = np.flatnonzero(
            (np.diff(starts, prepend=-2) != 1) | (positions == 0)
        )
        offsets = np.append(run_starts, len(starts))
        byte_starts = words.starts[starts[run_starts]]
        byte_ends = words.ends[starts[offsets[1:] - 1] + window_words - 1]
        edges = window_hashes(words.hashes, window_words)[starts]
        data = utf8_bytes(batch["text"])[0].tobytes()
        return {
            "doc_id": batch["doc_id"].take(row_indices[run_starts]),
            "start": positions[run_starts],
            "text": [data[start:end] for start, end in zip(byte_starts, byte_ends)],
            "edges": Sequences(edges, offsets).to_arrow(),
        }

    minimizers = map_batches(
        texts, extract_minimizers, "phrase long, doc_id long, place long"
    )
    # An n-gram that occurs once keeps its position through the aggregation, avoiding a join back.
    minimizer_counts = minimizers.groupBy("phrase").agg(
        F.count("*").alias("uses"),
        F.min("doc_id").alias("doc_id"),
        F.min("place").alias("place"),
    )
    singletons = (
        minimizer_counts.filter("uses = 1").repartition("doc_id").groupBy("doc_id")
    )
    annotated = texts.join(
        singletons.agg(F.collect_list("place").alias("lone")), "doc_id", "left"
    )
    return map_batches(
        annotated,
        extract_walks,
        "doc_id long, start long, text string, edges array<long>",
    )


def _explode_walks(walks: DataFrame) -> DataFrame:
    """Explode walks into one row per `step`, with its `edge` and `next` edge (0 at the end)."""
    pairs = F.arrays_zip("edges", F.slice("edges", 2, F.size("edges")).alias("next"))
    return walks.select("doc_id", "start", F.posexplode(pairs)).selectExpr(
        "doc_id",
        "start",
        "pos AS step",
        "col.edges AS edge",
        "coalesce(col.next, 0) AS next",
    )


def _find_repeated_edges(steps: DataFrame) -> DataFrame:
    """Return each repeated edge's count (`uses`), first position, and `next` edge if unique."""
    edges = steps.groupBy("edge").agg(
        F.count("*").alias("uses"),
        F.min(F.expr("struct(doc_id, start + step AS start)")).alias("origin"),
        F.when(F.min("next") == F.max("next"), F.min("next")).alias("next"),
    )
    return edges.filter("uses > 1").select("edge", "uses", "next", "origin.*")


def _compact_paths(edges: DataFrame) -> DataFrame:
    """Return the first `edge` and the number of `edges` of every maximal non-branching path.

    If an edge always has the same successor and both have the same count, there is no branch
    between them. The edges of a path first occur consecutively in one document, so they can be
    ordered by position, and a path of any length needs no further joins.
    """
    links = edges.selectExpr("next AS edge", "uses", "true AS is_linked").dropna()
    doc_window = (
        Window.partitionBy("doc_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    head = F.last(F.when(F.isnull("is_linked"), F.col("edge")), ignorenulls=True).over(
        doc_window
    )
    path_edges = edges.join(links, ["edge", "uses"], "left").select(
        "doc_id", head.alias("edge")
    )
    return (
        path_edges.groupBy("doc_id", "edge")
        .agg(F.count("*").alias("edges"))
        .drop("doc_id")
    )


def _hash_spans(walk_spans: DataFrame) -> DataFrame:
    """Return the `digest`, `size` and `starts` of each distinct text among a walk's `spans`."""

    def hash_batch(batch: pa.RecordBatch) -> list[Columns]:
        rows = []
        key_columns = (batch[name].to_pylist() for name in ("doc_id", "start"))
        for doc_id, walk_start, text, spans in zip(
            *key_columns, batch["text"], batch["spans"]
        ):
            words = text.as_buffer().to_pybytes().split()
            normalized = b" ".join(words)
            offsets = counts_to_offsets(
                np.fromiter(map(len, words), np.int64, len(words)) + 1
            )
            starts, sizes = (field.to_numpy() for field in spans.values.flatten())
            span_ranges = np.column_stack(
                [starts, sizes, offsets[starts], offsets[starts + sizes] - 1]
            )
            occurrences = defaultdict(list)
            for start, size, byte_start, byte_end in span_ranges.tolist():
                occurrences[normalized[byte_start:byte_end], size].append(
                    walk_start + start
                )
            rows += [
                {
                    "doc_id": doc_id,
                    "digest": sha256(span_text).digest(),
                    "size": size,
                    "starts": positions,
                }
                for (span_text, size), positions in occurrences.items()
            ]
        return rows

    return map_batches(
        walk_spans,
        hash_batch,
        "doc_id long, digest binary, size long, starts array<long>",
    )


def _find_duplicate_spans(spans: DataFrame) -> DataFrame:
    """Collect each document's `repeats`: the spans whose text also occurs earlier in the corpus."""
    earliest = F.min(F.expr("struct(doc_id, array_min(starts) AS start)")).alias(
        "first"
    )
    first_occurrences = materialize(spans.groupBy("digest").agg(earliest))
    duplicate_starts = F.expr(
        "if(doc_id = first.doc_id, array_remove(starts, first.start), starts)"
    )
    spans_by_doc = spans.join(first_occurrences, "digest").groupBy("doc_id")
    return spans_by_doc.agg(
        F.collect_list(F.struct("size", duplicate_starts.alias("starts"))).alias(
            "repeats"
        )
    )


def _remove_spans(annotated: DataFrame, window_words: int) -> DataFrame:
    def deduplicate_batch(batch: pa.RecordBatch) -> list[Columns]:
        rows = []
        columns = (batch[name] for name in ("doc_id", "text", "repeats", "is_copy"))
        for doc_id, text, duplicate_spans, is_duplicate in zip(*columns):
            words = text.as_buffer().to_pybytes().split()
            remove_all = is_duplicate.is_valid and len(words) >= window_words
            removed = (
                [(0, len(words))] if remove_all else _merge_ranges(duplicate_spans)
            )
            bounds = [0, *(bound for pair in removed for bound in pair), len(words)]
            segments = [
                b" ".join(words[a:b])
                for a, b in zip(bounds[::2], bounds[1::2])
                if a < b
            ]
            rows.append(
                {
                    "doc_id": doc_id.as_py(),
                    "n_words": len(words),
                    "n_removed": sum(end - start for start, end in removed),
                    "removed": removed,
                    "text": b" ".join(segments),
                }
            )
        return rows

    ranges_type = "array<struct<start long, end long>>"
    schema = (
        f"doc_id long, n_words long, n_removed long, removed {ranges_type}, text string"
    )
    return map_batches(annotated, deduplicate_batch, schema)


def _merge_ranges(duplicate_spans: pa.ListScalar) -> list[tuple[int, int]]:
    """Merge a document's overlapping or adjacent duplicate spans into disjoint word ranges."""
    if not duplicate_spans.is_valid:
        return []
    sizes, positions = duplicate_spans.values.flatten()
    starts = positions.flatten().to_numpy()
    ends = np.sort(
        starts + np.repeat(sizes.to_numpy(), positions.value_lengths().to_numpy())
    )
    starts = np.sort(starts)
    is_gap = np.append(starts, np.inf) > np.append(-1, ends)
    return list(zip(starts[is_gap[:-1]].tolist(), ends[is_gap[1:]].tolist()))
