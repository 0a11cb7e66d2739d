"""Detect benchmark contamination in a corpus using rare-seed matching and local alignment.

The corpus is scanned twice and never shuffled. The scan tasks emit only word counts and the
passages around seed hits.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatelog.llm.alignment import WILDCARD_WORD, GAP, MATCH, Alignment, align
from gatelog.llm.corpus import (
    Columns,
    map_batches,
    read_corpus_table,
    select_texts,
    text_or_empty,
)
from gatelog.llm.hash_filter import build_bloom_filter
from gatelog.llm.words import (
    GOLDEN_GAMMA,
    Sequences,
    NormalizingTokenizer,
    counts_to_offsets,
    mix64,
    concat_ranges,
)
from gatelog.session import materialize, materialize_with_metrics

# Offsets of the three words in a short seed. The hash does not depend on the offsets, so a seed
# still matches when a word is substituted, deleted or inserted between two of its words.
SEED_PATTERNS = {
    "unbroken": (0, 1, 2),
    "early": (0, 1, 3),
    "late": (0, 2, 3),
    "spread": (0, 2, 4),
}
# A seed is rare if its words co-occur by chance less than once in 2 ** RARE_BITS positions.
RARE_BITS = 30
# Text shared by more items than this is boilerplate. It still produces seeds, but only counts as
# contamination on its own if it makes up enough of the item.
BOILERPLATE_ITEM_THRESHOLD = 20
# An n-gram this long is rare even if each word is common. Long seeds cover text short seeds miss.
LONG_SEED_WORDS = 7
# Shorter items would match unrelated text by chance.
MIN_ITEM_WORDS = 5

# Upper bound on match length relative to item length. Beyond it, gap penalties cancel the score.
_MAX_SPAN_FACTOR = 1 + MATCH // -GAP
# Smoothing added to the corpus size, so a few occurrences in a small corpus leave a word rare.
_UNSEEN_WORDS = 1_000_000


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, along with its best match."""
    docs = read_corpus_table(spark, tables_dir)
    matches = find_contamination(
        docs, read_corpus_table(spark, tables_dir, "benchmark")
    )
    best = F.struct(
        "similarity", "score", "item_id", "matched_words", "start_word", "end_word"
    )
    by_doc = matches.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), F.max(best).alias("best")
    )
    doc_ids = docs.select("doc_id").dropna().distinct()
    return doc_ids.join(by_doc, "doc_id", "left").selectExpr(
        "doc_id",
        "best IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.*",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows whose `doc_id` is flagged by `find_contamination`, keeping all columns."""
    contaminated_ids = materialize(
        find_contamination(docs, benchmark).select("doc_id").distinct()
    )
    return docs.join(
        contaminated_ids,
        docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = 0.5,
    min_words: int = 8,
    sufficient_words: int = 13,
) -> DataFrame:
    """Find full, partial or edited copies of benchmark items, one row per `doc_id` and `item_id`.

    `score` is the best word-level alignment score, ignoring case and punctuation, and `similarity`
    is its ratio to a perfect score. The alignment has `matched_words` matching words and spans from
    `start_word` up to `end_word`. A match must reach `min_similarity` and the score of `min_words`
    consecutive words, or of the whole item if that is shorter. Reaching the score of
    `sufficient_words` consecutive words also qualifies, unless the match is only boilerplate.
    Alignment is triggered by any of an item's rare seeds, and by any run of more than
    LONG_SEED_WORDS of its words, regardless of how many items share that run.

    Null texts and items shorter than MIN_ITEM_WORDS words never match. Items with identical words
    are deduplicated, keeping the smallest ID. Rows with the same `doc_id`, including null, are
    reported together. Other columns are ignored.
    """
    tokenizer = NormalizingTokenizer()
    texts = select_texts(docs)
    items = materialize(_deduplicate_items(benchmark, tokenizer))
    seeds = materialize(_classify_seeds(items, texts, tokenizer))
    items, metrics = materialize_with_metrics(
        _with_item_templates(items, seeds), longest=F.max("item_words")
    )
    seeds = seeds.filter("is_rare")
    max_span = _MAX_SPAN_FACTOR * (metrics["longest"] or 0)
    passages = materialize(_find_candidate_passages(texts, seeds, tokenizer, max_span))

    max_score = MATCH * F.col("item_words")
    min_score = F.greatest(
        min_similarity * max_score, F.least(max_score, F.lit(MATCH * min_words))
    )
    pairs = _join_on_seeds(passages, seeds, items.withColumn("needed", min_score))
    aligned = _align_pairs(pairs, MATCH * sufficient_words)
    matches = aligned.filter(
        F.col("score") >= F.least(min_score, F.lit(MATCH * sufficient_words))
    )
    similarity = (F.col("score") / max_score).alias("similarity")
    best = F.max(
        F.struct("score", similarity, "matched_words", "start_word", "end_word")
    )
    by_pair = matches.groupBy("doc_id", "item_id").agg(best.alias("best"))
    return by_pair.select("doc_id", "item_id", "best.*")


def _hash_short_seeds(words: Sequences, offsets: tuple[int, ...]) -> Sequences:
    count = max(len(words.hashes) - offsets[-1], 0)
    first, second, third = (words.hashes[offset:][:count] for offset in offsets)
    hashes = ((first * GOLDEN_GAMMA + second) * GOLDEN_GAMMA + third)[
        words.window_starts(offsets[-1] + 1)
    ]
    return Sequences(
        mix64(hashes), counts_to_offsets(np.maximum(words.counts - offsets[-1], 0))
    )


def _hash_seeds_by_kind(words: Sequences) -> dict[str, Sequences]:
    short_seeds = {
        kind: _hash_short_seeds(words, offsets)
        for kind, offsets in SEED_PATTERNS.items()
    }
    return short_seeds | {"long_seeds": words.ngrams(LONG_SEED_WORDS)}


def _extract_text_seeds(word_hashes: np.ndarray, *kinds: str) -> np.ndarray:
    """Return a single text's seed hashes for the given kinds, or for all kinds by default."""
    seeds = _hash_seeds_by_kind(
        Sequences(word_hashes, counts_to_offsets([len(word_hashes)]))
    )
    return np.concatenate([seeds[kind].hashes for kind in kinds or seeds])


def _deduplicate_items(
    benchmark: DataFrame, tokenizer: NormalizingTokenizer
) -> DataFrame:
    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        words = tokenizer(batch["text"])
        seeds = {
            kind: hashes.to_arrow()
            for kind, hashes in _hash_seeds_by_kind(words).items()
        }
        return {"item_id": batch["item_id"], "pattern": words.to_arrow(), **seeds}

    item_texts = benchmark.select(
        F.col("item_id").cast("long"), text_or_empty().alias("text")
    )
    array_cols = ("pattern", *SEED_PATTERNS, "long_seeds")
    schema = ", ".join(
        ["item_id long", *(f"{name} array<long>" for name in array_cols)]
    )
    items = map_batches(item_texts, tokenize_batch, schema).filter(
        F.size("pattern") >= MIN_ITEM_WORDS
    )
    items = items.groupBy(*array_cols)
    return items.agg(F.min("item_id").alias("item_id")).withColumn(
        "item", F.xxhash64("pattern")
    )


def _classify_seeds(
    items: DataFrame, texts: DataFrame, tokenizer: NormalizingTokenizer
) -> DataFrame:
    """Return distinct (`item`, `seed`) pairs with `is_rare` and `is_stock` (boilerplate) flags.

    A short seed's rarity is estimated from the corpus frequencies of its words. Using the frequency
    of the seed itself would hide the most widely leaked items. At least the rarer half of each
    item's seeds is marked rare.
    """
    words = items.select("item", F.posexplode(F.arrays_zip("pattern", *SEED_PATTERNS)))
    words = words.selectExpr("item", "pos", "col.pattern AS word", "col AS seeds")
    counts, metrics = materialize_with_metrics(
        _count_words(texts, words, tokenizer), total=F.sum("uses")
    )
    corpus_words = (metrics["total"] or 0) + _UNSEEN_WORDS
    word_bits = F.log2(corpus_words / (F.coalesce("uses", F.lit(0)) + 1))

    item_window = Window.partitionBy("item")
    scored_seeds = [
        F.struct(
            F.col("seeds")[kind].alias("seed"),
            sum(
                F.lead(word_bits, offset).over(item_window.orderBy("pos"))
                for offset in offsets
            ).alias("bits"),
        )
        for kind, offsets in SEED_PATTERNS.items()
    ]
    seeds = words.join(counts, "word", "left").select(
        "item", F.array(*scored_seeds).alias("rated")
    )
    seeds = seeds.select("item", F.inline("rated"))
    non_boilerplate_median = F.median(F.when(~F.col("is_stock"), F.col("bits"))).over(
        item_window
    )
    min_bits = F.least(
        F.median("bits").over(item_window), non_boilerplate_median, F.lit(RARE_BITS)
    )
    short_seeds = _flag_boilerplate_seeds(seeds.dropna()).withColumn(
        "is_rare", F.col("bits") >= min_bits
    )
    long_seeds = _flag_boilerplate_seeds(
        items.select("item", F.explode("long_seeds").alias("seed"))
    )

    seeds = short_seeds.unionByName(
        long_seeds.withColumn("is_rare", F.lit(True)), allowMissingColumns=True
    )
    return seeds.select("seed", "item", "is_rare", "is_stock")


def _flag_boilerplate_seeds(seeds: DataFrame) -> DataFrame:
    """Deduplicate seeds per `item` and flag boilerplate in `is_stock`.

    An item's least widely shared seeds are never flagged, even if many items contain them.
    """
    seeds = materialize(seeds.dropDuplicates(["item", "seed"]))
    seeds = seeds.join(seeds.groupBy("seed").agg(F.count("*").alias("items")), "seed")
    min_item_count = F.min("items").over(Window.partitionBy("item"))
    threshold = F.greatest(min_item_count, F.lit(BOILERPLATE_ITEM_THRESHOLD))
    return seeds.withColumn("is_stock", F.col("items") > threshold)


def _with_item_templates(items: DataFrame, seeds: DataFrame) -> DataFrame:
    """Add each item's boilerplate seeds (`stock`) and template (`outline`).

    The template replaces item-specific words with WILDCARD_WORD. Items with the same template form
    a `family`. A text's score against the template is an upper bound on its score against any item
    in that family.
    """

    def build_templates(batch: pa.RecordBatch) -> Columns:
        patterns, boilerplate = (
            Sequences.from_arrow(batch[name]) for name in ("pattern", "stock")
        )
        templates = Sequences(
            np.full_like(patterns.hashes, WILDCARD_WORD), patterns.bounds
        )
        for offsets in SEED_PATTERNS.values():
            short_seeds = _hash_short_seeds(patterns, offsets)
            for row in np.flatnonzero(boilerplate.counts):
                positions = np.add.outer(
                    np.flatnonzero(np.isin(short_seeds[row], boilerplate[row])), offsets
                )
                templates[row][positions] = patterns[row][positions]
        input_cols = {name: batch[name] for name in batch.column_names}
        return input_cols | {
            "outline": templates.to_arrow(),
            "item_words": patterns.counts,
        }

    boilerplate = (
        seeds.filter("is_stock")
        .groupBy("item")
        .agg(F.collect_list("seed").alias("stock"))
    )
    items = items.select("item", "item_id", "pattern").join(boilerplate, "item", "left")
    schema = """item long, item_id long, item_words long,
        pattern array<long>, stock array<long>, outline array<long>"""
    return map_batches(items, build_templates, schema).withColumn(
        "family", F.xxhash64("outline")
    )


def _count_words(
    texts: DataFrame, vocabulary: DataFrame, tokenizer: NormalizingTokenizer
) -> DataFrame:
    """Count corpus occurrences (`uses`) of each vocabulary `word`, grouping the rest under null."""
    bloom_filter = build_bloom_filter(vocabulary.select("word").distinct(), "word")

    def count_batch(batch: pa.RecordBatch) -> Columns:
        hashes = tokenizer(batch["text"]).hashes
        words, frequencies = np.unique(
            hashes[bloom_filter(hashes)].view(np.int64), return_counts=True
        )
        return {
            "word": pa.concat_arrays([pa.array(words), pa.nulls(1, pa.int64())]),
            "uses": np.append(frequencies, len(hashes) - frequencies.sum()),
        }

    counts = map_batches(texts.select("text"), count_batch, "word long, uses long")
    return counts.groupBy("word").agg(F.sum("uses").alias("uses"))


def _find_candidate_passages(
    texts: DataFrame, seeds: DataFrame, tokenizer: NormalizingTokenizer, max_span: int
) -> DataFrame:
    """Extract passages of the `words` within `max_span` of candidate seed hits.

    Each passage includes its `seeds` and their positions within the passage (`places`).
    """
    bloom_filter = build_bloom_filter(seeds, "seed")

    def find_hits(ngrams: Sequences) -> np.ndarray:
        hits = bloom_filter(ngrams.hashes)
        return np.stack(
            [ngrams.hashes[hits].view(np.int64), *reversed(ngrams.locate(hits))]
        )

    def extract_passages(batch: pa.RecordBatch) -> Columns:
        words = tokenizer(batch["text"])
        all_hits = np.hstack(
            [find_hits(ngrams) for ngrams in _hash_seeds_by_kind(words).values()]
        )
        hits, positions, doc_indices = all_hits.take(np.lexsort(all_hits), axis=1)
        exceeds_gap = np.diff(positions, prepend=0) > 2 * max_span
        bounds = np.append(
            np.flatnonzero(exceeds_gap | (np.diff(doc_indices, prepend=-1) > 0)),
            len(hits),
        )
        doc_indices = doc_indices[bounds[:-1]]
        starts = np.maximum(positions[bounds[:-1]] - max_span, 0)
        sizes = (
            np.minimum(positions[bounds[1:] - 1] + max_span, words.counts[doc_indices])
            - starts
        )
        passage_words = words.hashes[
            concat_ranges(words.bounds[doc_indices] + starts, sizes)
        ]
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": starts,
            "words": Sequences(passage_words, counts_to_offsets(sizes)).to_arrow(),
            "seeds": Sequences(hits, bounds).to_arrow(),
            "places": Sequences(
                positions - np.repeat(starts, np.diff(bounds)), bounds
            ).to_arrow(),
        }

    schema = "doc_id long, start long, words array<long>, seeds array<long>, places array<long>"
    passage_key = F.struct("doc_id", "start", F.xxhash64("words").alias("content"))
    passages = map_batches(texts, extract_passages, schema).withColumn(
        "passage", passage_key
    )
    return passages.dropDuplicates(["passage"])


def _join_on_seeds(
    passages: DataFrame, seeds: DataFrame, items: DataFrame
) -> DataFrame:
    """Pair each item's `pattern` with the part of each passage that contains its seeds.

    Boilerplate seeds are joined to a family first, and expanded to all of its items only if the
    passage matches the family's template.
    """
    hits = passages.select(
        "passage", F.inline(F.arrays_zip("seeds", "places")).alias("seed", "at")
    )
    hits = hits.selectExpr("passage", "seed", "at AS first", "at AS last")
    span_aggs = F.min("first").alias("first"), F.max("last").alias("last")

    family_items = items.select("family", "item")
    boilerplate = (
        seeds.filter("is_stock")
        .join(family_items, "item")
        .select("seed", "family")
        .distinct()
    )
    templates = items.select("family", "outline", "item_words", "needed").distinct()
    family_hits = (
        hits.join(boilerplate, "seed").groupBy("passage", "family").agg(*span_aggs)
    )
    family_hits = _filter_template_matches(
        _with_passage_words(family_hits.join(templates, "family"), passages)
    )
    boilerplate_hits = (
        materialize(family_hits).join(family_items, "family").drop("family")
    )

    specific_hits = hits.join(seeds.filter("NOT is_stock"), "seed").select(
        boilerplate_hits.columns
    )
    pairs = (
        specific_hits.union(boilerplate_hits).groupBy("passage", "item").agg(*span_aggs)
    )
    return _with_passage_words(pairs.join(items, "item"), passages)


def _with_passage_words(pairs: DataFrame, passages: DataFrame) -> DataFrame:
    """Add the `words` a match around seeds `first` to `last` can span, and their `start` offset."""
    max_span = _MAX_SPAN_FACTOR * F.col("item_words")
    offset = F.greatest(F.col("first") - max_span, F.lit(0)).cast("int")
    words = F.slice(
        "words", offset + 1, (F.col("last") + max_span).cast("int") - offset
    )
    pairs = pairs.join(passages.drop("seeds", "places"), "passage")
    return pairs.withColumns({"start": F.col("start") + offset, "words": words})


def _filter_template_matches(pairs: DataFrame) -> DataFrame:
    """Keep the (`passage`, `family`) pairs whose template alignment reaches the `needed` score."""
    schema = pairs.select("passage", "family", "first", "last").schema.toNullable()

    def filter_batch(batch: pa.RecordBatch) -> Columns:
        templates, words = (
            Sequences.from_arrow(batch[name]) for name in ("outline", "words")
        )
        alignments = (
            align(templates[row], words[row], wildcards=True)
            for row in range(len(batch))
        )
        scores = np.array([alignment.score for alignment in alignments])
        matches = batch.select(schema.names).filter(
            scores >= batch["needed"].to_numpy()
        )
        return {name: matches[name] for name in schema.names}

    return map_batches(pairs, filter_batch, schema.simpleString())


def _find_best_alignment(
    pattern: np.ndarray,
    template: np.ndarray,
    boilerplate: np.ndarray,
    words: np.ndarray,
    min_score: float,
    sufficient_score: int,
) -> Alignment:
    """Return the best alignment, skipping boilerplate-only matches that score below `min_score`."""
    alignment = align(pattern, words)
    if not len(boilerplate) or not sufficient_score <= alignment.score < min_score:
        return alignment

    # One word near boilerplate often matches by chance, so gapped seeds must exclude boilerplate.
    specific_words = np.where(template == WILDCARD_WORD, pattern, WILDCARD_WORD)
    specific_seeds = np.append(
        _extract_text_seeds(pattern, "unbroken", "long_seeds"),
        _extract_text_seeds(specific_words),
    )
    specific_seeds = np.setdiff1d(specific_seeds, boilerplate)
    words = words.copy()
    while alignment.score and np.isin(_extract_text_seeds(words), specific_seeds).any():
        span_seeds = _extract_text_seeds(words[alignment.start : alignment.end])
        if (
            alignment.score < sufficient_score
            or np.isin(span_seeds, specific_seeds).any()
            or not np.isin(span_seeds, boilerplate).any()
        ):
            return alignment
        words[alignment.start : alignment.end] = 0
        alignment = align(pattern, words)
    return Alignment(0, 0, 0, 0)


def _align_pairs(pairs: DataFrame, sufficient_score: int) -> DataFrame:
    def align_batch(batch: pa.RecordBatch) -> Columns:
        patterns, words = (
            Sequences.from_arrow(batch[name]) for name in ("pattern", "words")
        )
        templates, boilerplate = (
            Sequences.from_arrow(batch[name]) for name in ("outline", "stock")
        )
        alignments = [
            _find_best_alignment(
                patterns[row],
                templates[row],
                boilerplate[row],
                words[row],
                min_score,
                sufficient_score,
            )
            for row, min_score in enumerate(batch["needed"].to_pylist())
        ]
        scores, matched_words, starts, ends = np.array(alignments).T
        return {
            "doc_id": batch["doc_id"],
            "item_id": batch["item_id"],
            "item_words": patterns.counts,
            "score": scores,
            "matched_words": matched_words,
            "start_word": batch["start"].to_numpy() + starts,
            "end_word": batch["start"].to_numpy() + ends,
        }

    output_cols = (
        "doc_id item_id item_words score matched_words start_word end_word".split()
    )
    return map_batches(
        pairs, align_batch, ", ".join(f"{name} long" for name in output_cols)
    )
