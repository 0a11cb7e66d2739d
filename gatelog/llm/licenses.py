"""Detect licence text in documents using winnowed fingerprints and banded alignment.

The template index is shipped to every task, so the scan is a single pass with no shuffle.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelog.llm.alignment import MATCH, Alignment, align
from gatelog.llm.corpus import Columns, map_batches, read_corpus_table, select_texts
from gatelog.llm.license_templates import LicenseTemplate, standard_templates
from gatelog.llm.words import (
    Sequences,
    NormalizingTokenizer,
    HashedWords,
    concat_ranges,
    sliding_argmin,
)

# Any NGRAM_WORDS + WINNOW_WINDOW - 1 consecutive template words contain at least one fingerprint.
NGRAM_WORDS = 3
WINNOW_WINDOW = 3
# Templates up to this many words must match in full, since they can differ by a single word.
WHOLE_MATCH_WORDS = 12
# Caps the index sent to every task. This is several times the size of the full SPDX licence list.
MAX_TEMPLATE_CHARS = 32 * 2**20

_MIN_FINGERPRINT_SHARE = 0.15
_PREFILTER_SLOTS = 2**20
_MATCH_FIELDS = (
    "license string, kind string, coverage double, score long, start long, end long"
)


def license_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List each licence match with its coverage and span; unmatched documents get one row."""
    scanned = scan_licenses(read_corpus_table(spark, tables_dir), standard_templates())
    return scanned.select(
        "doc_id", F.size("matches").alias("n_matches"), F.inline_outer("matches")
    )


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate], min_coverage: float = 0.7
) -> DataFrame:
    """Return each row's `doc_id` and its licence `matches`, ordered by position in the text.

    A match holds the template's `license` and `kind`, the fraction of template words matched
    (`coverage`), the alignment `score`, and the zero-based character span [`start`, `end`).
    Matching ignores case and punctuation. Overlaps are resolved by highest score, then highest
    `coverage`, then template order.

    Null or empty texts and templates shorter than NGRAM_WORDS words never match. Rows are scanned
    independently, regardless of `doc_id`. Other columns are ignored.
    """
    if sum(len(template.text or "") for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"scan for at most {MAX_TEMPLATE_CHARS} characters of templates at a time"
        )
    tokenizer = NormalizingTokenizer()
    index = _TemplateIndex(
        tokenizer(pa.array([template.text for template in templates], pa.string()))
    )

    def build_match(
        words: HashedWords, row: int, template_id: int, alignment: Alignment
    ) -> tuple:
        template = templates[template_id]
        coverage = alignment.matched / len(index.patterns[template_id])
        span = words.extent(row, alignment.start, alignment.end)
        return template.license, template.kind, coverage, alignment.score, *span

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        words = tokenizer(batch["text"])
        matches = [[] for _ in range(len(batch))]
        for row, candidates in index.candidates(words).items():
            hits = [
                (template_id, alignment)
                for template_id, diagonals in candidates.items()
                for alignment in index.alignments(
                    template_id, words[row], diagonals, min_coverage
                )
            ]
            hits.sort(
                key=lambda hit: (-hit[1].score, len(index.patterns[hit[0]]), hit[0])
            )
            matches[row] = [
                build_match(words, row, *hit)
                for hit in _drop_overlapping(hits, len(words[row]))
            ]
        return {"doc_id": batch["doc_id"], "matches": matches}

    return map_batches(
        select_texts(docs),
        scan_batch,
        f"doc_id long, matches array<struct<{_MATCH_FIELDS}>>",
    )


class _TemplateIndex:
    """An inverted index from winnowed n-grams to their templates and positions.

    Documents probe it with all their n-grams, so templates shorter than a window are found too.
    """

    def __init__(self, patterns: Sequences):
        self.patterns = Sequences(patterns.hashes, patterns.bounds)
        ngrams = patterns.ngrams(NGRAM_WORDS)
        is_fingerprint = np.zeros(len(ngrams.hashes), bool)
        for template_id in np.flatnonzero(ngrams.counts):
            window = min(WINNOW_WINDOW, len(ngrams[template_id]))
            is_fingerprint[
                ngrams.bounds[template_id] + sliding_argmin(ngrams[template_id], window)
            ] = True
        selected = np.flatnonzero(is_fingerprint)
        selected = selected[np.argsort(ngrams.hashes[selected])]

        self._fingerprints = ngrams.hashes[selected]
        self._templates, self._places = ngrams.locate(selected)
        self._sizes = np.bincount(self._templates, minlength=len(patterns))
        self._screen = np.zeros(_PREFILTER_SLOTS, bool)
        self._screen[self._fingerprints & (_PREFILTER_SLOTS - 1)] = True

    def candidates(self, words: Sequences) -> dict[int, dict[int, list[int]]]:
        """Return each fingerprint hit's diagonal (implied template start), by row and template."""
        ngrams = words.ngrams(NGRAM_WORDS)
        probes = np.flatnonzero(
            self._screen[ngrams.hashes.view(np.int64) & (_PREFILTER_SLOTS - 1)]
        )
        starts = np.searchsorted(self._fingerprints, ngrams.hashes[probes], "left")
        counts = (
            np.searchsorted(self._fingerprints, ngrams.hashes[probes], "right") - starts
        )
        postings = concat_ranges(starts, counts)
        rows, positions = ngrams.locate(np.repeat(probes, counts))

        candidates = defaultdict(lambda: defaultdict(list))
        hits = np.column_stack(
            [rows, self._templates[postings], positions - self._places[postings]]
        )
        for row, template_id, diagonal in hits.tolist():
            candidates[row][template_id].append(diagonal)
        return candidates

    def alignments(
        self,
        template_id: int,
        words: np.ndarray,
        diagonals: list[int],
        min_coverage: float,
    ) -> Iterator[Alignment]:
        """Yield a template's alignments in bands around diagonals with enough fingerprint hits."""
        pattern = self.patterns[template_id]
        diagonals = np.sort(diagonals)
        min_matched = max(
            math.ceil(min_coverage * len(pattern)), min(len(pattern), WHOLE_MATCH_WORDS)
        )
        band_radius = 4 + len(pattern) // 4
        support = np.searchsorted(diagonals, diagonals + band_radius, "right")
        support -= np.searchsorted(diagonals, diagonals - band_radius, "left")
        candidate_diagonals = diagonals[
            support >= _MIN_FINGERPRINT_SHARE * self._sizes[template_id]
        ]
        # Repeated phrases in a long template hit thousands of diagonals; nearby ones share a band.
        groups = candidate_diagonals // (1 + len(pattern) // 16)
        _, group_starts, hit_counts = np.unique(
            groups, return_index=True, return_counts=True
        )

        unmatched_words = words.copy()
        for group in np.argsort(-hit_counts, kind="stable"):
            group_diagonals = candidate_diagonals[group_starts[group] :][
                : hit_counts[group]
            ]
            band = range(
                group_diagonals[0] - band_radius, group_diagonals[-1] + band_radius + 1
            )
            band_words = unmatched_words[max(band.start, 0) : band.stop + len(pattern)]
            while (
                _count_shared_words(pattern, band_words) >= min_matched
                and (alignment := align(pattern, unmatched_words, band)).matched
                >= min_matched
            ):
                unmatched_words[alignment.start : alignment.end] = 0
                if 2 * alignment.score > MATCH * min_matched:
                    yield alignment


def _count_shared_words(pattern: np.ndarray, text: np.ndarray) -> int:
    """Return the multiset intersection size, an upper bound on any alignment's matched words."""
    (words, pattern_counts), text = np.unique(pattern, return_counts=True), np.sort(
        text
    )
    text_counts = np.searchsorted(text, words, "right") - np.searchsorted(
        text, words, "left"
    )
    return int(np.minimum(pattern_counts, text_counts).sum())


def _drop_overlapping(
    hits: list[tuple[int, Alignment]], n_words: int
) -> list[tuple[int, Alignment]]:
    """Greedily keep non-overlapping alignments in input order and return them sorted by start."""
    selected, is_covered = [], np.zeros(n_words, bool)
    for template_id, alignment in hits:
        if not is_covered[alignment.start : alignment.end].any():
            is_covered[alignment.start : alignment.end] = True
            selected.append((template_id, alignment))
    return sorted(selected, key=lambda hit: hit[1].start)
