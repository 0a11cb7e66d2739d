"""Word shingles and their circulant MinHash signatures (Li and Li, ICML 2022)."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gatelog.llm.words import (
    GOLDEN_GAMMA,
    MULTIPLIERS,
    Sequences,
    counts_to_offsets,
    mix64,
    concat_ranges,
    split_words,
    window_hashes,
)


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash LSH settings; `miss_chance` is the false negative rate at the Jaccard `threshold`."""

    shingle_words: int = 5
    threshold: float = 0.75
    band_rows: int = 4
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_chance < 1):
            raise ValueError("threshold and miss_chance must lie between 0 and 1")

    @property
    def bands(self) -> int:
        """The number of LSH bands needed to keep the false negative rate within `miss_chance`."""
        return math.ceil(math.log(self.miss_chance, 1 - self.threshold**self.band_rows))

    def is_reached[T](self, overlap: T, size: T, other_size: T | int) -> T:
        """Check whether the Jaccard similarity meets the threshold. Accepts arrays or columns."""
        ratio = Fraction(str(self.threshold))
        return ratio.denominator * overlap >= ratio.numerator * (
            size + other_size - overlap
        )


def exact_shingles(text: bytes, shingle_words: int) -> set[tuple[bytes, ...]]:
    """Return ASCII-lowercased word shingles; a short text yields one, unless it has no words."""
    words = text.lower().split()
    return set(
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words)))))
    )


def hashed_shingles(texts: pa.Array, shingle_words: int) -> Sequences:
    """Return the hashes of each text's `exact_shingles`."""
    words = split_words(pc.ascii_lower(texts))
    shingles = words.ngrams(shingle_words)
    is_short = (words.counts > 0) & (shingles.counts == 0)
    short_hashes = [
        window_hashes(words[row], len(words[row]))[0]
        for row in np.flatnonzero(is_short)
    ]
    short_hashes = mix64(
        np.array(short_hashes, np.uint64) + words.counts[is_short].astype(np.uint64)
    )
    hashes = np.insert(shingles.hashes, shingles.bounds[:-1][is_short], short_hashes)
    return Sequences(hashes, counts_to_offsets(shingles.counts + is_short)).distinct()


def circulant_signatures(shingle_sets: Sequences, length: int) -> np.ndarray:
    """Return a matrix with one MinHash signature column per non-empty set.

    All coordinates come from two permutations of the 64-bit integers. The first is applied to the
    shingles once. Coordinate `k` is the minimum over those values of the second permutation,
    circularly shifted by `k`. The second permutation is a multiply-xorshift-multiply, so shifting
    by one position only requires subtracting the first multiplier from the first product.
    """
    starts = shingle_sets.bounds[:-1][shingle_sets.counts > 0]
    signatures = np.empty((length, len(starts)), np.uint64)
    shifted = mix64(shingle_sets.hashes) * MULTIPLIERS[0]
    permuted = np.empty_like(shifted)
    for coordinate in signatures:
        shifted -= MULTIPLIERS[0]
        np.right_shift(shifted, 32, out=permuted)
        permuted ^= shifted
        permuted *= MULTIPLIERS[1]
        np.minimum.reduceat(permuted, starts, out=coordinate)
    return signatures


def band_keys(shingle_sets: Sequences, bands: int, band_rows: int) -> Sequences:
    """Hash each band of each set's signature to an LSH bucket key; empty sets get no keys."""
    signatures = circulant_signatures(shingle_sets, bands * band_rows)
    keys = np.arange(bands, dtype=np.uint64)[:, np.newaxis]
    for row in range(band_rows):
        keys = mix64(keys * GOLDEN_GAMMA + signatures[row::band_rows])
    return Sequences(
        keys.T.ravel(), counts_to_offsets(bands * (shingle_sets.counts > 0))
    )


class PivotIndex:
    """An inverted index of exact shingles for comparing a text against all pivots at once."""

    def __init__(self, texts: Mapping[int, bytes], similarity: MinHashConfig):
        self._similarity, self._numbers = similarity, {}
        shingle_sets = [
            exact_shingles(text, similarity.shingle_words) for text in texts.values()
        ]
        shingle_ids = [
            self._numbers.setdefault(s, len(self._numbers))
            for shingles in shingle_sets
            for s in shingles
        ]
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        self._holders = np.repeat(np.arange(len(shingle_sets)), self._sizes)[
            np.argsort(shingle_ids)
        ]
        self._counts = np.bincount(shingle_ids)
        self._starts = counts_to_offsets(self._counts)
        self._leaders = np.array(list(texts))

    def link(self, text: bytes) -> set[int]:
        """Return one id per cluster with a pivot similar to `text`, and merge those clusters."""
        shingles = exact_shingles(text, self._similarity.shingle_words)
        shingle_ids = np.array(
            [i for i in map(self._numbers.get, shingles) if i is not None], np.int64
        )
        postings = self._holders[
            concat_ranges(self._starts[shingle_ids], self._counts[shingle_ids])
        ]
        overlaps = np.bincount(postings, minlength=len(self._sizes))
        is_similar = self._similarity.is_reached(overlaps, self._sizes, len(shingles))
        cluster_ids = set(self._leaders[is_similar].tolist())
        if len(cluster_ids) > 1:
            self._leaders[np.isin(self._leaders, list(cluster_ids))] = min(cluster_ids)
        return cluster_ids
