import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from gatelog.llm.alignment import GAP, MATCH, MISMATCH, align
from gatelog.llm.hash_filter import build_bloom_filter
from gatelog.llm.words import NormalizingTokenizer, mix64, split_words, sliding_argmin
from tests.llm.corpora import words_of

TEXTS = st.lists(st.none() | st.text("aaab\x00é \n\x0b", max_size=40), max_size=5)
SEQUENCES = st.lists(st.integers(1, 4), max_size=12)


def assert_hashes_one_to_one(hashes, values):
    assert len(hashes) == len(values)
    assert len(set(hashes)) == len(set(values)) == len(set(zip(hashes, values)))


@given(TEXTS, st.integers(1, 7))
def test_ngram_hashes_match_iff_words_match(texts, width):
    ngrams = split_words(pa.array(["sliced off", *texts], pa.string())[1:]).ngrams(
        width
    )
    expected = [
        list(zip(*(words_of(text)[n:] for n in range(width)))) for text in texts
    ]
    assert_hashes_one_to_one(ngrams.hashes, sum(expected, []))
    assert list(ngrams.counts) == list(map(len, expected))
    assert list(ngrams.distinct().counts) == [
        len(set(text_ngrams)) for text_ngrams in expected
    ]


@given(SEQUENCES, st.integers(1, 7))
def test_sliding_argmin_returns_leftmost_minimum(values, width):
    windows = (range(start, start + width) for start in range(len(values) - width + 1))
    expected = [min(window, key=values.__getitem__) for window in windows]
    assert list(sliding_argmin(np.array(values), width)) == expected


def test_tokenizer_ignores_case_and_punctuation_and_preserves_offsets():
    texts = ["«Été», l’OISEAU—3.0!", "été l oiseau 3 0", "a日本b"]
    words = NormalizingTokenizer()(pa.array(texts))
    assert list(words[0]) == list(words[1])
    assert list(words.counts) == [5, 5, 4]
    assert texts[0][slice(*words.extent(0, 1, 3))] == "l’OISEAU"


def compute_reference_alignment(pattern, text, band):
    cells = {}
    for i, word in enumerate(pattern):
        for j in (j for j in range(len(text)) if j - i in band):
            diagonal = (MATCH, 1) if word == text[j] else (MISMATCH, 0)
            moves = {
                (i - 1, j - 1): diagonal,
                (i - 1, j): (GAP, 0),
                (i, j - 1): (GAP, 0),
            }
            scores = (
                tuple(np.add(cells.get(cell, (0, 0)), gain))
                for cell, gain in moves.items()
            )
            cells[i, j] = max((0, 0), *scores)
    return max(cells.values(), default=(0, 0))


@given(SEQUENCES, SEQUENCES, st.integers(-12, 12), st.integers(1, 6))
def test_alignment_matches_full_matrix_reference(pattern, text, band_start, band_width):
    arrays = (np.array(pattern), np.array(text))
    full_band = range(-99, 99)
    result = align(*arrays)
    assert result[:2] == compute_reference_alignment(pattern, text, full_band)
    assert result[:2] == compute_reference_alignment(
        pattern, text[result.start : result.end], full_band
    )
    band = range(band_start, band_start + band_width)
    assert align(*arrays, band)[:2] == compute_reference_alignment(pattern, text, band)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = mix64(np.arange(100_000, dtype=np.uint64))
    members_df = spark.createDataFrame(
        pa.table({"member": hashes[:1000].view(np.int64)})
    )
    matched_indices = build_bloom_filter(members_df, "member")(hashes)
    assert list(matched_indices[:1000]) == list(range(1000))
    assert len(matched_indices) < 1050
