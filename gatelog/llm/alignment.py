"""Local alignment of two sequences of hashed words (Smith and Waterman, 1981)."""

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1
# When wildcards are enabled, this pattern value matches any word in the text.
WILDCARD_WORD = 1


class Alignment(NamedTuple):
    """Alignment score, number of matched words, and their half-open span in the text."""

    score: int
    matched: int
    start: int
    end: int


def align(
    pattern: np.ndarray,
    text: np.ndarray,
    band: range | None = None,
    wildcards: bool = False,
) -> Alignment:
    """Return the highest-scoring local alignment, breaking ties by the most matched words.

    With a `band`, pattern word `i` can only align with text words `i + d` for `d` in the band.
    Only one row of the scoring matrix is kept in memory. Each cell packs the score, match count and
    start of its best path into one integer, so no traceback is needed. Unless `wildcards` is set,
    WILDCARD_WORD is treated as a regular word.
    """
    band = range(-len(pattern), len(text)) if band is None else band
    text_offset = max(band.start, 0)
    text = text[text_offset : max(band.stop + len(pattern) - 1, 0)]
    match_scale = len(text) + 1
    score_scale = match_scale * (len(pattern) + 1)

    initial_row = np.arange(len(text) + 1)
    row = initial_row.copy()
    gap_penalties = initial_row * GAP * score_scale
    best_cell, end = 0, 0
    for position, word in enumerate(pattern, start=-text_offset):
        low = max(position + band.start, 0)
        high = min(position + band.stop, len(text))
        if low >= high:
            continue
        cells = slice(low + 1, high + 1)
        is_match = (
            True if wildcards and word == WILDCARD_WORD else text[low:high] == word
        )
        diag_delta = np.where(
            is_match, MATCH * score_scale + match_scale, MISMATCH * score_scale
        )
        candidates = np.maximum(
            row[low:high] + diag_delta, row[cells] + GAP * score_scale
        )
        candidates = np.maximum(candidates, initial_row[cells])
        row[cells] = (
            np.maximum.accumulate(candidates - gap_penalties[cells])
            + gap_penalties[cells]
        )
        best_column = cells.start + int((row[cells] // match_scale).argmax())
        if row[best_column] // match_scale > best_cell // match_scale:
            best_cell = int(row[best_column])
            end = best_column
    score, remainder = divmod(best_cell, score_scale)
    match_count, start = divmod(remainder, match_scale)
    return Alignment(score, match_count, text_offset + start, text_offset + end)
