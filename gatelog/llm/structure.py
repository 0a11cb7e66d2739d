"""Language-independent statistics of text structure."""

import string

import numpy as np
import pyarrow as pa

from gatelog.llm.words import HashedWords, utf8_bytes

_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "sentence_marks": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#*$%&|<>",
    "line_breaks": b"\n",
    "non_ascii": bytes(range(0x80, 0x100)),
}
_PHRASE_WORDS = 5

STATISTICS = (
    "log_words",
    "brevity",
    "log_word_bytes",
    "distinct_words",
    "repeated_phrases",
    *_BYTE_CLASSES,
)


def structure_statistics(texts: pa.Array, words: HashedWords) -> np.ndarray:
    """Compute one row of STATISTICS per text. Ratios are square-rooted because most are small."""
    data, offsets = utf8_bytes(texts)
    histograms = np.array(
        [
            np.bincount(text_bytes, minlength=256)
            for text_bytes in np.split(data, offsets[1:-1])
        ]
    )
    byte_counts = np.maximum(np.diff(offsets), 1)
    word_counts = np.maximum(words.counts, 1)
    ngrams = words.ngrams(_PHRASE_WORDS)
    ratios = [
        words.distinct().counts / word_counts,
        (ngrams.counts - ngrams.distinct().counts) / np.maximum(ngrams.counts, 1),
        *(
            histograms[:, list(byte_class)].sum(axis=1) / byte_counts
            for byte_class in _BYTE_CLASSES.values()
        ),
    ]
    brevity = 10 / (10 + words.counts)
    length_features = [np.log(word_counts), brevity, np.log(byte_counts / word_counts)]
    return np.column_stack([*length_features, *np.sqrt(ratios)])
